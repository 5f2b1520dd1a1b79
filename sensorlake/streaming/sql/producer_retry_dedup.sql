SELECT shard_id, sequence_number, partition_key, approximate_arrival_timestamp
FROM ({{records}})
QUALIFY coalesce(arrival - lag(arrival) OVER (
    PARTITION BY partition_key, kinesis_data ORDER BY arrival, sequence_number, shard_id
) > INTERVAL 60 SECONDS, true)
