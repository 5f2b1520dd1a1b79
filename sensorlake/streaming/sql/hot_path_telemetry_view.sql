SELECT r.approximate_arrival_timestamp, r.partition_key, shard_id, sequence_number,
       max(label[1:50]) FILTER (name = 'sensor_id') AS sensor_id,
       max(label[1:30]) FILTER (name = 'timestamp') AS event_timestamp,
       max(number) FILTER (name = 'temperature') AS temperature,
       max(number) FILTER (name = 'humidity') AS humidity,
       max(whole) FILTER (name = 'air_quality_index') AS air_quality_index,
       text AS raw_payload
FROM ({{valid_records}}) r LEFT JOIN ({{record_members}}) USING (shard_id, sequence_number)
GROUP BY ALL
