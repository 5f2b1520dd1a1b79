WITH senders AS (
    SELECT shard_id, partition_key, count(*) AS records, sum(bytes) AS bytes FROM ({{records}}) GROUP BY ALL
)
SELECT shard_id, (SELECT count(*) FROM sensor_log l WHERE l.shard_id = s.shard_id) AS deliveries,
       sum(records)::BIGINT AS record_count, sum(bytes)::BIGINT AS payload_bytes, count(*) AS key_count,
       sum(records) / (SELECT sum(records) FROM senders) AS record_share,
       first(partition_key ORDER BY records DESC, partition_key) AS top_key,
       max(records) AS top_key_records
FROM senders s
GROUP BY shard_id
