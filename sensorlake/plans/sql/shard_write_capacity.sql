SELECT shard_id, minute_start, sum(records)::BIGINT AS record_count,
       max(records) AS peak_records, max(bytes) AS peak_bytes,
       sum(greatest(records - 1000, 0))::BIGINT AS excess_records,
       sum(greatest(bytes - 1048576, 0))::BIGINT AS excess_bytes,
       max(records) > 1000 OR max(bytes) > 1048576 AS exceeded
FROM ({{shard_seconds}})
GROUP BY ALL
