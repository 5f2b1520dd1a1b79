SELECT shard_id, minute_start, sum(3 * bytes)::BIGINT AS read_bytes, max(3 * bytes) AS peak_read_bytes,
       sum(greatest(3 * bytes - 2097152, 0))::BIGINT AS excess_bytes,
       2097152 // nullif(max(bytes), 0) AS max_consumers, max(3 * bytes) > 2097152 AS exceeded
FROM ({{shard_seconds}})
GROUP BY ALL
