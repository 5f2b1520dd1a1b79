WITH marks AS (
    SELECT shard_id, minute_start,
           max(max(event_time_millis)) OVER (PARTITION BY shard_id ORDER BY minute_start) - 10000 AS mark
    FROM (SELECT *, date_trunc('minute', approximate_arrival_timestamp) AS minute_start FROM ({{events}}))
    GROUP BY shard_id, minute_start
)
SELECT minute_start, count(*)::INTEGER AS active_shards,
       first(shard_id ORDER BY mark, shard_id) AS slowest_shard, min(mark) AS slowest_mark_millis,
       max(min(mark)) OVER (ORDER BY minute_start) AS watermark_millis
FROM marks
GROUP BY minute_start
