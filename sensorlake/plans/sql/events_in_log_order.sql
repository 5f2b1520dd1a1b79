SELECT *, max(event_time_millis) OVER (
           ORDER BY approximate_arrival_timestamp, sequence_number, shard_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
FROM ({{events}})
