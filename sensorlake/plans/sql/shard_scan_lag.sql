WITH reports AS (SELECT * FROM scan_states WHERE stream_name = 'telemetry-main'),
pairs AS (
    SELECT shard_id, unnest((SELECT list(DISTINCT view_name) FROM reports)) AS view_name
    FROM (SELECT shard_id FROM reports UNION SELECT shard_id FROM sensor_log)
),
positions AS (
    SELECT view_name, shard_id, max(sequence_number) AS reached,
           first(status ORDER BY record_time DESC, status DESC NULLS LAST) AS status
    FROM pairs LEFT JOIN reports USING (view_name, shard_id)
    GROUP BY ALL
),
lags AS (
    SELECT view_name, p.shard_id, reached AS sequence_number, status, count(arrival) AS unread_records,
           coalesce((epoch_us((SELECT max(approximate_arrival_timestamp) FROM sensor_log))
                     - epoch_us(min(arrival))) // 1000, 0) AS lag_ms
    FROM positions p
    LEFT JOIN ({{records}}) r ON r.shard_id = p.shard_id AND (reached IS NULL OR r.sequence_number > reached)
    GROUP BY view_name, p.shard_id, reached, status
)
SELECT *, lag_ms >= 86400000 AS past_retention FROM lags
