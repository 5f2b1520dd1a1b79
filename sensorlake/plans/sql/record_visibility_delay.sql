WITH reports AS (
    SELECT * FROM scan_states
    WHERE stream_name = 'telemetry-main' AND view_name = 'mv_sensor_telemetry_stream'
),
delays AS (
    SELECT r.shard_id, arrival, (epoch_us(min(record_time)) - epoch_us(arrival)) // 1000 AS wait,
           CASE WHEN wait < 0 THEN 0 ELSE wait END AS delay
    FROM ({{records}}) r
    LEFT JOIN reports s ON s.shard_id = r.shard_id AND s.sequence_number >= r.sequence_number
    GROUP BY r.shard_id, r.sequence_number, arrival
)
SELECT shard_id, date_trunc('hour', arrival) AS hour_start, count(*) AS record_count,
       count(*) - count(delay) AS unread_records, count(*) FILTER (delay <= 60000) AS within_target,
       avg(delay) AS avg_delay_ms, max(delay) AS max_delay_ms
FROM delays
GROUP BY ALL
