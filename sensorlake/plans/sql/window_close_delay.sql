WITH timed AS MATERIALIZED ({{events}}),
minutes AS (SELECT window_end_millis, count(DISTINCT sensor_id) AS window_count FROM timed GROUP BY ALL),
marks AS (
    SELECT DISTINCT event_time_millis - 10000 AS watermark,
           min(approximate_arrival_timestamp) OVER (ORDER BY event_time_millis DESC) AS closed_at
    FROM timed
)
SELECT window_end_millis, window_count, closed_at,
       epoch_us(closed_at) // 1000 - window_end_millis AS close_delay_ms
FROM minutes ASOF JOIN marks ON window_end_millis <= watermark
