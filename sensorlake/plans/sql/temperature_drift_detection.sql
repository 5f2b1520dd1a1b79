WITH cells AS (
    SELECT sensor_id, floor((event_time_millis - 1) / 3600000) AS hour,
           sum(avg_temperature * event_count) / sum(event_count) AS cell
    FROM (SELECT DISTINCT * FROM sensor_aggregates)
    WHERE event_count > 0 AND avg_temperature BETWEEN 15 AND 38
    GROUP BY ALL
),
trends AS (
    SELECT sensor_id, count(*) AS hour_count, regr_slope(residual, hour / 24) AS slope, avg(residual) AS mean
    FROM (SELECT *, cell - median(cell) OVER (PARTITION BY hour) AS residual FROM cells)
    GROUP BY ALL
)
SELECT sensor_id, hour_count, CASE WHEN abs(slope) < 1e-6 THEN 0 ELSE slope END AS drift_per_day,
       CASE WHEN abs(mean) < 1e-6 THEN 0 ELSE mean END AS mean_residual
FROM trends
WHERE hour_count >= 5
