WITH decoded AS (
    SELECT *, approximate_arrival_timestamp < TIMESTAMP '2025-01-01 12:00:30' AS in_first_run
    FROM ({{events}})
),
bounded AS (
    SELECT *, coalesce(window_end_millis <= max(event_time_millis) FILTER (in_first_run) OVER () - 10000,
                       false) AS closed_by_first_run,
           window_end_millis <= max(event_time_millis) OVER () - 10000 AS closed
    FROM decoded
)
SELECT sensor_id, avg(temperature) AS avg_temperature, avg(air_quality_index) AS avg_air_quality,
       count(*) AS event_count, window_end_millis AS event_time_millis,
       CASE WHEN closed_by_first_run THEN 1 ELSE 2 END AS run_number
FROM bounded
WHERE closed AND (in_first_run OR NOT closed_by_first_run)
GROUP BY sensor_id, window_end_millis, closed_by_first_run
