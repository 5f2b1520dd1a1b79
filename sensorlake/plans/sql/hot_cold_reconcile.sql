WITH readings AS (SELECT * FROM stored_telemetry WHERE sensor_id IS NOT NULL),
hot AS (SELECT sensor_id, window_end_millis, count(*) AS n FROM ({{clock_times}}) GROUP BY ALL),
cold AS (
    SELECT sensor_id[1:50] AS sensor_id, event_time_millis AS window_end_millis, sum(event_count) AS n
    FROM (SELECT DISTINCT * FROM sensor_aggregates WHERE event_count > 0)
    GROUP BY 1, 2
)
SELECT sensor_id, window_end_millis, coalesce(hot.n, 0) AS hot_count,
       coalesce(cold.n, 0)::BIGINT AS cold_count,
       CASE WHEN cold_count = 0 THEN 'hot_only' WHEN hot_count = 0 THEN 'cold_only'
            ELSE 'count_differs' END AS kind
FROM hot FULL JOIN cold USING (sensor_id, window_end_millis)
WHERE hot_count <> cold_count
  AND window_end_millis::HUGEINT * 1000
      BETWEEN (SELECT epoch_us(min(approximate_arrival_timestamp)) FROM stored_telemetry)
          AND (SELECT epoch_us(max(approximate_arrival_timestamp)) FROM stored_telemetry)
