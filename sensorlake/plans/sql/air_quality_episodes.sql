WITH steps AS (
    SELECT *, event_time_millis
              - lag(event_time_millis) OVER (PARTITION BY sensor_id ORDER BY event_time_millis) AS step
    FROM ({{sound_windows}})
    WHERE round(avg_air_quality, 6) > 100
)
SELECT sensor_id, min(event_time_millis) AS first_end_millis, max(event_time_millis) AS last_end_millis,
       count(*) AS window_count, max(avg_air_quality) AS peak_air_quality,
       sum(avg_air_quality * event_count) / sum(event_count) AS avg_air_quality
FROM (SELECT *, count(*) FILTER (step > 60000) OVER (PARTITION BY sensor_id ORDER BY event_time_millis) AS run
      FROM steps)
GROUP BY sensor_id, run
HAVING count(*) >= 3
