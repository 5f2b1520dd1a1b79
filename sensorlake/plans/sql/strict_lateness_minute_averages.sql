WITH decoded AS ({{events_in_log_order}})
SELECT sensor_id, avg(temperature) AS avg_temperature, avg(air_quality_index) AS avg_air_quality,
       count(*) AS event_count, window_end_millis AS event_time_millis
FROM decoded
WHERE (newest_before IS NULL OR window_end_millis > newest_before - 10000)
  AND window_end_millis <= (SELECT max(event_time_millis) - 10000 FROM decoded)
GROUP BY sensor_id, window_end_millis
