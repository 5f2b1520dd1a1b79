-- The lakehouse table with one row per sensor and window.
SELECT sensor_id, event_time_millis, hour_start, day_start,
       sum(avg_temperature * event_count) / sum(event_count) AS avg_temperature,
       sum(avg_air_quality * event_count) / sum(event_count) AS avg_air_quality,
       sum(event_count)::BIGINT AS event_count
FROM ({{sound_rows}})
GROUP BY ALL
