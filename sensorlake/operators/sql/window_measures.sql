-- One row per window and measure.
SELECT sensor_id, (hour_start - day_start) // 3600000 AS hour_of_day,
       unnest(['temperature', 'air_quality']) AS measure,
       unnest([avg_temperature, avg_air_quality]) AS average
FROM ({{sound_windows}})
