-- The lakehouse rows that describe real readings, with the hour and day that they cover.
SELECT DISTINCT *,
       floor((event_time_millis - 1) / 3600000)::BIGINT * 3600000 AS hour_start,
       floor((event_time_millis - 1) / 86400000)::BIGINT * 86400000 AS day_start
FROM sensor_aggregates
WHERE event_count > 0 AND isfinite(avg_temperature) AND isfinite(avg_air_quality)
