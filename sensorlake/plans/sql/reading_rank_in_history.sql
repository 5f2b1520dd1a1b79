SELECT shard_id, sequence_number, sensor_id, count(*) AS window_count,
       sum(CASE WHEN isfinite(temperature) THEN (avg_temperature < temperature)::INTEGER END)::BIGINT
           AS cooler_windows,
       sum((avg_air_quality < air_quality_index)::INTEGER)::BIGINT AS cleaner_windows
FROM stored_telemetry JOIN sensor_aggregates USING (sensor_id)
WHERE isfinite(avg_temperature) AND isfinite(avg_air_quality)
GROUP BY ALL
