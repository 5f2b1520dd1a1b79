WITH pairs AS (
    SELECT *
    FROM stored_telemetry JOIN sensor_aggregates USING (sensor_id)
    ORDER BY approximate_arrival_timestamp DESC, sequence_number DESC, shard_id DESC,
             event_time_millis DESC, avg_temperature DESC, avg_air_quality DESC
    LIMIT 50
)
SELECT sensor_id, event_timestamp AS real_time_timestamp, temperature AS real_time_temperature,
       avg_temperature AS historical_avg_temp, temp_deviation, air_quality_index AS real_time_aqi,
       avg_air_quality AS historical_avg_aqi, aqi_deviation, shard_id, sequence_number, event_time_millis
FROM (SELECT *, {{deviations}} FROM pairs)
