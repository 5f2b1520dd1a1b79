WITH baselines AS (
    SELECT sensor_id, sum(event_count)::BIGINT AS history_events,
           sum(avg_temperature * event_count) / sum(event_count) AS avg_temperature,
           sum(avg_air_quality * event_count) / sum(event_count) AS avg_air_quality
    FROM ({{sound_rows}})
    GROUP BY ALL
)
SELECT shard_id, sequence_number, sensor_id, history_events, avg_temperature AS historical_avg_temp,
       temp_deviation, avg_air_quality AS historical_avg_aqi, aqi_deviation
FROM (SELECT *, {{deviations}} FROM stored_telemetry JOIN baselines USING (sensor_id))
