SELECT shard_id, sequence_number, sensor_id, event_time_millis AS window_end_millis,
       avg_temperature AS historical_avg_temp, temp_deviation,
       avg_air_quality AS historical_avg_aqi, aqi_deviation
FROM (SELECT v.*, w.* EXCLUDE (sensor_id), {{deviations}}
      FROM stored_telemetry v
      ASOF LEFT JOIN ({{sound_windows}}) w
        ON v.sensor_id = w.sensor_id
       AND epoch_ms(date_trunc('millisecond', approximate_arrival_timestamp)) >= event_time_millis)
