SELECT shard_id, sequence_number, e.sensor_id, w.event_time_millis AS previous_end_millis,
       event_count AS previous_count, {{deviations}}
FROM ({{events}}) e
JOIN ({{cold_path_minute_averages}}) w
  ON w.sensor_id = e.sensor_id AND w.event_time_millis = e.window_end_millis - 60000
