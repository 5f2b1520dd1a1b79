WITH readings AS (SELECT * FROM stored_telemetry)
SELECT shard_id, sequence_number, event_time_millis, time_source, window_end_millis
FROM ({{clock_times}})
