SELECT shard_id, sequence_number, sensor_id, event_time_millis, window_end_millis,
       newest_before - 10000 AS watermark_millis
FROM ({{events_in_log_order}})
WHERE window_end_millis <= watermark_millis
