-- The view's payloads take the place of the log, so that they are decoded by the cold path's rules.
WITH sensor_log AS (
    SELECT approximate_arrival_timestamp, partition_key, shard_id, sequence_number,
           encode(raw_payload) AS kinesis_data
    FROM stored_telemetry
),
recounted AS (
    SELECT sensor_id, avg(temperature) AS avg_temperature, avg(air_quality_index) AS avg_air_quality,
           count(*) AS event_count, window_end_millis AS event_time_millis
    FROM ({{events}})
    GROUP BY sensor_id, window_end_millis
)
SELECT recounted.*, coalesce(kept.event_count, 0) AS stored_count
FROM recounted LEFT JOIN ({{sound_windows}}) kept USING (sensor_id, event_time_millis)
WHERE recounted.event_count > stored_count
  AND event_time_millis - 60000
      >= (SELECT epoch_us(min(approximate_arrival_timestamp)) // 1000 FROM stored_telemetry)
  AND event_time_millis <= (SELECT max(event_time_millis) FROM sensor_aggregates)
