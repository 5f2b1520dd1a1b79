SELECT sensor_id, event_timestamp, temperature, humidity, air_quality_index,
       approximate_arrival_timestamp, shard_id, sequence_number
FROM stored_telemetry
ORDER BY approximate_arrival_timestamp DESC, sequence_number DESC, shard_id DESC
LIMIT 10
