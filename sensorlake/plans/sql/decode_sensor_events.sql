SELECT shard_id, sequence_number, sensor_id, temperature, humidity, air_quality_index, event_time_millis
FROM ({{events}})
