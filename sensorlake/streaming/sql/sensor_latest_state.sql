SELECT sensor_id, event_time_millis, temperature, humidity, air_quality_index, shard_id, sequence_number
FROM ({{events}})
QUALIFY row_number() OVER (
    PARTITION BY sensor_id
    ORDER BY event_time_millis DESC, approximate_arrival_timestamp DESC, sequence_number DESC, shard_id DESC) = 1
