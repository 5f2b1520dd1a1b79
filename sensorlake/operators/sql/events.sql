-- The cold path's events, each once.
WITH members AS ({{record_members}}),
fields AS (
    SELECT *, CASE name WHEN 'sensorId' THEN 'sensor_id'
                        WHEN 'airQualityIndex' THEN 'air_quality_index' ELSE name END AS field
    FROM members
    WHERE kind <> 'NULL'
    QUALIFY row_number() OVER (PARTITION BY shard_id, sequence_number, field ORDER BY name <> field) = 1
),
readings AS (
    SELECT shard_id, sequence_number, approximate_arrival_timestamp,
           max(label) FILTER (field = 'sensor_id') AS sensor_id,
           max(label) FILTER (field = 'timestamp') AS event_timestamp,
           max(number) FILTER (field = 'temperature') AS usable_temperature,
           max(number) FILTER (field = 'humidity') AS usable_humidity,
           max(try_cast(trunc(number) AS INTEGER)) FILTER (field = 'air_quality_index') AS usable_index
    FROM fields
    GROUP BY ALL
)
SELECT *, coalesce(usable_temperature, 0) AS temperature, coalesce(usable_humidity, 0) AS humidity,
       coalesce(usable_index, 0) AS air_quality_index
FROM ({{clock_times}})
WHERE sensor_id IS NOT NULL
