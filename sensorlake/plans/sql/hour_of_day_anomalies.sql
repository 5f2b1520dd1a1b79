WITH profiles AS (
    SELECT sensor_id, hour_of_day, measure, avg(average) AS expected, stddev_samp(average) AS spread
    FROM ({{window_measures}})
    GROUP BY ALL
    HAVING count(*) >= 5 AND spread > 0.000001
),
readings AS (
    SELECT *, hour(approximate_arrival_timestamp) AS hour_of_day,
           unnest(['temperature', 'air_quality']) AS measure,
           unnest([temperature, air_quality_index]) AS reading
    FROM stored_telemetry
)
SELECT shard_id, sequence_number, measure, sensor_id, hour_of_day::INTEGER AS hour_of_day,
       reading, expected, spread, (reading - expected) / spread AS z_score
FROM readings JOIN profiles USING (sensor_id, hour_of_day, measure)
WHERE isfinite(reading) AND abs(z_score) > 3
