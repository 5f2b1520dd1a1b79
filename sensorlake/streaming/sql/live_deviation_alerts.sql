WITH baselines AS (
    SELECT sensor_id, measure, avg(average) AS expected, stddev_samp(average) AS spread
    FROM ({{window_measures}})
    GROUP BY ALL
    HAVING count(*) >= 5 AND spread > 0.000001
)
SELECT shard_id, sequence_number, measure, sensor_id, reading, expected,
       (reading - expected) / spread AS z_score
FROM (SELECT *, unnest(['temperature', 'air_quality']) AS measure,
             unnest([temperature, air_quality_index]) AS reading
      FROM ({{hot_path_telemetry_view}}))
JOIN baselines USING (sensor_id, measure)
WHERE abs(z_score) > 3
