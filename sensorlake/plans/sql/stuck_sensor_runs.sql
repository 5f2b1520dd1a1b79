WITH numbered AS (
    SELECT *, row_number() OVER (
               PARTITION BY sensor_id ORDER BY approximate_arrival_timestamp, sequence_number, shard_id) AS n
    FROM stored_telemetry
    WHERE sensor_id IS NOT NULL AND isfinite(temperature)
)
SELECT arg_min(shard_id, n) AS shard_id, arg_min(sequence_number, n) AS sequence_number, sensor_id,
       temperature, count(*) AS reading_count, min(approximate_arrival_timestamp) AS first_arrival,
       max(approximate_arrival_timestamp) AS last_arrival
FROM (SELECT *, n - row_number() OVER (PARTITION BY sensor_id, temperature ORDER BY n) AS run FROM numbered)
GROUP BY sensor_id, temperature, run
HAVING count(*) >= 6
