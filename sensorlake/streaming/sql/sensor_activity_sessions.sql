WITH pauses AS (
    SELECT *, arrival - lag(arrival) OVER (PARTITION BY partition_key ORDER BY arrival) AS pause
    FROM ({{records}})
)
SELECT partition_key, min(arrival) AS first_arrival, max(arrival) AS last_arrival,
       count(*) AS record_count, sum(bytes)::BIGINT AS payload_bytes
FROM (SELECT *, count(*) FILTER (pause > INTERVAL 60 SECONDS)
                OVER (PARTITION BY partition_key ORDER BY arrival) AS session
      FROM pauses)
GROUP BY partition_key, session
HAVING last_arrival + INTERVAL 60 SECONDS < (SELECT max(approximate_arrival_timestamp) FROM sensor_log)
