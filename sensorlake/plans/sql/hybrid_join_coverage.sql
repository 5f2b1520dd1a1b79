WITH sensors AS (
    SELECT sensor_id, count(*) FILTER (hot) AS reading_count, count(*) FILTER (NOT hot) AS window_count,
           lower(trim(sensor_id[:50], ' ')) AS plain_id
    FROM (SELECT sensor_id, true AS hot FROM stored_telemetry
          UNION ALL
          SELECT sensor_id, false FROM sensor_aggregates)
    GROUP BY sensor_id
),
guessed AS (
    SELECT *, CASE WHEN window_count = 0
                   THEN min(sensor_id) FILTER (window_count > 0) OVER (PARTITION BY plain_id) END AS likely_id
    FROM sensors
)
SELECT sensor_id, reading_count, window_count,
       CASE WHEN sensor_id IS NULL THEN 'no_id'
            WHEN reading_count = 0 THEN 'silent'
            WHEN window_count > 0 THEN 'matched'
            WHEN likely_id IS NOT NULL THEN 'misspelled'
            ELSE 'no_history' END AS status,
       likely_id
FROM guessed
