WITH minutes AS (
    SELECT floor((event_time_millis - 1) / 60000)::BIGINT * 60000 AS minute_start, count(*) AS windows
    FROM sensor_aggregates
    GROUP BY minute_start
)
SELECT lag(minute_start) OVER (ORDER BY minute_start) + 60000 AS start_millis, minute_start AS end_millis,
       (end_millis - start_millis) // 60000 AS missing_minutes,
       missing_minutes::DOUBLE * sum(windows) OVER (PARTITION BY floor(minute_start / 86400000)) / 1440
           AS expected_windows
FROM minutes
QUALIFY missing_minutes >= 15 AND expected_windows >= 50
