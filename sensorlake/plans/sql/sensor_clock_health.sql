WITH delays AS (
    SELECT sensor_id,
           CASE WHEN time_source <> 'arrival'
                THEN epoch_us(approximate_arrival_timestamp) // 1000 - event_time_millis END AS delay
    FROM ({{events}})
)
SELECT sensor_id, count(*) AS event_count,
       count(*) FILTER (delay IS NULL) AS unusable_events,
       count(*) FILTER (delay > 10000) AS slow_events,
       count(*) FILTER (delay < -10000) AS fast_events,
       min(delay) AS min_delay_ms,
       CASE WHEN 2 * unusable_events > event_count THEN 'unusable'
            WHEN 2 * slow_events > event_count THEN 'slow'
            WHEN 2 * fast_events > event_count THEN 'fast' ELSE 'ok' END AS status
FROM delays
GROUP BY sensor_id
