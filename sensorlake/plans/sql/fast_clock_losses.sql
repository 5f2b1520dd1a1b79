WITH timed AS (
    SELECT *, approximate_arrival_timestamp AS arrival, epoch_us(arrival) // 1000 AS arrival_millis
    FROM ({{events}})
),
marked AS (
    SELECT *,
           max({'millis': event_time_millis, 'sensor': sensor_id, 'lead': event_time_millis - arrival_millis})
               OVER earlier AS newest,
           max(least(event_time_millis, arrival_millis)) OVER earlier AS newest_possible
    FROM timed
    WINDOW earlier AS (ORDER BY arrival, sequence_number, shard_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT newest.sensor AS sensor_id, max(newest.lead) AS max_lead_ms, count(*) AS dropped_events,
       count(DISTINCT marked.sensor_id) AS sensors_affected,
       min(arrival) AS first_drop, max(arrival) AS last_drop
FROM marked
WHERE window_end_millis <= newest.millis - 10000 AND window_end_millis > newest_possible - 10000
GROUP BY newest.sensor
