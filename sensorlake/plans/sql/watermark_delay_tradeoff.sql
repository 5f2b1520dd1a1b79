WITH trials AS (SELECT *, unnest([0, 10, 30, 60, 300, 3600]) AS delay_seconds FROM ({{events_in_log_order}})),
windows AS (
    SELECT delay_seconds, sensor_id, window_end_millis, count(*) AS total,
           count(*) FILTER (window_end_millis <= newest_before - delay_seconds * 1000) AS late
    FROM trials
    GROUP BY ALL
)
SELECT delay_seconds, coalesce(sum(late), 0)::BIGINT AS late_events,
       coalesce(sum(late) / sum(total), 0) AS late_share,
       count(*) FILTER (late > 0) AS windows_affected, count(*) FILTER (late = total) AS windows_lost
FROM (SELECT unnest([0, 10, 30, 60, 300, 3600]) AS delay_seconds)
LEFT JOIN windows USING (delay_seconds)
GROUP BY ALL
