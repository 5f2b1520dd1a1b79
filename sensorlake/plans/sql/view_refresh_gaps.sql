WITH times AS (
    SELECT DISTINCT database_name, schema_name, view_name,
           epoch_ms(date_trunc('millisecond', last_refresh_time)) AS millis
    FROM view_refreshes
),
gaps AS (
    SELECT *, millis - lag(millis) OVER (
               PARTITION BY database_name, schema_name, view_name ORDER BY millis) AS gap
    FROM times
)
SELECT database_name, schema_name, view_name, count(millis) AS refresh_count,
       count(*) FILTER (gap > 60000) AS late_refreshes,
       sum(greatest(gap - 60000, 0))::BIGINT AS overdue_ms, max(gap) AS longest_gap_ms,
       1 - sum(greatest(gap - 60000, 0)) / sum(gap) AS fresh_share
FROM gaps
GROUP BY ALL
