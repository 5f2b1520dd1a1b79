SELECT database_name, schema_name, view_name, refresh_type, view_state, last_refresh_time,
       (epoch_us(newest) - epoch_us(last_refresh_time)) // 1000 AS age_ms,
       coalesce(age_ms > 60000, true) AS overdue
FROM (SELECT *, max(last_refresh_time) OVER () AS newest FROM view_refreshes)
WHERE view_name = 'mv_sensor_telemetry_stream'
QUALIFY row_number() OVER (
    PARTITION BY database_name, schema_name
    ORDER BY last_refresh_time DESC NULLS LAST, view_state DESC NULLS LAST, refresh_type DESC NULLS LAST) = 1
