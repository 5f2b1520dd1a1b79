WITH stored_telemetry AS ({{hot_path_telemetry_view}}),
sensor_aggregates AS ({{cold_path_minute_averages}})
SELECT * FROM ({{hybrid_deviation_latest}})
