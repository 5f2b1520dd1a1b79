WITH checked AS (
    SELECT sensor_id, event_time_millis, count(*) AS row_count,
           count(*) > count(DISTINCT (avg_temperature, avg_air_quality, event_count)) AS repeated_row,
           count(DISTINCT (avg_temperature, avg_air_quality, event_count)) > 1 AS conflicting_rows,
           event_time_millis <= 0 OR event_time_millis % 60000 <> 0 AS unaligned_time,
           bool_or(event_count < 1) AS bad_count,
           bool_or(avg_temperature NOT BETWEEN 15 AND 38) AS temperature_range,
           bool_or(avg_air_quality NOT BETWEEN 0 AND 200) AS air_quality_range
    FROM sensor_aggregates
    GROUP BY sensor_id, event_time_millis
)
SELECT sensor_id, event_time_millis, violation, row_count
FROM checked UNPIVOT (applies FOR violation IN (
    repeated_row, conflicting_rows, unaligned_time, bad_count, temperature_range, air_quality_range))
WHERE applies
