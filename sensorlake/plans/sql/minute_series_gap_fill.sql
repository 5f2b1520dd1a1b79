WITH windows AS (
    SELECT *, (lead(event_time_millis) OVER series - event_time_millis) // 60000 AS gap,
           lead(avg_temperature) OVER series - avg_temperature AS temperature_rise,
           lead(avg_air_quality) OVER series - avg_air_quality AS index_rise
    FROM ({{sound_windows}})
    WHERE event_time_millis % 60000 = 0
    WINDOW series AS (PARTITION BY sensor_id ORDER BY event_time_millis)
)
SELECT sensor_id, avg_temperature, avg_air_quality, event_count, event_time_millis, false AS interpolated
FROM windows
UNION ALL
SELECT sensor_id, avg_temperature + temperature_rise * step / gap,
       avg_air_quality + index_rise * step / gap, 0, event_time_millis + 60000 * step, true
FROM (SELECT *, unnest(range(1, gap)) AS step FROM windows WHERE gap <= 30)
