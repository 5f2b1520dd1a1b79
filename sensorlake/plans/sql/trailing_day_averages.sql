SELECT sensor_id, event_time_millis, count(*) OVER span AS window_count,
       (sum(n) OVER span)::BIGINT AS event_count,
       sum(avg_temperature * n) OVER span / sum(n) OVER span AS trailing_temperature,
       sum(avg_air_quality * n) OVER span / sum(n) OVER span AS trailing_air_quality
FROM (SELECT *, event_count AS n FROM ({{sound_windows}}))
WINDOW span AS (
    PARTITION BY sensor_id ORDER BY event_time_millis RANGE BETWEEN 86399999 PRECEDING AND CURRENT ROW)
