WITH daily AS (
    SELECT day_start, sensor_id, sum(event_count) AS n, sum(avg_air_quality * event_count) AS total
    FROM ({{sound_rows}})
    GROUP BY ALL
)
SELECT day_start AS day_start_millis,
       row_number() OVER (PARTITION BY day_start ORDER BY round(total / n, 6) DESC, sensor_id)::INTEGER AS place,
       sensor_id, n::BIGINT AS event_count, total / n AS avg_air_quality,
       sum(total) OVER (PARTITION BY day_start) / sum(n) OVER (PARTITION BY day_start) AS fleet_air_quality
FROM daily
QUALIFY place <= 10
