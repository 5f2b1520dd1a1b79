WITH RECURSIVE passes AS (
    SELECT sensor_id, hour_start, sum(avg_temperature * event_count) / sum(event_count) AS cell,
           0::DOUBLE AS shift, 0 AS done
    FROM ({{sound_rows}})
    GROUP BY sensor_id, hour_start
    UNION ALL
    SELECT sensor_id, hour_start, cell, avg(cell - level) OVER (PARTITION BY sensor_id), done + 1
    FROM (SELECT *, avg(cell - shift) OVER (PARTITION BY hour_start) AS level FROM passes WHERE done < 10)
)
SELECT sensor_id, count(*) AS hour_count,
       CASE WHEN abs(max(shift)) < 1e-6 THEN 0 ELSE max(shift) END AS temperature_offset
FROM passes
WHERE done = 10
GROUP BY sensor_id
