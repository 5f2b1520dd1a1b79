SELECT grain, period_start_millis, sensor_id, count(*) AS window_count, sum(n)::BIGINT AS event_count,
       sum(avg_temperature * n) / sum(n) AS avg_temperature,
       sum(avg_air_quality * n) / sum(n) AS avg_air_quality
FROM (SELECT *, event_count AS n, unnest(['hour', 'day']) AS grain,
             unnest([hour_start, day_start]) AS period_start_millis
      FROM ({{sound_windows}}))
GROUP BY grain, period_start_millis, ROLLUP (sensor_id)
