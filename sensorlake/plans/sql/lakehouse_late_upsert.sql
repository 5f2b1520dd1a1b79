SELECT sensor_id, sum(avg_temperature * n) / sum(n) AS avg_temperature,
       sum(avg_air_quality * n) / sum(n) AS avg_air_quality, sum(n)::BIGINT AS event_count,
       event_time_millis,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM (SELECT sensor_id, event_time_millis, avg_temperature, avg_air_quality, event_count AS n, false AS is_new
      FROM ({{sound_windows}})
      UNION ALL
      SELECT sensor_id, window_end_millis, temperature, air_quality_index, 1, true FROM ({{events}}))
GROUP BY ALL
