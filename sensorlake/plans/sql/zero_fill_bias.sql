SELECT sensor_id, window_end_millis, measure, count(*) AS event_count,
       count(*) - count(reading) AS unusable_count,
       avg(coalesce(reading, 0)) AS avg_with_zeros, avg(reading) AS avg_usable
FROM (SELECT *, unnest(['temperature', 'air_quality']) AS measure,
             unnest([usable_temperature, usable_index]) AS reading
      FROM ({{events}}))
GROUP BY ALL
HAVING unusable_count > 0
