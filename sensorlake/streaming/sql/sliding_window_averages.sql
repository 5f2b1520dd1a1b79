WITH decoded AS ({{events}})
SELECT sensor_id, span_end AS window_end_millis, avg(temperature) AS avg_temperature,
       avg(humidity) AS avg_humidity, avg(air_quality_index) AS avg_air_quality,
       max(air_quality_index) AS max_air_quality, count(*) AS event_count
FROM (SELECT *, window_end_millis + 60000 * unnest(range(5)) AS span_end FROM decoded)
WHERE span_end <= (SELECT max(event_time_millis) - 10000 FROM decoded)
GROUP BY sensor_id, span_end
