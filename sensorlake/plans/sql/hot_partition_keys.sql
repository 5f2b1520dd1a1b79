SELECT partition_key, count(*) AS estimated_deliveries,
       (SELECT count(*) FROM sensor_log) AS total_deliveries
FROM sensor_log
GROUP BY partition_key
HAVING count(*) * 100 >= (SELECT count(*) FROM sensor_log)
