SELECT stream_name, metric_name, date_trunc('minute', metric_time) AS period_start,
       stream_name || CASE WHEN metric_name LIKE 'Write%' THEN '-write' ELSE '-read' END
           || '-throughput-exceeded' AS alarm_name,
       sum(metric_value) AS metric_sum, CASE WHEN sum(metric_value) > 0 THEN 'ALARM' ELSE 'OK' END AS state
FROM (SELECT DISTINCT * FROM stream_metrics)
WHERE metric_name IN ('WriteProvisionedThroughputExceeded', 'ReadProvisionedThroughputExceeded')
  AND isfinite(metric_value)
GROUP BY ALL
