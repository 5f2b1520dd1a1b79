SELECT period_start,
       row_number() OVER (PARTITION BY period_start ORDER BY count(*) DESC, partition_key)::INTEGER AS place,
       partition_key, count(*) AS record_count,
       count(*) / sum(count(*)) OVER (PARTITION BY period_start) AS record_share, metric_sum
FROM ({{throughput_alarms}}) JOIN ({{records}}) ON date_trunc('minute', arrival) = period_start
WHERE alarm_name = 'telemetry-main-write-throughput-exceeded' AND state = 'ALARM'
GROUP BY period_start, partition_key, metric_sum
QUALIFY place <= 3
