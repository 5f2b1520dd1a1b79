SELECT stream_name, metric_name, min(period_start) AS alarm_start,
       max(period_start) + INTERVAL 1 MINUTE AS alarm_end, count(*) AS alarm_minutes,
       sum(metric_sum) AS throttled_total, max(metric_sum) AS peak_sum
FROM (SELECT *, epoch_ms(period_start) // 60000
                - row_number() OVER (PARTITION BY stream_name, metric_name ORDER BY period_start) AS run
      FROM ({{throughput_alarms}})
      WHERE state = 'ALARM')
GROUP BY stream_name, metric_name, run
