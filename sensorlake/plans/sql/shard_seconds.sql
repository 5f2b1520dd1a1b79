SELECT shard_id, date_trunc('minute', arrival) AS minute_start, date_trunc('second', arrival) AS second,
       count(*) AS records, sum(bytes)::BIGINT AS bytes
FROM ({{records}})
GROUP BY ALL
