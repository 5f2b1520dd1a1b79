SELECT year(arrival)::INTEGER AS year, strftime(arrival, 'ingesta/year=%Y/') AS folder,
       count(*) AS record_count, sum(bytes)::BIGINT AS landed_bytes
FROM ({{records}})
GROUP BY ALL
