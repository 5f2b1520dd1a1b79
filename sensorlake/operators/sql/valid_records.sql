-- Each log record once, if its payload is exactly one strict JSON value.
-- json_valid alone would also take NaN, Infinity and trailing commas.
SELECT *
FROM (SELECT DISTINCT *, try(decode(kinesis_data)) AS text FROM sensor_log)
WHERE json_valid(text)
  AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
