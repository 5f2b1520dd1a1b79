-- Each log record once, valid or not.
SELECT *, approximate_arrival_timestamp AS arrival, octet_length(kinesis_data) AS bytes
FROM (SELECT DISTINCT * FROM sensor_log)
