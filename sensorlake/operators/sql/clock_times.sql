-- The rows of "readings" with the event time that their event_timestamp or their arrival gives.
SELECT *,
       regexp_replace(event_timestamp, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS clock,
       CASE WHEN regexp_full_match(clock, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN 'pattern'
            WHEN regexp_full_match(
                clock, '\d{4}-\d\d-\d\d[Tt]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?[Zz]')
            THEN 'iso'
            WHEN regexp_full_match(clock, '[+-]?\d+') THEN 'millis' END AS form,
       CASE WHEN form = 'millis' THEN try_cast(clock AS BIGINT)
            WHEN form IS NOT NULL
            THEN epoch_ms(try_cast(clock[1:10] || ' ' || clock[12:19] AS TIMESTAMP))
                 + rpad(regexp_extract(clock, '\.(\d{1,3})', 1), 3, '0')::BIGINT END AS told,
       CASE WHEN told BETWEEN 0 AND 253402300799999 THEN form ELSE 'arrival' END AS time_source,
       CASE WHEN time_source = 'arrival'
            THEN epoch_ms(date_trunc('millisecond', approximate_arrival_timestamp))
            ELSE told END AS event_time_millis,
       (event_time_millis // 60000 + 1) * 60000 AS window_end_millis
FROM readings
