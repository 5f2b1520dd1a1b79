SELECT name AS attribute,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS record_count, count(DISTINCT partition_key) AS key_count,
       min(approximate_arrival_timestamp) AS first_seen,
       max(approximate_arrival_timestamp) AS last_seen,
       name IN ('sensor_id', 'timestamp', 'temperature', 'humidity', 'air_quality_index') AS in_view
FROM ({{record_members}})
GROUP BY ALL
