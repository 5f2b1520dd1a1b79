-- The top-level members of every record that is a JSON object, with their typed forms.
SELECT shard_id, sequence_number, partition_key, approximate_arrival_timestamp,
       m.key AS name, m.type AS kind, m.value ->> '$' AS content,
       CASE WHEN kind IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN content END AS label,
       CASE WHEN regexp_full_match(content, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
             AND isfinite(try_cast(content AS DOUBLE))
            THEN try_cast(content AS DOUBLE) END AS number,
       CASE WHEN regexp_full_match(content, '-?(0|[1-9]\d*)')
            THEN try_cast(content AS INTEGER) END AS whole
FROM ({{valid_records}}) r, json_each(CASE WHEN try(json_type(r.text)) = 'OBJECT' THEN r.text END) m
QUALIFY row_number() OVER (PARTITION BY shard_id, sequence_number, m.key ORDER BY m.id DESC) = 1
