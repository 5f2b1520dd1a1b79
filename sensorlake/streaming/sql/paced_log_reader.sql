WITH timed AS (
    SELECT *, max(arrival) OVER (PARTITION BY shard_id ORDER BY sequence_number) AS due FROM ({{records}})
),
placed AS (
    SELECT *, row_number() OVER (ORDER BY due, sequence_number, shard_id) - 1 AS place,
           (count(*) OVER () + 4) // 5 AS batch_limit
    FROM timed
)
SELECT (place // batch_limit + 1)::INTEGER AS batch_number, shard_id,
       min(sequence_number) AS first_sequence, max(sequence_number) AS last_sequence,
       count(*) AS record_count, sum(bytes)::BIGINT AS payload_bytes, max(due) AS last_due
FROM placed
GROUP BY batch_number, shard_id
