WITH starts AS (
    SELECT shard_id, max(sequence_number) AS start_sequence
    FROM scan_states
    WHERE stream_name = 'telemetry-main' AND view_name = 'mv_street_panels'
    GROUP BY ALL
),
placed AS (
    SELECT *, coalesce(sequence_number > start_sequence, true) AS unread,
           arrival > max(arrival) OVER () - INTERVAL 24 HOURS AS kept
    FROM ({{records}}) LEFT JOIN starts USING (shard_id)
)
SELECT shard_id, start_sequence, count(*) FILTER (unread AND NOT kept) AS lost_records,
       count(*) FILTER (unread AND kept) AS read_records,
       coalesce(sum(bytes) FILTER (unread AND kept), 0)::BIGINT AS read_bytes,
       coalesce(max(sequence_number) FILTER (unread AND kept), start_sequence) AS end_sequence
FROM placed
GROUP BY shard_id, start_sequence
