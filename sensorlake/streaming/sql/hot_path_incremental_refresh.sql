WITH entries AS (
    SELECT shard_id, sequence_number, min(added_by) AS added_by
    FROM (SELECT shard_id, sequence_number, 0 AS added_by FROM stored_telemetry
          UNION ALL
          SELECT shard_id, sequence_number,
                 CASE WHEN approximate_arrival_timestamp < TIMESTAMP '2025-01-01 12:00:00' THEN 1 ELSE 2 END
          FROM ({{valid_records}}))
    GROUP BY ALL
)
SELECT refresh_number, shard_id, count(*) FILTER (added_by = refresh_number) AS rows_added,
       count(*) AS view_rows, max(sequence_number) AS last_sequence_number
FROM (SELECT *, unnest([1, 2, 3]) AS refresh_number FROM entries)
WHERE added_by <= refresh_number
GROUP BY ALL
