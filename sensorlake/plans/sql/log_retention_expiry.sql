SELECT shard_id, count(*) FILTER (kept) AS kept_records, count(*) FILTER (NOT kept) AS expired_records,
       coalesce(sum(bytes) FILTER (NOT kept), 0)::BIGINT AS expired_bytes,
       min(sequence_number) FILTER (kept) AS first_kept_sequence
FROM (SELECT *, arrival > max(arrival) OVER () - INTERVAL 24 HOURS AS kept FROM ({{records}}))
GROUP BY ALL
