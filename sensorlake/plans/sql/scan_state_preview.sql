SELECT stream_name, view_name, shard_id, record_time, sequence_number, status
FROM scan_states
ORDER BY record_time DESC, stream_name DESC, view_name DESC, shard_id DESC,
         sequence_number DESC NULLS LAST, status DESC NULLS LAST
LIMIT 10
