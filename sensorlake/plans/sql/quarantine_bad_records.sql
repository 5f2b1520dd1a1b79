SELECT shard_id, sequence_number,
       CASE WHEN try(decode(r.kinesis_data)) IS NULL THEN 'bad_utf8'
            WHEN v.text IS NULL THEN 'bad_json'
            WHEN json_type(v.text) <> 'OBJECT' THEN 'not_object'
            ELSE 'no_sensor_id' END AS error_type,
       year(arrival)::INTEGER AS year, bytes AS payload_bytes, v.text IS NOT NULL AS kept_by_view
FROM ({{records}}) r
ANTI JOIN ({{events}}) USING (shard_id, sequence_number)
LEFT JOIN ({{valid_records}}) v USING (shard_id, sequence_number)
