SELECT shard_id, sequence_number, sensor_id, numbers[1] AS battery,
       CASE WHEN json_type(payload, '$.firmware') = 'VARCHAR' THEN payload ->> 'firmware' END AS firmware,
       numbers[2] AS latitude, numbers[3] AS longitude
FROM (SELECT *, [CASE WHEN isfinite(n) THEN n END
                 FOR n IN [try_cast(member::VARCHAR AS DOUBLE)
                           FOR member IN json_extract(payload, ['$.battery', '$.gps.lat', '$.gps.lon'])]
                ] AS numbers
      FROM (SELECT *, try_cast(raw_payload AS JSON) AS payload FROM stored_telemetry))
