WITH halves AS (
    SELECT partition_key, bytes, unnest([2, 6, 16, 48]) AS shard_count,
           ('0x' || md5(partition_key)[1:16])::UBIGINT::HUGEINT AS high,
           ('0x' || md5(partition_key)[17:32])::UBIGINT::HUGEINT AS low
    FROM ({{records}})
),
routed AS (
    SELECT *, ((high * shard_count + ((low * shard_count) >> 64)) >> 64)::INTEGER AS target_shard FROM halves
),
shards AS (
    SELECT shard_count, unnest(range(shard_count))::INTEGER AS target_shard
    FROM (SELECT unnest([2, 6, 16, 48]) AS shard_count)
)
SELECT shard_count, target_shard, count(DISTINCT partition_key) AS key_count,
       count(partition_key) AS record_count, coalesce(sum(bytes), 0)::BIGINT AS payload_bytes
FROM shards LEFT JOIN routed USING (shard_count, target_shard)
GROUP BY ALL
