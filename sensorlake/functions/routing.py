"""Hash-based routing of partition keys to log shards."""

from pyspark.sql import Column
from pyspark.sql.functions import conv, format_string, lit, md5, shiftright, substring


def key_hash(partition_key: Column) -> Column:
    """Return the 128-bit MD5 hash of the partition key as 32 hex digits."""
    return md5(partition_key.cast("binary"))


def shard_for_hash(hash_hex: Column, shard_count: Column) -> Column:
    """Return the index of the shard whose hash range contains ``hash_hex``, assuming equal ranges.

    This computes ``hash * shard_count >> 128``. The product overflows every Spark type, so the hash is
    multiplied as four 32-bit words, least significant first; the final carry is the shard index.
    """
    carry = lit(0)
    for position in (25, 17, 9, 1):
        word = conv(substring(hash_hex, position, 8), 16, 10).cast("long")
        carry = shiftright(word * shard_count + carry, 32)
    return carry.cast("int")


def shard_name(shard: Column) -> Column:
    return format_string("shardId-%012d", shard)
