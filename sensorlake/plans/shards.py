"""Shard capacity planning: skew, hot keys, write and read limits, resharding and retention."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import islice, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    try_divide,
)

from sensorlake.functions import clock, routing
from sensorlake.operators import ordered
from sensorlake.operators.records import (
    RETENTION,
    is_retained,
    get_latest_arrival,
    deduplicate_records,
    payload_bytes,
)
from sensorlake.schemas import ARRIVAL_COLUMN, LOG_SCHEMA, RECORD_KEY
from sensorlake.session import create_local_dataframe, materialize, new_scratch_path
from sensorlake.sources.datasets import load
from sensorlake.sources.lake import arrival_date_partitioning
from sensorlake.sources.table import Table

# Throughput limits per shard per second.
WRITE_LIMIT_RECORDS = 1000
WRITE_LIMIT_BYTES = 1024 * 1024
READ_LIMIT_BYTES = 2 * 1024 * 1024

CANDIDATE_SHARD_COUNTS = (2, 6, 16, 48)
PLANNED_SHARD_COUNT = 8
HOT_KEY_PERCENT = 1
# The cold, hot and raw paths each read every record.
CONSUMER_COUNT = 3

_LOAD_COLUMNS = ("key_count", "record_count", "payload_bytes")
_HASH_SPACE = 2**128
_BUCKETS_PER_SHARD = 64


def balance(log: DataFrame) -> DataFrame:
    """Return each shard's delivery, record, byte and key counts, record share and top partition key."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("deliveries", "record_count", "payload_bytes")
    ]
    top_key = F.min(struct(-col("record_count"), "partition_key"))
    shard_stats_df = materialize(
        log.groupBy(*RECORD_KEY, "partition_key", payload_bytes())
        .agg(count("*").alias("deliveries"), lit(1).alias("record_count"))
        .groupBy("shard_id", "partition_key")
        .agg(*sum_exprs)
        .groupBy("shard_id")
        .agg(
            *sum_exprs,
            count("*").alias("key_count"),
            top_key["partition_key"].alias("top_key"),
            F.max("record_count").alias("top_key_records"),
        )
    )
    record_share = (
        col("record_count") / shard_stats_df.agg(F.sum("record_count")).scalar()
    )
    return shard_stats_df.select(
        "shard_id",
        "deliveries",
        "record_count",
        "payload_bytes",
        "key_count",
        record_share.alias("record_share"),
        "top_key",
        "top_key_records",
    )


def heavy_keys(log: DataFrame, percent: float = HOT_KEY_PERCENT) -> DataFrame:
    """Return the partition keys that account for at least ``percent`` percent of deliveries.

    Counts are partially aggregated before the shuffle and the total comes from file footers, so
    no approximation is needed and ``estimated_deliveries`` is exact.
    """
    return (
        log.groupBy("partition_key")
        .agg(count("*").alias("estimated_deliveries"))
        .withColumn("total_deliveries", log.agg(count("*")).scalar())
        .filter(col("estimated_deliveries") * 100 >= col("total_deliveries") * percent)
    )


def _load_per_key(log: DataFrame) -> DataFrame:
    """Return each partition key's ``hash`` and the load it contributes to its shard."""
    return (
        deduplicate_records(log, "partition_key", payload_bytes())
        .groupBy("partition_key")
        .agg(
            routing.key_hash(col("partition_key")).alias("hash"),
            lit(1).alias("key_count"),
            count("*").alias("record_count"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
    )


def load_after_resharding(
    log: DataFrame, shard_counts: Sequence[int] = CANDIDATE_SHARD_COUNTS
) -> DataFrame:
    """Return key, record and byte counts per shard for each shard count, including empty shards."""
    shard_count_col = explode(lit(sorted(set(shard_counts)))).alias("shard_count")
    routed_df = (
        _load_per_key(log)
        .select(shard_count_col, "hash", *_LOAD_COLUMNS)
        .withColumn(
            "target_shard", routing.shard_for_hash(col("hash"), col("shard_count"))
        )
    )
    all_shards_df = (
        log.sparkSession.range(1, numPartitions=1)
        .select(shard_count_col, *(lit(0).alias(name) for name in _LOAD_COLUMNS))
        .withColumn("target_shard", explode(sequence(lit(0), col("shard_count") - 1)))
    )
    return (
        routed_df.unionByName(all_shards_df, allowMissingColumns=True)
        .groupBy("shard_count", "target_shard")
        .agg(*(F.sum(name).alias(name) for name in _LOAD_COLUMNS))
    )


def even_hash_ranges(
    log: DataFrame, shard_count: int = PLANNED_SHARD_COUNT
) -> DataFrame:
    """Split the hash space into ranges with similar record counts rather than equal widths.

    The ranges start at zero and cover the whole space. A key cannot be split, so a hot key gets its
    own shard and the other keys share the rest. With fewer keys than shards, some shards stay empty.
    """
    key_load_df = materialize(_load_per_key(log))
    total_records = key_load_df.agg(F.sum("record_count")).first()[0] or 1
    # Order keys by hash and aggregate them into a fixed number of buckets by their midpoint in the running count.
    bucket_id = floor(
        (col("so_far") - col("record_count") / 2)
        * (_BUCKETS_PER_SHARD * shard_count / total_records)
    )
    buckets = sorted(
        ordered.with_running_totals(
            key_load_df,
            [],
            ["hash", "partition_key"],
            {"so_far": ordered.sum_aggregate("record_count")},
        )
        .groupBy(bucket_id)
        .agg(
            F.min("hash").alias("hash"),
            *(F.sum(name).alias(name) for name in _LOAD_COLUMNS),
        )
        .collect()
    )
    splits = _find_balanced_splits(
        [bucket["record_count"] for bucket in buckets], shard_count
    )
    ranges = {
        int(buckets[first]["hash"], 16) if first else 0: buckets[first:end]
        for first, end in pairwise(splits)
    }
    unused_starts = (
        start
        for start in (0, *range(_HASH_SPACE - 1, _HASH_SPACE - shard_count, -1))
        if start not in ranges
    )
    ranges |= dict.fromkeys(islice(unused_starts, shard_count - len(ranges)), [])
    rows = [
        (
            shard,
            f"{start:032x}",
            *(sum(bucket[name] for bucket in ranges[start]) for name in _LOAD_COLUMNS),
        )
        for shard, start in enumerate(sorted(ranges))
    ]
    schema = "target_shard int, starting_hash string, " + ", ".join(
        f"{name} long" for name in _LOAD_COLUMNS
    )
    return create_local_dataframe(log.sparkSession, rows, schema).withColumn(
        "record_share", col("record_count") / total_records
    )


def _find_balanced_splits(loads: Sequence[int], max_segments: int) -> list[int]:
    """Return the boundaries of up to ``max_segments`` contiguous segments that minimize the sum of squared loads."""
    prefix_sums = np.cumsum([0, *loads], dtype=np.float64)
    cost, backpointers = np.where(np.arange(len(prefix_sums)) == 0, 0.0, np.inf), []
    for _ in range(min(max_segments, len(loads))):
        starts = [
            0,
            *(
                int(np.argmin(cost[:n] + (prefix_sums[n] - prefix_sums[:n]) ** 2))
                for n in range(1, len(prefix_sums))
            ),
        ]
        cost = np.append(
            np.inf, (cost[starts] + (prefix_sums - prefix_sums[starts]) ** 2)[1:]
        )
        backpointers.append(starts)
    splits = [len(loads)]
    for starts in reversed(backpointers):
        splits.insert(0, starts[splits[0]])
    return splits


def _group_throughput_by_minute(log: DataFrame) -> GroupedData:
    """Compute each shard's ``records`` and ``bytes`` per arrival second, grouped by shard and minute."""
    second = clock.floor_to_multiple(
        clock.to_epoch_millis(col(ARRIVAL_COLUMN)), clock.SECOND_MS
    ).alias("second")
    minute = clock.from_millis(
        clock.floor_to_multiple(col("second"), clock.MINUTE_MS)
    ).alias("minute_start")
    return (
        deduplicate_records(log, second, payload_bytes())
        .groupBy("shard_id", "second")
        .agg(count("*").alias("records"), F.sum("payload_bytes").alias("bytes"))
        .groupBy("shard_id", minute)
    )


def _sum_excess(amount: Column, limit: int) -> Column:
    return F.sum(greatest(amount - limit, lit(0)))


def write_peaks(
    log: DataFrame,
    limit_records: int = WRITE_LIMIT_RECORDS,
    limit_bytes: int = WRITE_LIMIT_BYTES,
) -> DataFrame:
    """Return the peak per-second write rate and total excess over the limits, per shard and minute."""
    return (
        _group_throughput_by_minute(log)
        .agg(
            F.sum("records").alias("record_count"),
            F.max("records").alias("peak_records"),
            F.max("bytes").alias("peak_bytes"),
            _sum_excess(col("records"), limit_records).alias("excess_records"),
            _sum_excess(col("bytes"), limit_bytes).alias("excess_bytes"),
        )
        .withColumn("exceeded", expr("excess_records > 0 OR excess_bytes > 0"))
    )


def read_peaks(
    log: DataFrame, consumers: int = CONSUMER_COUNT, limit_bytes: int = READ_LIMIT_BYTES
) -> DataFrame:
    """Return the read load per shard and minute, assuming ``consumers`` share one limit and do not lag.

    ``max_consumers`` is how many consumers the peak second could support, or null if it had no bytes.
    """
    read_bytes = col("bytes") * consumers
    return (
        _group_throughput_by_minute(log)
        .agg(
            F.sum(read_bytes).alias("read_bytes"),
            F.max(read_bytes).alias("peak_read_bytes"),
            _sum_excess(read_bytes, limit_bytes).alias("excess_bytes"),
            floor(try_divide(lit(limit_bytes), F.max("bytes"))).alias("max_consumers"),
        )
        .withColumn("exceeded", col("excess_bytes") > 0)
    )


def retained_log(spark: SparkSession, lake: str) -> Table:
    return Table(spark, f"{lake}/retained_log", LOG_SCHEMA, arrival_date_partitioning())


def apply_retention(
    log: DataFrame, retained_table: Table, retention: timedelta = RETENTION
) -> DataFrame:
    """Overwrite ``retained_table`` with unexpired records and return retained and expired counts per shard."""
    within_retention = is_retained(get_latest_arrival(log), retention)
    retained_table.overwrite(log.filter(within_retention).distinct())

    retained_df = retained_table.read().select(
        "shard_id", col("sequence_number").alias("kept_sequence")
    )
    expired_df = deduplicate_records(log.filter(~within_retention), payload_bytes())
    return (
        retained_df.unionByName(expired_df, allowMissingColumns=True)
        .groupBy("shard_id")
        .agg(
            count("kept_sequence").alias("kept_records"),
            count("payload_bytes").alias("expired_records"),
            coalesce(F.sum("payload_bytes"), lit(0)).alias("expired_bytes"),
            F.min("kept_sequence").alias("first_kept_sequence"),
        )
    )


def shard_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record skew across shards and each shard's top partition key.

    One row per shard. Only ``deliveries`` includes redelivered duplicates.
    """
    return balance(load(spark, data_dir, "sensor_log"))


def hot_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition keys with at least 1% of the traffic, enough to cause a hot shard.

    Duplicates and invalid payloads are counted too, since every delivery adds load to the shard.
    """
    return heavy_keys(load(spark, data_dir, "sensor_log"))


def reshard_key_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each shard's load after resharding the stream to 2, 6, 16 or 48 shards.

    Shards split the MD5 range of the partition keys evenly. One row per shard count and target shard,
    including empty shards.
    """
    return load_after_resharding(load(spark, data_dir, "sensor_log"))


def balanced_hash_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the starting hash keys that balance the load across eight shards.

    One row per shard, with its projected key, record and byte counts.
    """
    return even_hash_ranges(load(spark, data_dir, "sensor_log"))


def shard_write_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shard's peak write rate per minute with the limits of 1,000 records/s and 1 MiB/s.

    One row per shard and minute with arrivals. The excess columns sum the per-second amounts above
    each limit.
    """
    return write_peaks(load(spark, data_dir, "sensor_log"))


def shard_read_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shard's peak read rate per minute, with three consumers, with the 2 MiB/s limit.

    One row per shard and minute with arrivals, including the number of consumers that its peak second
    could support.
    """
    return read_peaks(load(spark, data_dir, "sensor_log"))


def log_retention_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the last 24 hours of the log and report retained and expired records per shard.

    Retention is measured from the log's latest arrival, so the result does not depend on when the
    job runs.
    """
    retained_table = retained_log(spark, new_scratch_path(spark, "lake"))
    return apply_retention(load(spark, data_dir, "sensor_log"), retained_table)
