"""Consumer lag and record visibility latency for the log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from sensorlake.functions import clock
from sensorlake.operators import ordered
from sensorlake.operators.records import RETENTION, deduplicate_records
from sensorlake.plans.refreshes import REFRESH_TARGET_MS
from sensorlake.schemas import ARRIVAL_COLUMN, HOT_VIEW, MAIN_STREAM
from sensorlake.session import materialize
from sensorlake.sources.datasets import load

# The lag report cross joins views with shards. The join is split into this many hash buckets, so that
# neither side has to be collected or broadcast.
_VIEW_BLOCKS = 64


def filter_scan_states(
    scan_states: DataFrame, stream: str, view: str | None = None
) -> DataFrame:
    """Filter scan state reports to one stream and, optionally, one view."""
    reports_df = scan_states.filter(col("stream_name") == stream)
    return reports_df if view is None else reports_df.filter(col("view_name") == view)


def latest_reports(scan_states: DataFrame, count: int = 10) -> DataFrame:
    sort_columns = [
        "record_time",
        "stream_name",
        "view_name",
        "shard_id",
        "sequence_number",
        "status",
    ]
    return scan_states.orderBy(*map(desc, sort_columns)).limit(count)


def _latest_positions(
    reports_df: DataFrame, views_df: DataFrame, log: DataFrame
) -> DataFrame:
    """Return the position and latest status per view and shard, or nulls if never reported."""
    shards_df = reports_df.select("shard_id").union(log.select("shard_id")).distinct()
    view_shard_pairs_df = views_df.withColumn(
        "block", pmod(F.hash("view_name"), lit(_VIEW_BLOCKS))
    ).join(
        shards_df.withColumn("block", explode(sequence(lit(0), lit(_VIEW_BLOCKS - 1)))),
        "block",
    )
    return (
        reports_df.unionByName(view_shard_pairs_df, allowMissingColumns=True)
        .groupBy("view_name", "shard_id")
        .agg(
            F.max("sequence_number").alias("position"),
            F.max(struct("record_time", "status"))["status"].alias("status"),
        )
    )


def _with_backlog(positions_df: DataFrame, log: DataFrame) -> DataFrame:
    """Add the count of ``records`` after each position and their ``oldest`` arrival, scanning each shard in reverse."""
    records_df = deduplicate_records(log, ARRIVAL_COLUMN).withColumnRenamed(
        "sequence_number", "position"
    )
    backlog_aggs = {
        "records": ordered.sum_aggregate(isnotnull(ARRIVAL_COLUMN).cast("int")),
        "oldest": ordered.least(ARRIVAL_COLUMN),
    }
    # Position rows have a null arrival and nulls sort first, so the backlog excludes the record at that position.
    combined_df = positions_df.unionByName(records_df, allowMissingColumns=True)
    return ordered.with_running_totals(
        combined_df,
        ["shard_id"],
        [desc_nulls_last("position"), ARRIVAL_COLUMN],
        backlog_aggs,
    )


def scan_lag(
    scan_states: DataFrame,
    log: DataFrame,
    stream: str = MAIN_STREAM,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Compute consumer lag per view and shard: the number of unread records and the age of the oldest."""
    reports_df = filter_scan_states(scan_states, stream)
    views_df = reports_df.select("view_name").distinct()
    latest_arrival = log.agg(F.max(ARRIVAL_COLUMN)).scalar()
    return (
        _with_backlog(materialize(_latest_positions(reports_df, views_df, log)), log)
        .filter(col("view_name").isNotNull())
        .select(
            "view_name",
            "shard_id",
            col("position").alias("sequence_number"),
            "status",
            coalesce("records", lit(0)).alias("unread_records"),
            coalesce(clock.millis_between(col("oldest"), latest_arrival), lit(0)).alias(
                "lag_ms"
            ),
        )
        .withColumn(
            "past_retention", col("lag_ms") >= retention // timedelta(milliseconds=1)
        )
    )


def visibility_delays(
    scan_states: DataFrame,
    log: DataFrame,
    stream: str = MAIN_STREAM,
    view: str = HOT_VIEW,
    target_ms: int = REFRESH_TARGET_MS,
) -> DataFrame:
    """Summarize the latency from a record's arrival to the first report covering it, per shard and arrival hour.

    Computes a running minimum of the report time over each shard in descending sequence order.
    """
    reports_df = (
        filter_scan_states(scan_states, stream, view)
        .filter(col("sequence_number").isNotNull())
        .groupBy("shard_id", "sequence_number")
        .agg(F.min("record_time").alias("record_time"))
    )
    # Reports have a null arrival and nulls sort first, so each covers the record with the same sequence number.
    combined_df = ordered.with_running_totals(
        deduplicate_records(log, ARRIVAL_COLUMN).unionByName(
            reports_df, allowMissingColumns=True
        ),
        ["shard_id"],
        [desc("sequence_number"), ARRIVAL_COLUMN],
        {"read_time": ordered.least("record_time")},
    )
    arrival = col(ARRIVAL_COLUMN)
    read_time = col("read_time")
    delay = when(read_time < arrival, 0).otherwise(
        clock.millis_between(arrival, read_time)
    )
    return (
        combined_df.filter(arrival.isNotNull())
        .withColumn("delay", delay)
        .groupBy(
            "shard_id", clock.period_start(arrival, clock.HOUR_MS).alias("hour_start")
        )
        .agg(
            F.count("*").alias("record_count"),
            count_if(read_time.isNull()).alias("unread_records"),
            count_if(col("delay") <= target_ms).alias("within_target"),
            avg("delay").alias("avg_delay_ms"),
            F.max("delay").alias("max_delay_ms"),
        )
    )


def scan_state_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest shard position reports, to confirm that consumers are reading."""
    return latest_reports(load(spark, data_dir, "scan_states"))


def shard_scan_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each view's position and backlog per shard, and whether its lag has reached the retention period.

    Returns one row per view and shard of the main stream, including shards the view has never
    reported on. ``lag_ms`` is the time from the oldest unread arrival to the log's latest arrival.
    """
    return scan_lag(
        load(spark, data_dir, "scan_states"), load(spark, data_dir, "sensor_log")
    )


def record_visibility_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hot path latency, from a record's arrival until the view reports having read it.

    Returns one row per shard and arrival hour, with counts of unread records and of records read
    within 60 seconds.
    """
    return visibility_delays(
        load(spark, data_dir, "scan_states"), load(spark, data_dir, "sensor_log")
    )
