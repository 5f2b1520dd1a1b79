"""Reconcile the hot view with the lakehouse table and detect gaps in time coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, lower, substring, trim, when

from sensorlake.functions import clock
from sensorlake.functions.evaluation import evaluate_once
from sensorlake.operators import ordered
from sensorlake.operators.decode import SENSOR_ID_WIDTH, with_event_time
from sensorlake.operators.lookup import join_lookup
from sensorlake.schemas import ARRIVAL_COLUMN
from sensorlake.session import materialize
from sensorlake.sources.datasets import load

MIN_OUTAGE_MINUTES = 15
MIN_OUTAGE_WINDOWS = 50


def count_differences(view: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Return the per-sensor minute windows with mismatched counts in the view's arrival time range."""
    to_micros = clock.epoch_micros
    min_arrival_us, max_arrival_us = view.agg(
        to_micros(F.min(ARRIVAL_COLUMN)), to_micros(F.max(ARRIVAL_COLUMN))
    ).first()
    window_end = col("window_end_millis")
    # Literal bounds enable predicate pushdown, so the scan skips the rest of the lakehouse table.
    in_range = (
        lit(False)
        if min_arrival_us is None
        else window_end.between(-(-min_arrival_us // 1000), max_arrival_us // 1000)
    )

    hot_df = with_event_time(view.filter(col("sensor_id").isNotNull())).select(
        "sensor_id",
        evaluate_once(clock.minute_end(col("event_time_millis"))).alias(
            "window_end_millis"
        ),
        lit(1).alias("hot"),
        lit(0).alias("cold"),
    )
    cold_df = (
        aggregates.filter("event_count > 0")
        .distinct()
        .select(
            substring("sensor_id", 1, SENSOR_ID_WIDTH).alias("sensor_id"),
            col("event_time_millis").alias("window_end_millis"),
            lit(0).alias("hot"),
            col("event_count").alias("cold"),
        )
    )
    mismatch_kind = (
        when(col("cold_count") == 0, "hot_only")
        .when(col("hot_count") == 0, "cold_only")
        .otherwise("count_differs")
    )
    return (
        hot_df.union(cold_df)
        .filter(in_range)
        .groupBy("sensor_id", window_end)
        .agg(F.sum("hot").alias("hot_count"), F.sum("cold").alias("cold_count"))
        .filter("hot_count <> cold_count")
        .withColumn("kind", mismatch_kind)
    )


def join_coverage(view: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Return each sensor ID's row counts on both sides of the hybrid join and its match status.

    The ``status`` is one of:

    * matched: the ID has both readings and windows.
    * silent: the ID has windows but no readings.
    * no_id: the readings have a null ID, usually because the view does not accept field aliases.
    * misspelled: the ID matches ``likely_id`` in the lakehouse except for case, padding or length.
    * no_history: the ID is not in the lakehouse.
    """
    readings_df = view.select("sensor_id", lit(True).alias("hot"))
    combined_df = readings_df.union(aggregates.select("sensor_id", lit(False)))
    sensor_counts_df = materialize(
        combined_df.groupBy("sensor_id").agg(
            count_if("hot").alias("reading_count"),
            count_if(~col("hot")).alias("window_count"),
            lower(trim(substring("sensor_id", 1, SENSOR_ID_WIDTH))).alias("plain_id"),
        )
    )
    known_ids_df = (
        sensor_counts_df.filter("window_count > 0")
        .groupBy("plain_id")
        .agg(F.min("sensor_id").alias("known_id"))
    )
    likely_id = when(col("window_count") == 0, col("known_id"))
    status = (
        when(col("sensor_id").isNull(), "no_id")
        .when(col("reading_count") == 0, "silent")
        .when(col("window_count") > 0, "matched")
        .when(likely_id.isNotNull(), "misspelled")
        .otherwise("no_history")
    )
    return join_lookup(sensor_counts_df, known_ids_df, ["plain_id"], "left").select(
        "sensor_id",
        "reading_count",
        "window_count",
        status.alias("status"),
        likely_id.alias("likely_id"),
    )


def outages(
    aggregates: DataFrame,
    min_minutes: int = MIN_OUTAGE_MINUTES,
    min_windows: int = MIN_OUTAGE_WINDOWS,
) -> DataFrame:
    """Find gaps of at least ``min_minutes`` in which no sensor has a window.

    Such gaps are common in a small fleet, so a gap is reported only if at least ``min_windows``
    were expected in it, based on the rate for the day on which data resumes.
    """
    minute_start = clock.window_period_start(
        col("event_time_millis"), clock.MINUTE_MS
    ).alias("end_millis")
    day_spec = Window.partitionBy(
        clock.floor_to_multiple(col("end_millis"), clock.DAY_MS)
    )
    minute_counts_df = (
        aggregates.groupBy(minute_start)
        .count()
        .withColumn("per_day", F.sum("count").over(day_spec))
    )
    gap_start_agg = {
        "start_millis": ordered.max_aggregate(col("end_millis") + clock.MINUTE_MS)
    }
    missing_minutes = expr(f"(end_millis - start_millis) div {clock.MINUTE_MS}")
    expected_windows = (
        missing_minutes.cast("double")
        * col("per_day")
        / (clock.DAY_MS // clock.MINUTE_MS)
    )
    return (
        ordered.with_running_totals(
            minute_counts_df, [], ["end_millis"], gap_start_agg, include_current=False
        )
        .select(
            "start_millis",
            "end_millis",
            missing_minutes.alias("missing_minutes"),
            expected_windows.alias("expected_windows"),
        )
        .filter(
            (col("missing_minutes") >= min_minutes)
            & (col("expected_windows") >= min_windows)
        )
    )


def hybrid_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sensors the hybrid query covers and why it drops the other sensors' readings.

    Returns one row per sensor ID in either table. See ``join_coverage`` for the status values.
    """
    return join_coverage(
        load(spark, data_dir, "stored_telemetry"),
        load(spark, data_dir, "sensor_aggregates"),
    )


def lakehouse_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cold-path outages of 15 minutes or longer that need a backfill.

    Returns one row per outage, from the end of the preceding window to the start of the next, with
    the expected number of windows. Gaps that are normal for a sparse fleet are excluded.
    """
    return outages(load(spark, data_dir, "sensor_aggregates"))


def hot_cold_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-sensor minute windows whose counts differ between the hot view and the lakehouse.

    Only the view's arrival time range is compared. ``kind`` is hot_only, cold_only or
    count_differs.
    """
    return count_differences(
        load(spark, data_dir, "stored_telemetry"),
        load(spark, data_dir, "sensor_aggregates"),
    )
