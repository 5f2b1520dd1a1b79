"""Freshness metrics for the materialized views against their 60-second refresh target."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, struct

from sensorlake.functions import clock
from sensorlake.operators import ordered
from sensorlake.schemas import HOT_VIEW, VIEW_REFRESHES_SCHEMA
from sensorlake.sources.datasets import load

REFRESH_TARGET_MS = 60 * clock.SECOND_MS

_VIEW_KEY = ["database_name", "schema_name", "view_name"]


def current_states(
    refreshes: DataFrame, view: str = HOT_VIEW, target_ms: int = REFRESH_TARGET_MS
) -> DataFrame:
    """Return the latest state of ``view`` per schema, with its age relative to the last refresh of any view."""
    latest_state = F.max(
        struct("last_refresh_time", "view_state", "refresh_type")
    ).alias("latest")
    reference_time = refreshes.agg(F.max("last_refresh_time")).scalar()
    age_ms = clock.millis_between(col("last_refresh_time"), reference_time).alias(
        "age_ms"
    )
    return (
        refreshes.filter(col("view_name") == view)
        .groupBy(_VIEW_KEY)
        .agg(latest_state)
        .select(*_VIEW_KEY, "latest.*")
        .select(*VIEW_REFRESHES_SCHEMA.names, age_ms)
        .withColumn("overdue", coalesce(col("age_ms") > target_ms, lit(True)))
    )


def punctuality(refreshes: DataFrame, target_ms: int = REFRESH_TARGET_MS) -> DataFrame:
    """Summarize the gaps between each view's consecutive refreshes against ``target_ms``."""
    refresh_times_df = refreshes.select(
        *_VIEW_KEY, clock.to_epoch_millis(col("last_refresh_time")).alias("millis")
    )
    prev_refresh_agg = {"previous": ordered.max_aggregate("millis")}
    gap_ms = col("millis") - col("previous")
    overdue_ms = F.sum(greatest(gap_ms - target_ms, lit(0)))
    return (
        ordered.with_running_totals(
            refresh_times_df.distinct(),
            _VIEW_KEY,
            ["millis"],
            prev_refresh_agg,
            include_current=False,
        )
        .groupBy(_VIEW_KEY)
        .agg(
            count("millis").alias("refresh_count"),
            count_if(gap_ms > target_ms).alias("late_refreshes"),
            overdue_ms.alias("overdue_ms"),
            F.max(gap_ms).alias("longest_gap_ms"),
            (1 - overdue_ms / F.sum(gap_ms)).alias("fresh_share"),
        )
    )


def view_refresh_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hot view's state, last refresh time and overdue flag in every database.

    Returns one row per database and schema. A view that was never refreshed has a null age and is overdue.
    """
    return current_states(load(spark, data_dir, "view_refreshes"))


def view_refresh_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and by how much each view missed its refresh target.

    Returns one row per view. ``fresh_share`` is the fraction of time during which its last refresh
    was at most 60 seconds old.
    """
    return punctuality(load(spark, data_dir, "view_refreshes"))
