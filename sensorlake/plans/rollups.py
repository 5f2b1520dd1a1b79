"""Hourly and daily lakehouse rollups: averages, air quality rankings and active sensor counts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from sensorlake.functions import clock
from sensorlake.functions.measures import weighted_mean
from sensorlake.operators.windows import (
    AVERAGE_COLUMNS,
    weighted_agg_exprs,
    sound_rows,
    sound_windows,
)
from sensorlake.schemas import AGGREGATES_SCHEMA, optional, required
from sensorlake.session import new_scratch_path
from sensorlake.sources.datasets import load
from sensorlake.sources.table import Table

ROLLUP_SCHEMA = StructType(
    [
        required("grain", StringType()),
        required("period_start_millis", LongType()),
        optional("sensor_id", StringType()),
        required("window_count", LongType()),
        *(AGGREGATES_SCHEMA[name] for name in ("event_count", *AVERAGE_COLUMNS)),
    ]
)
HOURLY_ACTIVITY_SCHEMA = StructType(
    [
        required("period_start_millis", LongType()),
        required("row_count", LongType()),
        required("sensors", BinaryType()),
    ]
)
# 2^14 registers per sketch: a standard error of 0.8% in at most 16 KiB.
_HLL_LG_CONFIG_K = 14


def _date_partitioned_table(
    spark: SparkSession, path: str, schema: StructType
) -> Table:
    return Table(
        spark, path, schema, {"period_date": clock.utc_date(col("period_start_millis"))}
    )


def rollup_table(spark: SparkSession, lake: str) -> Table:
    return _date_partitioned_table(spark, f"{lake}/sensor_rollup", ROLLUP_SCHEMA)


def activity_table(spark: SparkSession, lake: str) -> Table:
    return _date_partitioned_table(
        spark, f"{lake}/hourly_activity", HOURLY_ACTIVITY_SCHEMA
    )


def _period_start(period_ms: int, name: str) -> Column:
    return clock.window_period_start(col("event_time_millis"), period_ms).alias(name)


def _explode_grains(**period_starts: Column) -> Column:
    """Generate one (``grain``, ``period_start_millis``) row for each ``grain=start`` argument."""
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start_millis"))
        for grain, start in period_starts.items()
    )
    return inline(array(*periods))


def roll_up(aggregates: DataFrame) -> DataFrame:
    """Compute hourly and daily weighted averages per sensor and for the fleet (null ``sensor_id``).

    Windows are pre-aggregated by sensor and hour, and all four levels are derived from that result.
    """
    hour_start = col("hour")
    return (
        sound_windows(aggregates)
        .groupBy("sensor_id", _period_start(clock.HOUR_MS, "hour"))
        .agg(F.count("*").alias("window_count"), *weighted_agg_exprs())
        .select(
            "*",
            _explode_grains(
                hour=hour_start, day=clock.floor_to_multiple(hour_start, clock.DAY_MS)
            ),
        )
        .withColumn("sensor_id", explode(array("sensor_id", lit(None))))
        .groupBy("grain", "period_start_millis", "sensor_id")
        .agg(F.sum("window_count").alias("window_count"), *weighted_agg_exprs())
        .select(ROLLUP_SCHEMA.names)
    )


def worst_air(aggregates: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top ``count`` sensors by air quality index, with the fleet average."""
    mean_aqi = weighted_mean("avg_air_quality")
    daily_df = (
        sound_rows(aggregates)
        .groupBy(_period_start(clock.DAY_MS, "day_start_millis"), "sensor_id")
        .agg(
            F.sum("event_count").alias("event_count"), mean_aqi.alias("avg_air_quality")
        )
    )
    fleet_df = daily_df.groupBy("day_start_millis").agg(
        mean_aqi.alias("fleet_air_quality")
    )
    # Round to six decimals so floating-point summation order doesn't break ties between equal means.
    rank_spec = Window.partitionBy("day_start_millis").orderBy(
        F.round("avg_air_quality", 6).desc(), "sensor_id"
    )
    rank = row_number().over(rank_spec).alias("place")
    return (
        daily_df.select(
            "day_start_millis", rank, "sensor_id", "event_count", "avg_air_quality"
        )
        .filter(col("place") <= count)
        .join(fleet_df, "day_start_millis")
    )


def hourly_activity(aggregates: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of sensor IDs for each hour."""
    # Hash the IDs first: the sketch would ignore the empty string, which is a valid ID.
    sensor_sketch = hll_sketch_agg(xxhash64("sensor_id"), _HLL_LG_CONFIG_K)
    return aggregates.groupBy(_period_start(clock.HOUR_MS, "period_start_millis")).agg(
        F.count("*").alias("row_count"), sensor_sketch.alias("sensors")
    )


def active_sensors(activity: DataFrame) -> DataFrame:
    """Roll up ``hourly_activity`` into hourly, daily and overall row counts and distinct sensor estimates."""
    agg_exprs = [
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sensors")).alias("active_sensors"),
    ]
    hour_start = col("period_start_millis")
    periods_df = (
        activity.select(
            _explode_grains(
                hour=hour_start, day=clock.floor_to_multiple(hour_start, clock.DAY_MS)
            ),
            "row_count",
            "sensors",
        )
        .groupBy("grain", "period_start_millis")
        .agg(*agg_exprs)
    )
    return periods_df.union(activity.agg(lit("all"), lit(None), *agg_exprs))


def write_summaries(
    aggregates: DataFrame, lake: str, since: datetime | None = None
) -> None:
    """Overwrite the rollup and sensor sketch partitions for all days, or from the day of ``since`` onward."""
    if since:
        day_start_ms = (since - clock.EPOCH).days * clock.DAY_MS
        aggregates = aggregates.filter(col("event_time_millis") > day_start_ms)
    rollup_table(aggregates.sparkSession, lake).replace_partitions(roll_up(aggregates))
    activity_table(aggregates.sparkSession, lake).replace_partitions(
        hourly_activity(aggregates)
    )


def lakehouse_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return hourly and daily averages, per sensor and for the fleet.

    Averages are weighted by event count. Fleet-level rows have a null ``sensor_id``.
    """
    table = rollup_table(spark, new_scratch_path(spark, "lake"))
    table.replace_partitions(roll_up(load(spark, data_dir, "sensor_aggregates")))
    return table.read()


def daily_worst_air_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten sensors with the worst air quality on each day, with the fleet average.

    Sensors are ranked by daily weighted mean air quality index, with ties broken by ID.
    """
    return worst_air(load(spark, data_dir, "sensor_aggregates"))


def active_sensor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly sketches and use them to estimate distinct sensors per hour, per day and overall.

    ``row_count`` is exact, and ``active_sensors`` has a standard error of under 1%.
    """
    table = activity_table(spark, new_scratch_path(spark, "lake"))
    table.replace_partitions(
        hourly_activity(load(spark, data_dir, "sensor_aggregates"))
    )
    return active_sensors(table.read())
