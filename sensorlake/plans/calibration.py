"""Temperature probe calibration: robust baselines, constant offsets and drift detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, regr_slope, stddev_pop

from sensorlake.functions import clock
from sensorlake.functions.measures import is_plausible, weighted_mean, suppress_noise
from sensorlake.operators import ordered
from sensorlake.operators.lookup import Lookup, join_lookup
from sensorlake.operators.windows import sound_rows, sound_windows
from sensorlake.session import cached, materialize, partition_count
from sensorlake.sources.datasets import load

CLIP_DEVIATIONS = 3
MAX_CLIP_ITERATIONS = 10
OFFSET_FIT_ITERATIONS = 10
MIN_DRIFT_HOURS = 5

# Prevents floating-point error from clipping values that are all identical.
_CLIP_TOLERANCE = 1e-9


def clipped_baselines(aggregates: DataFrame) -> DataFrame:
    """Compute each sensor's mean and standard deviation after iteratively removing outlier windows."""
    values_df = sound_windows(aggregates).select(
        "sensor_id", col("avg_temperature").alias("value")
    )
    return _sigma_clip(materialize(values_df)).select(
        "sensor_id",
        "window_count",
        "kept_count",
        col("passes").cast("int").alias("rounds"),
        col("mean").alias("baseline"),
        suppress_noise(col("spread")).alias("spread"),
    )


def _sigma_clip(values_df: DataFrame) -> DataFrame:
    """Sigma-clip with one aggregation per iteration. A sensor's inliers form an interval, so two bounds identify them."""
    value = col("value")
    summary_aggs = [
        count("*").alias("kept_count"),
        avg(value).alias("mean"),
        stddev_pop(value).alias("spread"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]
    is_outlier = (
        F.abs(value - col("mean")) > CLIP_DEVIATIONS * col("spread") + _CLIP_TOLERANCE
    )
    initial_aggs = count("*").alias("window_count"), lit(0).alias("passes")
    pass_count = F.max("passes") + (count("*") < F.max("kept_count")).cast("int")

    state = Lookup(
        values_df.groupBy("sensor_id").agg(*initial_aggs, *summary_aggs), ["sensor_id"]
    )
    for iteration in range(1, MAX_CLIP_ITERATIONS + 1):
        inliers_df = state.attach_to(values_df).filter(
            value.between(col("low"), col("high")) & ~is_outlier
        )
        state = Lookup(
            inliers_df.groupBy("sensor_id", "window_count").agg(
                pass_count.alias("passes"), *summary_aggs
            ),
            ["sensor_id"],
        )
        if state.rows.filter(col("passes") == iteration).isEmpty():
            break
    return state.rows.drop("low", "high")


def _hourly_sensor_means(df: DataFrame) -> DataFrame:
    """Compute each sensor's hourly mean temperature as ``cell``."""
    hour = clock.window_period_start(col("event_time_millis"), clock.HOUR_MS).alias(
        "hour"
    )
    return df.groupBy("sensor_id", hour).agg(
        weighted_mean("avg_temperature").alias("cell")
    )


def fleet_offsets(
    aggregates: DataFrame, passes: int = OFFSET_FIT_ITERATIONS
) -> DataFrame:
    """Fit ``hourly mean = hourly fleet level + sensor offset`` by alternating least squares.

    A sensor has at most one row per hour, so the time range bounds its window partition. The rows
    are partitioned by sensor once, so each iteration shuffles only the partial sums per hour.
    """
    hourly_mean = col("cell")
    offset = col("offset")
    updated_offset = avg(hourly_mean - col("level")).over(
        Window.partitionBy("sensor_id")
    )
    level = avg(hourly_mean - offset).alias("level")
    summary_aggs = count("*").alias("hour_count"), suppress_noise(F.max(offset)).alias(
        "temperature_offset"
    )

    hourly_df = materialize(_hourly_sensor_means(sound_rows(aggregates)))
    partitioned_df = hourly_df.repartition(
        partition_count(hourly_df), "sensor_id"
    ).sortWithinPartitions("sensor_id")
    with cached(partitioned_df) as cached_df:
        fitted_df, level_lookup = cached_df.withColumn("offset", lit(0.0)), None
        for _ in range(passes):
            levels_df = fitted_df.groupBy("hour").agg(level)
            level_lookup = (
                level_lookup.renewed(levels_df)
                if level_lookup
                else Lookup(levels_df, ["hour"])
            )
            fitted_df = level_lookup.attach_to(cached_df).withColumn(
                "offset", updated_offset
            )
        return materialize(fitted_df.groupBy("sensor_id").agg(*summary_aggs))


def _hourly_medians(hourly_df: DataFrame) -> DataFrame:
    """Compute exact hourly medians by rank. Spark's built-in median would collect an hour's values in one task."""
    ranked_df = ordered.with_running_totals(
        hourly_df, ["hour"], ["cell", "sensor_id"], {"rank": ordered.count_aggregate()}
    )
    return (
        join_lookup(ranked_df, hourly_df.groupBy("hour").count(), ["hour"])
        .filter((col("rank") * 2 - col("count")).between(0, 2))
        .groupBy("hour")
        .agg(avg("cell").alias("median"))
    )


def fleet_drift(aggregates: DataFrame, min_hours: int = MIN_DRIFT_HOURS) -> DataFrame:
    """Fit a least-squares trend to each sensor's hourly residuals from the fleet median."""
    is_valid = (col("event_count") > 0) & is_plausible(
        "temperature", col("avg_temperature")
    )
    hourly_df = materialize(
        _hourly_sensor_means(aggregates.filter(is_valid).distinct())
    )
    residual = col("cell") - col("median")
    return (
        join_lookup(hourly_df, _hourly_medians(hourly_df), ["hour"])
        .groupBy("sensor_id")
        .agg(
            count("*").alias("hour_count"),
            suppress_noise(regr_slope(residual, col("hour") / clock.DAY_MS)).alias(
                "drift_per_day"
            ),
            suppress_noise(avg(residual)).alias("mean_residual"),
        )
        .filter(col("hour_count") >= min_hours)
    )


def clipped_sensor_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's temperature baseline with up to ten iterations of three-sigma clipping.

    Returns one row per sensor with the mean and standard deviation of the remaining windows, and
    the number of iterations that removed outliers.
    """
    return clipped_baselines(load(spark, data_dir, "sensor_aggregates"))


def sensor_offset_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's constant offset from the fleet, controlling for the hours it reports in.

    Returns one row per sensor with the offset in degrees, after ten iterations of alternately
    fitting hourly levels and sensor offsets.
    """
    return fleet_offsets(load(spark, data_dir, "sensor_aggregates"))


def temperature_drift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each probe's drift relative to the fleet, in degrees per day.

    Returns one row per sensor that reported in at least five hours. The hourly fleet median is
    subtracted to remove weather effects.
    """
    return fleet_drift(load(spark, data_dir, "sensor_aggregates"))
