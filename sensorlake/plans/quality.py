"""Sensor data quality metrics computed from the hot view."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    percentile_approx,
    substring,
    to_date,
)

from sensorlake.functions.measures import MEASUREMENTS, is_finite, is_plausible
from sensorlake.operators import ordered
from sensorlake.operators.decode import SENSOR_ID_WIDTH
from sensorlake.operators.profiles import unpivot_measures
from sensorlake.schemas import ARRIVAL_COLUMN, LOG_SORT_KEY
from sensorlake.sources.datasets import load

MIN_STUCK_READINGS = 6
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 400


def daily_quality(view: DataFrame) -> DataFrame:
    """Return the failure count for each quality check and the clean fraction, per partition key and day."""
    sensor_id = col("sensor_id")
    failure_conditions = {
        "missing_id": sensor_id.isNull(),
        "wrong_id": sensor_id != substring("partition_key", 1, SENSOR_ID_WIDTH),
        "incomplete": reduce(operator.or_, map(isnull, MEASUREMENTS)),
        "out_of_range": ~reduce(operator.and_, map(is_plausible, MEASUREMENTS)),
    }
    is_clean = ~reduce(operator.or_, failure_conditions.values())
    return view.groupBy(
        "partition_key", to_date(ARRIVAL_COLUMN).alias("arrival_date")
    ).agg(
        count("*").alias("reading_count"),
        *(
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
        (count_if(is_clean) / count("*")).alias("clean_share"),
    )


def stuck_runs(view: DataFrame, min_readings: int = MIN_STUCK_READINGS) -> DataFrame:
    """Find each sensor's runs of at least ``min_readings`` identical temperatures in arrival order."""
    is_valid = col("sensor_id").isNotNull() & is_finite(col("temperature"))
    readings_df = view.filter(is_valid).select(
        "sensor_id", *LOG_SORT_KEY, "temperature"
    )
    runs_df = ordered.find_runs(
        ordered.partition_into_slices(readings_df, ["sensor_id"], LOG_SORT_KEY),
        ["sensor_id"],
        LOG_SORT_KEY,
        lambda prev, curr: prev["temperature"] == curr["temperature"],
        {},
        carry=["temperature"],
        min_length=min_readings,
    )
    return runs_df.select(
        "first.shard_id",
        "first.sequence_number",
        "sensor_id",
        "first.temperature",
        col("length").alias("reading_count"),
        col("first")[ARRIVAL_COLUMN].alias("first_arrival"),
        col("last")[ARRIVAL_COLUMN].alias("last_arrival"),
    )


def daily_quantiles(view: DataFrame) -> DataFrame:
    """Estimate p05, p50 and p95 per sensor, day and measure using mergeable quantile sketches."""
    group_keys = ["sensor_id", "arrival_date"]
    readings_df = unpivot_measures(
        view.filter(col("sensor_id").isNotNull()).withColumn(
            "arrival_date", to_date(ARRIVAL_COLUMN)
        ),
        group_keys,
        temperature="temperature",
        humidity="humidity",
        air_quality="air_quality_index",
    )
    quantiles = percentile_approx("reading", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY)
    return (
        readings_df.filter(is_finite(col("reading")))
        .groupBy(*group_keys, "measure")
        .agg(
            count("*").alias("value_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(["p05", "p50", "p95"])),
        )
    )


def sensor_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, out-of-range and mislabelled readings per device and day.

    A reading can fail several checks. ``clean_share`` is the fraction that passes all of them.
    """
    return daily_quality(load(spark, data_dir, "stored_telemetry"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck sensors that report exactly the same temperature six or more times in a row.

    Returns one row per run, keyed by its first record. Readings with a null or non-finite
    temperature don't interrupt a run.
    """
    return stuck_runs(load(spark, data_dir, "stored_telemetry"))


def reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's daily 5th, 50th and 95th percentiles, which are robust to outliers.

    Returns one row per sensor, arrival date and measure. Each estimate is an observed value.
    """
    return daily_quantiles(load(spark, data_dir, "stored_telemetry"))
