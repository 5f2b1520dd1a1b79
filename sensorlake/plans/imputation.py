"""Impute missing temperatures as a more accurate alternative to zero-filling."""

import math
from statistics import mean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    lit,
    pmod,
    second,
    sin,
    when,
)

from sensorlake.functions import clock
from sensorlake.functions.measures import VALID_RANGES, clamp_to_range, is_plausible
from sensorlake.operators.lookup import join_lookup
from sensorlake.operators.regression import fit_linear_regression
from sensorlake.schemas import ARRIVAL_COLUMN, RECORD_KEY
from sensorlake.session import materialize
from sensorlake.sources.datasets import load

# Known temperatures arriving in every tenth second are held out for model evaluation.
HOLDOUT_INTERVAL_SECONDS = 10

# Grouping keys for the residual corrections, applied in order: site, hour (weather), and site-hour.
_CORRECTION_GROUP_KEYS = (["partition_key"], ["hour"], ["partition_key", "hour"])


def _feature_columns(epoch_millis: Column) -> list[Column]:
    """Return cyclical time-of-day features, plus each other measurement and its validity indicator."""
    angle = pmod(epoch_millis, lit(clock.DAY_MS)) * (math.tau / clock.DAY_MS)
    features = [
        trig_fn(angle * harmonic) for harmonic in (1, 2) for trig_fn in (sin, cos)
    ]
    for column_name in ("humidity", "air_quality_index"):
        is_usable = is_plausible(column_name)
        features += [
            when(is_usable, value).otherwise(0.0) for value in (col(column_name), 1.0)
        ]
    return features


def estimate_temperatures(view: DataFrame, hold_out: bool = True) -> DataFrame:
    """Impute the temperature of each row where it is missing, implausible or held out.

    The base prediction is a linear regression on the time of day and the other measurements. Each
    correction then adds its group's mean training residual, smoothed with one zero-valued
    pseudo-observation to shrink the correction for small groups.
    """
    arrival_millis = clock.to_epoch_millis(col(ARRIVAL_COLUMN))
    is_known = coalesce(is_plausible("temperature"), lit(False))
    is_held_out = (
        is_known
        & (second(ARRIVAL_COLUMN) % HOLDOUT_INTERVAL_SECONDS == 0)
        & lit(hold_out)
    )
    label = when(is_known & ~is_held_out, col("temperature"))

    midpoint = lit(mean(VALID_RANGES["temperature"]))
    base_prediction = fit_linear_regression(
        view.filter(label.isNotNull()),
        label,
        _feature_columns(arrival_millis),
        midpoint,
    )
    predictions = materialize(
        view.select(
            *RECORD_KEY,
            "partition_key",
            clock.floor_to_multiple(arrival_millis, clock.HOUR_MS).alias("hour"),
            is_held_out.alias("held_out"),
            when(is_held_out, col("temperature")).alias("actual_temperature"),
            label.alias("label"),
            base_prediction.alias("estimate"),
        )
    )
    estimate = col("estimate")
    correction = (F.sum(col("label") - estimate) / (count("label") + 1)).alias(
        "correction"
    )
    corrected_estimate = estimate + coalesce("correction", lit(0.0))
    for group_keys in _CORRECTION_GROUP_KEYS:
        predictions = join_lookup(
            predictions,
            predictions.groupBy(group_keys).agg(correction),
            group_keys,
            "left",
        )
        predictions = predictions.withColumn("estimate", corrected_estimate).drop(
            "correction"
        )
    return predictions.filter("label IS NULL").select(
        *RECORD_KEY,
        "held_out",
        "actual_temperature",
        clamp_to_range("temperature", estimate).alias("estimated_temperature"),
    )


def temperature_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the hot view's unknown temperatures, along with a holdout set of known ones for evaluation.

    Returns one row per estimate. Where ``held_out`` is true, ``actual_temperature`` is the ground
    truth that was excluded from training.
    """
    return estimate_temperatures(load(spark, data_dir, "stored_telemetry"))
