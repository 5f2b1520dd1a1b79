"""Sensor baseline profiles and z-score outlier detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp

from sensorlake.functions.measures import NOISE_THRESHOLD, is_finite
from sensorlake.operators.lookup import Lookup

MIN_WINDOWS = 5
Z_SCORE_THRESHOLD = 3.0


def unpivot_measures(
    df: DataFrame, id_columns: Sequence[str], **measure_columns: str
) -> DataFrame:
    """Unpivot each ``measure=column`` pair into rows of ``id_columns``, ``measure`` and ``reading``."""
    values = [
        col(column).cast("double").alias(measure)
        for measure, column in measure_columns.items()
    ]
    return df.select(*id_columns, *values).unpivot(
        list(id_columns), list(measure_columns), "measure", "reading"
    )


def build_sensor_profiles(windows_df: DataFrame, keys: Sequence[str]) -> Lookup:
    """Compute the mean (``expected``) and standard deviation (``spread``) of the window averages.

    Groups by ``keys`` and ``measure``, and drops groups with too few windows or near-zero variance.
    """
    profiles_df = (
        unpivot_measures(
            windows_df,
            keys,
            temperature="avg_temperature",
            air_quality="avg_air_quality",
        )
        .groupBy(*keys, "measure")
        .agg(
            avg("reading").alias("expected"),
            stddev_samp("reading").alias("spread"),
            count("*").alias("windows"),
        )
        .filter((col("windows") >= MIN_WINDOWS) & (col("spread") > NOISE_THRESHOLD))
        .drop("windows")
    )
    return Lookup(profiles_df, [*keys, "measure"])


def find_outliers(
    view_df: DataFrame,
    profiles: Lookup,
    id_columns: Sequence[str],
    z_threshold: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Return readings whose absolute ``z_score`` against their profile exceeds ``z_threshold``."""
    readings_df = unpivot_measures(
        view_df, id_columns, temperature="temperature", air_quality="air_quality_index"
    )
    return (
        profiles.attach_to(readings_df.filter(is_finite(col("reading"))))
        .withColumn("z_score", (col("reading") - col("expected")) / col("spread"))
        .filter(F.abs("z_score") > z_threshold)
    )
