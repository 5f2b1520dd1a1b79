"""Range checks and arithmetic for measurements and their averages."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when

# Inclusive ranges for a healthy sensor, in degrees Celsius, percent and index points respectively.
VALID_RANGES = {
    "temperature": (15.0, 38.0),
    "humidity": (30.0, 90.0),
    "air_quality_index": (0.0, 200.0),
}
MEASUREMENTS = tuple(VALID_RANGES)

# Statistics smaller than this are floating-point noise.
NOISE_THRESHOLD = 1e-6

_DEVIATION_LIMIT = 1e12


def is_finite(value: Column) -> Column:
    """Return false for positive or negative infinity and for NaN, which Spark sorts above infinity."""
    return F.abs(value.cast("double")) < math.inf


def is_plausible(measurement: str, value: Column | None = None) -> Column:
    """Check whether ``value`` (by default, the ``measurement`` column) is in the measurement's valid range."""
    return (col(measurement) if value is None else value).between(
        *VALID_RANGES[measurement]
    )


def clamp_to_range(measurement: str, value: Column) -> Column:
    """Clamp ``value`` to the measurement's valid range."""
    low, high = VALID_RANGES[measurement]
    return least(greatest(value, lit(low)), lit(high))


def deviation(reading: Column, average: Column, decimals: int = 2) -> Column:
    """Return ``reading - average`` rounded half away from zero; null if it is non-finite or too large.

    Casting to six decimal places first makes 20.005 - 20 an exact tie despite floating-point error.
    """
    difference = reading - average
    decimal_difference = when(F.abs(difference) < _DEVIATION_LIMIT, difference).cast(
        "decimal(19,6)"
    )
    return F.round(decimal_difference, decimals).cast("double")


def weighted_mean(average_col: str) -> Column:
    """Aggregate a column of averages into an overall mean, weighted by ``event_count``."""
    return F.sum(col(average_col) * col("event_count")) / F.sum("event_count")


def suppress_noise(value: Column) -> Column:
    return when(F.abs(value) < NOISE_THRESHOLD, 0.0).otherwise(value)
