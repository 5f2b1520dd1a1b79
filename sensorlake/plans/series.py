"""Per-sensor time series analysis: episode detection, trailing averages and gap filling.

All three partition by sensor and day, never by sensor alone, so the amount of data a task sorts
for one sensor does not grow with the length of the history.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lag,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from sensorlake.functions import clock
from sensorlake.operators import ordered
from sensorlake.operators.windows import AVERAGE_COLUMNS, bucket_by_day, sound_windows
from sensorlake.schemas import WINDOW_KEY
from sensorlake.sources.datasets import load

AIR_QUALITY_LIMIT = 100
MIN_EPISODE_WINDOWS = 3
MAX_GAP_MINUTES = 30


def bad_air_episodes(
    aggregates: DataFrame,
    limit: float = AIR_QUALITY_LIMIT,
    min_windows: int = MIN_EPISODE_WINDOWS,
) -> DataFrame:
    """Find each sensor's runs of at least ``min_windows`` consecutive minutes with AQI above ``limit``."""
    end_col = "event_time_millis"
    aqi = col("avg_air_quality")
    above_limit_df = sound_windows(aggregates).filter(F.round(aqi, 6) > limit)
    runs_df = ordered.find_runs(
        above_limit_df.withColumn(
            ordered.SLICE, clock.floor_to_multiple(col(end_col), clock.DAY_MS)
        ),
        ["sensor_id"],
        [end_col],
        lambda prev, curr: curr[end_col] - prev[end_col] <= clock.MINUTE_MS,
        {
            "peak_air_quality": ordered.max_aggregate(aqi),
            "index_sum": ordered.sum_aggregate(aqi * col("event_count")),
            "readings": ordered.sum_aggregate("event_count"),
        },
        min_length=min_windows,
    )
    return runs_df.select(
        "sensor_id",
        col("first")[end_col].alias("first_end_millis"),
        col("last")[end_col].alias("last_end_millis"),
        col("length").alias("window_count"),
        "peak_air_quality",
        (col("index_sum") / col("readings")).alias("avg_air_quality"),
    )


def trailing_averages(aggregates: DataFrame) -> DataFrame:
    """Compute per-sensor weighted averages over the trailing 24 hours for each window.

    The range is split into the current day up to this time of day and the previous day after it.
    This takes two running sums, one forward and one backward, whereas a sliding frame would re-sum
    a full day for every row. Nothing is subtracted, so an outlier affects only the ranges containing it.
    """
    event_count = col("event_count")
    is_prev_day = col("borrowed")
    sum_inputs = {
        "window_count": lit(1),
        "event_count": event_count,
        **{name: col(name) * event_count for name in AVERAGE_COLUMNS},
    }
    day_spec = Window.partitionBy("sensor_id", "day")
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    current_day_spec = day_spec.orderBy("time_of_day").rowsBetween(*running_frame)
    prev_day_spec = day_spec.orderBy(desc("time_of_day"), is_prev_day).rowsBetween(
        *running_frame
    )

    def trailing_sum(value: Column) -> Column:
        current_day_sum = F.sum(when(~is_prev_day, value)).over(current_day_spec)
        return current_day_sum + F.sum(when(is_prev_day, value).otherwise(0)).over(
            prev_day_spec
        )

    return (
        bucket_by_day(sound_windows(aggregates), clock.DAY_MS)
        .withColumn("time_of_day", pmod("event_time_millis", lit(clock.DAY_MS)))
        .select(
            *WINDOW_KEY,
            is_prev_day,
            *(trailing_sum(value).alias(name) for name, value in sum_inputs.items()),
        )
        .filter(~is_prev_day)
        .select(
            *WINDOW_KEY,
            "window_count",
            "event_count",
            (col("avg_temperature") / event_count).alias("trailing_temperature"),
            (col("avg_air_quality") / event_count).alias("trailing_air_quality"),
        )
    )


def filled_series(
    aggregates: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Return minute-aligned windows, linearly interpolated across gaps of up to ``max_gap_minutes``."""
    window_end = col("event_time_millis")
    minutes_back = col("minutes_back")
    day_spec = Window.partitionBy("sensor_id", "day").orderBy(window_end)
    gap_minutes = (
        (window_end - col("before.event_time_millis")) / clock.MINUTE_MS
    ).cast("int")

    def interpolate(name: str) -> Column:
        curr, prev = col(name), col(f"before.{name}")
        return (
            when(minutes_back == 0, curr)
            .otherwise(curr + (prev - curr) * minutes_back / gap_minutes)
            .alias(name)
        )

    aligned_df = sound_windows(aggregates.filter(window_end % clock.MINUTE_MS == 0))
    missing_minutes = when(gap_minutes <= max_gap_minutes, gap_minutes - 1).otherwise(0)
    return (
        bucket_by_day(aligned_df, max_gap_minutes * clock.MINUTE_MS)
        .withColumn("before", lag(struct(window_end, *AVERAGE_COLUMNS)).over(day_spec))
        .filter("NOT borrowed")
        .withColumn("minutes_back", explode(sequence(lit(0), missing_minutes)))
        .select(
            "sensor_id",
            *map(interpolate, AVERAGE_COLUMNS),
            when(minutes_back == 0, col("event_count"))
            .otherwise(0)
            .alias("event_count"),
            (window_end - minutes_back * clock.MINUTE_MS).alias("event_time_millis"),
            (minutes_back > 0).alias("interpolated"),
        )
    )


def air_quality_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of three or more consecutive minutes with a sensor's air quality index above 100.

    Returns one row per episode with its first and last window, peak and mean. A missing minute ends
    the episode.
    """
    return bad_air_episodes(load(spark, data_dir, "sensor_aggregates"))


def trailing_day_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every window with its sensor's 24-hour trailing averages as a moving baseline.

    The range includes the current window and is time-based, regardless of how many windows it contains.
    """
    return trailing_averages(load(spark, data_dir, "sensor_aggregates"))


def minute_series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's one-minute time series, interpolated across gaps of up to 30 minutes.

    Added rows are flagged as ``interpolated`` and have an event count of 0. Windows that don't end
    on a minute boundary are ignored.
    """
    return filled_series(load(spark, data_dir, "sensor_aggregates"))
