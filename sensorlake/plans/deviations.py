"""Compare each reading in the hot view with its sensor's history, producing one row per reading."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, lit, struct, when

from sensorlake.functions import clock
from sensorlake.functions.measures import deviation, is_finite
from sensorlake.operators import ordered
from sensorlake.operators.lookup import join_lookup
from sensorlake.operators.profiles import (
    unpivot_measures,
    find_outliers,
    build_sensor_profiles,
)
from sensorlake.operators.windows import (
    AVERAGE_COLUMNS,
    weighted_agg_exprs,
    sound_rows,
    sound_windows,
)
from sensorlake.schemas import ARRIVAL_COLUMN, RECORD_KEY
from sensorlake.sources.datasets import load

_READING_COLUMNS = [*RECORD_KEY, "sensor_id"]


def _deviation_columns() -> list[Column]:
    return [
        col("avg_temperature").alias("historical_avg_temp"),
        deviation(col("temperature"), col("avg_temperature")).alias("temp_deviation"),
        col("avg_air_quality").alias("historical_avg_aqi"),
        deviation(col("air_quality_index"), col("avg_air_quality")).alias(
            "aqi_deviation"
        ),
    ]


def against_baseline(view: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Compare each reading with its sensor's event-weighted historical mean, skipping sensors with no history."""
    baselines = sound_rows(aggregates).groupBy("sensor_id").agg(*weighted_agg_exprs())
    readings = view.select(*_READING_COLUMNS, "temperature", "air_quality_index")
    return join_lookup(readings, baselines, ["sensor_id"]).select(
        *_READING_COLUMNS,
        col("event_count").alias("history_events"),
        *_deviation_columns()
    )


def against_last_window(view: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Compare each reading with its sensor's latest window that had ended by its arrival time, if any.

    This as-of join avoids a range join: readings and windows are unioned into one timeline per
    sensor, and the latest window is forward-filled.
    """
    windows = sound_windows(aggregates).select(
        "sensor_id",
        col("event_time_millis").alias("millis"),
        struct(
            col("event_time_millis").alias("window_end_millis"), *AVERAGE_COLUMNS
        ).alias("window"),
    )
    readings = view.select(
        *_READING_COLUMNS,
        "temperature",
        "air_quality_index",
        clock.to_epoch_millis(col(ARRIVAL_COLUMN)).alias("millis")
    )
    # Window rows have a null record key and nulls sort first, so they precede readings with the same timestamp.
    timeline = ordered.with_running_totals(
        windows.unionByName(readings, allowMissingColumns=True),
        ["sensor_id"],
        ["millis", *RECORD_KEY],
        {"last_window": ordered.max_aggregate("window")},
    )
    return (
        timeline.filter(col("window").isNull())
        .select("*", "last_window.*")
        .select(*_READING_COLUMNS, "window_end_millis", *_deviation_columns())
    )


def rank_in_history(view: DataFrame, aggregates: DataFrame) -> DataFrame:
    """For each reading, count the lakehouse rows of its sensor that have a lower average.

    To avoid a many-to-many join, readings and averages are unioned and sorted by value, and the
    rank is a running count of the averages.
    """
    history = aggregates.filter(
        is_finite(col("avg_temperature")) & is_finite(col("avg_air_quality"))
    )
    window_counts = history.groupBy("sensor_id").agg(count("*").alias("window_count"))
    averages = (
        unpivot_measures(
            history,
            ["sensor_id"],
            temperature="avg_temperature",
            air_quality="avg_air_quality",
        )
        .groupBy("sensor_id", "measure", "reading")
        .agg(count("*").alias("windows"))
    )
    readings = unpivot_measures(
        view,
        _READING_COLUMNS,
        temperature="temperature",
        air_quality="air_quality_index",
    )
    # Readings have windows = 0, so they sort before an equal average and ties are not counted as lower.
    running_counts = ordered.with_running_totals(
        readings.withColumn("windows", lit(0)).unionByName(
            averages, allowMissingColumns=True
        ),
        ["sensor_id", "measure"],
        ["reading", "windows", *RECORD_KEY],
        {"below": ordered.sum_aggregate("windows")},
    )

    def count_below(measure: str) -> Column:
        is_usable = (col("measure") == measure) & is_finite(col("reading"))
        return F.max(when(is_usable, col("below")))

    ranks = (
        running_counts.filter("windows = 0")
        .groupBy(_READING_COLUMNS)
        .agg(
            count_below("temperature").alias("cooler_windows"),
            count_below("air_quality").alias("cleaner_windows"),
        )
    )
    return join_lookup(ranks, window_counts, ["sensor_id"]).select(
        *_READING_COLUMNS, "window_count", "cooler_windows", "cleaner_windows"
    )


def unusual_for_the_hour(view: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Return readings more than three standard deviations from their sensor's mean for that hour of day."""
    hour_of_day = clock.hour_of_window(col("event_time_millis"))
    windows = sound_windows(aggregates).withColumn("hour_of_day", hour_of_day)
    profiles = build_sensor_profiles(windows, ["sensor_id", "hour_of_day"])
    readings = view.withColumn("hour_of_day", hour(ARRIVAL_COLUMN))
    return find_outliers(readings, profiles, [*_READING_COLUMNS, "hour_of_day"]).select(
        *RECORD_KEY,
        "measure",
        "sensor_id",
        "hour_of_day",
        "reading",
        "expected",
        "spread",
        "z_score"
    )


def _load_view_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "stored_telemetry"), load(
        spark, data_dir, "sensor_aggregates"
    )


def deviation_from_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's deviation from its sensor's overall historical average.

    Returns one row per reading whose sensor has history, with deviations rounded to two decimals.
    """
    return against_baseline(*_load_view_and_history(spark, data_dir))


def deviation_from_last_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's deviation from its sensor's latest completed window as of its arrival.

    Returns one row per reading. The window columns are null if no window had ended yet.
    """
    return against_last_window(*_load_view_and_history(spark, data_dir))


def reading_rank_in_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reading, count its sensor's windows with a lower temperature and with a lower air quality index.

    This summarizes the full hybrid join without materializing it. Readings from sensors with no
    history are excluded.
    """
    return rank_in_history(*_load_view_and_history(spark, data_dir))


def hour_of_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings that are outliers for their sensor at that hour of day.

    Returns one row per reading and measure with an absolute z-score above 3. The hour must have at
    least five windows and non-zero variance.
    """
    return unusual_for_the_hour(*_load_view_and_history(spark, data_dir))
