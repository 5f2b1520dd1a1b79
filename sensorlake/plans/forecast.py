"""Forecast each sensor's air quality one minute ahead."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from sensorlake.functions import clock
from sensorlake.functions.measures import clamp_to_range, is_plausible
from sensorlake.operators.regression import fit_linear_regression
from sensorlake.operators.windows import sound_windows
from sensorlake.schemas import WINDOW_KEY
from sensorlake.session import materialize
from sensorlake.sources.datasets import load

TEST_SPLIT_START = datetime(2024, 12, 30)
LOOK_BACK_WINDOWS = (1, 3, 10)
# The last ten windows can span days. A moving average over this interval lets the model account for staleness.
CURRENT_SPAN_MS = 30 * clock.MINUTE_MS


def _with_lookback_rows(windows: DataFrame) -> DataFrame:
    """Add a ``day`` column and copy lookback rows, flagged as ``borrowed``, into each sensor-day partition.

    The lookback rows are the sensor's last windows before that day, regardless of age, plus those
    within ``CURRENT_SPAN_MS`` of its start. This lets each task sort a single sensor-day instead of
    the sensor's full history.
    """
    window_end = col("event_time_millis")
    max_lookback = max(LOOK_BACK_WINDOWS)
    windows_with_day = materialize(
        windows.drop("avg_temperature").withColumn(
            "day", clock.floor_to_multiple(window_end, clock.DAY_MS)
        )
    )
    recency_rank = row_number().over(
        Window.partitionBy("sensor_id", "day").orderBy(window_end.desc())
    )
    daily_tails = (
        windows_with_day.withColumn("place", recency_rank)
        .filter(
            (col("place") <= max_lookback)
            | (window_end >= col("day") + clock.DAY_MS - CURRENT_SPAN_MS)
        )
        .groupBy("sensor_id", "day")
        .agg(
            collect_list(struct(window_end, "avg_air_quality", "event_count")).alias(
                "tail"
            )
        )
    )
    prior_days_spec = (
        Window.partitionBy("sensor_id").orderBy("day").rowsBetween(-max_lookback, -1)
    )
    lookback_array = F.filter(
        sort_array(flatten(collect_list("tail").over(prior_days_spec)), asc=False),
        lambda window, i: (i < max_lookback)
        | (window["event_time_millis"] >= col("day") - CURRENT_SPAN_MS),
    )
    lookback_rows = daily_tails.withColumn("needed", lookback_array).select(
        "sensor_id", "day", inline("needed")
    )
    return windows_with_day.withColumn("borrowed", lit(False)).unionByName(
        lookback_rows.withColumn("borrowed", lit(True))
    )


def with_recent_levels(windows: DataFrame) -> DataFrame:
    """Return the windows that directly follow another, with a moving average ("level") for each lookback.

    Averages are weighted by event count and use only plausible windows, so that error values do not
    skew the forecast. An average is null if its lookback has no plausible windows.
    """
    aqi = col("avg_air_quality")
    event_count = col("event_count")
    weight = when(is_plausible("air_quality_index", aqi), event_count)
    sensor_day_spec = Window.partitionBy("sensor_id", "day").orderBy(
        "event_time_millis"
    )

    def moving_average(frame: WindowSpec) -> Column:
        return F.sum(aqi * weight).over(frame) / F.sum(weight).over(frame)

    previous_minute_spec = sensor_day_spec.rangeBetween(
        -clock.MINUTE_MS, -clock.MINUTE_MS
    )
    return (
        _with_lookback_rows(windows)
        .select(
            *WINDOW_KEY,
            aqi.alias("actual_air_quality"),
            F.max(aqi).over(previous_minute_spec).alias("previous_air_quality"),
            *(
                moving_average(sensor_day_spec.rowsBetween(-lookback, -1)).alias(
                    f"level_{lookback}"
                )
                for lookback in LOOK_BACK_WINDOWS
            ),
            moving_average(sensor_day_spec.rangeBetween(-CURRENT_SPAN_MS, -1)).alias(
                "current_level"
            ),
            "borrowed",
        )
        .filter("NOT borrowed AND previous_air_quality IS NOT NULL")
    )


def backtest(
    aggregates: DataFrame, test_from: datetime = TEST_SPLIT_START
) -> DataFrame:
    """Train on the windows ending before ``test_from`` and forecast the remaining ones.

    The model is a linear regression on the sensor's moving averages over its last 1, 3 and 10
    windows and over the last 30 minutes.
    """
    windows = materialize(with_recent_levels(sound_windows(aggregates)))
    feature_names = [
        "current_level",
        *(f"level_{lookback}" for lookback in LOOK_BACK_WINDOWS),
    ]
    fallback = clamp_to_range("air_quality_index", col("previous_air_quality"))
    features = [
        coalesce(*feature_names[i:], fallback) for i in range(len(feature_names))
    ]

    actual = col("actual_air_quality")
    is_train = col("event_time_millis") < (test_from - clock.EPOCH) // timedelta(
        milliseconds=1
    )
    training_set = windows.filter(is_train & is_plausible("air_quality_index", actual))
    prediction = fit_linear_regression(
        training_set, actual, features, default=features[1]
    )
    return windows.filter(~is_train).select(
        *WINDOW_KEY,
        actual,
        "previous_air_quality",
        clamp_to_range("air_quality_index", prediction).alias("predicted_air_quality"),
    )


def air_quality_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute-ahead forecasts from 2024-12-30 onward, with the actual and previous values.

    The model is trained only on earlier windows. Returns one row per window that directly follows another.
    """
    return backtest(load(spark, data_dir, "sensor_aggregates"))
