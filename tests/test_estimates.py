"""Check sketches and models against error bounds, since their results are approximate."""

from bisect import bisect_left, bisect_right
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, second, when

from sensorlake.plans import (
    anomalies,
    clusters,
    forecast,
    imputation,
    lateness,
    quality,
    rollups,
)
from sensorlake.schemas import AGGREGATES_SCHEMA, ARRIVAL_COLUMN, RECORD_KEY, WINDOW_KEY
from sensorlake.sources.datasets import load
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.tables import create_df, millis, window

TEST_FROM_MILLIS = millis(forecast.TEST_SPLIT_START)


def _assert_quantiles(estimates, probabilities, sorted_values, tolerance):
    max_rank_error = tolerance * len(sorted_values) + 1
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - max_rank_error
            <= probability * len(sorted_values)
            <= max_rank + max_rank_error
        )


def test_ingest_delay_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    _, groups = run_sql(
        data_dir,
        """SELECT shard_id, date_trunc('hour', approximate_arrival_timestamp),
                  list_sort(list(epoch_us(approximate_arrival_timestamp) // 1000 - event_time_millis))
           FROM ({{events}}) WHERE time_source <> 'arrival' GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(lateness.ingest_delay_quantiles(spark, data_dir))
    }
    assert actual.keys() == {group[:2] for group in groups}
    for shard, hour, delays in groups:
        count, *quantiles, max_delay = actual[shard, hour]
        assert (count, max_delay) == (len(delays), delays[-1])
        _assert_quantiles(quantiles, (0.5, 0.95, 0.99), delays, 0.002)


def test_reading_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        """SELECT sensor_id, approximate_arrival_timestamp::DATE, measure, list_sort(list(reading))
           FROM (SELECT *, unnest(['temperature', 'humidity', 'air_quality']) AS measure,
                        unnest([temperature, humidity, air_quality_index]) AS reading
                 FROM stored_telemetry)
           WHERE sensor_id IS NOT NULL AND isfinite(reading) GROUP BY ALL""",
    )
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(quality.reading_quantiles(spark, data_dir))
    }
    assert actual.keys() == {group[:3] for group in groups}
    for *group_key, readings in groups:
        count, *quantiles = actual[tuple(group_key)]
        assert count == len(readings)
        _assert_quantiles(quantiles, (0.05, 0.5, 0.95), readings, 0.01)


def test_active_sensor_counts_are_within_five_percent(spark, data_dir):
    _, periods = run_sql(
        data_dir,
        """SELECT grain, floor((event_time_millis - 1) / span)::BIGINT * span, count(*),
                  count(DISTINCT sensor_id)
           FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain, unnest([3600000, 86400000, NULL]) AS span
                 FROM sensor_aggregates)
           GROUP BY ALL""",
    )
    periods = periods or [("all", None, 0, 0)]
    actual = {
        row[:3]: row[3]
        for row in collect_rows(rollups.active_sensor_counts(spark, data_dir))
    }
    assert actual.keys() == {period[:3] for period in periods}
    assert all(
        abs(actual[period[:3]] - period[3]) <= max(2, 0.05 * period[3])
        for period in periods
    )


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir):
    _, sensors = run_sql(
        data_dir,
        """SELECT sensor_id, list((shard_id, sequence_number, [temperature, humidity, air_quality_index]))
           FROM stored_telemetry
           WHERE sensor_id IS NOT NULL AND air_quality_index IS NOT NULL
             AND isfinite(temperature) AND isfinite(humidity)
           GROUP BY ALL""",
    )
    expected = []
    for sensor, readings in sensors:
        values = np.array([reading[-1] for reading in readings])
        training = values[
            ((values >= [15, 30, 0]) & (values <= [38, 90, 200])).all(axis=1)
        ]
        if len(training) >= 10:
            inv_covariance = np.linalg.inv(np.cov(training.T) + 0.01 * np.eye(3))
            for (*key, _), centered in zip(readings, values - training.mean(axis=0)):
                score = float(centered @ inv_covariance @ centered)
                expected.append((*key, sensor, len(training), score, score > 16.27))
    assert_same_rows(anomalies.multivariate_anomaly_scores(spark, data_dir), expected)


def _within_cluster_sum_of_squares(groups) -> float:
    return sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in groups if len(group)
    )


def test_clusters_assign_nearest_centroid_and_are_no_worse_than_quartile_split(
    spark, data_dir
):
    band_columns = ", ".join(
        f"coalesce(max(mean) FILTER (band = {band}), overall)" for band in range(4)
    )
    _, profiles = run_sql(
        data_dir,
        f"SELECT sensor_id, sum(mean * weight) / sum(weight) AS overall, {band_columns} "
        """FROM (SELECT sensor_id, (hour_start - day_start) // 21600000 AS band, sum(event_count) AS weight,
                        sum(avg_air_quality * event_count) / sum(event_count) AS mean
                 FROM ({{sound_rows}}) GROUP BY ALL)
           GROUP BY sensor_id""",
    )
    actual = collect_rows(clusters.sensor_profile_clusters(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in actual],
        [(sensor, *means) for sensor, _, *means in profiles],
    )
    if not actual:
        return
    actual.sort(key=lambda row: (sum(row[1:-1]), row[0]))
    points = np.array([row[1:-1] for row in actual])
    labels = np.array([row[-1] for row in actual])
    groups = {label: points[labels == label] for label in set(labels)}
    assert set(groups) <= {0, 1, 2, 3}
    distances = {
        label: ((points - group.mean(axis=0)) ** 2).sum(axis=1)
        for label, group in groups.items()
    }
    assigned_distances = np.array(
        [distances[label][i] for i, label in enumerate(labels)]
    )
    assert (
        assigned_distances <= np.min(list(distances.values()), axis=0)
    ).mean() >= 0.95
    assert (
        _within_cluster_sum_of_squares(groups.values())
        <= _within_cluster_sum_of_squares(np.array_split(points, 4)) + 1e-6
    )


def test_forecast_is_in_range_for_every_test_window_with_a_predecessor(spark, data_dir):
    _, expected = run_sql(
        data_dir,
        """WITH windows AS ({{sound_windows}})
           SELECT w.sensor_id, w.event_time_millis, w.avg_air_quality, p.avg_air_quality
           FROM windows w JOIN windows p
             ON w.sensor_id = p.sensor_id AND w.event_time_millis = p.event_time_millis + 60000"""
        f" WHERE w.event_time_millis >= {TEST_FROM_MILLIS}",
    )
    actual = collect_rows(forecast.air_quality_forecast(spark, data_dir))
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(0 <= row[-1] <= 200 for row in actual)


def test_forecast_outperforms_persistence_baseline(spark, sample_dir):
    rows = collect_rows(forecast.air_quality_forecast(spark, sample_dir))
    in_range = [row[-3:] for row in rows if 0 <= row[-3] <= 200]
    errors = [
        (abs(predicted - actual), abs(previous - actual))
        for actual, previous, predicted in in_range
    ]
    model_mae, baseline_mae = map(mean, zip(*errors))
    assert model_mae <= 0.95 * baseline_mae


def test_forecast_has_no_leakage_from_current_or_future_windows(spark):
    window_ends = [*range(-4 * 86_400, -4 * 86_400 + 1800, 60), *range(0, 600, 20)]

    def collect_forecasts_until(cutoff: int, future_aqi: float) -> list[tuple]:
        rows = [
            window("a", end, 20.0, end % 97.0 if end < cutoff else future_aqi)
            for end in window_ends
        ]
        forecast_df = forecast.backtest(create_df(spark, rows, AGGREGATES_SCHEMA))
        until_cutoff_df = forecast_df.filter(
            col("event_time_millis") <= window("a", cutoff)[-1]
        )
        return collect_rows(until_cutoff_df, *WINDOW_KEY, "predicted_air_quality")

    for seconds in (300, 320):
        assert_same_rows(
            collect_forecasts_until(seconds, 10.0),
            collect_forecasts_until(seconds, 190.0),
        )


def test_missing_invalid_and_held_out_temperatures_are_imputed_in_range(
    spark, data_dir
):
    _, expected = run_sql(
        data_dir,
        """SELECT shard_id, sequence_number, coalesce(temperature BETWEEN 15 AND 38, false) AS known,
                  CASE WHEN known THEN temperature END
           FROM stored_telemetry WHERE NOT known OR second(approximate_arrival_timestamp) % 10 = 0""",
    )
    actual = collect_rows(imputation.temperature_imputation(spark, data_dir))
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(15 <= row[-1] <= 38 for row in actual)


def test_imputation_halves_mean_baseline_error_without_holdout_leakage(
    spark, sample_dir
):
    telemetry_df = load(spark, sample_dir, "stored_telemetry")
    is_valid = col("temperature").between(15, 38)
    in_holdout = second(ARRIVAL_COLUMN) % 10 == 0
    training_mean = (
        telemetry_df.filter(is_valid & ~in_holdout).agg(avg("temperature")).first()[0]
    )
    rows = collect_rows(imputation.estimate_temperatures(telemetry_df))
    errors = [
        (abs(predicted - actual), abs(training_mean - actual))
        for *_, held_out, actual, predicted in rows
        if held_out
    ]
    model_mae, baseline_mae = map(mean, zip(*errors))
    assert model_mae <= 0.5 * baseline_mae

    perturbed_temperature = when(is_valid & in_holdout, 38.0).otherwise(
        telemetry_df.temperature
    )
    perturbed_df = telemetry_df.withColumn("temperature", perturbed_temperature)
    perturbed_rows = collect_rows(
        imputation.estimate_temperatures(perturbed_df),
        *RECORD_KEY,
        "estimated_temperature",
    )
    assert {row[:2]: row[-1] for row in perturbed_rows} == pytest.approx(
        {row[:2]: row[-1] for row in rows}
    )


def test_forecast_lag_features_span_gaps_of_any_length(spark):
    day = 86_400
    window_ends = [
        *range(60, 700, 60),
        3 * day - 60,
        3 * day,
        5 * day + 60,
        5 * day + 120,
        9 * day + 60,
        9 * day + 120,
    ]
    dense_last_minute = [10 * day - 60, *range(10 * day - 30, 10 * day + 1)]
    aqi_by_end = {
        end: float(i * 7 % 50) for i, end in enumerate(window_ends + dense_last_minute)
    }
    windows_df = create_df(
        spark,
        [window("a", end, air_quality=aqi) for end, aqi in aqi_by_end.items()],
        AGGREGATES_SCHEMA,
    )
    history = list(aqi_by_end.values())
    expected = [
        (
            window("a", end)[-1],
            aqi_by_end[end - 60],
            *(mean(history[:i][-lookback:]) for lookback in (1, 3, 10)),
        )
        for i, end in enumerate(aqi_by_end)
        if end - 60 in aqi_by_end
    ]
    features_df = forecast.with_recent_levels(windows_df)
    assert_same_rows(
        features_df.drop(
            "sensor_id", "actual_air_quality", "current_level", "borrowed"
        ),
        expected,
    )
