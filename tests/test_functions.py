import hashlib
import math
from datetime import date, datetime

from pyspark.sql.functions import col, lit

from sensorlake.functions import clock, routing
from sensorlake.functions.measures import deviation
from sensorlake.operators.records import timestamp_literal
from tests.support.compare import collect_rows


def _evaluate_columns(spark, *columns):
    return list(collect_rows(spark.range(1).select(*columns))[0])


def test_to_epoch_millis_floors_before_and_after_epoch(spark):
    timestamps = [
        datetime(1970, 1, 1, 0, 0, 0, 1999),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime.max,
    ]
    actual = _evaluate_columns(
        spark, *(clock.to_epoch_millis(timestamp_literal(ts)) for ts in timestamps)
    )
    assert actual == [1, -1, clock.LAST_MS]


def test_minute_window_includes_start_and_excludes_end(spark):
    window_ends = _evaluate_columns(
        spark,
        *(clock.minute_end(lit(epoch_ms)) for epoch_ms in (-1, 0, 59_999, 60_000)),
    )
    assert window_ends == [0, 60_000, 60_000, 120_000]


def test_window_ending_at_midnight_covers_previous_day_but_is_partitioned_under_next(
    spark,
):
    midnight = lit(clock.DAY_MS)
    day_start = clock.window_period_start(midnight, clock.DAY_MS)
    columns = day_start, clock.hour_of_window(midnight), clock.utc_date(midnight)
    assert _evaluate_columns(spark, *columns) == [0, 23, date(1970, 1, 2)]


def test_time_functions_ignore_dst_gap_in_session_time_zone(spark):
    before_gap, in_gap = (
        timestamp_literal(datetime(2024, 10, 6, hour, 30)) for hour in (1, 2)
    )
    columns = clock.period_start(in_gap, clock.HOUR_MS), clock.millis_between(
        before_gap, in_gap
    )
    assert _evaluate_columns(spark, *columns) == [
        datetime(2024, 10, 6, 2),
        clock.HOUR_MS,
    ]


def test_deviation_rounds_half_away_from_zero_and_is_null_for_invalid_values(spark):
    cases = {20.005: 0.01, 19.995: -0.01, 20.0049994: 0.0, 20.0049996: 0.01}
    cases |= dict.fromkeys([1e12 + 20, -math.inf, math.nan, None])
    columns = (deviation(lit(reading).cast("double"), lit(20.0)) for reading in cases)
    assert _evaluate_columns(spark, *columns) == list(cases.values())


def test_shard_routing_matches_128_bit_arithmetic(spark):
    keys = ["", " a", "A", "ñandú", *map(str, range(200))]
    hashes = [int(hashlib.md5(key.encode()).hexdigest(), 16) for key in keys]
    hashed_df = spark.createDataFrame(zip(keys), "key string").select(
        routing.key_hash(col("key"))
    )
    assert [int(hex_digest, 16) for (hex_digest,) in collect_rows(hashed_df)] == hashes

    boundaries = [
        2**128 * shard // 6 + delta for shard in range(1, 6) for delta in (-1, 0, 1)
    ]
    cases = [
        (value, num_shards)
        for value in [*hashes, *boundaries, 2**128 - 1]
        for num_shards in (1, 6, 48, 100_000)
    ]
    cases_df = spark.createDataFrame(
        [(f"{value:032x}", num_shards) for value, num_shards in cases],
        "hash string, n int",
    )
    shards = collect_rows(
        cases_df.select(routing.shard_for_hash(col("hash"), col("n")))
    )
    assert shards == [(value * num_shards >> 128,) for value, num_shards in cases]
