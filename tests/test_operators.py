"""Tests that the skew-aware operators match their naive equivalents and spread hot keys across tasks."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, expr, lit, spark_partition_id

from sensorlake.operators import ordered
from sensorlake.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from tests.support.compare import assert_same_rows, collect_rows

NUM_TASKS = 12


@pytest.fixture
def wide(spark):
    """Return a session with many small shuffle partitions and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", NUM_TASKS)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def _generate_series(num_rows: int) -> list[tuple]:
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["a", "b", "", None]
    return [
        (rng.choice(keys), time, rng.choice([1] * 9 + [-2, 5, None]))
        for time in range(num_rows)
    ]


def _largest_task_share(df) -> float:
    counts = [
        count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("include_current", [True, False])
def test_running_totals_match_window_functions(wide, keys, include_current):
    df = wide.createDataFrame(
        _generate_series(600), "key string, time long, value long"
    )
    aggs = {
        "high": ordered.max_aggregate("value"),
        "low": ordered.least("value"),
        "sum": ordered.sum_aggregate("value"),
        "rows": ordered.count_aggregate(),
    }
    window_spec = (
        Window.partitionBy(*keys)
        .orderBy(desc("time"))
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    builtin_aggs = [F.max("value"), F.min("value"), F.sum("value"), F.sum(lit(1))]
    totals_df = ordered.with_running_totals(
        df, keys, [desc("time")], aggs, include_current=include_current
    )
    assert_same_rows(
        totals_df,
        collect_rows(df.select("*", *(agg.over(window_spec) for agg in builtin_aggs))),
    )
    assert _largest_task_share(totals_df) < 2 / NUM_TASKS


@pytest.mark.parametrize("min_length", [1, 6])
def test_runs_are_merged_across_slices(wide, min_length):
    series = [
        (key, time, value or 0)
        for key, time, value in _generate_series(600)
        if key is not None
    ]
    series += [("stuck", time, 7) for time in range(400)]
    expected = []
    for (key, _), run in groupby(sorted(series), lambda row: (row[0], row[2])):
        _, times, values = zip(*run)
        if len(times) >= min_length:
            expected.append((key, times[0], times[-1], len(times), sum(values)))

    df = wide.createDataFrame(series, "key string, time long, value long")
    runs_df = ordered.find_runs(
        ordered.partition_into_slices(df, ["key"], ["time"]),
        ["key"],
        ["time"],
        lambda prev, curr: prev["value"] == curr["value"],
        {"sum": ordered.sum_aggregate("value")},
        carry=["value"],
        min_length=min_length,
    )
    assert_same_rows(
        runs_df.select("key", "first.time", "last.time", "length", "sum"), expected
    )


def _create_skewed_facts(session, num_rows: int):
    """Return a skewed DataFrame in which half of the rows have key 0 and a quarter have a null key."""
    key = expr("CASE id % 4 WHEN 0 THEN id % 500 WHEN 1 THEN NULL ELSE 0 END")
    return session.range(num_rows).select(key.alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(("limit", "broadcast"), [(1_000_000, True), (1000, False)])
def test_lookup_matches_plain_join_below_and_above_broadcast_limit(
    wide, how, limit, broadcast
):
    wide.conf.set(BROADCAST_LIMIT_SETTING, limit)
    facts_df = _create_skewed_facts(wide, 8000)
    dim_df = wide.range(300).selectExpr("id AS key", "string(id) AS name")
    lookup = Lookup(dim_df, ["key"])
    assert lookup.fits_broadcast is broadcast
    assert_same_rows(
        lookup.attach_to(facts_df, how), collect_rows(facts_df.join(dim_df, "key", how))
    )


def test_non_broadcast_lookup_spreads_hot_and_null_keys(wide):
    wide.conf.set(BROADCAST_LIMIT_SETTING, 0)
    lookup = Lookup(wide.range(300).selectExpr("id AS key", "id AS other"), ["key"])
    assert (
        _largest_task_share(
            lookup.attach_to(_create_skewed_facts(wide, 200_000), "left")
        )
        < 2.5 / NUM_TASKS
    )


def _create_duplicate_rows(session):
    """Return many copies of the same row, spread over many partitions."""
    return session.range(120_000, numPartitions=10 * NUM_TASKS).selectExpr(
        "id DIV 1000000 AS key"
    )


def test_non_broadcast_lookup_spreads_duplicate_rows(wide):
    wide.conf.set(BROADCAST_LIMIT_SETTING, 0)
    lookup = Lookup(wide.range(300).selectExpr("id AS key", "id AS other"), ["key"])
    assert (
        _largest_task_share(lookup.attach_to(_create_duplicate_rows(wide)))
        < 3 / NUM_TASKS
    )


def test_tied_rows_are_spread_across_tasks_and_get_distinct_running_counts(wide):
    counts_df = ordered.with_running_totals(
        _create_duplicate_rows(wide), [], ["key"], {"place": ordered.count_aggregate()}
    )
    assert collect_rows(counts_df.agg(count_distinct("place"), F.max("place"))) == [
        (120_000, 120_000)
    ]
    assert _largest_task_share(counts_df) < 2 / NUM_TASKS


@pytest.mark.parametrize("distinct_keys", [False, True])
def test_non_broadcast_lookup_supports_map_and_variant_columns(wide, distinct_keys):
    wide.conf.set(BROADCAST_LIMIT_SETTING, 0)
    facts_df = wide.range(3).selectExpr(
        "id", "array(struct(map('n', id) AS tags)) AS parts", "parse_json('{}') AS raw"
    )
    lookup = Lookup(wide.range(2).withColumn("found", lit(True)), ["id"])
    joined_df = lookup.attach_to(facts_df, "left", distinct_keys=distinct_keys)
    assert_same_rows(
        joined_df.selectExpr("parts[0].tags.n AS n", "found"),
        [(0, True), (1, True), (2, None)],
    )
