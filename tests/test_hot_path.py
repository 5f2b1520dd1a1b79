import random

import pytest

from sensorlake.sources.lake import hot_view, register_temp_view
from sensorlake.streaming import hot_path
from tests.support import model
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import FAILURE_POINTS, dying
from tests.support.tables import reading, record


def _collect_notes(spark, log):
    refresh_log_df = (
        hot_path.refresh_log(spark, log.lake).read().orderBy("refresh_time", "shard_id")
    )
    return collect_rows(refresh_log_df.drop("refresh_time"))


def test_refresh_inserts_only_new_valid_records_and_is_logged(spark, log):
    first = reading(10, 0)
    old = reading(2, -9 * 86_400)
    other_shard = reading(10, 0, shard="s1")
    log.deliver(first, first, record(11, 1, b"not JSON"))
    assert_same_rows(hot_path.refresh_view(spark, log.settings), [("s0", 1, 1, 10)])
    log.deliver(first, old, other_shard)
    assert_same_rows(
        hot_path.refresh_view(spark, log.settings), [("s0", 1, 2, 10), ("s1", 1, 1, 10)]
    )
    assert_same_rows(
        hot_path.refresh_view(spark, log.settings), [("s0", 0, 2, 10), ("s1", 0, 1, 10)]
    )

    assert_same_rows(
        hot_view(spark, log.lake).read(), map(model.view_row, [first, old, other_shard])
    )
    assert _collect_notes(spark, log) == [
        ("full", "ready", "s0", 11),
        ("manual", "ready", "s0", 10),
        ("manual", "ready", "s1", 10),
        ("manual", "ready", None, None),
    ]


@pytest.mark.parametrize("moment", FAILURE_POINTS)
def test_failed_refresh_is_logged_and_retry_writes_no_duplicates(spark, log, moment):
    records = [reading(1, 0), reading(2, 1)]
    log.deliver(*records)
    with dying(moment, "mv_sensor_telemetry_stream"):
        hot_path.refresh_view(spark, log.settings)
    hot_path.refresh_view(spark, log.settings)
    assert_same_rows(hot_view(spark, log.lake).read(), map(model.view_row, records))
    assert [state for _, state, *_ in _collect_notes(spark, log)] == ["failed", "ready"]


def test_large_backlog_is_written_with_more_partitions_than_session_default(spark, log):
    rng = random.Random(1)
    records = [
        reading(seq, 0, padding=rng.randbytes(25_000).hex()) for seq in range(600)
    ]
    for start in range(0, 600, 100):
        log.deliver(*records[start : start + 100], records[0])
    original_conf = spark.conf.getAll
    hot_path.refresh_view(spark, log.settings)
    view_df = hot_view(spark, log.lake).read()
    assert len(view_df.inputFiles()) == 6
    assert_same_rows(
        view_df.select("shard_id", "sequence_number"), [r.key for r in records]
    )
    assert spark.conf.getAll == original_conf


def test_sql_can_query_unpromoted_attributes_via_variant_column(spark, log):
    duplicate_key_record = record(3, 0, b'{"gps": {"lat": 1}, "gps": {"lat": 2}}')
    log.deliver(reading(1, 0, gps={"lat": -34.5}), reading(2, 0), duplicate_key_record)
    hot_path.refresh_view(spark, log.settings)
    session = spark.newSession()
    register_temp_view(hot_view(session, log.lake), "live")
    latitude_expr = "try_variant_get(attributes, '$.gps.lat', 'double')"
    actual_df = session.sql(f"SELECT sequence_number, {latitude_expr} FROM live")
    assert_same_rows(actual_df, [(1, -34.5), (2, None), (3, 2.0)])
