"""Tests for the query plan properties that drive cost on large tables: pruning, pushdown and pre-shuffle limits."""

import re

from sensorlake.plans import hybrid, refreshes, rollups, shards, throttling
from sensorlake.schemas import AGGREGATES_SCHEMA, TELEMETRY_SCHEMA
from sensorlake.sources.lake import lakehouse_table, register_temp_view
from tests.support import model
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.support.tables import create_df, reading, window


def _extract_plan_details(plan: str, label: str) -> str:
    return " ".join(re.findall(rf"^{label}: (.*)$", plan, re.MULTILINE))


def test_envelope_reports_prune_payload_columns(spark, sample_dir):
    for query in (
        shards.hot_partition_keys,
        throttling.alarm_top_keys,
        hybrid.hot_path_latest_readings,
    ):
        read_schema = _extract_plan_details(
            get_physical_plan(query(spark, sample_dir)), "ReadSchema"
        )
        assert (
            read_schema
            and "kinesis_data" not in read_schema
            and "raw_payload" not in read_schema
        )


def test_view_name_filter_is_pushed_down(spark, sample_dir):
    filters = _extract_plan_details(
        get_physical_plan(refreshes.view_refresh_status(spark, sample_dir)),
        "PushedFilters",
    )
    assert "EqualTo(view_name,mv_sensor_telemetry_stream)" in filters


def test_top_n_queries_limit_rows_before_shuffle(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        hybrid.hot_path_latest_readings(spark, sample_dir)
    )
    for query in (rollups.daily_worst_air_sensors, throttling.alarm_top_keys):
        assert re.search(
            r"row_number\(\), \d+, Partial", get_physical_plan(query(spark, sample_dir))
        )


def test_sql_date_filter_prunes_partitions(spark, tmp_path):
    session = spark.newSession()
    table = lakehouse_table(session, str(tmp_path))
    table.overwrite(
        create_df(session, [window("a", 60), window("b", 86_460)], AGGREGATES_SCHEMA)
    )
    register_temp_view(table, "windows")
    result_df = session.sql(
        "SELECT sensor_id FROM windows WHERE window_date = '2025-01-02'"
    )
    assert "window_date" in _extract_plan_details(
        get_physical_plan(result_df), "PartitionFilters"
    )
    assert collect_rows(result_df) == [("b",)]


def test_large_date_partition_is_rewritten_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    single_day_df = session.range(100_000, numPartitions=8).selectExpr(
        "string(id)", "1d", "2d", "3L", "id"
    )
    table = lakehouse_table(session, str(tmp_path))
    table.replace_partitions(single_day_df.toDF(*AGGREGATES_SCHEMA.names))
    assert len(table.version().folders) == 1 and len(table.read().inputFiles()) >= 4


def test_hybrid_query_skips_newer_readings_without_matching_window(spark):
    records = [
        reading(1, 0),
        reading(2, 1),
        reading(9, 30),
        *(reading(n, n, "new") for n in range(3, 9)),
    ]
    view_df = create_df(spark, map(model.view_row, records), TELEMETRY_SCHEMA)
    result_df = hybrid.latest_deviations(
        view_df,
        create_df(spark, [window("a", 60), window("a", 120)], AGGREGATES_SCHEMA),
        3,
    )
    window_ends = [window("a", end)[-1] for end in (120, 60, 120)]
    assert_same_rows(
        result_df.select("sequence_number", "event_time_millis"),
        zip([9, 9, 2], window_ends),
    )
