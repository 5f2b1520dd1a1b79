"""Tests for running the cold, hot and raw paths together, including failure isolation and progress tracking."""

import uuid
from dataclasses import replace

import pytest

from sensorlake.plans.hybrid import latest_deviations
from sensorlake.plans.maintenance import compact
from sensorlake.schemas import AGGREGATES_SCHEMA, TELEMETRY_SCHEMA
from sensorlake.settings import Settings, SettingsError
from sensorlake.sources.journal import TableError
from sensorlake.sources.lake import hot_view, lakehouse_table
from sensorlake.sources.table import Table
from sensorlake.streaming import all_paths, cold_path, hot_path, raw_path, runner
from sensorlake.streaming.progress import progress_table
from tests.support import model
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    wait_until,
)
from tests.support.faults import dying
from tests.support.passes import passes
from tests.support.tables import at, create_df, read_table, reading, record, window

HYBRID_SQL = """
SELECT sequence_number, event_time_millis, temperature - avg_temperature
FROM {view} JOIN {table} USING (sensor_id)
"""


def _count_table_rows(spark, lake) -> tuple[int, int, int]:
    tables = lakehouse_table, hot_view, raw_path.ledger
    return tuple(table(spark, lake).read().count() for table in tables)


@pytest.mark.parametrize(
    "wrong",
    [
        {"source": ""},
        {"lake": " "},
        {"lake": "/log/lake"},
        {"source_format": "csv"},
        {"source_format": "kafka"},
        {"source_format": "kinesis", "source": "telemetry-main"},
        {"interval_seconds": 0},
        {"state_partitions": 0},
        {"max_batch_records": 10},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(SettingsError):
        Settings(**{"source": "/log", "lake": "/lake", **wrong})


def test_stops_all_paths_if_one_fails_to_start(spark, log):
    Table(
        spark, lakehouse_table(spark, log.lake).path, hot_path.REFRESH_LOG_SCHEMA
    ).create_if_missing()
    with pytest.raises(TableError):
        all_paths.start(spark, replace(log.settings, continuous=True))
    assert spark.streams.active == []


def test_stopped_path_does_not_block_others_and_catches_up_on_restart(spark, log):
    log.deliver(reading(1, 5), reading(2, 70))
    queries = all_paths.start(
        spark, replace(log.settings, continuous=True, interval_seconds=1)
    )
    try:
        wait_until(lambda: _count_table_rows(spark, log.lake), (1, 2, 2))
        next(
            query
            for query in queries
            if runner.get_job_name(query) == hot_path.JOB_NAME
        ).stop()
        log.deliver(reading(3, 130))
        wait_until(lambda: _count_table_rows(spark, log.lake), (2, 2, 3))
    finally:
        runner.stop(*queries)
    all_paths.supervise(spark, log.settings)
    assert _count_table_rows(spark, log.lake) == (2, 3, 3)


def test_path_failure_is_isolated_and_restart_is_idempotent(spark, log):
    log.deliver(reading(1, 5), reading(2, 70))
    with dying("before", "mv_sensor_telemetry_stream"):
        all_paths.supervise(spark, log.settings)
    assert _count_table_rows(spark, log.lake) == (1, 0, 2)
    for _ in range(2):
        all_paths.supervise(spark, log.settings)
        assert _count_table_rows(spark, log.lake) == (1, 2, 2)
    assert_same_rows(lakehouse_table(spark, log.lake).read(), [window("a", 60)])


def test_progress_counts_every_log_row(spark, data_dir):
    report_df = all_paths.stream_progress_report(spark, data_dir)
    log_row_count = len(read_table(data_dir, "sensor_log"))
    rows_read_by_job = dict(collect_rows(report_df.groupBy("job").sum("rows_read")))
    assert all(
        rows_read_by_job.get(job, 0) == log_row_count
        for job in ("cold_path", "hot_path", "raw_path")
    )


def test_progress_reports_watermark_dropped_late_rows_and_backlog(spark, log):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.numRecentProgressUpdates", 2)
    for backlog in (
        [reading(1, 100), reading(2, 250), reading(3, 400)],
        [reading(4, 401, timestamp=str(at(5)))],
    ):
        for log_record in backlog:
            log.deliver(log_record)
        all_paths.supervise(session, replace(log.settings, max_batch_bytes=1))
    report_df = progress_table(spark, log.lake).read().orderBy("batch_id")
    for job in ("cold_path", "hot_path", "raw_path"):
        backlogs = collect_rows(
            report_df.filter(f"job = '{job}'"),
            "rows_read",
            "backlog_rows",
            "backlog_ms",
        )
        assert backlogs == [(1, 2, 300_000), (1, 1, 150_000), (1, 0, 0), (1, 0, 0)]
    averaging_df = report_df.filter("job = 'cold_path_averages' AND batch_id > 0")
    assert collect_rows(
        averaging_df, "rows_read", "watermark", "late_rows_dropped"
    ) == [(0, at(390), 0), (1, at(390), 1)]


def test_sql_reads_output_tables_by_name_and_by_path(spark, log):
    database = f"lake_{uuid.uuid4().hex}"
    tables = {"view": "mv_sensor_telemetry_stream", "table": "sensor_aggregates"}

    def run_hybrid_query(template: str):
        return spark.newSession().sql(
            HYBRID_SQL.format(
                **{k: template.format(name) for k, name in tables.items()}
            )
        )

    def ingest(*records) -> None:
        log.deliver(*records)
        all_paths.supervise(spark, replace(log.settings, database=database))

    ingest()
    assert_same_rows(run_hybrid_query(database + ".{}"), [])
    ingest(reading(1, 5), reading(2, 70, "b"))
    compact(lakehouse_table(spark, log.lake))
    compact(hot_view(spark, log.lake))
    ingest(reading(3, 130, temperature=23))
    expected = [
        (1, window("a", 60)[-1], 0.0),
        (2, window("b", 120)[-1], 0.0),
        (3, window("a", 60)[-1], 3.0),
    ]
    assert_same_rows(run_hybrid_query(database + ".{}"), expected)
    assert_same_rows(run_hybrid_query(f"parquet.`{log.lake}/{{}}`"), expected)


def test_large_backlog_scales_up_state_partitions(spark, log, monkeypatch):
    monkeypatch.setattr(runner, "_ROWS_PER_STORE", 4)
    log.deliver(*(reading(seq_num, 60 * seq_num + 30) for seq_num in range(20)))
    all_paths.supervise(spark, log.settings)
    state_df = spark.read.load(
        log.settings.checkpoint(cold_path.AVERAGING_JOB_NAME), "state-metadata"
    )
    assert collect_rows(state_df, "numPartitions") == [(5,)]
    assert _count_table_rows(spark, log.lake) == (19, 20, 20)


def test_backlog_size_is_read_from_parquet_footers(spark, log, monkeypatch):
    monkeypatch.setattr(runner, "_ROWS_PER_STORE", 1)
    original_conf = spark.conf.getAll
    assert runner.with_scaled_state_partitions(spark, log.settings) == log.settings
    for copies in (0, 3, 4):
        log.deliver(*[reading(1, 0)] * copies)
    with passes(spark) as collected_dfs:
        assert (
            runner.with_scaled_state_partitions(spark, log.settings).state_partitions
            == 7
        )
    assert [
        "PushedAggregation: [COUNT(*)]" in get_physical_plan(df) for df in collected_dfs
    ] == [True]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(("count", "numbers"), [(1, [3]), (2, [3, 2]), (9, [3, 2, 1])])
def test_hybrid_query_prunes_to_last_day_and_falls_back_to_older_partitions(
    spark, log, count, numbers
):
    records = [
        reading(1, -90_000),
        reading(2, -1),
        reading(3, 0),
        reading(4, 1, "new"),
        record(5, 2, b"[]"),
    ]
    view = hot_view(spark, log.lake).create_if_missing()
    assert view.read_last_day().isEmpty()
    view.journal.append(
        create_df(spark, map(model.view_row, records), TELEMETRY_SCHEMA)
    )
    recent_df = view.read_last_day()
    assert_same_rows(recent_df, map(model.view_row, records[2:]))
    assert any(
        "arrival_date" in line
        for line in get_physical_plan(recent_df).splitlines()
        if line.startswith("PartitionFilters")
    )
    deviations_df = latest_deviations(
        view.read(),
        create_df(spark, [window("a", 60)], AGGREGATES_SCHEMA),
        count,
        recent=recent_df,
    )
    assert_same_rows(deviations_df.select("sequence_number"), zip(numbers))
