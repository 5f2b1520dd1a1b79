"""CLI tests, using a shared lake populated by running all paths on the edge-case log."""

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from sensorlake import cli
from sensorlake.reports import REPORTS, Deployment, discover_queries
from sensorlake.sources.datasets import dataset_path
from tests.support.compare import (
    assert_matches_definition,
    assert_same_rows,
    collect_rows,
)
from tests.support.tables import at, reading, window


@pytest.fixture(scope="module", autouse=True)
def _shared_session(spark):
    with pytest.MonkeyPatch.context() as patches:
        patches.setattr(cli, "build_session", spark.newSession)
        yield


@pytest.fixture(autouse=True)
def _own_database(monkeypatch):
    """Give each test a unique database, because the test lakes share one catalog."""
    monkeypatch.setitem(cli._OPTIONS["database"], "default", f"lake_{uuid.uuid4().hex}")


@pytest.fixture(scope="module")
def lake(awkward_dir, tmp_path_factory) -> str:
    lake = str(tmp_path_factory.mktemp("lake"))
    cli.main(
        [
            "all-paths",
            "--source",
            dataset_path(awkward_dir, "sensor_log"),
            "--lake",
            lake,
        ]
    )
    cli.main(["roll-up", "--lake", lake])
    cli.main(["compact", "--lake", lake, "--table", "refresh_log"])
    cli.main(["compact", "--lake", lake])
    return lake


@pytest.fixture
def result_of(spark, tmp_path):
    def run_command(*args: str):
        output_path = f"{tmp_path}/{uuid.uuid4()}"
        cli.main([*args, "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["cold-path"], "missing settings: source"),
        (
            ["raw-path", "--source", "log", "--buffer-bytes", "0"],
            "buffer_bytes must be positive",
        ),
        (["report", "latest-readings"], "there is no table"),
        (["compact"], "there is no table"),
        (["report", "latest-readings", "--set", "size=3"], "this report has: count"),
        (["report", "forecast", "--set", "test_from=soon"], "no value for test_from"),
    ],
)
def test_invalid_usage_exits_with_error_message(capsys, tmp_path, arguments, complaint):
    with pytest.raises(SystemExit, match="2"):
        cli.main([*arguments, "--lake", str(tmp_path)])
    assert complaint in capsys.readouterr().err


def test_sql_reads_tables_by_name(lake, awkward_dir, result_of):
    aggregates_df = result_of("sql", "SELECT * FROM sensor_aggregates", "--lake", lake)
    assert_matches_definition(aggregates_df, awkward_dir, "cold_path_minute_averages")


def test_paths_register_tables_and_catalog_prints_ddl_for_another_database(
    spark, lake, awkward_dir, capsys
):
    cli.main(["catalog", "--lake", lake, "--database", "elsewhere"])
    session = spark.newSession()
    for statement in capsys.readouterr().out.splitlines():
        session.sql(statement)
    for database in ("lakehouse_db", "elsewhere"):
        aggregates_df = session.table(f"{database}.sensor_aggregates")
        assert_matches_definition(
            aggregates_df, awkward_dir, "cold_path_minute_averages"
        )


def test_sql_reads_file_sink_output(lake, awkward_dir, result_of):
    log_path = dataset_path(awkward_dir, "sensor_log")
    cli.main(
        ["sessions", "--source", log_path, "--lake", lake, "--state-partitions", "2"]
    )
    sessions_df = result_of("sql", "SELECT * FROM activity_sessions", "--lake", lake)
    assert_matches_definition(sessions_df, awkward_dir, "sensor_activity_sessions")


def test_report_reads_from_lake(lake, awkward_dir, result_of):
    deviations_df = result_of("report", "latest-deviations", "--lake", lake)
    assert_matches_definition(deviations_df, awkward_dir, "all_paths_end_to_end")


def test_paths_and_reports_can_share_catalog_table(awkward_dir, tmp_path, result_of):
    common_args = [
        "--lake",
        f"{tmp_path}/lake",
        "--catalog-table",
        f"averages_{uuid.uuid4().hex}",
    ]
    cli.main(
        ["all-paths", "--source", dataset_path(awkward_dir, "sensor_log"), *common_args]
    )
    deviations_df = result_of("report", "latest-deviations", *common_args)
    assert_matches_definition(deviations_df, awkward_dir, "all_paths_end_to_end")


def test_report_accepts_parameter_overrides(lake, result_of):
    assert (
        result_of(
            "report", "latest-readings", "--lake", lake, "--set", "count=3"
        ).count()
        == 3
    )


def test_maintenance_commands_write_their_tables(awkward_dir, tmp_path, result_of):
    common_args = [
        "--source",
        dataset_path(awkward_dir, "sensor_log"),
        "--lake",
        f"{tmp_path}/lake",
    ]
    assert_matches_definition(
        result_of("retain-log", *common_args), awkward_dir, "log_retention_expiry"
    )
    cli.main(["rebuild-strictly", *common_args])
    rebuilt_df = result_of("sql", "SELECT * FROM strict_aggregates", *common_args[2:])
    assert_matches_definition(
        rebuilt_df, awkward_dir, "strict_lateness_minute_averages"
    )


def test_replayed_archive_can_be_published_and_reingested(lake, tmp_path, result_of):
    replay_path, log_path, second_lake = (
        f"{tmp_path}/{name}" for name in ("replayed", "log", "lake")
    )
    cli.main(["report", "replayed-archive", "--lake", lake, "--output", replay_path])
    cli.main(
        [
            "publish",
            "--records",
            replay_path,
            "--target",
            log_path,
            "--target-format",
            "json",
        ]
    )
    cli.main(
        [
            "hot-path",
            "--source",
            log_path,
            "--source-format",
            "json",
            "--lake",
            second_lake,
        ]
    )
    widened_df = result_of(
        "widen-view", "--lake", second_lake, "--target", f"{tmp_path}/widened"
    )
    published_df = widened_df.sparkSession.read.parquet(replay_path).selectExpr(
        "string(kinesis_data)"
    )
    assert_same_rows(widened_df.select("raw_payload"), collect_rows(published_df))


def test_query_reads_from_data_directory(awkward_dir, result_of):
    balance_df = result_of("query", "shard_balance", "--data", awkward_dir)
    assert_matches_definition(balance_df, awkward_dir, "shard_balance")


def test_queries_command_lists_every_query(capsys):
    cli.main(["queries"])
    assert set(discover_queries()) <= set(capsys.readouterr().out.splitlines())


def test_repair_restores_late_records_dropped_by_cold_path(log, result_of):
    for records in (
        [reading(1, 0), reading(2, 70)],
        [reading(3, 80, timestamp=str(at(9)), temperature=30)],
    ):
        log.deliver(*records)
        cli.main(["all-paths", "--source", log.settings.source, "--lake", log.lake])
    assert result_of("repair", "--lake", log.lake, "--since", str(at(60))).isEmpty()
    result_of("repair", "--lake", log.lake)
    aggregates_df = result_of(
        "sql", "SELECT * FROM sensor_aggregates", "--lake", log.lake
    )
    assert_same_rows(aggregates_df, [(*window("a", 60, 25.0, count=2), at(60).date())])


def test_catch_up_reports_backlog(awkward_dir, tmp_path, result_of):
    log_path, scan_states_path = (
        dataset_path(awkward_dir, name) for name in ("sensor_log", "scan_states")
    )
    input_args = [
        "--source",
        log_path,
        "--scan-states",
        scan_states_path,
        "--view",
        "mv_street_panels",
    ]
    report_df = result_of("catch-up", *input_args, "--lake", f"{tmp_path}/lake")
    assert_matches_definition(report_df, awkward_dir, "backlog_catch_up")


def test_rate_limited_reader_resumes_from_previous_reader_offsets(
    log, tmp_path, result_of
):
    common_args = ["pace", "--source", log.settings.source, "--lake", log.lake]
    log.deliver(reading(1, 0), reading(2, 1, shard="s1"))
    cli.main([*common_args, "--output", f"{tmp_path}/positions"])
    log.deliver(reading(3, 2))
    assert_same_rows(
        result_of(*common_args, "--name", "second", "--after", f"{tmp_path}/positions"),
        [("s0", 3, "3")],
    )


def test_daily_maintenance_creates_missing_tables(spark, log):
    log.deliver(reading(1, 0))
    name_args = ["--view-name", "daily.readings", "--table-name", "daily.windows"]
    cli.main(
        [
            "daily-upkeep",
            "--source",
            log.settings.source,
            "--lake",
            log.lake,
            *name_args,
        ]
    )
    assert_same_rows(
        spark.newSession().table("daily.windows").drop("window_date"), [window("a", 60)]
    )


def test_hot_path_records_scan_lag_and_refresh_status(spark, lake, awkward_dir):
    deployment = Deployment(spark, lake, dataset_path(awkward_dir, "sensor_log"))
    assert {row.unread_records for row in deployment.report("scan-lag").collect()} == {
        0
    }
    assert [
        (row.view_state, row.overdue)
        for row in deployment.report("refresh-status").collect()
    ] == [("ready", False)]


def test_every_report_resolves_its_inputs(spark, lake, awkward_dir):
    log_path, metrics_path = (
        dataset_path(awkward_dir, name) for name in ("sensor_log", "stream_metrics")
    )

    def run_report(name: str) -> None:
        report_df = Deployment(
            spark.newSession(), lake, log_path, metrics_path=metrics_path
        ).report(name)
        report_df.write.format("noop").mode("overwrite").save()

    with ThreadPoolExecutor(max_workers=5) as pool:
        list(pool.map(run_report, REPORTS))
