"""Table maintenance jobs are idempotent and safe to interrupt."""

import gzip
import uuid
from collections import Counter, defaultdict
from unittest.mock import PropertyMock, patch

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import lit, nullif

from sensorlake.operators.decode import find_rejected_records
from sensorlake.plans import (
    daily_upkeep,
    drift,
    hybrid,
    lateness,
    maintenance,
    quarantine,
    repair,
    rollups,
    shards,
)
from sensorlake.schemas import (
    AGGREGATES_SCHEMA,
    LANDED_FILES_SCHEMA,
    LOG_SCHEMA,
    TELEMETRY_SCHEMA,
)
from sensorlake.sources.journal import TableError
from sensorlake.sources.lake import arrival_date_partitioning, lakehouse_table
from sensorlake.sources.table import Table
from tests.support import model
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
)
from tests.support.faults import FAILURE_POINTS, dying
from tests.support.passes import over, passes
from tests.support.tables import (
    at,
    create_df,
    millis,
    read_table,
    reading,
    record,
    window,
)

STORED_WINDOWS = [window("a", 60, 10.0, count=3), window("b", 60), window("a", 86_460)]


@pytest.fixture
def table(spark, tmp_path):
    """A lakehouse table with each row written in a separate commit."""
    table = lakehouse_table(spark, str(tmp_path)).create_if_missing()
    for row in STORED_WINDOWS:
        table.commit(
            table.version(), table.stage(create_df(spark, [row], AGGREGATES_SCHEMA))
        )
    return table


def test_preview_returns_subset_of_table_rows(spark, data_dir):
    stored_counts = Counter(map(repr, read_table(data_dir, "sensor_aggregates")))
    preview_counts = Counter(
        map(repr, collect_rows(hybrid.lakehouse_preview(spark, data_dir)))
    )
    assert preview_counts <= stored_counts and preview_counts.total() == min(
        10, stored_counts.total()
    )


def test_compaction_preserves_rows_in_each_date_partition(spark, data_dir):
    _, expected = run_sql(
        data_dir,
        """SELECT epoch_ms(CASE WHEN event_time_millis BETWEEN 0 AND 253402300799999
                                THEN event_time_millis END)::DATE,
                  count(*), count(DISTINCT sensor_id), sum(event_count),
                  min(event_time_millis), max(event_time_millis), 1
           FROM sensor_aggregates GROUP BY 1""",
    )
    assert_same_rows(maintenance.lakehouse_compaction(spark, data_dir), expected)


def test_compaction_rewrites_only_partitions_with_multiple_commits(table):
    untouched_folder = table.version().folders[-1]
    with dying("before", "sensor_aggregates"):
        maintenance.compact(table)
    assert_same_rows(table.read(), STORED_WINDOWS)
    maintenance.compact(table)
    assert_same_rows(table.read(), STORED_WINDOWS)
    assert (
        len(table.version().folders) == 2
        and untouched_folder in table.version().folders
    )


def test_compaction_does_not_commit_when_rows_are_lost(table):
    row_loss_patch = patch.object(table, "clustered", lambda df: df.limit(1))
    with row_loss_patch, pytest.raises(TableError, match="differ"):
        maintenance.compact(table)
    assert_same_rows(table.read(), STORED_WINDOWS)


def test_compaction_validates_output_without_rescanning_source(spark, table):
    source_folder = table.version().folders[0]
    with passes(spark) as scans:
        maintenance.compact(table)
    assert (
        not over(scans, source_folder)
        and len(over(scans, table.version().folders[-1])) == 1
    )
    assert_same_rows(table.read(), STORED_WINDOWS)


def test_compaction_commits_when_task_retry_corrupts_observed_checksum(table):
    with patch.object(
        Observation, "get", PropertyMock(return_value={"rows": 4, "hashes": 0})
    ):
        maintenance.compact(table)
    assert len(table.version().folders) == 2
    assert_same_rows(table.read(), STORED_WINDOWS)


@pytest.mark.parametrize("copies", [0, 2])
def test_compaction_preserves_empty_table_and_duplicate_rows_with_nulls(
    spark, tmp_path, copies
):
    rows = [model.view_row(record(1, 0, b"[]"))] * copies
    view = Table(spark, str(tmp_path), TELEMETRY_SCHEMA)
    view.overwrite(create_df(spark, rows, TELEMETRY_SCHEMA))
    maintenance.compact(view, everything=True)
    assert_same_rows(view.read(), rows)


def test_merge_scans_event_dates_only_when_partitions_can_be_pruned(spark, table):
    with passes(spark) as scans:
        maintenance.merge_events(create_df(spark, [reading(1, 65)]), table)
    assert not over(scans, "merged_events/batch=")
    untouched_folder = table.version().folders[-1]
    maintenance.merge_events(create_df(spark, [reading(2, 66)]), table)
    assert untouched_folder in table.version().folders
    assert_same_rows(table.read(), [*STORED_WINDOWS, window("a", 120, count=2)])


@pytest.mark.parametrize(
    ("seconds", "repaired"), [(86_400, [(*window("c", 86_460), 0)]), (90_000, [])]
)
def test_repair_skips_windows_older_than_view(spark, table, seconds, repaired):
    view_df = create_df(
        spark, [model.view_row(reading(1, seconds, "c"))], TELEMETRY_SCHEMA
    )
    with passes(spark) as scans:
        assert_same_rows(repair.undercounted_windows(view_df, table.read()), repaired)
    (aggregates_scan,) = over(scans, "sensor_aggregates")
    assert "GreaterThanOrEqual(event_time_millis" in get_physical_plan(aggregates_scan)


@pytest.mark.parametrize("dies_at", ["merged_events", "sensor_aggregates"])
@pytest.mark.parametrize("moment", FAILURE_POINTS)
def test_late_readings_are_merged_exactly_once_across_failures_and_overlapping_logs(
    spark, table, moment, dies_at
):
    late_reading = reading(1, 5, temperature=30)
    new_reading = reading(2, 65)
    with dying(moment, dies_at):
        maintenance.merge_events(create_df(spark, [late_reading, late_reading]), table)
    expected = [window("a", 60, 15.0, count=4), window("a", 120), *STORED_WINDOWS[1:]]
    maintenance.merge_events(create_df(spark, [late_reading, new_reading]), table)
    assert_same_rows(table.read(), expected)
    rerun_df = maintenance.merge_events(
        create_df(spark, [late_reading, new_reading]), table
    )
    assert_same_rows(rerun_df, [(*row, "unchanged") for row in expected])


def test_repair_recomputes_only_closed_windows_covered_by_view(spark, table):
    before_view_start = [
        reading(sequence_number, 0, timestamp=str(at(-5))) for sequence_number in (1, 2)
    ]
    fewer_than_stored = reading(3, 5)
    in_open_window = reading(4, 86_470)
    counted = reading(5, 5, "b")
    late = reading(6, 900, "b", timestamp=str(at(6)), temperature=30)
    missed = record(7, 130, b'{"sensorId": "c", "temperature": "21"}')
    records = [
        *before_view_start,
        fewer_than_stored,
        in_open_window,
        counted,
        late,
        missed,
    ]
    view_df = create_df(spark, map(model.view_row, records), TELEMETRY_SCHEMA)
    corrected = window("b", 60, 25.0, count=2)
    inserted = window("c", 180, 21.0, 0.0)

    with dying("before", "sensor_aggregates"):
        repair.repair(view_df, table)
    assert_same_rows(table.read(), STORED_WINDOWS)
    assert_same_rows(repair.repair(view_df, table), [(*corrected, 1), (*inserted, 0)])
    assert repair.repair(view_df, table).isEmpty()
    assert_same_rows(
        table.read(), [STORED_WINDOWS[0], corrected, inserted, STORED_WINDOWS[2]]
    )


def test_daily_maintenance_matches_per_window_reference_model(spark, data_dir):
    def query_reference(columns: str, query_name: str) -> list[tuple]:
        return run_sql(data_dir, f"SELECT {columns} FROM ({{{{{query_name}}}}})")[1]

    sum_columns = "sensor_id, event_time_millis, event_count, avg_temperature * event_count, avg_air_quality * event_count"
    repaired = query_reference(sum_columns, "sound_windows") + query_reference(
        sum_columns, "lakehouse_repair_from_view"
    )
    sums_by_window = defaultdict(list, {row[:2]: [row[2:]] for row in repaired})
    for row in query_reference(
        "sensor_id, window_end_millis, 1, temperature, air_quality_index", "events"
    ):
        sums_by_window[row[:2]].append(row[2:])
    stored_keys = set(sums_by_window)
    objects_by_file = model.extract_archived_objects(
        read_table(data_dir, "landed_files")
    )
    payloads = {
        text.encode() for objects in objects_by_file.values() for text in objects
    }
    for sensor_id, temperature, _, aqi, event_ms in (
        model.parse_event(p, None) for p in payloads if not model.error_type(p)
    ):
        if (
            event_ms is not None
            and (key := (sensor_id, event_ms - event_ms % 60_000 + 60_000))
            not in stored_keys
        ):
            sums_by_window[key].append((1, temperature, aqi))

    arrivals = defaultdict(list)
    windows_by_sensor = defaultdict(list)
    view_rows = {
        row[2:4]: row
        for row in query_reference("*", "hot_path_telemetry_view")
        + read_table(data_dir, "stored_telemetry")
    }
    for row in view_rows.values():
        arrivals[row[4]].append(row[0])
    for (sensor_id, _), partial_sums in sums_by_window.items():
        windows_by_sensor[sensor_id].append(partial_sums)
    expected = []
    for sensor_id in arrivals.keys() | windows_by_sensor.keys():
        event_count, *totals = map(
            sum,
            zip(
                (0, 0, 0),
                *(
                    sums
                    for partial_sums in windows_by_sensor[sensor_id]
                    for sums in partial_sums
                ),
            ),
        )
        reading_stats = len(arrivals[sensor_id]), max(arrivals[sensor_id], default=None)
        means = [total / event_count if event_count else None for total in totals]
        expected.append(
            (
                sensor_id,
                *reading_stats,
                len(windows_by_sensor[sensor_id]),
                event_count,
                *means,
            )
        )
    assert_same_rows(daily_upkeep.catalog_daily_upkeep(spark, data_dir), expected)


def test_daily_maintenance_counts_records_exactly_once_across_failures_and_reruns(
    spark, tmp_path
):
    table_names = {
        kind: f"daily_{uuid.uuid4().hex}.some_{kind}" for kind in ("view", "table")
    }
    view, table = daily_upkeep.get_or_create_tables(
        spark, *table_names.values(), str(tmp_path)
    )
    uncounted = reading(2, 6, temperature=30)
    after_last_window = reading(3, 70)
    view.journal.append(
        create_df(
            spark,
            map(model.view_row, [reading(1, 0), uncounted, after_last_window]),
            TELEMETRY_SCHEMA,
        )
    )
    table.overwrite(
        create_df(
            spark,
            [window("a", 60), window("old", -86_400), window("old", -86_400)],
            AGGREGATES_SCHEMA,
        )
    )
    late = reading(4, 200, timestamp=str(at(7)), temperature=40)
    archive_only = reading(9, 300, "b")
    log_df = create_df(spark, [late, late, reading(5, 210), record(6, 220, b"[]")])
    archive_bytes = gzip.compress(late.payload + archive_only.payload)
    files_df = create_df(
        spark,
        [("ingesta/year=2025/one.gz", at(400), archive_bytes)],
        LANDED_FILES_SCHEMA,
    )

    def query_sensor_totals():
        return (
            spark.newSession()
            .sql(daily_upkeep.SENSOR_TOTALS_SQL, table_names)
            .drop("avg_air_quality")
        )

    with dying("before", "mv_sensor_telemetry_stream"):
        daily_upkeep.run_daily_maintenance(log_df, files_df, *table_names.values())
    assert_same_rows(
        query_sensor_totals(),
        [("a", 3, at(70), 1, 2, 25.0), ("old", 0, None, 2, 2, 20.0)],
    )
    for _ in range(2):
        daily_upkeep.run_daily_maintenance(log_df, files_df, *table_names.values())
        other_totals = [
            ("old", 0, None, 1, 1, 20.0),
            ("b", 0, None, 1, 1, 20.0),
            (None, 1, at(220), 0, 0, None),
        ]
        assert_same_rows(
            query_sensor_totals(), [("a", 5, at(210), 2, 4, 27.5), *other_totals]
        )


def test_daily_maintenance_scans_record_metadata_once_without_caching_payloads(
    spark, tmp_path
):
    table_names = [
        f"daily_{uuid.uuid4().hex}.some_{kind}" for kind in ("view", "table")
    ]
    view, table = daily_upkeep.get_or_create_tables(spark, *table_names, str(tmp_path))
    existing = reading(1, 0)
    new = reading(2, 70)
    no_sensor_id = record(3, 80, b"[]", shard="s1")
    view.journal.append(create_df(spark, [model.view_row(existing)], TELEMETRY_SCHEMA))
    # A synthetic record with a null arrival time and payload.
    null_record_df = spark.sql("SELECT NULL, 'a', 's0', 4, NULL")
    log_df = create_df(spark, [existing, new, new, no_sensor_id]).union(null_record_df)
    with passes(spark) as scans, patch.object(
        log_df, "persist", side_effect=AssertionError("the log was cached")
    ):
        daily_upkeep.run_daily_maintenance(
            log_df, create_df(spark, [], LANDED_FILES_SCHEMA), *table_names
        )
    assert sum("OneRowRelation" in get_physical_plan(df) for df in scans) == 1
    assert table.version().marks["repaired_for"] == 1000 * millis(no_sensor_id.arrival)
    assert_same_rows(view.read(), map(model.view_row, [existing, new, no_sensor_id]))
    assert_same_rows(table.read(), [window("a", 60), window("a", 120)])


def test_validation_rejects_missing_mistyped_and_null_columns(spark):
    valid_df = create_df(spark, STORED_WINDOWS, AGGREGATES_SCHEMA)
    maintenance.validate_required_columns(valid_df)
    invalid_cases = {
        "event_count is missing": valid_df.drop("event_count"),
        "event_count is int": valid_df.withColumn("event_count", lit(1)),
        "is null": valid_df.withColumn("sensor_id", nullif("sensor_id", lit("b"))),
    }
    for expected_error, invalid_df in invalid_cases.items():
        with pytest.raises(TableError, match=expected_error):
            maintenance.validate_required_columns(invalid_df)


def test_rollup_overwrites_only_affected_partitions(spark, tmp_path):
    table = rollups.rollup_table(spark, str(tmp_path))
    for rows in (STORED_WINDOWS, [window("a", 60, count=7)]):
        table.replace_partitions(
            rollups.roll_up(create_df(spark, rows, AGGREGATES_SCHEMA))
        )
    fleet_daily_df = table.read().filter("grain = 'day' AND sensor_id IS NULL")
    assert_same_rows(fleet_daily_df.select("event_count"), [(7,), (1,)])


def test_incremental_summary_refresh_recomputes_whole_days(spark, tmp_path):
    rollups.write_summaries(
        create_df(spark, STORED_WINDOWS, AGGREGATES_SCHEMA), str(tmp_path)
    )
    updated_windows = [*STORED_WINDOWS, window("c", 86_400), window("c", 90_000)]
    rollups.write_summaries(
        create_df(spark, updated_windows, AGGREGATES_SCHEMA),
        str(tmp_path),
        since=at(88_000),
    )
    rollup_df = rollups.rollup_table(spark, str(tmp_path)).read()
    fleet_daily_df = rollup_df.filter("grain = 'day' AND sensor_id IS NULL")
    assert_same_rows(fleet_daily_df.select("event_count"), [(4,), (2,)])


def test_strict_rebuild_returns_dropped_event_count(spark, table):
    records = [reading(1, 5), reading(2, 70), reading(3, 71, timestamp=str(at(59)))]
    assert lateness.rebuild_strictly(create_df(spark, records), table) == 1
    assert_same_rows(table.read(), [window("a", 60)])


def test_retention_keeps_last_24_hours_of_records_unchanged(spark, tmp_path):
    log_table = Table(spark, str(tmp_path), LOG_SCHEMA, arrival_date_partitioning())
    expired, *retained = (
        record(1, 0, b"old"),
        record(2, 0.000001, b"\xff"),
        record(3, 86_400, b""),
    )
    for _ in range(2):
        shards.apply_retention(
            create_df(spark, [expired, *retained, *retained]), log_table
        )
    assert_same_rows(log_table.read(), retained)


def test_quarantine_rerun_does_not_write_duplicates(spark, tmp_path):
    table = quarantine.quarantine_table(spark, str(tmp_path))
    for _ in range(2):
        table.journal.append_new(
            find_rejected_records(
                create_df(spark, [record(1, 0, b"[]"), reading(2, 0)])
            )
        )
    assert [
        "/error_type=not_object/year=2025/" in file
        for file in table.read().inputFiles()
    ] == [True]
    assert table.read().count() == 1


def test_view_schema_evolution_preserves_existing_columns(spark, tmp_path):
    row = model.view_row(reading(1, 0, battery=55, gps={"lat": 1, "lon": 2}))
    widened_view = drift.write_widened_view(
        create_df(spark, [row], TELEMETRY_SCHEMA), str(tmp_path)
    )
    assert_same_rows(widened_view.read(), [(*row, 55.0, None, 1.0, 2.0)])
