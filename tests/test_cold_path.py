import time
import uuid
from dataclasses import replace

import pytest

from sensorlake.plans.quarantine import quarantine_table
from sensorlake.sources.lake import lakehouse_table
from sensorlake.streaming import cold_path, runner
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import FAILURE_POINTS, dying, delete_last_commit
from tests.support.tables import reading, record, window


def _run(spark, log, **options):
    runner.finish(cold_path.start(spark, log.settings, **options))
    return lakehouse_table(spark, log.lake).read()


def test_windows_finalize_after_ten_second_watermark_and_stay_final_across_restarts(
    spark, log
):
    first = reading(1, 5, temperature=10)
    log.deliver(first, first, reading(2, 69))
    assert _run(spark, log).isEmpty()

    behind_watermark = reading(3, 6, temperature=30)
    log.deliver(first, behind_watermark, reading(4, 70))
    assert_same_rows(_run(spark, log), [window("a", 60, count=2)])

    too_late = reading(5, 59)
    log.deliver(first, too_late, reading(6, 130, "b"))
    expected = [window("a", 60, count=2), window("a", 120, count=2)]
    assert_same_rows(_run(spark, log), expected)
    assert_same_rows(_run(spark, log), expected)


@pytest.mark.parametrize("moment", FAILURE_POINTS)
def test_batch_is_written_exactly_once_after_failure_in_either_stage(
    spark, log, moment
):
    log.deliver(reading(1, 5), reading(2, 75), reading(3, 80))
    with dying(moment, f"staged/{cold_path.JOB_NAME}"):
        _run(spark, log)
    assert_same_rows(_run(spark, log), [window("a", 60)])
    delete_last_commit(log.settings, cold_path.AVERAGING_JOB_NAME)
    log.deliver(reading(4, 200))
    assert_same_rows(_run(spark, log), [window("a", 60), window("a", 120, count=2)])


@pytest.mark.parametrize("per_window", [1, 100])
def test_state_size_is_independent_of_events_per_window(spark, log, per_window):
    events = [
        (sensor, seconds) for sensor in "ab" for seconds in (5, 65, 125)
    ] * per_window
    log.deliver(
        *(reading(seq, seconds, sensor) for seq, (sensor, seconds) in enumerate(events))
    )
    runner.finish(queries := cold_path.start(spark, log.settings))
    state_operators = [
        progress.stateOperators
        for query in queries
        for progress in query.recentProgress
    ]
    assert [
        state.numRowsTotal for operators in state_operators for state in operators
    ] == [6, 4]


def test_batch_size_limit_does_not_change_windows_for_log_stored_by_shard(spark, log):
    for shard in ("s0", "s1", "s2"):
        log.deliver(
            *(reading(minute, 60 * minute + 15, shard=shard) for minute in range(4))
        )
    log.settings = replace(log.settings, max_batch_bytes=1)
    assert_same_rows(
        _run(spark, log), [window("a", end, count=3) for end in (60, 120, 180)]
    )


def test_undecodable_records_are_quarantined_once_regardless_of_lateness(spark, log):
    # Intentionally corrupted payloads.
    truncated = record(2, 0, b'{"sensor_id": "\xff')
    missing_id = record(3, -86_400, b"{}")
    log.deliver(reading(1, 600), truncated, truncated)
    _run(spark, log)
    log.deliver(truncated, missing_id)
    _run(spark, log)
    quarantine = quarantine_table(spark, log.lake)
    assert_same_rows(
        quarantine.read(), [(*truncated, "bad_utf8"), (*missing_id, "no_sensor_id")]
    )
    partitions = ["error_type=bad_utf8/year=2025", "error_type=no_sensor_id/year=2024"]
    assert (
        sorted(
            "/".join(file.split("/")[-3:-1]) for file in quarantine.read().inputFiles()
        )
        == partitions
    )


def test_catalog_table_is_created_and_appended_to_exactly_once(spark, log):
    table_name = f"averages_{uuid.uuid4().hex}"
    for records in ([reading(1, 5), reading(2, 70)], [reading(2, 70), reading(3, 130)]):
        log.deliver(*records)
        runner.finish(cold_path.start(spark, log.settings, catalog_table=table_name))
    assert_same_rows(spark.table(table_name), [window("a", 60), window("a", 120)])


def test_live_clock_replaces_invalid_timestamps_and_pre_epoch_window_ends(spark, log):
    start_ms = time.time() * 1000
    log.deliver(
        reading(1, 0, "sound"),
        reading(2, 0, "junk", timestamp="soon"),
        reading(3, 0, "reset", timestamp="1969-12-31 23:59:30"),
        reading(4, 0, "ahead", timestamp=int(start_ms) + 3_600_000),
    )
    window_ends = dict(
        collect_rows(
            _run(spark, log, live_clock=True), "sensor_id", "event_time_millis"
        )
    )
    assert window_ends.keys() == {"sound", "junk", "reset"}
    assert window_ends["sound"] == window("sound", 60)[-1]
    assert start_ms <= window_ends["reset"] <= time.time() * 1000
    assert start_ms < window_ends["junk"] <= time.time() * 1000 + 60_000
    assert window_ends["junk"] % 60_000 == 0


def test_console_output_prints_all_windows_without_writing_table(spark, log, capsys):
    log.deliver(
        *(reading(seq, 5, f"sensor {seq}") for seq in range(1200)), reading(1200, 70)
    )
    runner.finish(cold_path.start_printing(spark, log.settings))
    assert capsys.readouterr().out.count("event_count=1 ") == 1200
    assert not lakehouse_table(spark, log.lake).exists()
