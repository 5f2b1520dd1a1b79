"""Tests for the remaining streaming jobs under restarts, redelivery and mid-batch failures."""

import random
import shutil
from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from sensorlake.schemas import (
    AGGREGATES_SCHEMA,
    LOG_SCHEMA,
    MAIN_STREAM,
    SCAN_STATES_SCHEMA,
    STREAM_METRICS_SCHEMA,
    optional,
)
from sensorlake.settings import SettingsError
from sensorlake.sources.journal import TableError
from sensorlake.sources.lake import lakehouse_table
from sensorlake.streaming import (
    alarms,
    catch_up,
    deviation_alerts,
    latest_state,
    paced,
    retry_dedup,
    runner,
    sessions,
    sliding_windows,
    sudden_changes,
)
from tests.support.compare import (
    assert_matches_definition,
    assert_same_rows,
    collect_rows,
    wait_until,
)
from tests.support.faults import dying
from tests.support.passes import over, passes
from tests.support.tables import (
    LogSourceFixture,
    at,
    create_df,
    millis,
    read_table,
    reading,
    record,
    window,
    write_tables,
)

HISTORY = [
    window(sensor_id, 60 * n, 20.0 + n % 3, 40.0 + n % 2)
    for sensor_id in "ab"
    for n in range(8)
]

# Query name -> (function that starts the job, function that reads its output, first table it commits to).
JOBS = {
    "sliding_window_averages": (
        sliding_windows.start,
        sliding_windows.stored_windows,
        sliding_windows.JOB,
    ),
    "sensor_activity_sessions": (
        sessions.start,
        sessions.stored_sessions,
        sessions.JOB,
    ),
    "sensor_latest_state": (
        latest_state.start,
        lambda spark, lake: latest_state.state_table(spark, lake).read(),
        latest_state.JOB,
    ),
    "live_vs_previous_window": (
        sudden_changes.start,
        sudden_changes.stored_changes,
        sudden_changes.JOB,
    ),
    "live_deviation_alerts": (
        lambda spark, settings: deviation_alerts.start(
            spark, settings, create_df(spark, HISTORY, AGGREGATES_SCHEMA)
        ),
        lambda spark, lake: deviation_alerts.alerts_table(spark, lake).read(),
        deviation_alerts.JOB,
    ),
    "producer_retry_dedup": (
        retry_dedup.start,
        lambda spark, lake: retry_dedup.clean_log(spark, lake).read(),
        retry_dedup.JOB,
    ),
}


def _make_ordered_log() -> list:
    """Return time-ordered readings that span midnight and include gaps and producer retries."""
    rng = random.Random(5)
    records, seconds = [], -300
    for seq_num in range(0, 120, 2):
        seconds += rng.choice([0, 5, 5, 10, 20, 60, 61])
        records.append(
            reading(
                seq_num,
                seconds,
                rng.choice("aab"),
                temperature=rng.choice([20, 21.5, 35]),
            )
        )
        if seq_num % 10 == 8:
            records.append(records[-1]._replace(sequence_number=seq_num + 1))
    return records


@pytest.mark.parametrize("query", JOBS)
def test_output_is_unaffected_by_restarts_redelivery_and_batch_failure(
    spark, log, tmp_path, query
):
    start_job, read_output, first_table = JOBS[query]
    records = _make_ordered_log()
    # Each batch boundary separates a record from its retry, and each delivery overlaps the previous one.
    log.deliver(*records[:23])
    runner.finish(start_job(spark, log.settings))
    log.deliver(*records[15:47])
    with dying("after", first_table):
        runner.finish(start_job(spark, log.settings))
    log.deliver(*records[40:], records[0])
    # The dedup job rejects max_batch_bytes when the source files overlap in time, as these do.
    runner.finish(
        start_job(
            spark,
            replace(
                log.settings,
                max_batch_bytes=None if start_job is retry_dedup.start else 1,
            ),
        )
    )
    data_dir = write_tables(tmp_path, sensor_log=records, sensor_aggregates=HISTORY)
    assert not read_output(spark, log.lake).isEmpty()
    assert_matches_definition(read_output(spark, log.lake), data_dir, query)


def test_late_reading_does_not_overwrite_latest_state(spark, log):
    for log_record in (
        reading(1, 100, temperature=30),
        reading(2, 200, timestamp=str(at(99))),
    ):
        log.deliver(log_record)
        runner.finish(latest_state.start(spark, log.settings))
    state_df = latest_state.state_table(spark, log.lake).read()
    assert collect_rows(state_df, "sensor_id", "temperature") == [("a", 30)]


def _read_state_slot_starts(spark, log) -> set:
    """Return the slot start times in the state store, in seconds. Each record is in its own slot and the next."""
    state_df = spark.read.load(log.settings.checkpoint(retry_dedup.JOB), "statestore")
    return {
        start - millis(at(0)) // 1000
        for (start,) in collect_rows(
            state_df.selectExpr("unix_seconds(key.slot.start)")
        )
    }


def test_duplicates_are_counted_and_fingerprints_expire_after_log_retention(spark, log):
    original = record(1, -30, b"same")
    retry = record(2, 30, b"same")
    outside_retry_window = record(3, 91, b"same")
    for batch in (
        [original, original],
        [original, retry, outside_retry_window],
        [reading(4, 90_100)],
    ):
        log.deliver(*batch)
        runner.finish(retry_dedup.start(spark, log.settings))
    removals_df = retry_dedup.removals_table(spark, log.lake).read()
    assert_same_rows(removals_df, [(0, 2, 1, 0), (2, 3, 1, 1), (4, 1, 0, 0)])
    assert _read_state_slot_starts(spark, log) == {90_060, 90_120}


def test_record_is_evicted_from_state_by_end_of_retention(spark, log):
    for batch in ([reading(1, 60), reading(2, 400)], [reading(3, 86_400 + 60)]):
        log.deliver(*batch)
        runner.finish(retry_dedup.start(spark, log.settings))
    assert _read_state_slot_starts(spark, log) == {360, 420, 86_460, 86_520}


def test_records_older_than_state_retention_are_kept_exactly_once(spark, log):
    for batch in (
        [reading(1, 9 * 86_400)],
        [record(2, 0, b"x"), record(3, 1, b"x")],
        [record(2, 0, b"x")],
    ):
        log.deliver(*batch)
        runner.finish(retry_dedup.start(spark, log.settings))
    assert_same_rows(
        retry_dedup.clean_log(spark, log.lake).read().select("sequence_number"),
        [(1,), (2,)],
    )
    with pytest.raises(SettingsError, match="overlap in time"):
        retry_dedup.start(spark, replace(log.settings, max_batch_bytes=1))


def test_only_records_behind_watermark_are_fingerprinted_twice(spark, log, monkeypatch):
    original_entries = retry_dedup._entries
    reprocessed_rows = []

    def spy_entries(records_df):
        reprocessed_rows.extend(
            []
            if records_df.isStreaming
            else collect_rows(records_df, "sequence_number")
        )
        return original_entries(records_df)

    monkeypatch.setattr(retry_dedup, "_entries", spy_entries)
    # The watermark falls between the slot of the first two records and the slot of the last two.
    same_payload = [
        record(seq_num, seconds, b"x")
        for seq_num, seconds in ((2, 20), (3, 30), (4, 70), (5, 131))
    ]
    for batch in (
        [reading(1, 86_400 - 30)],
        [*same_payload, same_payload[0], same_payload[3]],
    ):
        log.deliver(*batch)
        runner.finish(retry_dedup.start(spark, log.settings))
    assert_same_rows(
        retry_dedup.clean_log(spark, log.lake).read().select("sequence_number"),
        [(1,), (2,), (5,)],
    )
    assert_same_rows(
        retry_dedup.removals_table(spark, log.lake).read(), [(0, 1, 0, 0), (2, 6, 2, 2)]
    )
    assert sorted(reprocessed_rows) == [(2,), (2,), (3,)]


def test_batch_without_late_records_is_counted_in_single_pass(spark, log):
    original = record(1, 0, b"same")
    retry = record(2, 30, b"same")
    empty = record(3, 31, b"", shard="s1")
    log.deliver(original, original, retry, empty)
    with passes(spark) as executions:
        runner.finish(query := retry_dedup.start(spark, log.settings))
    assert len(executions) - len(
        over(executions, log.settings.source) + over(executions, "_drafts")
    ) == len(query.recentProgress)
    assert_same_rows(retry_dedup.clean_log(spark, log.lake).read(), [original, empty])
    assert_same_rows(retry_dedup.removals_table(spark, log.lake).read(), [(0, 4, 1, 1)])


def test_records_with_null_arrival_time_are_dropped(spark, tmp_path):
    log = LogSourceFixture(
        tmp_path,
        StructType([optional(field.name, field.dataType) for field in LOG_SCHEMA]),
    )
    null_arrival_record = record(1, 0, b"x")._replace(arrival=None)
    valid_record = record(2, 0, b"x")
    for batch in ([null_arrival_record], [null_arrival_record, valid_record]):
        log.deliver(*batch)
        runner.finish(retry_dedup.start(spark, log.settings))
    assert_same_rows(retry_dedup.clean_log(spark, log.lake).read(), [valid_record])
    assert_same_rows(
        retry_dedup.removals_table(spark, log.lake).read().drop("batch_id"),
        [(1, 1, 0), (2, 1, 0)],
    )


def test_failed_batch_is_counted_after_previous_batch_is_deleted(spark, log):
    log.deliver(record(1, 0, b"x"))
    runner.finish(retry_dedup.start(spark, log.settings))
    log.deliver(record(2, 90_000, b"x"), record(3, 90_001, b"x"))
    with dying("after", retry_dedup.JOB):
        runner.finish(retry_dedup.start(spark, log.settings))
    shutil.rmtree(retry_dedup.clean_log(spark, log.lake).journal.folder(0))
    runner.finish(retry_dedup.start(spark, log.settings))
    assert_same_rows(
        retry_dedup.removals_table(spark, log.lake).read().drop("batch_id"),
        [(1, 0, 0), (2, 0, 1)],
    )


@pytest.mark.parametrize(("chosen", "stores"), [(None, 5), (2, 2)])
def test_state_partitions_are_sized_from_backlog_unless_configured(
    spark, log, monkeypatch, chosen, stores
):
    monkeypatch.setattr(runner, "_ROWS_PER_STORE", 12)
    records = [reading(seq_num, seq_num) for seq_num in range(20)]
    for batch in (
        records,
        [
            original._replace(sequence_number=100 + original.sequence_number)
            for original in records
        ],
    ):
        log.deliver(*batch)
        runner.finish(
            query := retry_dedup.start(
                spark, replace(log.settings, state_partitions=chosen)
            )
        )
        assert query.lastProgress.stateOperators[0].numShufflePartitions == stores
    assert_same_rows(retry_dedup.clean_log(spark, log.lake).read(), records)


def test_out_of_order_record_does_not_split_open_session(spark, log):
    log.deliver(reading(1, 0), reading(2, 61, "b"))
    queries = sessions.start(
        spark, replace(log.settings, continuous=True, interval_seconds=0.2)
    )
    try:
        for log_record in (reading(3, 59), reading(4, 500, "c")):
            for query in reversed(queries):
                query.processAllAvailable()
            log.deliver(log_record)
        expected = [("a", at(0), at(59), 2), ("b", at(61), at(61), 1)]
        wait_until(
            lambda: sorted(
                collect_rows(
                    sessions.stored_sessions(spark, log.lake).drop("payload_bytes")
                )
            ),
            expected,
        )
    finally:
        runner.stop(*queries)


def test_alerts_require_history_table_and_pick_up_new_sensors_while_running(spark, log):
    with pytest.raises(TableError, match="there is no table"):
        deviation_alerts.start(spark, log.settings)
    history_table = lakehouse_table(spark, log.lake)
    history_table.overwrite(create_df(spark, HISTORY[:8], AGGREGATES_SCHEMA))
    query = deviation_alerts.start(
        spark, replace(log.settings, continuous=True, interval_seconds=0.2)
    )
    try:
        history_table.overwrite(create_df(spark, HISTORY, AGGREGATES_SCHEMA))
        log.deliver(reading(1, 0, "b", temperature=35))
        wait_until(
            lambda: collect_rows(
                deviation_alerts.alerts_table(spark, log.lake).read(), "sensor_id"
            ),
            [("b",)],
        )
    finally:
        query.stop()


def test_alarms_count_each_datapoint_once_regardless_of_arrival_order(
    spark, tmp_path, awkward_dir
):
    source = LogSourceFixture(tmp_path, STREAM_METRICS_SCHEMA)
    datapoints = read_table(awkward_dir, "stream_metrics")
    source.deliver(*datapoints[:200])
    runner.finish(alarms.start(spark, source.settings))
    source.deliver(*datapoints[150:-3])
    with dying("before", alarms.JOB_NAME):
        runner.finish(alarms.start(spark, source.settings))
    source.deliver(*datapoints[-6:])
    runner.finish(alarms.start(spark, source.settings))
    alarm_states_df = alarms.alarms_table(spark, source.lake).read()
    assert_matches_definition(alarm_states_df, awkward_dir, "throughput_alarms")


def test_catch_up_respects_batch_size_and_resumes_mid_backlog(spark, log):
    consumed = record(1, 0, b"seen")
    expired = record(2, 10, b"expired")
    backlog = [record(seq_num, 86_400 + seq_num, b"abc") for seq_num in range(3, 11)]
    log.deliver(consumed, expired, *reversed(backlog), *backlog[:2])
    scan_states_df = create_df(
        spark, [(MAIN_STREAM, "panels", "s0", at(0), 1, "stalled")], SCAN_STATES_SCHEMA
    )

    job = catch_up.CatchUpJob(spark, log.settings, "panels")
    with dying("before", "positions", spared=1):
        job.run(scan_states_df, batch_records=3)
    assert_same_rows(job.report(), [("s0", 1, 1, 3, 9, 5)])
    job = catch_up.CatchUpJob(spark, log.settings, "panels")
    job.run(scan_states_df, batch_records=3)
    assert_same_rows(job.report(), [("s0", 1, 1, 8, 24, 10)])
    assert_same_rows(job.reader.records.read(), backlog)
    assert_same_rows(job.reader.batches().select("last_sequence"), [(5,), (8,), (10,)])


def test_rate_limited_reader_advances_shards_evenly_and_another_reader_can_resume(
    spark, log
):
    records_by_shard = [
        [reading(10 * n, 2 * n + idx, shard=f"s{idx}") for n in range(3)]
        for idx in range(2)
    ]
    for shard_records in records_by_shard:
        log.deliver(*shard_records, shard_records[0])
    first_reader = paced.RateLimitedReader(spark, log.settings)
    with dying("before", "records", spared=1):
        runner.finish(first_reader.start(4))
    assert_same_rows(first_reader.positions(), [("s0", 10, "10"), ("s1", 10, "10")])

    second_reader = paced.RateLimitedReader(spark, log.settings, "other")
    runner.finish(
        second_reader.start(4, lambda df: paced.after(df, first_reader.positions()))
    )
    assert_same_rows(
        second_reader.records.read(), [records_by_shard[0][2], records_by_shard[1][2]]
    )

    log.deliver(new_record := reading(99, 99))
    runner.finish(first_reader.start(4))
    assert_same_rows(
        first_reader.records.read(),
        [*records_by_shard[0], *records_by_shard[1], new_record],
    )
    assert_same_rows(
        first_reader.batches().groupBy("batch_number").sum("record_count"),
        [(1, 4), (2, 2), (3, 1)],
    )
