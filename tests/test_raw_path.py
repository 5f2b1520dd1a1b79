import gzip
from dataclasses import replace
from pathlib import Path

import pytest

from sensorlake.sources import archive_writer
from sensorlake.sources.archive_reader import (
    read_archive,
    select_recovered_objects,
    scan_files,
)
from sensorlake.streaming import raw_path, runner
from tests.support.compare import assert_same_rows, wait_until
from tests.support.faults import FAILURE_POINTS, dying, fail_first_task_attempt
from tests.support.passes import over, passes
from tests.support.tables import reading, record


def _run_raw_path(spark, log, **options) -> dict[str, list[bytes]]:
    """Run the raw path and return the decompressed files visible to readers, grouped by folder."""
    runner.finish(raw_path.start(spark, log.settings, **options))
    return _read_landed_files(log)


def _read_landed_files(log) -> dict[str, list[bytes]]:
    archive_dir = Path(log.lake, raw_path.ARCHIVE)
    files_by_folder = {}
    for file in archive_dir.glob("ingesta*/**/*.gz"):
        folder = str(file.parent.relative_to(archive_dir))
        files_by_folder.setdefault(folder, []).append(
            gzip.decompress(file.read_bytes())
        )
    return files_by_folder


def _sort_bytes_per_folder(files_by_folder: dict[str, list[bytes]]) -> dict[str, bytes]:
    return {
        folder: bytes(sorted(b"".join(files)))
        for folder, files in files_by_folder.items()
    }


def test_records_are_archived_exactly_once_unmodified_by_arrival_year(spark, log):
    previous_year_record = record(1, -0.000001, b"a")
    binary_record = record(2, 0, b"\xff")
    log.deliver(previous_year_record, binary_record, binary_record, record(3, 0, b""))
    _run_raw_path(spark, log)
    retry = record(4, 1, b"\xff")
    log.deliver(previous_year_record, retry)
    assert _sort_bytes_per_folder(_run_raw_path(spark, log)) == {
        "ingesta/year=2024": b"a",
        "ingesta/year=2025": b"\xff\xff",
    }


def test_ledger_stats_are_computed_without_rereading_staged_files(spark, log):
    first = record(1, 0, b"a")
    empty = record(2, 0, b"", shard="s1")
    later = record(7, 7200, b"b")
    with passes(spark) as executions:
        for batch in ([first, first, empty], [first, later], [later]):
            log.deliver(*batch)
            _run_raw_path(spark, log)
    ledger = raw_path.ledger(spark, log.lake)
    assert not over(executions, "archive_ledger/_drafts")
    assert [ledger.note(n)["ranges"] for n in ledger.numbers()] == [
        {"s0": [[1, 1]], "s1": [[2, 2]]},
        {"s0": [[7, 7]]},
    ]
    assert ledger.shards() == {"s0": [2, 7], "s1": [1, 2]}
    assert _sort_bytes_per_folder(_read_landed_files(log)) == {
        "ingesta/year=2025": b"ab"
    }


def test_files_roll_over_at_buffer_size_without_splitting_payloads(spark, log):
    log.deliver(
        *(record(seq_num, 0, b"abcd") for seq_num in range(30)),
        record(99, 0, b"x" * 25),
    )
    files = _run_raw_path(spark, log, buffer_bytes=10)["ingesta/year=2025"]
    assert set(files) <= {b"abcd", b"abcdabcd", b"x" * 25}
    assert sum(map(len, files)) == 145


def test_full_buffer_flushes_immediately_and_remainder_survives_restart(spark, log):
    ledger = raw_path.ledger(spark, log.lake)
    query = raw_path.start(
        spark,
        replace(log.settings, continuous=True, interval_seconds=3600),
        buffer_bytes=4,
    )
    try:
        for seq_num, (payload, expected) in enumerate(
            [(b"ab", []), (b"cd", [b"abcd"]), (b"e", [b"abcd"])]
        ):
            log.deliver(record(seq_num, 0, payload))
            wait_until(ledger.last, seq_num)
            assert (
                list(_sort_bytes_per_folder(_read_landed_files(log)).values())
                == expected
            )
    finally:
        query.stop()
    assert _sort_bytes_per_folder(_run_raw_path(spark, log)) == {
        "ingesta/year=2025": b"abcde"
    }


def test_buffer_flushes_after_interval_when_source_is_idle(spark, log):
    log.deliver(record(1, 0, b"a"))
    query = raw_path.start(
        spark, replace(log.settings, continuous=True, interval_seconds=4)
    )
    try:
        wait_until(lambda: _read_landed_files(log), {"ingesta/year=2025": [b"a"]})
    finally:
        query.stop()


def test_ledger_batches_expire_after_log_retention(spark, log):
    for seq_num, seconds in enumerate([0, 10, 86_405]):
        log.deliver(record(seq_num, seconds, b"a"))
    log.settings = replace(log.settings, max_batch_bytes=1)
    _run_raw_path(spark, log)
    assert [
        Path(folder).name for folder in raw_path.find_expired_folders(spark, log.lake)
    ] == ["batch=0"]


@pytest.mark.parametrize("table", ["archive_receipts", "archive_ledger"])
@pytest.mark.parametrize("moment", FAILURE_POINTS)
def test_batch_is_archived_exactly_once_after_failure_at_any_step(
    spark, log, moment, table
):
    log.deliver(record(1, 0, b"a"), record(2, 0, b"b"))
    with dying(moment, table):
        _run_raw_path(spark, log)
    assert _sort_bytes_per_folder(_run_raw_path(spark, log)) == {
        "ingesta/year=2025": b"ab"
    }


def test_files_from_failed_task_attempt_are_not_archived(spark, log, monkeypatch):
    original_pack = archive_writer.pack
    monkeypatch.setattr(
        archive_writer,
        "pack",
        lambda *args: fail_first_task_attempt(original_pack(*args)),
    )
    log.deliver(record(1, 0, b"a"), record(2, 0, b"b"))
    assert _sort_bytes_per_folder(_run_raw_path(spark, log)) == {
        "ingesta/year=2025": b"ab"
    }


def test_undeliverable_records_go_to_error_folder(spark, log):
    blocked_path = Path(log.lake, raw_path.ARCHIVE, "ingesta", "year=2024")
    blocked_path.parent.mkdir(parents=True)
    blocked_path.write_text("a file where the folder should be")
    log.deliver(record(1, -1, b"a"), record(2, 0, b"b"))
    expected = {
        "ingesta-errores/delivery-failed/year=2024": b"a",
        "ingesta/year=2025": b"b",
    }
    assert _sort_bytes_per_folder(_run_raw_path(spark, log)) == expected


def test_archived_readings_round_trip(spark, log, tmp_path):
    archive_dir = str(tmp_path / "another archive")
    records = [reading(seq_num, seq_num, "ñ", note="}{") for seq_num in range(20)]
    log.deliver(*records)
    _run_raw_path(spark, log, archive=archive_dir)
    objects_df = select_recovered_objects(scan_files(read_archive(spark, archive_dir)))
    assert_same_rows(
        objects_df.select("year", "payload"),
        [(2025, r.payload.decode()) for r in records],
    )
