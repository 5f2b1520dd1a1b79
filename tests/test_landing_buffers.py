"""Check the landing buffers against a record-at-a-time reference implementation."""

import gzip
import random
from dataclasses import replace
from datetime import timedelta
from itertools import accumulate
from pathlib import Path

import pytest

from sensorlake.settings import SettingsError
from sensorlake.streaming import landing_buffers, runner
from tests.support.compare import assert_same_rows, wait_until
from tests.support.faults import dying
from tests.support.tables import Record, read_records, record


def _fill_buffers(records: set[Record], buffer_bytes: int) -> list[tuple[tuple, bytes]]:
    """Return the expected metadata row and content of each buffer."""
    buffers_by_partition = {}
    latest_arrival = max((r.arrival for r in records), default=None)
    for r in sorted(records, key=lambda r: (r.arrival, r.sequence_number)):
        buffers = buffers_by_partition.setdefault((r.shard_id, r.arrival.year), [])
        is_open = buffers and r.arrival - buffers[-1][0].arrival < timedelta(seconds=60)
        if (
            not is_open
            or sum(len(buffered.payload) for buffered in buffers[-1]) >= buffer_bytes
        ):
            buffers.append([])
        buffers[-1].append(r)
    results = []
    for buffer in (
        buffer for buffers in buffers_by_partition.values() for buffer in buffers
    ):
        first = buffer[0]
        content = b"".join(r.payload for r in buffer)
        deadline = first.arrival + timedelta(seconds=60)
        age_flush = (
            (deadline, "age") if deadline <= latest_arrival else (None, "pending")
        )
        flush = (
            (buffer[-1].arrival, "size") if len(content) >= buffer_bytes else age_flush
        )
        row = (
            buffer_bytes,
            *first.key,
            first.arrival.year,
            first.arrival,
            *flush,
            len(buffer),
            len(content),
        )
        results.append((row, content))
    return results


def _files(log) -> list[bytes]:
    files = Path(log.lake, landing_buffers.JOB_NAME).glob("archive/ingesta/year=*/*.gz")
    return sorted(gzip.decompress(file.read_bytes()) for file in files)


def test_deliveries_match_reference_for_both_buffer_sizes(spark, data_dir):
    expected = [
        row
        for size in (5_242_880, 16_384)
        for row, _ in _fill_buffers(read_records(data_dir), size)
    ]
    assert_same_rows(
        landing_buffers.landing_buffer_deliveries(spark, data_dir), expected
    )


def test_pending_records_survive_restarts_and_flush_exactly_once_in_never_idle_shard(
    spark, log
):
    rng = random.Random(3)
    arrival_seconds = accumulate(rng.choices([0, 1, 10, 20, 30], k=900), initial=-4000)
    records = [
        record(seq, seconds, rng.randbytes(rng.choice([0, 2, 5])))
        for seq, seconds in enumerate(arrival_seconds)
    ]

    def run_job() -> None:
        runner.finish(
            landing_buffers.start(spark, log.settings, buffer_bytes=14, other_sizes=[5])
        )

    log.deliver(*records[:300])
    run_job()
    log.deliver(*records[290:301])
    with dying("before", "archive_ledger"):
        run_job()
    log.deliver(*records[295:])
    run_job()
    primary_buffers = _fill_buffers(set(records), 14)
    other_buffers = _fill_buffers(set(records), 5)
    assert_same_rows(
        landing_buffers.listed_buffers(spark, log.lake),
        [row for row, _ in primary_buffers + other_buffers],
    )
    assert _files(log) == sorted(
        content for row, content in primary_buffers if "pending" not in row
    )
    with pytest.raises(SettingsError, match="cannot change"):
        landing_buffers.start(spark, log.settings, buffer_bytes=15)


def test_full_buffer_flushes_without_waiting_for_interval(spark, log):
    query = landing_buffers.start(
        spark,
        replace(log.settings, continuous=True, interval_seconds=3600),
        buffer_bytes=3,
    )
    try:
        query.processAllAvailable()
        log.deliver(record(1, 0, b"ab"), record(2, 1, b"cd"), record(3, 2, b"e"))
        wait_until(lambda: _files(log), [b"abcd"])
    finally:
        query.stop()
