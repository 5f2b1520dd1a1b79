"""Test the Kinesis connector against a fake client. The stream ARN is a placeholder."""

import json
import pickle
import random
import sys
import uuid
from collections.abc import Iterator
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark import cloudpickle

from sensorlake import Settings
from sensorlake.sources import kinesis
from sensorlake.sources.lake import hot_view
from sensorlake.sources.log import read_log, write_log
from sensorlake.streaming import hot_path, runner
from sensorlake.streaming.catch_up import CatchUpJob
from sensorlake.streaming.paced import RateLimitedReader
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import dying
from tests.support.tables import at, create_df, millis, record

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STREAM_ARN = "arn:aws:kinesis:xx-test-1:000000000000:stream/made-up"


def sequence(index: int) -> str:
    """Return a sequence number with as many digits as a real Kinesis one."""
    return str(49 * 10**54 + 17 * index)


class FakeKinesisClient:
    """Fake client that serves one file per shard in small pages and throttles the first put of each record."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.refused = set()

    def fill(self, shard: str, *records: tuple[datetime, bytes]) -> None:
        entries = [
            {
                "ApproximateArrivalTimestamp": arrival.replace(tzinfo=UTC),
                "SequenceNumber": sequence(index),
                "PartitionKey": "a",
                "Data": data,
            }
            for index, (arrival, data) in enumerate(records)
        ]
        (self.folder / f"{shard}.shard").write_bytes(pickle.dumps(entries))

    def _records(self, shard: str) -> list[dict]:
        return pickle.loads((self.folder / f"{shard}.shard").read_bytes())

    def list_shards(self, **request):
        first, *rest = request.get("NextToken") or sorted(
            file.stem for file in self.folder.glob("*.shard")
        )
        return {"Shards": [{"ShardId": first}], "NextToken": rest}

    def get_shard_iterator(self, **request):
        start_predicate = {
            "TRIM_HORIZON": lambda _: True,
            "AT_TIMESTAMP": lambda entry: entry["ApproximateArrivalTimestamp"]
            >= request["Timestamp"],
            "AFTER_SEQUENCE_NUMBER": lambda entry: entry["SequenceNumber"]
            > request["StartingSequenceNumber"],
        }[request["ShardIteratorType"]]
        matches = map(start_predicate, self._records(request["ShardId"]))
        return {"ShardIterator": (request["ShardId"], [*matches, True].index(True))}

    def get_records(self, **request):
        shard, offset = request["ShardIterator"]
        remaining = self._records(shard)[offset:]
        page = remaining[: min(request["Limit"], 2)]
        arrivals = [
            entry["ApproximateArrivalTimestamp"]
            for entry in remaining[max(len(page) - 1, 0) :]
        ]
        lag_ms = (
            max((max(arrivals) - arrivals[0]) // timedelta(milliseconds=1), 1)
            if len(arrivals) > 1
            else 0
        )
        return {
            "Records": page,
            "NextShardIterator": (shard, offset + len(page)),
            "MillisBehindLatest": lag_ms,
        }

    def put_records(self, **request):
        payloads = [entry["Data"] for entry in request["Records"]]
        if len(payloads) > 500 or sum(map(len, payloads)) > 5 * 2**20:
            raise ValueError("request too large")
        accepted = [data for data in payloads if data in self.refused]
        results = [
            {} if data in self.refused else {"ErrorCode": "throttled"}
            for data in payloads
        ]
        self.refused.update(payloads)
        (self.folder / f"{uuid.uuid4()}.put").write_bytes(pickle.dumps(accepted))
        return {"Records": results}


@pytest.fixture
def service(tmp_path, monkeypatch) -> FakeKinesisClient:
    monkeypatch.setattr(
        kinesis.KinesisLog,
        "connect",
        staticmethod(lambda _: FakeKinesisClient(tmp_path)),
    )
    return FakeKinesisClient(tmp_path)


@pytest.fixture
def settings(tmp_path) -> Settings:
    return Settings(STREAM_ARN, str(tmp_path / "lake"), "kinesis")


def _batches(reader, start: dict | None = None) -> Iterator[list[tuple]]:
    """Yield the rows of each micro-batch until the reader's offset stops advancing."""
    start = start or reader.initialOffset()
    while (end := reader.latestOffset()) != start:
        arrow_batches = (
            batch
            for partition in reader.partitions(start, end)
            for batch in reader.read(partition)
        )
        yield [
            tuple(row.values()) for batch in arrow_batches for row in batch.to_pylist()
        ]
        start = end


def _create_stream_reader(**pace):
    return kinesis.KinesisLog(
        {"path": STREAM_ARN, "pace": json.dumps(pace)}
    ).streamReader(None)


def test_reads_all_shards_and_assigns_sequence_numbers_in_shard_order(
    spark, service, settings
):
    service.fill("s0", (at(1), b"a"), (at(0), b"b"), (at(7200), b"\xff"))
    service.fill("s1", (at(1), b"c"))
    service.fill("s2")
    first_base = millis(at(1)) * 1_000_000
    later_base = millis(at(7200)) * 1_000_000
    expected = [
        (*record(first_base + 1, 1, b"a"), sequence(0)),
        (*record(first_base + 2, 0, b"b"), sequence(1)),
        (*record(later_base + 1, 7200, b"\xff"), sequence(2)),
        (*record(first_base + 1, 1, b"c", shard="s1"), sequence(0)),
    ]
    assert_same_rows(read_log(spark, settings), expected)


@pytest.mark.parametrize(
    "pace",
    [{"drains": False}, {"max_records": 7}, {"max_bytes": 15}, {"max_bytes": 1}],
    ids=str,
)
def test_batches_respect_limits_without_losing_or_renumbering_records(service, pace):
    rng = random.Random(1)
    for shard in ("s0", "s1"):
        arrival_seconds = accumulate(rng.choices([0, 0.3, 5, -20, 40, 2500], k=60))
        service.fill(shard, *((at(seconds), b"ab") for seconds in arrival_seconds))
    all_rows = [row for batch in _batches(_create_stream_reader()) for row in batch]
    batches = list(_batches(_create_stream_reader(**pace)))
    assert len({row[2:4] for row in all_rows}) == len(all_rows) == 120
    assert_same_rows((row for batch in batches for row in batch), all_rows)
    assert len(batches) > 1 and ("drains" in pace or max(map(len, batches)) <= 7)


@pytest.mark.parametrize("offset_seconds", [-60, 60])
def test_one_minute_clock_skew_loses_no_records(service, offset_seconds):
    reader = _create_stream_reader(drains=False)
    records = []
    consumed = []
    for i in range(30):
        records.append(
            (
                datetime.now(UTC) + timedelta(seconds=offset_seconds - i % 3 * 9),
                b"%d" % i,
            )
        )
        service.fill("s0", *records)
        consumed += [
            row[4] for batch in _batches(reader, reader.reached) for row in batch
        ]
    assert consumed == [data for _, data in records]


def test_job_resumes_from_checkpoint_and_discovers_new_shard(spark, service, settings):
    settings = replace(settings, max_batch_records=1)
    service.fill("s0", (at(5), b"1"), (at(6), b"2"))
    hot_path.refresh_view(spark, settings)
    service.fill("s1", (at(0), b"3"))
    rows_added = collect_rows(
        hot_path.refresh_view(spark, settings), "shard_id", "rows_added"
    )
    assert sorted(rows_added) == [("s0", 0), ("s1", 1)]
    view = hot_view(spark, settings.lake)
    assert_same_rows(view.read().select("raw_payload"), [("1",), ("2",), ("3",)])
    assert view.journal.numbers() == [0, 1, 2]


def test_catch_up_starts_from_native_kinesis_sequence_numbers(spark, service, settings):
    service.fill("s0", *((at(seconds), b"%d" % seconds) for seconds in range(4)))
    schema = (
        "stream_name string, view_name string, shard_id string, sequence_number string"
    )
    job = CatchUpJob(spark, settings, "panels", "main")
    job.run(
        spark.createDataFrame([("main", "panels", "s0", sequence(1))], schema),
        batch_records=3,
    )
    assert_same_rows(
        job.reader.records.read().select("kinesis_data"), [(b"2",), (b"3",)]
    )
    assert collect_rows(job.reader.positions(), "source_sequence") == [(sequence(3),)]


def test_rate_limiting_counts_records_on_executors_and_resumes_mid_offset_range(
    spark, service, settings, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("records were fetched only to be counted")

    monkeypatch.setattr(kinesis._BatchPlanner, "_within_bounds", fail_if_called)
    arrivals = {"s0": [0, 2, 4], "s1": [1, 3, 4000, 9000]}
    for shard, seconds in arrivals.items():
        service.fill(shard, *((at(second), b"%d" % second) for second in seconds))
    reader = RateLimitedReader(spark, settings)
    with dying("before", "positions"):
        runner.finish(reader.start(2))
    runner.finish(reader.start(3))
    batches = (
        collect_rows(reader.records.read([batch_id]), "kinesis_data")
        for batch_id in reader.records.numbers()
    )
    assert [sorted(int(data) for (data,) in batch) for batch in batches] == [
        [0, 1],
        [2, 3, 4],
        [4000],
        [9000],
    ]
    assert_same_rows(
        reader.batches().groupBy("batch_number").sum("record_count"),
        [(1, 2), (2, 3), (3, 1), (4, 1)],
    )


def test_publishing_respects_request_limits_and_retries_throttled_records(
    spark, service
):
    payloads = [b"%d" % i for i in range(1200)] + [
        bytes([byte]) * 1_000_000 for byte in range(7)
    ]
    write_log(
        create_df(spark, [record(0, 0, data) for data in payloads]).coalesce(1),
        STREAM_ARN,
        "kinesis",
    )
    accepted = [
        data
        for file in service.folder.glob("*.put")
        for data in pickle.loads(file.read_bytes())
    ]
    assert sorted(accepted) == sorted(payloads)
