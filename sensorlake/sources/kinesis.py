"""A Spark data source for Amazon Kinesis Data Streams. Requires ``boto3`` on every node.

Offsets are Kinesis sequence numbers, one per shard, and each task reads the range (start, end].
Timestamps never determine which records are read. Arrival times are only used to choose where a
batch ends, so that shards stay aligned and no task reads more than 30 minutes of a shard.

Kinesis sequence numbers do not fit in 64 bits, so they are exposed as the string ``source_sequence``,
with ``sequence_number`` as a surrogate. The surrogate preserves order and is the same for every reader:
the record's effective arrival time (``due_ms``, the running maximum of its shard's arrival times in
milliseconds) times one million, plus its rank among the records in that millisecond.
"""

import heapq
import json
import math
import sys
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from itertools import count, islice, takewhile
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from sensorlake.schemas import LOG_SCHEMA, PAYLOAD_COLUMN, required

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SOURCE_SEQUENCE_COLUMN = "source_sequence"
KINESIS_LOG_SCHEMA = StructType(
    [*LOG_SCHEMA, required(SOURCE_SEQUENCE_COLUMN, StringType())]
)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MILLISECOND = timedelta(milliseconds=1)
_SEQUENCE_NUMBERS_PER_MS = 1_000_000
_BATCH_SPAN_MS = 30 * 60_000
# The binary search for a shard's end stops within this tolerance; the remainder is read sequentially.
_NEAR_MS = 1000
# Kinesis per-request limits.
_MAX_GET_RECORDS = 10_000
_MAX_PUT_RECORDS = 500
_MAX_PUT_BYTES = 5 * 1024 * 1024
_MAX_ATTEMPTS = 10


def connect(stream_arn: str) -> Any:
    """Create a Kinesis client for the stream's region, with adaptive retries to back off when throttled."""
    try:
        import boto3
        from botocore.config import Config
    except ImportError as error:
        raise ImportError("reading or writing a Kinesis stream needs boto3") from error
    retry_config = Config(retries={"mode": "adaptive", "max_attempts": _MAX_ATTEMPTS})
    return boto3.client(
        "kinesis", region_name=stream_arn.split(":")[3], config=retry_config
    )


class _Record(NamedTuple):
    arrival_micros: int
    partition_key: str
    shard_id: str
    number: int
    data: bytes
    sequence: str

    @property
    def position(self) -> dict:
        return {"sequence": self.sequence, "number": self.number}

    @property
    def due_ms(self) -> int:
        return self.number // _SEQUENCE_NUMBERS_PER_MS

    def is_after(self, position: dict) -> bool:
        return int(self.sequence) > int(position["sequence"])


@dataclass
class _ShardClient:
    client: Any
    arn: str
    shard_id: str
    behind_ms: int = 0

    def after(
        self, position: dict | None, page_size: int = _MAX_GET_RECORDS
    ) -> Iterator[_Record]:
        if position is None:
            return self._records(0, page_size, ShardIteratorType="TRIM_HORIZON")
        start = {
            "ShardIteratorType": "AFTER_SEQUENCE_NUMBER",
            "StartingSequenceNumber": position["sequence"],
        }
        return self._records(position["number"], page_size, **start)

    def end_after(self, first: _Record, cutoff_ms: float, exact: bool) -> _Record:
        """Return the first record at or after ``cutoff_ms``, or else binary search for the shard's last record.

        Unless ``exact`` is set, the last second of a busy shard is deferred to the next batch instead of read here.
        """
        high_ms = min(cutoff_ms, first.due_ms + self.behind_ms - _NEAR_MS)
        if candidate := self._first_due(high_ms, first):
            if high_ms == cutoff_ms or not exact:
                return candidate
            first = candidate
        while high_ms - first.due_ms > _NEAR_MS:
            mid_ms = (first.due_ms + high_ms) // 2
            first, high_ms = (
                (candidate, high_ms)
                if (candidate := self._first_due(mid_ms, first))
                else (first, mid_ms)
            )
        remaining = takewhile(
            lambda record: record.due_ms <= cutoff_ms, self.after(first.position)
        )
        return (deque(remaining, maxlen=1) or [first])[0]

    def _first_due(self, timestamp_ms: int, lower_bound: _Record) -> _Record | None:
        if timestamp_ms <= lower_bound.due_ms:
            return None
        start = {
            "ShardIteratorType": "AT_TIMESTAMP",
            "Timestamp": _EPOCH + timestamp_ms * _MILLISECOND,
        }
        record = next(self._records(0, 1, **start), None)
        return record if record and record.is_after(lower_bound.position) else None

    def _records(
        self, number: int, page_size: int, **start: object
    ) -> Iterator[_Record]:
        shard_iterator = self.client.get_shard_iterator(
            StreamARN=self.arn, ShardId=self.shard_id, **start
        )["ShardIterator"]
        while shard_iterator:
            response = self.client.get_records(
                StreamARN=self.arn, ShardIterator=shard_iterator, Limit=page_size
            )
            self.behind_ms = response["MillisBehindLatest"]
            for record in response["Records"]:
                arrival_ms = (
                    record["ApproximateArrivalTimestamp"] - _EPOCH
                ) // _MILLISECOND
                number = max(number, arrival_ms * _SEQUENCE_NUMBERS_PER_MS) + 1
                partition_key = record["PartitionKey"]
                sequence = record["SequenceNumber"]
                yield _Record(
                    arrival_ms * 1000,
                    partition_key,
                    self.shard_id,
                    number,
                    record["Data"],
                    sequence,
                )
            caught_up = self.behind_ms == 0 and len(response["Records"]) < page_size
            shard_iterator = None if caught_up else response.get("NextShardIterator")


@dataclass
class _ShardRange(InputPartition):
    shard_id: str
    after: dict | None
    through: dict


@dataclass
class _BatchPlanner:
    """Plans batches over a stream, tracking each shard's latest planned offset in ``reached``.

    With ``max_records`` or ``max_bytes``, records are counted during planning, so they are read
    twice. If ``drains`` is set, the reader stops at the end offsets the shards had when it started.
    """

    arn: str
    connect: Callable[[str], Any]
    max_records: int | None = None
    max_bytes: int | None = None
    drains: bool = True
    reached: dict[str, dict] = field(default_factory=dict)
    _last_records: dict[str, dict] | None = None

    def advance(self) -> dict[str, dict]:
        """Plan the next batch and return its end offsets."""
        unread = self._first_unread()
        if self.drains:
            if self._last_records is None:
                end_records = _parallel_starmap(
                    lambda shard, first: shard.end_after(first, math.inf, exact=True),
                    unread,
                )
                self._last_records = {end.shard_id: end.position for end in end_records}
            stop_offsets = self._last_records
            unread = [
                (s, first)
                for s, first in unread
                if s.shard_id in stop_offsets
                and not first.is_after(stop_offsets[s.shard_id])
            ]
        cutoff_ms = (
            min((first.due_ms for _, first in unread), default=0) + _BATCH_SPAN_MS
        )
        eligible = [
            (shard, first) for shard, first in unread if first.due_ms <= cutoff_ms
        ]
        if self.max_records or self.max_bytes:
            end_records = self._within_bounds([shard for shard, _ in unread])
        else:
            end_records = _parallel_starmap(
                lambda shard, first: shard.end_after(first, cutoff_ms, self.drains),
                eligible,
            )
        self.reached = dict(
            sorted(
                (
                    self.reached | {end.shard_id: end.position for end in end_records}
                ).items()
            )
        )
        return self.reached

    def read(self, partition: _ShardRange) -> Iterator[pa.RecordBatch]:
        shard = _ShardClient(self.connect(self.arn), self.arn, partition.shard_id)
        records = takewhile(
            lambda record: not record.is_after(partition.through),
            shard.after(partition.after),
        )
        while page := list(islice(records, _MAX_GET_RECORDS)):
            yield pa.record_batch(
                list(map(list, zip(*page))), schema=to_arrow_schema(KINESIS_LOG_SCHEMA)
            )

    def _first_unread(self) -> list[tuple[_ShardClient, _Record]]:
        client = self.connect(self.arn)
        pages = [client.list_shards(StreamARN=self.arn)]
        while token := pages[-1].get("NextToken"):
            pages.append(client.list_shards(NextToken=token))
        shards = [
            _ShardClient(client, self.arn, shard["ShardId"])
            for page in pages
            for shard in page["Shards"]
        ]
        first_records = _parallel_starmap(
            lambda shard: next(shard.after(self.reached.get(shard.shard_id), 1), None),
            zip(shards),
        )
        return [(shard, first) for shard, first in zip(shards, first_records) if first]

    def _within_bounds(self, shards: list[_ShardClient]) -> Iterator[_Record]:
        """Yield the next records in effective arrival order, up to the batch limits but always at least one."""
        page_size = min(
            self.max_records or _MAX_GET_RECORDS,
            _MAX_GET_RECORDS // max(len(shards), 1) + 1,
            _MAX_GET_RECORDS,
        )
        unread = (
            shard.after(self.reached.get(shard.shard_id), page_size) for shard in shards
        )
        total_bytes = 0
        for index, record in enumerate(
            islice(heapq.merge(*unread, key=lambda r: r.number), self.max_records)
        ):
            total_bytes += len(record.data)
            if index and total_bytes > (self.max_bytes or math.inf):
                return
            yield record


def _parallel_starmap(func: Callable, arg_tuples: Iterable[tuple]) -> list:
    with ThreadPoolExecutor() as pool:
        return list(pool.map(lambda args: func(*args), arg_tuples))


def _plan_shard_ranges(
    start: dict[str, dict], end: dict[str, dict]
) -> list[_ShardRange]:
    return [
        _ShardRange(shard, start.get(shard), offset)
        for shard, offset in end.items()
        if offset != start.get(shard)
    ]


class _KinesisBatchReader(_BatchPlanner, DataSourceReader):
    def partitions(self) -> list[_ShardRange]:
        return [
            partition
            for batch in iter(
                lambda: _plan_shard_ranges(self.reached, self.advance()), []
            )
            for partition in batch
        ]

    def read(self, partition: _ShardRange | None) -> Iterator[pa.RecordBatch]:
        """Read a shard range. For an empty stream, Spark still requests one partition and passes None."""
        return super().read(partition) if partition else iter(())


class _KinesisStreamReader(_BatchPlanner, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return self.advance()

    def partitions(self, start: dict, end: dict) -> list[_ShardRange]:
        return _plan_shard_ranges(start, end)


class _KinesisWriter(_BatchPlanner, DataSourceWriter):
    """Writes rows with at-least-once semantics: a task retry looks the same as a producer retry."""

    def write(self, iterator: Iterator[Row]) -> WriterCommitMessage:
        client = self.connect(self.arn)
        entries = (
            {"PartitionKey": row["partition_key"], "Data": bytes(row[PAYLOAD_COLUMN])}
            for row in iterator
        )
        while chunk := list(islice(entries, _MAX_PUT_RECORDS)):
            self._put(client, chunk)
        return WriterCommitMessage()

    def _put(self, client: Any, entries: list[dict]) -> None:
        request_bytes = sum(
            len(entry["Data"]) + len(entry["PartitionKey"].encode())
            for entry in entries
        )
        if request_bytes > _MAX_PUT_BYTES and (mid := len(entries) // 2):
            self._put(client, entries[:mid])
            self._put(client, entries[mid:])
            return
        for attempt in count(1):
            results = client.put_records(StreamARN=self.arn, Records=entries)["Records"]
            entries = [
                entry
                for entry, result in zip(entries, results)
                if "ErrorCode" in result
            ]
            if not entries:
                return
            if attempt == _MAX_ATTEMPTS:
                raise OSError(f"{self.arn} keeps refusing {len(entries)} records")
            time.sleep(0.05 * 2**attempt)


class KinesisLog(DataSource):
    """Reads log records from, and writes messages to, the stream whose ARN is given as the path."""

    connect = staticmethod(connect)

    @classmethod
    def name(cls) -> str:
        return "kinesis_log"

    def schema(self) -> StructType:
        return KINESIS_LOG_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _KinesisBatchReader(self.options["path"], self.connect)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _KinesisStreamReader(
            self.options["path"],
            self.connect,
            **json.loads(self.options.get("pace", "{}")),
        )

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return _KinesisWriter(self.options["path"], self.connect)
