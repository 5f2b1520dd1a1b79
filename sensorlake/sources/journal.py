"""Append-only Parquet storage with one numbered directory per batch::

    batch=7/arrival_date=2025-01-01/part-....parquet
    batch=7/_note.json

Each batch is written to a staging directory and committed with an atomic rename. Any Parquet reader
can read the full dataset; the manifests (``_note.json``) are only used by the job that appends.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, ntile
from pyspark.sql.types import StructType

from sensorlake.functions import clock
from sensorlake.operators.records import RETENTION
from sensorlake.schemas import ARRIVAL_COLUMN, RECORD_SORT_KEY
from sensorlake.session import cached
from sensorlake.sources.storage import Storage

BATCH_COLUMN = "batch"

_MANIFEST_FILE = "_note.json"
_MAX_RANGES_PER_SHARD = 48


class TableError(RuntimeError):
    """Raised when a table is in an unexpected state or was modified by a concurrent writer."""


class MicroBatch(NamedTuple):
    """Identifies a streaming query's micro-batch, which is replayed after a failure."""

    writer: str
    number: int


class CommitLog:
    """Commit directories ``label=0``, ``label=1``, ..., each with a manifest. Only one writer can claim an ID."""

    def __init__(self, spark: SparkSession, path: str, label: str):
        self.path = path.rstrip("/")
        self.storage = Storage(spark, path)
        self._label = label
        self._last = -1

    def folder(self, commit_id: int) -> str:
        return f"{self.path}/{self._label}={commit_id}"

    def numbers(self) -> list[int]:
        commit_ids = (
            int(name.removeprefix(f"{self._label}="))
            for name in self.storage.names(self.path)
        )
        return sorted(commit_id for commit_id in commit_ids if commit_id >= 0)

    def last(self) -> int:
        """Return the latest commit ID, or -1 if there are no commits."""
        latest_id = self._last
        if latest_id < 0 or not self.storage.exists(self.folder(latest_id)):
            latest_id = max(self.numbers(), default=-1)
        while self.storage.exists(self.folder(latest_id + 1)):
            latest_id += 1
        self._last = latest_id
        return latest_id

    def note(self, commit_id: int | None = None) -> dict:
        """Return a commit's manifest (the latest by default), or an empty dict if there are no commits."""
        commit_id = self.last() if commit_id is None else commit_id
        return (
            json.loads(
                self.storage.read_text(f"{self.folder(commit_id)}/{_MANIFEST_FILE}")
            )
            if commit_id >= 0
            else {}
        )

    def notes_backward(self) -> Iterator[tuple[int, dict]]:
        commit_id = self.last()
        while commit_id >= 0 and self.storage.exists(self.folder(commit_id)):
            yield commit_id, self.note(commit_id)
            commit_id -= 1

    def draft(self) -> str:
        return f"{self.path}/_drafts/{uuid.uuid4().hex}"

    def publish(self, staging_dir: str, commit_id: int, note: Mapping) -> bool:
        self.storage.write_text(f"{staging_dir}/{_MANIFEST_FILE}", json.dumps(note))
        return self.storage.publish(staging_dir, self.folder(commit_id))


class Journal(CommitLog):
    """A commit log of row batches, each partitioned by ``partitions``, a mapping of column name to expression."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitions: Mapping[str, Column] | None = None,
    ):
        super().__init__(spark, path, BATCH_COLUMN)
        self.spark = spark
        self.schema = schema
        self.partitions = dict(partitions or {})

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        batch_dirs = (
            [self.path] * (self.last() >= 0)
            if batch_ids is None
            else list(map(self.folder, batch_ids))
        )
        return read_partition_dirs(self.spark, self.path, batch_dirs, self.schema)

    def stream(self, **options: object) -> DataFrame:
        self.storage.make_folder(self.path)
        return self.spark.readStream.load(
            self.path, "parquet", self.schema, recursiveFileLookup=True, **options
        )

    def number_of(self, step: MicroBatch | None) -> int | None:
        """Return the ID of the batch that an earlier attempt of micro-batch ``step`` committed, if any."""
        for batch_id, manifest in self.notes_backward() if step else ():
            if manifest["step"] and manifest["step"][0] == step.writer:
                return batch_id if manifest["step"][1] == step.number else None
        return None

    def append(
        self,
        rows: DataFrame,
        step: MicroBatch | None = None,
        *,
        after: int | None = None,
        stretches: list[Row] | None = None,
        **note: object,
    ) -> int:
        """Append a batch, unless micro-batch ``step`` has already committed it, and return its ID.

        Args:
            after: The latest batch ID at the time the rows were selected. The append fails if
                another writer has committed since.
            stretches: Range statistics for exactly these rows, so a ``RecordJournal`` need not read them back.
        """
        if (batch_id := self.number_of(step)) is not None:
            return batch_id
        staging_dir = self.draft()
        enforce_schema(rows, self.schema).withColumns(self.partitions).write.parquet(
            staging_dir, partitionBy=list(self.partitions)
        )
        while True:
            latest_id = self.last() if after is None else after
            if self.publish(
                staging_dir,
                latest_id + 1,
                {
                    "step": step,
                    **note,
                    **self._summary(staging_dir, latest_id, stretches),
                },
            ):
                return latest_id + 1
            if after is not None:
                raise TableError(
                    f"another job added to {self.path} meanwhile; run this again"
                )

    def expired(self) -> list[int]:
        """Return the IDs of the batches that future appends no longer need."""
        return self.numbers()[:-1]

    def _summary(
        self, staging_dir: str, latest_id: int, stretches: list[Row] | None
    ) -> dict:
        return {}


class RecordJournal(Journal):
    """A deduplicated journal of log records, or of rows derived from them.

    Each manifest lists its batch's sequence number ranges, per shard and arrival hour. New records
    are compared only with batches whose ranges overlap their own: none in steady-state streaming,
    and none for a backlog whose ranges arrive out of order either. Unlike a watermarked
    ``dropDuplicates``, this never drops a record for arriving late.
    """

    def shards(self, batch_id: int | None = None) -> dict[str, list[int]]:
        """Return each shard's cumulative row count and maximum sequence number as of a batch."""
        return self.note(batch_id).get("shards", {})

    def newest_micros(self, batch_id: int | None = None) -> int | None:
        """Return the latest arrival time as of a batch, in epoch microseconds."""
        return self.note(batch_id).get("newest")

    @staticmethod
    def stretches_of(records: DataFrame, **sum_columns: Column) -> list[Row]:
        """Collect a few sequence number ranges per shard, each with its row count, latest arrival and named sums."""
        return _collect_range_stats(records, **sum_columns)

    def unseen(
        self,
        records: DataFrame,
        keys: Sequence[str] = RECORD_SORT_KEY,
        stretches: list[Row] | None = None,
    ) -> DataFrame:
        """Deduplicate ``records`` by ``keys`` and drop those already stored. Pass ``stretches`` to avoid a rescan."""
        deduplicated = records.dropDuplicates(list(keys))
        new_ranges = (
            _ranges_by_shard(
                _collect_range_stats(records) if stretches is None else stretches
            )
            if self.shards()
            else {}
        )
        overlapping_ids = []
        for batch_id, manifest in self.notes_backward():
            if not any(
                shard in manifest["shards"] and manifest["shards"][shard][1] >= r[0][0]
                for shard, r in new_ranges.items()
            ):
                break
            if any(
                _ranges_overlap(ranges, manifest["ranges"].get(shard, []))
                for shard, ranges in new_ranges.items()
            ):
                overlapping_ids.append(batch_id)
        if not overlapping_ids:
            return deduplicated
        bounds = [
            bound
            for ranges in new_ranges.values()
            for seq_range in ranges
            for bound in seq_range
        ]
        existing = self.read(overlapping_ids).filter(
            col("sequence_number").between(min(bounds), max(bounds))
        )
        return deduplicated.join(existing, list(keys), "left_anti").select(
            records.columns
        )

    def append_new(
        self,
        records: DataFrame,
        step: MicroBatch | None = None,
        keys: Sequence[str] = RECORD_SORT_KEY,
        typed: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        stretches: list[Row] | None = None,
    ) -> int:
        """Apply the ``typed`` transform to the ``unseen`` records and append them, evaluating ``records`` once."""
        latest_id = self.last()
        scans_twice = self.shards(latest_id) and stretches is None
        with (
            cached(records) if scans_twice and not records.is_cached else nullcontext()
        ):
            return self.append(
                typed(self.unseen(records, keys, stretches)), step, after=latest_id
            )

    def expired(self) -> list[int]:
        """Return the IDs of batches whose records are all past log retention, so no more duplicates can arrive."""
        cutoff_micros = (
            self.newest_micros() or 0
        ) - RETENTION.total_seconds() * 1_000_000
        return [
            batch_id
            for batch_id in super().expired()
            if (self.newest_micros(batch_id) or 0) <= cutoff_micros
        ]

    def _summary(
        self, staging_dir: str, latest_id: int, stretches: list[Row] | None
    ) -> dict:
        if stretches is None:
            stretches = _collect_range_stats(
                read_partition_dirs(self.spark, staging_dir, [staging_dir], self.schema)
            )
        shard_stats = self.shards(latest_id)
        arrivals = [self.newest_micros(latest_id)]
        for seq_range in stretches:
            row_count, max_sequence = shard_stats.get(
                seq_range.shard_id, (0, seq_range.high)
            )
            shard_stats[seq_range.shard_id] = [
                row_count + seq_range.rows,
                max(max_sequence, seq_range.high),
            ]
            arrivals.append(seq_range.newest)
        latest_arrival = max(
            (arrival for arrival in arrivals if arrival is not None), default=None
        )
        return {
            "ranges": _ranges_by_shard(stretches),
            "shards": shard_stats,
            "newest": latest_arrival,
        }


def read_partition_dirs(
    spark: SparkSession,
    base_path: str,
    partition_dirs: Sequence[str],
    schema: StructType,
) -> DataFrame:
    """Read the ``schema`` columns from directories under ``base_path``, whose names may encode partition values."""
    reader = spark.read.schema(schema)
    return (
        (reader.option("basePath", base_path) if partition_dirs else reader)
        .parquet(*partition_dirs)
        .select(schema.names)
    )


def enforce_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the ``schema`` columns and enforce nullability, which Spark's Parquet writer does not."""

    def build_cast_expr(name: str) -> str:
        expr = f"CAST({name} AS {schema[name].dataType.simpleString()})"
        if not schema[name].nullable:
            expr = f"coalesce({expr}, raise_error('required column {name} is null'))"
        return f"{expr} AS {name}"

    return rows.selectExpr(*map(build_cast_expr, schema.names))


def _collect_range_stats(records: DataFrame, **sum_columns: Column) -> list[Row]:
    """Collect range statistics per hour or group of hours. Like stream offsets, these are small: a few per shard."""
    arrival_micros = clock.epoch_micros(col(ARRIVAL_COLUMN))

    def build_range_aggs(
        low: Column | str, high: Column | str, rows: Column | str, arrival: Column | str
    ) -> list[Column]:
        bounds = F.min(low).alias("low"), F.max(high).alias("high")
        return [*bounds, F.sum(rows).alias("rows"), F.max(arrival).alias("newest")]

    sum_aggs = [F.sum(column).alias(name) for name, column in sum_columns.items()]
    return (
        records.groupBy("shard_id", floor(arrival_micros / (1000 * clock.HOUR_MS)))
        .agg(
            *build_range_aggs(
                "sequence_number", "sequence_number", lit(1), arrival_micros
            ),
            *sum_aggs,
        )
        .withColumn(
            "stretch",
            ntile(_MAX_RANGES_PER_SHARD).over(
                Window.partitionBy("shard_id").orderBy("low")
            ),
        )
        .groupBy("shard_id", "stretch")
        .agg(
            *build_range_aggs("low", "high", "rows", "newest"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .collect()
    )


def _ranges_by_shard(stretches: list[Row]) -> dict[str, list[list[int]]]:
    ranges = defaultdict(list)
    for seq_range in sorted(stretches, key=lambda row: row.low):
        ranges[seq_range.shard_id].append([seq_range.low, seq_range.high])
    return ranges


def _ranges_overlap(ranges: list[list[int]], other_ranges: list[list[int]]) -> bool:
    return any(
        low <= other_high and other_low <= high
        for low, high in ranges
        for other_low, other_high in other_ranges
    )
