"""Assigns each shard's records to consecutive buffers that are flushed by size or by age.

Each buffer starts where the previous one ended, so it depends on all earlier buffers. To avoid
processing a whole shard in one task, records are partitioned by hour, with the partition size bounded
by the shard's write limit. An hour's last buffer can only extend into the next hour's first minute,
and the number of records it takes from there is the carryover. Each hour first computes its outgoing
carryover for every possible incoming carryover. A sequential scan over these results, one row per
hour, then gives the offset at which each hour's first buffer starts.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    make_dt_interval,
    when,
    year,
)

from sensorlake.functions import clock
from sensorlake.schemas import ARRIVAL_COLUMN

# Pickle this module by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUFFER_SECONDS = 60
BUFFER_COLUMNS = [
    "buffer_bytes",
    "shard_id",
    "first_sequence",
    "year",
    "opened_at",
    "delivered_at",
    "reason",
]

_MAX_AGE_MICROS = BUFFER_SECONDS * 1_000_000
_HOUR_MICROS = clock.HOUR_MS * 1000
_PARTITION_KEYS = ["buffer_bytes", "shard_id", "year"]
_HOUR_KEYS = [*_PARTITION_KEYS, "hour"]
_HOUR_SCHEMA = "buffer_bytes long, shard_id string, year int, hour long"


def assign_buffers(records: DataFrame, now_micros: int) -> DataFrame:
    """Assign each record to a buffer and add that buffer's ``BUFFER_COLUMNS``.

    A buffer collects records from one shard and year, ordered by arrival time and sequence number,
    until it reaches ``buffer_bytes`` (``reason`` is "size") or is 60 seconds old ("age"). Until then
    it is "pending".

    Args:
        records: Deduplicated envelopes with ``payload_bytes`` and ``buffer_bytes``. Scanned twice.
    """
    micros = col("micros")
    hour_buckets = array_distinct(
        array(
            *(
                clock.floor_to_multiple(micros - lookback, _HOUR_MICROS)
                for lookback in (0, _MAX_AGE_MICROS)
            )
        )
    )
    timestamped_df = records.withColumns(
        {
            "year": year(ARRIVAL_COLUMN),
            "micros": clock.epoch_micros(col(ARRIVAL_COLUMN)),
        }
    )
    hourly_df = timestamped_df.withColumn("hour", explode(hour_buckets))
    carryovers_df = (
        hourly_df.groupBy(_HOUR_KEYS)
        .applyInArrow(_compute_carryovers, f"{_HOUR_SCHEMA}, takings array<long>")
        .repartition(*_PARTITION_KEYS)
        .sortWithinPartitions(_HOUR_KEYS)
        .mapInArrow(_propagate_carryovers, f"{_HOUR_SCHEMA}, lost long")
    )
    buffer_schema = (
        "first_sequence long, opened_at timestamp_ntz, filled_at timestamp_ntz"
    )
    deadline = col("opened_at") + make_dt_interval(secs=lit(BUFFER_SECONDS))
    is_expired = clock.epoch_micros(deadline) <= now_micros
    return (
        hourly_df.join(carryovers_df, _HOUR_KEYS)
        .select(*hourly_df.columns, "lost")
        .groupBy(_HOUR_KEYS)
        .applyInArrow(
            _assign_hour_buffers,
            f"{hourly_df.schema.toNullable().toDDL()}, {buffer_schema}",
        )
        .withColumns(
            {
                "delivered_at": coalesce("filled_at", when(is_expired, deadline)),
                "reason": when(isnotnull("filled_at"), "size")
                .when(is_expired, "age")
                .otherwise("pending"),
            }
        )
        .drop("micros", "hour", "filled_at")
    )


def _sort_and_find_buffer_ends(
    hour: pa.Table,
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the sorted rows, plus the end offset and is-full flag of a buffer starting at each row within the hour."""
    rows = hour.sort_by([("micros", "ascending"), ("sequence_number", "ascending")])
    micros = rows["micros"].to_numpy()
    sizes = rows["payload_bytes"].to_numpy()
    hour_row_count = np.searchsorted(micros, rows["hour"][0].as_py() + _HOUR_MICROS)
    cumulative_bytes = np.cumsum(sizes)
    ends_by_size = (
        np.searchsorted(
            cumulative_bytes,
            (cumulative_bytes - sizes)[:hour_row_count]
            + rows["buffer_bytes"][0].as_py(),
        )
        + 1
    )
    ends_by_age = np.searchsorted(micros, micros[:hour_row_count] + _MAX_AGE_MICROS)
    return rows, np.minimum(ends_by_size, ends_by_age), ends_by_size <= ends_by_age


def _compute_carryovers(hour: pa.Table) -> pa.Table:
    rows, ends, _ = _sort_and_find_buffer_ends(hour)
    last_end = np.concatenate([ends, np.arange(len(ends), len(rows) + 1)])
    while last_end.min() < len(ends):
        last_end = last_end[last_end]
    max_incoming = np.searchsorted(
        rows["micros"].to_numpy(), rows["hour"][0].as_py() + _MAX_AGE_MICROS
    )
    return (
        rows.select(_HOUR_KEYS)
        .slice(0, 1)
        .append_column("takings", pa.array([last_end[: max_incoming + 1] - len(ends)]))
    )


def _propagate_carryovers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Scan the sorted hours to resolve each one's incoming carryover.

    An hour with no successor has zero outgoing carryover, so state never leaks across gaps or shards.
    """
    carryover = 0
    for batch in batches:
        incoming_carryovers = []
        for outgoing_carryovers in batch["takings"]:
            incoming_carryovers.append(carryover)
            carryover = outgoing_carryovers[carryover].as_py()
        yield batch.select(_HOUR_KEYS).append_column(
            "lost", pa.array(incoming_carryovers, pa.int64())
        )


def _assign_hour_buffers(hour: pa.Table) -> pa.Table:
    rows, ends, is_full = _sort_and_find_buffer_ends(hour)
    bounds = [rows["lost"][0].as_py()]
    while bounds[-1] < len(ends):
        bounds.append(ends[bounds[-1]])
    starts = np.repeat(np.array(bounds[:-1], np.int64), np.diff(bounds))
    return (
        rows.slice(bounds[0], len(starts))
        .drop_columns("lost")
        .append_column("first_sequence", rows["sequence_number"].take(starts))
        .append_column("opened_at", rows[ARRIVAL_COLUMN].take(starts))
        .append_column(
            "filled_at",
            rows[ARRIVAL_COLUMN].take(
                pa.array(ends[starts] - 1, mask=~is_full[starts])
            ),
        )
    )
