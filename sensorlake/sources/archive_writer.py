"""Write the raw archive: concatenated payload bytes in gzip files, partitioned by arrival year.

Spark's text writer appends a separator to every row, so the tasks write these files directly.
The write has two phases because a task may run twice. ``pack`` writes files to a staging directory
and returns a receipt for each; only receipts from the task attempt Spark accepts reach the caller.
``deliver`` then moves the files that have a receipt into the archive, and is idempotent.
"""

import gzip
import sys
import time
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit
from pyspark.sql.pandas.types import from_arrow_schema

from sensorlake.schemas import ARRIVAL_COLUMN, LOG_SORT_KEY, PAYLOAD_COLUMN
from sensorlake.sources.archive_reader import DELIVERED_PREFIX, FAILED_PREFIX
from sensorlake.sources.storage import Storage

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DELIVERY_FAILED = "delivery-failed"

_STAGING_DIR = "_staging"
_RETRY_DELAYS_SECONDS = (0.1, 1.0)
_RECEIPTS_ARROW_SCHEMA = pa.schema(
    [
        pa.field("file_name", pa.string(), nullable=False),
        pa.field("year", pa.int32(), nullable=False),
        pa.field("record_count", pa.int64(), nullable=False),
        pa.field("payload_bytes", pa.int64(), nullable=False),
    ]
)
RECEIPTS_SCHEMA = from_arrow_schema(_RECEIPTS_ARROW_SCHEMA)


def pack(records: DataFrame, root: str, file_bytes: int) -> DataFrame:
    """Stage the payloads in files of at most ``file_bytes`` uncompressed, and return their receipts.

    An oversized payload gets its own file. Every evaluation writes new files, so materialize the result.
    """
    payloads = records.select(
        F.year(ARRIVAL_COLUMN), lit(None).cast("string"), PAYLOAD_COLUMN
    )
    return payloads.mapInArrow(
        partial(_pack_batches, _to_arrow_uri(records, root), file_bytes),
        RECEIPTS_SCHEMA,
    )


def pack_groups(records: DataFrame, root: str, group_keys: Sequence[str]) -> DataFrame:
    """Like ``pack``, but stage one file per ``group_keys`` value, in log order. Each group must be small."""
    sorted_records = records.repartition(*group_keys).sortWithinPartitions(
        *group_keys, *LOG_SORT_KEY
    )
    payloads = sorted_records.select(
        F.year(ARRIVAL_COLUMN), concat_ws(" ", *group_keys), PAYLOAD_COLUMN
    )
    return payloads.mapInArrow(
        partial(_pack_batches, _to_arrow_uri(records, root), sys.maxsize),
        RECEIPTS_SCHEMA,
    )


def deliver(receipts: DataFrame, root: str) -> int:
    """Move the staged files in ``receipts`` into the archive; return the number sent to the error directory."""
    files_df = receipts.select("file_name", "year")
    return files_df.mapInArrow(
        partial(_deliver_batches, _to_arrow_uri(receipts, root)), files_df.schema
    ).count()


def _to_arrow_uri(rows: DataFrame, root: str) -> str:
    """Convert ``root`` to a URI that PyArrow filesystems accept."""
    return Storage(rows.sparkSession, root).uri(root).replace("s3a://", "s3://", 1)


def _pack_batches(
    uri: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(f"{root}/{_STAGING_DIR}")
    buffers: dict[int, list[bytes]] = defaultdict(list)
    buffer_sizes: dict[int, int] = defaultdict(int)

    def flush(year: int) -> pa.RecordBatch:
        name = f"{uuid.uuid4().hex}.gz"
        payloads = buffers.pop(year)
        with filesystem.open_output_stream(
            f"{root}/{_STAGING_DIR}/{name}", compression=None
        ) as file:
            file.write(gzip.compress(b"".join(payloads), compresslevel=6))
        return pa.record_batch(
            [[name], [year], [len(payloads)], [buffer_sizes.pop(year)]],
            schema=_RECEIPTS_ARROW_SCHEMA,
        )

    current_group = None
    for batch in batches:
        for year, group, payload in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            if group != current_group:
                current_group = group
                yield from map(flush, list(buffers))
            if buffer_sizes[year] and buffer_sizes[year] + len(payload) > file_bytes:
                yield flush(year)
            buffers[year].append(payload)
            buffer_sizes[year] += len(payload)
    yield from map(flush, list(buffers))


def _deliver_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deliver each file that is still staged, and yield the rows of failed deliveries."""
    filesystem, root = fs.FileSystem.from_uri(uri)

    def move_if_staged(name: str, target_dir: str) -> None:
        staged_path = f"{root}/{_STAGING_DIR}/{name}"
        if filesystem.get_file_info(staged_path).is_file:
            filesystem.create_dir(f"{root}/{target_dir}")
            filesystem.move(staged_path, f"{root}/{target_dir}/{name}")

    def deliver_or_quarantine(file_name: str, year: int) -> bool:
        for delay in (*_RETRY_DELAYS_SECONDS, 0):
            try:
                move_if_staged(file_name, f"{DELIVERED_PREFIX}/year={year:04d}")
                return False
            except OSError:
                time.sleep(delay)
        move_if_staged(file_name, f"{FAILED_PREFIX}/{DELIVERY_FAILED}/year={year:04d}")
        return True

    for batch in batches:
        yield batch.filter(
            pa.array(
                [deliver_or_quarantine(**receipt) for receipt in batch.to_pylist()],
                pa.bool_(),
            )
        )
