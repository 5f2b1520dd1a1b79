"""Pack document chunks into training sequences using best-fit-decreasing vector bin packing.

A sequence has three capacities: tokens, documents and attention cost, which is the sum of the
squared chunk lengths when attention is masked at document boundaries. Chunks are placed longest
first. Among the open sequences where a chunk fits within all three limits, it is assigned to the
one that minimizes the weighted norm of the remaining capacity.

Chunks are hash-partitioned into buckets (lots) of bounded size, which are packed independently.
Each bucket follows the corpus's length distribution, so the overhead is about one partially filled
sequence per bucket.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from sensorlake.session import materialize

_PLACEMENT_COLUMNS = ("sequence_id", "offset")


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single training sequence.

    Attributes:
        attention: Maximum sum of squared chunk lengths. Defaults to the cost of a single chunk
            that fills the sequence.
        weights: Weights of the unused token, document and attention fractions in the best-fit score.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    @property
    def capacity(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.documents, self.attention or self.tokens**2], np.float64
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(int(self.capacity[2])))


def pack_sequences(
    chunks: DataFrame, limits: SequenceLimits = SequenceLimits(), lot_size: int = 8192
) -> DataFrame:
    """Assign each row of ``chunks`` a ``sequence_id`` and an ``offset``, packed contiguously from zero.

    Only ``length`` is read, with null treated as zero. Other columns pass through, except existing
    ``sequence_id`` and ``offset`` columns, which are replaced. Duplicate rows are placed separately.
    Raises ``ValueError`` if a chunk is too long to fit in any sequence.
    """
    input_df = chunks.drop(*_PLACEMENT_COLUMNS)
    length = coalesce(col("length"), lit(0)).cast("long").alias("length")
    staged = materialize(
        input_df.select(
            struct("*").alias("row"), length, monotonically_increasing_id().alias("n")
        )
    )
    row_count, max_length = staged.agg(count("*"), F.max("length")).first()
    if row_count and max_length > limits.longest_piece:
        raise ValueError(
            f"a piece has {max_length} tokens, but a sequence takes at most {limits.longest_piece}"
        )
    num_buckets = max(math.ceil(row_count / lot_size), 1)

    def pack_bucket(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("length", "descending"), ("n", "ascending")])
        sequence_ids, offsets = pack_best_fit(bucket["length"].to_numpy(), limits)
        return pa.table(
            [bucket["row"], sequence_ids * num_buckets + key[0].as_py(), offsets],
            ["row", *_PLACEMENT_COLUMNS],
        )

    output_schema = StructType(
        [
            staged.schema["row"],
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    return (
        staged.withColumn("lot", pmod(xxhash64("n"), lit(num_buckets)))
        .groupBy("lot")
        .applyInArrow(pack_bucket, output_schema)
        .select("row.*", *_PLACEMENT_COLUMNS)
    )


def pack_best_fit(
    lengths: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in the given order and return their zero-based sequence ids and offsets."""
    capacity = limits.capacity
    scale = (np.array(limits.weights) / capacity) ** 2
    free_capacity = np.empty((len(capacity), len(lengths)))
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for i, length in enumerate(lengths.tolist()):
        required = np.array([length, 1, length * length], np.float64)
        candidates = np.flatnonzero(free_capacity[0, :num_sequences] >= length)
        residual = free_capacity.take(candidates, axis=1) - required[:, None]
        feasible = np.flatnonzero(residual.min(axis=0) >= 0)
        if len(feasible):
            sequence_id = candidates[
                feasible[(scale @ (residual * residual))[feasible].argmin()]
            ]
        else:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
            free_capacity[:, sequence_id] = capacity
        sequence_ids[i], offsets[i] = (
            sequence_id,
            limits.tokens - free_capacity[0, sequence_id],
        )
        free_capacity[:, sequence_id] -= required
    return sequence_ids, offsets
