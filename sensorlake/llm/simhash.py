"""Near-duplicate detection using SimHash, with an exact, tiled comparison of the fingerprints.

The difference in population count (popcount) is a lower bound on the Hamming distance between two
fingerprints, and the same holds per segment. Distinct fingerprints are therefore bucketed into
*cells* by their segment popcounts, and each cell is split into tiles. Two tiles are compared, using
XOR and a bit count, only if the L1 distance between their segment popcounts is within the radius.
There are no false negatives, and larger corpora use more segments to prune a larger share of pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from sensorlake.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
)
from sensorlake.llm.corpus import (
    to_utf8_bytes,
    build_dedup_verdicts,
    limit_arrow_batch_size,
    make_row_udf,
    summarize_with_rank,
)
from sensorlake.operators.lookup import Lookup, join_lookup
from sensorlake.session import materialize

BITS = 64
HASH_SEED = 42

_SHINGLES_PER_BATCH = 1 << 16
# Below this many fingerprints per cell, shuffling tiles costs more than comparing them.
_MIN_CELL_SIZE = 256


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, radius: int = 3, tile_size: int = 1024
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming distance ``radius``.

    Each cluster keeps the row with the smallest ``doc_id``. Null ids rank last, and exactly one row is
    kept on a tie. Null texts and texts with no words have fingerprint zero and are clustered as usual.

    Returns:
        For each input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``doc_key``, ``fingerprint``.
    """
    simhash_udf = make_row_udf(partial(simhash, shingle_words=shingle_words), "long")
    hashed_docs = summarize_with_rank(
        limit_arrow_batch_size(docs), fingerprint=simhash_udf(to_utf8_bytes())
    )
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("rank").alias("rank"), count("*").alias("n")
        )
    )
    roots = connected_components(
        link_similar_fingerprints(fingerprints, radius, tile_size)
    )
    members = materialize(
        fingerprints.join(roots, col("fingerprint") == col("node"), "left").select(
            *fingerprints.columns, coalesce("root", "fingerprint").alias("root")
        )
    )
    components = members.groupBy("root").agg(
        F.min("rank").alias("first"), F.sum("n").alias("group_size")
    )
    return build_dedup_verdicts(
        hashed_docs,
        join_lookup(members, components.filter("group_size > 1"), ["root"]),
        ["fingerprint"],
    )


def link_similar_fingerprints(
    distinct_df: DataFrame, radius: int, tile_size: int, segments: int | None = None
) -> DataFrame:
    """Return edges that directly or transitively connect any two ``fingerprint`` values within ``radius``.

    ``segments`` and ``tile_size`` only affect performance. By default, ``segments`` is chosen from the
    row count.
    """
    indexer = _CellIndexer(
        segments or _choose_segment_count(distinct_df.count()), radius
    )
    bucketed = distinct_df.select(
        "fingerprint", indexer.of(col("fingerprint")).alias("cell")
    )
    tile_counts = Lookup(
        bucketed.groupBy("cell").agg(ceil(count("*") / tile_size).alias("tiles")),
        ["cell"],
    )
    tiles = materialize(
        tile_counts.attach_to(bucketed)
        .groupBy("cell", pmod(xxhash64("fingerprint"), "tiles").alias("tile"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    neighbor_cells = transform(
        lit(indexer.steps_up()), lambda offset: col("cell") + offset
    )
    probes = tiles.select(
        struct("cell", "tile").alias("home"),
        col("members").alias("visitors"),
        explode(neighbor_cells).alias("cell"),
    )
    return (
        tile_counts.attach_to(probes)
        .withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
        .filter(struct("cell", "tile") >= col("home"))
        .join(tiles, ["cell", "tile"])
        .select("visitors", "members")
        .mapInArrow(partial(_compare_tiles, radius=radius), EDGE_SCHEMA)
    )


@dataclass(frozen=True)
class _CellIndexer:
    """Computes cell ids by treating a fingerprint's segment popcounts as digits."""

    segments: int
    radius: int

    @property
    def base(self) -> int:
        return math.ceil(BITS / self.segments) + self.radius + 1

    def of(self, fingerprint: Column) -> Column:
        cell_id = lit(0).cast("long")
        for low, high in pairwise(
            BITS * i // self.segments for i in range(self.segments + 1)
        ):
            segment = shiftrightunsigned(
                shiftleft(fingerprint, low), BITS - (high - low)
            )
            cell_id = cell_id * self.base + bit_count(segment)
        return cell_id

    def steps_up(self) -> list[int]:
        """Return the id offsets from a cell to itself and to each higher-numbered cell within the radius."""
        states = {(0, self.radius)}
        for _ in range(self.segments):
            states = {
                (offset * self.base + d, budget - abs(d))
                for offset, budget in states
                for d in range(-budget, budget + 1)
            }
        return sorted({offset for offset, _ in states if offset >= 0})


def _choose_segment_count(num_fingerprints: int) -> int:
    """Return the largest segment count with an expected cell size of at least ``_MIN_CELL_SIZE``, or 1."""

    def estimate_cell_size(segments: int) -> float:
        return num_fingerprints / (math.pi * BITS / segments) ** (segments / 2)

    return max(
        s for s in range(1, 13) if s == 1 or estimate_cell_size(s) >= _MIN_CELL_SIZE
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Reduce pairs within ``radius`` to star edges, so a dense cluster emits one edge per member, not per pair."""
    for batch in batches:
        edge_batches = []
        for left_tile, right_tile in zip(*batch.columns):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            matches = np.flatnonzero(
                np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= radius
            )
            if len(matches):
                edge_batches.append(
                    build_star_edges(
                        left[matches // len(right)], right[matches % len(right)]
                    )
                )
        if edge_batches:
            yield build_star_edges(
                *(
                    column.to_numpy()
                    for column in pa.Table.from_batches(edge_batches).columns
                )
            )
