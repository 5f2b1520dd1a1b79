"""Exact substring deduplication of long passages using suffix arrays.

A corpus-wide suffix array does not fit on one machine, so suffixes are sharded by content:

1. Split texts into stretches, such that identical windows share an anchor (minimizer hash). A stretch
   with a unique anchor cannot contain a repeat, and filtering these out only shuffles the anchors.
2. Deduplicate and count the stretches, so a passage with a million copies is indexed once.
3. Partition the stretches by anchor into shards of bounded size. Each shard adds its suffixes in
   batches to a log-structured suffix array index (``SuffixLevels``), which compares the bytes.
4. Join the repeated ranges back to every occurrence of their stretch.

A common phrase can cause skew, giving one anchor more distinct stretches than a shard should hold.
These stretches are treated as separate texts and split recursively with a longer anchor, up to the
full window. Anchors only determine the partitioning, so the result is exact.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    inline,
    length,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from sensorlake.llm.corpus import to_utf8_bytes, document_key, make_row_udf
from sensorlake.llm.scratch import Store, scratch_tables
from sensorlake.llm.stretches import STRETCHES_TYPE, find_stretches
from sensorlake.llm.suffix_levels import SuffixLevels
from sensorlake.operators.lookup import Lookup
from sensorlake.session import materialize

_RANGES_TYPE = "array<struct<start: int, stop: int>>"


def remove_repeats(
    docs: DataFrame,
    *,
    window: int = 200,
    batch_suffixes: int = 1 << 16,
    shard_suffixes: int = 1 << 19,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries. Null texts and texts shorter than the window have nothing
    removed. Every row counts as an occurrence, so duplicate rows have their text removed. Ids may be
    duplicated or null.

    Args:
        batch_suffixes: Number of suffixes a task sorts at once. Only affects performance.
        shard_suffixes: Approximate number of suffixes indexed per shard. Only affects performance.

    Returns:
        For each input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` UTF-8 byte ranges, and
        the remaining bytes as ``kept``. A range can end inside a multi-byte character.
    """
    texts = docs.select(
        document_key().alias("owner"),
        to_utf8_bytes().alias("data"),
        lit(1).alias("copies"),
    )
    anchor_lengths = sorted({max(window // 3, 1), window - window // 16, window})
    with scratch_tables(docs.sparkSession, "repeats") as store:
        search = _RepeatSearch(window, batch_suffixes, shard_suffixes, store)
        ranges = materialize(search.repeated_ranges(texts, anchor_lengths))
    return texts.join(ranges, "owner", "left").select(
        "owner.doc_id",
        length("data").cast("long").alias("n_bytes"),
        coalesce("ranges", array()).alias("removed"),
        make_row_udf(_remove_ranges, "binary")(
            "data", "ranges.start", "ranges.stop"
        ).alias("kept"),
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """Distributed repeat search. Both join sides are materialized so that Spark can split skewed keys."""

    window: int
    batch_suffixes: int
    shard_suffixes: int
    store: Store

    def repeated_ranges(self, texts: DataFrame, anchor_lengths: list[int]) -> DataFrame:
        """Return the maximal repeated ``ranges`` per ``owner``. Expects ``owner``, ``data`` and ``copies``."""
        anchor_length, *remaining_lengths = anchor_lengths
        stretches = self.store(self._suspect_stretches(texts, anchor_length))
        deduped = self.store(
            stretches.groupBy("anchor", "data").agg(F.sum("copies").alias("copies"))
        )
        suffix_counts = deduped.groupBy("anchor").agg(
            F.sum(self._suffix_count()).alias("load")
        )
        hot_keys = Lookup(
            suffix_counts.filter(col("load") > self.shard_suffixes).select("anchor"),
            ["anchor"],
        )
        deduped = deduped.withColumn("owner", _digest())
        if remaining_lengths and not hot_keys.rows.isEmpty():
            skewed_ranges = self.repeated_ranges(
                self.store(hot_keys.attach_to(deduped, "left_semi")), remaining_lengths
            )
            stretch_ranges = self._indexed(
                hot_keys.attach_to(deduped, "left_anti")
            ).unionByName(skewed_ranges)
        else:
            stretch_ranges = self._indexed(deduped)
        return self.store(
            stretches.select(
                "owner", col("start").alias("base"), _digest().alias("stretch")
            )
            .join(stretch_ranges.withColumnRenamed("owner", "stretch"), "stretch")
            .select("owner", "base", inline("ranges"))
            .groupBy("owner")
            .agg(_collect_ranges(col("base") + col("start"), col("base") + col("stop")))
            .select(
                "owner",
                make_row_udf(_merge_ranges, _RANGES_TYPE)(
                    "ranges.start", "ranges.stop"
                ).alias("ranges"),
            )
        )

    def _suspect_stretches(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        """Return the candidate stretches whose anchor occurs more than once, with their bytes as ``data``."""
        split_udf = make_row_udf(
            partial(find_stretches, window=self.window, anchor_length=anchor_length),
            STRETCHES_TYPE,
        )
        stretches = self.store(
            texts.select("owner", "copies", split_udf("data").alias("cut")).select(
                "owner",
                "copies",
                inline(arrays_zip("cut.anchor", "cut.start", "cut.stop", "cut.recurs")),
            )
        )
        occurrences = F.sum(col("copies") + col("recurs").cast("int")).alias(
            "occurrences"
        )
        repeated_anchors = self.store(
            stretches.groupBy("anchor")
            .agg(occurrences)
            .filter("occurrences > 1")
            .select("anchor")
        )
        candidate_ranges = self.store(
            stretches.join(repeated_anchors, "anchor", "left_semi")
            .groupBy("owner")
            .agg(_collect_ranges(col("start"), col("stop"), "anchor"))
        )
        slices = make_row_udf(_extract_ranges, "array<binary>")(
            "data", "ranges.start", "ranges.stop"
        )
        return (
            texts.join(candidate_ranges, "owner")
            .select(
                "owner", "copies", "ranges.anchor", "ranges.start", slices.alias("data")
            )
            .select("owner", "copies", inline(arrays_zip("anchor", "start", "data")))
        )

    def _indexed(self, stretches: DataFrame) -> DataFrame:
        num_suffixes = stretches.agg(F.sum(self._suffix_count())).first()[0] or 1
        shard = pmod(
            xxhash64("anchor"), lit(math.ceil(num_suffixes / self.shard_suffixes))
        )
        window = self.window
        batch_suffixes = self.batch_suffixes
        return self.store(
            stretches.withColumn("shard", shard)
            .groupBy("shard")
            .applyInArrow(
                lambda table: _search_shard(table, window, batch_suffixes),
                f"owner binary, ranges {_RANGES_TYPE}",
            )
        )

    def _suffix_count(self) -> Column:
        return length("data") - (self.window - 1)


def _search_shard(stretches: pa.Table, window: int, batch_suffixes: int) -> pa.Table:
    """Return the repeated ranges of each stretch in a shard, omitting stretches with no repeats."""
    texts = stretches["data"].to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64)
    base_offsets = np.cumsum(lengths) - lengths
    stretch_ids = np.repeat(np.arange(len(texts)), lengths - (window - 1))
    positions = np.arange(len(stretch_ids)) + stretch_ids * (window - 1)

    index = SuffixLevels(b"".join(texts), window)
    for start in range(0, len(positions), batch_suffixes):
        index.add(positions[start : start + batch_suffixes])
    is_repeated = (
        index.repeated[positions] | (stretches["copies"].to_numpy() > 1)[stretch_ids]
    )

    continues_run = (
        is_repeated[1:] & is_repeated[:-1] & (stretch_ids[1:] == stretch_ids[:-1])
    )
    is_start = is_repeated & ~np.append(False, continues_run)
    is_end = is_repeated & ~np.append(continues_run, False)
    row_indices, list_offsets = np.unique(stretch_ids[is_start], return_index=True)
    local_offsets = (positions - base_offsets[stretch_ids]).astype(np.int32)
    ranges = pa.StructArray.from_arrays(
        [local_offsets[is_start], local_offsets[is_end] + window], ["start", "stop"]
    )
    range_lists = pa.ListArray.from_arrays(np.append(list_offsets, len(ranges)), ranges)
    return pa.table(
        {"owner": stretches["owner"].take(row_indices), "ranges": range_lists}
    )


def _digest() -> Column:
    return unhex(sha2("data", 256))


def _collect_ranges(start: Column, stop: Column, *extra_cols: str) -> Column:
    """Collect a text's distinct ranges. Their count is bounded by its length, even with duplicate rows."""
    return collect_set(
        struct(start.alias("start"), stop.alias("stop"), *extra_cols)
    ).alias("ranges")


def _merge_ranges(starts: list[int], stops: list[int]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(zip(starts, stops)):
        if merged and start <= merged[-1][1]:
            start, prev_stop = merged.pop()
            stop = max(stop, prev_stop)
        merged.append((start, stop))
    return merged


def _extract_ranges(data: bytes, starts: list[int], stops: list[int]) -> list[bytes]:
    return [data[start:stop] for start, stop in zip(starts, stops)]


def _remove_ranges(
    data: bytes, starts: list[int] | None, stops: list[int] | None
) -> bytes:
    return (
        b"".join(_extract_ranges(data, [0, *stops], [*starts, len(data)]))
        if starts
        else data
    )
