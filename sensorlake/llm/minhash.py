"""Document fingerprints using b-bit one-permutation MinHash with optimal densification.

Each shingle is hashed once. The hash selects a bin, and each bin keeps its minimum hash (Li, Owen
and Zhang, 2012). An empty bin copies the first non-empty bin in its own probe sequence, which is
the same for all documents (Shrivastava, 2017). Only the lowest bits of each bin are stored, and
the similarity estimate corrects for their chance collisions (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from xxhash import xxh3_64_intdigest

from sensorlake.llm.corpus import to_utf8_bytes, make_row_udf

_EMPTY = np.iinfo(np.uint64).max
# The increment and the two multipliers of SplitMix64.
_GAMMA, _FIRST_MIX, _SECOND_MIX = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


@dataclass(frozen=True)
class MinHasher:
    """Computes fingerprints of word shingles. Only fingerprints built with the same settings are comparable."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bins < 1 or self.shingle_words < 1 or not 1 <= self.bits <= 8:
            raise ValueError(
                "a fingerprint needs a bin, a word per shingle and 1 to 8 bits per bin"
            )

    def fingerprint(self, column: str = "text") -> Column:
        """Apply ``sketch`` to a text column."""
        return make_row_udf(self.sketch, "binary")(to_utf8_bytes(column))

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Apply ``estimate`` to two fingerprint columns."""
        return make_row_udf(self.estimate, "double")(left, right)

    def sketch(self, text: bytes) -> bytes:
        """Return the packed fingerprint of a text, after lowercasing A-Z and splitting on whitespace."""
        hashes = self._shingle_hashes(text)
        # Select the bin from the upper 32 bits so that the stored low bits are independent of it.
        bin_indices = (hashes >> 32) * np.uint64(self.bins) >> 32
        min_hashes = np.full(self.bins, _EMPTY, np.uint64)
        np.minimum.at(min_hashes, bin_indices.view(np.int64), hashes)
        empty_bins = np.flatnonzero(min_hashes == _EMPTY)
        filled_bins = np.flatnonzero(min_hashes != _EMPTY)
        donor_hashes = min_hashes[
            filled_bins[self._probe_order[empty_bins][:, filled_bins].argmin(axis=1)]
        ]
        # Rehash per bin; otherwise one chance collision between two short texts would count in many bins.
        min_hashes[empty_bins] = _mix_bits(donor_hashes + empty_bins.astype(np.uint64))
        low_bits = np.unpackbits(min_hashes.astype(np.uint8)).reshape(self.bins, 8)[
            :, -self.bits :
        ]
        return np.packbits(low_bits).tobytes()

    def estimate(self, left: bytes | None, right: bytes | None) -> float | None:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingles; null if either fingerprint is null."""
        if left is None or right is None:
            return None
        xor_bytes = np.frombuffer(left, np.uint8) ^ np.frombuffer(right, np.uint8)
        mismatched_bins = (
            np.unpackbits(xor_bytes, count=self.bins * self.bits)
            .reshape(self.bins, -1)
            .any(axis=1)
        )
        return max(
            0.0,
            1 - np.count_nonzero(mismatched_bins) / self.bins / (1 - 0.5**self.bits),
        )

    def _shingle_hashes(self, text: bytes) -> np.ndarray:
        """Hash each shingle. A text that is empty or shorter than one shingle yields a single hash."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split(), repeat(self.seed)), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.ones(len(word_hashes) - width + 1, np.uint64)
        for offset in range(width):
            hashes = hashes * _GAMMA + word_hashes[offset : offset + len(hashes)]
        return _mix_bits(hashes)

    @cached_property
    def _probe_order(self) -> np.ndarray:
        """Matrix whose entry ``[i, j]`` is the position of bin ``j`` in the probe sequence of bin ``i``."""
        random_keys = _mix_bits(
            np.arange(1, self.bins**2 + 1, dtype=np.uint64) * _GAMMA
            + np.uint64(self.seed)
        )
        return (
            random_keys.reshape(self.bins, self.bins)
            .argsort(axis=1)
            .astype(np.min_scalar_type(self.bins))
        )


def fingerprint_documents(
    docs: DataFrame, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Return ``doc_id`` and a binary ``fingerprint`` for every row, including duplicates, without a shuffle.

    Identical texts have identical fingerprints. All texts without words, including nulls, share one.
    """
    return docs.select("doc_id", hasher.fingerprint().alias("fingerprint"))


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _FIRST_MIX
    values = (values ^ values >> 27) * _SECOND_MIX
    return values ^ values >> 31
