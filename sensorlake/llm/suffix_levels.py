"""A log-structured suffix array index for finding repeated windows in one shard of text."""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_SCAN_STEP = 2048


class SuffixLevels:
    """Suffix arrays over ``data``, sorted by each suffix's window (its first ``depth`` bytes).

    Level ``i`` holds the suffixes of ``2 ** i`` batches, like a digit of a binary counter. Each new
    batch is sorted into a suffix array, merge-scanned against every level, and then promoted by
    merging arrays of equal rank (Bentley and Saxe, 1980). Windows that are already indexed are
    skipped. Levels store only positions, so sorting needs memory for just one batch.

    Attributes:
        repeated: Boolean mask of the positions whose window was also added at another position.
    """

    def __init__(self, data: bytes, depth: int):
        self._data, self._depth = data, depth
        self._view = sliding_window_view(np.frombuffer(data, np.uint8), depth)
        self.levels: dict[int, np.ndarray] = {}
        self.repeated = np.zeros(len(data), bool)

    def add(self, positions: np.ndarray) -> None:
        """Index the suffixes at ``positions``, which must not have been added before."""
        suffixes = self._suffix_array(positions)
        for level in self.levels.values():
            suffixes = self._unmatched(suffixes, level)
        rank = 0
        while rank in self.levels:
            suffixes = self._merged(suffixes, self.levels.pop(rank))
            rank += 1
        self.levels[rank] = suffixes

    def _suffix_array(self, positions: np.ndarray) -> np.ndarray:
        suffixes = positions[np.argsort(self._windows(positions), kind="stable")]
        windows = self._windows(suffixes)
        duplicate_indices = np.flatnonzero(windows[1:] == windows[:-1]) + 1
        self.repeated[suffixes[duplicate_indices]] = self.repeated[
            suffixes[duplicate_indices - 1]
        ] = True
        return np.delete(suffixes, duplicate_indices)

    def _unmatched(self, suffixes: np.ndarray, level: np.ndarray) -> np.ndarray:
        """Mark windows present in both arrays as repeated, and return ``suffixes`` without them."""
        unmatched = []
        for incoming, existing, indices in self._merge_scan(suffixes, level):
            if len(existing):
                candidates = existing[np.minimum(indices, len(existing) - 1)]
                is_match = self._windows(candidates) == self._windows(incoming)
                self.repeated[incoming[is_match]] = self.repeated[
                    candidates[is_match]
                ] = True
                incoming = incoming[~is_match]
            unmatched.append(incoming)
        return np.concatenate(unmatched)

    def _merged(self, suffixes: np.ndarray, level: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.insert(existing, indices, incoming)
                for incoming, existing, indices in self._merge_scan(suffixes, level)
            ]
        )

    def _merge_scan(
        self, suffixes: np.ndarray, level: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield aligned slices of two suffix arrays, with the insertion indices of the first into the second."""
        split_keys = sorted(
            self._window(pos)
            for array in (suffixes, level)
            for pos in array[_SCAN_STEP::_SCAN_STEP]
        )

        def split_array(array: np.ndarray) -> Iterator[np.ndarray]:
            bounds = [
                0,
                *(
                    bisect_left(array, split_key, key=self._window)
                    for split_key in split_keys
                ),
                len(array),
            ]
            return (array[start:end] for start, end in pairwise(bounds))

        for incoming, existing in zip(split_array(suffixes), split_array(level)):
            yield incoming, existing, np.searchsorted(
                self._windows(existing), self._windows(incoming)
            )

    def _window(self, position: int) -> bytes:
        return self._data[position : position + self._depth]

    def _windows(self, positions: np.ndarray) -> np.ndarray:
        return self._view[positions].view(f"S{self._depth}").ravel()
