"""Split text into stretches by minimizer, so identical windows always fall in stretches with the same anchor.

A window's anchor is its minimizer: the smallest hash among its substrings of a fixed, shorter length.
It depends only on the window's bytes, and adjacent windows usually share it. A stretch is the byte
range covered by a run of consecutive windows with the same anchor.
"""

import numpy as np

STRETCHES_TYPE = "struct<anchor: array<long>, start: array<int>, stop: array<int>, recurs: array<boolean>>"

_WINDOWS_PER_BLOCK = 1 << 14
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def find_stretches(data: bytes, window: int, anchor_length: int) -> tuple:
    """Return the ``STRETCHES_TYPE`` fields. ``recurs`` flags stretches that may repeat a window internally."""
    text = np.frombuffer(data, np.uint8)
    blocks = [
        _block_stretches(
            text[offset : offset + _WINDOWS_PER_BLOCK + window - 1],
            offset,
            window,
            anchor_length,
        )
        for offset in range(0, len(text) - window + 1, _WINDOWS_PER_BLOCK)
    ]
    return tuple(map(np.concatenate, zip(*blocks))) or ([], [], [], [])


def _block_stretches(
    text: np.ndarray, offset: int, window: int, anchor_length: int
) -> tuple:
    hashes = _rolling_hashes(text, anchor_length)
    anchor_positions = _leftmost_minima(hashes, window - anchor_length + 1)
    anchors = hashes[anchor_positions].view(np.int64)
    boundaries = np.flatnonzero(anchors[1:] != anchors[:-1])
    first = np.append(0, boundaries + 1)
    last = np.append(boundaries, len(anchors) - 1)
    start = (offset + first).astype(np.int32)
    stop = (offset + last + window).astype(np.int32)
    return (
        anchors[first],
        start,
        stop,
        anchor_positions[first] != anchor_positions[last],
    )


def _rolling_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by repeatedly doubling the hashed width."""
    hashes = (text + np.uint64(1)) * np.uint64(_HASH_MULTIPLIER)
    width = 1
    while width < length:
        step = min(width, length - width)
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, width, 1 << 64))
            + hashes[step:]
        )
        width += step
    return hashes


def _leftmost_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each sliding window, comparing only the upper bits."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return (minima & index_mask).view(np.int64)
