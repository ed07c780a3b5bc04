"""Rolling hashes and content-defined anchors over long token sequences.

Both repeat finders (over words and over bytes) need to know which stretches
of text occur more than once without shuffling one row per position. They
hash every run of ``k`` tokens and keep, for each window, only the run with
the smallest hash: equal windows keep the same run, and a text keeps about
two runs per window length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

MULTIPLIER = 0x9E3779B97F4A7C15
LOW_BITS = np.uint64(0xFFFFFFFF)
#: Tokens handled at once; keeps the numpy temporaries of a task near 100 MB.
SLICE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling(tokens: np.ndarray, k: int, multiplier: int = MULTIPLIER) -> np.ndarray:
    """Hash of each run of ``k`` consecutive tokens; empty if there are fewer."""
    n = len(tokens)
    if n < k:
        return np.empty(0, np.uint64)
    total, have = None, 0
    block, size, factor = tokens, 1, multiplier  # block[i]: hash of tokens[i : i + size]
    left = k
    while True:
        if left & 1:
            if total is None:
                total, have = block, size
            else:
                m = n - have - size + 1
                total = total[:m] * np.uint64(factor) + block[have : have + m]
                have += size
        left >>= 1
        if not left:
            return mix(total)
        m = n - 2 * size + 1
        block = block[:m] * np.uint64(factor) + block[size : size + m]
        factor = factor * factor & 0xFFFFFFFFFFFFFFFF
        size *= 2


def smallest(runs: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` consecutive run hashes, the index of the smallest (the first of equals).

    The upper half of a hash decides, so the choice depends on the window's
    content alone.
    """
    low = (runs & ~LOW_BITS) | np.arange(len(runs), dtype=np.uint64)
    size = 1
    while size * 2 <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if size < width:
        low = np.minimum(low[: len(low) - (width - size)], low[width - size :])
    return (low & LOW_BITS).astype(np.int64)


def window_anchors(tokens: np.ndarray, window: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(run hashes, anchor index of each window) of one token array."""
    runs = rolling(tokens, k)
    if len(tokens) < window:
        return runs, np.empty(0, np.int64)
    return runs, smallest(runs, window - k + 1)


def joined(documents: Iterable[np.ndarray], limit: int = SLICE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Concatenate documents up to about ``limit`` tokens: (tokens, start of each document and the end)."""
    parts: list[np.ndarray] = []
    size = 0
    for tokens in documents:
        parts.append(tokens)
        size += len(tokens)
        if size >= limit:
            yield _concatenated(parts)
            parts, size = [], 0
    if parts:
        yield _concatenated(parts)


def _concatenated(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) for p in parts], out=bounds[1:])
    return np.concatenate(parts), bounds


def inside(bounds: np.ndarray, n_windows: int, window: int) -> np.ndarray:
    """Which window starts keep their window inside one document."""
    ok = np.ones(n_windows, bool)
    for end in bounds[1:-1]:
        ok[max(0, end - window + 1) : end] = False
    return ok


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Mask of the positions below ``n`` that lie in any of the half-open intervals."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """A text column as UTF-8 bytes, null as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]
