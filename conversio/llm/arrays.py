"""Arrow text columns as numpy arrays: the positions and 64-bit hashes of words and lines.

The operators that work on bytes share these helpers. A column is handled in pieces of a few
hundred kilobytes, so that the working arrays stay small however large an Arrow batch is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)

#: The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = (32, 9, 10, 11, 12, 13)


def byte_table(values: bytes | tuple[int, ...]) -> np.ndarray:
    """A lookup table that is True at the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(values)] = True
    return table


_IS_SPACE = byte_table(SPACES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64, for exponents below n at least."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, PIECE_BYTES + 1), base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


def pieces(column: pa.Array | pa.ChunkedArray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows of about ``limit`` bytes.

    Yields (first row, bytes, bounds): row i of the piece holds bytes[bounds[i]:bounds[i + 1]].
    NULL counts as empty. A row longer than the limit makes a piece of its own.
    """
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    first = 0
    for chunk in chunks:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        n = len(chunk)
        if not n:
            continue
        _, offsets, data = chunk.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[chunk.offset : chunk.offset + n + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        lo = 0
        while lo < n:
            hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + limit, side="right")) - 1)
            yield first + lo, raw[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo]
            lo = hi
        first += n


class SegmentHasher:
    """64-bit hashes of byte ranges; equal bytes get equal hashes in every process."""

    def __init__(self, data: np.ndarray):
        up, self._down = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


class Words(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    per_row: np.ndarray


def words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """The maximal runs of bytes that are not white space; no word crosses a row."""
    gap = np.ones(len(data) + 1, dtype=bool)
    solid = ~_IS_SPACE[data]
    gap[1:] = ~solid
    gap[bounds] = True
    start = np.flatnonzero(solid & gap[:-1])
    gap[:-1] = ~solid
    gap[-1] = True
    gap[bounds] = True
    end = np.flatnonzero(solid & (gap[1:])) + 1
    first = np.searchsorted(start, bounds)
    per_row = np.diff(first)
    return Words(start, end, np.repeat(np.arange(len(per_row)), per_row), per_row)


def lines(data: np.ndarray, bounds: np.ndarray) -> Words:
    """The lines between line feeds, empty ones included; every row has at least one."""
    feeds = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([bounds[:-1], feeds + 1]), kind="stable")
    end = np.sort(np.concatenate([feeds, bounds[1:]]), kind="stable")
    per_row = np.diff(np.searchsorted(feeds, bounds)) + 1
    return Words(start, end, np.repeat(np.arange(len(per_row)), per_row), per_row)


def count_between(places: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many of the sorted places lie in each range from start up to end."""
    return np.searchsorted(places, end) - np.searchsorted(places, start)


def windows(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` successive words of one row, and the index of each window's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = np.flatnonzero(row[:n] == row[size - 1 :])
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    return mix(total[inside]), inside


def sequence_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run hashes[start:end], in order."""
    up, down = _power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])
