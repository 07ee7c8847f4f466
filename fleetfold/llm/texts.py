"""Hashing of words and shingles over whole Arrow columns of text.

Words are maximal runs of characters other than space and ``\\t\\n\\v\\f\\r``, with A-Z lower-cased.
Hashes are taken over the column's UTF-8 bytes with numpy, so no Python object is made per
word, and they are the same in every process.
"""

from __future__ import annotations

import ctypes

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint64) + 1
_LOWER[65:91] += 32
_CHUNK = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, _CHUNK + 4096)
            def table(base: int) -> np.ndarray:
                steps = np.full(size, base % 2**64, np.uint64)
                steps[0] = 1
                return np.cumprod(steps, dtype=np.uint64)
            self.up, self.down = table(_BASE), table(pow(_BASE, -1, 2**64))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text (or binary) column and the offsets of its rows in them; null counts as empty."""
    if column.null_count:
        column = column.fill_null(pa.scalar("", column.type))
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start (byte), length in bytes and hash of every word; a word never crosses a row's end."""
    starts, lengths, hashes, lo, n = [], [], [], 0, len(data)
    while lo < n:
        hi = min(lo + _CHUNK, n)
        while hi < n and not _SPACE[data[hi]]:  # end the chunk at white space
            ahead = np.flatnonzero(_SPACE[data[hi:hi + _CHUNK]])
            hi = hi + int(ahead[0]) if len(ahead) else min(hi + _CHUNK, n)
        part = data[lo:hi]
        space = _SPACE[part]
        first = np.ones(len(part), bool)
        first[1:] = space[:-1]
        rows = offsets[np.searchsorted(offsets, lo):np.searchsorted(offsets, hi)] - lo
        first[rows] = True
        s = np.flatnonzero(first & ~space)
        if len(s):
            last = np.ones(len(part), bool)
            last[:-1] = space[1:]
            last[rows[rows > 0] - 1] = True
            e = np.flatnonzero(last & ~space) + 1
            up, down = _POWERS.upto(len(part) + 1)
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_LOWER[part] * up[:-1], out=total[1:])
            hashes.append(mix((total[e] - total[s]) * down[s]))
            starts.append(s + lo)
            lengths.append(e - s)
        lo = hi
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(lengths), np.concatenate(hashes)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    if len(values) < 2:
        return values
    keep = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its runs of ``size`` words.

    A row with fewer words has one element, its whole sequence; one without words has none.
    """
    data, offsets = column_bytes(column)
    starts, _, words = hash_words(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    runs = words
    for k in range(1, size):
        runs = mix(runs[:-1] * _STEP + words[k:]) if len(runs) else runs
    sets = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        if hi - lo >= size:
            sets.append(distinct(runs[lo:hi - size + 1]))
        elif hi > lo:
            run = words[lo:lo + 1]
            for k in range(1, hi - lo):
                run = mix(run * _STEP + words[lo + k:lo + k + 1])
            sets.append(mix(run + np.uint64(hi - lo)))
        else:
            sets.append(words[:0])
    return sets


def release_memory() -> None:
    """Give freed memory back to the system. Workers live on from stage to stage, and what one stage has
    freed would otherwise count against the next."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # not every C library has it
        trim(0)


def row_slices(column: pa.Array, limit: int = 2 << 20) -> list[tuple[int, int]]:
    """Ranges of rows that hold about ``limit`` bytes of text each, at least one row."""
    _, offsets = column_bytes(column)
    ranges, lo = [], 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        ranges.append((lo, hi))
        lo = hi
    return ranges
