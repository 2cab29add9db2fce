"""Vectorised text work on Arrow string columns: raw bytes, word and shingle hashes.

All functions look at the UTF-8 bytes of a whole batch at once.  Words are
runs of bytes other than space and the control characters 9 to 13; A-Z count
as a-z.  A hash is 64 bits wide, so two different words or shingles are taken
for equal about once in 2**64 comparisons.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1


@cache
def byte_codes(seed: int = 7) -> np.ndarray:
    """A random 64-bit code for each byte value."""
    return np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64)


@cache
def _lower_codes() -> np.ndarray:
    codes = byte_codes().copy()
    codes[65:91] = codes[97:123]
    return codes


@cache
def _space() -> np.ndarray:
    space = np.zeros(256, bool)
    space[[32, *range(9, 14)]] = True
    return space


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@cache
def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterable[pa.RecordBatch], rows: int = 1 << 10) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most so many rows, which bounds a task's working memory."""
    for batch in batches:
        for low in range(0, batch.num_rows, rows):
            yield batch.slice(low, rows)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each row's words begin (and the last end)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = _space()[data]
    after_break = np.empty(len(data) + 1, bool)
    after_break[0] = True
    after_break[1:] = space
    after_break[offsets] = True
    starts = np.flatnonzero(after_break[:-1] & ~space)
    before_break = np.append(space[1:], True)
    before_break[offsets[offsets > 0] - 1] = True
    ends = np.flatnonzero(before_break & ~space) + 1
    hashes = np.empty(len(starts), np.uint64)
    codes, i = _lower_codes(), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SEGMENT, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        power, inverse = _tables(SEGMENT if high - low <= SEGMENT else 1 << (high - low).bit_length())
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * power[:high - low], out=total[1:])
        hashes[i:j] = (total[ends[i:j] - low] - total[starts[i:j] - low]) * inverse[starts[i:j] - low]
        i = j
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_sets(words: np.ndarray, rows: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """Per row the sorted distinct hashes of its ``size``-word shingles.

    A row with fewer words has one shingle, its whole word sequence; a row
    without words has none.
    """
    factors = _powers(0xD6E8FEB86659FD93, size + 1)[1:]
    total = np.zeros(len(words), np.uint64)
    for k in range(min(size, len(words))):
        total[:len(words) - k] += words[k:] * factors[k]
    total = mix(total)
    sets = []
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if b - a >= size:
            found = np.sort(total[a:b - size + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        elif b > a:
            sets.append(mix(np.sum(words[a:b] * factors[:b - a], keepdims=True, dtype=np.uint64)))
        else:
            sets.append(total[:0])
    return sets
