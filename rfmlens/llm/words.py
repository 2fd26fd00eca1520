"""Words, word hashes and shingles of Arrow text columns, computed on whole columns.

A word is a run of characters other than space and the control characters 9 to 13.  All
of those are single bytes in UTF-8, so words are found in the column's raw bytes without
building a Python string per word.  Hashes have 64 bits: with ten billion distinct values
the chance that a given one is shared by another is about one in a billion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACES = b" \t\n\x0b\x0c\r"
#: Bytes of text handled at once inside a task; a longer document is handled alone.  Hashing takes
#: about 50 times as much memory, which Python workers keep for later blocks.
BLOCK_BYTES = 500_000

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
_random = np.random.Generator(np.random.PCG64(20240701))
_BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE[~_IS_WORD] = 0
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[65:91] = _BYTE_VALUE[97:123]
_PLACES = _random.integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def word_count(text: Column) -> Column:
    """Number of words of a text column; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def row_blocks(batch: pa.RecordBatch, text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``size`` bytes of text each, one row at least."""
    if not batch.num_rows:
        return
    ends = text_bytes(batch.column(text))[1][1:]
    first = 0
    while first < batch.num_rows:
        start = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, start + size, "right")))
        yield batch.slice(first, last - first)
        first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows, one after another, and where each row starts and the
    last one ends.  Null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``n`` - 1 of an odd base and of its inverse modulo 2**64."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, in order, and for every row the index of its first word (with
    one more entry for the end).  ``lower`` treats A-Z as a-z."""
    data, rows = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
    inside = _IS_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[rows] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= ~inside[:-1]
    after[:-1] |= ~inside[1:]
    starts, ends = np.flatnonzero(inside & before), np.flatnonzero(inside & after)
    up, down = powers_of_base(len(data))
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((_LOWER_VALUE if lower else _BYTE_VALUE)[data] * up, out=sums[1:])
    return mixed((sums[ends + 1] - sums[starts]) * down[starts]), np.searchsorted(starts, rows)


def shingle_hashes(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside a row, and where each row's runs start.
    A row with fewer words, but at least one, has its whole sequence as its only run."""
    counts = np.diff(rows)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    firsts = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(firsts[-1]) + np.repeat(rows[:-1] - firsts[:-1], runs)
    left = np.repeat(rows[1:], runs) - at
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        total += np.where(left > k, padded[at + k], np.uint64(k + 1)) * _PLACES[k]
    return mixed(total), firsts


def row_sets(values: np.ndarray, firsts: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct values of every row."""
    for start, end in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        yield np.unique(values[start:end])
