"""Whole texts as numpy arrays: bytes, words and range hashes of Arrow string columns.

Everything here works inside a task on one Arrow batch. Texts are read as UTF-8 bytes
without building Python strings; temporary arrays are bounded by working through a
batch in blocks, so one very long text costs no more than many short ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BLOCK = 1 << 18
#: Bytes that part words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
#: A fixed random 64-bit number for each byte value, and the same with A-Z read as a-z.
BYTE_CODES = np.random.default_rng(20250101).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]

_BASE = 0x9E3779B97F4A7C15 & ~7 | 5
_powers: dict[int, np.ndarray] = {}


def bound_batches(spark: SparkSession, size: int = 8 << 20) -> None:
    """Let Spark hand texts to Python in batches of at most `size` bytes, or what the session has if that is less.

    A batch is held several times at once, by the JVM as well as by Python, for each task
    of an executor. The setting changes no result.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    now = int(re.sub(r"\D", "", spark.conf.get(key)))
    if not 0 < now <= size:
        spark.conf.set(key, str(size))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power_table(base: int, size: int) -> np.ndarray:
    if len(_powers.get(base, ())) < size:
        table = np.full(max(size, BLOCK + (1 << 16)), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base]


class RangeHash:
    """Hashes of any ranges of a sequence of 64-bit symbols, equal for equal content."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self._inverse = _power_table(pow(_BASE, -1, 1 << 64), n + 1)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * _power_table(_BASE, n + 1)[:n], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start] + (end - start).astype(np.uint64))

    def all_of(self, length: int) -> np.ndarray:
        """The hash of each range of `length` symbols, by start."""
        last = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:last]) * self._inverse[:last] + np.uint64(length))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of texts end to end, and where each text starts and ends; NULL is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold about `size` bytes; no text is cut."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end
        pa.default_memory_pool().release_unused()


def words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = BYTE_CODES) -> tuple[np.ndarray, ...]:
    """The words of texts: a hash of each, its first byte, the byte after it, and each text's first word.

    A word is a longest run of bytes that are not ASCII white space. Long input is
    hashed in blocks that end between words where they can.
    """
    inside = ~SPACES[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first, after = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = np.empty(len(first), np.uint64)
    at = 0
    while at < len(first):
        upto = max(at + 1, int(np.searchsorted(after, first[at] + BLOCK, side="right")))
        low = first[at]
        hashes[at:upto] = RangeHash(codes[data[low : after[upto - 1]]])(first[at:upto] - low, after[at:upto] - low)
        at = upto
    return hashes, first, after, np.searchsorted(first, offsets)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new run of equal values in all of the columns starts."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = False
        for column in columns:
            new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)
