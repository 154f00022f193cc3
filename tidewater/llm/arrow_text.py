"""Vectorised text handling for Arrow batches inside Spark tasks.

Operators that need every word, line or n-gram of whole documents would pay
dearly for one Python object per word.  These helpers work on the UTF-8 bytes
of an Arrow column instead: a block of documents becomes one NumPy byte array
with document offsets, and words, lines and their hashes become arrays of
positions.  Memory follows the block size, not the partition size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Text bytes handled at once; a longer document forms a block of its own.
BLOCK_BYTES = 1 << 20
# For steps that treat every document on its own and gain nothing from more of them at once.
SMALL_BLOCK_BYTES = 1 << 18

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True

# Digits, ASCII letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def limit_batches(spark: SparkSession, size: str = "4m") -> None:
    """Send rows to Python in batches of at most ``size`` from now on.

    Spark counts 10,000 rows a batch otherwise, which for long texts is far more
    than a task needs at once.  A limit that the session already has stays.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, size)


class _Powers:
    """Powers of an odd number modulo 2^64, for any exponent from two small tables."""

    _LOW_BITS = 16

    def __init__(self, base: int):
        self._base = base
        self._low = self._table(base, 1 << self._LOW_BITS)

    @staticmethod
    def _table(base: int, n: int) -> np.ndarray:
        return np.concatenate(([np.uint64(1)], np.cumprod(np.full(n - 1, base, np.uint64))))

    def _high(self, most: int) -> np.ndarray:
        return self._table(pow(self._base, 1 << self._LOW_BITS, 1 << 64), (most >> self._LOW_BITS) + 1)

    def first(self, n: int) -> np.ndarray:
        """Powers 0 to n - 1."""
        return (self._high(n)[:, None] * self._low).ravel()[:n] if n > len(self._low) else self._low[:n]

    def at(self, exponents: np.ndarray, most: int) -> np.ndarray:
        """Powers with the given exponents, none above ``most``."""
        low = self._low[exponents & (len(self._low) - 1)]
        return low * self._high(most)[exponents >> self._LOW_BITS]


_POWERS = tuple((_Powers(m), _Powers(pow(m, -1, 1 << 64))) for m in _MULTIPLIERS)
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, (2, 256), np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def segment_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash of ``values[start:end]`` for every segment, independent of where it lies."""
    powers, inverses = _POWERS[seed]
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers.first(len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * inverses.at(starts, len(values)))


def byte_codes(data: np.ndarray, lower: bool = False, seed: int = 0) -> np.ndarray:
    """A 64-bit code for every byte, the input of ``segment_hashes`` for text."""
    codes = _BYTE_CODES[seed]
    return (codes[LOWER] if lower else codes)[data]


def gram_hashes(values: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """Hashes of every run of ``n`` consecutive values."""
    starts = np.arange(max(0, len(values) - n + 1))
    return segment_hashes(values, starts, starts + n, seed)


class Block:
    """Some consecutive rows of a batch with the bytes of their texts."""

    def __init__(self, rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
        self.rows = rows
        self.data = data
        self.offsets = offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def column(self, name: str) -> np.ndarray:
        return self.rows.column(name).to_numpy(zero_copy_only=False)

    def words(self, lower: bool = False, alphabet: np.ndarray | None = None) -> Words:
        """Maximal runs of the alphabet's bytes, by default of anything but white space."""
        inside = ~WHITESPACE[self.data] if alphabet is None else alphabet[self.data]
        n = len(self.data)
        cut = np.zeros(n + 1, bool)
        cut[self.offsets] = True
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | cut[1:n]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | cut[1:n]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets), lower)


class Words:
    """Words of a block: byte ranges, and for document i the words bounds[i]:bounds[i + 1]."""

    def __init__(self, block: Block, starts, ends, bounds, lower: bool):
        self.block, self.starts, self.ends, self.bounds, self.lower = block, starts, ends, bounds, lower

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return segment_hashes(byte_codes(self.block.data, self.lower), self.starts, self.ends)

    def documents(self) -> np.ndarray:
        """Index of each word's document in the block."""
        return np.repeat(np.arange(len(self.block)), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column (null as empty) and its offsets, starting at 0."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut batches into blocks of about ``size`` text bytes, at least one row each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = text_bytes(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
            last = min(last, batch.num_rows)
            yield Block(batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                        offsets[first:last + 1] - offsets[first])
            first = last


def binaries(arrays: list[np.ndarray]) -> pa.Array:
    """A binary column whose values are the bytes of the given arrays."""
    return pa.array([a.tobytes() for a in arrays], pa.binary())
