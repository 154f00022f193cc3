"""Count-min sketches over all rows of a table.

Every task counts the cells that its hashes fall into, in one row of counters
for each hash function.  The partial sketches are added up by ranges of cells,
so that no task holds more than a few ranges, and the merged sketch stays a
DataFrame.  An estimate is the smallest of a hash's counters: never below its
true count, and above it only where it shares a cell in every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.arrow_text import binaries

ROWS = 2
# Cells whose counters one task adds up together, and the least width of a sketch.
RANGE_LOG2 = 20
# 2^28 cells in a row bound what at_least() sends to tasks to 64 MB, whatever the input.
MAX_WIDTH_LOG2 = 28
# Counts travel in the 12 bits that a cell's place in its range leaves free.
_MOST = (1 << 12) - 1
_GATHER = 2_000_000
_SCHEMA = "sketch_row int, cells int, counts binary"

Hashes = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]


def width_for(expected: int, cells_per_key: int = 4) -> int:
    """Log2 of a row's cells for about ``expected`` distinct hashes, within the bound."""
    return int(min(MAX_WIDTH_LOG2, max(RANGE_LOG2, int(expected * cells_per_key).bit_length())))


def _cells(hashes: np.ndarray, row: int, width_log2: int) -> np.ndarray:
    return (hashes >> np.uint64(32 * row)) & np.uint64((1 << width_log2) - 1)


def count_min(table: DataFrame, hashes: Hashes, width_log2: int, at_least: int | None = None) -> DataFrame:
    """The merged sketch of all hashes that ``hashes`` draws from the table's batches.

    ``hashes`` yields arrays of well mixed 64-bit hashes, one element for each
    occurrence.  A row of the result holds the counters of one range of cells, or
    with ``at_least`` a bit for each that tells whether it reaches that number.
    """
    def partial(batches):
        gathered, n = [], 0
        for found in hashes(batches):
            gathered.append(found)
            n += len(found)
            if n >= _GATHER:
                yield from _count(np.concatenate(gathered), width_log2)
                gathered, n = [], 0
        if n:
            yield from _count(np.concatenate(gathered), width_log2)

    n_ranges = ROWS << (width_log2 - RANGE_LOG2)
    return (table.mapInArrow(partial, _SCHEMA)
            .repartition(min(n_ranges, 64), "sketch_row", "cells").mapInArrow(_add(at_least), _SCHEMA))


def _count(hashes: np.ndarray, width_log2: int) -> Iterator[pa.RecordBatch]:
    for row in range(ROWS):
        cells, counts = np.unique(_cells(hashes, row, width_log2), return_counts=True)
        full, rest = np.divmod(counts, _MOST)
        again = np.repeat(np.arange(len(cells)), full)  # counts beyond 12 bits take several entries
        cells = np.concatenate((cells, cells[again]))
        counts = np.concatenate((rest, np.full(len(again), _MOST))).astype(np.uint32)
        order = np.argsort(cells, kind="stable")
        cells, counts = cells[order], counts[order]
        ranges = (cells >> np.uint64(RANGE_LOG2)).astype(np.int32)
        packed = (cells & np.uint64((1 << RANGE_LOG2) - 1)).astype(np.uint32) | counts << np.uint32(RANGE_LOG2)
        found, cuts = np.unique(ranges, return_index=True)
        yield pa.record_batch([pa.array(np.full(len(found), row, np.int32)), pa.array(found),
                               binaries(np.split(packed, cuts[1:]))], ["sketch_row", "cells", "counts"])


def _add(at_least: int | None):
    def run(batches):
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for row, cells, counts in zip(*(c.to_pylist() for c in batch.columns)):
                packed = np.frombuffer(counts, np.uint32)
                total = sums.setdefault((row, cells), np.zeros(1 << RANGE_LOG2, np.uint32))
                np.add.at(total, packed & np.uint32((1 << RANGE_LOG2) - 1), packed >> np.uint32(RANGE_LOG2))
        for (row, cells), total in sums.items():
            if at_least is not None:
                total = np.packbits(total >= at_least, bitorder="little")
            yield pa.record_batch([pa.array([row], pa.int32()), pa.array([cells], pa.int32()), binaries([total])],
                                  ["sketch_row", "cells", "counts"])
    return run


class AtLeast:
    """Tells in tasks which hashes have an estimate of at least ``n``.

    One bit for each cell answers that, so only bitmaps leave the merged sketch.
    """

    def __init__(self, table: DataFrame, hashes: Hashes, n: int, width_log2: int):
        bitmap = np.zeros((ROWS, (1 << width_log2) // 8), np.uint8)
        for row in count_min(table, hashes, width_log2, n).collect():
            found = np.frombuffer(row.counts, np.uint8)
            at = row.cells << (RANGE_LOG2 - 3)
            bitmap[row.sketch_row, at:at + len(found)] = found
        self.width_log2 = width_log2
        self.bitmap = table.sparkSession.sparkContext.broadcast(bitmap)

    def test(self, hashes: np.ndarray) -> np.ndarray:
        """False only where a hash certainly occurs fewer than ``n`` times."""
        found = np.ones(len(hashes), bool)
        for row, bits in enumerate(self.bitmap.value):
            cells = _cells(hashes, row, self.width_log2)
            found &= (bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found
