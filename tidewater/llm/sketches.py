"""Two Bloom filters that tell which hashes may occur more than once in a table.

The first filter holds the hashes seen once, the second those seen again: a hash
goes into the second one where the first has it already.  Every task reports the
bits that it would set in both.  The reports are merged by ranges of bits,
streamed, so that no task holds more than a few ranges: a bit that two tasks
report for the first filter is set in the second.  Only the second filter comes
back.  It never misses a repeated hash; a full filter merely lets more single
ones through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrow_text import binaries

# Upper bound of a filter: 2^29 bits are 64 MB, whatever the input.
MAX_CELLS_LOG2 = 29
RANGE_LOG2 = 20
HASHES = 2
_TWICE = np.uint32(1 << 31)
# Cells that a task gathers before it reports them.
_REPORT_CELLS = 4_000_000


def sketch_size(expected: int, cells_per_key: int = 8) -> int:
    """Log2 of the bits for about ``expected`` distinct hashes, within the bound."""
    return int(min(MAX_CELLS_LOG2, max(16, int(expected * cells_per_key).bit_length())))


def cells_of(hashes: np.ndarray, size_log2: int) -> list[np.ndarray]:
    """The cell of each hash under each of the filter's hash functions."""
    mask = np.uint64((1 << size_log2) - 1)
    return [((hashes >> np.uint64(32 * i)) & mask).astype(np.uint32) for i in range(HASHES)]


class RepeatFilter:
    """The merged filter of hashes seen twice, sent to tasks as a broadcast of bounded size."""

    def __init__(self, spark, bitmap: np.ndarray, size_log2: int):
        self.size_log2 = size_log2
        self.bitmap = spark.sparkContext.broadcast(bitmap)

    def maybe_repeated(self, hashes: np.ndarray) -> np.ndarray:
        """False only where a hash certainly occurs once."""
        found = np.ones(len(hashes), bool)
        bitmap = self.bitmap.value
        for cells in cells_of(hashes, self.size_log2):
            found &= (bitmap[cells >> np.uint32(3)] >> (cells & np.uint32(7)).astype(np.uint8)) & 1 == 1
        return found


def _reports(cells: list[np.ndarray], size_log2: int) -> Iterator[pa.RecordBatch]:
    found, counts = np.unique(np.concatenate(cells), return_counts=True)
    ranges = found >> np.uint32(RANGE_LOG2)
    inside = (found & np.uint32((1 << RANGE_LOG2) - 1)) | np.where(counts > 1, _TWICE, np.uint32(0))
    cuts = np.flatnonzero(np.diff(ranges)) + 1
    keys = ranges[np.concatenate(([0], cuts))].astype(np.int32)
    yield pa.record_batch([pa.array(keys), binaries(np.split(inside, cuts))], ["cells", "hits"])


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for key, hits in zip(batch.column(0).to_pylist(), batch.column(1)):
            hits = np.frombuffer(hits.as_buffer(), np.uint32)
            if key not in filters:
                filters[key] = np.zeros(1 << RANGE_LOG2, bool), np.zeros(1 << RANGE_LOG2, bool)
            once, twice = filters[key]
            at = hits & ~_TWICE
            twice[at] |= once[at] | (hits >= _TWICE)
            once[at] = True
    for key, (_, twice) in filters.items():
        bits = np.packbits(twice, bitorder="little")
        yield pa.record_batch([pa.array([key], pa.int32()), binaries([bits])], ["cells", "hits"])


def repeat_filter(table: DataFrame, hashes: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
                  size_log2: int) -> RepeatFilter:
    """Filter all hashes that ``hashes`` draws from the table's batches.

    ``hashes`` yields arrays of well mixed 64-bit hashes, one element for each
    occurrence that counts.
    """
    def report(batches):
        gathered, n = [], 0
        for found in hashes(batches):
            if len(found):
                gathered += cells_of(found, size_log2)
                n += HASHES * len(found)
            if n >= _REPORT_CELLS:
                yield from _reports(gathered, size_log2)
                gathered, n = [], 0
        if n:
            yield from _reports(gathered, size_log2)

    spark = table.sparkSession
    schema = "cells int, hits binary"
    n_ranges = max(1, (1 << size_log2) >> RANGE_LOG2)
    merged = (table.mapInArrow(report, schema)
              .repartition(min(n_ranges, 64), "cells").mapInArrow(_merge, schema))
    bitmap = np.zeros((1 << size_log2) // 8, np.uint8)
    for row in merged.collect():
        bits = np.frombuffer(row.hits, np.uint8)
        at = row.cells << (RANGE_LOG2 - 3)
        bitmap[at:at + len(bits)] = bits[:len(bitmap) - at]
    return RepeatFilter(spark, bitmap, size_log2)


def text_size(docs: DataFrame, text: str = "text") -> int:
    """UTF-8 bytes of all texts, which sizes sketches and partitions."""
    return docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0)).alias("n")).first().n
