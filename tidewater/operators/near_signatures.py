"""Neighbours of every item among MinHash signatures, found block by block.

Candidates far outnumber the items, and a signature is a hundred times as long
as the pair that needs it.  So pairs are never sent anywhere: items are dealt
into blocks, and every two blocks of signatures meet in one task, which finds
the candidates between them and scores them in place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items in a block; 128 hashes of each take 1 KB.
BLOCK_ITEMS = 65_536

# A small assortment is split too, so that several tasks share the work.
LEAST_BLOCKS = 8

# Items compared with a whole block at once, and candidates scored at once.
ROWS = 128
PAIRS = 8192

NEAR = "item_id bigint, other_id bigint, jaccard double, similarity double"


def _band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One number for the rows of every band, by band."""
    rows = signatures.shape[1] // bands
    factors = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(rows)], np.uint64)
    banded = signatures[:, :bands * rows].view(np.uint64).reshape(len(signatures), bands, rows)
    return np.ascontiguousarray((banded * factors).sum(axis=2, dtype=np.uint64).T)


def _nearest(row: np.ndarray, other: np.ndarray, similarity: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` most similar others of every row, ties to the lower id."""
    order = np.lexsort([other, -similarity, row])
    row = row[order]
    return order[np.arange(len(row)) - np.searchsorted(row, row) < k]


def _neighbours(items, others, bands: int, k: int | None) -> Iterator[pa.RecordBatch]:
    """Scored candidates of the first block's items in the second one."""
    (ids, buyers, signatures), (other_ids, other_buyers, other_signatures) = items, others
    matches = []
    for key, other_key in zip(_band_keys(signatures, bands), _band_keys(other_signatures, bands)):
        order = np.argsort(other_key)
        ordered = other_key[order]
        first = np.searchsorted(ordered, key)
        matches.append((order, first, np.searchsorted(ordered, key, "right") - first))
    for start in range(0, len(ids), ROWS):
        part = slice(start, start + ROWS)
        met = np.zeros((len(ids[part]), len(other_ids)), bool)
        for order, first, n in matches:
            first, n = first[part], n[part]
            place = np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)
            met[np.repeat(np.arange(len(n)), n), order[place]] = True
        met &= ids[part, None] != other_ids
        row, column = np.nonzero(met)
        row += start
        equal = [np.count_nonzero(signatures[row[i:i + PAIRS]] == other_signatures[column[i:i + PAIRS]], axis=1)
                 for i in range(0, len(row), PAIRS)]
        if not equal:
            continue
        jaccard = np.concatenate(equal) / signatures.shape[1]
        # |A n B| = J (|A| + |B|) / (1 + J) for sets A and B.
        n, m = buyers[row], other_buyers[column]
        similarity = jaccard * (n + m) / (1.0 + jaccard) / np.sqrt(n.astype(np.float64) * m)
        kept = slice(None) if k is None else _nearest(row, other_ids[column], similarity, k)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[row][kept]), pa.array(other_ids[column][kept]), pa.array(jaccard[kept]), pa.array(similarity[kept])],
            ["item_id", "other_id", "jaccard", "similarity"])


def _compare_blocks(bands: int, k: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            if len(batch):
                signatures = np.asarray(batch["signature"].flatten()).reshape(len(batch), -1)
                parts.append([np.asarray(batch[c]) for c in ("is_left", "is_right", "item", "n_buyers")] + [signatures])
        if not parts:
            return
        is_left, is_right, *columns = map(np.concatenate, zip(*parts))
        is_left, is_right = is_left > 0, is_right > 0
        parts.clear()
        left, right = ([c[side] for c in columns] for side in (is_left, is_right))
        yield from _neighbours(left, right, bands, k)
        if not is_left.all():
            yield from _neighbours(right, left, bands, k)

    return run


def near_items(signatures: DataFrame, bands: int, k: int | None = None, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Estimated similarity of every ordered pair of items that agree on all rows of a band.

    ``signatures`` holds item, n_buyers and signature.  With ``k``, only pairs
    that can be among an item's ``k`` most similar ones (ties to the lower id)
    are returned: at most ``k`` from every block.
    """
    n_items = signatures.count()
    n_blocks = max(-(-n_items // block_items), min(LEAST_BLOCKS, n_items), 1)
    own = F.pmod(F.xxhash64("item"), F.lit(n_blocks)).cast("int")
    met = signatures.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    return (met.select((high * (high + 1) / 2 + low).cast("int").alias("task"), (F.col("own") == low).cast("int").alias("is_left"),
                       (F.col("own") == high).cast("int").alias("is_right"), "item", "n_buyers", "signature")
            .repartitionById(n_blocks * (n_blocks + 1) // 2, "task").drop("task")
            .mapInArrow(_compare_blocks(bands, k), NEAR))
