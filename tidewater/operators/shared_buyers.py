"""Shared buyers of every two products, counted block by block.

A few customers buy almost the whole assortment, so the pairs of products in
all baskets far outnumber the purchases.  They are never written out: products
are dealt into blocks, and every two blocks meet in one task, which receives the
part of each basket that lies in them and adds it to one table of counts.  A
basket is sent once for every other block it touches, and a task holds one
table of ``block_items`` x ``block_items`` counts, however many customers there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import broadcast_if_small
from tidewater.session import stored

# Products in a block; the counts of two blocks take 4 bytes x the square of this.
BLOCK_ITEMS = 8192

# A small assortment is split too, so that several tasks share the work.
LEAST_BLOCKS = 8

# Counts that are scored at once.
CELLS = 1 << 17

# Baskets with more pairs than this in two blocks are added one at a time.
SMALL_BASKET_PAIRS = 256

COLUMNS = ["item_id", "other_id", "shared", "similarity"]
SIMILAR = "item_id bigint, other_id bigint, shared bigint, similarity double"


def add_baskets(counts: np.ndarray, left: pa.ListArray, right: pa.ListArray, change: int = 1) -> None:
    """Count each basket's pairs of a place in the left and one in the right block."""
    n_left, n_right = (np.asarray(side.value_lengths(), np.int64) for side in (left, right))
    xs, ys = np.asarray(left.flatten()), np.asarray(right.flatten())
    x_start, y_start = np.cumsum(n_left) - n_left, np.cumsum(n_right) - n_right
    large = n_left * n_right > SMALL_BASKET_PAIRS
    for b in np.flatnonzero(large):
        counts[xs[x_start[b]:x_start[b] + n_left[b], None], ys[y_start[b]:y_start[b] + n_right[b]]] += change
    basket = np.repeat(np.arange(len(n_left)), n_left)
    small = ~large[basket]
    basket, xs = basket[small], xs[small]
    partners = n_right[basket]
    first = np.cumsum(partners) - partners
    y = ys[np.arange(partners.sum()) + np.repeat(y_start[basket] - first, partners)]
    np.add.at(counts.reshape(-1), np.repeat(xs.astype(np.int64) * counts.shape[1], partners) + y, np.int32(change))


def _scored(counts: np.ndarray, items, buyers, others, other_buyers, k: int | None) -> Iterator[pa.RecordBatch]:
    """Rows of items with the others that share a buyer, or with the ``k`` nearest of them."""
    step = max(1, CELLS // counts.shape[1])
    for start in range(0, len(items), step):
        shared = np.ascontiguousarray(counts[start:start + step])
        if k is None and 2 * np.count_nonzero(shared) > shared.size:
            yield _most_scored(shared, items[start:start + step], buyers[start:start + step], others, other_buyers)
            continue
        if k is None:
            row, column = np.nonzero(shared)
        else:
            score = shared.astype(np.float64)
            score *= score
            score /= buyers[start:start + step, None].astype(np.float64) * other_buyers
            every, found = np.arange(len(score)), []
            for _ in range(min(k, len(others))):
                # The first of equal scores has the lowest id.
                best = score.argmax(axis=1)
                known = score[every, best] > 0
                if not known.any():
                    break
                found.append((every[known], best[known]))
                score[every, best] = 0
            if not found:
                continue
            row, column = map(np.concatenate, zip(*found))
        n = shared[row, column].astype(np.float64)
        similarity = np.sqrt(n * n / (buyers[start + row].astype(np.float64) * other_buyers[column]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(items[start + row]), pa.array(others[column]), pa.array(n.astype(np.int64)), pa.array(similarity)],
            COLUMNS)


def _most_scored(shared: np.ndarray, items, buyers, others, other_buyers) -> pa.RecordBatch:
    """The same rows where most pairs share a buyer: scoring all is faster than looking up each."""
    found, n = shared != 0, shared.astype(np.float64)
    similarity = np.sqrt(np.divide(n * n, buyers[:, None].astype(np.float64) * other_buyers, out=n, where=found))
    columns = np.broadcast_to(items[:, None], shared.shape), np.broadcast_to(others, shared.shape), shared.astype(np.int64), similarity
    return pa.RecordBatch.from_arrays([pa.array(c.ravel() if found.all() else c[found]) for c in columns], COLUMNS)


def block_starts(batch: pa.RecordBatch) -> list[tuple[tuple[int, int], pa.RecordBatch]]:
    """The consecutive rows of every two blocks in a batch."""
    blocks = np.stack([np.asarray(batch["left_block"]), np.asarray(batch["right_block"])], axis=1)
    starts = np.flatnonzero(np.r_[True, (blocks[1:] != blocks[:-1]).any(axis=1)]) if len(blocks) else []
    return [(tuple(blocks[start].tolist()), batch.slice(start, end - start))
            for start, end in zip(starts, [*starts[1:], len(blocks)])]


def score_blocks(k: int | None, add):
    """Score the products of every two blocks once ``add`` has put all rows that follow their ids into the counts."""
    def results(left: int, right: int, counts, known) -> Iterator[pa.RecordBatch]:
        (items, buyers), (others, other_buyers) = known
        if left == right:
            np.fill_diagonal(counts, 0)
        else:
            yield from _scored(counts.T, others, other_buyers, items, buyers, k)
        yield from _scored(counts, items, buyers, others, other_buyers, k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = counts = known = None
        for batch in batches:
            for blocks, part in block_starts(batch):
                if now != blocks:
                    if now:
                        yield from results(*now, counts, known)
                    # The products of both blocks come first: their ids, then their buyers.
                    now = blocks
                    known = [np.array(part[side][0].as_py(), np.int64).reshape(2, -1) for side in ("left", "right")]
                    counts = np.zeros([side.shape[1] for side in known], np.int32)
                    part = part.slice(1)
                if len(part):
                    add(counts, part)
        if now:
            yield from results(*now, counts, known)

    return run


def block_side(rows: DataFrame, name: str, *columns: str) -> DataFrame:
    """Blocks and their content as the ``left`` or ``right`` of two that meet."""
    return rows.select(*columns, F.col("block").alias(f"{name}_block"), F.col("content").alias(name))


def block_heads(places: DataFrame, n_blocks: int) -> DataFrame:
    """For every two blocks, the ids of their products by place, then the buyers of each."""
    in_order = F.sort_array(F.collect_list(F.struct("place", "item", "n")))
    listed = (places.groupBy("block").agg(in_order.alias("l"))
              .select("block", F.concat("l.item", "l.n").alias("content")))
    every_other = F.explode(F.sequence(F.col("left_block"), F.lit(n_blocks - 1))).alias("right_block")
    return block_side(listed, "left").select("left_block", "left", every_other).join(block_side(listed, "right"), "right_block")


def by_blocks(rows: DataFrame, n_blocks: int, *order: str) -> DataFrame:
    """Bring the rows of every two blocks together, in the given order."""
    task = F.col("right_block") * (F.col("right_block") + 1) / 2 + F.col("left_block")
    return (rows.repartitionById(n_blocks * (n_blocks + 1) // 2, task.cast("int"))
            .sortWithinPartitions("left_block", "right_block", *order))


def similar_items(pairs: DataFrame, k: int | None = None, user: str = "customer_id", item: str = "product_id",
                  block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Shared buyers and cosine of every ordered pair of items that share a buyer.

    With ``k``, only pairs that can be among an item's ``k`` most similar ones
    (ties to the lower id) are returned: at most ``k`` from every block.
    """
    buyers = stored(pairs.groupBy(F.col(item).cast("bigint").alias("item")).agg(F.count(F.lit(1)).alias("n")))
    n_items = buyers.count()
    n_blocks = max(-(-n_items // block_items), min(LEAST_BLOCKS, n_items), 1)
    block = F.pmod(F.xxhash64("item"), F.lit(n_blocks)).cast("int")
    place = F.row_number().over(Window.partitionBy("block").orderBy("item")) - 1
    places = buyers.withColumn("block", block).withColumn("place", place)
    baskets = (pairs.select(F.col(user).alias("user"), F.col(item).cast("bigint").alias("item"))
               .join(broadcast_if_small(places.select("item", "block", F.col("place").cast("bigint").alias("place"))), "item")
               .repartition("user").groupBy("user", "block").agg(F.sort_array(F.collect_list("place")).alias("content")))
    met = (block_side(baskets, "left", "user").join(block_side(baskets, "right", "user"), "user").drop("user")
           .where("left_block <= right_block"))
    # Python gets few and plain columns, since Spark measures each of them after every row.
    rows = block_heads(places, n_blocks).withColumn("is_basket", F.lit(False)).unionByName(met.withColumn("is_basket", F.lit(True)))
    return (by_blocks(rows, n_blocks, "is_basket").drop("is_basket")
            .mapInArrow(score_blocks(k, lambda counts, part: add_baskets(counts, part["left"], part["right"])), SIMILAR))
