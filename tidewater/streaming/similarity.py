"""Product similarities kept up to date as orders and lines arrive.

Each batch is stored first.  Then the purchases of the customers it touches
are compared with what was known of them, and only products that a customer
gained or lost change counts: signed changes to buyers per product and to
shared buyers per pair.  A batch writes folders of its own and leaves them out
when it looks up what was known, so repeating it after a stop, or sending it
again as a new batch, changes nothing.

A customer who buys almost everything gives almost every two products a shared
buyer.  So a pair takes no row of its own: every product keeps a place in a block
of products, and the changes of two blocks are stored as compressed tables of counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import broadcast_if_small
from tidewater.operators.orders import current_orders, sales_lines
from tidewater.operators.recommend import interactions
from tidewater.operators.shared_buyers import (BLOCK_ITEMS, LEAST_BLOCKS, SIMILAR, add_baskets, block_heads, block_side,
                                               block_starts, by_blocks, score_blocks)
from tidewater.plans.data import RetailData
from tidewater.session import new_work_dir, stored
from tidewater.sources.tables import read_if_present
from tidewater.streaming.jobs import stream_source

PURCHASES = "customer_id bigint, product_id bigint, change int, batch string"
PLACES = "item bigint, block int, place bigint"

# Changes in shared buyers of the products from ``first`` on in the left block with ``width`` products of the right one.
CHANGES = "left_block int, right_block int, first int, width int, changes binary"
SHARED = f"{CHANGES}, batch string"

SHARED_ROW = pa.schema([(name, pa.int32()) for name in ("left_block", "right_block", "first", "width")] + [("changes", pa.binary())])

# Products whose changes are stored in one row.
ROWS = 64


def _known(spark: SparkSession, path: str, schema: str) -> DataFrame:
    found = read_if_present(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def _places(items: DataFrame, path: str, block_items: int) -> DataFrame:
    """Block and place of every product so far; ``items`` that have none get one, the others keep theirs."""
    known = _known(items.sparkSession, path, PLACES)
    n_known, n_blocks = known.agg(F.count(F.lit(1)), F.coalesce(F.max("block") + 1, F.lit(0))).first()
    new = stored(items.join(known, "item", "left_anti"))
    n_new = new.count()
    if not n_new:
        return known
    first, n = 0, n_blocks
    if n_known + n_new > n_blocks * block_items:
        first, n = n_blocks, max(-(-n_new // block_items), 1 if n_blocks else min(LEAST_BLOCKS, n_new))
    taken = F.broadcast(known.groupBy("block").agg(F.count(F.lit(1)).alias("taken")))
    place = F.row_number().over(Window.partitionBy("block").orderBy("item")) - 1
    (new.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(n)).cast("int") + first).withColumn("place", place)
     .join(taken, "block", "left").select("item", "block", (F.col("place") + F.coalesce("taken", F.lit(0))).alias("place"))
     .write.mode("append").parquet(path))
    return _known(items.sparkSession, path, PLACES)


def _count_changes(width: int):
    """Add up the changes of every two blocks, ``ROWS`` products to a row; those without a change are left out."""
    def results(blocks: tuple[int, int], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for first in range(0, width, ROWS):
            rows = counts[first:first + ROWS]
            if rows.any():
                yield pa.RecordBatch.from_pylist([{
                    "left_block": blocks[0], "right_block": blocks[1], "first": first, "width": width,
                    "changes": pa.compress(rows.tobytes(), "zstd", asbytes=True)}], SHARED_ROW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = counts = None
        for batch in batches:
            for blocks, part in block_starts(batch):
                if now != blocks:
                    if now:
                        yield from results(now, counts)
                    now, counts = blocks, np.zeros((width, width), np.int32)
                for change in (1, -1):
                    own = part.filter(pc.equal(part["change"], change))
                    if len(own):
                        add_baskets(counts, own["left"], own["right"], change)
        if now:
            yield from results(now, counts)

    return run


def _add_changes(counts: np.ndarray, part: pa.RecordBatch) -> None:
    for first, width, changes in zip(*(part[name].to_pylist() for name in ("first", "width", "changes"))):
        n_rows = min(ROWS, width - first)
        rows = np.frombuffer(pa.decompress(changes, n_rows * width * 4, "zstd"), np.int32).reshape(n_rows, width)
        # A block may have got more products since; places beyond its products hold no changes.
        changed = counts[first:first + n_rows, :width]
        changed += rows[:changed.shape[0], :changed.shape[1]]


def shared_changes(state: DataFrame, places_path: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Change in shared buyers of every two products, from who had (``was``) and has (``now``) each of them.

    Only gained and lost products are paired with the rest of their customer's,
    block by block, so that no task holds more than the counts of two blocks.
    """
    places = stored(_places(state.select(F.col("product_id").alias("item")).distinct(), places_path, block_items))
    n_blocks, width = places.agg(F.coalesce(F.max("block") + 1, F.lit(1)), F.coalesce(F.max("place") + 1, F.lit(1))).first()
    of = lambda which, name: F.collect_list(F.when(which, F.col("place"))).alias(name)
    was, now = F.col("was"), F.col("now")
    baskets = (state.withColumnRenamed("product_id", "item").join(broadcast_if_small(places), "item").repartition("customer_id")
               .groupBy("customer_id", "block").agg(of(now & ~was, "gained"), of(now & was, "kept"), of(was & ~now, "lost"))
               .withColumn("content", F.struct("gained", "kept", "lost")))
    met = (block_side(baskets, "left", "customer_id").join(block_side(baskets, "right", "customer_id"), "customer_id")
           .where("left_block <= right_block"))
    part = lambda left, right, change: F.struct(left.alias("left"), right.alias("right"), F.lit(change).alias("change"))
    left, right = F.col("left"), F.col("right")
    # Pairs of what a customer has now, less pairs of what they had; those of kept products cancel out.
    parts = F.array(part(left["gained"], F.concat(right["gained"], right["kept"]), 1), part(left["kept"], right["gained"], 1),
                    part(left["lost"], F.concat(right["lost"], right["kept"]), -1), part(left["kept"], right["lost"], -1))
    some = F.filter(parts, lambda x: (F.size(x["left"]) > 0) & (F.size(x["right"]) > 0))
    rows = met.select("left_block", "right_block", F.inline(some))
    return by_blocks(rows, n_blocks).mapInArrow(_count_changes(width), CHANGES)


def take_batch(rows: DataFrame, name: str, batch: str, data_dir: str, work_dir: str) -> None:
    """Take in ``rows`` of ``store_orders`` or ``order_lines``, the given table, as ``batch``."""
    spark, data = rows.sparkSession, RetailData(rows.sparkSession, data_dir)
    rows.write.mode("overwrite").parquet(f"{work_dir}/{name}/batch={batch}")
    orders, lines = (_known(spark, f"{work_dir}/{table}", ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in known.schema))
                     for table, known in (("store_orders", data.orders), ("order_lines", data.lines)))
    key = "id" if name == "store_orders" else "order_id"
    touched = rows.select(F.col(key).alias("id")).distinct()
    # Customers of every version: an order may have moved from one to another.
    customers = stored(orders.join(touched, "id", "left_semi").select("customer_id").distinct())
    theirs = current_orders(orders).join(customers, "customer_id", "left_semi")
    now = interactions(sales_lines(theirs, lines, data.variants, data.products)).withColumn("now", F.lit(True))
    was = (_known(spark, f"{work_dir}/purchases", PURCHASES).where(F.col("batch") != batch)
           .join(customers, "customer_id", "left_semi").groupBy("customer_id", "product_id")
           .agg(F.sum("change").alias("n")).where("n > 0").select("customer_id", "product_id", F.lit(True).alias("was")))
    state = stored(now.join(was, ["customer_id", "product_id"], "full").na.fill(False, ["was", "now"]))
    shared_changes(state, f"{work_dir}/places").write.mode("overwrite").parquet(f"{work_dir}/shared/batch={batch}")
    (state.where("was <> now").select("customer_id", "product_id", F.when(F.col("now"), 1).otherwise(-1).alias("change"))
     .write.mode("overwrite").parquet(f"{work_dir}/purchases/batch={batch}"))


def kept_similarities(spark: SparkSession, work_dir: str) -> DataFrame:
    """Similarity of every two products that share a buyer, from the counts kept so far."""
    buyers = (_known(spark, f"{work_dir}/purchases", PURCHASES).groupBy(F.col("product_id").alias("item"))
              .agg(F.sum("change").alias("n")))
    places = stored(_known(spark, f"{work_dir}/places", PLACES).join(buyers, "item", "left").na.fill(0, ["n"]))
    n_blocks = places.agg(F.coalesce(F.max("block") + 1, F.lit(1))).first()[0]
    shared = _known(spark, f"{work_dir}/shared", SHARED).drop("batch").withColumn("is_change", F.lit(True))
    rows = block_heads(places, n_blocks).withColumn("is_change", F.lit(False)).unionByName(shared, allowMissingColumns=True)
    return by_blocks(rows, n_blocks, "is_change").drop("is_change").mapInArrow(score_blocks(None, _add_changes), SIMILAR)


def item_similarity_upkeep(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Take in the order and line files that have arrived since the last call; return all similarities.

    A call with the same ``work_dir`` goes on from there.  Lines wait for their
    order.  The catalog tables are taken to be complete.
    """
    work_dir = work_dir or new_work_dir(spark, "similarity-upkeep")
    for name in ("order_lines", "store_orders"):
        def take(rows: DataFrame, epoch: int, name=name) -> None:
            take_batch(rows, name, f"{name}-{epoch}", data_dir, work_dir)

        (stream_source(spark, data_dir, name, max_files).writeStream.foreachBatch(take)
         .option("checkpointLocation", f"{work_dir}/{name}_checkpoint").trigger(availableNow=True).start().awaitTermination())
    return kept_similarities(spark, work_dir)
