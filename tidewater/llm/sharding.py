"""Deal documents into shards of nearly equal bytes.

Method: sampled splitters.  Documents are ordered by a key that keeps equal
texts together; keys drawn in proportion to size give the quantiles that bound
the shards, and ranges that hold too much, such as a text copied very often,
are subdivided until the bounds are exact to a document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.cuts import cut_keys

# Bytes a record takes beside its text.
RECORD_BYTES = 8
# Rows of a shard that are numbered together.
_CELL_ROWS = 100_000


def record_size() -> Column:
    """UTF-8 bytes of the text (null: none) and a fixed part."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_BYTES


def shard_key() -> Column:
    """Orders by text first and by document within a text; equal only for a few documents."""
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    return text.bitwiseAND(F.lit(~0xFFFFFF)).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit(0xFFFFFF)))


def shard_bounds(docs: DataFrame, n_shards: int) -> list[int]:
    """The keys at which shards 1 to ``n_shards`` - 1 begin."""
    rows = docs.select(F.lit(0).cast("long").alias("part"), shard_key().alias("key"),
                       record_size().alias("size")).persist()
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    bounds = cut_keys(rows, [(0, total * i / n_shards) for i in range(1, n_shards)])
    rows.unpersist()
    return bounds


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Add the column ``shard``, 0 to ``n_shards`` - 1, without moving any text.

    Sizes differ by about a document.  Equal texts share a shard unless it is
    full.  Null texts count as empty; repeated rows share a shard; an existing
    column ``shard`` is replaced; no rows give no rows.
    """
    key = shard_key()
    after = [F.when(key >= F.lit(bound), 1).otherwise(0) for bound in shard_bounds(docs, n_shards)]
    return docs.withColumn("shard", reduce(lambda a, b: a + b, after, F.lit(0)).cast("int"))


def number_within_shards(docs: DataFrame) -> DataFrame:
    """Add ``slot``, the gapless number of each row in its ``shard``, from 0.

    Rows are numbered in cells of bounded size and cells are shifted by the
    rows before them, so no task sorts a whole shard.  Expects small rows with
    doc_id, text_crc32 and shard.
    """
    n_cells = 1 + docs.count() // _CELL_ROWS
    cells = docs.withColumn("cell", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(n_cells)))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (cells.groupBy("shard", "cell").agg(F.count("*").alias("n"))
              .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift")))
    rank = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32"))
    return (cells.withColumn("rank", rank).join(shifts, ["shard", "cell"])
            .withColumn("slot", F.col("shift") + F.col("rank") - 1).drop("cell", "rank", "shift"))


def write_shards(docs: DataFrame, n_shards: int, path: str) -> None:
    """Write the documents as Parquet, one folder for each shard."""
    assign_shards(docs, n_shards).write.partitionBy("shard").parquet(path)
