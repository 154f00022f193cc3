"""Category hierarchy: ancestor chains and roll-up of units to ancestors.

Parent links are followed one level per step with a join against the
category table, until every chain has reached a category whose parent is
NULL or unknown.  A chain that revisits a category is on (or runs into) a
cycle and gets no root.  The number of steps is bounded by the number of
categories; lineage is cut with ``checkpoint()`` every few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.joins import broadcast_if_small

PATH_SEPARATOR = " > "


def category_chains(categories: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """Per category: root id, depth, root-to-category path and the ids visited.

    ``root_id``, ``depth`` and ``path`` are NULL for a category whose chain
    never reaches a root (a cycle).  ``visited`` lists the category and all
    ancestors reached.
    """
    n = categories.count()
    links = broadcast_if_small(categories.select(F.col("id").alias("cur"),
                                                 F.col("parent_category_id").alias("parent")))
    names = broadcast_if_small(categories.select(F.col("id").alias("parent"),
                                                 F.col("name").alias("parent_name")))
    state = categories.select(
        F.col("id").alias("category_id"), F.col("id").alias("cur"), F.lit(0).alias("depth"),
        F.col("name").alias("path"), F.array(F.col("id")).alias("visited"),
        F.lit(False).alias("done"), F.lit(False).alias("cycle"))
    for step in range(n + 1):
        nxt = state.join(links, "cur", "left").join(names, "parent", "left")
        moves = ~F.col("done") & F.col("parent").isNotNull() & F.col("parent_name").isNotNull()
        loops = moves & F.array_contains("visited", F.col("parent"))
        advance = moves & ~loops
        state = nxt.select(
            "category_id",
            F.when(advance, F.col("parent")).otherwise(F.col("cur")).alias("cur"),
            F.when(advance, F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"),
            F.when(advance, F.concat_ws(PATH_SEPARATOR, "parent_name", "path"))
            .otherwise(F.col("path")).alias("path"),
            F.when(advance, F.array_append("visited", F.col("parent"))).otherwise(F.col("visited"))
            .alias("visited"),
            (F.col("done") | ~moves | loops).alias("done"),
            (F.col("cycle") | loops).alias("cycle"))
        if (step + 1) % checkpoint_every == 0:
            state = state.checkpoint()
        if state.where(~F.col("done")).isEmpty():
            break
    return state.select(
        "category_id",
        F.when(~F.col("cycle"), F.col("cur")).alias("root_id"),
        F.when(~F.col("cycle"), F.col("depth")).cast("int").alias("depth"),
        F.when(~F.col("cycle"), F.col("path")).alias("path"),
        "visited")


def category_ancestry(categories: DataFrame) -> DataFrame:
    """Root id, depth and root-to-category path of every category."""
    return category_chains(categories).drop("visited")


def category_rollup(chains: DataFrame, own_units: DataFrame) -> DataFrame:
    """Units of every category plus those of all categories below it.

    Each category's own units are credited to every category on its chain
    (itself included), then summed per ancestor.
    """
    credits = chains.select("category_id", F.explode("visited").alias("ancestor_id"))
    totals = (own_units.join(credits, "category_id")
              .groupBy("ancestor_id").agg(F.sum("units").alias("units")))
    return (chains.select("category_id")
            .join(totals.withColumnRenamed("ancestor_id", "category_id"), "category_id", "left")
            .select("category_id", F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units")))
