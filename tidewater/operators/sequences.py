"""Sequences of items that many users take one after another.

Sequences grow by one item at a time, and only frequent ones grow on.  A user
follows a longer sequence if their last purchase of the new item lies after
the earliest moment at which they had completed the shorter one.  One row per
user and item is enough to count that, so a user with a large share of all
purchases weighs no more than the frequent items they bought.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.joins import broadcast_if_small
from tidewater.session import stored


def frequent_sequences(purchases: DataFrame, min_share: float = 0.05, max_length: int = 3,
                       user: str = "customer_id", item: str = "product_id", at: str = "placed_at") -> DataFrame:
    """Sequences of 2 to ``max_length`` items that ``min_share`` of all users follow.

    Purchases at the same moment have no order.  ``confidence`` is the share of
    the followers of the sequence without its last item who go on to that item.
    """
    bought = stored(purchases.select(F.col(user).alias("user"), F.col(item).alias("item"), F.col(at).alias("at")).distinct())
    spans = bought.groupBy("user", "item").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    least = max(1, math.ceil(Fraction(str(min_share)) * bought.select("user").distinct().count()))
    frequent = lambda rows, *keys: rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    popular = stored(frequent(spans, "item"))
    spans = stored(spans.join(broadcast_if_small(popular.select("item")), "item"))
    shorter = popular.select(F.array("item").alias("items"), "n")
    reached = spans.select("user", F.array("item").alias("items"), F.col("first").alias("done"))
    levels = []
    for length in range(2, max_length + 1):
        followed = reached.join(spans, "user").where(F.col("last") > F.col("done"))
        found = stored(frequent(followed, "items", "item"))
        longer = F.concat("items", F.array("item"))
        levels.append(found.join(shorter.withColumnRenamed("n", "n_before"), "items").select(
            longer.alias("product_ids"), F.col("n").alias("n_customers"),
            (F.col("n") / F.col("n_before")).alias("confidence")))
        if length == max_length or found.isEmpty():
            break
        shorter = found.select(longer.alias("items"), "n")
        grown = followed.join(broadcast_if_small(found.select("items", "item")), ["items", "item"])
        # Mostly the first purchase of the new item is late enough; else look for the next one.
        at_first = F.col("first") > F.col("done")
        direct = grown.where(at_first).select("user", longer.alias("items"), F.col("first").alias("done"))
        searched = (grown.where(~at_first).join(bought, ["user", "item"]).where(F.col("at") > F.col("done"))
                    .groupBy("user", longer.alias("items")).agg(F.min("at").alias("done")))
        reached = stored(direct.union(searched))
    result = levels[0]
    for level in levels[1:]:
        result = result.union(level)
    return result
