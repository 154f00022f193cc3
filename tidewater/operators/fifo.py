"""Match goods that leave with the arrivals they came from, first in, first out.

Lay all units that ever arrived in a line, in order of arrival: an arrival is a
range of that line, and so is each departure, since units leave in the same
order.  The ends of both kinds of ranges cut the line into pieces that belong
to one arrival and at most one departure, which two windows look up; no range is
joined with all others.

A busy key is no single task's work: running sums go within a day, then from
day to day, and the line is cut into stretches in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.expressions import to_day
from tidewater.session import stored

QUANTITY = "decimal(24,3)"
STRETCH_UNITS = 100_000
_DAY_MICROSECONDS = 86_400_000_000


def _ranges(moves: DataFrame, key: str) -> DataFrame:
    """For each time: units that came, and how many had come and left in all.

    Units taken out of an empty stock are dropped: after the lowest point of the
    plain balance below zero, that much has been dropped so far.
    """
    came, left = F.greatest("change", F.lit(0)), F.greatest(-F.col("change"), F.lit(0))
    day = [key, "day"]
    within = Window.partitionBy(*day).orderBy("at")
    times = (moves.groupBy(key, "at").agg(F.sum(came).alias("came"), F.sum(left).alias("left"))
             .withColumn("day", to_day("at"))
             .withColumn("in_today", F.sum("came").over(within)).withColumn("out_today", F.sum("left").over(within))
             .withColumn("low_today", F.min(F.col("in_today") - F.col("out_today")).over(within)))
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    days = (times.groupBy(*day).agg(F.sum("came").alias("came"), F.sum("left").alias("left"), F.min("low_today").alias("low"))
            .select(*day, "low", so_far("came").alias("in_before"), so_far("left").alias("out_before")))
    opening = F.col("in_before") - F.col("out_before")
    days = days.withColumn("low_before", F.coalesce(F.min(opening + F.col("low")).over(before), F.lit(0))).drop("low")
    dropped = F.greatest(F.lit(0), -F.least("low_before", opening + F.col("low_today")))
    return times.join(days, day).select(
        key, "at", "came", (F.col("in_before") + F.col("in_today")).cast(QUANTITY).alias("arrived"),
        (F.col("out_before") + F.col("out_today") - dropped).cast(QUANTITY).alias("departed"))


def first_in_first_out(moves: DataFrame, key: str) -> DataFrame:
    """One row for each ``key`` and time of arrival: units received, used and remaining, and their mean days in stock.

    ``moves`` has the key, ``at`` and a signed ``change``.  At the same time units
    come in before others leave; what leaves an empty stock is dropped.
    """
    ranges = stored(_ranges(stored(moves), key))
    ends = (ranges.where("came > 0").select(key, F.col("arrived").alias("end"), F.col("at").alias("received_at"), F.lit(None).alias("left_at"))
            .union(ranges.select(key, "departed", F.lit(None), "at"))
            .groupBy(key, "end").agg(F.min("received_at").alias("received_at"), F.min("left_at").alias("left_at"))
            .withColumn("stretch", F.floor(F.col("end") / STRETCH_UNITS)))
    first = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct("end", c)))[c].alias(f"next_{c}")
    stretches = ends.groupBy(key, "stretch").agg(F.max("end").alias("last_end"), first("received_at"), first("left_at"))
    order = Window.partitionBy(key).orderBy("stretch")
    # What follows is looked up from the end, so that each window is passed once.
    after = Window.partitionBy(key).orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select(key, "stretch", F.lag("last_end").over(order).alias("last_end"),
                                 *[F.last(c, ignorenulls=True).over(after).alias(c) for c in ("next_received_at", "next_left_at")])
    within = Window.partitionBy(key, "stretch").orderBy("end")
    rest = Window.partitionBy(key, "stretch").orderBy(F.desc("end")).rowsBetween(Window.unboundedPreceding, 0)
    owner = lambda c: F.coalesce(F.last(c, ignorenulls=True).over(rest), F.col(f"next_{c}")).alias(c)
    pieces = ends.join(stretches, [key, "stretch"]).select(
        key, (F.col("end") - F.coalesce(F.lag("end").over(within), "last_end", F.lit(0))).alias("units"),
        owner("received_at"), owner("left_at"))
    used = F.coalesce(F.sum(F.when(F.col("left_at").isNotNull(), F.col("units"))), F.lit(0))
    days = F.timestamp_diff("MICROSECOND", "received_at", "left_at") / F.lit(_DAY_MICROSECONDS)
    return (pieces.where("units > 0").groupBy(key, "received_at")
            .agg(F.sum("units").cast(QUANTITY).alias("received"), used.cast(QUANTITY).alias("used"),
                 F.sum(F.col("units").cast("double") * days).alias("days"))
            .select(key, "received_at", "received", "used", (F.col("received") - F.col("used")).cast(QUANTITY).alias("remaining"),
                    F.try_divide("days", F.col("used").cast("double")).alias("mean_days")))
