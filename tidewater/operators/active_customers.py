"""Distinct customers of any period, from stored daily sketches.

Each day has one HyperLogLog sketch of its customers.  Sketches can be merged,
and merging one twice changes nothing; so a period of any length is the merger
of two overlapping stretches whose length is a power of two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.expressions import to_day, to_month
from tidewater.operators.orders import current_orders
from tidewater.operators.timeseries import spine

# Log2 of a sketch's registers: 4 KB a day, standard error 1.6%.
REGISTERS_LOG2 = 12


def renew_days(orders: DataFrame, path: str, arrived: DataFrame | None = None) -> None:
    """Write the daily summaries of ``orders`` to ``path``, or renew those that ``arrived`` rows touch.

    ``orders`` holds all versions of all orders, the arrived ones included.  The
    months of every version of an arrived order are summed up again and
    replaced, so an order that moves to another day or customer leaves no trace,
    and a renewal can be repeated.
    """
    touched = orders if arrived is None else orders.join(arrived.select("id").distinct(), "id", "left_semi")
    months = touched.select(to_month("placed_at").alias("month")).where("month IS NOT NULL").distinct()
    days = months.select("month", F.explode(F.sequence("month", F.last_day("month"))).alias("day"))
    now = current_orders(orders.select("id", "customer_id", "placed_at", "updated_at"))
    if arrived is not None:
        now = now.withColumn("month", to_month("placed_at")).join(F.broadcast(months), "month", "left_semi")
    daily = now.groupBy(to_day("placed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.hll_sketch_agg("customer_id", REGISTERS_LOG2).alias("customers"))
    # Days without orders are written too, so that an emptied month is replaced as well.
    (days.join(daily, "day", "left").repartition("month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))


def active_customers(spark: SparkSession, path: str, windows=(30, 90, 365)) -> DataFrame:
    """Estimated customers of the ``windows`` days up to each day, from the summaries at ``path``.

    Days run from the first to the last with an order.  The window functions
    see one row per calendar day, however many orders there are.
    """
    stored = spark.read.parquet(path).where(F.col("n_orders") > 0).select("day", "customers")
    lo, hi = stored.agg(F.min("day"), F.max("day")).first()
    by_day = Window.partitionBy(F.lit(0)).orderBy("day")

    def with_earlier(days: int):
        earlier = F.lag("stretch", days).over(by_day)
        return F.coalesce(F.hll_union("stretch", earlier), "stretch", earlier)

    rows = spine(spark, lo, hi).join(stored, "day", "left").withColumnRenamed("customers", "stretch")
    length, found = 1, []
    while length <= max(windows):
        for window in sorted(w for w in set(windows) if length <= w < 2 * length):
            merged = with_earlier(window - length) if window > length else F.col("stretch")
            rows = rows.withColumn(f"n_{window}", F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).cast("bigint"))
            found.append(F.struct(F.lit(window).alias("window_days"), F.col(f"n_{window}").alias("n_customers")))
        rows = rows.withColumn("stretch", with_earlier(length))
        length *= 2
    return rows.select("day", F.inline(F.array(*found)))
