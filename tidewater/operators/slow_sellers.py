"""Forecasts for products that sell only in some months.

The chance of a sale and the usual size of one are smoothed apart; their
product is the forecast.  Only months with a sale are visited: the months
between two sales shrink the chance by a power of the same factor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.forecast import month_index, units_by_month


def forecast_slow_sellers(lines_view: DataFrame, first_month: dt.date | None, test_months, rate: float = 0.1,
                          window: int = 3, key: str = "product_id") -> DataFrame:
    """Chance, size and forecast of every key in the test months, beside the mean of the months before.

    ``first_month`` starts the calendar of all keys.  A key without an earlier
    month of sales has no forecast; one row per key holds its months.
    """
    first_month = first_month or dt.date.max  # no orders, so no months
    start = first_month.year * 12 + first_month.month
    months = units_by_month(lines_view, (key,)).groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(month_index("month").alias("at"), "units"))).alias("months"))
    tests = [m for m in test_months if m >= first_month]
    rows = months.select(key, "months", F.explode(F.array(*[F.lit(m) for m in tests]).cast("array<date>")).alias("month"))
    now = month_index("month")

    def state(at, chance, size):
        return F.struct(at.cast("int").alias("at"), chance.cast("double").alias("chance"), size.cast("double").alias("size"))

    def faded(before, until):
        return before["chance"] * F.pow(F.lit(1 - rate), until - before["at"] - 1)

    def after_sale(before, sale):
        chance = faded(before, sale["at"])
        return F.when(before["at"].isNull(), state(sale["at"], 1 / (sale["at"] - start + 1), sale["units"])).otherwise(
            state(sale["at"], chance + rate * (1 - chance), before["size"] + rate * (sale["units"] - before["size"])))

    units = lambda when: F.aggregate(F.filter("months", when), F.lit(0).cast("bigint"), lambda total, m: total + m["units"])
    earlier_sales = F.filter("months", lambda m: (m["at"] < now) & (m["units"] > 0))
    none = state(F.lit(None), F.lit(None), F.lit(None))
    recent = units(lambda m: (m["at"] < now) & (m["at"] >= now - window))
    known = rows.select(
        key, "month", units(lambda m: m["at"] == now).alias("actual"),
        F.aggregate(earlier_sales, none, after_sale).alias("last"),
        F.when(now - window >= start, recent / F.lit(float(window))).alias("baseline"))
    return known.select(key, "month", "actual", faded(F.col("last"), now).alias("chance"),
                        F.col("last.size").alias("size"), "baseline").select(
        key, "month", "actual", "chance", "size", (F.col("chance") * F.col("size")).alias("forecast"), "baseline")
