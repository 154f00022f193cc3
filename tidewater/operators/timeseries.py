"""Gap-free calendars and zero-filled daily and monthly series.

A calendar is generated from two bounds.  The bounds are a one-row aggregate
of two dates; they are fetched as literals (a scalar subquery), so generating
the calendar never joins against the fact table.  Every grid of key x period
is produced by exploding a date sequence on each key's own row: no cartesian
product is planned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.expressions import (decimal_ratio, iso_dow, to_day, to_month,
                                             weekday_name)


def date_bounds(df: DataFrame, column: str = "placed_at", grain: str = "day"):
    """(first, last) date or month of ``column``; (None, None) when empty."""
    conv = to_day if grain == "day" else to_month
    row = df.agg(F.min(conv(column)).alias("lo"), F.max(conv(column)).alias("hi")).first()
    return row["lo"], row["hi"]


def _sequence(lo, hi, grain: str):
    step = F.expr("INTERVAL 1 DAY") if grain == "day" else F.expr("INTERVAL 1 MONTH")
    return F.explode(F.sequence(F.lit(lo), F.lit(hi), step))


def spine(spark: SparkSession, lo: dt.date | None, hi: dt.date | None, grain: str = "day",
          name: str | None = None) -> DataFrame:
    """Inclusive calendar of days or month starts from ``lo`` to ``hi``.

    Empty when a bound is missing or ``lo > hi`` (a descending sequence is
    never generated).
    """
    name = name or grain
    if grain == "month" and lo is not None:
        lo = lo.replace(day=1)
    if lo is None or hi is None or lo > hi:
        return spark.createDataFrame([], f"{name} date")
    return spark.range(1).select(_sequence(lo, hi, grain).alias(name))


def keyed_spine(keys: DataFrame, lo, hi, grain: str = "day", name: str | None = None) -> DataFrame:
    """Every distinct row of ``keys`` combined with every period of the calendar.

    Each key row explodes its own copy of the sequence, so the work is spread
    over the key rows' partitions.
    """
    name = name or grain
    if grain == "month" and lo is not None:
        lo = lo.replace(day=1)
    if lo is None or hi is None or lo > hi:
        return keys.select(*keys.columns, F.lit(None).cast("date").alias(name)).limit(0)
    return keys.distinct().select(*keys.columns, _sequence(lo, hi, grain).alias(name))


def with_weekday(df: DataFrame, day: str = "day") -> DataFrame:
    """Add the ISO weekday number ``dow`` and its Portuguese name ``weekday``."""
    return df.withColumn("dow", iso_dow(day)).withColumn("weekday", weekday_name("dow"))


def daily_totals(facts: DataFrame, keys=(), time: str = "placed_at", value: str = "total") -> DataFrame:
    """Sum of ``value`` per key and calendar day of ``time`` (days with facts only)."""
    return (facts.groupBy(*keys, to_day(time).alias("day"))
            .agg(F.sum(value).cast("decimal(24,2)").alias("sales")))


def zero_filled(grid: DataFrame, totals: DataFrame, on, value: str, zero) -> DataFrame:
    """Left-join totals onto a calendar grid, turning missing periods into zero.

    Keys match null-safely, so a NULL key (e.g. a NULL channel) is a series
    of its own rather than a lost group.
    """
    on = [on] if isinstance(on, str) else list(on)
    g, t = grid.alias("_grid"), totals.alias("_tot")
    cond = None
    for k in on:
        c = F.col(f"_grid.{k}").eqNullSafe(F.col(f"_tot.{k}"))
        cond = c if cond is None else cond & c
    kept = [F.col(f"_grid.{c}") for c in grid.columns]
    return g.join(t, cond, "left").select(
        *kept, F.coalesce(F.col(f"_tot.{value}"), F.lit(zero)).alias(value))


def channel_daily_totals(orders_now: DataFrame) -> DataFrame:
    """Sales per (channel, day) over every current order, cached.

    One pass over the orders yields a small table (channels x days) from
    which both the calendar bounds and each channel's series are read, so
    the order de-duplication runs once per job.
    """
    return daily_totals(orders_now, keys=("channel",)).cache()


def day_bounds(daily: DataFrame):
    """First and last day of a (.., day, ..) table."""
    row = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    return row["lo"], row["hi"]


def daily_sales_calendar(spark: SparkSession, orders_now: DataFrame, channel: str = "pos") -> DataFrame:
    """Daily sales of one channel over the calendar of all orders, zero-filled.

    The calendar bounds come from every current order, whatever its channel;
    the channel test is exact (no trimming or case folding).
    """
    daily = channel_daily_totals(orders_now)
    lo, hi = day_bounds(daily)
    days = spine(spark, lo, hi, "day")
    sales = daily.where(F.col("channel") == F.lit(channel)).select("day", "sales")
    filled = zero_filled(days, sales, "day", "sales", F.lit(0).cast("decimal(24,2)"))
    return with_weekday(filled).select("day", "dow", "weekday", "sales")


def daily_sales_calendar_by_channel(orders_now: DataFrame) -> DataFrame:
    """One zero-filled daily series per channel value as stored."""
    daily = channel_daily_totals(orders_now)
    lo, hi = day_bounds(daily)
    grid = keyed_spine(daily.select("channel"), lo, hi, "day")
    filled = zero_filled(grid, daily, ["channel", "day"], "sales", F.lit(0).cast("decimal(24,2)"))
    return with_weekday(filled).select("channel", "day", "dow", "weekday", "sales")


def weekday_average(calendar: DataFrame, keys=()) -> DataFrame:
    """Calendar days, total and mean daily sales per weekday (zero days count)."""
    return (calendar.groupBy(*keys, "dow", "weekday")
            .agg(F.count(F.lit(1)).alias("n_days"),
                 F.sum("sales").cast("decimal(24,2)").alias("total_sales"))
            .withColumn("avg_sales", decimal_ratio("total_sales", "n_days")))


def weekday_average_naive(orders_now: DataFrame, channel: str = "pos") -> DataFrame:
    """Mean daily sales per weekday over days that had sales only."""
    daily = with_weekday(daily_totals(orders_now.where(F.col("channel") == F.lit(channel))))
    return (daily.groupBy("dow", "weekday")
            .agg(F.count(F.lit(1)).alias("n_days"),
                 decimal_ratio(F.sum("sales"), F.count(F.lit(1))).alias("avg_sales")))


def weekday_extremes(averages: DataFrame) -> DataFrame:
    """Best and worst weekday by mean; on ties the later weekday wins for both."""
    row = F.struct("dow", "weekday", "avg_sales")
    return averages.agg(
        F.max_by(row, F.struct(F.col("avg_sales"), F.col("dow"))).alias("best"),
        F.min_by(row, F.struct(F.col("avg_sales"), -F.col("dow"))).alias("worst"),
    ).where(F.col("best").isNotNull()).select(
        F.col("best.dow").alias("best_dow"), F.col("best.weekday").alias("best_weekday"),
        F.col("best.avg_sales").alias("best_avg"),
        F.col("worst.dow").alias("worst_dow"), F.col("worst.weekday").alias("worst_weekday"),
        F.col("worst.avg_sales").alias("worst_avg"))


def weekday_sales_report(averages: DataFrame, naive: DataFrame) -> DataFrame:
    """Zero-filled means beside the naive ones, marking best and worst weekday.

    The marking windows run over at most seven rows.
    """
    n = naive.select("dow", F.col("n_days").alias("naive_days"))
    merged = averages.join(n, "dow", "left").withColumn(
        "naive_days", F.coalesce(F.col("naive_days"), F.lit(0).cast("bigint")))
    everything = Window.partitionBy(F.lit(0))
    best = F.row_number().over(everything.orderBy(F.col("avg_sales").desc(), F.col("dow").desc()))
    worst = F.row_number().over(everything.orderBy(F.col("avg_sales").asc(), F.col("dow").desc()))
    return merged.select(
        "dow", "weekday", "n_days", "total_sales", "avg_sales", "naive_days",
        decimal_ratio("total_sales", F.when(F.col("naive_days") > 0, F.col("naive_days")))
        .alias("naive_avg"),
        (best == 1).alias("is_best"), (worst == 1).alias("is_worst"))
