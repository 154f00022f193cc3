"""Monthly demand series, the moving-average forecast and its backtest.

The forecast of a month is the mean of the actual units of the ``window``
months immediately before it (one step ahead, on actuals, zero months
counted).  It is NULL when fewer than ``window`` earlier months exist.  A
window frame over a month index expresses this directly, partitioned by the
series key so that many products are forecast in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.expressions import half_even, to_month
from tidewater.operators.timeseries import date_bounds, keyed_spine, spine, zero_filled

TEST_MONTHS = (dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 3, 1))
TRAIN_END = dt.date(2025, 12, 31)
TEST_END = dt.date(2026, 3, 1)

# Split labels written to the forecast table: test, train and out of period.
SPLIT_TEST, SPLIT_TRAIN, SPLIT_OUT = "teste", "treino", "fora_do_periodo"


def add_months(d: dt.date, n: int) -> dt.date:
    """First day of the month ``n`` months after the month of ``d``."""
    m = d.year * 12 + d.month - 1 + n
    return dt.date(m // 12, m % 12 + 1, 1)


def month_index(month) -> F.Column:
    """Consecutive integer per month (year * 12 + month) for range frames."""
    m = F.col(month) if isinstance(month, str) else month
    return F.year(m) * 12 + F.month(m)


def units_by_month(lines_view: DataFrame, keys=(), lo: dt.date | None = None,
                   hi: dt.date | None = None) -> DataFrame:
    """Quantity per key and month of ``placed_at``, optionally within [lo, hi]."""
    month = to_month("placed_at")
    facts = lines_view
    if lo is not None:
        facts = facts.where(month >= F.lit(lo))
    if hi is not None:
        facts = facts.where(month <= F.lit(hi))
    return (facts.groupBy(*keys, month.alias("month"))
            .agg(F.sum("quantity").cast("bigint").alias("units")))


def monthly_demand(spark: SparkSession, orders_now: DataFrame, lines_view: DataFrame,
                   name: str, test_end: dt.date = TEST_END) -> DataFrame:
    """Zero-filled monthly units of every product named exactly ``name``.

    Months run from the first sale month of all current orders (any product)
    to ``test_end``; later sales are ignored.  Products sharing the name are
    summed.  The name filter is pushed to the product side of the catalog join.
    """
    lo, _ = date_bounds(orders_now, grain="month")
    months = spine(spark, lo, test_end, "month")
    units = units_by_month(lines_view.where(F.col("product_name") == F.lit(name)), hi=test_end)
    return zero_filled(months, units, "month", "units", F.lit(0).cast("bigint"))


def monthly_demand_by_key(orders_now: DataFrame, lines_view: DataFrame, key: str,
                          keys: DataFrame | None = None, lo: dt.date | None = None,
                          hi: dt.date | None = None) -> DataFrame:
    """Zero-filled monthly units for every key on one shared month calendar.

    By default the keys are those with at least one sales line and the
    calendar spans the first to the last sale month of all current orders.
    """
    if lo is None or hi is None:
        first, last = date_bounds(orders_now, grain="month")
        lo = lo or first
        hi = hi or last
    if keys is None:
        keys = lines_view.select(key).distinct()
    grid = keyed_spine(keys.select(key), lo, hi, "month")
    units = units_by_month(lines_view, keys=(key,), lo=lo, hi=hi)
    return zero_filled(grid, units, [key, "month"], "units", F.lit(0).cast("bigint"))


def moving_average(series: DataFrame, value: str = "units", window: int = 3, keys=(),
                   month: str = "month", name: str = "forecast") -> DataFrame:
    """Add the mean of the ``window`` preceding months' actuals as ``name``."""
    order = month_index(month)
    spec = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0)))
    frame = spec.orderBy(order).rangeBetween(-window, -1)
    return series.withColumn(
        name,
        F.when(F.count(value).over(frame) == window, F.avg(F.col(value).cast("double")).over(frame)))


def label_split(series: DataFrame, train_end: dt.date = TRAIN_END, test_months=TEST_MONTHS,
                month: str = "month") -> DataFrame:
    """Label each month test, train or out of period; test takes precedence."""
    m = F.col(month)
    return series.withColumn(
        "split",
        F.when(m.isin([F.lit(t) for t in test_months]), F.lit(SPLIT_TEST))
        .when(m <= F.lit(train_end), F.lit(SPLIT_TRAIN))
        .otherwise(F.lit(SPLIT_OUT)))


def forecast_table(series: DataFrame, window: int = 3, train_end: dt.date = TRAIN_END,
                   test_months=TEST_MONTHS, keys=()) -> DataFrame:
    """Every month with its actual, split label, and forecast on test months only."""
    labelled = label_split(moving_average(series, "units", window, keys), train_end, test_months)
    return labelled.select(
        *keys, "month", F.col("units").cast("double").alias("actual"),
        F.when(F.col("split") == SPLIT_TEST, F.col("forecast")).alias("forecast"), "split")


def accuracy(table: DataFrame, keys=()) -> DataFrame:
    """MAE, rounded forecast total and actual total over test months with a forecast.

    Conditional aggregates keep a row (with ``n_test`` 0) for a key whose test
    months have no forecast.
    """
    scored = (F.col("split") == SPLIT_TEST) & F.col("forecast").isNotNull()
    agg = table.groupBy(*keys) if keys else table
    return agg.agg(
        F.count_if(scored).alias("n_test"),
        F.avg(F.when(scored, F.abs(F.col("actual") - F.col("forecast")))).alias("mae"),
        half_even(F.sum(F.when(scored, F.col("forecast")))).alias("forecast_total"),
        F.sum(F.when(scored, F.col("actual"))).alias("actual_total"))


def backtest_by_key(orders_now: DataFrame, lines_view: DataFrame, key: str = "product_id",
                    window: int = 3, test_months=TEST_MONTHS,
                    train_end: dt.date = TRAIN_END) -> DataFrame:
    """Test-quarter backtest of the moving average for every key that ever sold.

    Only the months a test forecast can see are generated: from ``window``
    months before the first test month (or the first sale month, if later)
    to the last test month.  The result equals forecasting the full series.
    """
    first, _ = date_bounds(orders_now, grain="month")
    test_lo, test_hi = min(test_months), max(test_months)
    lo = max(first, add_months(test_lo, -window)) if first else None
    keys = lines_view.select(key).distinct()
    series = monthly_demand_by_key(orders_now, lines_view, key, keys=keys, lo=lo, hi=test_hi)
    table = forecast_table(series, window, train_end, test_months, keys=(key,))
    # Every key keeps a row, even when no test month lies inside the calendar.
    return keys.join(accuracy(table, keys=(key,)), key, "left").select(
        key, F.coalesce(F.col("n_test"), F.lit(0).cast("bigint")).alias("n_test"),
        "mae", "forecast_total", "actual_total")


def rolling_origin(series: DataFrame, origin_lo: dt.date = dt.date(2024, 1, 1),
                   origin_hi: dt.date = dt.date(2025, 12, 1), horizons=(1, 2, 3),
                   window: int = 3) -> DataFrame:
    """Moving-average forecasts from many origins and horizons, with errors.

    The forecast made at origin ``o`` for ``o + h`` is the mean of ``o`` and
    the ``window - 1`` months before it.  Only targets inside the series count.
    """
    order = month_index("month")
    frame = Window.partitionBy(F.lit(0)).orderBy(order).rangeBetween(-(window - 1), 0)
    level = series.select(
        F.col("month").alias("origin"),
        F.when(F.count("units").over(frame) == window,
               F.avg(F.col("units").cast("double")).over(frame)).alias("forecast"))
    origins = level.where((F.col("origin") >= F.lit(origin_lo)) & (F.col("origin") <= F.lit(origin_hi)))
    targets = origins.select(
        "origin", "forecast",
        F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon")
    ).withColumn("month", F.add_months("origin", F.col("horizon")))
    actuals = series.select("month", F.col("units").cast("double").alias("actual"))
    return targets.join(actuals, "month").select(
        "origin", F.col("horizon").cast("int").alias("horizon"), "month", "actual", "forecast",
        F.abs(F.col("actual") - F.col("forecast")).alias("abs_error"))


def choose_method(series: DataFrame, key: str, validation_months, test_months, window: int = 3) -> DataFrame:
    """The simple forecast with the lowest validation error per key, and its error in the test months.

    ``series`` holds a gap-free monthly row per key.  Errors are added up as
    whole multiples of 1/``window`` unit, so equal errors tie exactly; ties go
    to the first method.
    """
    history = Window.partitionBy(key).orderBy("month")
    recent = history.rowsBetween(-window, -1)
    scaled = {
        "moving_average": F.when(F.count("units").over(recent) == window, F.sum("units").over(recent)),
        "seasonal": F.lag("units", 12).over(history) * window,
        "last_month": F.lag("units", 1).over(history) * window,
    }
    errors = series.select(key, "month", *[F.abs(F.col("units") * window - f).alias(m) for m, f in scaled.items()])
    valid, test = F.col("month").isin(*validation_months), F.col("month").isin(*test_months)
    mean = lambda total, n: F.try_divide(total.cast("double"), n * float(window))
    methods = []
    for i, m in enumerate(scaled):
        total = lambda when: F.sum(F.when(when, F.col(m)))
        count = lambda when: F.count(F.when(when, F.col(m)))
        methods.append(F.when(count(valid) == len(validation_months), F.struct(
            total(valid).alias("error"), F.lit(i).alias("place"), F.lit(m).alias("method"),
            mean(total(valid), count(valid)).alias("validation_mae"),
            mean(total(test), count(test)).alias("test_mae"))))
    average = F.when(test, F.col("moving_average"))
    return errors.groupBy(key).agg(
        F.array_min(F.array_compact(F.array(*methods))).alias("best"),
        mean(F.sum(average), F.count(average)).alias("baseline_test_mae")).select(
        key, "best.method", "best.validation_mae", "best.test_mae", "baseline_test_mae")
