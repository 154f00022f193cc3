"""Monthly demand forecasts learned from the history of all keys together.

A linear model with Huber loss, which bulk orders pull less than squares
would, predicts a month from the key's own recent months, each also scaled by
the season: how the month a year ago, over all keys, compared with the months
before it.  Everything it reads lies before the month that it predicts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.forecast import moving_average

LEVELS = ("last", "mean_3", "mean_6", "mean_12", "year_ago")
FEATURES = [*LEVELS, *(f"{name}_in_season" for name in LEVELS[:-1])]


def _with_features(series: DataFrame, key: str) -> DataFrame:
    """Levels of the months before each month; short histories use the months there are."""
    history = Window.partitionBy(key).orderBy("month")
    mean = lambda n: F.coalesce(F.avg("units").over(history.rowsBetween(-n, -1)), F.lit(0.0))
    levels = series.select(
        key, "month", "units", *[mean(n).alias(name) for n, name in zip((1, 3, 6, 12), LEVELS)],
        F.coalesce(F.lag("units", 12).over(history).cast("double"), mean(12)).alias("year_ago"))
    # One row per calendar month: the total a year ago against the means that preceded it.
    months = Window.partitionBy(F.lit(0)).orderBy("month")
    totals = series.groupBy("month").agg(F.sum("units").alias("total"))
    year_ago = F.lag("total", 12).over(months)
    season = lambda n: F.coalesce(F.try_divide(
        year_ago, F.avg("total").over(months.rowsBetween(-12 - n, -13))), F.lit(1.0))
    seasons = totals.select("month", *[season(n).alias(f"{name}_season") for n, name in zip((1, 3, 6, 12), LEVELS)])
    return levels.join(F.broadcast(seasons), "month").select(
        key, "month", "units", *LEVELS,
        *[(F.col(name) * F.col(f"{name}_season")).alias(f"{name}_in_season") for name in LEVELS[:-1]])


def learned_forecast(series: DataFrame, key: str, train_end: dt.date, test_months) -> DataFrame:
    """Actual units, moving average and learned forecast of every key in the test months.

    ``series`` holds a gap-free monthly row per key.  The model learns from
    months up to ``train_end`` that have a year of history, and from keys that had
    sold by then, so that later first sales change no forecast; without any, the
    forecast is the mean of the months before.
    """
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_with_features(series, key))
    first = series.agg(F.add_months(F.min("month"), 12)).scalar()
    by_then = F.col("month") <= F.lit(train_end)
    sold = series.where(by_then & (F.col("units") > 0)).select(key).distinct()
    train = rows.where((F.col("month") >= first) & by_then).join(sold, key, "left_semi")
    test = rows.where(F.col("month").isin(*test_months))
    if train.isEmpty():
        scored = test.withColumn("prediction", F.col("mean_3"))
    else:
        model = LinearRegression(labelCol="units", loss="huber", epsilon=1.35, regParam=0.001, maxIter=100)
        scored = model.fit(train).transform(test)
    baseline = moving_average(series, "units", 3, (key,), name="baseline").select(key, "month", "baseline")
    return scored.join(baseline, [key, "month"]).select(
        key, "month", F.col("units").alias("actual"), "baseline",
        F.greatest("prediction", F.lit(0.0)).alias("forecast"))
