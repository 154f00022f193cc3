"""The chance that a customer orders again soon, learned from how earlier customers went on.

Customers are looked at on several past days.  What they had bought by then
describes them; whether they bought in the days after is what the model
learns.  The last of these periods ends by the cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import stored

RECENT_DAYS = (30, 90, 180, 365)
FEATURES = ["orders", "since_last", "since_first", "pace", "overdue", *(f"orders_{n}" for n in RECENT_DAYS)]


def customer_states(orders_now: DataFrame, days: list[dt.date], horizon: int) -> DataFrame:
    """Per customer and day: their orders before that day, and whether they bought in the ``horizon`` days from it."""
    on = F.explode(F.array(*[F.lit(d) for d in days])).alias("as_of")
    seen = orders_now.select("customer_id", "placed_at", on).withColumn(
        "ago", F.date_diff("as_of", F.to_date("placed_at")))
    before = F.col("ago") > 0
    totals = seen.where(F.col("ago") > -horizon).groupBy("customer_id", "as_of").agg(
        F.count_if(before).alias("n"), F.min(F.when(before, F.col("ago"))).alias("last"), F.max("ago").alias("first"),
        F.count_if(~before).alias("later"),
        *[F.count_if(before & (F.col("ago") <= n)).alias(f"n_{n}") for n in RECENT_DAYS])
    pace = F.col("first") / F.col("n")
    return totals.where(F.col("n") > 0).select(
        "customer_id", "as_of", (F.col("later") > 0).alias("bought"), F.log1p("n").alias("orders"),
        F.log1p("last").alias("since_last"), F.log1p("first").alias("since_first"), F.log1p(pace).alias("pace"),
        F.log1p(F.col("last") / pace).alias("overdue"), *[F.log1p(f"n_{n}").alias(f"orders_{n}") for n in RECENT_DAYS])


def repurchase_chances(orders_now: DataFrame, cutoff: dt.date, horizon: int = 90, periods: int = 4) -> DataFrame:
    """Every customer with an order before ``cutoff``: did they buy in the ``horizon`` days from it, and the predicted chance.

    The model learns from the ``periods`` stretches of ``horizon`` days before the
    cutoff.  If nobody or everybody bought in them, that share is the chance.
    Chances are rounded to six places, beyond which the order of sums shows.
    """
    past = [cutoff - dt.timedelta(days=horizon * (i + 1)) for i in range(periods)]
    features = VectorAssembler(inputCols=FEATURES, outputCol="features")
    early = orders_now.where(F.col("placed_at") < F.lit(cutoff))
    examples = stored(customer_states(early, past, horizon))
    now = customer_states(orders_now, [cutoff], horizon)
    share = examples.agg(F.avg(F.col("bought").cast("double"))).first()[0]
    if share in (None, 0.0, 1.0):
        return now.select("customer_id", "bought", F.lit(0.5 if share is None else share).alias("chance"))
    label = F.col("bought").cast("double").alias("label")
    model = LogisticRegression(regParam=0.001, maxIter=100).fit(features.transform(examples).select("features", label))
    return model.transform(features.transform(now)).select(
        "customer_id", "bought", F.round(vector_to_array("probability")[1], 6).alias("chance"))
