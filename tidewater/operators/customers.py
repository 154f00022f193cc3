"""Customer value, category diversity and the loyal-customer cohort.

Revenue is summed at order grain, separately from the line join, so an order
with many lines still counts once.  Diversity counts the product's own
category, never its parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.expressions import decimal_ratio
from tidewater.operators.joins import broadcast_bounded, broadcast_if_small


def customer_order_value(orders_now: DataFrame) -> DataFrame:
    """Order count, revenue and average order value per customer.

    A hash aggregation with map-side combining, so the walk-in customer that
    holds a large share of orders is pre-summed inside every map task.
    """
    return (orders_now.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("total").alias("revenue"))
            .select("customer_id", "n_orders", F.col("revenue").cast("decimal(24,2)").alias("revenue"),
                    decimal_ratio("revenue", "n_orders").alias("avg_order_value")))


def customer_category_units(lines_view: DataFrame) -> DataFrame:
    """Units per (customer, category): the one pass over sales lines that both
    category diversity and the cohort's category ranking are read from."""
    return (lines_view.groupBy("customer_id", "category_id")
            .agg(F.sum("quantity").cast("bigint").alias("units")))


def category_diversity(cc_units: DataFrame) -> DataFrame:
    """Distinct product categories bought per customer."""
    return cc_units.groupBy("customer_id").agg(F.count("category_id").alias("n_categories"))


def customer_metrics(orders_now: DataFrame, lines_view: DataFrame,
                     cc_units: DataFrame | None = None) -> DataFrame:
    """Order value metrics plus category diversity; customers with no lines drop out."""
    cc_units = cc_units if cc_units is not None else customer_category_units(lines_view)
    return customer_order_value(orders_now).join(category_diversity(cc_units), "customer_id")


def loyal_customers(metrics: DataFrame, min_categories: int = 13, k: int = 10) -> DataFrame:
    """Top ``k`` by average order value among customers with enough categories.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of at most ``k`` rows per partition; the rank is numbered on those rows.
    """
    top = (metrics.where(F.col("n_categories") >= min_categories)
           .orderBy(F.col("avg_order_value").desc_nulls_last(), F.col("customer_id").asc())
           .limit(k))
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("avg_order_value").desc_nulls_last(),
                                              F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id",
                      "n_orders", "revenue", "avg_order_value", "n_categories")


def cohort_category_units(cohort: DataFrame, cc_units: DataFrame,
                          categories: DataFrame) -> DataFrame:
    """Units the cohort bought per category, with the category name.

    Reads the (customer, category) units, so no second pass over the sales
    lines is needed; the cohort is a top-k list and its broadcast is bounded
    by ``k``.
    """
    ids = broadcast_bounded(cohort.select("customer_id"))
    units = (cc_units.join(ids, "customer_id", "left_semi")
             .groupBy("category_id").agg(F.sum("units").cast("bigint").alias("units")))
    names = broadcast_if_small(categories.select(F.col("id").alias("category_id"),
                                                 F.col("name").alias("category_name")))
    return units.join(names, "category_id", "left")


def cohort_category_ranking(cohort: DataFrame, cc_units: DataFrame, categories: DataFrame,
                            k: int | None = 3) -> DataFrame:
    """Categories ranked by cohort units (ties by lower id), with share of units.

    The ranking window runs over one row per category, not over lines.
    """
    units = cohort_category_units(cohort, cc_units, categories).where(F.col("units") > 0)
    everything = Window.partitionBy(F.lit(0))
    ranked = units.select(
        F.row_number().over(everything.orderBy(F.col("units").desc(), F.col("category_id").asc()))
        .cast("int").alias("rank"),
        "category_id", "category_name", "units",
        (F.col("units") / F.sum("units").over(everything)).alias("share"))
    return ranked.where(F.col("rank") <= k) if k is not None else ranked


def cohort_top_category(cohort: DataFrame, cc_units: DataFrame, categories: DataFrame) -> DataFrame:
    """The single category with the most cohort units; no row for an empty cohort."""
    return (cohort_category_units(cohort, cc_units, categories)
            .orderBy(F.col("units").desc(), F.col("category_id").asc())
            .limit(1)
            .select("category_id", "category_name", "units"))


def rfm_scores(orders_now: DataFrame, quantiles=(0.2, 0.4, 0.6, 0.8), accuracy: int = 10_000) -> DataFrame:
    """Recency, frequency and monetary value per customer, scored 1 to 5.

    Recency is counted in days back from the latest sale date of all current
    orders.  Score cut points are approximate quantiles over customers
    (mergeable sketches, rank error 1/``accuracy``), fetched as a handful of
    scalars; no global sort of customers is needed.  Higher scores are
    better: recent, frequent, high-spending customers get 5.
    """
    per = orders_now.groupBy("customer_id").agg(
        F.max(F.col("placed_at").cast("date")).alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total").cast("decimal(24,2)").alias("monetary"))
    as_of = per.agg(F.max("_last")).first()[0]
    per = per.select("customer_id", F.datediff(F.lit(as_of), F.col("_last")).alias("recency_days"),
                     "frequency", "monetary")
    q = list(quantiles)
    cuts = per.agg(*[F.percentile_approx(c, q, accuracy).alias(c)
                     for c in ("recency_days", "frequency", "monetary")]).first()
    if cuts is None or cuts["frequency"] is None:
        return per.select("customer_id", "recency_days", "frequency", "monetary",
                          *[F.lit(None).cast("int").alias(n) for n in ("r_score", "f_score", "m_score")])

    def above(col, points):
        return 1 + sum((F.col(col) > F.lit(p)).cast("int") for p in points)

    def below(col, points):
        return 1 + sum((F.col(col) < F.lit(p)).cast("int") for p in points)

    return per.select(
        "customer_id", "recency_days", "frequency", "monetary",
        below("recency_days", cuts["recency_days"]).cast("int").alias("r_score"),
        above("frequency", cuts["frequency"]).cast("int").alias("f_score"),
        above("monetary", [float(x) for x in cuts["monetary"]]).cast("int").alias("m_score"))
