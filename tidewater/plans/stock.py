"""Jobs answering: what is in stock, do the books add up, and what must be reordered?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.expressions import to_day
from tidewater.functions.typecheck import exact, is_numeric
from tidewater.operators.forecast import add_months, units_by_month
from tidewater.operators.fifo import first_in_first_out
from tidewater.operators.joins import broadcast_if_small
from tidewater.plans.data import SALES_LINES_CTE, RetailData
from tidewater.sources.csv_export import field, table_documents

# Movement types that add their quantity and those that subtract it; an
# adjustment carries its own sign.
INCOMING = ("purchase_receipt", "transfer_in", "return", "adjustment")
OUTGOING = ("sale", "transfer_out")

QUANTITY = "decimal(24,3)"
FORECAST_MONTHS = 3


def _quantity(name: str) -> F.Column:
    return F.when(is_numeric(field(name)), field(name).try_cast(QUANTITY))


def stock_movements(spark: SparkSession, data_dir: str, types=INCOMING + OUTGOING) -> DataFrame:
    """Every movement of the given types: variant, location, time and signed change."""
    moves = table_documents(RetailData(spark, data_dir).csv_lines, ["stock_movements"])
    sign = F.when(field("movement_type").isin(*INCOMING), 1).when(field("movement_type").isin(*OUTGOING), -1)
    return moves.where(field("movement_type").isin(*types)).select(
        *[exact(field(c), "bigint").alias(c) for c in ("product_variant_id", "location_id")],
        exact(field("occurred_at"), "timestamp_ntz").alias("at"),
        (_quantity("quantity") * sign).cast(QUANTITY).alias("change")).dropna()


def stock_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the units of each arrival lay in stock before they left, and what is left of them.

    All locations of a variant are one stock, so transfers between them don't count.
    """
    types = [t for t in INCOMING + OUTGOING if not t.startswith("transfer")]
    return first_in_first_out(stock_movements(spark, data_dir, types), "product_variant_id")


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance of every variant and location after all its movements, and where it fell below zero.

    Movements at the same time count together.  Running balances are summed
    within a day, then from day to day, so that no task holds the whole
    history of a busy variant.
    """
    place = ["product_variant_id", "location_id"]
    moves = stock_movements(spark, data_dir)
    times = moves.groupBy(*place, "at").agg(F.sum("change").alias("change"), F.count("*").alias("n"))
    day = [*place, to_day("at").alias("day")]
    within = Window.partitionBy(*day).orderBy("at")
    times = times.select(*day, "at", "n", "change", F.sum("change").over(within).alias("since_midnight"))
    days = times.groupBy(*place, "day").agg(F.sum("change").alias("change"))
    before = Window.partitionBy(*place).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select(*place, "day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("opening"))
    balance = F.col("opening") + F.col("since_midnight")
    return (times.join(opening, [*place, "day"]).withColumn("balance", balance).groupBy(*place).agg(
        F.sum("n").alias("n_movements"),
        F.sum("change").cast(QUANTITY).alias("balance"),
        F.min("balance").cast(QUANTITY).alias("lowest_balance"),
        F.min(F.when(F.col("balance") < 0, F.col("at"))).alias("first_negative_at")))


# SQL check (DuckDB dialect) over a view ``documents_of_stock_movements`` with one text column per header name.
STOCK_LEDGER_SQL = """WITH moves AS (
  SELECT DISTINCT * FROM documents_of_stock_movements),
typed AS (
  SELECT TRY_CAST(product_variant_id AS BIGINT) AS product_variant_id, TRY_CAST(location_id AS BIGINT) AS location_id,
         TRY_CAST(replace(occurred_at, 'T', ' ') AS TIMESTAMP) AS moved_at,
         TRY_CAST(quantity AS DECIMAL(24,3)) * CASE
           WHEN movement_type IN ('purchase_receipt', 'transfer_in', 'return', 'adjustment') THEN 1
           WHEN movement_type IN ('sale', 'transfer_out') THEN -1 END AS change
  FROM moves),
running AS (
  SELECT *, sum(change) OVER (PARTITION BY product_variant_id, location_id ORDER BY moved_at) AS balance
  FROM typed WHERE product_variant_id IS NOT NULL AND location_id IS NOT NULL AND moved_at IS NOT NULL
               AND change IS NOT NULL)
SELECT product_variant_id, location_id, count(*) AS n_movements, sum(change) AS balance,
       min(balance) AS lowest_balance, min(moved_at) FILTER (balance < 0) AS first_negative_at
FROM running GROUP BY ALL"""


def stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest counted quantity per variant and location; the larger one where two counts share a time."""
    levels = table_documents(RetailData(spark, data_dir).csv_lines, ["stock_levels"]).select(
        exact(field("product_variant_id"), "bigint").alias("product_variant_id"),
        exact(field("location_id"), "bigint").alias("location_id"),
        exact(field("updated_at"), "timestamp_ntz").alias("updated_at"),
        _quantity("quantity_on_hand").alias("on_hand")).dropna()
    return levels.groupBy("product_variant_id", "location_id").agg(
        F.max(F.struct("updated_at", "on_hand"))["on_hand"].alias("on_hand"))


def restock_plan(spark: SparkSession, data_dir: str, plan_month: dt.date = dt.date(2026, 4, 1)) -> DataFrame:
    """Forecast demand of a month beside the stock on hand, and the units to reorder.

    The forecast is the mean of the three months before ``plan_month``.
    Every product that was ever sold or counted has a row.
    """
    data = RetailData(spark, data_dir)
    first = add_months(plan_month, -FORECAST_MONTHS)
    recent = (F.col("month") >= F.lit(first)) & (F.col("month") < F.lit(plan_month))
    sold = (units_by_month(data.sales_lines, ("product_id",)).groupBy("product_id")
            .agg(F.coalesce(F.sum(F.when(recent, F.col("units"))), F.lit(0)).alias("units")))
    variants = broadcast_if_small(data.variants.select(F.col("id").alias("product_variant_id"), "product_id"))
    stock = (stock_on_hand(spark, data_dir).join(variants, "product_variant_id")
             .groupBy("product_id").agg(F.sum("on_hand").alias("on_hand")))
    units, on_hand = F.coalesce("units", F.lit(0)), F.coalesce("on_hand", F.lit(0)).cast(QUANTITY)
    plan = sold.join(stock, "product_id", "full").select(
        "product_id", units.alias("units"), (units / F.lit(float(FORECAST_MONTHS))).alias("forecast"),
        on_hand.alias("on_hand"))
    # Subtracting before dividing keeps whole results whole, so that rounding up adds nothing to them.
    short = (F.col("units") - FORECAST_MONTHS * F.col("on_hand")).cast("double") / FORECAST_MONTHS
    return plan.select(
        "product_id", "forecast", "on_hand",
        F.try_divide(F.col("on_hand").cast("double"), "forecast").alias("months_of_stock"),
        F.greatest(F.ceil(short), F.lit(0)).cast("bigint").alias("reorder_units"))


# SQL check (DuckDB dialect) over a view ``documents_of_stock_levels`` with one text column per header name.
RESTOCK_PLAN_SQL = f"""WITH {SALES_LINES_CTE},
sold AS (SELECT product_id, coalesce(sum(quantity) FILTER (
             placed_at >= TIMESTAMP '2026-01-01' AND placed_at < TIMESTAMP '2026-04-01'), 0) AS units
         FROM sales_lines GROUP BY 1),
levels AS (SELECT CAST(product_variant_id AS BIGINT) AS variant, CAST(quantity_on_hand AS DECIMAL(24,3)) AS quantity
           FROM documents_of_stock_levels
           QUALIFY row_number() OVER (PARTITION BY product_variant_id, location_id
                                      ORDER BY updated_at DESC, CAST(quantity_on_hand AS DECIMAL(24,3)) DESC) = 1),
stock AS (SELECT product_id, sum(quantity) AS on_hand
          FROM levels JOIN product_variants v ON v.id = variant GROUP BY 1),
both_sides AS (SELECT product_id, coalesce(units, 0) AS units, coalesce(on_hand, 0) AS on_hand
               FROM sold FULL JOIN stock USING (product_id))
SELECT product_id, units / 3 AS forecast, on_hand,
       CASE WHEN units > 0 THEN CAST(on_hand AS DOUBLE) / (units / 3) END AS months_of_stock,
       greatest(0, ceil(CAST(units - 3 * on_hand AS DOUBLE) / 3)) AS reorder_units
FROM both_sides"""
