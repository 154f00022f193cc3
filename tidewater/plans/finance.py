"""Jobs answering: which orders are really paid, and what do categories earn?"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.expressions import to_month
from tidewater.functions.typecheck import exact
from tidewater.operators.joins import broadcast_if_small
from tidewater.plans.data import CURRENT_ORDERS_CTE, SALES_LINES_CTE, RetailData
from tidewater.session import new_work_dir
from tidewater.sources.csv_export import field, table_documents

MONEY = "decimal(24,2)"

# Per document table: the total it feeds, its amount column and the status that counts.
DOCUMENTS = {
    "payments": ("paid", "amount", "approved"),
    "fiscal_invoices": ("invoiced", "total_amount", "authorized"),
    "returns": ("refunded", "total_refund_amount", "refunded"),
}


def order_to_cash_reconciliation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every order beside its payments, invoices and refunds; documents without an order show as unknown.

    Documents without a usable order id or amount are set aside under
    ``out_dir/unusable`` (replaced on every run) with their file and record
    number.
    """
    out_dir = out_dir or new_work_dir(spark, "order-to-cash")
    data = RetailData(spark, data_dir)
    amount = F.coalesce(*[F.when(F.col("table_name") == t, field(a)) for t, (_, a, _) in DOCUMENTS.items()])
    documents = table_documents(data.csv_lines, list(DOCUMENTS)).select(
        "table_name", "place", "header", "fields", field("status").alias("document_status"),
        exact(field("order_id"), "bigint").alias("order_id"), exact(amount, MONEY).alias("amount")).checkpoint()
    usable = F.col("order_id").isNotNull() & F.col("amount").isNotNull()
    (documents.where(~usable).select("place.*", "table_name", "header", "fields")
     .write.mode("overwrite").parquet(f"{out_dir}/unusable"))

    def total(table: str) -> F.Column:
        name, _, status = DOCUMENTS[table]
        counts = (F.col("table_name") == table) & (F.col("document_status") == status)
        return F.sum(F.when(counts, F.col("amount"))).alias(name)

    sums = documents.where(usable).groupBy("order_id").agg(*map(total, DOCUMENTS))
    orders = data.orders_now.select(F.col("id").alias("order_id"), F.col("status").alias("order_status"), "total",
                                    F.lit(True).alias("known"))
    names = [name for name, _, _ in DOCUMENTS.values()]
    both = orders.join(sums, "order_id", "full").select(
        "order_id", "order_status", "total", "known",
        *[F.coalesce(n, F.lit(0)).cast(MONEY).alias(n) for n in names])
    state = (F.when(F.col("known").isNull(), "unknown_order").when(F.col("paid") == F.col("total"), "paid")
             .when(F.col("paid") == 0, "unpaid").when(F.col("paid") < F.col("total"), "underpaid")
             .when(F.col("paid") > F.col("total"), "overpaid"))
    return both.select("order_id", "order_status", "total", *names,
                       (F.col("total") - F.col("paid")).cast(MONEY).alias("balance"), state.alias("state"))


# SQL check (DuckDB dialect) over views ``documents_of_<table>`` with one text column per header name.
ORDER_TO_CASH_RECONCILIATION_SQL = f"""WITH {CURRENT_ORDERS_CTE},
documents AS (
  SELECT order_id, amount, status, 'payments' AS kind FROM (SELECT DISTINCT * FROM documents_of_payments)
  UNION ALL SELECT order_id, total_amount, status, 'invoices' FROM (SELECT DISTINCT * FROM documents_of_fiscal_invoices)
  UNION ALL SELECT order_id, total_refund_amount, status, 'returns' FROM (SELECT DISTINCT * FROM documents_of_returns)),
sums AS (
  SELECT CAST(order_id AS BIGINT) AS order_id,
         coalesce(sum(CAST(amount AS DECIMAL(24,2))) FILTER (kind = 'payments' AND status = 'approved'), 0) AS paid,
         coalesce(sum(CAST(amount AS DECIMAL(24,2))) FILTER (kind = 'invoices' AND status = 'authorized'), 0) AS invoiced,
         coalesce(sum(CAST(amount AS DECIMAL(24,2))) FILTER (kind = 'returns' AND status = 'refunded'), 0) AS refunded
  FROM documents WHERE TRY_CAST(order_id AS BIGINT) IS NOT NULL AND TRY_CAST(amount AS DECIMAL(24,2)) IS NOT NULL
  GROUP BY 1)
SELECT coalesce(o.id, s.order_id) AS order_id, o.status AS order_status, total, coalesce(paid, 0) AS paid,
       coalesce(invoiced, 0) AS invoiced, coalesce(refunded, 0) AS refunded, total - coalesce(paid, 0) AS balance,
       CASE WHEN o.id IS NULL THEN 'unknown_order' WHEN coalesce(paid, 0) = total THEN 'paid'
            WHEN coalesce(paid, 0) = 0 THEN 'unpaid' WHEN paid < total THEN 'underpaid' ELSE 'overpaid' END AS state
FROM current_orders o FULL JOIN sums s ON s.order_id = o.id"""


def category_gross_margin(spark: SparkSession, data_dir: str, status: str = "paid") -> DataFrame:
    """Monthly sales, discounts, cost and gross margin per category over orders of one status.

    An order's discount is spread over its lines in proportion to their value.
    """
    data = RetailData(spark, data_dir)
    lines = data.sales_lines.where(F.col("status") == status)
    costs = broadcast_if_small(data.variants.select(F.col("id").alias("product_variant_id"), "cost_price"))
    value = F.sum("line_total")
    # One row per order, category and month, so that the discount is joined to few rows.
    parts = (lines.join(costs, "product_variant_id")
             .groupBy("order_id", "category_id", to_month("placed_at").alias("month"))
             .agg(value.alias("sales"), F.sum(F.col("quantity") * F.col("cost_price")).alias("cost")))
    orders = (parts.groupBy("order_id").agg(F.sum("sales").alias("order_sales"))
              .join(data.orders_now.select(F.col("id").alias("order_id"), "discount_amount"), "order_id"))
    share = F.coalesce(F.try_divide(F.col("discount_amount").cast("double") * F.col("sales").cast("double"),
                                    F.col("order_sales").cast("double")), F.lit(0.0))
    totals = parts.join(orders, "order_id").groupBy("category_id", "month").agg(
        F.sum("sales").cast(MONEY).alias("gross_sales"), F.sum(share).alias("discount"),
        F.sum("cost").cast(MONEY).alias("cost"))
    names = broadcast_if_small(data.categories.select(F.col("id").alias("category_id"),
                                                      F.col("name").alias("category_name")))
    earned = (F.col("gross_sales") - F.col("cost")).cast("double") - F.col("discount")
    return totals.join(names, "category_id", "left").select(
        "category_id", "month", "category_name", "gross_sales", "discount", "cost", earned.alias("margin"))


# SQL check (DuckDB dialect): the same margins from one row per line.
CATEGORY_GROSS_MARGIN_SQL = f"""WITH {SALES_LINES_CTE},
paid AS (SELECT s.*, v.cost_price, o.discount_amount, sum(s.line_total) OVER (PARTITION BY s.order_id) AS order_sales
         FROM sales_lines s JOIN current_orders o ON o.id = s.order_id
         JOIN product_variants v ON v.id = s.product_variant_id WHERE s.status = 'paid'),
sums AS (SELECT category_id, CAST(date_trunc('month', placed_at) AS DATE) AS month, sum(line_total) AS gross_sales,
                sum(CASE WHEN order_sales <> 0 THEN CAST(discount_amount AS DOUBLE) * line_total / order_sales
                    ELSE 0 END) AS discount,
                sum(quantity * cost_price) AS cost
         FROM paid GROUP BY 1, 2)
SELECT s.category_id, month, c.name AS category_name, gross_sales, discount, cost,
       CAST(gross_sales - cost AS DOUBLE) - discount AS margin
FROM sums s LEFT JOIN categories c ON c.id = s.category_id"""


def sales_totals_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, customers, units and sales by month, category and channel, with every subtotal and the grand total.

    ``level`` names the dimensions that a row is broken down by, so a missing
    value in the data can't be taken for a subtotal.  An order has one month,
    channel and customer but several categories: its categories are merged
    first for the levels without them, so that orders are counted by adding up
    and only customers, fewer than orders, stand once for each level.
    """
    names = {"month": "month", "category": "category_id", "channel": "channel"}
    levels = [kept for size in range(len(names) + 1) for kept in combinations(names, size)]
    level = F.concat_ws("+", *[F.when(F.grouping(column) == 0, name) for name, column in names.items()])
    sums = [F.sum("units").alias("units"), F.sum("sales").alias("sales")]
    lines = RetailData(spark, data_dir).sales_lines.select(
        to_month("placed_at").alias("month"), "category_id", "channel", "order_id", "customer_id",
        F.col("quantity").alias("units"), F.col("line_total").alias("sales"))

    def per_customer(by_category: bool) -> DataFrame:
        rows = lines if by_category else lines.withColumn("category_id", F.lit(None).cast("bigint"))
        orders = rows.groupBy("order_id", "customer_id", *names.values()).agg(*sums)
        sets = [[*map(names.get, kept), "customer_id"] for kept in levels if ("category" in kept) == by_category]
        return orders.groupingSets(sets, *names.values(), "customer_id").agg(
            level.alias("level"), F.count(F.lit(1)).alias("n_orders"), *sums)

    return (per_customer(True).unionByName(per_customer(False)).groupBy("level", *names.values())
            .agg(F.sum("n_orders").alias("n_orders"), F.count("customer_id").alias("n_customers"), *sums)
            .select(F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level"), *names.values(),
                    "n_orders", "n_customers", "units", F.col("sales").cast(MONEY).alias("sales")))


# SQL check (DuckDB dialect): one grouping for each level.
SALES_TOTALS_ALL_LEVELS_SQL = f"""WITH {SALES_LINES_CTE},
dated AS (SELECT *, CAST(date_trunc('month', placed_at) AS DATE) AS month FROM sales_lines)
""" + " UNION ALL ".join(
    f"""SELECT '{"+".join(n for n, _ in kept) or "total"}' AS level, {", ".join(
        c if (n, c) in kept else f"NULL AS {c}" for n, c in (("month", "month"), ("category", "category_id"), ("channel", "channel")))},
    count(DISTINCT order_id) AS n_orders, count(DISTINCT customer_id) AS n_customers, sum(quantity) AS units, sum(line_total) AS sales
    FROM dated {"GROUP BY " + ", ".join(c for _, c in kept) if kept else "HAVING count(*) > 0"}"""
    for size in range(4) for kept in combinations((("month", "month"), ("category", "category_id"), ("channel", "channel")), size))
