"""Jobs answering: who are the most valuable loyal customers, and what do they buy?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.expressions import to_month
from tidewater.operators import customers as cust
from tidewater.operators import orders as order_ops
from tidewater.operators.forecast import month_index
from tidewater.operators.repurchase import repurchase_chances
from tidewater.plans.data import CURRENT_ORDERS_CTE, SALES_LINES_CTE, RetailData

# SQL check (DuckDB dialect): order value per customer over current orders.
CUSTOMER_ORDER_VALUE_SQL = f"""WITH {CURRENT_ORDERS_CTE}
SELECT customer_id, count(*) AS n_orders, CAST(sum(total) AS DECIMAL(24,2)) AS revenue,
       CAST(sum(total) AS DOUBLE) / count(*) AS avg_order_value
FROM current_orders GROUP BY customer_id"""

# SQL check (DuckDB dialect): order value joined to distinct categories bought.
CUSTOMER_METRICS_SQL = f"""WITH {SALES_LINES_CTE},
value AS (SELECT customer_id, count(*) AS n_orders, CAST(sum(total) AS DECIMAL(24,2)) AS revenue,
                 CAST(sum(total) AS DOUBLE) / count(*) AS avg_order_value
          FROM current_orders GROUP BY customer_id),
diversity AS (SELECT customer_id, count(DISTINCT category_id) AS n_categories
              FROM sales_lines GROUP BY customer_id)
SELECT v.customer_id, v.n_orders, v.revenue, v.avg_order_value, d.n_categories
FROM value v JOIN diversity d USING (customer_id)"""

# SQL check (DuckDB dialect): the loyal cohort, ranked.
LOYAL_CUSTOMERS_SQL = f"""WITH metrics AS ({CUSTOMER_METRICS_SQL})
SELECT CAST(row_number() OVER (ORDER BY avg_order_value DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, n_orders, revenue, avg_order_value, n_categories
FROM metrics WHERE n_categories >= 13
ORDER BY avg_order_value DESC NULLS LAST, customer_id LIMIT 10"""

_COHORT_UNITS_SQL = f"""WITH {SALES_LINES_CTE},
value AS (SELECT customer_id, count(*) AS n_orders, sum(total) AS revenue,
                 CAST(sum(total) AS DOUBLE) / count(*) AS aov
          FROM current_orders GROUP BY customer_id),
diversity AS (SELECT customer_id, count(DISTINCT category_id) AS n_categories
              FROM sales_lines GROUP BY customer_id),
cohort AS (SELECT v.customer_id FROM value v JOIN diversity d USING (customer_id)
           WHERE n_categories >= 13 ORDER BY aov DESC NULLS LAST, v.customer_id LIMIT 10),
units AS (SELECT s.category_id, CAST(sum(s.quantity) AS BIGINT) AS units
          FROM sales_lines s WHERE s.customer_id IN (SELECT customer_id FROM cohort)
          GROUP BY s.category_id)"""

# SQL check (DuckDB dialect): the cohort's top category by units.
COHORT_TOP_CATEGORY_SQL = _COHORT_UNITS_SQL + """
SELECT u.category_id, c.name AS category_name, u.units
FROM units u LEFT JOIN categories c ON c.id = u.category_id
ORDER BY u.units DESC, u.category_id LIMIT 1"""

# SQL check (DuckDB dialect): the cohort's top three categories with their share of units.
COHORT_CATEGORY_RANKING_SQL = _COHORT_UNITS_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY u.units DESC, u.category_id) AS INTEGER) AS rank,
         u.category_id, c.name AS category_name, u.units,
         u.units / sum(u.units) OVER () AS share
  FROM units u LEFT JOIN categories c ON c.id = u.category_id WHERE u.units > 0)
WHERE rank <= 3"""


def customer_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count, revenue and average order value per customer (all statuses)."""
    return cust.customer_order_value(RetailData(spark, data_dir).orders_now)


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order value metrics plus the number of distinct categories bought."""
    data = RetailData(spark, data_dir)
    return cust.customer_metrics(data.orders_now, data.sales_lines)


def loyal_customers(spark: SparkSession, data_dir: str, min_categories: int = 13,
                    k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest average order value among those
    who bought from at least ``min_categories`` categories."""
    data = RetailData(spark, data_dir)
    return cust.loyal_customers(cust.customer_metrics(data.orders_now, data.sales_lines),
                                min_categories, k)


def cohort_inputs(data: RetailData, min_categories: int = 13, k: int = 10):
    """The loyal cohort and the (customer, category) units it was built from."""
    cc = cust.customer_category_units(data.sales_lines)
    cohort = cust.loyal_customers(cust.customer_metrics(data.orders_now, data.sales_lines, cc),
                                  min_categories, k)
    return cohort, cc


def cohort_top_category(spark: SparkSession, data_dir: str, min_categories: int = 13,
                        k: int = 10) -> DataFrame:
    """The category the loyal cohort bought the most units of."""
    data = RetailData(spark, data_dir)
    cohort, cc = cohort_inputs(data, min_categories, k)
    return cust.cohort_top_category(cohort, cc, data.categories)


def cohort_category_ranking(spark: SparkSession, data_dir: str, top: int = 3,
                            min_categories: int = 13, k: int = 10) -> DataFrame:
    """The cohort's categories ranked by units, first ``top`` kept, with shares."""
    data = RetailData(spark, data_dir)
    cohort, cc = cohort_inputs(data, min_categories, k)
    return cust.cohort_category_ranking(cohort, cc, data.categories, top)


def sales_lines(spark: SparkSession, data_dir: str, view_name: str = "sales_lines") -> DataFrame:
    """The sales-line view, registered as a temporary view for SQL users."""
    data = RetailData(spark, data_dir)
    return order_ops.register_sales_lines_view(spark, data.sales_lines, view_name)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer with 1-5 quintile scores."""
    return cust.rfm_scores(RetailData(spark, data_dir).orders_now)


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the month of their first order, and how many order again in each later month.

    Orders are first summed per customer and month, so the walk-in customer is one short series.
    """
    orders = RetailData(spark, data_dir).orders_now
    months = orders.groupBy("customer_id", to_month("placed_at").alias("month")).agg(F.sum("total").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = (month_index("month") - month_index("cohort_month")).alias("months_since")
    active = (months.withColumn("cohort_month", first).groupBy("cohort_month", since)
              .agg(F.count(F.lit(1)).alias("n_active"), F.sum("revenue").alias("revenue")))
    last = orders.agg(F.max(to_month("placed_at"))).scalar()
    grid = active.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("n_active").alias("n_customers"),
        F.explode(F.sequence(F.lit(0), month_index(last) - month_index("cohort_month"))).alias("months_since"))
    n_active = F.coalesce("n_active", F.lit(0)).cast("bigint")
    return grid.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "n_customers", n_active.alias("n_active"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(24,2)").alias("revenue"),
        (n_active / F.col("n_customers")).alias("retention"))


# SQL check (DuckDB dialect): the same cohorts from one row per order.
CUSTOMER_RETENTION_COHORTS_SQL = f"""WITH {CURRENT_ORDERS_CTE},
placed AS (SELECT customer_id, total, CAST(date_trunc('month', placed_at) AS DATE) AS month,
                  CAST(date_trunc('month', min(placed_at) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
           FROM current_orders),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS n_customers FROM placed GROUP BY 1),
grid AS (SELECT cohort_month, n_customers, unnest(range(0, 1 + date_diff('month', cohort_month,
                (SELECT max(month) FROM placed)))) AS months_since FROM sizes)
SELECT g.cohort_month, CAST(months_since AS INTEGER) AS months_since, n_customers,
       count(DISTINCT customer_id) AS n_active, coalesce(sum(total), 0) AS revenue,
       count(DISTINCT customer_id) / n_customers AS retention
FROM grid g LEFT JOIN placed p ON p.cohort_month = g.cohort_month
                              AND date_diff('month', p.cohort_month, p.month) = months_since
GROUP BY g.cohort_month, months_since, n_customers"""


def repurchase_prediction(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2026, 1, 1),
                          horizon: int = 90) -> DataFrame:
    """How likely each customer is to order again within ``horizon`` days of ``cutoff``, and whether they did."""
    return repurchase_chances(RetailData(spark, data_dir).orders_now, cutoff, horizon)
