"""Named analytic views for SQL users, stacked on each other.

``register_views`` defines temporary views over one data folder: the current
orders, the sales lines, per-customer metrics written in SQL over those two,
and the loyal cohort written in SQL over the metrics view.  Each view is
re-planned as a whole by Catalyst when queried, so stacking costs nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.orders import register_sales_lines_view
from tidewater.plans.data import RetailData

CUSTOMER_METRICS_VIEW = """
SELECT v.customer_id, v.n_orders, v.revenue,
       CAST(CAST(v.revenue * 100 AS DECIMAL(38,0)) AS DOUBLE) / (v.n_orders * 100.0) AS avg_order_value,
       d.n_categories
FROM (SELECT customer_id, count(*) AS n_orders, CAST(sum(total) AS DECIMAL(24,2)) AS revenue
      FROM {orders} GROUP BY customer_id) v
JOIN (SELECT customer_id, count(DISTINCT category_id) AS n_categories
      FROM {lines} GROUP BY customer_id) d
  ON v.customer_id = d.customer_id"""

LOYAL_CUSTOMERS_VIEW = """
SELECT CAST(row_number() OVER (ORDER BY avg_order_value DESC NULLS LAST, customer_id) AS INT) AS rank,
       customer_id, n_orders, revenue, avg_order_value, n_categories
FROM (SELECT * FROM {metrics} WHERE n_categories >= {min_categories}
      ORDER BY avg_order_value DESC NULLS LAST, customer_id LIMIT {k})"""


def register_views(spark: SparkSession, data_dir: str, prefix: str = "", min_categories: int = 13,
                   k: int = 10) -> dict[str, str]:
    """Register the stacked views; returns the view names by role."""
    data = RetailData(spark, data_dir)
    names = {role: f"{prefix}{role}" for role in
             ("current_orders", "sales_lines", "customer_metrics", "loyal_customers")}
    data.orders_now.createOrReplaceTempView(names["current_orders"])
    register_sales_lines_view(spark, data.sales_lines, names["sales_lines"])
    spark.sql(CUSTOMER_METRICS_VIEW.format(orders=names["current_orders"], lines=names["sales_lines"])
              ).createOrReplaceTempView(names["customer_metrics"])
    spark.sql(LOYAL_CUSTOMERS_VIEW.format(metrics=names["customer_metrics"],
                                          min_categories=int(min_categories), k=int(k))
              ).createOrReplaceTempView(names["loyal_customers"])
    return names


def analytics_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stacked views and query the top one (the loyal cohort)."""
    names = register_views(spark, data_dir)
    return spark.table(names["loyal_customers"])
