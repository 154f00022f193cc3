"""Lazy access to the retail tables and the views every job builds on."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import orders as order_ops
from tidewater.sources.tables import is_catalog, read_table

# Order lines that one task joins with their orders, once there are more than a few such parts.
LINES_PER_TASK = 500_000
FEW_PARTS = 16


class RetailData:
    """The exported tables under ``data_dir`` and their cleaned views.

    ``data_dir`` is a folder of Parquet tables, or ``catalog://<database>``
    for tables stored with the co-located layout of
    ``tidewater.sinks.layout`` (orders and lines bucketed by order id).
    Everything is a lazy DataFrame; nothing is read until a job runs an action.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("store_orders")

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("order_lines")

    @cached_property
    def variants(self) -> DataFrame:
        return self.table("product_variants")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def csv_lines(self) -> DataFrame:
        return self.table("csv_lines")

    @cached_property
    def orders_now(self) -> DataFrame:
        """Current version of every order."""
        return order_ops.current_orders(self.orders)

    @cached_property
    def sales_lines(self) -> DataFrame:
        """Distinct order lines joined to current orders, variants and products."""
        return order_ops.sales_lines(self.orders_now, self.lines, self.variants, self.products,
                                     lines_by_order=is_catalog(self.data_dir))

    @cached_property
    def purchases(self) -> DataFrame:
        """Customer and product of every sales line, repeats included."""
        orders, parts = self.orders, self.lines.count() // LINES_PER_TASK
        if parts > FEW_PARTS and not is_catalog(self.data_dir):
            # These rows are so short that Spark would put very many of them into one task.
            orders = orders.repartition(parts, "id")
            lines = self.lines.select("order_id", "product_variant_id").repartition(parts, "order_id")
            found = order_ops.purchases(order_ops.current_orders(orders), lines, self.variants, self.products)
            # Jobs make these distinct next; a task then holds as few of them as of the lines.
            return found.repartition(parts, "customer_id", "product_id")
        return order_ops.purchases(self.orders_now, self.lines, self.variants, self.products)

    def tables(self, names) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in names}


# SQL building blocks for independent checks of the jobs with DuckDB, over
# the same tables registered as views under their own names.
CURRENT_ORDERS_CTE = """current_orders AS (
    SELECT * FROM store_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)"""

SALES_LINES_CTE = CURRENT_ORDERS_CTE + """,
sales_lines AS (
    SELECT DISTINCT l.id AS line_id, l.order_id, o.customer_id, o.channel, o.status, o.placed_at,
           l.product_variant_id, v.product_id, p.name AS product_name, p.category_id,
           l.quantity, l.unit_price, l.line_total
    FROM order_lines l
    JOIN current_orders o ON o.id = l.order_id
    JOIN product_variants v ON v.id = l.product_variant_id
    JOIN products p ON p.id = v.product_id)"""
