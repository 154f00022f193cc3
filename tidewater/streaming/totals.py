"""Running order totals over the streamed orders.

Every figure is an aggregate of the orders' current versions, so a newer
version moves its order instead of counting twice.  The state is the orders
log with its snapshots: no per-order Python and no state store that only grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.expressions import decimal_ratio
from tidewater.operators import timeseries as ts
from tidewater.streaming.jobs import OrdersStream


class OrderTotals(OrdersStream):
    """Aggregates of all orders streamed so far; a restart resumes from the checkpoint."""

    def channel_days(self) -> DataFrame:
        """Orders and sales per (channel, sale day)."""
        return (self.current().groupBy("channel", F.to_date("placed_at").alias("day"))
                .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("total").cast("decimal(24,2)").alias("sales")))

    def status_counts(self) -> DataFrame:
        """Orders per status."""
        return self.current().groupBy("status").agg(F.count(F.lit(1)).alias("n"))

    def customer_value(self) -> DataFrame:
        """Order count, revenue and average order value per customer."""
        totals = self.current().groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("n_orders"), F.sum("total").cast("decimal(24,2)").alias("revenue"))
        return totals.select("customer_id", "n_orders", "revenue",
                             decimal_ratio("revenue", "n_orders").alias("avg_order_value"))

    def weekday_average(self, channel: str = "pos") -> DataFrame:
        """Zero-filled weekday means of one channel between the first and last sale day of all."""
        days = self.channel_days()
        low, high = ts.day_bounds(days)
        calendar = ts.zero_filled(ts.spine(self.spark, low, high, "day"),
                                  days.where(F.col("channel") == F.lit(channel)).select("day", "sales"),
                                  "day", "sales", F.lit(0).cast("decimal(24,2)"))
        return ts.weekday_average(ts.with_weekday(calendar)).select(
            "dow", "weekday", "n_days", "total_sales", "avg_sales")
