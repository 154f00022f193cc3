"""Report jobs: result tables and JSON documents for the dashboard.

Each report computes its rows with the analytic jobs, writes them where the
dashboard reads them (replacing older output) and returns the rows.  Report
results are small by construction (top-k lists, seven weekdays, a monthly
series), so gathering one into a single JSON document is bounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import customers as cust
from tidewater.operators import forecast as fc
from tidewater.operators import orders as order_ops
from tidewater.plans import calendar, forecast, recommend
from tidewater.plans.customers import cohort_inputs
from tidewater.plans.data import RetailData
from tidewater.session import new_work_dir
from tidewater.sinks import io


def merge_single_rows(parts: list[DataFrame]) -> DataFrame:
    """Combine one-row results with distinct columns into one row, without a join."""
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    names = []
    for p in parts:
        names += [c for c in p.columns if c not in names]
    return merged.agg(*[F.first(c, ignorenulls=True).alias(c) for c in names])


def _gathered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """All rows of a small result as one sorted array column ``name``."""
    keyed = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order)]).alias("_k")
    row = F.struct(*[F.col(c) for c in df.columns]).alias("_r")
    return (df.select(keyed, row).agg(F.sort_array(F.collect_list(F.struct("_k", "_r"))).alias("_l"))
            .select(F.transform("_l", lambda x: x["_r"]).alias(name)))


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or new_work_dir(spark, name)


def result_table_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the similar-products result as a replaceable table and read it back."""
    path = _out(spark, path, "similar-products-table")
    io.write_table(recommend.similar_products(spark, data_dir), path)
    return io.read_table(spark, path)


def json_export_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export the forecast table as JSON lines and read it back with its schema."""
    path = _out(spark, path, "forecast-json")
    table = forecast.forecast_table(spark, data_dir)
    io.write_json_lines(table, path)
    return io.read_json_lines(spark, path, table.schema)


def json_report_readback(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Backtest figures derived from the exported forecast JSON, as the dashboard does."""
    return fc.accuracy(json_export_roundtrip(spark, data_dir, path))


def report_documents(spark: SparkSession, data_dir: str, min_categories: int = 13,
                     k: int = 10) -> DataFrame:
    """The diagnostic summary, status list, loyal customers and top category as one row."""
    data = RetailData(spark, data_dir)
    # Summary and status list come from one scan of the orders (the diagnostic fold).
    diag = order_ops.orders_diagnostic(data.orders)
    summary_cols = ["n_rows", "n_columns", "first_at", "last_at", "min_total", "max_total", "avg_total"]
    head = diag.select(
        F.struct(*summary_cols).alias("summary"),
        F.transform("status_breakdown", lambda x, i: F.struct(
            (i + 1).cast("int").alias("rank"), x["status"].alias("status"), x["n"].alias("n"),
            x["share"].alias("share"))).alias("statuses"))
    cohort, cc = cohort_inputs(data, min_categories, k)
    cc = cc.cache()
    cohort = cohort.cache()
    top = cust.cohort_top_category(cohort, cc, data.categories)
    return merge_single_rows([
        head,
        _gathered(cohort, ["rank"], "customers"),
        top.select(F.struct(*top.columns).alias("top_category")),
    ]).select("summary", F.coalesce("statuses", F.array().cast(
        "array<struct<rank:int,status:string,n:bigint,share:double>>")).alias("statuses"),
        F.coalesce("customers", F.array().cast(
            "array<struct<rank:int,customer_id:bigint,n_orders:bigint,revenue:decimal(24,2),"
            "avg_order_value:double,n_categories:bigint>>")).alias("customers"),
        "top_category")


def orders_diagnostic_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The raw-orders diagnostic, also written as one JSON document."""
    report = order_ops.orders_diagnostic(RetailData(spark, data_dir).orders)
    io.write_document(io.row_as_json_object(report), _out(spark, out_dir, "orders-diagnostic"))
    return report


def _loyal_with_top(spark: SparkSession, data_dir: str, min_categories: int, k: int):
    data = RetailData(spark, data_dir)
    cohort, cc = cohort_inputs(data, min_categories, k)
    cc = cc.cache()
    cohort = cohort.cache()
    top = cust.cohort_top_category(cohort, cc, data.categories)
    return cohort, top


def loyal_customers_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           min_categories: int = 13, k: int = 10) -> DataFrame:
    """Loyal customers with the cohort's top category on every row; also one JSON document.

    The top category is a single row, fetched like a scalar subquery and
    attached as literals, so no join against the cohort is needed.
    """
    cohort, top = _loyal_with_top(spark, data_dir, min_categories, k)
    t = top.first()
    rows = cohort.select(
        "rank", "customer_id", "n_orders", "revenue", "avg_order_value", "n_categories",
        F.lit(t["category_id"] if t else None).cast("bigint").alias("top_category_id"),
        F.lit(t["category_name"] if t else None).cast("string").alias("top_category_name"),
        F.lit(t["units"] if t else None).cast("bigint").alias("top_category_units"))
    doc = merge_single_rows([
        _gathered(cohort, ["rank"], "customers"),
        top.select(F.struct(*top.columns).alias("top_category")),
    ]).select(io.to_json_text(F.struct(
        F.coalesce("customers", F.array().cast(
            "array<struct<rank:int,customer_id:bigint,n_orders:bigint,revenue:decimal(24,2),"
            "avg_order_value:double,n_categories:bigint>>")).alias("customers"),
        "top_category")).alias("content"))
    io.write_document(doc, _out(spark, out_dir, "loyal-customers"))
    return rows


def weekday_sales_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         channel: str = "pos") -> DataFrame:
    """Zero-filled and naive weekday means with best/worst marks; also a JSON document."""
    table = calendar.weekday_sales_report_table(spark, data_dir, channel)
    io.write_document(io.rows_as_json_array(table, ["dow"]), _out(spark, out_dir, "weekday-sales"))
    return table


def demand_forecast_backtest(spark: SparkSession, data_dir: str, table_path: str | None = None,
                             name: str = forecast.DEFAULT_PRODUCT, window: int = 3,
                             test_end: dt.date = fc.TEST_END) -> DataFrame:
    """Monthly demand, test-quarter forecasts, split labels and backtest figures.

    The one-row backtest figures are repeated on every month row; the result
    replaces the forecast result table at ``table_path``.
    """
    series = fc.monthly_demand(spark, RetailData(spark, data_dir).orders_now,
                               RetailData(spark, data_dir).sales_lines, name, test_end)
    table = fc.forecast_table(series, window)
    figures = fc.accuracy(table).first()
    result = table.select(
        "month", "actual", "forecast", "split",
        F.lit(figures["mae"]).cast("double").alias("mae"),
        F.lit(figures["forecast_total"]).cast("bigint").alias("forecast_total"),
        F.lit(figures["actual_total"]).cast("double").alias("actual_total"))
    path = _out(spark, table_path, "forecast-table")
    io.write_table(result, path)
    return io.read_table(spark, path)


def similar_products_report(spark: SparkSession, data_dir: str, table_path: str | None = None,
                            name: str = recommend.DEFAULT_TARGET, k: int = 5) -> DataFrame:
    """The ``k`` products most similar to the target; replaces the recommendation table."""
    path = _out(spark, table_path, "recommendation-table")
    io.write_table(recommend.similar_products(spark, data_dir, name, k), path)
    return io.read_table(spark, path)


def dashboard_json_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The five dashboard documents as (document, content), written one file each.

    Files go to ``out_dir/document=<name>/``, replacing older output.
    """
    out_dir = _out(spark, out_dir, "dashboard")
    work = new_work_dir(spark, "dashboard-work")
    diag = io.row_as_json_object(order_ops.orders_diagnostic(RetailData(spark, data_dir).orders))
    cohort, top = _loyal_with_top(spark, data_dir, 13, 10)
    loyal = merge_single_rows([
        _gathered(cohort, ["rank"], "customers"),
        top.select(F.struct(*top.columns).alias("top_category")),
    ]).select(io.to_json_text(F.struct(
        F.coalesce("customers", F.array().cast(
            "array<struct<rank:int,customer_id:bigint,n_orders:bigint,revenue:decimal(24,2),"
            "avg_order_value:double,n_categories:bigint>>")).alias("customers"),
        "top_category")).alias("content"))
    weekday = io.rows_as_json_array(calendar.weekday_sales_report_table(spark, data_dir), ["dow"])
    demand = io.rows_as_json_array(demand_forecast_backtest(spark, data_dir, f"{work}/forecast"), ["month"])
    similar = io.rows_as_json_array(similar_products_report(spark, data_dir, f"{work}/similar"), ["rank"])
    docs = None
    for name, doc in [("orders_diagnostic", diag), ("loyal_customers", loyal), ("weekday_sales", weekday),
                      ("demand_forecast", demand), ("similar_products", similar)]:
        part = doc.select(F.lit(name).alias("document"), "content")
        docs = part if docs is None else docs.unionByName(part)
    docs.write.mode("overwrite").partitionBy("document").text(out_dir)
    return spark.read.text(out_dir).select("document", F.col("value").alias("content"))
