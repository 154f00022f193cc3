"""Order-level operators: current state of re-sent orders, the sales-line view
and table-quality reports on the raw export.

The export repeats rows: some orders arrive twice identically, and some come
again later with the same id, a later ``updated_at`` and a new status.  The
*current* order is the version with the latest ``updated_at``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.expressions import decimal_ratio
from tidewater.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small

ORDER_COLUMNS = (
    "id", "order_number", "channel", "customer_id", "salesperson_id", "location_id",
    "status", "subtotal", "discount_amount", "total", "placed_at", "created_at", "updated_at",
)


def current_orders(orders: DataFrame, key: str = "id", version: str = "updated_at",
                   within=()) -> DataFrame:
    """One row per ``key`` (per ``within`` group): the row with the greatest ``version``.

    Plans as one shuffle on the keys with a per-partition group limit before
    it; the output stays hash-partitioned and sorted by ``key``, so a later
    join on the order id reuses that layout without another shuffle.
    """
    w = Window.partitionBy(*within, key).orderBy(F.col(version).desc())
    return (orders.withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def product_catalog(variants: DataFrame, products: DataFrame) -> DataFrame:
    """Variant id to product id, name and category, broadcast when small.

    The catalog grows with the assortment, not with sales, so it is normally
    shipped to every executor; the size is measured before hinting.
    """
    v = variants.select(F.col("id").alias("product_variant_id"), "product_id")
    p = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                        "category_id")
    if variants.count() + products.count() <= DEFAULT_BROADCAST_ROWS:
        return F.broadcast(v.join(F.broadcast(p), "product_id"))
    return v.join(p, "product_id")


def sales_lines(orders_now: DataFrame, lines: DataFrame, variants: DataFrame,
                products: DataFrame, lines_by_order: bool = False) -> DataFrame:
    """Each distinct order line joined to its current order, variant and product.

    Inner joins throughout: a line whose order, variant or product is unknown
    is not a sale.  No status or channel filter is applied.

    Plan shape: lines meet the (broadcast) catalog first, inside the scan
    stage, so a filter on product columns (a product name, a category)
    shrinks the lines before anything is shuffled.  Lines are then
    hash-partitioned once by ``order_id``; the removal of repeated identical
    lines and the join with the current orders (already partitioned by order
    id) both reuse that partitioning.  With ``lines_by_order`` the lines are
    stored bucketed by ``order_id`` already and are not shuffled at all.
    """
    o = orders_now.select(F.col("id").alias("order_id"), "customer_id", "channel", "status",
                          "placed_at")
    lin = lines.select(F.col("id").alias("line_id"), "order_id", "product_variant_id",
                       "quantity", "unit_price", "line_total")
    catalogued = lin.join(product_catalog(variants, products), "product_variant_id")
    unique = (catalogued if lines_by_order else catalogued.repartition("order_id")).distinct()
    return unique.join(o, "order_id").select(
        "line_id", "order_id", "customer_id", "channel", "status", "placed_at",
        "product_variant_id", "product_id", "product_name", "category_id",
        "quantity", "unit_price", "line_total")


def purchases(orders_now: DataFrame, lines: DataFrame, variants: DataFrame, products: DataFrame) -> DataFrame:
    """Customer and product of every sales line, for jobs that only ask who bought what.

    Repeated lines are not removed: that takes whole lines to every task, and
    makes no difference once purchases are made distinct.
    """
    o = orders_now.select(F.col("id").alias("order_id"), "customer_id")
    catalog = product_catalog(variants, products).select("product_variant_id", "product_id")
    return (lines.select("order_id", "product_variant_id").join(catalog, "product_variant_id")
            .join(o, "order_id").select("customer_id", "product_id"))


def register_sales_lines_view(spark: SparkSession, lines_view: DataFrame,
                              name: str = "sales_lines") -> DataFrame:
    """Register the sales-line view under a stable name for SQL users."""
    lines_view.createOrReplaceTempView(name)
    return spark.table(name)


def orders_summary(orders: DataFrame) -> DataFrame:
    """One-row profile of the raw orders table, no cleaning."""
    return orders.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(orders.columns)).cast("int").alias("n_columns"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
        decimal_ratio(F.sum("total"), F.count("total")).alias("avg_total"),
    )


def status_breakdown(orders: DataFrame, column: str = "status") -> DataFrame:
    """Row count per value as stored, its share of all rows and its rank.

    The windows run over the grouped counts (one row per distinct value),
    never over the fact rows.
    """
    counts = orders.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy(F.lit(0))
    ordered = everything.orderBy(F.col("n").desc(), F.col(column).asc_nulls_last())
    return counts.select(
        column, "n",
        (F.col("n") / F.sum("n").over(everything)).alias("share"),
        F.row_number().over(ordered).cast("int").alias("rank"),
    )


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """NULL count and rate of every column of one table, in column order."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                 F.col(f"_n{i}").alias("n_nulls"))
        for i, c in enumerate(df.columns)]))
    return wide.select(F.lit(table_name).alias("table_name"), "n_rows", stacked).select(
        "table_name", "column_name", "ordinal", "n_rows", "n_nulls",
        F.try_divide(F.col("n_nulls"), F.col("n_rows")).cast("double").alias("null_rate"))


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """``null_counts`` for every table; one aggregation job per table."""
    parts = [null_counts(df, name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", "n_rows", "n_nulls", "null_rate")


def table_describe(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Columns of each table in order with their Spark SQL types.

    Only schema metadata is read; no data is scanned.
    """
    rows = []
    for name, df in tables.items():
        fields = df.schema.fields
        for i, field in enumerate(fields):
            rows.append((name, field.name, i + 1, field.dataType.simpleString(), len(fields)))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, ordinal int, data_type string, n_columns int")


def constraint_violations(df: DataFrame, table_name: str) -> DataFrame:
    """'unique' on the first column and 'not_null' on every column.

    One aggregation: the distinct count of the key is planned by Catalyst as
    a two-level aggregation with map-side combining.
    """
    key = df.columns[0]
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_distinct(key).alias("_distinct")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    rules = [F.struct(F.lit(key).alias("column_name"), F.lit("unique").alias("rule"),
                      (F.col("_rows") - F.col("_distinct")).alias("n_violations"))]
    rules += [F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("rule"),
                       F.col(f"_n{i}").alias("n_violations"))
              for i, c in enumerate(df.columns)]
    return wide.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*rules))).select(
        "table_name", "column_name", "rule", "n_violations",
        (F.col("n_violations") == 0).alias("ok"))


def constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    """``constraint_violations`` for every table, one aggregation per table."""
    parts = [constraint_violations(df, name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


class ConstraintViolation(Exception):
    """Raised when a table breaks a NOT NULL or unique-key rule."""


def assert_constraints(check: DataFrame) -> None:
    """Fail when any rule of a ``constraint_check`` result is violated.

    Only the failing rules (at most one per column) reach the driver.
    """
    bad = check.where(~F.col("ok")).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.n_violations}"
                           for r in bad)
        raise ConstraintViolation(detail)


def repeated_keys(df: DataFrame, table_name: str, key: str = "id") -> DataFrame:
    """Ids on two or more rows, with their row count and distinct full rows.

    A single shuffle on ``key``: both aggregations are clustered on it, so
    the second one reuses the first's partitioning.  Grouping on every column
    treats NULLs as equal, as a row comparison should.
    """
    by_row = df.repartition(key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (by_row.groupBy(key)
            .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
            .where(F.col("n_rows") >= 2)
            .select(F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("id"),
                    "n_rows", "n_distinct"))


def duplicate_product_names(products: DataFrame) -> DataFrame:
    """Names carried by more than one product id, compared code point for code point."""
    return (products.groupBy("name")
            .agg(F.count_distinct("id").alias("n_ids"), F.sort_array(F.collect_set("id")).alias("ids"))
            .where(F.col("n_ids") >= 2))


def product_lookup(products: DataFrame, name: str, match: str = "all") -> DataFrame:
    """Ids of products whose name equals ``name`` exactly; 'first' keeps the lowest."""
    hits = products.where(F.col("name") == F.lit(name)).select(F.col("id").alias("product_id"))
    if match == "all":
        return hits.distinct()
    if match == "first":
        return hits.agg(F.min("product_id").alias("product_id")).where(F.col("product_id").isNotNull())
    raise ValueError(f"match must be 'all' or 'first', not {match!r}")


def orders_diagnostic(orders: DataFrame, status: str = "status") -> DataFrame:
    """Summary, per-status counts and per-column NULLs of the raw table, one row.

    Statuses are listed by count, largest first, then by status with a NULL
    status last, the same order as ``status_breakdown``.

    One scan and one small shuffle: the first aggregation groups by status
    and carries every partial figure (row count, time and total ranges,
    NULL counts per column); the second folds the per-status rows into the
    report.  No join is needed.
    """
    cols = orders.columns
    per_status = orders.groupBy(status).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("created_at").alias("_first"), F.max("created_at").alias("_last"),
        F.min("total").alias("_min"), F.max("total").alias("_max"),
        F.sum("total").alias("_sum"), F.count("total").alias("_cnt"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null{i}") for i, c in enumerate(cols)])
    folded = per_status.agg(
        F.sum("_n").alias("n_rows"),
        F.min("_first").alias("first_at"), F.max("_last").alias("last_at"),
        F.min("_min").alias("min_total"), F.max("_max").alias("max_total"),
        decimal_ratio(F.sum("_sum"), F.sum("_cnt")).alias("avg_total"),
        F.sort_array(F.collect_list(F.struct((-F.col("_n")).alias("k"), F.col(status).isNull().alias("nul"),
                                             F.col(status).alias("status"),
                                             F.col("_n").alias("n")))).alias("_statuses"),
        *[F.sum(f"_null{i}").alias(f"_null{i}") for i in range(len(cols))])
    null_columns = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_null{i}").alias("n_nulls"),
                 F.try_divide(F.col(f"_null{i}"), F.col("n_rows")).cast("double").alias("null_rate"))
        for i, c in enumerate(cols)])
    statuses = F.transform("_statuses", lambda x: F.struct(
        x["status"].alias("status"), x["n"].alias("n"),
        F.try_divide(x["n"], F.col("n_rows")).cast("double").alias("share")))
    return folded.where(F.col("n_rows").isNotNull()).select(
        "n_rows", F.lit(len(cols)).cast("int").alias("n_columns"), "first_at", "last_at",
        "min_total", "max_total", "avg_total", statuses.alias("status_breakdown"),
        null_columns.alias("null_columns"))
