"""Jobs describing the raw export: size, statuses, NULLs, types, repeated keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.typecheck import exact
from tidewater.operators import orders as order_ops
from tidewater.plans.data import CURRENT_ORDERS_CTE, RetailData
from tidewater.sources.csv_export import field, table_documents
from tidewater.sources.tables import RETAIL_TABLES

# SQL check (DuckDB dialect): the current version of every order.
ORDERS_CURRENT_SQL = f"WITH {CURRENT_ORDERS_CTE} SELECT * FROM current_orders"

# SQL check (DuckDB dialect): one-row summary of the raw orders table.
ORDERS_SUMMARY_SQL = """SELECT count(*) AS n_rows, 13 AS n_columns, min(created_at) AS first_at,
       max(created_at) AS last_at, min(total) AS min_total, max(total) AS max_total,
       CAST(sum(total) AS DOUBLE) / count(total) AS avg_total
FROM store_orders"""

# SQL check (DuckDB dialect): rows per status with share and rank.
STATUS_BREAKDOWN_SQL = """SELECT status, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, status) AS INTEGER) AS rank
FROM store_orders GROUP BY status"""

# SQL check (DuckDB dialect): ids on more than one row, exact repeats against versions.
REPEATED_KEYS_REPORT_SQL = """
SELECT 'store_orders' AS table_name, id, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM store_orders s2 WHERE s2.id = s.id)) AS n_distinct
FROM store_orders s GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'order_lines', id, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines l2 WHERE l2.id = l.id))
FROM order_lines l GROUP BY id HAVING count(*) >= 2"""

# SQL check (DuckDB dialect): product names carried by several ids.
DUPLICATE_PRODUCT_NAMES_SQL = """SELECT name, count(DISTINCT id) AS n_ids, list_sort(list(DISTINCT id)) AS ids
FROM products GROUP BY name HAVING count(DISTINCT id) >= 2"""

# SQL check (DuckDB dialect): all ids named exactly 'Lanterna Estanque 418'.
PRODUCT_LOOKUP_SQL = "SELECT DISTINCT id AS product_id FROM products WHERE name = 'Lanterna Estanque 418'"


def _null_profile_sql(table: str, columns: list[str]) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
             f"count(*) - count(\"{c}\") AS n_nulls, (count(*) - count(\"{c}\")) / count(*) AS null_rate "
             f"FROM {table}" for c in columns]
    return "\nUNION ALL\n".join(parts)


def _constraint_sql(table: str, columns: list[str]) -> str:
    key = columns[0]
    parts = [f"SELECT '{table}' AS table_name, '{key}' AS column_name, 'unique' AS rule, "
             f"count(*) - count(DISTINCT \"{key}\") AS n_violations FROM {table}"]
    parts += [f"SELECT '{table}', '{c}', 'not_null', count(*) - count(\"{c}\") FROM {table}"
              for c in columns]
    return "\nUNION ALL\n".join(parts)


# Column lists of the tables the quality jobs read, in stored order.
TABLE_COLUMNS = {
    "categories": ["id", "name", "slug", "parent_category_id", "is_active", "created_at", "updated_at"],
    "products": ["id", "name", "description", "brand_id", "category_id", "ncm_code", "unit_of_measure",
                 "is_active", "created_at", "updated_at"],
    "product_variants": ["id", "product_id", "sku", "barcode_ean", "sale_price", "cost_price", "weight_kg",
                         "icms_rate", "ipi_rate", "is_active", "created_at", "updated_at"],
    "customers": ["id", "person_type", "legal_name", "trade_name", "tax_id", "state_registration", "email",
                  "phone", "is_active", "created_at", "updated_at"],
    "store_orders": list(order_ops.ORDER_COLUMNS),
    "order_lines": ["id", "order_id", "product_variant_id", "quantity", "unit_price", "icms_rate",
                    "ipi_rate", "line_total"],
    "csv_lines": ["line_id", "batch", "file_name", "line_no", "line"],
}

# SQL check (DuckDB dialect): NULL counts and rates of every column of every table.
NULL_PROFILE_SQL = "\nUNION ALL\n".join(_null_profile_sql(t, c) for t, c in TABLE_COLUMNS.items())

# SQL check (DuckDB dialect): unique-key and NOT NULL violations per table and column.
CONSTRAINT_CHECK_SQL = ("SELECT *, n_violations = 0 AS ok FROM (\n"
                        + "\nUNION ALL\n".join(_constraint_sql(t, c) for t, c in TABLE_COLUMNS.items())
                        + ")")


def orders_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order id: its most recently updated version, unchanged."""
    return RetailData(spark, data_dir).orders_now


def orders_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, recording period and order-total range of the raw table."""
    return order_ops.orders_summary(RetailData(spark, data_dir).orders)


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per status as stored, with share and rank."""
    return order_ops.status_breakdown(RetailData(spark, data_dir).orders)


def null_profile(spark: SparkSession, data_dir: str, tables=RETAIL_TABLES) -> DataFrame:
    """NULL count and rate of every column of every table."""
    return order_ops.null_profile(RetailData(spark, data_dir).tables(tables))


def table_describe(spark: SparkSession, data_dir: str, tables=RETAIL_TABLES) -> DataFrame:
    """Columns, positions and Spark SQL types of every table."""
    return order_ops.table_describe(spark, RetailData(spark, data_dir).tables(tables))


def constraint_check(spark: SparkSession, data_dir: str, tables=RETAIL_TABLES) -> DataFrame:
    """Unique first column and NOT NULL violations per table, column and rule."""
    return order_ops.constraint_check(RetailData(spark, data_dir).tables(tables))


def repeated_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and line ids on several rows: exact repeats or differing versions."""
    data = RetailData(spark, data_dir)
    return order_ops.repeated_keys(data.orders, "store_orders").unionByName(
        order_ops.repeated_keys(data.lines, "order_lines"))


def orders_diagnostic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw-orders diagnostic as one row with nested status and NULL lists."""
    return order_ops.orders_diagnostic(RetailData(spark, data_dir).orders)


# SQL check (DuckDB dialect): lines whose order is missing from the orders export.
ORPHAN_LINES_REPORT_SQL = """WITH lines AS (SELECT DISTINCT * FROM order_lines)
SELECT order_id, count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(line_total) AS DECIMAL(24,2)) AS line_total
FROM lines WHERE order_id NOT IN (SELECT id FROM store_orders WHERE id IS NOT NULL)
GROUP BY order_id"""

# SQL check (DuckDB dialect): current orders recorded a day or more after the sale.
LATE_RECORDED_ORDERS_SQL = f"""WITH {CURRENT_ORDERS_CTE},
late AS (SELECT channel, date_diff('day', CAST(placed_at AS DATE), CAST(created_at AS DATE)) AS d, total
         FROM current_orders)
SELECT channel,
       CASE WHEN d <= 7 THEN '01-07' WHEN d <= 14 THEN '08-14' WHEN d <= 30 THEN '15-30' ELSE '31+' END
         AS delay_days,
       count(*) AS n_orders, CAST(sum(total) AS DECIMAL(24,2)) AS sales
FROM late WHERE d >= 1 GROUP BY 1, 2"""


def orphan_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids referenced by lines but absent from the orders export.

    Such lines vanish from every sales figure through the inner joins; this
    report sizes them per missing order (distinct lines, units and value).
    """
    data = RetailData(spark, data_dir)
    known = data.orders.select(F.col("id").alias("order_id")).distinct()
    orphans = data.lines.distinct().join(known, "order_id", "left_anti")
    return orphans.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").cast("decimal(24,2)").alias("line_total"))


def late_recorded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders recorded one or more days after the sale, per channel and delay.

    Late rows change already published daily figures; this sizes them.
    """
    orders_now = RetailData(spark, data_dir).orders_now
    d = F.datediff(F.col("created_at").cast("date"), F.col("placed_at").cast("date"))
    bucket = (F.when(d <= 7, "01-07").when(d <= 14, "08-14").when(d <= 30, "15-30").otherwise("31+"))
    return (orders_now.where(d >= 1).groupBy("channel", bucket.alias("delay_days"))
            .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("total").cast("decimal(24,2)").alias("sales")))


# Columns that refer to the id of another table: (table, column, target table).
TABLE_REFERENCES = (
    ("categories", "parent_category_id", "categories"),
    ("products", "category_id", "categories"),
    ("product_variants", "product_id", "products"),
    ("order_lines", "product_variant_id", "product_variants"),
    ("order_lines", "order_id", "store_orders"),
    ("store_orders", "customer_id", "customers"),
)
DOCUMENT_REFERENCES = (
    ("stock_movements", "product_variant_id", "product_variants"),
    ("payments", "order_id", "store_orders"),
    ("fiscal_invoices", "order_id", "store_orders"),
    ("returns", "order_id", "store_orders"),
    ("returns", "customer_id", "customers"),
)


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reference between tables and exported documents: rows, NULLs and values without a target.

    Values are counted before they meet the target ids, so a reference that
    most rows share is looked up once.  Text that is no integer has no target.
    """
    data = RetailData(spark, data_dir)
    reference = ["from_table", "from_column", "to_table"]
    names = lambda r: [F.lit(v).alias(c) for v, c in zip(r, reference)]
    counted = [data.table(r[0]).groupBy(F.col(r[1]).cast("bigint").alias("id"), F.lit(None).cast("string").alias("text"))
               .agg(F.count(F.lit(1)).alias("n")).select(*names(r), "id", "text", "n") for r in TABLE_REFERENCES]
    documents = table_documents(data.csv_lines, sorted({r[0] for r in DOCUMENT_REFERENCES}))
    held = F.array(*[F.struct(*names(r), field(r[1]).alias("value")) for r in DOCUMENT_REFERENCES])
    number = exact(F.col("r.value"), "bigint")
    counted.append(
        documents.select("table_name", "n_copies", F.explode(held).alias("r"))
        .where(F.col("table_name") == F.col("r.from_table"))
        .groupBy("r.from_table", "r.from_column", "r.to_table", number.alias("id"),
                 F.when(number.isNull(), F.col("r.value")).alias("text"))
        .agg(F.sum("n_copies").alias("n")))
    targets = [data.table(t).select(F.lit(t).alias("to_table"), "id").distinct().withColumn("known", F.lit(True))
               for t in sorted({r[2] for r in TABLE_REFERENCES + DOCUMENT_REFERENCES})]
    values = reduce(DataFrame.unionByName, counted).join(
        reduce(DataFrame.unionByName, targets), ["to_table", "id"], "left")
    missing = F.col("id").isNull() & F.col("text").isNull()
    orphan = ~missing & F.col("known").isNull()
    found = values.groupBy(*reference).agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(missing, F.col("n"))).alias("n_nulls"),
        F.sum(F.when(orphan, F.col("n"))).alias("n_orphans"), F.count_if(orphan).alias("n_orphan_values"))
    every = spark.createDataFrame(TABLE_REFERENCES + DOCUMENT_REFERENCES, reference)
    return every.join(found, reference, "left").select(
        *reference, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("n_rows", "n_nulls", "n_orphans", "n_orphan_values")])
