"""Structured Streaming jobs over the order and CSV exports.

Every stream writes through ``foreachBatch`` into an epoch-partitioned log:
micro-batch ``n`` replaces exactly the folder ``epoch=n`` (dynamic partition
overwrite), so a batch replayed after a failure overwrites its own output and
is never counted twice.  Progress (source offsets) lives in the query's
checkpoint; a restarted query resumes from the last committed batch.

The current state is read from the log with order-insensitive, idempotent
merges: latest ``updated_at`` per order id, distinct lines per line id.
Running order aggregates (``tidewater.streaming.totals``) are sums over that
state, so late rows (recorded days after their sale) and re-sent versions move
an order to its newest values rather than being dropped or double counted.
``compact_log`` folds a grown log into a snapshot, and readers take the latest
snapshot with the epochs after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.expressions import to_month
from tidewater.operators import orders as order_ops
from tidewater.plans.data import CURRENT_ORDERS_CTE, SALES_LINES_CTE
from tidewater.session import new_work_dir
from tidewater.sources import csv_export
from tidewater.sources.tables import is_catalog, read_if_present, read_table, table_path

# Epochs after which a log is folded into a snapshot.
COMPACT_EPOCHS = 20

# Input of one micro-batch.  Each has a fixed cost, which many small files would multiply.
BATCH_BYTES = 1 << 30

# SQL check (DuckDB dialect): current orders per status.
STREAM_STATUS_COUNTS_SQL = f"WITH {CURRENT_ORDERS_CTE} SELECT status, count(*) AS n FROM current_orders GROUP BY status"

# SQL check (DuckDB dialect): orders and sales per channel and sale date of current orders.
STREAM_DAILY_CHANNEL_SALES_SQL = f"""WITH {CURRENT_ORDERS_CTE}
SELECT channel, CAST(placed_at AS DATE) AS day, count(*) AS n_orders, CAST(sum(total) AS DECIMAL(24,2)) AS sales
FROM current_orders GROUP BY 1, 2"""

# SQL check (DuckDB dialect): monthly units per product of current sales lines.
STREAM_MONTHLY_PRODUCT_UNITS_SQL = f"""WITH {SALES_LINES_CTE}
SELECT product_id, CAST(date_trunc('month', placed_at) AS DATE) AS month, CAST(sum(quantity) AS BIGINT) AS units
FROM sales_lines GROUP BY 1, 2 HAVING sum(quantity) > 0"""


def stream_source(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a table as an unbounded stream, ``max_files`` files or else ``BATCH_BYTES`` per micro-batch.

    The path is given as a glob so a table stored as a single file or as a
    folder of files is read the same way.
    """
    if is_catalog(data_dir):
        raise ValueError("streams read Parquet folders; pass the export folder, not a catalog database")
    schema = read_table(spark, data_dir, name).schema
    path = table_path(data_dir, name)
    glob = path[:-1] + "[" + path[-1] + "]"
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(glob)


def run_into_log(stream: DataFrame, log_dir: str, checkpoint_dir: str, shrink=None,
                 available_now: bool = True, query_name: str | None = None,
                 output_mode: str = "append"):
    """Run ``stream`` and append each micro-batch to ``log_dir/epoch=<n>``.

    ``shrink`` may pre-merge a micro-batch (e.g. keep each order's latest
    version) before it is written.  With ``available_now`` the query processes
    everything available and stops; otherwise it keeps running and the
    handle is returned.
    """
    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        rows = shrink(batch) if shrink else batch
        (rows.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(log_dir))

    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(write_epoch)
              .option("checkpointLocation", checkpoint_dir))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


def _log_parts(spark: SparkSession, log_dir: str, schema) -> tuple[DataFrame | None, DataFrame | None]:
    """The epochs after the latest snapshot, and that snapshot."""
    epochs = read_if_present(spark, log_dir, T.StructType([*schema, T.StructField("epoch", T.LongType())]))
    snapshots = read_if_present(spark, f"{log_dir}_snapshots",
                                T.StructType([*schema, T.StructField("upto", T.LongType())]))
    if snapshots is not None and epochs is not None:
        upto = snapshots.agg(F.max("upto")).first()[0]
        if upto is not None:
            return epochs.where(F.col("epoch") > upto), snapshots.where(F.col("upto") == upto).drop("upto")
    return epochs, None


def read_log(spark: SparkSession, log_dir: str, schema: T.StructType) -> DataFrame:
    """The latest snapshot and all rows logged since; empty before the first batch."""
    epochs, snapshot = _log_parts(spark, log_dir, schema)
    if epochs is None:
        return spark.createDataFrame([], schema)
    rows = epochs.drop("epoch")
    return rows if snapshot is None else snapshot.unionByName(rows)


def compact_log(spark: SparkSession, log_dir: str, schema: T.StructType, merge, min_epochs: int = 1) -> bool:
    """Write the merged state as a snapshot once ``min_epochs`` epochs were logged since the last."""
    epochs, _ = _log_parts(spark, log_dir, schema)
    if epochs is None:
        return False
    n, last = epochs.agg(F.count_distinct("epoch"), F.max("epoch")).first()
    if n < min_epochs:
        return False
    (merge(read_log(spark, log_dir, schema)).select(*schema.fieldNames(), F.lit(last).cast("bigint").alias("upto"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("upto")
     .parquet(f"{log_dir}_snapshots"))
    return True


class OrdersStream:
    """The orders export read as a stream, kept as a log of latest versions."""

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None,
                 max_files: int | None = 1):
        self.spark = spark
        self.data_dir = data_dir
        self.work_dir = work_dir or new_work_dir(spark, "orders-stream")
        self.max_files = max_files
        self.schema = read_table(spark, data_dir, "store_orders").schema

    @property
    def log_dir(self) -> str:
        return f"{self.work_dir}/orders_log"

    def run(self, available_now: bool = True):
        """Append each micro-batch's newest version per id to the log.

        Merging happens on read (latest ``updated_at`` wins), so the log needs
        no keyed state; an older version arriving late is simply outranked.
        """
        stream = stream_source(self.spark, self.data_dir, "store_orders", self.max_files)
        query = run_into_log(stream, self.log_dir, f"{self.work_dir}/orders_checkpoint",
                             shrink=order_ops.current_orders, available_now=available_now)
        if available_now:
            self.compact()
        return query

    def compact(self, min_epochs: int = COMPACT_EPOCHS) -> bool:
        """Fold the log into a snapshot of current orders once it has grown long."""
        return compact_log(self.spark, self.log_dir, self.schema, order_ops.current_orders, min_epochs)

    def current(self) -> DataFrame:
        """Current version of every order seen so far."""
        return order_ops.current_orders(read_log(self.spark, self.log_dir, self.schema)).select(
            *self.schema.fieldNames())


def _orders_state(spark: SparkSession, data_dir: str, work_dir: str | None) -> DataFrame:
    stream = OrdersStream(spark, data_dir, work_dir, max_files=None)
    stream.run()
    return stream.current()


def stream_orders_current(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Continuously upserted current orders: latest ``updated_at`` per id wins."""
    return _orders_state(spark, data_dir, work_dir)


def _running(spark: SparkSession, data_dir: str, work_dir: str | None):
    from tidewater.streaming.totals import OrderTotals
    totals = OrderTotals(spark, data_dir, work_dir, max_files=None)
    totals.run()
    return totals


def stream_daily_channel_sales(spark: SparkSession, data_dir: str,
                               work_dir: str | None = None) -> DataFrame:
    """Orders and sales per channel and sale date, each order in its current version.

    A newer version moves its order, whatever order they arrive in.
    """
    return _running(spark, data_dir, work_dir).channel_days()


def stream_status_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Current orders per status; a newer version moves its order."""
    return _running(spark, data_dir, work_dir).status_counts()


def stream_weekday_average(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           channel: str = "pos") -> DataFrame:
    """Zero-filled weekday means of shop sales from the running day totals."""
    return _running(spark, data_dir, work_dir).weekday_average(channel)


def stream_customer_order_value(spark: SparkSession, data_dir: str,
                                work_dir: str | None = None) -> DataFrame:
    """Order count, revenue and average order value per customer, kept up to date."""
    return _running(spark, data_dir, work_dir).customer_value()


def stream_monthly_product_units(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                 max_files: int | None = None) -> DataFrame:
    """Monthly units per product from the lines and orders streams, in either order.

    Lines whose order has not arrived yet stay in the lines log and join as
    soon as the order does; lines whose order never arrives never count.
    """
    work_dir = work_dir or new_work_dir(spark, "product-units-stream")
    orders = OrdersStream(spark, data_dir, work_dir, max_files)
    orders.run()
    line_schema = read_table(spark, data_dir, "order_lines").schema
    lines_stream = stream_source(spark, data_dir, "order_lines", max_files)
    run_into_log(lines_stream, f"{work_dir}/lines_log", f"{work_dir}/lines_checkpoint",
                 shrink=lambda b: b.distinct())
    compact_log(spark, f"{work_dir}/lines_log", line_schema, lambda rows: rows.distinct(), COMPACT_EPOCHS)
    lines = read_log(spark, f"{work_dir}/lines_log", line_schema)
    view = order_ops.sales_lines(orders.current(), lines, read_table(spark, data_dir, "product_variants"),
                                 read_table(spark, data_dir, "products"))
    return (view.groupBy("product_id", to_month("placed_at").alias("month"))
            .agg(F.sum("quantity").cast("bigint").alias("units"))
            .where(F.col("units") > 0))


def stream_csv_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Raw CSV records from export lines arriving as a stream in any order.

    Lines are logged as they arrive (a re-sent line is kept once); records
    are rebuilt from the logged lines, so a file's records appear once its
    lines are in, and the result never depends on arrival order.
    """
    work_dir = work_dir or new_work_dir(spark, "csv-stream")
    schema = read_table(spark, data_dir, "csv_lines").schema
    stream = stream_source(spark, data_dir, "csv_lines", max_files)
    run_into_log(stream, f"{work_dir}/lines_log", f"{work_dir}/lines_checkpoint",
                 shrink=lambda b: b.dropDuplicates(["line_id"]))
    compact_log(spark, f"{work_dir}/lines_log", schema, lambda rows: rows.dropDuplicates(["line_id"]), COMPACT_EPOCHS)
    lines = read_log(spark, f"{work_dir}/lines_log", schema).dropDuplicates(["line_id"])
    return csv_export.scan_raw(lines)


def upsert_batches(batches: DataFrame, table_dir: str, batch_col: str = "batch") -> None:
    """Merge export batches of orders into the keyed orders table at ``table_dir``.

    Each call stores its rows, the latest version per id and batch, under a
    name drawn from their content: applying the same rows again replaces them,
    and rows that arrive later for a batch stand beside the earlier ones.
    Readers (``read_upserted``) keep, per id, the version with the latest
    ``updated_at`` over everything stored, which does not depend on how the
    rows were split, in which order they arrived or how often.
    """
    _store_arrival(order_ops.current_orders(batches, within=(batch_col,)), table_dir, batch_col)


def _store_arrival(rows: DataFrame, table_dir: str, batch_col: str) -> None:
    """Store rows under a name drawn from their content, so that storing them again replaces them."""
    digest = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).cast("string")
    arrival = rows.agg(F.md5(F.concat_ws("/", digest, F.count("*").cast("string")))).first()[0]
    (rows.withColumn("arrival", F.lit(arrival)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(batch_col, "arrival").parquet(table_dir))


def read_upserted(spark: SparkSession, table_dir: str, batch_col: str = "batch") -> DataFrame:
    """The orders table: latest version per id over every applied batch."""
    return order_ops.current_orders(spark.read.parquet(table_dir).drop(batch_col, "arrival"))


def export_batches(orders: DataFrame) -> DataFrame:
    """Orders tagged with their export batch: the month the row was recorded."""
    return orders.withColumn("batch", F.date_format(to_month("created_at"), "yyyy-MM"))


def orders_current_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert every monthly export batch into the orders table and read it back."""
    table_dir = table_dir or new_work_dir(spark, "orders-table")
    orders = read_table(spark, data_dir, "store_orders")
    upsert_batches(export_batches(orders), table_dir)
    return read_upserted(spark, table_dir).select(*orders.columns)


def add_versions(batches: DataFrame, table_dir: str, batch_col: str = "batch") -> None:
    """Merge export batches into the stored history of order versions; repeats change nothing."""
    _store_arrival(batches.dropDuplicates([batch_col, "id", "updated_at"]), table_dir, batch_col)


def read_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every stored order version with its number and the period in which it was valid.

    A version holds from ``valid_from`` until just before ``valid_to``; the
    current one has no end.  Older versions that arrive late take their place.
    """
    versions = spark.read.parquet(table_dir).dropDuplicates(["id", "updated_at"])
    history = Window.partitionBy("id").orderBy("updated_at")
    return versions.select(
        F.col("id").alias("order_id"), F.col("updated_at").alias("valid_from"),
        F.row_number().over(history).alias("version"), "status", "total",
        F.lead("updated_at").over(history).alias("valid_to")).withColumn("is_current", F.col("valid_to").isNull())


def order_version_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge every monthly export batch into the version history and read it back."""
    table_dir = table_dir or new_work_dir(spark, "order-versions")
    add_versions(export_batches(read_table(spark, data_dir, "store_orders")), table_dir)
    return read_versions(spark, table_dir)


# SQL check (DuckDB dialect): order versions with their periods.
ORDER_VERSION_HISTORY_SQL = """WITH versions AS (SELECT DISTINCT id, updated_at, status, total FROM store_orders)
SELECT id AS order_id, updated_at AS valid_from, CAST(row_number() OVER h AS INTEGER) AS version, status, total,
       lead(updated_at) OVER h AS valid_to, lead(updated_at) OVER h IS NULL AS is_current
FROM versions WINDOW h AS (PARTITION BY id ORDER BY updated_at)"""
