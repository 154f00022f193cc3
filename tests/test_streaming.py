"""Streaming and upsert jobs: restart without loss or double counting, replayed
batches, and results that do not depend on how input was split or ordered."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from samples import data_root, sf_dir
from tidewater.operators import orders as order_ops
from tidewater.streaming import jobs


def _split_copy(spark, src_dir, names, parts, folder=None):
    """Copy tables as folders of ``parts`` files each, in table order."""
    folder = folder or tempfile.mkdtemp(prefix="tidewater-stream-")
    for name in names:
        df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
        df = df.withColumn("_part", F.floor(F.monotonically_increasing_id() % parts))
        for p in range(parts):
            (df.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append")
             .parquet(os.path.join(folder, f"{name}.parquet")))
    return folder


def test_orders_stream_restarts_without_loss_or_double_counting(spark):
    src = os.path.join(data_root(), "odd")
    orders = spark.read.parquet(os.path.join(src, "store_orders.parquet"))
    parts = orders.withColumn("_part", F.floor(F.monotonically_increasing_id() % 3))
    staged = tempfile.mkdtemp(prefix="tidewater-arrivals-")
    target = os.path.join(staged, "store_orders.parquet")
    work = tempfile.mkdtemp(prefix="tidewater-stream-work-")

    def arrive(p):
        parts.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(target)

    # Two files arrive, the query runs and stops; a third arrives and the
    # query restarts from its checkpoint.
    arrive(0)
    arrive(1)
    stream = jobs.OrdersStream(spark, staged, work)
    stream.run()
    arrive(2)
    jobs.OrdersStream(spark, staged, work).run()
    got = sorted(rows_of(jobs.OrdersStream(spark, staged, work).current()))
    assert got == sorted(rows_of(order_ops.current_orders(orders)))
    assert spark.read.parquet(stream.log_dir).select("epoch").distinct().count() == 3


def test_small_files_share_a_micro_batch(spark):
    folder = _split_copy(spark, os.path.join(data_root(), "odd"), ["store_orders"], 4)
    work = tempfile.mkdtemp(prefix="tidewater-stream-work-")
    got = sorted(rows_of(jobs.stream_orders_current(spark, folder, work)))
    assert got == sorted(rows_of(order_ops.current_orders(spark.read.parquet(f"{folder}/store_orders.parquet"))))
    assert spark.read.parquet(f"{work}/orders_log").select("epoch").distinct().count() == 1


def test_replayed_epoch_overwrites_itself(spark):
    log = tempfile.mkdtemp(prefix="tidewater-log-") + "/log"
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    for _ in range(2):
        df.withColumn("epoch", F.lit(7).cast("bigint")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(log)
    df.withColumn("epoch", F.lit(8).cast("bigint")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(log)
    assert spark.read.parquet(log).count() == 4


def test_stream_aggregates_equal_batch_on_odd_rows(spark):
    folder = os.path.join(data_root(), "odd")
    got = {r.status: r.n for r in jobs.stream_status_counts(spark, folder).collect()}
    current = order_ops.current_orders(spark.read.parquet(os.path.join(folder, "store_orders.parquet")))
    want = {r.status: r["count"] for r in current.groupBy("status").count().collect()}
    assert got == want
    assert sum(got.values()) == current.count()


def test_monthly_units_from_two_streams(spark):
    src = sf_dir("sf0.001")
    folder = _split_copy(spark, src, ["store_orders", "order_lines"], 2)
    for name in ["product_variants", "products"]:
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    work = tempfile.mkdtemp(prefix="tidewater-units-")
    got = sorted(rows_of(jobs.stream_monthly_product_units(spark, folder, work)))
    from tidewater.plans.data import RetailData
    data = RetailData(spark, src)
    want = (data.sales_lines.groupBy("product_id", F.trunc(F.col("placed_at").cast("date"), "month")
                                     .alias("month"))
            .agg(F.sum("quantity").cast("bigint").alias("units")).where("units > 0"))
    assert got == sorted(rows_of(want))


@pytest.mark.parametrize("split", ["month", "reversed", "repeated"])
def test_upsert_law(spark, split):
    orders = spark.read.parquet(os.path.join(data_root(), "odd", "store_orders.parquet"))
    table = tempfile.mkdtemp(prefix="tidewater-upsert-") + "/orders"
    if split == "month":
        jobs.upsert_batches(jobs.export_batches(orders), table)
    elif split == "reversed":
        tagged = orders.withColumn("batch", F.pmod(F.col("id"), F.lit(5)).cast("string"))
        for b in ["4", "3", "2", "1", "0"]:
            jobs.upsert_batches(tagged.where(F.col("batch") == b), table)
    else:
        tagged = jobs.export_batches(orders)
        jobs.upsert_batches(tagged, table)
        jobs.upsert_batches(tagged.where(F.col("batch") == "2021-03"), table)
        jobs.upsert_batches(tagged, table)
    got = sorted(rows_of(jobs.read_upserted(spark, table).select(*orders.columns)))
    assert got == sorted(rows_of(order_ops.current_orders(orders)))


def test_csv_stream_equals_batch_scan(spark):
    from tidewater.sources import csv_export
    src = sf_dir("sf0.01")
    folder = _split_copy(spark, src, ["csv_lines"], 3)
    got = sorted(rows_of(jobs.stream_csv_ingest(spark, folder, tempfile.mkdtemp())))
    lines = spark.read.parquet(os.path.join(src, "csv_lines.parquet"))
    assert got == sorted(rows_of(csv_export.scan_raw(lines)))


def test_running_aggregates_survive_restart_with_versions_out_of_order(spark):
    from tidewater.streaming.totals import OrderTotals
    src = os.path.join(data_root(), "odd")
    orders = spark.read.parquet(os.path.join(src, "store_orders.parquet"))
    # Newest versions first: later files carry older versions of some orders.
    parts = orders.withColumn("_part", F.when(F.col("updated_at") > F.col("created_at"), 0).otherwise(
        F.floor(F.monotonically_increasing_id() % 2) + 1))
    staged = tempfile.mkdtemp(prefix="tidewater-arrivals-")
    target = os.path.join(staged, "store_orders.parquet")
    work = tempfile.mkdtemp(prefix="tidewater-deltas-")
    for p in range(2):
        parts.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(target)
    OrderTotals(spark, staged, work).run()
    parts.where(F.col("_part") == 2).drop("_part").coalesce(1).write.mode("append").parquet(target)
    running = OrderTotals(spark, staged, work)
    running.run()
    current = order_ops.current_orders(orders)
    want = {r.status: r["count"] for r in current.groupBy("status").count().collect()}
    assert {r.status: r.n for r in running.status_counts().collect()} == want
    from tidewater.operators import customers as cust
    assert sorted(rows_of(running.customer_value())) == sorted(rows_of(cust.customer_order_value(current)))


def test_compacted_log_keeps_the_merged_state(spark):
    src = os.path.join(data_root(), "odd")
    work = tempfile.mkdtemp(prefix="tidewater-compact-")
    stream = jobs.OrdersStream(spark, src, work)
    stream.run()
    before = sorted(rows_of(stream.current()))
    assert stream.compact(min_epochs=1) and not stream.compact(min_epochs=1)
    assert sorted(rows_of(stream.current())) == before


def test_epochs_after_a_snapshot_still_count(spark):
    orders = spark.read.parquet(os.path.join(data_root(), "odd", "store_orders.parquet"))
    staged = tempfile.mkdtemp(prefix="tidewater-arrivals-")
    stream = None
    for half in orders.withColumn("newer", F.col("updated_at") > F.col("created_at")).randomSplit([0.5, 0.5], 3):
        half.drop("newer").coalesce(1).write.mode("append").parquet(f"{staged}/store_orders.parquet")
        stream = stream or jobs.OrdersStream(spark, staged, tempfile.mkdtemp(prefix="tidewater-compact-"))
        stream.run()
        stream.compact(min_epochs=1)
    assert sorted(rows_of(stream.current())) == sorted(
        rows_of(order_ops.current_orders(orders).select(*orders.columns)))


def test_running_totals_equal_batch_results(spark):
    from tidewater.plans import calendar
    src = sf_dir("sf0.001")
    current = order_ops.current_orders(spark.read.parquet(f"{src}/store_orders.parquet"))
    days = current.groupBy("channel", F.to_date("placed_at")).agg(F.count("*"), F.sum("total").cast("decimal(24,2)"))
    assert sorted(rows_of(jobs.stream_daily_channel_sales(spark, src)), key=str) == sorted(rows_of(days), key=str)
    assert rows_of(jobs.stream_weekday_average(spark, src)) == rows_of(calendar.weekday_average(spark, src))


def test_a_damaged_log_is_an_error(spark):
    work = tempfile.mkdtemp(prefix="tidewater-damaged-")
    stream = jobs.OrdersStream(spark, sf_dir("sf0.001"), work)
    assert stream.current().count() == 0
    os.makedirs(f"{stream.log_dir}/epoch=0")
    with open(f"{stream.log_dir}/epoch=0/part-0.parquet", "w") as file:
        file.write("damaged on purpose for this test")
    with pytest.raises(Exception):
        stream.current().collect()


@pytest.mark.parametrize("seed", [1, 2])
def test_upserts_may_arrive_in_any_split_order_and_repeat(spark, seed):
    orders = spark.read.parquet(os.path.join(data_root(), "odd", "store_orders.parquet"))
    table = tempfile.mkdtemp(prefix="tidewater-upsert-") + "/orders"
    parts = jobs.export_batches(orders).randomSplit([0.2, 0.5, 0.3], seed)
    for i in random.Random(seed).choices(range(3), k=2) + random.Random(seed).sample(range(3), 3):
        jobs.upsert_batches(parts[i], table)
    assert sorted(rows_of(jobs.read_upserted(spark, table).select(*orders.columns))) == sorted(
        rows_of(order_ops.current_orders(orders).select(*orders.columns)))
