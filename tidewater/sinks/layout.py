"""Store the exports in a layout that co-locates the big joins.

``store_orders`` is bucketed (and sorted) by ``id`` and ``order_lines`` by
``order_id`` into the same number of buckets.  Jobs reading these tables
through ``RetailData`` (data folder ``catalog://<database>``) then find both
sides of the order/line join, and the current-order de-duplication, already
hash-partitioned on the order id: those steps run without any shuffle.
The catalog tables are small and stored plainly.

The layout is written once per export and reused by every job, trading one
shuffle at write time for one shuffle less in every later job.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidewater.sources.tables import CATALOG_PREFIX, RETAIL_TABLES, read_table

# Table -> bucketing column of the co-located layout.
BUCKETED = {"store_orders": "id", "order_lines": "order_id"}


def write_bucketed_tables(spark: SparkSession, data_dir: str, database: str, location: str,
                          n_buckets: int = 64, tables=RETAIL_TABLES) -> str:
    """Copy the exports under ``data_dir`` into ``database`` with the co-located layout.

    Tables are external, stored under ``location/<table>``, and replaced if
    present.  Returns the data folder string that selects them
    (``catalog://<database>``).
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in tables:
        writer = read_table(spark, data_dir, name).write.mode("overwrite").option(
            "path", f"{location.rstrip('/')}/{name}")
        if name in BUCKETED:
            writer = writer.bucketBy(n_buckets, BUCKETED[name]).sortBy(BUCKETED[name])
        writer.format("parquet").saveAsTable(f"`{database}`.`{name}`")
    return f"{CATALOG_PREFIX}{database}"
