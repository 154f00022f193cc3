"""Read the retailer's exported tables from a folder of Parquet files.

Each table is one ``<name>.parquet`` file or folder under ``data_dir``.  Reads
are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The ERP tables the analytics read.
RETAIL_TABLES = (
    "categories", "products", "product_variants", "customers",
    "store_orders", "order_lines", "csv_lines",
)


# A data folder written as ``catalog://<database>`` names tables of the Spark
# catalog instead of a folder of Parquet files (see tidewater.sinks.layout).
CATALOG_PREFIX = "catalog://"


def is_catalog(data_dir: str) -> bool:
    """Whether ``data_dir`` names a catalog database rather than a folder."""
    return data_dir.startswith(CATALOG_PREFIX)


def table_path(data_dir: str, name: str) -> str:
    """Path of one table's Parquet file or folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan one table from a Parquet folder or a catalog database."""
    if is_catalog(data_dir):
        return spark.table(f"`{data_dir[len(CATALOG_PREFIX):]}`.`{name}`")
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names=RETAIL_TABLES) -> dict[str, DataFrame]:
    """Lazily scan several tables, by name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """Scan a Parquet folder, or None when the path doesn't exist.

    Nothing else counts as absent: damaged or unreadable files fail the read.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
