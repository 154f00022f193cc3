"""Write results as replaceable Parquet tables and as JSON, and read them back.

JSON follows one convention everywhere: UTF-8 without escaping accents,
ISO-8601 dates (``yyyy-MM-dd``) and timestamps (``yyyy-MM-ddTHH:mm:ss``),
decimals as JSON numbers, and NULLs written out rather than omitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

JSON_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
    "ignoreNullFields": "false",
}


def write_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df`` (never appends)."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_table``."""
    return spark.read.parquet(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per row, replacing older files at ``path``."""
    writer = df.write.mode("overwrite")
    for key, value in JSON_OPTIONS.items():
        writer = writer.option(key, value)
    writer.json(path)


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read JSON lines back with an explicit schema (no inference)."""
    reader = spark.read.schema(schema)
    for key, value in JSON_OPTIONS.items():
        reader = reader.option(key, value)
    return reader.json(path)


def to_json_text(col: Column) -> Column:
    """A struct or array column as JSON text in the library's convention."""
    return F.to_json(col, JSON_OPTIONS)


def rows_as_json_array(df: DataFrame, order: list[str]) -> DataFrame:
    """The rows of a small, bounded result as one JSON array, in ``order``.

    Meant for report-sized results (a top-k, a weekday table, a monthly
    series): the rows are gathered into a single list by one aggregation.
    """
    keyed = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order)]).alias("_k")
    row = F.struct(*[F.col(c) for c in df.columns]).alias("_r")
    gathered = df.select(keyed, row).agg(F.sort_array(F.collect_list(F.struct("_k", "_r"))).alias("_l"))
    return gathered.select(to_json_text(F.transform("_l", lambda x: x["_r"])).alias("content"))


def row_as_json_object(df: DataFrame) -> DataFrame:
    """A one-row result as one JSON object."""
    return df.select(to_json_text(F.struct(*[F.col(c) for c in df.columns])).alias("content"))


def write_document(doc: DataFrame, path: str) -> None:
    """Write a one-row ``content`` column as a single text file, replacing ``path``."""
    doc.select("content").coalesce(1).write.mode("overwrite").text(path)
