"""Read a folder of CSV files as numbered lines, large files in several splits.

Spark's text reader cuts big files into splits and gives each line's split,
but not its number.  Lines are stored once with their place in the split; the
line counts of the splits, summed up in the order of their offsets, then number
the lines of a file that no task has read whole.  The result has the shape of
stored export lines (``csv_export``), so every CSV job can start from a folder.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import broadcast_if_small
from tidewater.session import stored


def _csv_text(spark: SparkSession, folder: str) -> DataFrame:
    return (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.[cC][sS][vV]")
            .option("lineSep", "\n").text(folder))


def _place(path, folder: str) -> tuple[F.Column, F.Column]:
    """Subfolder (empty for the folder itself) and file name of an encoded path."""
    root = re.sub(r"^\w+:(//[^/]*)?", "", folder).strip("/")
    decoded = F.url_decode(F.replace(F.regexp_replace(path, r"^\w+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    inside = F.substr(decoded, F.instr(decoded, f"/{root}/") + len(root) + 2) if root else decoded.substr(2, 1 << 30)
    return F.regexp_replace(inside, r"/?[^/]*\z", ""), F.regexp_extract(inside, r"[^/]*\z", 0)


def csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """batch (the subfolder) and file_name of every CSV file, empty ones included."""
    paths = spark.createDataFrame([(p,) for p in _csv_text(spark, folder).inputFiles()], "path string")
    batch, name = _place(F.col("path"), folder)
    return paths.select(batch.alias("batch"), name.alias("file_name"))


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """batch, file_name, line_no (from 1) and line of all CSV files under a folder.

    Lines end with a line feed; a carriage return before it stays in ``line``,
    since only the quotes around tell whether it belongs to a value.  Files
    whose name starts with ``_`` or ``.`` are hidden from Spark.
    """
    # Stored, since another reading could cut the splits elsewhere.
    lines = stored(_csv_text(spark, folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")))
    splits = lines.groupBy("path", "split").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    batch, name = _place(F.col("path"), folder)
    splits = stored(splits.select("path", "split", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                           batch.alias("batch"), name.alias("file_name")))
    return lines.join(broadcast_if_small(splits), ["path", "split"]).select(
        "batch", "file_name", (F.col("at") - F.col("first") + F.col("before") + 1).alias("line_no"), "line")
