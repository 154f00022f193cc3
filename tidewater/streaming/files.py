"""Release the records of exported files from a stream of lines once the files are whole.

The transfer log says how many lines each file has.  Lines and log entries
arrive in any order and are kept in logs of their own; a file's records are
written when all its lines are there, into a partition per file, so that a
write repeated after a stop replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import new_work_dir
from tidewater.sources import csv_export
from tidewater.sources.tables import read_if_present, read_table
from tidewater.streaming.jobs import COMPACT_EPOCHS, compact_log, read_log, run_into_log, stream_source

FILE = ["batch", "file_name"]
# n_lines: length of the file when its records were written.
RECORDS_SCHEMA = "batch string, file_name string, record_no bigint, fields array<string>, n_lines bigint"


def file_status(lines: DataFrame, chunks: DataFrame) -> DataFrame:
    """Per file: announced and arrived lines, and whether it is complete.

    Chunks sent again repeat a range and change nothing.
    """
    end = F.col("first_line_no") + F.col("n_lines") - 1
    announced = chunks.groupBy(*FILE).agg(F.max(F.when(F.col("is_last"), end)).alias("n_expected"),
                                          F.lit(True).alias("announced"))
    arrived = lines.select(*FILE, "line_no").distinct().groupBy(*FILE).agg(
        F.count(F.lit(1)).alias("n_arrived"), F.min("line_no").alias("first"), F.max("line_no").alias("last"))
    whole = (F.col("first") == 1) & (F.col("last") == F.col("n_expected")) & (F.col("n_arrived") == F.col("last"))
    status = (F.when(F.col("announced").isNull(), "unannounced").when(F.col("n_arrived").isNull(), "missing")
              .when(whole, "complete").otherwise("incomplete"))
    return announced.join(arrived, FILE, "full").select(
        *FILE, "n_expected", F.coalesce("n_arrived", F.lit(0)).cast("bigint").alias("n_arrived"),
        status.alias("status"))


def released_records(spark: SparkSession, work_dir: str) -> DataFrame:
    """Records of all files released so far."""
    found = read_if_present(spark, f"{work_dir}/records", RECORDS_SCHEMA)
    return spark.createDataFrame([], RECORDS_SCHEMA) if found is None else found


def stream_complete_files(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Take in the lines and log entries that have arrived, release complete files, and report on every file.

    A restart with the same ``work_dir`` goes on from the saved progress and
    parses only files that became complete since, or complete again after the
    log announced more lines.
    """
    work_dir = work_dir or new_work_dir(spark, "complete-files")
    logs = {}
    for name, key in (("csv_lines", "line_id"), ("csv_chunks", "chunk_id")):
        schema, log = read_table(spark, data_dir, name).schema, f"{work_dir}/{name}"
        once = lambda rows, key=key: rows.dropDuplicates([key])
        run_into_log(stream_source(spark, data_dir, name, max_files), log, f"{work_dir}/{name}_checkpoint", shrink=once)
        compact_log(spark, log, schema, once, COMPACT_EPOCHS)
        logs[name] = once(read_log(spark, log, schema))
    files = file_status(logs["csv_lines"], logs["csv_chunks"]).checkpoint()
    complete = files.where(F.col("status") == "complete").select(*FILE, F.col("n_expected").alias("n_lines"))
    ready = complete.where(csv_export.is_table_file("file_name")).join(
        released_records(spark, work_dir).select(*FILE, "n_lines").distinct(), [*FILE, "n_lines"], "left_anti").checkpoint()
    if not ready.isEmpty():
        (csv_export.scan_raw(logs["csv_lines"].join(ready, FILE, "left_semi")).join(F.broadcast(ready), FILE)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*FILE)
         .parquet(f"{work_dir}/records"))
    counts = (released_records(spark, work_dir).join(complete, FILE, "left_semi")
              .groupBy(*FILE).agg(F.count(F.lit(1)).alias("n_records")))
    return files.join(counts, FILE, "left").select(
        *FILE, "n_expected", "n_arrived", "status", F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"))
