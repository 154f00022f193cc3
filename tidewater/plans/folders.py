"""Jobs that start from a real folder of CSV files instead of stored lines."""

from __future__ import annotations

import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import typecheck as tc
from tidewater.operators import loading
from tidewater.plans.ingest import publish
from tidewater.session import new_work_dir, stored
from tidewater.sources import csv_export, csv_folder
from tidewater.sources.table_script import Column, declared_tables


def csv_directory_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed data records of every CSV file under a folder, with the line each starts on.

    ``batch`` is the subfolder that holds the file.  ``record_no`` counts a
    file's data records, ragged ones included; ``line_no`` counts its lines.
    """
    records = csv_export.csv_records(csv_folder.csv_lines(spark, folder), carriage_returns=True)
    return (csv_export.data_records(records).where(F.col("well_formed"))
            .select("batch", "file_name", "record_no", "line_no", "fields"))


def _with_precision(records: DataFrame, columns: list[Column]) -> list[Column]:
    """Give NUMERIC columns declared without a precision one that holds all their values.

    A column with values of more than 38 digits can't be a decimal and stays text.
    """
    open_ended = [i for i, c in enumerate(columns) if c.spark_type == "decimal"]
    if not open_ended:
        return columns
    value = lambda i: (lambda v: F.when(tc.is_numeric(v), v))(tc.stripped(F.get("fields", F.lit(i))))
    digits = records.agg(*[F.struct(F.max(tc.integer_digits(value(i))).alias("whole"),
                                    F.max(tc.decimal_places(value(i))).alias("places")).alias(f"_{i}") for i in open_ended]).first()
    chosen = list(columns)
    for i in open_ended:
        whole, places = digits[f"_{i}"].whole or 0, digits[f"_{i}"].places or 0
        kind = f"decimal({max(1, whole + places)},{places})" if whole + places <= 38 else "numeric text"
        chosen[i] = columns[i]._replace(spark_type=kind)
    return chosen


def declared_database_load(spark: SparkSession, folder: str, script: str, out_dir: str | None = None) -> DataFrame:
    """Load a folder of CSV files into all tables that a script declares, and publish them together or not at all.

    ``script`` is the path of a file of CREATE TABLE statements.  A table's
    files carry its name, in any subfolder; their first record is skipped and
    fields map to columns by position.  Every declared table is staged with its
    declared columns; one without a file draws a warning and is empty.  If any
    record has another number of fields, a value that doesn't parse or a NULL
    where none may be, nothing is published, the earlier tables stay, and the
    bad records are listed under ``out_dir/bad/<run>`` and the first in a warning.
    Read published tables with ``ingest.read_published``.
    """
    out_dir, run_id = out_dir or new_work_dir(spark, "database-load"), uuid.uuid4().hex
    text = "\n".join(r.value for r in spark.read.text(script, wholetext=True).collect())
    tables = declared_tables(text)
    name = csv_export.table_name_of("file_name")
    n_files = {r.name: r["count"] for r in csv_folder.csv_files(spark, folder).groupBy(name.alias("name")).count().collect()}
    present = [t for t in tables if t in n_files]
    for table in tables.keys() - n_files.keys():
        warnings.warn(f"table {table} has no CSV file; loading it empty")
    records = None
    if present:
        lines = csv_folder.csv_lines(spark, folder).where(name.isin(present))
        records = stored(csv_export.csv_records(lines, carriage_returns=True).where("record_idx > 1")
                         .select("table_name", "batch", "file_name", (F.col("record_idx") - 1).alias("record_no"), "fields"))
    report, staged = [], {}
    for table, columns in tables.items():
        n_records = n_bad = 0
        if table in n_files:
            own = records.where(F.col("table_name") == table).withColumn("well_formed", F.size("fields") == len(columns))
            columns = _with_precision(own, columns)
            typed, wrong = loading.declared_values(columns)
            staged[table] = own.select(*typed)
            checked = own.select("table_name", "batch", "file_name", "record_no", wrong.alias("reason"))
            n_records, n_bad = checked.agg(F.count("*"), F.count("reason")).first()
            if n_bad:
                bad = checked.where("reason IS NOT NULL")
                bad.write.mode("append").parquet(f"{out_dir}/bad/{run_id}")
                first = bad.orderBy("batch", "file_name", "record_no").first()
                warnings.warn(f"{first.batch}/{first.file_name} record {first.record_no}: {first.reason}")
        else:
            columns = [c._replace(spark_type="decimal(38,0)") if c.spark_type == "decimal" else c for c in columns]
            staged[table] = spark.createDataFrame([], loading.ddl_of(columns))
        status = "missing" if table not in n_files else "failed" if n_bad else "valid"
        report.append((table, n_files.get(table, 0), n_records, n_bad, status))
    published = all(status != "failed" for *_, status in report)
    if published:
        for table, rows in staged.items():
            rows.write.parquet(f"{out_dir}/staging/{run_id}/{table}")
        publish(spark, out_dir, run_id, sorted(tables))
    return spark.createDataFrame([(*r, published) for r in report],
                                 "table_name string, n_files bigint, n_records bigint, n_bad bigint, status string, published boolean")
