"""Jobs that turn the ERP's CSV exports into profiled, typed and published tables.

Flow: rebuild records from the stored lines, profile every column in one
aggregation, infer types, validate every record against them, then stage
typed tables and publish them together.  Only schema metadata (a row per
table or column) and per-table counts reach the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid
import warnings
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import typecheck as tc
from tidewater.operators import loading, profiling
from tidewater.operators import orders as order_ops
from tidewater.plans.data import RetailData
from tidewater.session import new_work_dir
from tidewater.sources import csv_export
from tidewater.sources.tables import read_if_present

DEFAULT_TABLE = "payments"
LEDGER_SCHEMA = "batch string, table_name string, n_loaded bigint, n_rejected bigint"

# Declared columns of the fiscal invoices; numbers and series are codes with leading zeros.
FISCAL_INVOICES = """id bigint NOT NULL, order_id bigint NOT NULL, nfe_number string NOT NULL,
    nfe_access_key string NOT NULL, series string NOT NULL, issued_at timestamp_ntz NOT NULL,
    status string NOT NULL, total_amount decimal(14,2) NOT NULL, xml_storage_uri string NOT NULL,
    created_at timestamp_ntz NOT NULL, updated_at timestamp_ntz NOT NULL"""


class LoadFailed(Exception):
    """A typed load met a malformed or unparsable record."""


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_export.csv_records(RetailData(spark, data_dir).csv_lines)


def _schema(records: DataFrame) -> DataFrame:
    return profiling.infer_schema(profiling.column_profile(records))


def csv_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CSV table file of every export folder, with its table name and line count."""
    return csv_export.csv_catalog(RetailData(spark, data_dir).csv_lines)


def csv_scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed data records of every CSV file as arrays of raw strings."""
    return csv_export.scan_raw(RetailData(spark, data_dir).csv_lines)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: whether values and blanks occur and which types all values satisfy."""
    return profiling.column_profile(_records(spark, data_dir)).select(
        "table_name", "column_name", "ordinal", *profiling.PROFILE_FLAGS)


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL type, Spark type and nullability of every CSV column."""
    return _schema(_records(spark, data_dir))


def schema_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inferred schema of each CSV table as a Spark DDL column list."""
    return profiling.schema_ddl(_schema(_records(spark, data_dir)))


def csv_schema_inference(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One PostgreSQL CREATE TABLE per CSV table, also written to one DDL file.

    Statements are written in file-name order, separated by a blank line,
    into a single text file under ``out_dir`` (replaced on every run).
    """
    records = _records(spark, data_dir)
    ddl = profiling.create_table_ddl(_schema(records))
    order = records.groupBy("table_name").agg(F.min("file_name").alias("_file"))
    out_dir = out_dir or new_work_dir(spark, "schema-ddl")
    (ddl.join(order, "table_name").repartition(1).sortWithinPartitions("_file")
     .select(F.concat("ddl", F.lit("\n")).alias("value"))
     .write.mode("overwrite").text(out_dir))
    return ddl


class Prepared:
    """Records of the export, checkpointed once, and their inferred table schemas.

    The records feed both the profile and the validation pass, so they are
    written once to the checkpoint folder instead of being rebuilt twice.
    The schemas are one row per table and are fetched to the driver.
    ``types`` fixes the types of single columns (see ``profiling.infer_schema``).
    """

    def __init__(self, spark: SparkSession, data_dir: str, table: str | None = None,
                 types: dict[str, str] | None = None):
        records = _records(spark, data_dir)
        if table is not None:
            records = records.where(F.col("table_name") == table)
        self.records = records.checkpoint()
        self.schema = profiling.infer_schema(profiling.column_profile(self.records), types)
        rows = profiling.table_schemas(self.schema).collect()
        self.columns = loading.columns_of(rows)
        unknown = set(types or {}) - {f"{t}.{name}" for t, columns in self.columns.items() for name, _, _ in columns}
        if unknown:
            raise KeyError(f"no CSV column named {', '.join(sorted(unknown))}")
        self.schemas = spark.createDataFrame(
            rows, "table_name string, names array<string>, sql_types array<string>, "
                  "spark_types array<string>, nullables array<boolean>")

    def validated(self, enforce_not_null: bool = False) -> DataFrame:
        data = csv_export.data_records(self.records)
        return loading.validate(data, self.schemas, enforce_not_null)


def csv_typed_load(spark: SparkSession, data_dir: str, table: str = DEFAULT_TABLE,
                   types: dict[str, str] | None = None) -> DataFrame:
    """Typed rows of one CSV table over all export folders; fails on any bad record.

    ``types`` maps ``table.column`` to a SQL type that replaces the inferred one.
    """
    prep = Prepared(spark, data_dir, table, types)
    if table not in prep.columns:
        raise KeyError(f"no CSV table named {table!r}")
    validated = prep.validated()
    first_bad = (validated.where(F.col("reason").isNotNull())
                 .select("batch", "file_name", "line_no", "reason").limit(1).collect())
    if first_bad:
        b = first_bad[0]
        raise LoadFailed(f"{table}: {b.reason} in {b.batch}/{b.file_name} line {b.line_no}")
    return loading.typed_rows(validated, prep.columns[table])


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV table: records, ragged records and whether it loads, is empty or fails.

    Types are inferred from the values themselves, so only a record with
    another number of fields than its header can fail a table.
    """
    status = (F.when(F.col("n_ragged") > 0, "failed").when(F.col("n_records") == 0, "empty").otherwise("loaded"))
    return csv_export.record_counts(_records(spark, data_dir)).select(
        "table_name", "n_records", "n_ragged", status.alias("status"),
        F.when(status == "loaded", F.col("n_records")).otherwise(0).alias("n_rows"))


def _write_typed_tables(prep: Prepared, validated: DataFrame, target: str) -> None:
    """Write the good records of every table under ``target/<table>``."""
    good = validated.where(F.col("reason").isNull())
    for table, columns in sorted(prep.columns.items()):
        typed = loading.typed_rows(good.where(F.col("table_name") == table), columns)
        typed.write.mode("overwrite").parquet(f"{target}/{table}")


def csv_quarantine_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load good records as typed tables; route bad ones to a quarantine table.

    Typed tables go to ``out_dir/tables/<table>``; the quarantine (batch,
    file, first line, reason, raw text) to ``out_dir/quarantine``.  Both are
    replaced on every run.  Returns the quarantine as written.
    """
    out_dir = out_dir or new_work_dir(spark, "quarantine-load")
    prep = Prepared(spark, data_dir)
    validated = prep.validated()
    _write_typed_tables(prep, validated, f"{out_dir}/tables")
    (validated.where(F.col("reason").isNotNull())
     .select("batch", "file_name", "line_no", "reason", F.col("text").alias("raw"))
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    return spark.read.parquet(f"{out_dir}/quarantine")


def _latest_commit(spark: SparkSession, out_dir: str):
    try:
        commits = spark.read.schema("run_id string, committed_at string, tables array<string>").option(
            "mode", "FAILFAST").json(f"{out_dir}/commits")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return commits.orderBy(F.col("committed_at").desc(), F.col("run_id").desc()).first()


def publish(spark: SparkSession, out_dir: str, run_id: str, names: list[str]) -> None:
    """Make the tables staged by a run the ones that readers see."""
    spark.createDataFrame(
        [(run_id, dt.datetime.now(dt.timezone.utc).isoformat(), names)],
        "run_id string, committed_at string, tables array<string>",
    ).coalesce(1).write.mode("append").json(f"{out_dir}/commits")


def read_published(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A table as last published by ``csv_folder_load``."""
    commit = _latest_commit(spark, out_dir)
    if commit is None:
        raise FileNotFoundError(f"nothing published under {out_dir}")
    return spark.read.parquet(f"{out_dir}/staging/{commit['run_id']}/{table}")


def csv_folder_load(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    expected: dict[str, str] | None = None, unique_keys=(),
                    types: dict[str, str] | None = None) -> DataFrame:
    """Stage every typed table, then publish all of them or none.

    Each run stages its tables under ``out_dir/staging/<run>``.  Only when no
    table has a bad record is a commit record written to
    ``out_dir/commits``; readers (``read_published``) follow the latest
    commit, so a failed or interrupted run leaves the previous tables in
    place and a rerun produces the same tables.  ``expected`` maps table
    names to Spark DDL; a listed table without a file draws a warning and
    is loaded empty.  Tables named in ``unique_keys`` must also have a unique,
    non-NULL first column; a violation blocks publication like a bad record.
    ``types`` maps ``table.column`` to a SQL type that replaces the inferred one.
    """
    out_dir = out_dir or new_work_dir(spark, "folder-load")
    run_id = uuid.uuid4().hex
    stage = f"{out_dir}/staging/{run_id}"
    prep = Prepared(spark, data_dir, types=types)
    validated = prep.validated(enforce_not_null=True)
    counts = {r["table_name"]: r for r in loading.load_counts(validated).collect()}
    _write_typed_tables(prep, validated, stage)
    for table, ddl in (expected or {}).items():
        if table not in prep.columns:
            warnings.warn(f"table {table} has no CSV file; loading it empty")
            spark.createDataFrame([], ddl).write.mode("overwrite").parquet(f"{stage}/{table}")
    names = sorted(set(prep.columns) | set(expected or {}))
    ok = all(counts[t]["n_bad"] == 0 for t in counts)
    staged = {t: spark.read.parquet(f"{stage}/{t}") for t in unique_keys if t in prep.columns} if ok else {}
    if staged:
        try:
            # Other columns may be NULL unless their schema says otherwise, which validation covers.
            keys = reduce(Column.__or__, [(F.col("table_name") == t) & (F.col("column_name") == df.columns[0])
                                          for t, df in staged.items()], F.lit(False))
            order_ops.assert_constraints(order_ops.constraint_check(staged).where(keys))
        except order_ops.ConstraintViolation as err:
            warnings.warn(f"not published: {err}")
            ok = False
    if ok:
        publish(spark, out_dir, run_id, names)
    rows = [(t, counts[t]["n_records"] if t in counts else 0, counts[t]["n_bad"] if t in counts else 0, ok)
            for t in names]
    return spark.createDataFrame(rows, "table_name string, n_records bigint, n_bad bigint, published boolean")


def declared_schema_load(spark: SparkSession, data_dir: str, table: str = "fiscal_invoices",
                         schema: str = FISCAL_INVOICES, out_dir: str | None = None) -> DataFrame:
    """Load one CSV table against a schema declared in advance; any record that breaks it fails the load.

    ``schema`` is Spark DDL in the order of the file's header.  Text columns
    keep their characters, leading zeros included.  The table is published
    like those of ``csv_folder_load``, so a failed load leaves the earlier one.
    """
    out_dir = out_dir or new_work_dir(spark, "declared-load")
    columns = T.StructType.fromDDL(schema)
    lines = RetailData(spark, data_dir).csv_lines
    records = csv_export.csv_records(lines.where(csv_export.table_name_of("file_name") == table)).checkpoint()
    heads = csv_export.headers(records)
    if heads.isEmpty():
        raise KeyError(f"no CSV table named {table!r}")
    names = F.array(*[F.lit(c.name) for c in columns])
    other = heads.where(~F.col("header").eqNullSafe(names)).orderBy("batch", "file_name").first()
    if other:
        raise LoadFailed(f"{other.batch}/{other.file_name}: header {other.header} is not the declared {columns.names}")
    typed, wrong = loading.declared_values([(c.name, c.dataType.simpleString(), c.nullable) for c in columns])
    data = csv_export.data_records(records)
    bad = (data.select("batch", "file_name", "record_no", wrong.alias("reason")).where(F.col("reason").isNotNull())
           .orderBy("batch", "file_name", "record_no").first())
    if bad:
        raise LoadFailed(f"{bad.batch}/{bad.file_name} record {bad.record_no}: {bad.reason}")
    run_id = uuid.uuid4().hex
    data.select(*typed).write.parquet(f"{out_dir}/staging/{run_id}/{table}")
    publish(spark, out_dir, run_id, [table])
    return read_published(spark, out_dir, table)


def export_batch_incremental_load(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Load each export folder not loaded before; report per folder and table.

    Typed rows are written per table as one partition per folder
    (``out_dir/tables/<table>/batch=<folder>``, dynamically overwritten, so a
    folder written twice after a stop is not duplicated); records with the
    wrong field count go to ``out_dir/rejected``; a ledger entry per folder is
    written last.  A rerun skips folders already in the ledger.  Each folder's
    column profile is kept in ``out_dir/profiles``, so types follow from all
    folders while only new ones are parsed.  When a new folder changes a
    table's types, that table's earlier folders are written again, so the
    tables always equal one load of all folders.
    """
    out_dir = out_dir or new_work_dir(spark, "incremental-load")
    ledger = f"{out_dir}/ledger"
    lines = RetailData(spark, data_dir).csv_lines
    loaded = read_if_present(spark, ledger, LEDGER_SCHEMA)
    if loaded is None:
        loaded = spark.createDataFrame([], LEDGER_SCHEMA)
    done = loaded.select("batch").distinct()
    new_files = csv_export.csv_catalog(lines).join(done, "batch", "left_anti")
    if not new_files.isEmpty():
        records = csv_export.csv_records(lines.join(done, "batch", "left_anti")).checkpoint()
        pending = csv_export.data_records(records)
        columns_of = _columns_with_earlier(spark, records, done, f"{out_dir}/profiles")
        changed = [t for t, columns in columns_of.items() if _types_changed(spark, f"{out_dir}/tables/{t}", columns)]
        earlier = None
        if changed:
            earlier = csv_export.data_records(csv_export.csv_records(
                lines.join(done, "batch", "left_semi")
                .where(csv_export.table_name_of("file_name").isin(changed))).checkpoint())
        for table, columns in sorted(columns_of.items()):
            rows = pending.unionByName(earlier) if table in changed else pending
            typed = loading.typed_rows(rows.where(F.col("well_formed") & (F.col("table_name") == table)),
                                       columns, ("batch",))
            (typed.write.mode("overwrite").partitionBy("batch").option("partitionOverwriteMode", "dynamic")
             .parquet(f"{out_dir}/tables/{table}"))
        (pending.where(~F.col("well_formed"))
         .select("batch", "file_name", "line_no", F.lit("field_count").alias("reason"),
                 F.col("text").alias("raw"))
         .write.mode("overwrite").partitionBy("batch").option("partitionOverwriteMode", "dynamic")
         .parquet(f"{out_dir}/rejected"))
        counts = pending.groupBy("batch", "table_name").agg(
            F.count_if(F.col("well_formed")).alias("n_loaded"),
            F.count_if(~F.col("well_formed")).alias("n_rejected"))
        entries = (new_files.select("batch", "table_name").distinct()
                   .join(counts, ["batch", "table_name"], "left")
                   .select("batch", "table_name",
                           F.coalesce("n_loaded", F.lit(0)).cast("bigint").alias("n_loaded"),
                           F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected")))
        # New folders only: their partitions are added beside those that the plan reads.
        entries.write.mode("append").partitionBy("batch").parquet(ledger)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger).select(
        "batch", "table_name", "n_loaded", "n_rejected")


def _columns_with_earlier(spark: SparkSession, records: DataFrame, done: DataFrame, path: str) -> dict:
    """Columns of every table from the profiles of folders loaded before and of new records, which are stored."""
    fresh = profiling.column_profile(records, "batch")
    (fresh.write.mode("overwrite").partitionBy("batch").option("partitionOverwriteMode", "dynamic").parquet(path))
    # A stopped run may have left profiles of folders that are neither loaded nor here.
    known = done.union(records.select("batch").distinct())
    profiles = spark.read.schema(fresh.schema).parquet(path).join(known, "batch", "left_semi")
    schema = profiling.infer_schema(profiling.merge_profiles(profiles))
    return loading.columns_of(profiling.table_schemas(schema).collect())


def _stored_schema(spark: SparkSession, path: str):
    """Schemas of a table's files, or None before its first rows; folder names stay text."""
    try:
        found = spark.read.option("mergeSchema", "false").parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return T.StructType([f if f.name != "batch" else T.StructField("batch", T.StringType()) for f in found])


def _types_changed(spark: SparkSession, path: str, columns) -> bool:
    stored = _stored_schema(spark, path)
    return stored is not None and {f.name: f.dataType.simpleString() for f in stored if f.name != "batch"} != {
        name: kind for name, kind, _ in columns}


def read_loaded(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A table as loaded so far by ``export_batch_incremental_load``."""
    path = f"{out_dir}/tables/{table}"
    stored = _stored_schema(spark, path)
    if stored is None:
        raise FileNotFoundError(f"no rows of {table} under {out_dir}")
    return spark.read.schema(stored).parquet(path)


def csv_scan_inferred(spark: SparkSession, data_dir: str, file_name: str = "payments.csv",
                      batch: str | None = None, out_dir: str | None = None,
                      chunk_records: int = 100_000) -> DataFrame:
    """Exploratory scan of one CSV file with Spark's own type inference.

    The file's records are rebuilt in parallel and written as chunk files of
    ``chunk_records`` whole records, each starting with the header line, so
    Spark's CSV reader (header, multi-line quoted fields, inferred types)
    reads the chunks in parallel instead of one file in one task.
    """
    lines = RetailData(spark, data_dir).csv_lines.where(F.col("file_name") == file_name)
    if batch is None:
        first = lines.agg(F.min("batch").alias("b")).first()
        batch = first["b"] if first else None
    records = csv_export.csv_records(lines.where(F.col("batch") == batch))
    head = records.where(F.col("record_idx") == 1).select("text").first()
    out_dir = out_dir or new_work_dir(spark, "csv-scan")
    data = records.where(F.col("record_idx") > 1).select(
        F.floor((F.col("record_idx") - 2) / F.lit(chunk_records)).cast("bigint").alias("chunk"),
        F.col("record_idx").alias("pos"), "text")
    # The header is one line of text, repeated at the top of every chunk.
    heads = data.select("chunk").distinct().select(
        "chunk", F.lit(0).cast("bigint").alias("pos"), F.lit(head["text"] if head else "").alias("text"))
    (heads.unionByName(data).repartition("chunk").sortWithinPartitions("chunk", "pos")
     .select("chunk", F.col("text").alias("value"))
     .write.mode("overwrite").partitionBy("chunk").text(out_dir))
    return (spark.read.option("header", True).option("inferSchema", True).option("multiLine", True)
            .option("escape", '"').option("recursiveFileLookup", True).csv(out_dir))
