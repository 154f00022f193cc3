"""Rebuild the ERP's exported CSV files from their stored text lines and parse them.

The export arrives as one row per physical line: (batch, file_name, line_no,
line).  A batch is an export folder; a file's text is its lines joined in
``line_no`` order with newlines.  Files are UTF-8 CSV with a header, comma
separator and ``"`` quoting with doubled quotes; a quoted field may contain a
newline, so one record can span several lines.

A quote opens a quoted field only at the start of a field; elsewhere, as in
``tubo 5" inox``, it is text.  Whether a line ends inside a quoted field thus
depends on whether it starts inside one, and the state before each line
follows from the lines above it.  That state and the record numbers are worked
out within chunks of ``chunk_lines`` lines, then from chunk to chunk, so no
file is ever processed whole by one task.  Fields are
split with a regular expression inside the JVM; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.expressions import strip_text

# A file is a table file when its name ends in .csv in any letter case.
CSV_SUFFIX = r"(?i)\.csv$"

# A quoted field's text: doubled quotes inside, newlines allowed.  Loops are
# possessive, so long fields neither recurse nor backtrack.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'

# One CSV field after its separator: a quoted field (closed, or open to the end
# of the file) or an unquoted run without commas.
FIELD_PATTERN = rf',({_QUOTED}(?:"[^,]*+|\z)|[^,]*+)'

# A line that starts outside quotes and ends inside a quoted field.
ENDS_QUOTED = rf'\A(?:(?:{_QUOTED}"[^,]*+|[^",][^,]*+|),)*+{_QUOTED}\z'

DEFAULT_CHUNK_LINES = 100_000


class EmptyExportFolder(Exception):
    """An export folder holds no CSV table file."""


def is_table_file(file_name) -> F.Column:
    """Whether a file name ends in ``.csv`` in any letter case."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return c.rlike(CSV_SUFFIX)


def table_name_of(file_name) -> F.Column:
    """File name without its last ``.csv`` extension, case kept."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_replace(c, CSV_SUFFIX, "")


def csv_catalog(lines: DataFrame) -> DataFrame:
    """One row per table file: batch, file_name, table_name and line count.

    Raises ``EmptyExportFolder`` when some batch holds no table file.
    """
    files = lines.groupBy("batch", "file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    tables = files.where(is_table_file("file_name")).select(
        "batch", "file_name", table_name_of("file_name").alias("table_name"), "n_lines")
    missing = (files.select("batch").distinct()
               .join(tables.select("batch").distinct(), "batch", "left_anti"))
    empty = [r["batch"] for r in missing.limit(20).collect()]
    if empty:
        raise EmptyExportFolder(f"no CSV table file in export folder(s): {', '.join(empty)}")
    return tables


def _states(rows: DataFrame, before: Window, from_outside: str, from_inside: str) -> DataFrame:
    """Whether each row starts inside quotes, for a sequence that starts outside and for one that doesn't.

    A row maps the state before it to the state after it.  It fixes the
    state, keeps it or swaps it; after the last row that fixes one, the number
    of swaps since then decides.
    """
    out, inn = F.col(from_outside).cast("int"), F.col(from_inside).cast("int")
    rows = rows.withColumn("_swaps", F.coalesce(F.sum(F.when(out > inn, 1).otherwise(0)).over(before), F.lit(0)))
    rows = rows.withColumn("_fixed", F.when(out == inn, (out + F.col("_swaps")) % 2))
    rows = rows.withColumn("_fixed", F.last("_fixed", ignorenulls=True).over(before))
    state = lambda first: (F.coalesce("_fixed", F.lit(first)) + F.col("_swaps")) % 2
    return rows.withColumn("_in0", state(0)).withColumn("_in1", state(1)).drop("_swaps", "_fixed")


def record_starts(csv: DataFrame, keys: list[str], chunk_lines: int) -> DataFrame:
    """Add ``_inside`` (the line starts inside quotes) and ``record_idx`` to lines with quote states.

    Each chunk of lines is worked out for both states it may start in; a table
    of one row per chunk then tells which one holds and how many records come
    before.  Window partitions hold at most ``chunk_lines`` rows.
    """
    chunk = [*keys, "_chunk"]
    order = Window.partitionBy(*chunk).orderBy("line_no")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    csv = csv.withColumn("_chunk", F.floor((F.col("line_no") - 1) / F.lit(chunk_lines)).cast("bigint"))
    csv = _states(csv, order.rowsBetween(Window.unboundedPreceding, -1), "_from_outside", "_from_inside")
    csv = (csv.withColumn("_n0", F.sum(1 - F.col("_in0")).over(upto))
           .withColumn("_n1", F.sum(1 - F.col("_in1")).over(upto)))
    after = lambda c: F.when(F.col(c) == 1, F.col("_from_inside")).otherwise(F.col("_from_outside"))
    chunks = csv.groupBy(*chunk).agg(
        F.max_by(after("_in0"), "line_no").alias("_end0"), F.max_by(after("_in1"), "line_no").alias("_end1"),
        F.max("_n0").alias("_all0"), F.max("_n1").alias("_all1"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = _states(chunks, before, "_end0", "_end1").withColumnRenamed("_in0", "_first")
    records = F.when(F.col("_first") == 1, F.col("_all1")).otherwise(F.col("_all0"))
    chunks = chunks.select(*chunk, "_first", F.coalesce(F.sum(records).over(before), F.lit(0)).alias("_offset"))
    pick = lambda name: F.when(F.col("_first") == 1, F.col(f"{name}1")).otherwise(F.col(f"{name}0"))
    return (csv.join(chunks, chunk).withColumn("_inside", pick("_in") == 1)
            .withColumn("record_idx", F.col("_offset") + pick("_n")))


def split_fields(text) -> F.Column:
    """CSV fields of one record: unquoted empty is NULL, quoted empty is ''."""
    t = F.col(text) if isinstance(text, str) else text
    raw = F.regexp_extract_all(F.concat(F.lit(","), t), F.lit(FIELD_PATTERN), 1)
    inner = lambda f: F.regexp_replace(F.regexp_extract(f, rf'\A{_QUOTED}', 0).substr(2, 1 << 30), '""', '"')
    # What follows a closing quote belongs to the field.
    after = lambda f: F.regexp_extract(f, rf'(?s)\A{_QUOTED}"(.*)\z', 1)
    return F.transform(raw, lambda f: F.when(f.startswith('"'), F.concat(inner(f), after(f)))
                       .when(f == "", F.lit(None).cast("string"))
                       .otherwise(f))


def csv_records(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES, carriage_returns: bool = False) -> DataFrame:
    """Every record of every table file, header included.

    Columns: batch, file_name, table_name, record_idx (1 = header), line_no
    of the record's first line, text (lines joined with newlines) and fields.
    Single-line records (the vast majority) skip the grouping step; only
    lines of multi-line records are shuffled together.  With
    ``carriage_returns``, one at the end of a line belongs to the line end,
    unless a quoted field goes on in the next line.
    """
    keys = ["batch", "file_name"]
    # Inside a quoted field a line reads as if a quote stood before it.
    from_outside = F.col("line").rlike(ENDS_QUOTED)
    from_inside = F.concat(F.lit('"'), "line").rlike(ENDS_QUOTED)
    csv = lines.where(is_table_file("file_name")).select(
        *keys, "line_no", "line", from_outside.alias("_from_outside"), from_inside.alias("_from_inside"))
    csv = record_starts(csv, keys, chunk_lines)
    open_after = F.when(F.col("_inside"), F.col("_from_inside")).otherwise(F.col("_from_outside"))
    if carriage_returns:
        csv = csv.withColumn("_open", open_after).withColumn(
            "line", F.when(F.col("_open"), F.col("line")).otherwise(F.regexp_replace("line", r"\r\z", "")))
        open_after = F.col("_open")
    whole = ~F.col("_inside") & ~open_after
    single = csv.where(whole).select(*keys, "record_idx", "line_no", F.col("line").alias("text"))
    multi = (csv.where(~whole).groupBy(*keys, "record_idx")
             .agg(F.min("line_no").alias("line_no"),
                  F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_parts"))
             .select(*keys, "record_idx", "line_no",
                     F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("text")))
    return single.unionByName(multi).select(
        *keys, table_name_of("file_name").alias("table_name"), "record_idx", "line_no", "text",
        split_fields("text").alias("fields"))


def headers(records: DataFrame) -> DataFrame:
    """Header fields of every file."""
    return records.where(F.col("record_idx") == 1).select(
        "batch", "file_name", "table_name", F.col("fields").alias("header"))


def data_records(records: DataFrame) -> DataFrame:
    """Data records with their file's header and a well-formed flag.

    ``record_no`` counts data records from 1, ragged ones included.
    """
    head = headers(records).select("batch", "file_name", "header")
    return (records.where(F.col("record_idx") > 1)
            .join(head, ["batch", "file_name"])
            .withColumn("record_no", (F.col("record_idx") - 1).cast("bigint"))
            .withColumn("well_formed", F.size("fields") == F.size("header")))


def _one_header() -> F.Column:
    """The header of a table from the least (``header``) and greatest (``other``) of its files.

    Reading fails with a clear message when a table's files have different
    headers or a header names a column twice.
    """
    head, joined = F.col("header"), F.array_join("header", ",", "")
    return (F.when(~head.eqNullSafe(F.col("other")), F.raise_error(F.concat(
                F.lit("table "), "table_name", F.lit(": files have different headers: "), joined,
                F.lit(" and "), F.array_join("other", ",", "")))).when(
                F.size(F.array_distinct("header")) < F.size("header"), F.raise_error(F.concat(
                    F.lit("table "), "table_name", F.lit(": repeated column name in header "), joined)))
            .otherwise(head))


def table_columns(heads: DataFrame, *keys: str) -> DataFrame:
    """(table_name, ordinal, column_name) from the headers of the table's files; by ``keys`` too, if given."""
    tables = heads.groupBy(*keys, "table_name").agg(F.min("header").alias("header"), F.max("header").alias("other"))
    return tables.select(*keys, "table_name", F.posexplode(_one_header()).alias("_pos", "column_name")).select(
        *keys, "table_name", (F.col("_pos") + 1).cast("int").alias("ordinal"), "column_name")


def record_counts(records: DataFrame) -> DataFrame:
    """Data records of each table, and how many of them differ from their header in field count.

    One aggregation counts each file's records by their number of fields; the
    group that the header falls into is that of the well-formed records.
    """
    is_header = F.col("record_idx") == 1
    widths = records.groupBy("table_name", "batch", "file_name", F.size("fields").alias("width")).agg(
        F.count_if(~is_header).alias("n"), F.max(F.when(is_header, F.col("fields"))).alias("header"))
    ragged = F.when(F.col("header").isNull(), F.col("n")).otherwise(0)
    return (widths.groupBy("table_name")
            .agg(F.sum("n").alias("n_records"), F.sum(ragged).alias("n_ragged"),
                 F.min("header").alias("header"), F.max("header").alias("other"))
            .where(_one_header().isNotNull()).select("table_name", "n_records", "n_ragged"))


def scan_raw(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Well-formed data records as arrays of raw strings."""
    return (data_records(csv_records(lines, chunk_lines)).where(F.col("well_formed"))
            .select("batch", "file_name", "record_no", "fields"))


def table_documents(lines: DataFrame, tables: list[str]) -> DataFrame:
    """Well-formed data records of some tables, their fields stripped; read them with ``field``.

    Records equal in every field count once, at their first place.
    """
    records = csv_records(lines.where(table_name_of("file_name").isin(tables)))
    return (data_records(records).where(F.col("well_formed"))
            .groupBy("table_name", "header", F.transform("fields", strip_text).alias("fields"))
            .agg(F.count(F.lit(1)).alias("n_copies"),
                 F.min(F.struct("batch", "file_name", "record_no")).alias("place")))


def field(name: str) -> F.Column:
    """A field of a document by its header name; missing and empty ones are NULL."""
    position = F.array_position("header", F.lit(name)).cast("int")
    return F.nullif(F.get("fields", position - 1), F.lit(""))
