"""Column profiles, type inference and DDL for the exported CSV tables.

The profile of every column of every table is one distributed aggregation
over the exploded fields of well-formed records (map-side combined, so only
per-partition flags are shuffled).  Types then follow a fixed precedence:
the first of BOOLEAN, BIGINT, NUMERIC, DATE, TIMESTAMP that every non-missing
value satisfies, else TEXT.  A column without any value is TEXT.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import typecheck as tc
from tidewater.sources import csv_export

# Largest precision of a Spark decimal; wider numbers stay text.
MAX_DECIMAL_PRECISION = 38

PROFILE_FLAGS = ("any_value", "any_missing", "all_boolean", "all_bigint", "all_numeric",
                 "all_date", "all_timestamp")


def column_profile(records: DataFrame, *keys: str) -> DataFrame:
    """One row per (table_name, column_name) in header order, header-only tables included.

    With ``keys``, such as ``batch``, each of their values has a profile of its own.
    """
    good = csv_export.data_records(records).where(F.col("well_formed"))
    values = good.select(*keys, "table_name", F.posexplode("fields").alias("_pos", "value")).select(
        *keys, "table_name", (F.col("_pos") + 1).cast("int").alias("ordinal"),
        tc.stripped(F.col("value")).alias("v"))
    v = F.col("v")
    missing = tc.is_missing(v)
    numeric = ~missing & tc.is_numeric(v)
    stats = values.groupBy(*keys, "table_name", "ordinal").agg(
        F.bool_or(~missing).alias("any_value"),
        F.bool_or(missing).alias("any_missing"),
        *[F.bool_and(missing | test(v)).alias(f"all_{name.lower()}")
          for name, test in tc.TESTS.items()],
        F.max(F.when(numeric, tc.integer_digits(v))).alias("int_digits"),
        F.max(F.when(numeric, tc.fraction_digits(v))).alias("frac_digits"))
    columns = csv_export.table_columns(csv_export.headers(records), *keys)
    return columns.join(stats, [*keys, "table_name", "ordinal"], "left").select(
        *keys, "table_name", "column_name", "ordinal",
        F.coalesce("any_value", F.lit(False)).alias("any_value"),
        F.coalesce("any_missing", F.lit(False)).alias("any_missing"),
        *[F.coalesce(f"all_{n.lower()}", F.lit(True)).alias(f"all_{n.lower()}") for n in tc.SQL_TYPES],
        F.coalesce("int_digits", F.lit(0)).alias("int_digits"),
        F.coalesce("frac_digits", F.lit(0)).alias("frac_digits"))


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """The profile of each table from the profiles of its export folders (``batch``)."""
    header = F.sort_array(F.collect_list(F.struct("ordinal", "column_name")))
    heads = profiles.groupBy("batch", "table_name").agg(F.transform(header, lambda c: c["column_name"]).alias("header"))
    merged = profiles.groupBy("table_name", "ordinal").agg(
        *[F.bool_or(c).alias(c) for c in PROFILE_FLAGS if c.startswith("any_")],
        *[F.bool_and(c).alias(c) for c in PROFILE_FLAGS if c.startswith("all_")],
        F.max("int_digits").alias("int_digits"), F.max("frac_digits").alias("frac_digits"))
    return csv_export.table_columns(heads).join(merged, ["table_name", "ordinal"])


def infer_schema(profile: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """SQL type, Spark type and nullability of every profiled column.

    ``types`` maps ``table.column`` to the SQL type that the column gets
    whatever its values look like: TEXT keeps the leading zeros of codes.
    """
    sql_type = F.when(~F.col("any_value"), F.lit("TEXT"))
    for name in tc.SQL_TYPES:
        sql_type = sql_type.when(F.col(f"all_{name.lower()}"), F.lit(name))
    sql_type = sql_type.otherwise(F.lit("TEXT"))
    for name, chosen in (types or {}).items():
        if chosen not in ("TEXT", *tc.SQL_TYPES):
            raise ValueError(f"{name}: no SQL type {chosen!r}")
        sql_type = F.when(F.concat_ws(".", "table_name", "column_name") == name, chosen).otherwise(sql_type)
    precision = F.greatest(F.lit(1), F.col("int_digits") + F.col("frac_digits"))
    decimal = F.when(precision > MAX_DECIMAL_PRECISION, F.lit("string")).otherwise(
        F.format_string("decimal(%d,%d)", precision, F.col("frac_digits")))
    spark_type = (F.when(F.col("sql_type") == "BOOLEAN", F.lit("boolean"))
                  .when(F.col("sql_type") == "BIGINT", F.lit("bigint"))
                  .when(F.col("sql_type") == "NUMERIC", decimal)
                  .when(F.col("sql_type") == "DATE", F.lit("date"))
                  .when(F.col("sql_type") == "TIMESTAMP", F.lit("timestamp_ntz"))
                  .otherwise(F.lit("string")))
    return (profile.withColumn("sql_type", sql_type)
            .select("table_name", "column_name", "ordinal", "sql_type",
                    spark_type.alias("spark_type"),
                    (F.col("any_missing") | ~F.col("any_value")).alias("nullable")))


def _ordered(pieces: F.Column, sep: str) -> F.Column:
    return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("ordinal", pieces.alias("p")))),
                                    lambda x: x["p"]), sep)


def schema_ddl(schema: DataFrame) -> DataFrame:
    """Spark DDL column list per table: `name` type [NOT NULL], in header order."""
    piece = F.concat(F.lit("`"), F.replace(F.col("column_name"), F.lit("`"), F.lit("``")), F.lit("` "),
                     F.col("spark_type"),
                     F.when(~F.col("nullable"), F.lit(" NOT NULL")).otherwise(F.lit("")))
    return schema.groupBy("table_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_columns"), _ordered(piece, ", ").alias("ddl"))


def _quoted(c: F.Column) -> F.Column:
    """A PostgreSQL quoted identifier, inner quotes doubled."""
    return F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))


def create_table_ddl(schema: DataFrame) -> DataFrame:
    """One PostgreSQL CREATE TABLE statement per table, quoted names, header order."""
    piece = F.concat(F.lit("    "), _quoted(F.col("column_name")), F.lit(" "), F.col("sql_type"),
                     F.when(~F.col("nullable"), F.lit(" NOT NULL")).otherwise(F.lit("")))
    return schema.groupBy("table_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_columns"), _ordered(piece, ",\n").alias("_cols")).select(
        "table_name", "n_columns",
        F.concat(F.lit("CREATE TABLE "), _quoted(F.col("table_name")), F.lit(" (\n"), F.col("_cols"),
                 F.lit("\n);")).alias("ddl"))


def table_schemas(schema: DataFrame) -> DataFrame:
    """Per table: column names, SQL types, Spark types and nullability as ordered arrays."""
    ordered = F.sort_array(F.collect_list(F.struct("ordinal", "column_name", "sql_type", "spark_type",
                                                   "nullable")))
    return schema.groupBy("table_name").agg(ordered.alias("_c")).select(
        "table_name",
        F.transform("_c", lambda x: x["column_name"]).alias("names"),
        F.transform("_c", lambda x: x["sql_type"]).alias("sql_types"),
        F.transform("_c", lambda x: x["spark_type"]).alias("spark_types"),
        F.transform("_c", lambda x: x["nullable"]).alias("nullables"))
