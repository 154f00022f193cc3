"""Validate parsed CSV records against inferred schemas and turn them into typed rows.

A record is bad when its field count differs from its header
('field_count'), when a value does not parse as its column's type
('type:<column>', the first such column), or, when NOT NULL is enforced,
when a non-nullable column would load NULL ('not_null:<column>').
Validation is one projection with higher-order functions over the record's
fields and its table's schema arrays; the schemas are one small row per
table and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidewater.functions import typecheck as tc
from tidewater.operators.joins import broadcast_if_small


def _loads_null(value: F.Column, spark_type: F.Column) -> F.Column:
    blank = tc.is_missing(tc.stripped(value))
    return value.isNull() | ((spark_type != "string") & blank)


def validate(data: DataFrame, schemas: DataFrame, enforce_not_null: bool = False) -> DataFrame:
    """Add ``reason`` (NULL for a good record) to data records with headers."""
    s = broadcast_if_small(schemas)
    rec = data.join(s, "table_name")
    idx = F.sequence(F.lit(1), F.size("fields"))
    bad_type = F.filter(idx, lambda i: ~tc.parses_as(F.element_at("fields", i),
                                                     F.element_at("sql_types", i)))
    reason = (F.when(~F.col("well_formed"), F.lit("field_count"))
              .when(F.size(bad_type) > 0,
                    F.concat(F.lit("type:"), F.element_at("names", F.element_at(bad_type, 1)))))
    if enforce_not_null:
        bad_null = F.filter(idx, lambda i: ~F.element_at("nullables", i)
                            & _loads_null(F.element_at("fields", i), F.element_at("spark_types", i)))
        reason = reason.when(F.size(bad_null) > 0,
                             F.concat(F.lit("not_null:"), F.element_at("names", F.element_at(bad_null, 1))))
    return rec.withColumn("reason", reason)


def declared_values(columns: list[tuple[str, str, bool]]) -> tuple[list[F.Column], F.Column]:
    """Typed columns for a declared schema, and what is wrong with a record (NULL for a good one).

    Takes (name, spark type, nullable) triples in the order of the fields.  Text
    keeps its characters; blank fields of other columns are NULL.
    """
    typed, wrong = [], F.when(~F.col("well_formed"), F.lit("field count"))
    for i, (name, kind, nullable) in enumerate(columns):
        raw = F.get("fields", F.lit(i))
        given = raw if kind == "string" else F.nullif(tc.stripped(raw), F.lit(""))
        value = tc.exact(given, kind)
        broken = value.isNull() & (given.isNotNull() | F.lit(not nullable))
        typed.append(value.alias(name))
        wrong = wrong.when(broken, F.concat(F.lit(f"column {name}: "), F.coalesce(raw, F.lit("NULL"))))
    return typed, wrong


def ddl_of(columns: list[tuple[str, str, bool]]) -> str:
    """Spark DDL for (name, spark type, nullable) triples."""
    return ", ".join("`" + n.replace("`", "``") + "` " + t for n, t, _ in columns)


def typed_rows(records: DataFrame, columns: list[tuple[str, str, bool]], keep=()) -> DataFrame:
    """Typed columns of good records, mapped by position (``keep`` columns first)."""
    return records.select(*keep, *[tc.convert(F.element_at("fields", i + 1), t).alias(n)
                                   for i, (n, t, _) in enumerate(columns)])


def columns_of(schemas: list[Row]) -> dict[str, list[tuple[str, str, bool]]]:
    """Table name to its (name, spark type, nullable) columns, from one schema row per table."""
    return {r["table_name"]: list(zip(r["names"], r["spark_types"], r["nullables"])) for r in schemas}


def load_counts(validated: DataFrame) -> DataFrame:
    """Records, ragged records and bad records per table."""
    return validated.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(~F.col("well_formed")).alias("n_ragged"),
        F.count_if(F.col("reason").isNotNull()).alias("n_bad"))
