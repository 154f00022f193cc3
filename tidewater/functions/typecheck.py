"""Strict text-to-type tests used to infer and validate CSV column types.

Each test is a regular-expression guard followed by ``try_cast``: Spark's own
casts are lenient (``'yes'`` casts to boolean, ``'2020'`` to a date), so the
guard decides the accepted spelling and the cast decides validity (e.g. no
February 30th, no integer beyond 64 bits).  Values are stripped first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.expressions import strip_text

# Type names in precedence order: the first that every value satisfies wins.
SQL_TYPES = ("BOOLEAN", "BIGINT", "NUMERIC", "DATE", "TIMESTAMP")

BIGINT_RE = r"^[+-]?[0-9]+$"
NUMERIC_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_RE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"

# Pieces of a plain decimal number: integer digits, fraction digits, exponent.
NUMBER_PARTS_RE = r"^[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"


def is_missing(v: Column) -> Column:
    """NULL or empty after stripping."""
    return v.isNull() | (v == "")


def is_boolean(v: Column) -> Column:
    """``true`` or ``false`` in any letter case."""
    return F.upper(v).isin("TRUE", "FALSE")


def is_bigint(v: Column) -> Column:
    """Optional sign and ASCII digits, within 64 bits."""
    return v.rlike(BIGINT_RE) & v.try_cast("bigint").isNotNull()


def is_numeric(v: Column) -> Column:
    """A plain decimal number with an optional exponent."""
    return v.rlike(NUMERIC_RE)


def is_date(v: Column) -> Column:
    """A valid ``yyyy-m-d`` calendar date."""
    return v.rlike(DATE_RE) & v.try_cast("date").isNotNull()


def is_timestamp(v: Column) -> Column:
    """A valid date, a space or ``T``, then ``h:m:s`` without fraction or zone."""
    return v.rlike(TIMESTAMP_RE) & v.try_cast("timestamp_ntz").isNotNull()


TESTS = {
    "BOOLEAN": is_boolean,
    "BIGINT": is_bigint,
    "NUMERIC": is_numeric,
    "DATE": is_date,
    "TIMESTAMP": is_timestamp,
}


def stripped(value) -> Column:
    """The value without leading or trailing white space."""
    return strip_text(value)


def integer_digits(v: Column) -> Column:
    """Digits before the point of a number written out without exponent."""
    whole = F.regexp_extract(v, NUMBER_PARTS_RE, 1)
    frac = F.regexp_extract(v, NUMBER_PARTS_RE, 2)
    exp = F.coalesce(F.regexp_extract(v, NUMBER_PARTS_RE, 3).try_cast("int"), F.lit(0))
    significant = F.regexp_replace(F.concat(whole, frac), "^0+", "")
    return F.greatest(F.lit(0), F.length(significant) + exp - F.length(frac))


def fraction_digits(v: Column) -> Column:
    """Digits after the point of a number written out without exponent."""
    frac = F.regexp_extract(v, NUMBER_PARTS_RE, 2)
    exp = F.coalesce(F.regexp_extract(v, NUMBER_PARTS_RE, 3).try_cast("int"), F.lit(0))
    return F.greatest(F.lit(0), F.length(frac) - exp)


def decimal_places(v: Column) -> Column:
    """Digits after the point that a number needs, trailing zeros left out."""
    digits = F.concat(F.regexp_extract(v, NUMBER_PARTS_RE, 1), F.regexp_extract(v, NUMBER_PARTS_RE, 2))
    exp = F.coalesce(F.regexp_extract(v, NUMBER_PARTS_RE, 3).try_cast("int"), F.lit(0))
    zeros = F.length(F.regexp_extract(digits, "0*$", 0))
    return F.greatest(F.lit(0), F.length(F.regexp_extract(v, NUMBER_PARTS_RE, 2)) - exp - zeros)


def exact(value: Column, spark_type: str) -> Column:
    """The value of a stripped field as ``spark_type``, or NULL where it doesn't parse or fit exactly."""
    if spark_type == "string":
        return value
    if spark_type == "numeric text":  # numbers with more digits than a decimal holds
        return F.when(is_numeric(value), value)
    if spark_type.startswith("decimal"):
        places = int(spark_type.rstrip(") ").rpartition(",")[2])
        fits = is_numeric(value) & (decimal_places(value) <= places)
    else:
        tests = {"boolean": is_boolean, "int": is_bigint, "bigint": is_bigint, "double": is_numeric,
                 "date": is_date, "timestamp_ntz": is_timestamp}
        fits = tests[spark_type](value)
    return F.when(fits, value.try_cast(spark_type))


def parses_as(value: Column, sql_type: Column) -> Column:
    """Whether a raw field is acceptable for a column of ``sql_type``.

    Missing values (NULL or blank) always pass; TEXT accepts anything.
    """
    v = stripped(value)
    check = F.when(sql_type == "TEXT", F.lit(True))
    for name, test in TESTS.items():
        check = check.when(sql_type == name, test(v))
    return is_missing(v) | F.coalesce(check, F.lit(False))


def convert(value: Column, spark_type: str) -> Column:
    """Typed value of a raw field for a column of ``spark_type``.

    Text keeps its characters (an unquoted empty field is already NULL, a
    quoted one stays ''); other types read the stripped value, blank as NULL.
    """
    if spark_type == "string":
        return value
    v = stripped(value)
    if spark_type == "boolean":
        typed = F.upper(v) == "TRUE"
    else:
        typed = v.try_cast(spark_type)
    return F.when(is_missing(v), F.lit(None).cast(spark_type)).otherwise(typed)
