"""Column expressions shared by the operators.

All of these are built from ``pyspark.sql.functions`` so that they run inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese weekday names, ISO order: Monday (1) to Sunday (7).
WEEKDAY_NAMES_PT = (
    "Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira",
    "Sexta-feira", "Sábado", "Domingo",
)


def col(c) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def iso_dow(day) -> Column:
    """ISO weekday, Monday = 1 to Sunday = 7 (``weekday`` starts at 0)."""
    return (F.weekday(col(day)) + 1).cast("int")


def weekday_name(dow, names=WEEKDAY_NAMES_PT) -> Column:
    """Locale-independent weekday label for an ISO weekday number."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), col(dow))


def to_day(ts) -> Column:
    """Calendar date of a timestamp without time zone."""
    return col(ts).cast("date")


def to_month(ts) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(col(ts).cast("date"), "month")


def decimal_ratio(amount, count) -> Column:
    """``amount / count`` as a double, where ``amount`` is a 2-place decimal.

    Whole cents and ``100 * count`` are both exact in a double, and IEEE
    division rounds correctly, so equal ratios always give equal doubles and
    ties stay ties.  Dividing a rounded double total would not guarantee that.
    """
    cents = (col(amount) * F.lit(100)).cast("decimal(38,0)").cast("double")
    return F.try_divide(cents, col(count).cast("double") * F.lit(100.0))


def strip_text(c) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def half_even(c) -> Column:
    """Round half to even to a whole number, as a bigint."""
    return F.bround(col(c), 0).cast("bigint")
