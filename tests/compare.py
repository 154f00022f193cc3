"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, float, Decimal)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(spark_df, duck_rows, rel=1e-9, columns=None):
    """Spark rows equal DuckDB rows as multisets, numbers within ``rel``."""
    if columns is not None:
        assert spark_df.columns == list(columns), spark_df.columns
    got = sorted(rows_of(spark_df), key=_key)
    want = sorted([tuple(_norm(x) for x in r) for r in duck_rows], key=_key)
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w, rel), f"{g} != {w}"
