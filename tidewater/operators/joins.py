"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table (rows) that is shipped to every executor.  A catalog
# row here is a handful of ids, so this stays far below executor memory.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when ``df`` is measured to hold at most ``max_rows``.

    Counting a Parquet scan reads only file footers.  Past the bound the plain
    DataFrame is returned and Spark shuffles both sides (AQE may still convert
    the join at run time from measured shuffle sizes).
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_bounded(df: DataFrame) -> DataFrame:
    """Broadcast a side whose size is bounded by construction (e.g. a top-k)."""
    return F.broadcast(df)
