"""Find the keys that cut a table into portions of given size, exactly.

Sampled splitters narrow every cut down: draw keys with probability in
proportion to their size, take the drawn keys as boundaries, sum each range
exactly, and go on inside the range that holds the cut.  Each round divides
the candidates by about ``SAMPLES``; the driver sees samples and range sums
only, never the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLES = 256
# A range of at most so many rows is settled from its exact keys.
SETTLED_ROWS = 2000



@dataclass
class _Range:
    part: int
    low: int
    high: int
    before: int
    total: int
    rows: int

    @property
    def open(self) -> bool:
        # Without any size there is nothing to draw keys by, and every cut is as near.
        return self.total > 0 and self.rows > SETTLED_ROWS and self.high - self.low > 1


def _locate(ranges: list[_Range], values: np.ndarray, outside):
    """A column that gives each row the value of the range it lies in."""
    by_part = {}
    for i, r in sorted(enumerate(ranges), key=lambda x: x[1].low):
        lows, highs, found = by_part.setdefault(r.part, ([], [], []))
        lows.append(r.low), highs.append(r.high), found.append(values[i])
    by_part = {k: tuple(map(np.array, v)) for k, v in by_part.items()}

    @F.arrow_udf("double" if values.dtype.kind == "f" else "long")
    def locate(parts: pa.Array, keys: pa.Array) -> pa.Array:
        parts, keys = parts.to_numpy(zero_copy_only=False), keys.to_numpy(zero_copy_only=False)
        result = np.full(len(keys), outside, values.dtype)
        for part, (lows, highs, found) in by_part.items():
            mine = np.flatnonzero(parts == part)
            at = np.searchsorted(lows, keys[mine], "right") - 1
            inside = (at >= 0) & (keys[mine] < highs[np.maximum(at, 0)])
            result[mine[inside]] = found[at[inside]]
        return pa.array(result)
    return locate("part", "key")


def _distinct(ranges: list[_Range]) -> list[_Range]:
    return list({(r.part, r.low, r.high): r for r in ranges}.values())


def _divide(rows: DataFrame, ranges: list[_Range], seed: int) -> list[_Range]:
    """Split ranges at sampled keys and sum the pieces."""
    rates = np.array([SAMPLES / max(r.total, 1) for r in ranges])
    draw = F.shiftrightunsigned(F.xxhash64("part", "key", F.lit(seed)), 11) / F.lit(float(1 << 53))
    drawn = (rows.withColumn("rate", _locate(ranges, rates, 0.0))
             .where(draw < F.col("rate") * F.col("size")).select("part", "key").distinct().collect())
    pieces = []
    for r in ranges:
        inside = [x.key for x in drawn if x.part == r.part and r.low <= x.key < r.high]
        edges = sorted({r.low, r.high, *inside, *(k + 1 for k in inside)})  # a hot key gets a range of its own
        pieces += [_Range(r.part, a, b, 0, 0, 0) for a, b in zip(edges, edges[1:])]
    sums = {x.at: x for x in rows.groupBy(_locate(pieces, np.arange(len(pieces)), -1).alias("at"))
            .agg(F.sum("size").alias("total"), F.count("*").alias("rows")).collect()}
    for i, piece in enumerate(pieces):
        if i in sums:
            piece.total, piece.rows = sums[i].total, sums[i].rows
    return pieces


def cut_keys(rows: DataFrame, targets: list[tuple[int, float]]) -> list[int]:
    """For each (part, amount) the key below which the part's sizes sum up nearest to the amount.

    ``rows`` has the long columns part, key and size and is read several
    times, so callers persist it.  Rows with equal keys stay on one side.
    A part without any size is cut at its lowest key.
    """
    sums = {x.part: x for x in rows.groupBy("part").agg(
        F.min("key").alias("low"), F.max("key").alias("high"), F.sum("size").alias("total"),
        F.count("*").alias("rows")).collect()}
    at = [_Range(part, sums[part].low, sums[part].high + 1, 0, sums[part].total, sums[part].rows)
          if part in sums else _Range(part, 0, 1, 0, 0, 0) for part, _ in targets]
    seed = 0
    while todo := _distinct([r for r in at if r.open]):
        pieces, seed = _divide(rows, todo, seed), seed + 1
        for i, (r, (_, amount)) in enumerate(zip(at, targets)):
            if r.open:
                before = r.before
                for piece in (p for p in pieces if p.part == r.part and r.low <= p.low < r.high):
                    if before + piece.total >= amount or piece.high == r.high:
                        at[i] = _Range(piece.part, piece.low, piece.high, before, piece.total, piece.rows)
                        break
                    before += piece.total
    last = _distinct([r for r in at if r.total])
    keys = (rows.where(_locate(last, np.arange(len(last)), -1) >= 0)
            .groupBy("part", "key").agg(F.sum("size").alias("size")).orderBy("part", "key").collect())
    result = []
    for r, (_, amount) in zip(at, targets):
        before, cut = r.before, r.low
        for x in keys:
            if x.part == r.part and r.low <= x.key < r.high:
                if before + x.size / 2 > amount:
                    break
                before, cut = before + x.size, x.key + 1
        result.append(cut)
    return result
