"""Mix sources to target weights by repeating and sampling their documents.

Method: Efraimidis-Spirakis sampling.  Every document draws an exponential key
divided by its quality weight.  A source first gives as many complete epochs
as its token budget holds; the rest goes to its documents in the order of
their keys, up to the key where the running sum of sizes meets the budget.
The mix is thus a key for each source, and no document moves to be judged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.arrow_text import blocks
from tidewater.llm.cuts import cut_keys

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@F.arrow_udf(T.StructType([T.StructField("size", T.LongType()), T.StructField("weight", T.DoubleType())]))
def _traits(texts: pa.Array) -> pa.Array:
    """Words of each text, and a weight from 0.05 to 1: its share of letters outside white space."""
    sizes, weights = [np.zeros(0, np.int64)], [np.zeros(0)]
    for block in blocks([pa.record_batch([texts], ["text"])]):
        words = block.words()
        letters = np.concatenate(([0], np.cumsum(_LETTER[block.data])))[block.offsets]
        solid = np.concatenate(([0], np.cumsum(words.ends - words.starts)))[words.bounds]
        sizes.append(words.counts.astype(np.int64))
        weights.append(np.maximum(0.05, np.diff(letters) / np.maximum(1, np.diff(solid))))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), pa.array(np.concatenate(weights))],
                                      ["size", "weight"])


def with_draws(docs: DataFrame, size: str = "size", draw: str = "draw") -> DataFrame:
    """Add each document's size in words and its sampling key; the same on every run."""
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) + 0.5) / F.lit(float(1 << 53))
    key = F.greatest(-F.log(uniform), F.lit(1e-17)) / F.col("_traits.weight")  # rounding may give log(1)
    return (docs.withColumn("_traits", _traits("text"))
            # The logarithm, from -40 to 7, keeps large keys as far apart as small ones.
            .withColumn(draw, ((F.log(key) + 64) * F.lit(float(1 << 56))).cast("long"))
            .withColumn(size, F.col("_traits.size")).drop("_traits"))


def share_out(sizes: dict, weights: tuple[float, ...] = SOURCE_WEIGHTS, cap: float = MAX_EPOCHS) -> dict:
    """Target size of each source: all sizes shared by weight, none above ``cap`` times its own.

    Sources take the weights in turn, in code-point order with null last; what
    one can't take is shared among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, rest, free = {}, float(sum(sizes.values())), list(order)
    while free:
        unit = rest / sum(weight[s] for s in free)
        full = [s for s in free if unit * weight[s] > cap * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in free}
        targets |= {s: float(cap * sizes[s]) for s in full}
        rest -= sum(targets[s] for s in full)
        free = [s for s in free if s not in targets]
    return targets


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """One row for each source: its size, target, complete epochs and the key below which documents come once more."""
    spark = docs.sparkSession
    rows = (with_draws(docs.select("doc_id", "source", "text"))
            .select("source", F.xxhash64("source").alias("part"), F.col("draw").alias("key"), "size").persist())
    sources = rows.groupBy("source", "part").agg(F.sum("size").alias("size")).collect()
    targets = share_out({x.source: x.size for x in sources}, weights)
    epochs = {x.source: min(MAX_EPOCHS, int(targets[x.source] // x.size)) if x.size else 0 for x in sources}
    cuts = cut_keys(rows, [(x.part, targets[x.source] - epochs[x.source] * x.size) for x in sources])
    rows.unpersist()
    # At the full number of epochs rounding must not add another one.
    plan = [(x.source, x.size, targets[x.source], epochs[x.source], cut if epochs[x.source] < MAX_EPOCHS else -1)
            for x, cut in zip(sources, cuts)]
    return spark.createDataFrame(plan, "source string, source_size long, target double, epochs int, cut long")


def count_copies(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """doc_id and size of each document with its source's plan and the copies the mix takes.

    Null or empty texts have size 0 and still follow their source's plan; a
    null source is a source; repeated rows share a key.  Sources are few
    enough to list, documents are never collected.
    """
    plan = F.broadcast(plan_mix(docs, weights).withColumnRenamed("source", "_source"))
    return (with_draws(docs.select("doc_id", "source", "text")).drop("text")
            .join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", F.col("epochs") + (F.col("draw") < F.col("cut")).cast("int"))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """The documents of the mix with all their columns, repeated as often as it takes them."""
    plan = plan_mix(docs, weights).select(F.col("source").alias("_source"), "epochs", "cut")
    inner = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "doc_id", "source", "text")
    return (with_draws(inner).join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", F.col("epochs") + (F.col("draw") < F.col("cut")).cast("int"))
            .where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("row.*"))
