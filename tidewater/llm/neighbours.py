"""Approximate nearest neighbours through learned partitions.

Method: a neighbour graph of a bounded sample is cut into balanced parts that
few neighbours straddle, and a small classifier learns the parts from the
vectors.  It puts every vector into one part and sends each query to its most
probable parts, whose vectors are compared exactly.  Parts are searched in
blocks of queries and candidates, so no task holds more than a block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors that the partitions are learnt from, at most.
SAMPLE = 6000
# Parts at least; larger tables have one for every PART_ROWS rows, as far as
# each part still has SAMPLE_PER_PART vectors to learn from.
PARTS = 32
PART_ROWS = 20_000
SAMPLE_PER_PART = 25
GRAPH_NEIGHBOURS = 10
# Share of a sample vector's neighbours that its probed parts must hold.
ROUTED = 0.98
_QUERY_BLOCK, _CANDIDATE_BLOCK = 1000, 20_000


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other rows of each row."""
    found = []
    for start in range(0, len(vectors), 1000):
        distances = _squares(vectors[start:start + 1000], vectors)
        distances[np.arange(len(distances)), start + np.arange(len(distances))] = np.inf
        found.append(np.argpartition(distances, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, n_parts: int, slack: float = 1.1) -> np.ndarray:
    """Grow parts along the graph from spread seeds, then move nodes to where their neighbours are."""
    n, random = len(graph), np.random.default_rng(3)
    sources, targets = np.repeat(np.arange(n), graph.shape[1]), graph.ravel()
    sources, targets = np.concatenate((sources, targets)), np.concatenate((targets, sources))
    capacity = int(np.ceil(slack * n / n_parts))
    labels = np.full(n, -1)
    order = np.argsort(sources, kind="stable")
    linked = np.split(targets[order], np.searchsorted(sources[order], np.arange(1, n)))
    unseen = iter(random.permutation(n))
    for part in range(n_parts):
        wave, size = [], 0
        while size < -(-n // n_parts):
            if not wave:
                seed = next((i for i in unseen if labels[i] < 0), None)
                if seed is None:
                    break
                wave = [seed]
            node = wave.pop(0)
            if labels[node] < 0:
                labels[node], size = part, size + 1
                wave.extend(linked[node][labels[linked[node]] < 0])
    sizes = np.bincount(labels, minlength=n_parts)
    for _ in range(15):
        votes = np.zeros((n, n_parts), np.int32)
        np.add.at(votes, (sources, labels[targets]), 1)
        best = votes.argmax(1)
        gain = votes[np.arange(n), best] - votes[np.arange(n), labels]
        moved = 0
        for node in np.argsort(-gain)[:np.count_nonzero(gain > 0)]:
            if sizes[best[node]] < capacity:
                sizes[labels[node]] -= 1
                sizes[best[node]] += 1
                labels[node], moved = best[node], moved + 1
        if not moved:
            break
    return labels


@dataclass
class Router:
    """One hidden layer that gives the probability order of the parts for a vector."""

    centre: np.ndarray
    scale: float
    layers: list[np.ndarray]
    probes: int = 1

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        x = (vectors - self.centre) / self.scale
        hidden = np.maximum(x @ self.layers[0] + self.layers[1], 0)
        return hidden @ self.layers[2] + self.layers[3]


def train_router(vectors: np.ndarray, parts: np.ndarray, n_parts: int, hidden: int = 128) -> Router:
    """Fit the classifier by Adam on mini-batches."""
    random = np.random.default_rng(4)
    dim = vectors.shape[1]
    router = Router(vectors.mean(0), float(vectors.std()) or 1.0, [
        random.normal(0, np.sqrt(2 / dim), (dim, hidden)), np.zeros(hidden),
        random.normal(0, np.sqrt(1 / hidden), (hidden, n_parts)), np.zeros(n_parts)])
    x = (vectors - router.centre) / router.scale
    means, spreads, step = [np.zeros_like(w) for w in router.layers], [np.zeros_like(w) for w in router.layers], 0
    for _ in range(25):
        order = random.permutation(len(x))
        for batch in np.array_split(order, max(1, len(x) // 256)):
            w1, b1, w2, b2 = router.layers
            h = np.maximum(x[batch] @ w1 + b1, 0)
            p = h @ w2 + b2
            p = np.exp(p - p.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(batch)), parts[batch]] -= 1
            p /= len(batch)
            back = (p @ w2.T) * (h > 0)
            step += 1
            for i, g in enumerate((x[batch].T @ back, back.sum(0), h.T @ p, p.sum(0))):
                means[i] = 0.9 * means[i] + 0.1 * g
                spreads[i] = 0.999 * spreads[i] + 0.001 * g * g
                router.layers[i] = router.layers[i] - 0.003 * (means[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(spreads[i] / (1 - 0.999 ** step)) + 1e-8)
    return router


def learn_partitions(sample: np.ndarray, n_parts: int = PARTS) -> Router:
    """Partition the sample's neighbour graph, learn it, and set how many parts a query needs."""
    if len(sample) < 20 * n_parts:  # too few vectors to divide: one part holds all
        dim = sample.shape[1] if sample.size else 1
        return Router(np.zeros(dim), 1.0, [np.zeros((dim, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)])
    graph = neighbour_graph(sample, GRAPH_NEIGHBOURS)
    router = train_router(sample, balanced_parts(graph, n_parts), n_parts)
    scores = router.scores(sample)
    placed = scores.argmax(1)
    rank = np.argsort(np.argsort(-scores, axis=1), axis=1)
    needed = np.sort(rank[np.arange(len(sample))[:, None], placed[graph]], axis=None)
    router.probes = 1 + int(needed[int(ROUTED * (len(needed) - 1))])
    return router


def _matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)


def _route(router, dim: int, probes: int):
    @F.arrow_udf("array<int>")
    def route(vectors: pa.Array) -> pa.Array:
        best = np.argsort(-router.value.scores(_matrix(vectors, dim)), axis=1, kind="stable")[:, :probes]
        return pa.ListArray.from_arrays(pa.array(np.arange(len(best) + 1) * best.shape[1], pa.int32()),
                                        pa.array(best.ravel().astype(np.int32)))
    return route("embedding")


def _compare(k: int, dim: int):
    """The k nearest vec_ids of each query among a block's candidates, by exact distances."""
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and candidates.num_rows:
            candidates = candidates.sort_by("vec_id")
            ids = candidates.column("vec_id").to_numpy()
            starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            a, b = (_matrix(t.column("embedding").combine_chunks(), dim) for t in (queries, candidates))
            lengths = (b * b).sum(1)
            for query, vector in zip(queries.column("vec_id").to_numpy(), a):
                rough = lengths - 2 * (b @ vector)
                rough[ids == query] = np.inf
                by_id = rough if len(starts) == len(ids) else np.minimum.reduceat(rough, starts)
                last = np.partition(by_id, k - 1)[k - 1] if len(by_id) > k else np.inf
                # Rounding may not cost a tie or a near one its place.
                near = np.flatnonzero((rough <= last + 1e-9 * (1 + abs(last) + vector @ vector)) & (rough < np.inf))
                exact = np.sqrt(((b[near] - vector) ** 2).sum(1))
                best = np.lexsort((ids[near], exact))
                best = best[np.sort(np.unique(ids[near][best], return_index=True)[1])[:k]]
                found.append((np.full(len(best), query), ids[near][best], exact[best]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(columns, ["query_id", "vec_id", "score"])
    return run


def comparable_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Rows whose vectors are neither null nor zero, all finite and of the commonest length, and that length."""
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        & F.exists("embedding", lambda x: x != 0))
    common = (usable.groupBy(F.size("embedding").alias("dim")).count()
              .orderBy(F.desc("count"), "dim").limit(1).collect())
    dim = common[0].dim if common else 1
    return usable.where(F.size("embedding") == dim), dim


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, part_rows: int = PART_ROWS) -> DataFrame:
    """The k nearest vectors of each query by Euclidean distance, nearest first.

    Both tables have vec_id and embedding.  A query's own vec_id is never its
    neighbour.  Returns query_id, rank from 1, vec_id and score (the distance
    in double precision); ties go to the smaller vec_id, and a vec_id on
    several rows is listed once, at its nearest.  Null, zero, non-finite or
    odd-length vectors take no part; no usable rows give no rows.  A query has
    fewer than k neighbours only if the table has no more.
    """
    spark = vectors.sparkSession
    usable, dim = comparable_vectors(vectors)
    asked = comparable_vectors(queries)[0].where(F.size("embedding") == dim)
    n_rows = usable.count()
    share = min(1.0, SAMPLE / max(1, n_rows))
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = usable.where(drawn).limit(2 * SAMPLE).select("embedding").toArrow().column(0).combine_chunks()
    learnt_from = _matrix(sample, dim)
    router = learn_partitions(learnt_from, max(PARTS, min(n_rows // part_rows, len(learnt_from) // SAMPLE_PER_PART)))
    shared = spark.sparkContext.broadcast(router)
    placed = usable.withColumn("part", _route(shared, dim, 1)[0])
    n_parts = len(router.layers[3])
    held = placed.groupBy("part").agg(F.count("*").alias("rows"), F.count_distinct("vec_id").alias("ids")).collect()
    # A part with more than k vec_ids has k neighbours for any query; without such a part a query searches all.
    ample = F.array(*(F.lit(r.part) for r in held if r.ids > k)).cast("array<int>")
    likely = asked.withColumn("parts", _route(shared, dim, router.probes))
    sent = likely.withColumn("part", F.explode(
        F.when(F.arrays_overlap("parts", ample), F.col("parts"))
        .otherwise(F.sequence(F.lit(0), F.lit(n_parts - 1))))).drop("parts")

    def blocks_of(sizes: dict[int, int], size: int):
        """How many blocks each part takes, as an array by part."""
        return F.array(*(F.lit(1 + sizes.get(i, 0) // size) for i in range(n_parts)))[F.col("part")]

    query_blocks = blocks_of({r.part: r["count"] for r in sent.groupBy("part").count().collect()}, _QUERY_BLOCK)
    candidate_blocks = blocks_of({r.part: r.rows for r in held}, _CANDIDATE_BLOCK)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n.cast("long") - 1))
    own = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(1)), n.cast("long"))
    sent = sent.withColumn("q", own(query_blocks)).withColumn("c", every(candidate_blocks))
    placed = placed.withColumn("c", own(candidate_blocks)).withColumn("q", every(query_blocks))
    found = (sent.groupBy("part", "q", "c").cogroup(placed.groupBy("part", "q", "c"))
             .applyInArrow(_compare(k, dim), "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
