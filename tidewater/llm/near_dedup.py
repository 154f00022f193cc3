"""Group near-duplicate documents by the Jaccard similarity of their shingles.

Method: HyperMinHash.  A document's shingles fall into 256 buckets; each keeps
its smallest hash as a leading-zero count and ten mantissa bits.  Bands of
these registers propose candidates, the share of equal registers, corrected
for chance collisions, estimates their similarity, and pairs that may be
similar are confirmed on their full shingle sets.

Documents with equal sets are one node.  In each bucket of a band all members
are compared with the member that shares most buckets, their centre.  Only
members that this leaves apart meet the others around the centre, in blocks
that return confirmed links alone, so a large group of copies costs a star of
links, not all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrow_text import SMALL_BLOCK_BYTES, Block, binaries, blocks, gram_hashes, mix, segment_hashes
from tidewater.operators.joins import broadcast_if_small
from tidewater.session import new_work_dir

REGISTERS = 256
BAND_ROWS = 6
N_BANDS = REGISTERS // BAND_ROWS
SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Estimates this far below the threshold are five standard errors away.
_MARGIN = 5 * np.sqrt(SIMILARITY * (1 - SIMILARITY) / REGISTERS)
# Two registers of different sets agree by chance about once in 2^11 times.
_CHANCE = 1 / 2048

# Documents without an id are told apart by their text and follow all others.
_UNNAMED = 1 << 62
# Members compared at once: those apart from their centre, and all around it.
_APART_BLOCK, _BLOCK = 250, 1000
_EMPTY = np.uint64((1 << 64) - 1)
# Where an empty register looks for a full one: the first in its own random order.
_PROBES = np.random.default_rng(11).permuted(np.tile(np.arange(REGISTERS, dtype=np.uint16), (REGISTERS, 1)), axis=1)


def _document_key():
    unnamed = F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit(_UNNAMED - 1)) + _UNNAMED
    return F.coalesce("doc_id", unnamed)


def shingles(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document, sorted, and the bounds of each document."""
    words = block.words(lower=True)
    codes, documents = words.hashes(), words.documents()
    n = max(0, len(words) - width + 1)
    inside = np.flatnonzero(documents[:n] == documents[width - 1:]) if n else np.zeros(0, np.int64)
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    hashes = np.concatenate((gram_hashes(codes, width)[inside],
                             segment_hashes(codes, words.bounds[short], words.bounds[short + 1])))
    documents = np.concatenate((documents[inside], short))
    order = np.argsort(documents, kind="stable")
    hashes, bounds = hashes[order], np.searchsorted(documents[order], np.arange(len(block) + 1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    return hashes[new], np.concatenate(([0], np.cumsum(new)))[bounds]


def sketch(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of each document: leading-zero class and ten mantissa bits."""
    n_docs = len(bounds) - 1
    least = np.full(n_docs * REGISTERS, _EMPTY)
    documents = np.repeat(np.arange(n_docs), np.diff(bounds))
    np.minimum.at(least, documents * REGISTERS + (hashes & np.uint64(REGISTERS - 1)).astype(np.int64),
                  hashes >> np.uint64(8))
    least = least.reshape(n_docs, REGISTERS)
    empty = least == _EMPTY
    # The exponent of a double counts the leading zeros, its top bits are the mantissa.
    packed = (least + np.uint64(1)).astype(np.float64).view(np.uint64) >> np.uint64(42)
    registers = (packed - np.uint64(1023 << 10)).astype(np.uint16)
    for i in np.flatnonzero(empty.any(axis=1) & ~empty.all(axis=1)):
        holes = np.flatnonzero(empty[i])
        donors = np.argmin(empty[i][_PROBES[holes]], axis=1)
        registers[i, holes] = registers[i, _PROBES[holes, donors]]
    return registers


def _profiles(width: int):
    def run(batches):
        for block in blocks(batches, size=SMALL_BLOCK_BYTES):
            hashes, bounds = shingles(block, width)
            first, second = (np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(k)))))[bounds]
                             for k in (0, 77))  # sums that don't depend on order identify a set
            yield pa.record_batch([
                block.rows.column("doc"), pa.array(np.diff(bounds)),
                pa.array(np.diff(first).view(np.int64)), pa.array(np.diff(second).view(np.int64)),
                binaries(list(sketch(hashes, bounds)))], ["doc", "n", "set1", "set2", "registers"])
    return run


def _bands(batches):
    """A key for each band of each node."""
    for batch in batches:
        if batch.num_rows:
            registers = np.stack([np.frombuffer(x.as_buffer(), np.uint16) for x in batch.column("registers")])
            bands = registers[:, :BAND_ROWS * N_BANDS].reshape(-1, BAND_ROWS).astype(np.uint64)
            keys = np.tile(np.arange(N_BANDS, dtype=np.uint64), len(registers))
            for i in range(BAND_ROWS):
                keys = mix(keys * np.uint64(0x10001) + bands[:, i] + np.uint64(1))
            nodes = np.repeat(batch.column("node").to_numpy(), N_BANDS)
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(nodes)], ["band", "node"])


def estimate_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of row pairs of registers, without the expected chance collisions."""
    return (np.mean(a == b, axis=1) - _CHANCE) / (1 - _CHANCE)


def _likely(similarity: float):
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                a, b = (np.stack([np.frombuffer(x.as_buffer(), np.uint16) for x in batch.column(c)])
                        for c in ("registers_a", "registers_b"))
                likely = estimate_similarity(a, b) >= similarity - _MARGIN
                yield batch.select(["a", "b"]).filter(pa.array(likely))
    return run


def _sets(width: int):
    def run(batches):
        for block in blocks(batches, size=SMALL_BLOCK_BYTES):
            hashes, bounds = shingles(block, width)
            yield pa.record_batch([block.rows.column("node"), binaries(np.split(hashes, bounds[1:-1]))],
                                  ["node", "shingles"])
    return run


def _confirmed(similarity: float):
    """Pairs whose full sets are similar enough, compared in whole numbers of hundredths."""
    percent = round(100 * similarity)

    def run(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.concatenate((a, b))
                both.sort()
                common = np.count_nonzero(both[1:] == both[:-1])
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _counts_in_common(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Shingles that each set of ``a`` shares with each set of ``b``."""
    _, columns, counts = np.unique(np.concatenate([*a, *b]), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    rows = np.repeat(np.arange(len(a) + len(b)), [len(x) for x in (*a, *b)])
    useful = counts[columns] > 1
    rows, columns = rows[useful], shared[columns[useful]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common, step = np.zeros((len(a), len(b)), np.float32), 4096
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, step):
        low, high = np.searchsorted(columns, (first, first + step))
        holds = np.zeros((len(a) + len(b), step), np.float32)
        holds[rows[low:high], columns[low:high] - first] = 1
        common += holds[:len(a)] @ holds[len(a):].T
    return common.astype(np.int64)


def _links_between(similarity: float):
    """Links from members apart to the others of a block: one for each component met."""
    percent = round(100 * similarity)

    def run(apart: pa.Table, others: pa.Table) -> pa.Table:
        links = [], []
        if apart.num_rows and others.num_rows:
            a, b = ([np.frombuffer(x.as_buffer(), np.uint64) for x in t.column("shingles").combine_chunks()]
                    for t in (apart, others))
            common = _counts_in_common(a, b)
            union = np.array([len(x) for x in a])[:, None] + np.array([len(x) for x in b]) - common
            (own, mine), (nodes, theirs) = ((t.column("node").to_numpy(), t.column("component").to_numpy())
                                            for t in (apart, others))
            linked = (100 * common >= percent * union) & (mine[:, None] != theirs)
            for i in np.flatnonzero(linked.any(axis=1)):
                at = np.flatnonzero(linked[i])
                at = at[np.unique(theirs[at], return_index=True)[1]]
                links[0].extend([own[i]] * len(at))
                links[1].extend(nodes[at])
        return pa.table([pa.array(x, pa.int64()) for x in links], ["a", "b"])
    return run


class _Stage:
    """Tables written to the shared folder, so that lost executors cost no recomputation."""

    def __init__(self, spark):
        self.spark, self.folder, self.n = spark, new_work_dir(spark, "near-dedup"), 0

    def keep(self, table: DataFrame) -> DataFrame:
        path, self.n = f"{self.folder}/{self.n}", self.n + 1
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)


def connected_components(links: DataFrame, keep) -> DataFrame:
    """The smallest node reachable from each linked node, by alternating stars.

    ``links`` has the long columns a and b; ``keep`` stores a table between
    rounds.  Rounds grow with the logarithm of the longest chain.
    """
    edges = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
        edges = keep(small.union(least.select("a", F.col("least").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """The group of each document: linked documents share at least ``similarity`` of their shingles.

    Words are separated by ASCII white space, ASCII letters lower-cased.  A
    document with fewer than ``width`` words has its whole word sequence as
    its one shingle; without words it has none and links with nothing.
    Returns doc_id, n_shingles and component_id, the smallest doc_id that
    links lead to.  Rows that share a doc_id belong to one group; rows without
    one are grouped like others, and a group of such rows alone has a null
    component_id.  Ids lie below 2^62.  Extra columns are ignored; no rows give
    no rows.
    """
    groups = _groups(docs, width, similarity)
    named = lambda c: F.when(F.col(c) < _UNNAMED, F.col(c))
    return groups.select(named("doc").alias("doc_id"), F.col("n").alias("n_shingles"),
                         named("component").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, width: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """The first document of each near-duplicate group, once, with all its columns."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    kept = _groups(docs, width, similarity).where("doc = component").select("doc").distinct()
    return (docs.select(_document_key().alias("doc"), row).join(kept, "doc", "left_semi")
            .dropDuplicates(["doc"]).select("row.*"))


def _groups(docs: DataFrame, width: int, similarity: float) -> DataFrame:
    """Document key, number of shingles and component of each row."""
    keep = _Stage(docs.sparkSession).keep
    docs = docs.select("text", _document_key().alias("doc"))
    profiles = keep(docs.mapInArrow(
        _profiles(width), "doc long, n long, set1 long, set2 long, registers binary"))
    nodes = keep(profiles.where("n > 0").groupBy("set1", "set2")
                 .agg(F.min("doc").alias("node"), F.first("registers").alias("registers")))
    bands = nodes.select("node", "registers").mapInArrow(_bands, "band long, node long")
    sizes = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = keep(bands.join(sizes, "band"))

    def sets_of(wanted: DataFrame) -> DataFrame:
        """Full shingle sets of the wanted documents."""
        return (docs.join(wanted, "doc").select(F.col("doc").alias("node"), "text")
                .mapInArrow(_sets(width), "node long, shingles binary"))

    def confirm(pairs: DataFrame) -> DataFrame:
        sketches = nodes.select("node", "registers")
        likely = keep(pairs.join(sketches.toDF("a", "registers_a"), "a").join(sketches.toDF("b", "registers_b"), "b")
                      .mapInArrow(_likely(similarity), "a long, b long").distinct())
        sets = keep(sets_of(broadcast_if_small(likely.select(F.explode(F.array("a", "b")).alias("doc")).distinct())))
        return keep(likely.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
                    .mapInArrow(_confirmed(similarity), "a long, b long").distinct())

    # Each bucket's members against the one that shares most buckets.
    degree = members.groupBy("node").agg(F.sum("n").alias("degree"))
    centre = (members.join(degree, "node").groupBy("band")
              .agg(F.max_by("node", F.struct("degree", -F.col("node"))).alias("centre")))
    stars = keep(members.join(centre, "band").where("node != centre").select("centre", "node").distinct())
    same_id = profiles.where("n > 0").join(nodes.select("set1", "set2", "node"), ["set1", "set2"])
    repeated = (same_id.groupBy("doc").agg(F.min("node").alias("a"), F.max("node").alias("b"))
                .where("a != b").select("a", "b"))
    links = keep(confirm(stars.toDF("a", "b")).union(repeated))
    groups = connected_components(links, keep)
    # Members that their centre doesn't reach, against all others around it.
    around = stars.select("centre", "node").union(stars.select("centre", F.col("centre").alias("node"))).distinct()
    around = keep(around.join(groups, "node", "left").select(
        "centre", "node", F.coalesce("component", "node").alias("component")))
    home = broadcast_if_small(around.where("node = centre").select("centre", F.col("component").alias("home")))
    sizes = (around.join(home, "centre").groupBy("centre", "home")
             .agg(F.count("*").alias("n"), F.count_if(F.col("component") != F.col("home")).alias("n_apart"))
             .where("n_apart > 0 and n > 2"))
    around = around.join(broadcast_if_small(keep(sizes)), "centre")
    wanted = broadcast_if_small(around.select(F.col("node").alias("doc")).distinct())
    around = keep(around.join(sets_of(wanted), "node"))
    apart_blocks, blocks_ = (F.floor(1 + F.col(c) / size) for c, size in (("n_apart", _APART_BLOCK), ("n", _BLOCK)))
    own = lambda n: F.pmod(F.xxhash64("node"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    apart = (around.where("component != home").withColumn("i", own(apart_blocks)).withColumn("j", every(blocks_)))
    others = around.withColumn("j", own(blocks_)).withColumn("i", every(apart_blocks))
    more = keep(apart.groupBy("centre", "i", "j").cogroup(others.groupBy("centre", "i", "j"))
                .applyInArrow(_links_between(similarity), "a long, b long"))
    groups = connected_components(links.union(more), keep)
    component = nodes.select("set1", "set2", "node").join(groups, "node", "left").select(
        "set1", "set2", F.coalesce("component", "node").alias("component"))
    return profiles.select("doc", "n", "set1", "set2").join(component, ["set1", "set2"], "left").select(
        "doc", "n", F.coalesce("component", "doc").alias("component"))
