"""Mine the phrases whose words stand together more often than apart.

Phrases of two to four words are counted level by level.  Frequent words get
numbers, and texts become arrays of word ids with gaps for rare words and
punctuation.  Each task counts its n-grams in a counting quotient filter
(``quotient_filter``); the sorted filters are merged part by part, and n-grams
that stay frequent are all that later steps read.  A phrase is counted only
where both of its shorter halves are frequent, since no phrase occurs more often
than its parts.
"""

from __future__ import annotations

from collections import Counter
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.arrow_text import LOWER, Block, binaries, blocks, gram_hashes
from tidewater.llm.count_min import AtLeast, width_for
from tidewater.llm.quotient_filter import SCHEMA, NgramFilter
from tidewater.session import new_work_dir

MAX_WORDS = 4
UNKNOWN_LANG = "und"
SCORE_SCALE = 2_000_000
# Words that one pass over the texts can number: 12 bytes for each go to every task.
WORDS_AT_ONCE = 1 << 22
# Occurrences that a task gathers before it counts them, and those that one merging step may meet.
_GATHER = _PART = 1_000_000
_SALTS = 64
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = True
_INSIDE = ~_BREAKS
_INSIDE[[0x20, 0x09]] = False


class _Tokens:
    """Words of a block: a hash of language and word, and whether a new piece of text begins."""

    def __init__(self, block: Block):
        self.words = words = block.words(lower=True, alphabet=_INSIDE)
        languages = [UNKNOWN_LANG if x is None else x for x in block.rows.column("lang").to_pylist()]
        codes = {x: int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in set(languages)}
        self.languages, self.documents = languages, words.documents()
        self.hashes = words.hashes() ^ np.array([codes[x] for x in languages], np.uint64)[self.documents]
        breaks = np.concatenate(([0], np.cumsum(_BREAKS[block.data])))[words.starts]
        self.new_piece = np.ones(len(words), bool)
        self.new_piece[1:] = (np.diff(breaks) != 0) | (np.diff(self.documents) != 0)

    def spelled(self, which: np.ndarray) -> pa.Array:
        """The chosen words as strings."""
        starts, lengths = self.words.starts[which], (self.words.ends - self.words.starts)[which]
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        at = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
        data = LOWER[self.words.block.data[at]]
        return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def mine_phrases(docs: DataFrame, min_count: int = 30, top: int | None = 2000) -> DataFrame:
    """The phrases of each language that are bound most closely, best first.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line
    ends; words are separated by spaces and tabs, and phrases lie within a piece.
    A phrase that occurs ``a`` >= ``min_count`` times is as close as its weakest
    joint: cut in two parts that occur ``l`` and ``r`` times, it scores
    2,000,000 a / (l + r), rounded down, for the cut with the lowest score (the
    earliest of equal ones).  Phrases that are mostly part of one longer phrase (at
    least 80% as frequent) are left out.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score,
    the ``top`` best of each language (None: all).  Equal scores are ranked by
    ``a``, then by phrase.  A null text is empty, a null lang is ``und``; repeated
    rows count as often as they occur.  Extra columns are ignored; no rows give none.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "phrases")
    docs = docs.select("text", "lang")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counted = (docs.mapInArrow(_count_words, "lang string, word string, hash long, a long")
               .groupBy("lang", "word", "hash").agg(F.sum("a").alias("a")))
    words = stored(counted.where(F.col("word").isNull() | (F.col("a") >= min_count))
                   .withColumn("bucket", F.pmod("hash", F.lit(_SALTS)))
                   .withColumn("id", F.row_number().over(Window.partitionBy("bucket").orderBy(F.col("word").isNull(), "hash"))
                               * _SALTS + F.col("bucket")), "words")
    languages, words = words.where("word IS NULL").select("lang", F.col("a").alias("n")), words.where("word IS NOT NULL")
    size = words.agg(F.count("*").alias("words"), F.max("id").alias("id"), F.sum("a").alias("a")).first()
    grams = words.select(F.array(F.col("id").cast("long")).alias("ids"), "a")

    ids = _number_words(docs, words, size.words, stored)
    shorter = None
    for n in range(2, MAX_WORDS + 1):
        layout = NgramFilter(n, int(size.id or 1).bit_length(), int((size.a or 0) // _PART).bit_length())
        frequent = stored(ids.mapInArrow(_count_ngrams(layout, shorter), SCHEMA).groupBy("part")
                          .applyInArrow(_merge(layout, min_count), "ids array<long>, a long"), f"phrases-{n}")
        grams = grams.union(frequent)
        if n < MAX_WORDS:
            shorter = AtLeast(frequent, _id_hashes, 1, width_for(frequent.count()))
    return _best(_score(grams), words, languages, top)


def _count_words(batches):
    """Count words over many blocks at once; the row without a word has all words of a language."""
    def pack(parts):
        languages, words, hashes, counts = zip(*parts)
        found, first, at = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        totals = np.zeros(len(found), np.int64)
        np.add.at(totals, at, np.concatenate(counts))
        take = lambda columns: pa.concat_arrays(columns).take(pa.array(first))
        yield pa.record_batch([take(languages), take(words), pa.array(found.view(np.int64)), pa.array(totals)],
                              ["lang", "word", "hash", "a"])

    parts, gathered, totals = [], 0, Counter()
    for block in blocks(batches):
        tokens = _Tokens(block)
        found, first, counts = np.unique(tokens.hashes, return_index=True, return_counts=True)
        languages = np.array(tokens.languages, object)[tokens.documents[first]]
        parts.append((pa.array(languages, pa.string()), tokens.spelled(first), found, counts))
        gathered += len(found)
        for lang, n in zip(tokens.languages, tokens.words.counts.tolist()):
            totals[lang] += n
        if gathered >= _GATHER:
            yield from pack(parts)
            parts, gathered = [], 0
    if gathered:
        yield from pack(parts)
    yield pa.record_batch([pa.array(totals, pa.string()), pa.nulls(len(totals), pa.string()),
                           pa.array([0] * len(totals), pa.int64()), pa.array(totals.values(), pa.int64())],
                          ["lang", "word", "hash", "a"])


def _number_words(docs: DataFrame, words: DataFrame, n_words: int, stored) -> DataFrame:
    """Each block of texts as an array of word ids, 0 where a phrase can't go on.

    A vocabulary too large for one task is looked up slice by slice.
    """
    n_slices = max(1, -(-n_words // WORDS_AT_ONCE))
    for i in range(n_slices):
        table = words.where(F.pmod(F.shiftright("hash", 8), F.lit(n_slices)) == i).select("hash", "id").toArrow()
        hashes = table["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        known = docs.sparkSession.sparkContext.broadcast((hashes[order], table["id"].to_numpy()[order].astype(np.uint32)))
        last = i == n_slices - 1
        rows = docs if i else docs.withColumn("ids", F.lit(None).cast("binary"))
        docs = stored(rows.mapInArrow(_look_up(known, last), "ids binary" if last else "text string, lang string, ids binary"),
                      f"ids-{i}")
    return docs


def _look_up(known, last: bool):
    def run(batches):
        hashes, ids = known.value
        for block in blocks(batches):
            tokens = _Tokens(block)
            found = np.zeros(len(tokens.hashes), np.uint32)
            if len(hashes):
                at = np.minimum(np.searchsorted(hashes, tokens.hashes), len(hashes) - 1)
                found = np.where(hashes[at] == tokens.hashes, ids[at], np.uint32(0))
            before = [np.frombuffer(x, np.uint32) for x in block.rows.column("ids").to_pylist() if x]
            if before:
                found = np.maximum(found, np.concatenate(before))
            if not last:
                own = np.split(found, tokens.words.bounds[1:-1])
                yield pa.record_batch([block.rows.column("text"), block.rows.column("lang"), binaries(own)],
                                      ["text", "lang", "ids"])
                continue
            # A gap before each piece and in place of rare words; one gap is enough.
            spread = np.zeros(len(found) + int(tokens.new_piece.sum()), np.uint32)
            spread[np.arange(len(found)) + np.cumsum(tokens.new_piece)] = found
            needed = spread != 0
            needed[1:] |= spread[:-1] != 0
            yield pa.record_batch([binaries([spread[needed]])], ["ids"])
    return run


def _count_ngrams(layout: NgramFilter, shorter: AtLeast | None):
    """Partial filters of the n-grams whose first and last n - 1 words are frequent together."""
    n = layout.n

    def pack(parts):
        words = [np.concatenate(x) for x in zip(*parts)]
        yield layout.encode(*layout.count(*layout.permute(words)))

    def run(batches):
        parts, gathered = [], 0
        for batch in batches:
            for ids in batch.column("ids").to_pylist():
                ids = np.frombuffer(ids, np.uint32)
                if len(ids) < n:
                    continue
                whole = np.lib.stride_tricks.sliding_window_view(ids != 0, n).all(axis=1)
                if shorter:
                    known = np.zeros(len(ids) - n + 2, bool)
                    maybe = np.flatnonzero(np.append(whole, False) | np.append(False, whole))
                    known[maybe] = shorter.test(gram_hashes(ids.astype(np.uint64), n - 1)[maybe])
                    whole &= known[:-1] & known[1:]
                at = np.flatnonzero(whole)
                parts.append([ids[at + i] for i in range(n)])
                gathered += len(at)
                if gathered >= _GATHER:
                    yield from pack(parts)
                    parts, gathered = [], 0
        if gathered:
            yield from pack(parts)
    return run


def _merge(layout: NgramFilter, min_count: int):
    """Add up one part's filters and give back the n-grams that are frequent."""
    def run(group: pa.Table) -> pa.Table:
        decoded = [layout.decode(*row.values()) for row in group.to_pylist()]
        left, right, counts = layout.count(*(np.concatenate(x) for x in zip(*decoded)))
        often = counts >= min_count
        words = layout.restore(left[often], right[often])
        flat = np.stack(words, axis=1).astype(np.int64).ravel()
        offsets = np.arange(0, len(flat) + 1, layout.n, dtype=np.int32)
        return pa.table([pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)), pa.array(counts[often])], ["ids", "a"])
    return run


def _id_hashes(batches):
    for batch in batches:
        if batch.num_rows:
            ids = batch.column("ids").flatten().to_numpy().astype(np.uint64)
            n = len(ids) // batch.num_rows
            yield gram_hashes(ids, n)[::n]


def _score(grams: DataFrame) -> DataFrame:
    """Phrases with the counts of their weakest joint, without those that a longer one covers."""
    part = lambda name, count: grams.select(F.col("ids").alias(name), F.col("a").alias(count))
    size = F.size("ids")
    phrases = grams.where(size > 1)
    exact = lambda c: F.col(c).cast("decimal(20,0)")  # products may pass 64 bits
    joints = (phrases.select("ids", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
              .withColumn("first", F.slice("ids", 1, F.col("k"))).withColumn("rest", F.slice("ids", F.col("k") + 1, size))
              .join(part("first", "l"), "first").join(part("rest", "r"), "rest")
              .withColumn("score", F.expr(f"({SCORE_SCALE} * CAST(a AS DECIMAL(20,0))) DIV (CAST(l AS DECIMAL(20,0)) + r)")))
    weakest = joints.groupBy("ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("joint"))
    covered = (phrases.where(size > 2)
               .select(F.explode(F.array(F.slice("ids", 1, size - 1), F.slice("ids", 2, size - 1))).alias("ids"), "a")
               .groupBy("ids").agg(F.max("a").alias("longer")))
    return (weakest.join(covered, "ids", "left")
            .where(F.col("longer").isNull() | (5 * exact("longer") < 4 * exact("a")))
            .select("ids", "a", "joint.l", "joint.r", "joint.score"))


def _best(scored: DataFrame, words: DataFrame, languages: DataFrame, top: int | None) -> DataFrame:
    """Rank phrases within their language and spell them."""
    named = (scored.withColumn("id", F.col("ids")[0]).join(words.select("id", "lang"), "id").drop("id"))
    order = [F.desc("score"), F.desc("a")]
    if top:
        # Best of each share of a language first, so that none is sorted by one task; ties stay in.
        named = named.withColumn("salt", F.pmod(F.hash("ids"), F.lit(_SALTS)))
        for keys in (["lang", "salt"], ["lang"]):
            named = named.withColumn("best", F.rank().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("best") <= top)
    spelled = (named.select("lang", "ids", "a", "l", "r", "score", F.posexplode("ids").alias("place", "id"))
               .join(words.select("id", "word"), "id").groupBy("lang", "ids", "a", "l", "r", "score")
               .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
               .withColumn("phrase", F.array_join(F.transform("words", lambda w: w["word"]), " ")))
    ranked = spelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long"))
    return (ranked.where(F.col("rank") <= top if top else F.lit(True)).join(languages, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
