"""Cut passages that an earlier place of the corpus already holds.

A passage is any run of ``width`` consecutive words.  Method: a count-min
sketch, merged from the tasks' partial sketches, overestimates how often each
window occurs; a second pass groups exactly the windows estimated to occur
more than once, so none is lost and single ones stay where they are.

A window is counted under its anchor, the run of ``width // 2`` words with the
smallest hash inside it.  Equal windows have equal anchors, so an anchor's
count bounds the count of each of its windows from above, and neighbouring
windows share anchors, which keeps sketch and shuffle small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrow_text import Block, binaries, blocks, gram_hashes
from tidewater.llm.count_min import AtLeast, width_for
from tidewater.llm.line_dedup import LAST_ID
from tidewater.llm.sketches import text_size

# Suspected windows that a task gathers, reduced to the first of each, before it sends them.
_GATHER = 2_000_000
# Text bytes for each group of windows that one task compares.
_GROUP_TEXT_BYTES = 80 << 20
_PLACE_BITS = 28


class Windows:
    """All windows of a block that lie within one document."""

    def __init__(self, block: Block, width: int):
        self.words = words = block.words()
        codes = words.hashes()
        n = max(0, len(words) - width + 1)
        documents = words.documents()
        inside = np.flatnonzero(documents[:n] == documents[width - 1:]) if n else np.zeros(0, np.int64)
        self.first_words = inside
        self.documents = documents[inside]
        self.places = inside - words.bounds[self.documents]
        self._codes, self._width = codes, width
        grams = gram_hashes(codes, width // 2)
        self.anchor_at = _sliding_argmin(grams, width - width // 2 + 1)[inside] if n else inside
        self.anchors = grams[self.anchor_at]

    def hashes(self, seed: int) -> np.ndarray:
        return gram_hashes(self._codes, self._width, seed)[self.first_words]

    def anchor_instances(self) -> np.ndarray:
        """Each place chosen as an anchor, once."""
        new = np.ones(len(self.anchors), bool)
        new[1:] = (np.diff(self.anchor_at) != 0) | (np.diff(self.documents) != 0)
        return self.anchors[new]


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the leftmost smallest value in each run of ``width`` values."""
    places = np.arange(len(values), dtype=np.uint64)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    best, reach = (values & ~low) | places, 1
    while reach < width:
        step = min(reach, width - reach)
        best = np.minimum(best[:len(best) - step], best[step:])
        reach += step
    return (best & low).astype(np.int64)


def dedup_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """Remove every word covered by a window of words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id`` or before it in the
    same one; windows are judged on the input.  Words are separated by ASCII
    white space and compared as they are.  Returns doc_id, text (the words
    kept, joined by one space), n_words and n_removed.

    A null or empty text has no words and comes back empty.  Rows that share a
    doc_id but not a text are separate documents in the order of a text hash;
    repeated rows are one document and get the same result.  Rows without
    doc_id come last.  Extra columns are ignored; no rows give no rows.
    """
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc"),
                       F.hash("text").alias("version"))
    size = text_size(docs)
    repeated = AtLeast(docs.select("text"), lambda batches: _anchors(batches, width), 2, width_for(size // 24))
    n_groups = 1 + size // _GROUP_TEXT_BYTES
    suspects = docs.select("text", "doc", "version").mapInArrow(
        _suspects(repeated, width, n_groups),
        "part int, keys binary, checks binary, owners binary, places binary, docs binary, versions binary")
    firsts = (suspects.groupBy("part").applyInArrow(_first_places, "doc long, version int, places binary")
              .groupBy("doc", "version").agg(F.collect_list("places").alias("firsts")))
    joined = docs.join(firsts, ["doc", "version"], "left").select("doc_id", "text", "firsts")
    return joined.mapInArrow(_cut(repeated, width),
                             "doc_id long, text string, n_words long, n_removed long")


def _anchors(batches, width: int):
    for block in blocks(batches):
        yield Windows(block, width).anchor_instances()


def _first_of_each(keys, checks, order_by) -> np.ndarray:
    """Position of the smallest ``order_by`` value of each distinct (key, check)."""
    order = np.lexsort((order_by, keys))
    k, c = keys[order], checks[order]
    same = k[1:] == k[:-1]
    if np.any(same & (c[1:] != c[:-1])):  # two windows share 64 bits
        order = np.lexsort((order_by, checks, keys))
        k, c = keys[order], checks[order]
        same = k[1:] == k[:-1]
    new = np.ones(len(order), bool)
    new[1:] = ~(same & (c[1:] == c[:-1]))
    return order[new]


def _rank(docs: np.ndarray, versions: np.ndarray) -> np.ndarray:
    """Rank of each document by (doc, version); equal ones share a rank."""
    order = np.lexsort((versions, docs))
    new = np.zeros(len(order), np.uint64)
    new[1:] = (np.diff(docs[order]) != 0) | (np.diff(versions[order]) != 0)
    rank = np.empty(len(order), np.uint64)
    rank[order] = np.cumsum(new)
    return rank


def _suspects(repeated: AtLeast, width: int, n_groups: int):
    """Windows that may repeat, packed by group; of equal ones here only the first."""
    def pack(parts):
        keys, checks, groups, owners, places, docs, versions = (np.concatenate(x) for x in zip(*parts))
        rank = _rank(docs, versions)
        first = _first_of_each(keys, checks, rank[owners] << np.uint64(32) | places)
        first = first[np.lexsort((first, groups[first]))]
        found, cuts = np.unique(groups[first], return_index=True)
        rows = []
        for mine in np.split(first, cuts[1:]):
            used, owner = np.unique(owners[mine], return_inverse=True)
            rows.append((keys[mine], checks[mine], owner.astype(np.uint32), places[mine].astype(np.uint32),
                         docs[used], versions[used]))
        yield pa.record_batch([pa.array(found.astype(np.int32)), *map(binaries, zip(*rows))],
                              ["part", "keys", "checks", "owners", "places", "docs", "versions"])

    def run(batches):
        parts, n, n_docs = [], 0, 0
        for block in blocks(batches):
            windows = Windows(block, width)
            keep = repeated.test(windows.anchors)
            if keep.any():
                keys = windows.hashes(0)[keep]
                # By the window, not its anchor: a common anchor may stand in ever new windows.
                parts.append((keys, windows.hashes(1)[keep].astype(np.uint32),
                              (keys >> np.uint64(33)) % np.uint64(n_groups),
                              windows.documents[keep] + n_docs, windows.places[keep].astype(np.uint64),
                              block.column("doc"), block.column("version")))
                n += int(keep.sum())
                n_docs += len(block)
            if n >= _GATHER:
                yield from pack(parts)
                parts, n, n_docs = [], 0, 0
        if n:
            yield from pack(parts)
    return run


def _first_places(group: pa.Table) -> pa.Table:
    """Where in the corpus each window of the group starts first."""
    def column(name, dtype):
        return [np.frombuffer(x.as_buffer(), dtype) for chunk in group.column(name).chunks for x in chunk]

    docs, versions = column("docs", np.int64), column("versions", np.int32)
    shift = np.concatenate(([0], np.cumsum([len(x) for x in docs])))
    owners = np.concatenate([x + np.int64(s) for x, s in zip(column("owners", np.uint32), shift)])
    docs, versions = np.concatenate(docs), np.concatenate(versions)
    rank = _rank(docs, versions)
    at = rank[owners] << np.uint64(32) | np.concatenate(column("places", np.uint32))
    first = at[_first_of_each(np.concatenate(column("keys", np.uint64)),
                              np.concatenate(column("checks", np.uint32)), at)]
    first.sort()
    found, cuts = np.unique(first >> np.uint64(32), return_index=True)
    _, example = np.unique(rank, return_index=True)
    example = example[found.astype(np.int64)]
    places = np.split((first & np.uint64(0xFFFFFFFF)).astype(np.uint32), cuts[1:])
    return pa.table([pa.array(docs[example]), pa.array(versions[example]), binaries(places)],
                    ["doc", "version", "places"])


def _cut(repeated: AtLeast, width: int):
    """Remove the words of suspected windows that don't start here first."""
    def run(batches):
        for block in blocks(batches):
            windows = Windows(block, width)
            words = windows.words
            later = repeated.test(windows.anchors)
            cuts = np.searchsorted(windows.documents, np.arange(len(block) + 1))
            firsts = block.rows.column("firsts")
            for i in np.flatnonzero(np.diff(cuts)):
                own = firsts[int(i)].values
                if own is not None and len(own):
                    own = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in own])
                    later[cuts[i] + own] = False  # windows lie at every place up to the last
            cover = np.zeros(len(words) + 1, np.int64)
            starts = windows.first_words[later]
            cover[starts] += 1
            np.subtract.at(cover, starts + width, 1)
            removed = np.cumsum(cover[:-1]) > 0
            n_removed = np.diff(np.concatenate(([0], np.cumsum(removed)))[words.bounds])
            yield pa.record_batch([
                block.rows.column("doc_id"), _join_words(words, ~removed),
                pa.array(words.counts.astype(np.int64)), pa.array(n_removed.astype(np.int64))],
                ["doc_id", "text", "n_words", "n_removed"])
    return run


def _join_words(words, keep: np.ndarray) -> pa.Array:
    """The kept words of each document, joined by single spaces."""
    data = words.block.data
    starts, ends = words.starts[keep], words.ends[keep]
    kept = np.concatenate(([0], np.cumsum(keep)))[words.bounds]
    # Copy each word and one byte after it, then make that byte a space.
    lengths = ends - starts + 1
    after = np.concatenate(([0], np.cumsum(lengths)))
    source = np.repeat(starts - after[:-1], lengths) + np.arange(after[-1])
    joined = np.append(data, np.uint8(0x20))[source]
    joined[after[1:] - 1] = 0x20
    joined, bounds = joined.tobytes(), after[kept]
    return pa.array([joined[a:max(a, b - 1)] for a, b in zip(bounds[:-1], bounds[1:])],
                    pa.binary()).cast(pa.string())
