"""Find benchmark passages in training documents and remove those affected.

Method: every task sorts the suffixes of its documents' words into suffix
arrays, one for each shard of text, and binary-searches each suffix of the
benchmark items in them.  The ranges found give all places where a passage
occurs word for word; neighbouring places merge into the longest matches.
Documents never move: only the benchmark travels, in pieces of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrow_text import ALPHANUMERIC, Block, blocks, segment_hashes, text_bytes
from tidewater.llm.sketches import text_size
from tidewater.session import new_work_dir

WINDOW = 13
# Benchmark text sent to the tasks at once; more takes further passes.
PIECE_BYTES = 16 << 20
# Text bytes of one suffix array.
SHARD_BYTES = 4 << 20
# Suffixes are ordered by this many words, in steps of four 16-bit word codes.
_STEPS = (0, 4, 8, 12)
# Stands for the id of items that have none.
_UNNAMED = -(1 << 63)
MATCHES = ("struct<n_words: long, n_hit: long, items: array<long>, "
           "spans: array<struct<start: long, length: long>>>")


class _Sequence:
    """All words of a block in one line, with a mark that matches nothing between documents."""

    def __init__(self, block: Block):
        words = block.words(lower=True, alphabet=ALPHANUMERIC)
        self.counts = words.counts
        self.bounds = words.bounds + np.arange(len(block) + 1)
        self.hashes = np.zeros(self.bounds[-1] + 16, np.uint64)
        self.hashes[np.arange(len(words)) + words.documents()] = words.hashes()
        codes = np.where(self.hashes > 0, np.maximum(self.hashes >> np.uint64(48), np.uint64(1)), np.uint64(0))
        codes = np.append(codes, np.zeros(16, np.uint64))
        n = len(self.hashes)
        self.quads = (codes[:n] << np.uint64(48) | codes[1:n + 1] << np.uint64(32)
                      | codes[2:n + 2] << np.uint64(16) | codes[3:n + 3])


def suffix_array(quads: np.ndarray, n: int) -> np.ndarray:
    """Positions 0 to n - 1 in the order of the 16 words that follow; ``quads`` packs four words each."""
    order = np.argsort(quads[:n])
    new = np.ones(n + 1, bool)
    new[1:-1] = np.diff(quads[order]) != 0
    for step in _STEPS[1:]:
        tied = np.flatnonzero(~(new[:-1] & new[1:]))
        if not len(tied):
            break
        group = np.cumsum(new[:-1])[tied]
        members = order[tied]
        keys = quads[np.minimum(members + step, len(quads) - 1)]
        by = np.lexsort((keys, group))
        order[tied] = members[by]
        keys = keys[by]
        new[tied[1:]] |= (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])
    return order


class PassageIndex:
    """The distinct windows of some benchmark items, ready to be searched for."""

    def __init__(self, item_ids: list[int], texts: list[str], width: int):
        column = pa.array(texts, pa.string())
        items = _Sequence(Block(pa.record_batch([column], ["text"]), *text_bytes(column)))
        starts, lengths, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, (a, n) in enumerate(zip(items.bounds[:-1], items.counts)):
            if n:
                at = np.arange(a, a + max(1, n - width + 1))
                starts.append(at)
                lengths.append(np.full(len(at), min(n, width)))
                owners.append(np.full(len(at), item_ids[i], np.int64))
        starts, lengths, owners = map(np.concatenate, (starts, lengths, owners))
        hashes = segment_hashes(items.hashes, starts, starts + lengths)
        order = np.lexsort((hashes, lengths))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(lengths[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])
        first = np.flatnonzero(new)
        chosen = order[first]
        self.lengths, self.hashes = lengths[chosen], hashes[chosen]
        self.items, self.item_bounds = owners[order], np.append(first, len(order))
        self.masks = [_word_mask(self.lengths - step) for step in _STEPS]
        quads = np.append(items.quads, np.zeros(16, np.uint64))
        self.quads = [quads[starts[chosen] + step] & mask for step, mask in zip(_STEPS, self.masks)]

    def _bound(self, quads, array, low, high, upper: bool):
        """First suffix in [low, high) not below (or, if ``upper``, above) each window."""
        low, high = low.copy(), high.copy()
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            at, below, tied = array[middle], np.zeros(len(open_), bool), np.ones(len(open_), bool)
            for step, mask, wanted in zip(_STEPS, self.masks, self.quads):
                found = quads[np.minimum(at + step, len(quads) - 1)] & mask[open_]
                below |= tied & (found < wanted[open_])
                tied &= found == wanted[open_]
            right = below | tied if upper else below
            low[open_[right]] = middle[right] + 1
            high[open_[~right]] = middle[~right]
            open_ = open_[low[open_] < high[open_]]
        return low

    def find(self, words: _Sequence) -> tuple[np.ndarray, np.ndarray]:
        """Every (window, place) where a window occurs in the sequence."""
        n = int(words.bounds[-1])
        array = suffix_array(words.quads, n)
        leading = words.quads[array]
        low = np.searchsorted(leading, self.quads[0])
        high = np.searchsorted(leading, self.quads[0] | ~self.masks[0], "right")
        first = self._bound(words.quads, array, low, high, upper=False)
        last = self._bound(words.quads, array, first, high, upper=True)
        sizes = last - first
        windows = np.repeat(np.arange(len(sizes)), sizes)
        places = array[np.arange(len(windows)) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)]
        same = segment_hashes(words.hashes, places, places + self.lengths[windows]) == self.hashes[windows]
        return windows[same], places[same]


def _word_mask(words: np.ndarray) -> np.ndarray:
    """Mask of the leading ``words`` (0 to 4) 16-bit codes."""
    kept = np.clip(words, 0, 4)
    return np.array([0, 0xFFFF << 48, 0xFFFFFFFF << 32, 0xFFFFFFFFFFFF << 16, 0xFFFFFFFFFFFFFFFF],
                    np.uint64)[kept]


def _lists(values: pa.Array, documents: np.ndarray, n: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(documents, np.arange(n + 1)), pa.int32()), values)


def _earlier(column: pa.StructArray, field: str) -> tuple[np.ndarray, pa.Array]:
    """What earlier passes found: the document of each list element, and the elements."""
    lists = column.field(field)
    return np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten()


def _search(index, columns: list[str], matches: str, again: bool):
    def run(batches):
        for block in blocks(batches, size=SHARD_BYTES):
            words, n_docs = _Sequence(block), len(block)
            windows, places = index.value.find(words)
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, places, 1)
            np.subtract.at(change, places + index.value.lengths[windows], 1)
            pairs = np.unique(np.stack([np.searchsorted(words.bounds, places, "right") - 1, windows]), axis=1)
            sizes = np.diff(index.value.item_bounds)[pairs[1]]
            at = np.arange(sizes.sum()) + np.repeat(index.value.item_bounds[pairs[1]] - np.cumsum(sizes) + sizes, sizes)
            owners, items = np.repeat(pairs[0], sizes), index.value.items[at]
            if again:
                before = block.rows.column(matches)
                docs, found = _earlier(before, "items")
                owners, items = np.concatenate((owners, docs)), np.concatenate((items, found.to_numpy()))
                docs, found = _earlier(before, "spans")
                starts = words.bounds[docs] + found.field("start").to_numpy()
                np.add.at(change, starts, 1)
                np.subtract.at(change, starts + found.field("length").to_numpy(), 1)
            owners, items = np.unique(np.stack([owners, items])[:, items != _UNNAMED], axis=1)
            hit = np.cumsum(change) > 0  # marks between documents are never hit
            edges = np.diff(np.concatenate(([0], hit, [0])).astype(np.int8))
            starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
            docs = np.searchsorted(words.bounds, starts, "right") - 1
            n_hit = np.diff(np.concatenate(([0], np.cumsum(hit)))[words.bounds])
            spans = pa.StructArray.from_arrays(
                [pa.array(starts - words.bounds[docs]), pa.array(ends - starts)], ["start", "length"])
            found = pa.StructArray.from_arrays(
                [pa.array(words.counts.astype(np.int64)), pa.array(n_hit), _lists(pa.array(items), owners, n_docs),
                 _lists(spans, docs, n_docs)], ["n_words", "n_hit", "items", "spans"])
            yield pa.record_batch([*(block.rows.column(c) for c in columns), found], [*columns, matches])
    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, columns: list[str] | None = None,
                  width: int = WINDOW, matches: str = "matches") -> DataFrame:
    """Add to every document what it holds of the benchmark's texts.

    Words are runs of ASCII letters (lower-cased), digits and non-ASCII
    characters.  A passage is ``width`` (at most 16) consecutive words of an
    item, or the whole of a shorter one.  Returns the given ``columns`` of
    ``docs``, by default all, and a struct ``matches``: n_words, n_hit (words
    inside a passage), items (ids of the items met) and spans (start and
    length in words of each longest match).

    Null or empty texts have no words and match nothing; items without words
    are ignored.  The words of items without an id count as hit, but ``items``
    can't name them.  A column named as ``matches`` is replaced.
    """
    if not 1 <= width <= 16:
        raise ValueError("width must be 1 to 16 words")
    columns = [c for c in (docs.columns if columns is None else columns) if c != matches]
    benchmark = benchmark.select(F.coalesce(F.col("item_id").cast("long"), F.lit(_UNNAMED)).alias("item_id"),
                                 "text").dropna()
    n_pieces = 1 + text_size(benchmark) // PIECE_BYTES
    kept = list(dict.fromkeys([*columns, "text"]))
    found = docs.select(kept)
    for k in range(n_pieces):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_pieces)) == k).collect()
        index = docs.sparkSession.sparkContext.broadcast(
            PassageIndex([r.item_id for r in rows], [r.text for r in rows], width))
        out = columns if k == n_pieces - 1 else kept
        schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in out),
                            f"`{matches}` {MATCHES}"])
        found = found.mapInArrow(_search(index, out, matches, again=k > 0), schema)
        if k < n_pieces - 1:  # so that tasks hold one index at a time
            path = new_work_dir(docs.sparkSession, "benchmark-passages")
            found.write.parquet(path)
            found = docs.sparkSession.read.parquet(path)
            index.destroy()
    return found


def is_contaminated(matches: str = "matches", share: int = 20):
    """At least one word in ``share`` lies inside a benchmark passage."""
    n_hit, n_words = F.col(f"{matches}.n_hit"), F.col(f"{matches}.n_words")
    return (n_hit > 0) & (share * n_hit >= n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    matches = "matches"
    while matches in docs.columns:
        matches += "_"
    return find_passages(docs, benchmark, matches=matches).where(~is_contaminated(matches)).drop(matches)
