"""Drop lines that an earlier document already holds.

Method: two Bloom filters, one for line hashes seen in a document and one for
those seen again.  Lines outside the second filter are unique and never move.
Only suspected repeats are shuffled, where their exact keys are confirmed and
the first document that holds each is chosen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrow_text import WHITESPACE, Block, blocks, byte_codes, segment_hashes
from tidewater.llm.sketches import RepeatFilter, repeat_filter, sketch_size, text_size

# Documents without an id come after all others.
LAST_ID = (1 << 63) - 1


class Lines:
    """The lines of a block's documents and the byte range of each one's key."""

    def __init__(self, block: Block, min_chars: int):
        data, offsets = block.data, block.offsets
        breaks = np.flatnonzero(data == 0x0A)
        self.starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)), kind="stable")
        self.ends = np.sort(np.concatenate((breaks, offsets[1:])), kind="stable")
        self.counts = 1 + np.diff(np.searchsorted(breaks, offsets))
        self.bounds = np.concatenate(([0], np.cumsum(self.counts)))
        self.documents = np.repeat(np.arange(len(block)), self.counts)
        solid = np.flatnonzero(~WHITESPACE[data])
        first, last = np.searchsorted(solid, self.starts), np.searchsorted(solid, self.ends)
        full = np.flatnonzero(first < last)
        starts, ends = solid[first[full]], solid[last[full] - 1] + 1
        characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        long = characters[ends] - characters[starts] >= min_chars
        self.block, self.keyed, self.key_starts, self.key_ends = block, full[long], starts[long], ends[long]

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Hash of every key long enough to count, for the lines in ``keyed``."""
        return segment_hashes(byte_codes(self.block.data, lower=True, seed=seed),
                              self.key_starts, self.key_ends, seed)

    def once_per_document(self, hashes: np.ndarray) -> np.ndarray:
        """Positions in ``keyed`` of the first line of each key in each document."""
        documents = self.documents[self.keyed]
        order = np.lexsort((hashes, documents))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(documents[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])
        return order[new]


def dedup_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Keep each repeated line only in the document with the smallest ``doc_id``.

    A line's key is the line without surrounding white space, ASCII letters
    lower-cased.  Keys of at least ``min_chars`` characters that two documents
    hold lose their lines everywhere but in the first of them; all other lines
    stay.  Returns doc_id, text (the lines kept), n_lines and n_dropped.

    A null or empty text is one empty line and comes back empty.  Rows that
    share a doc_id are the same document; rows without one count together as
    the last.  Extra columns are ignored; no rows give no rows.
    """
    docs = docs.select("doc_id", "text")
    seen_twice = repeat_filter(docs, lambda batches: _document_keys(batches, min_chars),
                               sketch_size(text_size(docs) // 48))
    owners = (docs.mapInArrow(_suspects(seen_twice, min_chars), "key long, check long, doc long")
              .groupBy("key", "check").agg(F.min("doc").alias("doc"))
              .groupBy("doc").agg(F.collect_list("key").alias("owned")))
    joined = (docs.withColumn("doc", F.coalesce("doc_id", F.lit(LAST_ID)))
              .join(owners, "doc", "left").select("doc_id", "text", "owned"))
    return joined.mapInArrow(_keep(seen_twice, min_chars),
                             "doc_id long, text string, n_lines long, n_dropped long")


def _document_keys(batches, min_chars: int):
    for block in blocks(batches):
        lines = Lines(block, min_chars)
        hashes = lines.hashes()
        yield hashes[lines.once_per_document(hashes)]


def _suspects(seen_twice: RepeatFilter, min_chars: int):
    """Exact keys (128 bits) of suspected repeats, once for each document."""
    def run(batches):
        for block in blocks(batches):
            lines = Lines(block, min_chars)
            hashes = lines.hashes()
            chosen = lines.once_per_document(hashes)
            chosen = chosen[seen_twice.maybe_repeated(hashes[chosen])]
            ids = np.array([LAST_ID if x is None else x for x in block.rows.column("doc_id").to_pylist()], np.int64)
            yield pa.record_batch([
                pa.array(hashes[chosen].view(np.int64)), pa.array(lines.hashes(1)[chosen].view(np.int64)),
                pa.array(ids[lines.documents[lines.keyed[chosen]]])], ["key", "check", "doc"])
    return run


def _keep(seen_twice: RepeatFilter, min_chars: int):
    """Drop suspected lines that the document doesn't own."""
    def run(batches):
        for block in blocks(batches):
            lines = Lines(block, min_chars)
            hashes = lines.hashes()
            suspect = np.flatnonzero(seen_twice.maybe_repeated(hashes))
            document = lines.documents[lines.keyed[suspect]]
            cuts = np.searchsorted(document, np.arange(len(block) + 1))
            dropped = np.zeros(len(lines.starts), bool)
            owned = block.rows.column("owned")
            for i in np.flatnonzero(np.diff(cuts)):
                mine = suspect[cuts[i]:cuts[i + 1]]
                keys = owned[int(i)].values
                own = np.zeros(0, np.uint64) if keys is None else keys.to_numpy().view(np.uint64)
                dropped[lines.keyed[mine[~np.isin(hashes[mine], own)]]] = True
            n_dropped = np.add.reduceat(dropped, lines.bounds[:-1], dtype=np.int64)
            data, texts = block.data.tobytes(), []
            for i, n in enumerate(n_dropped):
                if n:
                    kept = np.flatnonzero(~dropped[lines.bounds[i]:lines.bounds[i + 1]]) + lines.bounds[i]
                    texts.append(b"\n".join(data[lines.starts[k]:lines.ends[k]] for k in kept))
                else:
                    texts.append(data[block.offsets[i]:block.offsets[i + 1]])
            yield pa.record_batch([
                block.rows.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()),
                pa.array(lines.counts.astype(np.int64)), pa.array(n_dropped)],
                ["doc_id", "text", "n_lines", "n_dropped"])
    return run
