"""The trie of conversation beginnings that many conversations share.

A node is a distinct sequence of first turns.  Serving or training on a
conversation can reuse whatever an earlier one with the same beginning has
computed; the trie says where conversations part and what sharing saves.

Method: every beginning gets a digest, chained from turn to turn, and a
count-min sketch counts the digests.  An estimate of one proves that a single
conversation has the beginning, and so all longer ones: these tails become
nodes where they are.  Only beginnings that may be shared are shuffled, by
digest, for their exact members.

Each node belongs to its smallest member, so the nodes of a conversation are
the lower end of its path.  Sums over a subtree follow from that: every
conversation adds the sums of its own nodes to the beginnings above them, and
no level of the trie waits for another.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.count_min import AtLeast, width_for
from tidewater.session import new_work_dir

DIGEST_BYTES = 16
# Conversations without an id count as one that follows all others.
LAST_ID = (1 << 63) - 1
_ROOT = bytes(DIGEST_BYTES)
_NODE = ("digest binary, conv_id long, depth int, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long")


def prefix_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie, and the node at which each conversation ends.

    Takes ``conv_id`` and ``messages``, an array of (role, text) in order.

    Nodes: conv_id, the smallest member; depth, the number of turns (the root
    has none); parent_conv_id, the parent's conv_id; n_convs, conversations that
    begin so; n_children; n_leaves, childless nodes in the subtree; and
    saved_tokens, summed over the subtree, the code points of each node's last
    text times the members beyond the first.  (conv_id, depth) names a node.
    Ends: conv_id, node_conv_id, depth.

    A null role or text counts as empty, null messages as none; a conversation
    without messages ends at the root.  Of rows that share a conv_id the one
    with most messages counts; rows without one count as one conversation, whose
    id stays null.  Extra columns are ignored; no rows give no nodes.
    """
    spark, folder = conversations.sparkSession, new_work_dir(conversations.sparkSession, "prefix-trie")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    path = F.struct(F.size("chars").alias("turns"), "digests", "chars")
    paths = stored(
        conversations.select(F.coalesce("conv_id", F.lit(LAST_ID)).alias("conv"), "messages")
        .mapInArrow(_paths, "conv long, digests binary, chars array<long>")
        .groupBy("conv").agg(F.max(path).alias("path")).select("conv", "path.*"), "paths")
    root = paths.agg(F.count("*").alias("n_convs"), F.min("conv").alias("owner"), F.max("turns").alias("longest"),
                     F.sum("turns").alias("turns")).first()

    shared = AtLeast(paths.select("digests"), _digest_hashes, 2, width_for(root.turns or 0))
    members = paths.select("conv", "digests").mapInArrow(
        _maybe_shared(shared), "digest binary, conv long, depth int, turns int")
    nodes = members.groupBy("digest").agg(F.count("*").alias("n_convs"), F.min("conv").alias("owner"),
                                          F.max("turns").alias("longest"))
    above = (members.join(nodes, "digest").groupBy("conv")
             .agg(F.array_sort(F.collect_list(F.struct("depth", "n_convs", "owner", "longest"))).alias("above")))
    placed = stored(paths.join(above, "conv", "left"), "placed")

    found = stored(placed.mapInArrow(_nodes(root), _NODE), "nodes")
    totals = (found.where("digest is not null").groupBy("digest")
              .agg(*(F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")),
                   *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens"))))
    named = lambda c: F.nullif(c, F.lit(LAST_ID)).alias(c)
    nodes = found.where("digest is null").union(totals).select(
        named("conv_id"), "depth", named("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens")

    last_node = (F.when(F.col("turns") == 0, F.lit(root.owner))
                 .when(F.size("above") == F.col("turns"), F.element_at("above", -1)["owner"])
                 .otherwise(F.col("conv")))
    ends = placed.select(F.col("conv").alias("conv_id"), last_node.alias("node_conv_id"), F.col("turns").alias("depth"))
    return nodes, ends.select(named("conv_id"), named("node_conv_id"), "depth")


def _paths(batches):
    """The digest of every beginning of a conversation, and the length of each turn's text."""
    for batch in batches:
        digests, chars = [], []
        for messages in batch.column("messages").to_pylist():
            digest, chain = _ROOT, []
            for message in messages or []:
                role, text = (((message or {}).get(k) or "").encode() for k in ("role", "text"))
                digest = hashlib.blake2b(digest + len(role).to_bytes(8) + role + text, digest_size=DIGEST_BYTES).digest()
                chain.append(digest)
            digests.append(b"".join(chain))
            chars.append([len((message or {}).get("text") or "") for message in messages or []])
        yield pa.record_batch([batch.column("conv"), pa.array(digests, pa.binary()), pa.array(chars, pa.list_(pa.int64()))],
                              ["conv", "digests", "chars"])


def _hashes(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, np.uint64)[::DIGEST_BYTES // 8]


def _digest_hashes(batches):
    for batch in batches:
        yield _hashes(b"".join(batch.column("digests").to_pylist()))


def _maybe_shared(shared: AtLeast):
    """Beginnings up to the first that only this conversation can have."""
    def run(batches):
        for batch in batches:
            chains = batch.column("digests").to_pylist()
            maybe = shared.test(_hashes(b"".join(chains)))
            rows, at = [], 0
            for conv, chain in zip(batch.column("conv").to_pylist(), chains):
                turns = len(chain) // DIGEST_BYTES
                alone = np.flatnonzero(~maybe[at:at + turns])
                for d in range(alone[0] if len(alone) else turns):
                    rows.append((chain[d * DIGEST_BYTES:(d + 1) * DIGEST_BYTES], conv, d + 1, turns))
                at += turns
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int32(), pa.int32()))],
                                  ["digest", "conv", "depth", "turns"])
    return run


def _nodes(root):
    """Finished nodes of tails (digest null), and what each conversation adds to the nodes above."""
    def run(batches):
        for batch in batches:
            rows = []
            for conv, digests, chars, above in zip(*(batch.column(c).to_pylist() for c in ("conv", "digests", "chars", "above"))):
                above = [{"n_convs": root.n_convs, "owner": root.owner, "longest": root.longest}, *(above or [])]
                turns, n_shared = len(chars), len(above)
                own = next((d for d, node in enumerate(above) if node["owner"] == conv), n_shared)
                if own > turns:
                    continue  # smaller conversations have all of its nodes
                owner = lambda d: above[d]["owner"] if d < n_shared else conv
                for d in range(n_shared, turns + 1):
                    rows.append((None, conv, d, owner(d - 1), 1, int(d < turns), 1, 0))
                # From here on up: leaves and savings of this conversation's nodes.
                leaves, saved = int(turns >= n_shared), 0
                for d in range(n_shared - 1, -1, -1):
                    mine = d >= own
                    if mine:
                        leaves += above[d]["longest"] == d
                        saved += (above[d]["n_convs"] - 1) * chars[d - 1] if d else 0
                    named = (conv, d, owner(d - 1) if d else None, above[d]["n_convs"]) if mine else (None,) * 4
                    rows.append((digests[(d - 1) * DIGEST_BYTES:d * DIGEST_BYTES] if d else _ROOT, *named,
                                 int(own <= d + 1 <= turns), leaves, saved))
            columns = list(zip(*rows)) or [[]] * 8
            types = [pa.binary(), pa.int64(), pa.int32(), *[pa.int64()] * 5]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], [x.split()[0] for x in _NODE.split(", ")])
    return run
