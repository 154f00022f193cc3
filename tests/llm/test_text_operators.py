"""Deduplication, decontamination, sharding and mixing against plain Python."""

import brute
import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from tidewater.llm.decontamination import find_passages, is_contaminated, remove_contaminated
from tidewater.llm.line_dedup import dedup_lines
from tidewater.llm.mixing import count_copies, mix_sources, share_out
from tidewater.llm.near_dedup import keep_one_of_each_group, near_duplicate_groups
from tidewater.llm.passage_dedup import _suspects, dedup_passages
from tidewater.llm.sharding import assign_shards, number_within_shards, record_size


def prose(seed, n):
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("abcdefgh"), 5)) for _ in range(n))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def items(spark, texts):
    long = [t for _, t in texts if t and len(t) > 400]
    words = long[3].split()
    made = [(1, " ".join(words[5:40])), (2, long[5][:90].upper()), (3, "newsletter TODAY"), (4, None), (5, "..."),
            (None, "one"), (6, "same word " * 40), (6, long[7][:200])]
    return spark.createDataFrame(made, "item_id long, text string"), made


def test_lines_stay_in_the_first_document(docs, texts):
    assert rows(dedup_lines(docs)) == sorted(brute.kept_lines(texts), key=str)


def test_passages_stay_where_they_start_first(docs, texts):
    assert rows(dedup_passages(docs)) == sorted(brute.kept_words(texts), key=str)


def test_windows_around_a_common_line_are_spread_over_groups():
    class Repeated:
        @staticmethod
        def test(hashes):
            found, at, counts = np.unique(hashes, return_inverse=True, return_counts=True)
            # Neighbouring windows share an anchor, so only those of many documents count.
            return counts[at] > 50

    line = " ".join(f"licence{i}" for i in range(12))
    texts = [" ".join([*(f"a{i}x{j}" for j in range(15)), line, *(f"b{i}x{j}" for j in range(15))]) for i in range(300)]
    batch = pa.record_batch([pa.array(texts), pa.array(range(300), pa.int64()), pa.array([0] * 300, pa.int32())],
                            ["text", "doc", "version"])
    sizes = [len(keys.as_py()) // 8 for found in _suspects(Repeated, 20, 16)([batch]) for keys in found.column("keys")]
    assert len(sizes) == 16 and max(sizes) < 2 * sum(sizes) / 16


def test_contamination_counts_words_and_items(docs, texts, items):
    found = find_passages(docs, items[0], columns=["doc_id"])
    got = rows(found.select("doc_id", "matches.n_words", "matches.n_hit", "matches.items"))
    assert got == sorted(brute.contamination(texts, items[1]), key=str)
    spans = found.select("matches.n_hit", "matches.spans").collect()
    assert all(r.n_hit == sum(s.length for s in r.spans) for r in spans)


def test_a_large_benchmark_is_searched_in_pieces(docs, texts, items, monkeypatch):
    monkeypatch.setattr("tidewater.llm.decontamination.PIECE_BYTES", 200)
    found = find_passages(docs, items[0], columns=["doc_id"])
    got = rows(found.select("doc_id", "matches.n_words", "matches.n_hit", "matches.items"))
    assert got == sorted(brute.contamination(texts, items[1]), key=str)


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_are_linked_exactly(docs, texts, width):
    assert rows(near_duplicate_groups(docs, width)) == sorted(brute.near_duplicate_groups(texts, width), key=str)


def test_a_chain_of_copies_is_one_group(spark):
    # Each text differs from the next in one word, so the ends are far apart.
    words = [f"w{i}" for i in range(120)]
    chain = []
    for i in range(40):
        words[3 * i] = "new"
        chain.append((i, " ".join(words)))
    got = rows(near_duplicate_groups(spark.createDataFrame(chain, "doc_id long, text string")))
    assert got == sorted(brute.near_duplicate_groups(chain, 5), key=str)


def test_shards_have_nearly_equal_bytes(docs, texts):
    sharded = assign_shards(docs.union(docs.selectExpr("doc_id + 1000", "concat(text, 'x')", "lang", "source", "n_chars")), 3)
    sizes = {r.shard: r.n for r in sharded.groupBy("shard").agg({"n_chars": "count"}).toDF("shard", "n").collect()}
    assert set(sizes) == {0, 1, 2}
    loads = [r[1] for r in sharded.withColumn("size", record_size()).groupBy("shard").sum("size").collect()]
    largest = max(len((t or "").encode()) for _, t in texts)
    assert max(loads) - min(loads) <= 2 * largest
    small = number_within_shards(sharded.selectExpr("doc_id", "crc32(cast(text as binary)) as text_crc32", "shard"))
    for shard, n in sizes.items():
        assert sorted(r.slot for r in small.where(f"shard = {shard}").collect()) == list(range(n))


def test_targets_stop_at_the_cap_and_share_the_rest():
    assert share_out({"a": 100, "b": 100, None: 100}) == {"a": 187.5, "b": 75.0, None: 37.5}
    targets = share_out({"a": 10, "b": 500, "c": 90})
    assert targets["a"] == 30 and targets["b"] == pytest.approx(380) and targets["c"] == pytest.approx(190)
    assert share_out({}) == {} and share_out({"a": 0, "b": 5}) == {"a": 0.0, "b": 5.0}


def test_mix_meets_targets_within_a_document(docs):
    copies = count_copies(docs).collect()
    for source in {r.source for r in copies}:
        mine = [r for r in copies if r.source == source]
        taken = sum(r.size * r.copies for r in mine)
        assert abs(taken - mine[0].target) <= max(r.size for r in mine) / 2 + 1
        assert mine[0].source_size == sum(r.size for r in mine) and max(r.copies for r in mine) <= 3
        assert max(r.copies for r in mine) - min(r.copies for r in mine) <= 1
    assert rows(count_copies(docs.repartition(7))) == sorted(map(tuple, copies), key=str)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in copies)


def test_a_source_of_empty_texts_leaves_the_others_alone(spark, monkeypatch):
    monkeypatch.setattr("tidewater.llm.cuts.SETTLED_ROWS", 20)
    docs = spark.createDataFrame([(i, None if i % 3 else " \n", "empty") for i in range(90)]
                                 + [(100 + i, "some words " * (1 + i % 5), "full") for i in range(90)],
                                 "doc_id long, text string, source string")
    copies = count_copies(docs).collect()
    assert len(copies) == 180 and {r.copies for r in copies if r.source == "empty"} == {0}
    full = [r for r in copies if r.source == "full"]
    assert abs(sum(r.size * r.copies for r in full) - full[0].target) <= 5


def test_odd_rows_have_defined_results(odd_docs, items):
    n = odd_docs.count()
    assert dedup_lines(odd_docs).count() == dedup_passages(odd_docs).count() == n
    assert count_copies(odd_docs).count() == near_duplicate_groups(odd_docs).count() == n
    sharded = assign_shards(odd_docs, 4)
    assert sharded.count() == n and set(sharded.columns) == set(odd_docs.columns)
    clean = remove_contaminated(odd_docs, items[0])
    assert clean.columns == odd_docs.columns
    assert clean.count() == find_passages(odd_docs, items[0]).where(~is_contaminated()).count() < n
    kept = keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(set(ids) - {None}) == len([i for i in ids if i is not None]) and ids.count(None) >= 2


def test_no_rows_give_no_rows(no_docs, items):
    for result in (dedup_lines(no_docs), dedup_passages(no_docs), find_passages(no_docs, items[0]),
                   near_duplicate_groups(no_docs), keep_one_of_each_group(no_docs), assign_shards(no_docs, 4),
                   count_copies(no_docs), mix_sources(no_docs)):
        assert result.count() == 0


def test_words_of_unnamed_items_are_hit(spark):
    text = prose(77, 40)
    items = spark.createDataFrame([(None, text), (3, text[-120:]), (None, None)], "item_id long, text string")
    documents = spark.createDataFrame([(1, text), (2, "nothing of it")], "doc_id long, text string")
    found = {r.doc_id: r.matches for r in find_passages(documents, items).collect()}
    assert found[1].n_hit == found[1].n_words > 0 and list(found[1]["items"]) == [3] and found[2].n_hit == 0


def test_mix_meets_targets_whatever_texts_are_made_of(spark):
    """Numbers, symbols and prose get very different quality weights."""
    made = {"numbers": lambda i: f"{i} {i * 7} 12 {i % 9}", "prose": lambda i: prose(i, 9), "symbols": lambda i: f"# {i} % &"}
    rows = [(i, make(i), source) for k, (source, make) in enumerate(made.items()) for i in range(k * 10_000, k * 10_000 + 2500)]
    copies = count_copies(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    sources = copies.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
                                           F.max("size").alias("largest")).collect()
    assert len(sources) == 3 and all(abs(r.taken - r.target) <= r.largest for r in sources)
