"""Learned operators by held-out accuracy and recall; revisit resolution case by case."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest

from tidewater.llm.neighbours import Router, learn_partitions, nearest
from tidewater.llm.quality import keep_good, quality_score, train_quality
from tidewater.llm.url_filter import context_counts, judge_urls
from tidewater.llm.warc import resolve_revisits


def test_quality_is_learnt_from_labels(spark):
    # Made-up good prose and made-up junk: shouting, symbols, repetition.
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("aeinorst") for _ in range(draw.randint(2, 7)))
    junk = [lambda: word().upper() + "!!", lambda: word() + "###", lambda: "| " + word()]
    texts = [" ".join(draw.choice(junk[i % 3:i % 3 + 1] if i % 4 == 0 else [word])() for _ in range(draw.randint(5, 90)))
             for i in range(800)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, ""), (902, "Plain " * 30_000)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(400)] + [(3, 0, 0), (None, 1, 0), (5, None, 0)],
                                   "doc_id long, quality int, toxic int")
    scores = {r.doc_id: r.score for r in docs.select(
        "doc_id", quality_score(train_quality(docs, labels), spark).alias("score")).collect()}
    right = np.mean([(scores[i] >= 0.7) == (i % 4 > 0) for i in range(400, 800)])
    assert right > 0.97 and scores[900] == scores[901] and all(0 <= s <= 1 for s in scores.values())
    assert keep_good(docs, labels).columns == docs.columns
    assert keep_good(docs, labels.where("quality = 1")).count() == docs.count()
    assert keep_good(docs.limit(0), labels).count() == 0


def test_url_rules_and_models(spark):
    # Made-up hosts: what stands below /win/ was always rejected.
    pages = [(i, f"https://{'a' if i % 2 else 'b'}{i % 17}.{'good.org' if i % 4 < 2 else 'other.org'}/"
              f"{'news/item' if i % 2 else 'win/casino'}{i}?q=1") for i in range(1200)]
    odd = [(2000, None), (2001, "no scheme"), (2002, "HTTP://X.Good.ORG"), (2003, "http://good.org/win/a#b"),
           (2004, "http://notgood.org/win/a"), (2004, "http://notgood.org/win/a")]
    judged = judge_urls(spark.createDataFrame(pages + odd, "page_id long, url string"),
                        block=["good.org/win/"], allow=["good.org/"]).collect()
    found = {r.page_id: r for r in judged}
    assert len(judged) == 1206 and (found[2000].host, found[2001].path) == ("", "")
    assert (found[2002].host, found[2002].path, found[2002].rule) == ("x.good.org", "", None)
    assert (found[2003].rule, found[2003].verdict, found[2004].rule) == ("good.org/win/", "block", None)
    free = [found[i] for i in range(1200) if found[i].rule is None]
    assert free and np.mean([(r.verdict == "allow") == (r.page_id % 2 == 1) for r in free]) > 0.95
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), ["a/"], ["b/"]).count() == 0


def test_varied_urls_share_no_context_counts(spark):
    # Made-up URLs of random letters, with hundreds of thousands of different contexts.
    draw = random.Random(3)
    urls = [("".join(draw.choices("abcdefghijklmnopqrstuvwxyz/-", k=40)), i % 3 == 0) for i in range(2000)]
    expected = {label: Counter((order, url[max(0, i - order):i], character)
                               for url, accepted in urls if accepted == label for i in range(len(url))
                               for order in range(6) for character in (None, url[i])) for label in (False, True)}
    wanted = Counter((expected[False][x], expected[True][x]) for x in expected[False].keys() | expected[True].keys())
    counts = context_counts(spark.createDataFrame(urls, "address string, accepted boolean").repartition(3))
    found = counts.groupBy("rejected", "accepted").count().collect()
    assert {(r.rejected, r.accepted): r["count"] for r in found} == wanted


def test_more_parts_read_less_of_grouped_vectors():
    random_ = np.random.default_rng(6)
    data = random_.normal(size=(200, 16))[random_.integers(0, 200, 5000)] + 0.2 * random_.normal(size=(5000, 16))
    few, many = (learn_partitions(data, n).probes / n for n in (32, 200))
    assert many < few


@pytest.mark.parametrize("n, part_rows", [(40, 20_000), (3000, 20_000), (3000, 30)])
def test_neighbours_reach_their_recall(spark, n, part_rows):
    random_ = np.random.default_rng(2)
    data = random_.normal(size=(12, 16))[random_.integers(0, 12, n)] + 0.4 * random_.normal(size=(n, 16))
    data[5:25] = data[4]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    odd = [(n, None), (n + 1, [0.0] * 16), (n + 2, [float("nan")] * 16), (n + 3, [1.0, None] * 8), (n + 4, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id % 20 = 0"), part_rows=part_rows).collect()
    hits = 0
    asked = range(0, n, 20)
    for q in asked:
        exact = np.sqrt(((data - data[q]) ** 2).sum(1))
        exact[q] = np.inf
        want = np.lexsort((np.arange(n), exact))[:10]
        got = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in got] == list(range(1, 11))
        assert all(r.score == pytest.approx(exact[r.vec_id], abs=1e-12) for r in got)
        hits += len({r.vec_id for r in got} & set(want.tolist()))
    assert hits >= 9 * len(asked) and len(found) == 10 * len(asked)
    assert nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_repeated_rows_take_no_neighbours_place(spark):
    rows = [(i, [1.0 + i, 1.0]) for i in range(40)]
    vectors = spark.createDataFrame(rows + rows + [(30, [1.5, 1.0])], "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id = 0").limit(1)).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(30, 0.5), *((i, float(i)) for i in range(1, 10))]


def test_queries_in_small_parts_search_all(spark, monkeypatch):
    by_sign = Router(np.zeros(2), 1.0, [np.array([[1.0, -1.0], [0.0, 0.0]]), np.zeros(2), np.eye(2), np.zeros(2)])
    monkeypatch.setattr("tidewater.llm.neighbours.learn_partitions", lambda *_: by_sign)
    vectors = spark.createDataFrame([(i, [i - 3.5, 1.0]) for i in range(40)], "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id in (0, 20)")).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found if r.query_id == 0] == list(range(1, 11))
    assert len(found) == 20


def test_revisits_take_the_latest_earlier_response(spark):
    # A made-up capture history.
    at = lambda day, second=0: dt.datetime(2024, 1, day, 12, 0, second)
    tag = lambda value: [("ETag", value), ("Content-Length", "9"), ("Age", "1")]
    records = [
        ("a1", "response", "http://www.x.org:80/p/", at(1), 200, tag('"1"'), "first"),
        ("a2", "response", "https://X.org/p#top", at(3), 200, tag('"2"'), "second"),
        ("a3", "response", "http://x.org/p", at(4), 404, [], "gone"),
        ("v1", "revisit", "http://x.org/p", at(2), 304, [("etag", 'W/"1"'), ("content-length", "0"), ("Age", "7")], None),
        ("v2", "revisit", "http://x.org/p", at(3), 304, [("etag", '"1"')], None),
        ("v3", "revisit", "http://x.org/p", at(3, 5), 304, None, None),
        ("v4", "revisit", "http://x.org/p", at(9), 304, [("ETag", '"1"')], None),
        ("v5", "revisit", "http://x.org/P", at(9), 304, [], None),
        ("v6", "revisit", None, None, None, None, None),
    ]
    schema = ("record_id string, record_type string, target_uri string, captured_at timestamp, status int, "
              "headers array<struct<name: string, value: string>>, payload string")
    table = spark.createDataFrame(records, schema)
    found = {r.record_id: r for r in resolve_revisits(table).collect()}
    assert {k: (r.outcome, r.response_id) for k, r in found.items()} == {
        "v1": ("resolved", "a1"), "v2": ("resolved", "a1"), "v3": ("unverified", "a2"),
        "v4": ("changed", None), "v5": ("missing", None), "v6": ("missing", None)}
    assert [tuple(h) for h in found["v1"].headers] == [("Content-Length", "9"), ("etag", 'W/"1"'), ("Age", "7")]
    assert (found["v1"].status, found["v1"].payload_bytes, found["v4"].status) == (200, 5, 304)
    assert resolve_revisits(table.limit(0)).count() == 0
