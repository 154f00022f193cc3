"""Chats, conversation beginnings and phrases against plain Python; all rows are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import phrases
from tidewater.llm.chat_format import escape, fold_events, format_chats, read_loss, read_turns, unescape
from tidewater.llm.count_min import ROWS, _cells, count_min
from tidewater.llm.prefix_trie import prefix_trie
from tidewater.llm.quotient_filter import NgramFilter

EVENTS = "conv_id long, message long, seq long, kind string, role string, text string, at string"


def event(conv, message, seq, kind, text=None, role=None):
    return (conv, message, seq, kind, role, text, "x")


def test_log_folds_into_final_messages(spark):
    log = [
        event(1, 0, 1, "start", role="user"), event(1, 0, 2, "delta", "What is "), event(1, 0, 3, "delta", "sail?"),
        event(1, 0, 9, "edit", "What is a sail?"),
        event(1, 1, 4, "start", role="assistant"), event(1, 1, 5, "delta", "A she"), event(1, 1, 6, "regenerate"),
        event(1, 1, 8, "delta", "cloth."), event(1, 1, 7, "delta", "A "), event(1, 1, 7, "delta", "A "),
        event(2, 0, None, "delta", None), event(2, None, 3, "other", "unheard"), event(None, 5, 0, "delta", "no id"),
    ]
    random.Random(3).shuffle(log)
    rows = fold_events(spark.createDataFrame(log, EVENTS)).collect()
    found = {(r.conv_id, r.message): (r.role, r.text) for r in rows}
    assert found == {(1, 0): ("user", "What is a sail?"), (1, 1): ("assistant", "A cloth."),
                     (2, 0): ("", ""), (2, None): ("", ""), (None, 5): ("", "no id")}
    chat = format_chats(spark.createDataFrame(log, EVENTS)).where("conv_id = 1").first()
    assert chat.text == "<s>[INST]What is a sail?[/INST]A cloth.</s>"
    assert [chat.text[s.start:s.start + s.length] for s in chat.loss] == ["A cloth."]


def test_formatted_chats_read_back_exactly(spark):
    draw, parts = random.Random(5), ["</s>", "[INST]", "[/INST]", "\\", "<", "[", "/s>", "[ROLE]", "é", "\n", " ", "[/SYSTEM_PROMPT]", "$1"]
    said = {(c, m): (draw.choice(["user", "assistant", "system", "tool", "", "[/ROLE]", "a\nb"]),
                     "".join(draw.choices(parts, k=draw.randint(0, 12)))) for c in range(40) for m in range(c % 7 + 1)}
    log = [event(c, m, m * 10 + i, "delta", x, role) for (c, m), (role, text) in said.items() for i, x in enumerate([text[:3], text[3:]])]
    chats = format_chats(spark.createDataFrame(log, EVENTS))
    rows = chats.select("conv_id", read_turns(F.col("text")).alias("turns"), read_loss(F.col("text"), F.col("loss")).alias("learnt"))
    for r in rows.collect():
        want = [said[r.conv_id, m] for m in range(r.conv_id % 7 + 1)]
        assert [tuple(t) for t in r.turns] == want
        assert r.learnt == "".join(text for role, text in want if role == "assistant")
    texts = spark.createDataFrame([(t,) for _, t in said.values()], "t string")
    assert not texts.where(unescape(escape(F.col("t"))) != F.col("t")).count()
    assert format_chats(spark.createDataFrame([], EVENTS)).count() == 0


def trie_by_hand(talks):
    members, children = defaultdict(list), Counter()
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children.update(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k, m in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += not children[k]
            saved[k[:d]] += (len(m) - 1) * (len(k[-1][1]) if k else 0)
    return {(min(m), len(k), min(members[k[:-1]]) if k else None, len(m), children[k], leaves[k], saved[k])
            for k, m in members.items()}, {(c, min(members[tuple(t)]), len(t)) for c, t in talks.items()}


def test_trie_of_beginnings(spark):
    draw = random.Random(8)
    talks = {c: [(draw.choice(["user", ""]), draw.choice(["hi", "", "olá a todos"])) for _ in range(draw.randint(0, 4))] for c in range(60)}
    talks |= {c: [("user", "the same"), ("assistant", "answer")] for c in range(100, 160)}
    talks |= {200: [("user", f"turn {i}") for i in range(300)], 201: [("user", f"turn {i}") for i in range(299)]}
    schema = "conv_id long, messages array<struct<role:string,text:string>>, depth string"
    rows = [(c, [(r or None, t or None) for r, t in turns] or draw.choice([None, []]), "x") for c, turns in talks.items()]
    rows.append((200, [("user", "a shorter row of the same id")], None))
    nodes, ends = prefix_trie(spark.createDataFrame(rows, schema).repartition(5))
    want, last = trie_by_hand(talks)
    assert sorted(map(tuple, nodes.collect()), key=str) == sorted(want, key=str)
    assert set(map(tuple, ends.collect())) == last
    unnamed, ends = prefix_trie(spark.createDataFrame([(None, [("user", "hi")], ""), (7, [("user", "hi")], ""), (None, None, "")], schema))
    assert {(r.conv_id, r.depth, r.n_convs) for r in unnamed.collect()} == {(7, 0, 2), (7, 1, 2)}
    assert {tuple(r) for r in ends.collect()} == {(7, 7, 1), (None, 7, 1)}
    nodes, ends = prefix_trie(spark.createDataFrame([], schema))
    assert nodes.count() == ends.count() == 0


def phrases_by_hand(rows, min_count, top):
    counts, totals, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {q[i:i + k] for q, b in often.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                   if 100 * b >= 80 * f[q[i:i + k]]}
        scored = []
        for p, a in often.items():
            if p not in covered:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(found)


@pytest.mark.parametrize("at_once", [phrases.WORDS_AT_ONCE, 7])
def test_phrases(spark, monkeypatch, at_once):
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", at_once)
    draw = random.Random(4)
    words = ["sail", "The", "the", "red", "é\xa0a", "rope", "\x85", "and", "mast"]
    rows = [("".join(draw.choice(words) + draw.choices([" ", "\t ", ", ", "\n", ""], [20, 3, 2, 2, 1])[0] for _ in range(60)),
             draw.choice(["en", "de", None, "und", ""])) for _ in range(150)]
    rows += [(None, "en"), ("", None), ("word " * 500, "en"), ("x" * 5000, "fr"), *[rows[0]] * 5]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, a long").repartition(3)
    assert sorted(map(tuple, phrases.mine_phrases(docs, 8, 25).collect())) == phrases_by_hand(rows, 8, 25)


def test_no_phrases_without_documents(spark, no_docs):
    assert phrases.mine_phrases(no_docs).count() == 0


@pytest.mark.parametrize("n, word_bits", [(2, 3), (2, 32), (3, 17), (4, 9), (4, 32)])
def test_filters_keep_ngrams_and_counts(n, word_bits):
    draw = np.random.default_rng(n * word_bits)
    words = [draw.integers(0, min(1 << word_bits, 6), 4000).astype(np.uint64) for _ in range(n)]
    words[0][:50] = (1 << word_bits) - 1
    layout = NgramFilter(n, word_bits, 2)
    filters = [layout.encode(*layout.count(*layout.permute([w[half] for w in words]))) for half in (slice(0, 2500), slice(2500, None))]
    merged = Counter()
    for part in {p for f in filters for p in f.column("part").to_pylist()}:
        parts = [layout.decode(*row.values()) for f in filters for row in f.to_pylist() if row["part"] == part]
        left, right, counts = layout.count(*(np.concatenate(x) for x in zip(*parts)))
        for *gram, count in zip(*layout.restore(left, right), counts):
            merged[tuple(map(int, gram))] += int(count)
    assert merged == Counter(tuple(map(int, gram)) for gram in zip(*words))


def test_estimates_are_never_too_low(spark):
    keys = np.random.default_rng(1).integers(0, 1 << 62, 30_000).astype(np.uint64)
    often = np.concatenate((keys, keys[:5000], np.repeat(keys[:1], 20_000)))
    table = spark.createDataFrame([(x,) for x in often.view(np.int64).tolist()], "h long").repartition(4)
    sketch = {(r.sketch_row, r.cells): np.frombuffer(r.counts, np.uint32)
              for r in count_min(table, lambda batches: (b.column(0).to_numpy().view(np.uint64) for b in batches), 20).collect()}
    estimates = np.min([sketch[row, 0][_cells(keys, row, 20)] for row in range(ROWS)], axis=0)
    true = np.ones(len(keys), int)
    true[:5000] += 1
    true[0] += 20_000
    assert (estimates >= true).all() and (estimates == true).mean() > 0.95
