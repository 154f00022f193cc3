"""Documents made up for the corpus tests: copies, shared passages and odd texts."""

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdefghijklmnoprstuvé") for _ in range(draw.randint(2, 8))) for _ in range(n)]
    return " ".join(w.capitalize() + ("." if i % 9 == 8 else "") + ("\n" if i % 12 == 11 else "")
                    for i, w in enumerate(words))


def made_up_texts():
    shared, line = prose(1, 60), "Subscribe to Our newsletter today"
    texts = [None, "", " \t\n", "one", "\n\n", "Éa \x85 b c", prose(2, 6000), "same word " * 200]
    for i in range(60):
        own = prose(100 + i, 30 + 7 * i)
        texts.append([own, shared + "\n" + own, own + f"\n {line.upper()}\t\n" + own[:40], texts[-1],
                      prose(100 + i - 4, 30 + 7 * (i - 4) if i > 3 else 30) + " end"][i % 5])
    return texts


@pytest.fixture(scope="session")
def texts():
    return [(i * 3 % 211, t) for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 4}" if i % 9 else None, 0) for i, t in texts],
                                 SCHEMA).repartition(4).persist()


@pytest.fixture(scope="session")
def odd_docs(spark, texts):
    """Repeated rows, repeated and null ids, and columns named like results."""
    rows = [(i, t, "en", "s", 0) for i, t in texts[:30]]
    rows += [rows[9], rows[9], (rows[9][0], "another text under the same id", None, None, None)]
    rows += [(None, None, None, None, None), (None, prose(5, 40), None, None, None), (None, prose(6, 40), "", "", 1)]
    clashing = "n_words long, matches string, shard int, doc long, size long, copies long, node long"
    return spark.createDataFrame([(*r, 1, "x", 99, 2, 3, 4, 5) for r in rows], f"{SCHEMA}, {clashing}")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
