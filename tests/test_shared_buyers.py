"""Similar products from shared buyers, against a plain count; all purchases are made up."""

from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from tidewater.operators.shared_buyers import similar_items


def purchases(n_items=60, n_customers=40):
    """Customer 1 buys everything, the others more or less; two purchases have no customer."""
    random = np.random.default_rng(3)
    bought = {(1, p) for p in range(n_items)} | {(None, 5), (None, 7)}
    return sorted(bought | {(c, int(p)) for c in range(2, n_customers) for p in random.choice(n_items, c, replace=False)},
                  key=str)


def plain_similarities(rows):
    buyers = Counter(p for _, p in rows)
    baskets = {}
    for c, p in rows:
        baskets.setdefault(c, []).append(p)
    shared = Counter(pair for c, ps in baskets.items() if c is not None for pair in permutations(ps, 2))
    return {pair: (n, float(np.sqrt(n * n / (buyers[pair[0]] * buyers[pair[1]])))) for pair, n in shared.items()}


@pytest.fixture(scope="module")
def pairs(spark):
    return spark.createDataFrame(purchases(), "customer_id bigint, product_id bigint").cache()


@pytest.mark.parametrize("block_items", [7, 8192])
def test_similar_items_equal_a_plain_count(pairs, block_items):
    got = {(r.item_id, r.other_id): (r.shared, r.similarity) for r in similar_items(pairs, block_items=block_items).collect()}
    assert got == plain_similarities(purchases())
