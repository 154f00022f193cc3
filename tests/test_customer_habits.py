"""Near-equal names, active customers, slow sellers, purchase sequences and repurchases against plain Python.

All names, orders and purchases here are made up for the tests.
"""

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest

from builders import line, order, product, variant, write_tables
from samples import sf_dir
from tidewater.operators.active_customers import active_customers, renew_days
from tidewater.operators.names import near_equal_names, plain_form
from tidewater.operators.sequences import frequent_sequences
from tidewater.plans import customers, forecast
from tidewater.plans.data import RetailData


def edits(a, b):
    """Edit distance by the usual table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_near_equal_names_match_all_pairs(spark, most):
    draw = random.Random(most)
    names = ["Lanterna 418", "lanterna  418 ", "Lanterna 4180", "Lanterna 41", "Âncora", "Âncora", "ancora ", "ancór",
             "", " ", "a", "ab", "b", None, "Boia", "Boia", "\U0001f6a2 boia", "boia \U0001f6a2", "x" * 300, "x" * 301]
    names += ["".join(draw.choice("abA1 ") for _ in range(draw.randint(1, 6))) for _ in range(60)]
    rows = list(enumerate(names, 1))
    digits = lambda s: [c for c in s if c in "0123456789"]
    want = set()
    for (i, a), (j, b) in itertools.combinations([r for r in rows if r[1] is not None], 2):
        x, y = plain_form(a), plain_form(b)
        if a != b and digits(x) == digits(y) and abs(len(x) - len(y)) <= most and edits(x, y) <= most:
            want.add((i, j, a, b, edits(x, y)))
    got = [tuple(r) for r in near_equal_names(spark.createDataFrame(rows + rows[:3], "id bigint, name string"), most).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_plain_form_of_names():
    assert plain_form("  Remo\tTelescópico 　 77\n") == "remo telescopico 77"


def test_late_orders_renew_their_days(spark, tmp_path):
    def figures():
        return {(str(r.day), r.window_days): r.n_customers for r in active_customers(spark, path, (1, 40)).collect()}

    first = [order(1, 7, 5, "2024-01-31"), order(2, 8, 5, "2024-02-02"), order(3, 9, 5, "2024-05-01")]
    # Order 2 turns out to be customer 7's; order 3 belonged to April; order 4 is late.
    late = [order(2, 7, 5, "2024-02-02", updated="2024-06-01"), order(3, 9, 5, "2024-04-01", updated="2024-06-01"),
            order(4, 5, 5, "2024-01-30", updated="2024-06-01")]
    read = lambda rows: RetailData(spark, write_tables(spark, {"store_orders": rows})).orders
    path = str(tmp_path / "days")
    renew_days(read(first), path)
    assert figures()["2024-02-02", 40] == 2 and figures()["2024-05-01", 1] == 1
    for _ in range(2):
        renew_days(read(first + late), path, read(late))
    renewed = figures()
    assert (renewed["2024-02-02", 40], renewed["2024-04-01", 1], renewed["2024-03-01", 1]) == (2, 1, 0)
    assert min(renewed)[0] == "2024-01-30" and max(renewed)[0] == "2024-04-01"


def test_slow_sellers_follow_a_plain_loop(spark):
    folder = sf_dir("sf0.01")
    series = defaultdict(list)
    for r in forecast.monthly_demand_by_product(spark, folder).orderBy("month").collect():
        series[r.product_id].append((r.month, r.units))
    got = {(r.product_id, r.month): r for r in forecast.slow_seller_forecast(spark, folder).collect()}
    assert len(got) == 3 * len(series)
    for key, months in series.items():
        chance = size = None
        for k, (month, units) in enumerate(months, 1):
            if (key, month) in got:
                row = got[key, month]
                assert row.actual == units
                assert row.baseline == pytest.approx(sum(u for _, u in months[k - 4:k - 1]) / 3)
                assert (row.chance, row.size) == ((None, None) if chance is None else pytest.approx((chance, size)))
                assert row.forecast == (None if chance is None else pytest.approx(chance * size))
            if chance is None:
                chance, size = (1 / k, units) if units else (None, None)
            else:
                chance += 0.1 * ((units > 0) - chance)
                size += 0.1 * (units - size) if units else 0


def test_slow_sellers_without_history(spark):
    tables = {"store_orders": [order(1, 1, 5, "2026-02-03"), order(2, 1, 5, "2026-05-01")],
              "order_lines": [line(1, 1, 1, 4), line(2, 2, 2, 3)],
              "product_variants": [variant(1, 1), variant(2, 2)], "products": [product(1, "Boia", 1), product(2, "Remo", 1)]}
    rows = forecast.slow_seller_forecast(spark, write_tables(spark, tables)).orderBy("product_id", "month").collect()
    assert [(r.product_id, r.month.month, r.actual, r.chance, r.forecast, r.baseline) for r in rows] == [
        (1, 2, 4, None, None, None), (1, 3, 0, 1.0, 4.0, None), (2, 2, 0, None, None, None), (2, 3, 0, None, None, None)]
    assert forecast.slow_seller_forecast(spark, write_tables(spark, {})).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_sequences_match_brute_force(spark, seed):
    draw = random.Random(seed)
    bought = [(min(draw.randint(1, 14), 12), draw.randint(1, 5), dt.datetime(2024, 1, draw.randint(1, 9))) for _ in range(190)]
    users = defaultdict(list)
    for user, item, at in bought:
        users[user].append((item, at))

    def follows(rows, items, after=dt.datetime.min):
        return not items or any(i == items[0] and at > after and follows(rows, items[1:], at) for i, at in rows)

    n = {items: sum(follows(rows, items) for rows in users.values())
         for length in (1, 2, 3, 4) for items in itertools.product(range(1, 6), repeat=length)}
    want = {s: (c, pytest.approx(c / n[s[:-1]])) for s, c in n.items() if len(s) > 1 and c >= 0.3 * len(users)}
    rows = spark.createDataFrame(bought, "customer_id int, product_id bigint, placed_at timestamp_ntz")
    got = {tuple(r.product_ids): (r.n_customers, r.confidence) for r in frequent_sequences(rows, 0.3, 4).collect()}
    assert got == want and any(len(s) == 4 for s in got)
    assert frequent_sequences(rows.limit(0)).count() == 0


def test_repurchase_chances_are_sharp_and_ignore_the_future(spark, tmp_path):
    rows = customers.repurchase_prediction(spark, sf_dir("sf0.01")).collect()
    share = sum(r.bought for r in rows) / len(rows)
    assert sum((r.chance - r.bought) ** 2 for r in rows) / len(rows) <= 0.95 * share * (1 - share)
    early = RetailData(spark, sf_dir("sf0.01")).orders.where("placed_at < '2026-01-01'")
    early.write.parquet(str(tmp_path / "store_orders.parquet"))
    before = customers.repurchase_prediction(spark, str(tmp_path)).collect()
    assert not any(r.bought for r in before)
    assert {r.customer_id: r.chance for r in before} == pytest.approx({r.customer_id: r.chance for r in rows}, abs=2e-6)
