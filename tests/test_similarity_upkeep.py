"""Similarities kept up to date equal those computed anew, however orders and lines arrive.
All orders and lines are made up for the test."""

import datetime as dt
import os
import random

import pytest

from builders import SCHEMAS, line, order, product, variant, write_tables
from compare import assert_same_rows, rows_of
from samples import duck_for, sf_dir
from tidewater.plans import recommend
from tidewater.streaming import similarity


def test_any_split_of_arrivals_equals_a_rebuild(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(similarity.shared_changes, "__defaults__", (3,))
    draw = random.Random(4)
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    # Later versions of an order often name another customer; customer 1 has most of them.
    orders = [order(draw.randint(1, 25), draw.choice([1, 1, 2, 3, 4]), 5, day(0), updated=day(n)) for n in range(40)]
    lines = [line(n, draw.randint(1, 28), draw.randint(1, 9), 1) for n in range(60)]
    catalog = {"product_variants": [variant(i, (i + 1) // 2 if i > 4 else i) for i in range(1, 10)],
               "products": [product(i, f"P{i}", 1) for i in range(1, 6)]}
    folder, work = write_tables(spark, catalog), str(tmp_path / "work")
    arrivals = {"store_orders": orders + orders[:5], "order_lines": lines + lines[:5]}
    for rows in arrivals.values():
        draw.shuffle(rows)
    so_far = {name: [] for name in arrivals}
    for step in range(3):
        for name, rows in arrivals.items():
            part = rows[step::3]
            so_far[name] += part
            spark.createDataFrame(part, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(
                os.path.join(folder, f"{name}.parquet"))
        got = similarity.item_similarity_upkeep(spark, folder, work, max_files=2)
        want = recommend.item_similarity(spark, write_tables(spark, {**catalog, **so_far}))
        assert_same_rows(got, rows_of(want))
    before = rows_of(got)
    assert before
    # The same rows again: as a repeated batch after a stop, and as a new one.
    for name, rows in arrivals.items():
        for batch in ("again", "again"):
            similarity.take_batch(spark.createDataFrame(rows, SCHEMAS[name]), name, batch, folder, work)
    assert_same_rows(similarity.kept_similarities(spark, work), before)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_upkeep_matches_sql(spark, sample):
    assert_same_rows(similarity.item_similarity_upkeep(spark, sf_dir(sample)),
                     duck_for(sf_dir(sample)).sql(recommend.ITEM_SIMILARITY_SQL).fetchall())


def test_pairs_of_a_customer_who_buys_everything_take_no_row_each(spark, tmp_path):
    bought = spark.range(300).selectExpr("1L AS customer_id", "id AS product_id", "false AS was", "true AS now")
    # 44,850 pairs lie in 36 pairs of blocks.
    assert similarity.shared_changes(bought, str(tmp_path / "places")).count() == 36
