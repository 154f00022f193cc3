"""Approximate summaries within their error bounds, MinHash and ALS checks, and
JSON/table exports that read back unchanged."""

import json
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import rows_of
from samples import sf_dir
from tidewater.operators import categories as cat_ops
from tidewater.plans import forecast, recommend, reports
from tidewater.plans.data import RetailData


def test_approx_buyers_within_five_percent(spark):
    d = sf_dir("sf0.01")
    got = {r.product_id: r.n_buyers for r in recommend.approx_buyers_per_product(spark, d).collect()}
    exact = RetailData(spark, d).sales_lines.groupBy("product_id").agg(F.count_distinct("customer_id").alias("n"))
    for r in exact.collect():
        assert abs(got[r.product_id] - r.n) <= 0.05 * r.n


def test_category_cycle_has_no_root(spark):
    # Made-up tree: 1 <- 2 <- 3 is a chain, 4 <-> 5 is a cycle, 6 has an unknown parent.
    rows = [(1, "A", None), (2, "B", 1), (3, "C", 2), (4, "D", 5), (5, "E", 4), (6, "F", 99)]
    cats = spark.createDataFrame(rows, "id long, name string, parent_category_id long")
    got = {r.category_id: (r.root_id, r.depth, r.path) for r in cat_ops.category_ancestry(cats).collect()}
    assert got[3] == (1, 2, "A > B > C")
    assert got[4] == (None, None, None) and got[5] == (None, None, None)
    assert got[6] == (6, 0, "F")


def test_json_roundtrip_writes_explicit_nulls_and_iso_dates(spark):
    d = sf_dir("sf0.01")
    path = tempfile.mkdtemp(prefix="tidewater-json-") + "/forecast"
    back = reports.json_export_roundtrip(spark, d, path)
    assert sorted(rows_of(back)) == sorted(rows_of(forecast.forecast_table(spark, d)))
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in os.listdir(path) if f.endswith(".json"))
    first = json.loads(text.splitlines()[0])
    assert "forecast" in first and first["forecast"] is None
    assert len(first["month"]) == 10 and first["month"][4] == "-"


def test_readback_equals_accuracy(spark):
    d = sf_dir("sf0.01")
    assert rows_of(reports.json_report_readback(spark, d)) == rows_of(forecast.forecast_accuracy(spark, d))


def test_result_table_written_twice_equals_once(spark):
    d = sf_dir("sf0.01")
    path = tempfile.mkdtemp(prefix="tidewater-table-") + "/similar"
    once = sorted(rows_of(reports.result_table_roundtrip(spark, d, path)))
    twice = sorted(rows_of(reports.result_table_roundtrip(spark, d, path)))
    assert once == twice and len(once) == 5


def test_dashboard_documents_parse(spark):
    d = sf_dir("sf0.01")
    docs = {r.document: json.loads(r.content) for r in
            reports.dashboard_json_export(spark, d, tempfile.mkdtemp() + "/dash").collect()}
    assert set(docs) == {"orders_diagnostic", "loyal_customers", "weekday_sales", "demand_forecast",
                         "similar_products"}
    assert [w["dow"] for w in docs["weekday_sales"]] == list(range(1, 8))
    assert len(docs["loyal_customers"]["customers"]) == 10
    assert sum(s["n"] for s in docs["orders_diagnostic"]["status_breakdown"]) == \
        docs["orders_diagnostic"]["n_rows"]
    months = [m["month"] for m in docs["demand_forecast"]]
    assert months == sorted(months)
    assert "Sábado" in json.dumps(docs["weekday_sales"], ensure_ascii=False)


def test_report_documents_lists_are_complete(spark):
    d = sf_dir("sf0.01")
    row = reports.report_documents(spark, d).collect()[0]
    assert [s.rank for s in row.statuses] == list(range(1, len(row.statuses) + 1))
    assert [c.rank for c in row.customers] == list(range(1, 11))
    assert row.summary.n_rows == sum(s.n for s in row.statuses)


def test_rfm_values_exact_and_scores_monotone(spark, duck):
    from tidewater.plans import customers
    from tidewater.plans.data import CURRENT_ORDERS_CTE
    got = {r.customer_id: r for r in customers.customer_rfm(spark, sf_dir("sf0.01")).collect()}
    want = duck.sql(f"""WITH {CURRENT_ORDERS_CTE},
        last_day AS (SELECT max(CAST(placed_at AS DATE)) AS d FROM current_orders)
        SELECT customer_id, date_diff('day', max(CAST(placed_at AS DATE)), (SELECT d FROM last_day)),
               count(*), sum(total) FROM current_orders GROUP BY customer_id""").fetchall()
    assert len(got) == len(want)
    for cid, rec_days, freq, money in want:
        r = got[cid]
        assert (r.recency_days, r.frequency, float(r.monetary)) == (rec_days, freq, float(money))
    rows = list(got.values())
    for a in rows[:200]:
        for b in rows[:200]:
            if a.frequency > b.frequency:
                assert a.f_score >= b.f_score
            if a.recency_days < b.recency_days:
                assert a.r_score >= b.r_score
    counts = [sum(1 for r in rows if r.m_score == s) for s in range(1, 6)]
    assert all(abs(c - len(rows) / 5) <= 0.05 * len(rows) for c in counts)
