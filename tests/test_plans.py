"""Plan checks: no cartesian products, no Python in batch queries, pruned scans."""

import contextlib
import io

import pytest

from samples import sf_dir
from tidewater.plans import (catalog, customers, forecast, recommend)


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scans_read_only_needed_columns(spark):
    plan = plan_text(customers.customer_order_value(spark, sf_dir("sf0.001")))
    schemas = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<id:bigint,customer_id:bigint,total:decimal(14,2),"
                       "updated_at:timestamp_ntz>"]


def test_product_filter_reaches_the_scan(spark):
    plan = plan_text(forecast.monthly_demand(spark, sf_dir("sf0.001")))
    assert "EqualTo(name,Lanterna Estanque 418)" in plan


def _shuffles(plan: str) -> int:
    tree = plan.split("\n\n(1)")[0]
    return sum(1 for ln in tree.splitlines() if "Exchange (" in ln and "BroadcastExchange" not in ln)


def test_co_located_layout_removes_order_shuffles(spark, tmp_path):
    from compare import rows_of
    from tidewater.sinks.layout import write_bucketed_tables
    folder = sf_dir("sf0.01")
    cat = write_bucketed_tables(spark, folder, "tidewater_layout_test", str(tmp_path), n_buckets=8)
    plain = customers.customer_metrics(spark, folder)
    bucketed = customers.customer_metrics(spark, cat)
    assert sorted(rows_of(plain)) == sorted(rows_of(bucketed))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _shuffles(plan_text(customers.customer_metrics(spark, cat))) < \
            _shuffles(plan_text(customers.customer_metrics(spark, folder)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_totals_of_all_levels_keep_no_distinct_orders(spark):
    """Every order once for each level is more than a task should hold; orders are added up instead."""
    from tidewater.plans import finance
    assert "distinct" not in plan_text(finance.sales_totals_all_levels(spark, sf_dir("sf0.001")))


def test_purchases_take_no_whole_lines_to_tasks(spark, monkeypatch):
    from compare import rows_of
    from tidewater.plans import data
    folder = sf_dir("sf0.001")
    assert "line_total" not in plan_text(recommend.interactions(spark, folder))
    plain = sorted(rows_of(recommend.interactions(spark, folder)))
    monkeypatch.setattr(data, "LINES_PER_TASK", 50)
    monkeypatch.setattr(data, "FEW_PARTS", 0)
    assert sorted(rows_of(recommend.interactions(spark, folder))) == plain


def test_distinct_purchases_are_split_by_the_number_of_lines(spark, monkeypatch):
    from tidewater.plans import data
    folder = sf_dir("sf0.001")
    monkeypatch.setattr(data, "LINES_PER_TASK", 50)
    monkeypatch.setattr(data, "FEW_PARTS", 0)
    parts = data.RetailData(spark, folder).lines.count() // 50
    assert recommend.interactions(spark, folder).rdd.getNumPartitions() == parts > 16
    kept = []
    monkeypatch.setattr(recommend, "stored", lambda rows: kept.append(rows) or rows)
    recommend.similar_products(spark, folder)
    assert [rows.rdd.getNumPartitions() for rows in kept] == [parts]
