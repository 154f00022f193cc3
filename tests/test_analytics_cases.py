"""Golden values and edge cases of the analytic jobs on hand-made tables.

Every order, line and product here is made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import category, line, order, product, variant, write_tables
from tidewater.operators import forecast as fc
from tidewater.operators import timeseries as ts
from tidewater.plans import calendar, customers, forecast, recommend


def _catalog(n_categories=14):
    cats = [category(i, f"Cat{i}") for i in range(1, n_categories + 1)]
    prods = [product(i, f"Prod {i}", i) for i in range(1, n_categories + 1)]
    vars_ = [variant(i, i) for i in range(1, n_categories + 1)]
    return cats, prods, vars_


def test_revenue_counted_once_per_order(spark):
    cats, prods, vars_ = _catalog()
    data = write_tables(spark, {
        "store_orders": [order(1, 7, 100, "2024-01-02 10:00:00")],
        "order_lines": [line(1, 1, 1, 1), line(2, 1, 2, 1), line(3, 1, 3, 1)],
        "product_variants": vars_, "products": prods, "categories": cats})
    row = customers.customer_metrics(spark, data).collect()[0]
    assert float(row.revenue) == 100.0 and row.n_orders == 1 and row.n_categories == 3


def test_customer_without_lines_only_in_order_value(spark):
    cats, prods, vars_ = _catalog()
    data = write_tables(spark, {
        "store_orders": [order(1, 7, 10, "2024-01-02 10:00:00"), order(2, 8, 10, "2024-01-02 11:00:00")],
        "order_lines": [line(1, 1, 1, 1)],
        "product_variants": vars_, "products": prods, "categories": cats})
    assert {r.customer_id for r in customers.customer_order_value(spark, data).collect()} == {7, 8}
    assert {r.customer_id for r in customers.customer_metrics(spark, data).collect()} == {7}


def test_loyalty_threshold_and_ties(spark):
    cats, prods, vars_ = _catalog(14)
    orders, lines, lid = [], [], 0
    # Customer 20: 12 categories; 21: 13 categories, 0.30 over three orders;
    # 22: 13 categories, 0.10 over one order (same average, ties by lower id).
    plan = {20: (12, [Decimal("0.10")] * 3), 21: (13, [Decimal("0.10")] * 3),
            22: (13, [Decimal("0.10")]), 23: (14, [Decimal("0.05")])}
    oid = 0
    for cust, (n_cat, totals) in plan.items():
        for t in totals:
            oid += 1
            orders.append(order(oid, cust, t, f"2024-02-0{1 + oid % 8} 10:00:00", status="cancelled"))
        for c in range(1, n_cat + 1):
            lid += 1
            lines.append(line(lid, oid, c, 1))
    data = write_tables(spark, {"store_orders": orders, "order_lines": lines,
                                "product_variants": vars_, "products": prods, "categories": cats})
    got = [(r.rank, r.customer_id) for r in customers.loyal_customers(spark, data).orderBy("rank").collect()]
    assert got == [(1, 21), (2, 22), (3, 23)]


def test_zero_filled_against_naive_and_calendar_start(spark):
    # Two Mondays: 2024-01-01 with sales of 100, 2024-01-08 with none.  The
    # earliest order is from another channel on 2023-12-31 (a Sunday).
    data = write_tables(spark, {"store_orders": [
        order(1, 1, 5, "2023-12-31 09:00:00", channel="ecommerce"),
        order(2, 1, 100, "2024-01-01 09:00:00"),
        order(3, 1, 7, "2024-01-08 09:00:00", channel=" pos"),
    ]})
    cal = calendar.daily_sales_calendar(spark, data).orderBy("day").collect()
    assert cal[0].day == dt.date(2023, 12, 31) and len(cal) == 9
    zero = {r.dow: r for r in calendar.weekday_average(spark, data).collect()}
    naive = {r.dow: r for r in calendar.weekday_average_naive(spark, data).collect()}
    assert zero[1].n_days == 2 and zero[1].avg_sales == 50.0
    assert naive[1].n_days == 1 and naive[1].avg_sales == 100.0
    assert set(naive) == {1}


def test_golden_weekday_counts_and_extremes(spark):
    days = ts.spine(spark, dt.date(2020, 1, 1), dt.date(2026, 12, 31), "day")
    counts = dict(ts.with_weekday(days).groupBy("dow").count().collect())
    assert [counts[d] for d in range(1, 8)] == [365, 365, 366, 366, 365, 365, 365]
    totals = [57758021.43, 60633373.26, 63539589.22, 57518480.61, 62120694.25, 60173268.58, 57529887.95]
    n_days = [365, 365, 366, 366, 365, 365, 365]
    rows = [(d + 1, f"d{d + 1}", n_days[d], totals[d] / n_days[d]) for d in range(7)]
    avgs = spark.createDataFrame(rows, "dow int, weekday string, n_days long, avg_sales double")
    ext = ts.weekday_extremes(avgs).collect()[0]
    assert ext.best_dow == 3 and round(ext.best_avg, 4) == 173605.4350
    assert ext.worst_dow == 4 and round(ext.worst_avg, 4) == 157154.3186


def test_weekday_extremes_ties_take_later_day(spark):
    rows = [(1, "a", 1, 5.0), (2, "b", 1, 5.0), (3, "c", 1, 1.0), (4, "d", 1, 1.0)]
    avgs = spark.createDataFrame(rows, "dow int, weekday string, n_days long, avg_sales double")
    ext = ts.weekday_extremes(avgs).collect()[0]
    assert (ext.best_dow, ext.worst_dow) == (2, 4)


def test_golden_forecast_and_accuracy(spark):
    months = [dt.date(2025, 10, 1), dt.date(2025, 11, 1), dt.date(2025, 12, 1),
              dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 3, 1)]
    units = [34, 60, 22, 79, 68, 60]
    series = spark.createDataFrame(list(zip(months, units)), "month date, units bigint")
    table = fc.forecast_table(series)
    got = {r.month: r.forecast for r in table.collect()}
    assert [round(got[m], 4) for m in months[3:]] == [38.6667, 53.6667, 56.3333]
    acc = fc.accuracy(table).collect()[0]
    assert acc.n_test == 3 and round(acc.mae, 4) == 19.4444
    assert acc.forecast_total == 149 and acc.actual_total == 207.0


def test_forecast_counts_zero_months_and_ignores_future(spark):
    series = spark.createDataFrame([(dt.date(2024, 1, 1), 3), (dt.date(2024, 2, 1), 0),
                                    (dt.date(2024, 3, 1), 6), (dt.date(2024, 4, 1), 1000)],
                                   "month date, units bigint")
    got = {r.month: r.forecast for r in fc.moving_average(series).collect()}
    assert got[dt.date(2024, 4, 1)] == 3.0 and got[dt.date(2024, 3, 1)] is None


def test_demand_sums_same_named_products_only(spark):
    cats = [category(1, "C")]
    prods = [product(1, "Lanterna Estanque 418", 1), product(2, "Lanterna Estanque 418", 1),
             product(3, "Lanterna Estanque 4180", 1), product(4, "Lanterna Estanque 418 ", 1)]
    vars_ = [variant(i, i) for i in range(1, 5)]
    data = write_tables(spark, {
        "store_orders": [order(1, 1, 10, "2026-01-05 10:00:00"), order(2, 1, 10, "2026-01-06 10:00:00")],
        "order_lines": [line(1, 1, 1, 2), line(2, 1, 2, 3), line(3, 2, 3, 50), line(4, 2, 4, 70)],
        "product_variants": vars_, "products": prods, "categories": cats})
    rows = forecast.monthly_demand(spark, data).collect()
    assert sorted((r.month, r.units) for r in rows) == [(dt.date(2026, 1, 1), 5), (dt.date(2026, 2, 1), 0),
                                                   (dt.date(2026, 3, 1), 0)]


def test_similarity_example_with_zero_padding(spark):
    # Buyers: A = {1, 2}, B = {1, 2, 3}, C = {2}, D = {4}; E is never bought.
    names = {1: "A", 2: "B", 3: "C", 4: "D", 5: "E"}
    prods = [product(i, n, 1) for i, n in names.items()]
    vars_ = [variant(i, i) for i in names]
    buys = {1: [1, 2], 2: [1, 2, 3], 3: [2], 4: [4]}
    orders, lines, oid, lid = [], [], 0, 0
    for item, custs in buys.items():
        for c in custs:
            oid += 1
            lid += 1
            orders.append(order(oid, c, 1, "2024-01-01 10:00:00"))
            lines.append(line(lid, oid, item, 1))
    data = write_tables(spark, {"store_orders": orders, "order_lines": lines,
                                "product_variants": vars_, "products": prods,
                                "categories": [category(1, "C")]})
    got = recommend.similar_products(spark, data, name="A").orderBy("rank").collect()
    assert [(r.other_name, round(r.similarity, 4)) for r in got] == [("B", 0.8165), ("C", 0.7071), ("D", 0.0)]
    every = recommend.similar_products_all(spark, data, k=5).where(F.col("item_id") == 1).orderBy("rank")
    assert [r.other_id for r in every.collect()] == [2, 3, 4]
    assert recommend.similar_products(spark, data, name="E").count() == 0
    assert recommend.similar_products(spark, data, name="missing").count() == 0
