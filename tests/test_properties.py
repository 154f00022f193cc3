"""Properties that must hold for any input, checked on small generated tables.

All tables here are generated for the tests."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import rows_of
from tidewater.operators import customers as cust
from tidewater.operators import forecast as fc
from tidewater.operators import timeseries as ts

SETTINGS = settings(max_examples=4, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

ORDER_SCHEMA = ("id long, channel string, customer_id long, total decimal(14,2), "
                "placed_at timestamp_ntz, updated_at timestamp_ntz")

orders_strategy = st.lists(
    st.tuples(st.integers(1, 30), st.sampled_from(["pos", "ecommerce", "POS"]), st.integers(1, 5),
              st.integers(0, 10_000), st.integers(0, 60), st.integers(0, 3)),
    min_size=1, max_size=40, unique_by=lambda r: (r[0], r[5]))


def _orders(spark, rows):
    base = dt.datetime(2024, 1, 1, 9)
    data = [(i, ch, c, Decimal(cents) / 100, base + dt.timedelta(days=d), base + dt.timedelta(hours=v))
            for i, ch, c, cents, d, v in rows]
    return spark.createDataFrame(data, ORDER_SCHEMA)


@SETTINGS
@given(rows=orders_strategy)
def test_zero_filling_preserves_totals(spark, rows):
    from tidewater.operators.orders import current_orders
    now = current_orders(_orders(spark, rows))
    cal = ts.daily_sales_calendar(spark, now)
    total = now.where(F.col("channel") == "pos").agg(F.sum("total")).first()[0] or 0
    assert (cal.agg(F.sum("sales")).first()[0] or 0) == total
    lo, hi = ts.date_bounds(now)
    assert cal.count() == (hi - lo).days + 1


@SETTINGS
@given(units=st.lists(st.integers(0, 50), min_size=4, max_size=12), cut=st.integers(0, 11),
       bump=st.integers(1, 100))
def test_forecast_ignores_current_and_later_months(spark, units, cut, bump):
    cut = cut % len(units)
    months = [dt.date(2020 + (i // 12), i % 12 + 1, 1) for i in range(len(units))]
    changed = [u + bump if i >= cut else u for i, u in enumerate(units)]
    a = {r.month: r.forecast for r in fc.moving_average(
        spark.createDataFrame(list(zip(months, units)), "month date, units long")).collect()}
    b = {r.month: r.forecast for r in fc.moving_average(
        spark.createDataFrame(list(zip(months, changed)), "month date, units long")).collect()}
    for m in months[:cut + 1]:
        assert a[m] == b[m]


pairs_strategy = st.lists(st.tuples(st.integers(1, 8), st.integers(1, 9)), min_size=2, max_size=40)


@SETTINGS
@given(rows=orders_strategy, parts=st.integers(1, 7))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    from tidewater.operators.orders import current_orders
    orders = _orders(spark, rows)
    a = sorted(rows_of(cust.customer_order_value(current_orders(orders))))
    b = sorted(rows_of(cust.customer_order_value(current_orders(orders.repartition(parts)))))
    assert a == b
