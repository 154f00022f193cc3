"""Jobs answering: how well does a three-month moving average forecast demand?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import forecast as fc
from tidewater.operators import orders as order_ops
from tidewater.operators.joins import broadcast_if_small
from tidewater.operators.learned_forecast import learned_forecast
from tidewater.operators.slow_sellers import forecast_slow_sellers
from tidewater.operators.timeseries import date_bounds
from tidewater.plans.data import SALES_LINES_CTE, RetailData

# Product whose demand the forecast jobs follow by default.
DEFAULT_PRODUCT = "Lanterna Estanque 418"

_SERIES_CTE = SALES_LINES_CTE + """,
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(placed_at)),
                                              TIMESTAMP '2026-03-01', INTERVAL 1 MONTH)) AS DATE) AS month
           FROM current_orders),
units AS (SELECT CAST(date_trunc('month', placed_at) AS DATE) AS month, sum(quantity) AS units
          FROM sales_lines WHERE product_name = 'Lanterna Estanque 418' GROUP BY 1),
series AS (SELECT m.month, CAST(coalesce(u.units, 0) AS BIGINT) AS units
           FROM months m LEFT JOIN units u USING (month)),
fc AS (SELECT month, units,
              CASE WHEN count(*) OVER w = 3 THEN avg(units) OVER w END AS forecast
       FROM series WINDOW w AS (ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)),
tbl AS (SELECT month, CAST(units AS DOUBLE) AS actual,
               CASE WHEN month IN (DATE '2026-01-01', DATE '2026-02-01', DATE '2026-03-01') THEN forecast END AS forecast,
               CASE WHEN month IN (DATE '2026-01-01', DATE '2026-02-01', DATE '2026-03-01') THEN 'teste'
                    WHEN month <= DATE '2025-12-31' THEN 'treino' ELSE 'fora_do_periodo' END AS split
        FROM fc)"""

# SQL check (DuckDB dialect): zero-filled monthly units of the named product.
MONTHLY_DEMAND_SQL = f"WITH {_SERIES_CTE} SELECT month, units FROM series"

# SQL check (DuckDB dialect): the last twelve months of that series, oldest ranked 1.
DEMAND_LAST_12_MONTHS_SQL = f"""WITH {_SERIES_CTE}
SELECT month, units, CAST(row_number() OVER (ORDER BY month) AS INTEGER) AS rank
FROM (SELECT * FROM series ORDER BY month DESC LIMIT 12)"""

# SQL check (DuckDB dialect): one-step moving-average forecast on actuals.
MOVING_AVERAGE_FORECAST_SQL = f"WITH {_SERIES_CTE} SELECT month, units, forecast FROM fc"

# SQL check (DuckDB dialect): the labelled forecast table.
FORECAST_TABLE_SQL = f"WITH {_SERIES_CTE} SELECT month, actual, forecast, split FROM tbl"

# SQL check (DuckDB dialect): backtest figures of the test quarter.
FORECAST_ACCURACY_SQL = f"""WITH {_SERIES_CTE}
SELECT count(*) AS n_test, avg(abs(actual - forecast)) AS mae,
       CAST(round_even(sum(forecast), 0) AS BIGINT) AS forecast_total, sum(actual) AS actual_total
FROM tbl WHERE split = 'teste' AND forecast IS NOT NULL"""

# SQL check (DuckDB dialect): zero-filled monthly units of every product that sold.
MONTHLY_DEMAND_BY_PRODUCT_SQL = SALES_LINES_CTE + """,
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(placed_at)),
                                              date_trunc('month', max(placed_at)), INTERVAL 1 MONTH)) AS DATE) AS month
           FROM current_orders),
products_sold AS (SELECT DISTINCT product_id FROM sales_lines),
units AS (SELECT product_id, CAST(date_trunc('month', placed_at) AS DATE) AS month, sum(quantity) AS units
          FROM sales_lines GROUP BY 1, 2)
SELECT p.product_id, m.month, CAST(coalesce(u.units, 0) AS BIGINT) AS units
FROM products_sold p CROSS JOIN months m
LEFT JOIN units u ON u.product_id = p.product_id AND u.month = m.month"""
MONTHLY_DEMAND_BY_PRODUCT_SQL = "WITH " + MONTHLY_DEMAND_BY_PRODUCT_SQL

# SQL check (DuckDB dialect): per-product backtest of the test quarter.
FORECAST_BACKTEST_BY_PRODUCT_SQL = "WITH " + SALES_LINES_CTE + """,
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(placed_at)),
                                              TIMESTAMP '2026-03-01', INTERVAL 1 MONTH)) AS DATE) AS month
           FROM current_orders),
products_sold AS (SELECT DISTINCT product_id FROM sales_lines),
units AS (SELECT product_id, CAST(date_trunc('month', placed_at) AS DATE) AS month, sum(quantity) AS units
          FROM sales_lines GROUP BY 1, 2),
series AS (SELECT p.product_id, m.month, CAST(coalesce(u.units, 0) AS DOUBLE) AS actual
           FROM products_sold p CROSS JOIN months m
           LEFT JOIN units u ON u.product_id = p.product_id AND u.month = m.month),
fc AS (SELECT product_id, month, actual,
              CASE WHEN count(*) OVER w = 3 THEN avg(actual) OVER w END AS forecast
       FROM series WINDOW w AS (PARTITION BY product_id ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)),
test AS (SELECT * FROM fc WHERE month IN (DATE '2026-01-01', DATE '2026-02-01', DATE '2026-03-01'))
SELECT product_id, count(forecast) AS n_test,
       avg(CASE WHEN forecast IS NOT NULL THEN abs(actual - forecast) END) AS mae,
       CAST(round_even(sum(forecast), 0) AS BIGINT) AS forecast_total,
       sum(CASE WHEN forecast IS NOT NULL THEN actual END) AS actual_total
FROM test GROUP BY product_id"""

# SQL check (DuckDB dialect): rolling-origin evaluation of the moving average.
ROLLING_ORIGIN_BACKTEST_SQL = f"""WITH {_SERIES_CTE},
lvl AS (SELECT month AS origin,
               CASE WHEN count(*) OVER w = 3 THEN avg(units) OVER w END AS forecast
        FROM series WINDOW w AS (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)),
t AS (SELECT origin, h AS horizon, CAST(origin + to_months(h) AS DATE) AS month, forecast
      FROM lvl, (VALUES (1), (2), (3)) hs(h)
      WHERE origin BETWEEN DATE '2024-01-01' AND DATE '2025-12-01')
SELECT t.origin, CAST(t.horizon AS INTEGER) AS horizon, t.month, CAST(s.units AS DOUBLE) AS actual,
       t.forecast, abs(s.units - t.forecast) AS abs_error
FROM t JOIN series s ON s.month = t.month"""


def product_lookup(spark: SparkSession, data_dir: str, name: str = DEFAULT_PRODUCT,
                   match: str = "all") -> DataFrame:
    """Ids of the products named exactly ``name`` ('all'), or the lowest ('first')."""
    return order_ops.product_lookup(RetailData(spark, data_dir).products, name, match)


def duplicate_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names held by more than one id."""
    return order_ops.duplicate_product_names(RetailData(spark, data_dir).products)


def monthly_demand(spark: SparkSession, data_dir: str, name: str = DEFAULT_PRODUCT,
                   test_end: dt.date = fc.TEST_END) -> DataFrame:
    """Zero-filled monthly units of the products named ``name``, up to ``test_end``."""
    data = RetailData(spark, data_dir)
    return fc.monthly_demand(spark, data.orders_now, data.sales_lines, name, test_end)


def demand_last_12_months(spark: SparkSession, data_dir: str, name: str = DEFAULT_PRODUCT,
                          n: int = 12, test_end: dt.date = fc.TEST_END) -> DataFrame:
    """The latest ``n`` months of the demand series, oldest ranked 1."""
    series = monthly_demand(spark, data_dir, name, test_end)
    last = series.orderBy(F.col("month").desc()).limit(n)
    w = Window.partitionBy(F.lit(0)).orderBy("month")
    return last.select("month", "units", F.row_number().over(w).cast("int").alias("rank"))


def monthly_demand_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled monthly units of every product that ever sold."""
    data = RetailData(spark, data_dir)
    return fc.monthly_demand_by_key(data.orders_now, data.sales_lines, "product_id").select(
        "product_id", "month", "units")


def moving_average_forecast(spark: SparkSession, data_dir: str, name: str = DEFAULT_PRODUCT,
                            window: int = 3) -> DataFrame:
    """Each month's units and the mean of the ``window`` months before it."""
    return fc.moving_average(monthly_demand(spark, data_dir, name), "units", window).select(
        "month", "units", "forecast")


def forecast_table(spark: SparkSession, data_dir: str, name: str = DEFAULT_PRODUCT,
                   window: int = 3) -> DataFrame:
    """Months labelled train/test/out of period, with test-month forecasts."""
    return fc.forecast_table(monthly_demand(spark, data_dir, name), window)


def forecast_accuracy(spark: SparkSession, data_dir: str, name: str = DEFAULT_PRODUCT) -> DataFrame:
    """MAE, rounded forecast total and actual total of the test quarter."""
    return fc.accuracy(forecast_table(spark, data_dir, name))


def forecast_backtest_by_product(spark: SparkSession, data_dir: str, window: int = 3) -> DataFrame:
    """The test-quarter backtest for every product that ever sold."""
    data = RetailData(spark, data_dir)
    return fc.backtest_by_key(data.orders_now, data.sales_lines, "product_id", window).select(
        "product_id", "n_test", "mae", "forecast_total", "actual_total")


def rolling_origin_backtest(spark: SparkSession, data_dir: str, name: str = DEFAULT_PRODUCT,
                            origin_lo: dt.date = dt.date(2024, 1, 1),
                            origin_hi: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Moving-average forecasts from every origin in range at horizons 1 to 3."""
    return fc.rolling_origin(monthly_demand(spark, data_dir, name), origin_lo, origin_hi)


def category_monthly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled monthly units per known category on the sales calendar."""
    data = RetailData(spark, data_dir)
    cats = broadcast_if_small(data.categories.select(F.col("id").alias("category_id")))
    lines = data.sales_lines.join(cats, "category_id", "left_semi")
    lo, hi = date_bounds(data.orders_now, grain="month")
    return fc.monthly_demand_by_key(data.orders_now, lines, "category_id", keys=cats,
                                    lo=lo, hi=hi).select("category_id", "month", "units")


# SQL check (DuckDB dialect): zero-filled monthly units per known category.
CATEGORY_MONTHLY_UNITS_SQL = "WITH " + SALES_LINES_CTE + """,
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(placed_at)),
                                              date_trunc('month', max(placed_at)), INTERVAL 1 MONTH)) AS DATE) AS month
           FROM current_orders),
units AS (SELECT category_id, CAST(date_trunc('month', placed_at) AS DATE) AS month, sum(quantity) AS units
          FROM sales_lines GROUP BY 1, 2)
SELECT c.id AS category_id, m.month, CAST(coalesce(u.units, 0) AS BIGINT) AS units
FROM categories c CROSS JOIN months m
LEFT JOIN units u ON u.category_id = c.id AND u.month = m.month"""


VALIDATION_MONTHS = tuple(dt.date(2025, m, 1) for m in range(1, 13))


def forecast_method_selection(spark: SparkSession, data_dir: str, validation_months=VALIDATION_MONTHS,
                              test_months=fc.TEST_MONTHS) -> DataFrame:
    """Per product the simple forecast that did best in the validation months, beside the moving average.

    Candidates are the mean of the last three months, the same month a year
    before and the last month.  Test months only measure the choice.
    """
    data = RetailData(spark, data_dir)
    series = fc.monthly_demand_by_key(data.orders_now, data.sales_lines, "product_id", hi=max(test_months))
    sold = data.sales_lines.select("product_id").distinct()
    return sold.join(fc.choose_method(series, "product_id", validation_months, test_months), "product_id", "left")


# SQL check (DuckDB dialect): errors of the three methods compared as whole thirds of a unit.
FORECAST_METHOD_SELECTION_SQL = "WITH " + SALES_LINES_CTE + """,
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(placed_at)),
                                              TIMESTAMP '2026-03-01', INTERVAL 1 MONTH)) AS DATE) AS month
           FROM current_orders),
units AS (SELECT product_id, CAST(date_trunc('month', placed_at) AS DATE) AS month, sum(quantity) AS units
          FROM sales_lines GROUP BY 1, 2),
series AS (SELECT p.product_id, m.month, CAST(coalesce(u.units, 0) AS BIGINT) AS units
           FROM (SELECT DISTINCT product_id FROM sales_lines) p CROSS JOIN months m
           LEFT JOIN units u ON u.product_id = p.product_id AND u.month = m.month),
fc AS (SELECT s.*, unnest([{'place': 1, 'method': 'moving_average', 'thirds': CASE WHEN count(*) OVER r = 3 THEN sum(units) OVER r END},
                           {'place': 2, 'method': 'seasonal', 'thirds': 3 * lag(units, 12) OVER h},
                           {'place': 3, 'method': 'last_month', 'thirds': 3 * lag(units) OVER h}]) AS f
       FROM series s WINDOW h AS (PARTITION BY product_id ORDER BY month),
                            r AS (PARTITION BY product_id ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)),
errors AS (SELECT product_id, f.place, f.method,
                  sum(abs(3 * units - f.thirds)) FILTER (year(month) = 2025) AS validation,
                  count(f.thirds) FILTER (year(month) = 2025) AS n,
                  avg(abs(3 * units - f.thirds)) FILTER (year(month) = 2026) / 3 AS test_mae
           FROM fc GROUP BY ALL),
best AS (SELECT * FROM errors WHERE n = 12
         QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY validation, place) = 1)
SELECT e.product_id, b.method, b.validation / 36 AS validation_mae, b.test_mae, e.test_mae AS baseline_test_mae
FROM errors e LEFT JOIN best b USING (product_id) WHERE e.method = 'moving_average'"""


def learned_demand_forecast(spark: SparkSession, data_dir: str, train_end: dt.date = fc.TRAIN_END,
                            test_months=fc.TEST_MONTHS) -> DataFrame:
    """Each product's demand in the test months as forecast by a model of all products' history."""
    data = RetailData(spark, data_dir)
    series = fc.monthly_demand_by_key(data.orders_now, data.sales_lines, "product_id", hi=max(test_months))
    # Training passes over the series many times.
    return learned_forecast(series.checkpoint(), "product_id", train_end, test_months)


def slow_seller_forecast(spark: SparkSession, data_dir: str, test_months=fc.TEST_MONTHS, rate: float = 0.1) -> DataFrame:
    """Each product's forecast from its chance of a sale and the usual size, beside the moving average."""
    data = RetailData(spark, data_dir)
    first, _ = date_bounds(data.orders_now, grain="month")
    return forecast_slow_sellers(data.sales_lines, first, test_months, rate)
