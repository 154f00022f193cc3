"""Jobs answering: which weekday sells best once days without sales count as zero?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidewater.functions.expressions import WEEKDAY_NAMES_PT
from tidewater.operators import timeseries as ts
from tidewater.plans.data import CURRENT_ORDERS_CTE, RetailData

_NAMES_SQL = "[" + ", ".join(f"'{n}'" for n in WEEKDAY_NAMES_PT) + "]"

_CALENDAR_CTE = CURRENT_ORDERS_CTE + """,
bounds AS (SELECT min(CAST(placed_at AS DATE)) AS lo, max(CAST(placed_at AS DATE)) AS hi
           FROM current_orders),
days AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                            INTERVAL 1 DAY)) AS DATE) AS day
         FROM bounds WHERE lo <= hi),
shop AS (SELECT CAST(placed_at AS DATE) AS day, sum(total) AS sales
         FROM current_orders WHERE channel = 'pos' GROUP BY 1),
calendar AS (SELECT d.day, CAST(isodow(d.day) AS INTEGER) AS dow,
                    """ + _NAMES_SQL + """[isodow(d.day)] AS weekday,
                    CAST(coalesce(s.sales, 0) AS DECIMAL(24,2)) AS sales
             FROM days d LEFT JOIN shop s USING (day))"""

# SQL check (DuckDB dialect): the zero-filled daily shop calendar.
DAILY_SALES_CALENDAR_SQL = f"WITH {_CALENDAR_CTE} SELECT * FROM calendar"

# SQL check (DuckDB dialect): zero-filled weekday means.
WEEKDAY_AVERAGE_SQL = f"""WITH {_CALENDAR_CTE}
SELECT dow, weekday, count(*) AS n_days, CAST(sum(sales) AS DECIMAL(24,2)) AS total_sales,
       CAST(sum(sales) AS DOUBLE) / count(*) AS avg_sales
FROM calendar GROUP BY dow, weekday"""

# SQL check (DuckDB dialect): naive weekday means over days with shop sales.
WEEKDAY_AVERAGE_NAIVE_SQL = f"""WITH {_CALENDAR_CTE}
SELECT CAST(isodow(day) AS INTEGER) AS dow, {_NAMES_SQL}[isodow(day)] AS weekday,
       count(*) AS n_days, CAST(sum(sales) AS DOUBLE) / count(*) AS avg_sales
FROM shop GROUP BY 1, 2"""

# SQL check (DuckDB dialect): best and worst weekday, later weekday winning ties.
WEEKDAY_EXTREMES_SQL = f"""WITH {_CALENDAR_CTE},
avgs AS (SELECT dow, weekday, CAST(sum(sales) AS DOUBLE) / count(*) AS avg_sales
         FROM calendar GROUP BY dow, weekday),
best AS (SELECT * FROM avgs ORDER BY avg_sales DESC, dow DESC LIMIT 1),
worst AS (SELECT * FROM avgs ORDER BY avg_sales ASC, dow DESC LIMIT 1)
SELECT b.dow AS best_dow, b.weekday AS best_weekday, b.avg_sales AS best_avg,
       w.dow AS worst_dow, w.weekday AS worst_weekday, w.avg_sales AS worst_avg
FROM best b, worst w"""

_BY_CHANNEL_CTE = CURRENT_ORDERS_CTE + """,
bounds AS (SELECT min(CAST(placed_at AS DATE)) AS lo, max(CAST(placed_at AS DATE)) AS hi
           FROM current_orders),
days AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                            INTERVAL 1 DAY)) AS DATE) AS day
         FROM bounds WHERE lo <= hi),
channels AS (SELECT DISTINCT channel FROM current_orders),
sales AS (SELECT channel, CAST(placed_at AS DATE) AS day, sum(total) AS sales
          FROM current_orders GROUP BY 1, 2),
calendar AS (SELECT c.channel, d.day, CAST(isodow(d.day) AS INTEGER) AS dow,
                    """ + _NAMES_SQL + """[isodow(d.day)] AS weekday,
                    CAST(coalesce(s.sales, 0) AS DECIMAL(24,2)) AS sales
             FROM channels c CROSS JOIN days d
             LEFT JOIN sales s ON s.channel IS NOT DISTINCT FROM c.channel AND s.day = d.day)"""

# SQL check (DuckDB dialect): zero-filled daily series per channel.
DAILY_SALES_CALENDAR_BY_CHANNEL_SQL = f"WITH {_BY_CHANNEL_CTE} SELECT * FROM calendar"

# SQL check (DuckDB dialect): zero-filled weekday means per channel.
WEEKDAY_AVERAGE_BY_CHANNEL_SQL = f"""WITH {_BY_CHANNEL_CTE}
SELECT channel, dow, weekday, count(*) AS n_days, CAST(sum(sales) AS DECIMAL(24,2)) AS total_sales,
       CAST(sum(sales) AS DOUBLE) / count(*) AS avg_sales
FROM calendar GROUP BY channel, dow, weekday"""

# SQL check (DuckDB dialect): the weekday report with naive means and best/worst marks.
WEEKDAY_SALES_REPORT_SQL = f"""WITH {_CALENDAR_CTE},
avgs AS (SELECT dow, weekday, count(*) AS n_days, CAST(sum(sales) AS DECIMAL(24,2)) AS total_sales,
                CAST(sum(sales) AS DOUBLE) / count(*) AS avg_sales
         FROM calendar GROUP BY dow, weekday),
naive AS (SELECT CAST(isodow(day) AS INTEGER) AS dow, count(*) AS naive_days FROM shop GROUP BY 1)
SELECT a.dow, a.weekday, a.n_days, a.total_sales, a.avg_sales,
       coalesce(n.naive_days, 0) AS naive_days,
       CASE WHEN coalesce(n.naive_days, 0) > 0 THEN CAST(a.total_sales AS DOUBLE) / n.naive_days END AS naive_avg,
       row_number() OVER (ORDER BY a.avg_sales DESC, a.dow DESC) = 1 AS is_best,
       row_number() OVER (ORDER BY a.avg_sales ASC, a.dow DESC) = 1 AS is_worst
FROM avgs a LEFT JOIN naive n USING (dow)"""

# SQL check (DuckDB dialect): the inclusive daily calendar of sale dates.
DAY_SPINE_SQL = f"""WITH {CURRENT_ORDERS_CTE},
bounds AS (SELECT min(CAST(placed_at AS DATE)) AS lo, max(CAST(placed_at AS DATE)) AS hi
           FROM current_orders)
SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
FROM bounds WHERE lo <= hi"""

# SQL check (DuckDB dialect): the inclusive monthly calendar up to March 2026.
MONTH_SPINE_SQL = f"""WITH {CURRENT_ORDERS_CTE},
bounds AS (SELECT CAST(date_trunc('month', min(placed_at)) AS DATE) AS lo, DATE '2026-03-01' AS hi
           FROM current_orders)
SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
FROM bounds WHERE lo <= hi"""


def day_spine(spark: SparkSession, data_dir: str, lo: dt.date | None = None,
              hi: dt.date | None = None) -> DataFrame:
    """Every date from the first to the last sale date (or the given bounds)."""
    if lo is None or hi is None:
        first, last = ts.date_bounds(RetailData(spark, data_dir).orders_now)
        lo, hi = lo or first, hi or last
    return ts.spine(spark, lo, hi, "day")


def month_spine(spark: SparkSession, data_dir: str, hi: dt.date = dt.date(2026, 3, 1)) -> DataFrame:
    """Every month start from the first sale month to ``hi``."""
    lo, _ = ts.date_bounds(RetailData(spark, data_dir).orders_now, grain="month")
    return ts.spine(spark, lo, hi, "month")


def daily_sales_calendar(spark: SparkSession, data_dir: str, channel: str = "pos") -> DataFrame:
    """Daily shop sales over the full calendar, zero-filled, with weekday."""
    return ts.daily_sales_calendar(spark, RetailData(spark, data_dir).orders_now, channel)


def weekday_average(spark: SparkSession, data_dir: str, channel: str = "pos") -> DataFrame:
    """Days, total and mean daily shop sales per weekday, zero days included."""
    cal = ts.daily_sales_calendar(spark, RetailData(spark, data_dir).orders_now, channel)
    return ts.weekday_average(cal).select("dow", "weekday", "n_days", "total_sales", "avg_sales")


def weekday_average_naive(spark: SparkSession, data_dir: str, channel: str = "pos") -> DataFrame:
    """Mean daily shop sales per weekday over days with sales only."""
    return ts.weekday_average_naive(RetailData(spark, data_dir).orders_now, channel)


def weekday_extremes(spark: SparkSession, data_dir: str, channel: str = "pos") -> DataFrame:
    """Best and worst weekday by zero-filled mean daily shop sales."""
    return ts.weekday_extremes(weekday_average(spark, data_dir, channel))


def daily_sales_calendar_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """A zero-filled daily series for every channel value as stored."""
    return ts.daily_sales_calendar_by_channel(RetailData(spark, data_dir).orders_now)


def weekday_average_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled weekday means for every channel."""
    cal = ts.daily_sales_calendar_by_channel(RetailData(spark, data_dir).orders_now)
    return ts.weekday_average(cal, keys=("channel",)).select(
        "channel", "dow", "weekday", "n_days", "total_sales", "avg_sales")


def weekday_sales_report_table(spark: SparkSession, data_dir: str, channel: str = "pos") -> DataFrame:
    """Zero-filled and naive weekday means side by side, best and worst marked."""
    orders_now = RetailData(spark, data_dir).orders_now
    cal = ts.daily_sales_calendar(spark, orders_now, channel)
    averages = ts.weekday_average(cal)
    naive = ts.weekday_average_naive(orders_now, channel)
    return ts.weekday_sales_report(averages, naive)
