"""Every job with a SQL statement of what it returns is compared with DuckDB
running that SQL over the same Parquet tables, on the regular sample and on
the sample with NULLs, repeated rows and repeated keys."""

import os

import pytest

from samples import data_root, duck_for, sf_dir
from compare import assert_same_rows
from tidewater.plans import calendar, catalog, customers, finance, forecast, quality, recommend, views
from tidewater.streaming import jobs as streams
from tidewater.streaming import visits

CASES = {
    "next_purchase_patterns": (recommend.next_purchase_patterns, recommend.NEXT_PURCHASE_PATTERNS_SQL),
    "customer_order_value": (customers.customer_order_value, customers.CUSTOMER_ORDER_VALUE_SQL),
    "customer_metrics": (customers.customer_metrics, customers.CUSTOMER_METRICS_SQL),
    "loyal_customers": (customers.loyal_customers, customers.LOYAL_CUSTOMERS_SQL),
    "cohort_top_category": (customers.cohort_top_category, customers.COHORT_TOP_CATEGORY_SQL),
    "cohort_category_ranking": (customers.cohort_category_ranking, customers.COHORT_CATEGORY_RANKING_SQL),
    "daily_sales_calendar": (calendar.daily_sales_calendar, calendar.DAILY_SALES_CALENDAR_SQL),
    "weekday_average": (calendar.weekday_average, calendar.WEEKDAY_AVERAGE_SQL),
    "weekday_average_naive": (calendar.weekday_average_naive, calendar.WEEKDAY_AVERAGE_NAIVE_SQL),
    "weekday_extremes": (calendar.weekday_extremes, calendar.WEEKDAY_EXTREMES_SQL),
    "daily_sales_calendar_by_channel": (calendar.daily_sales_calendar_by_channel,
                                        calendar.DAILY_SALES_CALENDAR_BY_CHANNEL_SQL),
    "weekday_average_by_channel": (calendar.weekday_average_by_channel,
                                   calendar.WEEKDAY_AVERAGE_BY_CHANNEL_SQL),
    "weekday_sales_report": (calendar.weekday_sales_report_table, calendar.WEEKDAY_SALES_REPORT_SQL),
    "day_spine": (calendar.day_spine, calendar.DAY_SPINE_SQL),
    "month_spine": (calendar.month_spine, calendar.MONTH_SPINE_SQL),
    "monthly_demand": (forecast.monthly_demand, forecast.MONTHLY_DEMAND_SQL),
    "demand_last_12_months": (forecast.demand_last_12_months, forecast.DEMAND_LAST_12_MONTHS_SQL),
    "moving_average_forecast": (forecast.moving_average_forecast, forecast.MOVING_AVERAGE_FORECAST_SQL),
    "forecast_table": (forecast.forecast_table, forecast.FORECAST_TABLE_SQL),
    "forecast_accuracy": (forecast.forecast_accuracy, forecast.FORECAST_ACCURACY_SQL),
    "monthly_demand_by_product": (forecast.monthly_demand_by_product, forecast.MONTHLY_DEMAND_BY_PRODUCT_SQL),
    "forecast_backtest_by_product": (forecast.forecast_backtest_by_product,
                                     forecast.FORECAST_BACKTEST_BY_PRODUCT_SQL),
    "rolling_origin_backtest": (forecast.rolling_origin_backtest, forecast.ROLLING_ORIGIN_BACKTEST_SQL),
    "category_monthly_units": (forecast.category_monthly_units, forecast.CATEGORY_MONTHLY_UNITS_SQL),
}


CASES.update({
    "interactions": (recommend.interactions, recommend.INTERACTIONS_SQL),
    "interaction_shape": (recommend.interaction_shape, recommend.INTERACTION_SHAPE_SQL),
    "item_similarity": (recommend.item_similarity, recommend.ITEM_SIMILARITY_SQL),
    "similar_products": (recommend.similar_products, recommend.SIMILAR_PRODUCTS_SQL),
    "similar_products_all": (recommend.similar_products_all, recommend.SIMILAR_PRODUCTS_ALL_SQL),
    "category_ancestry": (catalog.category_ancestry, catalog.CATEGORY_ANCESTRY_SQL),
    "category_rollup_units": (catalog.category_rollup_units, catalog.CATEGORY_ROLLUP_UNITS_SQL),
    "orders_current": (quality.orders_current, quality.ORDERS_CURRENT_SQL),
    "orders_summary": (quality.orders_summary, quality.ORDERS_SUMMARY_SQL),
    "status_breakdown": (quality.status_breakdown, quality.STATUS_BREAKDOWN_SQL),
    "repeated_keys_report": (quality.repeated_keys_report, quality.REPEATED_KEYS_REPORT_SQL),
    "duplicate_product_names": (forecast.duplicate_product_names, quality.DUPLICATE_PRODUCT_NAMES_SQL),
    "product_lookup": (forecast.product_lookup, quality.PRODUCT_LOOKUP_SQL),
    "null_profile": (quality.null_profile, quality.NULL_PROFILE_SQL),
    "constraint_check": (quality.constraint_check, quality.CONSTRAINT_CHECK_SQL),
    "orphan_lines_report": (quality.orphan_lines_report, quality.ORPHAN_LINES_REPORT_SQL),
    "late_recorded_orders": (quality.late_recorded_orders, quality.LATE_RECORDED_ORDERS_SQL),
    "analytics_views": (views.analytics_views, customers.LOYAL_CUSTOMERS_SQL),
    "basket_affinity": (recommend.basket_affinity, recommend.BASKET_AFFINITY_SQL),
    "sales_totals_all_levels": (finance.sales_totals_all_levels, finance.SALES_TOTALS_ALL_LEVELS_SQL),
    "stream_visit_sessions": (visits.stream_visit_sessions, visits.STREAM_VISIT_SESSIONS_SQL),
    "stream_click_conversion": (visits.stream_click_conversion, visits.STREAM_CLICK_CONVERSION_SQL),
    "category_gross_margin": (finance.category_gross_margin, finance.CATEGORY_GROSS_MARGIN_SQL),
    "forecast_method_selection": (forecast.forecast_method_selection, forecast.FORECAST_METHOD_SELECTION_SQL),
    "cross_sell_recommendations": (recommend.cross_sell_recommendations,
                                   recommend.CROSS_SELL_RECOMMENDATIONS_SQL),
    "customer_retention_cohorts": (customers.customer_retention_cohorts,
                                   customers.CUSTOMER_RETENTION_COHORTS_SQL),
    "order_version_history": (streams.order_version_history, streams.ORDER_VERSION_HISTORY_SQL),
})


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, sample):
    job, sql = CASES[name]
    folder = sf_dir(sample) if sample.startswith("sf") else os.path.join(data_root(), sample)
    con = duck_for(folder)
    result = job(spark, folder)
    assert_same_rows(result, con.sql(sql).fetchall())



@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_nested_diagnostic_matches_flat_sql(spark, sample):
    folder = sf_dir(sample) if sample.startswith("sf") else os.path.join(data_root(), sample)
    con = duck_for(folder)
    row = quality.orders_diagnostic_table(spark, folder).collect()[0]
    summary = con.sql(quality.ORDERS_SUMMARY_SQL).fetchall()[0]
    assert (row.n_rows, row.n_columns, row.first_at, row.last_at) == summary[:4]
    assert (row.min_total, row.max_total) == summary[4:6]
    assert abs(row.avg_total - summary[6]) <= 1e-9 * abs(summary[6])
    statuses = sorted(con.sql(quality.STATUS_BREAKDOWN_SQL).fetchall(), key=lambda r: r[3])
    assert [(s.status, s.n) for s in row.status_breakdown] == [(s[0], s[1]) for s in statuses]
    nulls = [r for r in con.sql(quality.NULL_PROFILE_SQL).fetchall() if r[0] == "store_orders"]
    assert [(c.column_name, c.n_nulls) for c in row.null_columns] == [(r[1], r[3]) for r in nulls]


def test_report_documents_match_flat_sql(spark, duck):
    from tidewater.plans import reports
    row = reports.report_documents(spark, sf_dir("sf0.01")).collect()[0]
    assert_same_rows(spark.createDataFrame(row.customers), duck.sql(customers.LOYAL_CUSTOMERS_SQL).fetchall())
    top = duck.sql(customers.COHORT_TOP_CATEGORY_SQL).fetchall()[0]
    assert (row.top_category.category_id, row.top_category.category_name, row.top_category.units) == top
    assert [(s.rank, s.status, s.n) for s in row.statuses] == \
        [(r[3], r[0], r[1]) for r in sorted(duck.sql(quality.STATUS_BREAKDOWN_SQL).fetchall(), key=lambda r: r[3])]


def test_loyal_customers_report_matches_flat_sql(spark, duck, tmp_path):
    from tidewater.plans import reports
    rows = reports.loyal_customers_report(spark, sf_dir("sf0.01"), str(tmp_path / "doc"))
    top = duck.sql(customers.COHORT_TOP_CATEGORY_SQL).fetchall()[0]
    want = [r + top for r in duck.sql(customers.LOYAL_CUSTOMERS_SQL).fetchall()]
    assert_same_rows(rows, want)


def test_demand_forecast_backtest_matches_flat_sql(spark, duck, tmp_path):
    from tidewater.plans import reports
    rows = reports.demand_forecast_backtest(spark, sf_dir("sf0.01"), str(tmp_path / "table"))
    acc = duck.sql(forecast.FORECAST_ACCURACY_SQL).fetchall()[0]
    want = [r + (acc[1], acc[2], acc[3]) for r in duck.sql(forecast.FORECAST_TABLE_SQL).fetchall()]
    assert_same_rows(rows, want)
    assert spark.read.parquet(str(tmp_path / "table")).count() == len(want)
