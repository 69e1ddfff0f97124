"""Report jobs agree with their SQL statements on the sample tables and the odd tables."""

import pytest

from tillcast.plans import reports as R
from conftest import compare_with_sql

CASES = [
    (R.calendar_features, R.CALENDAR_FEATURES_SQL, False),
    (R.divide_or_one, R.DIVIDE_OR_ONE_SQL, False),
    (R.daily_series, R.DAILY_SERIES_SQL, False),
    (R.daily_panel, R.DAILY_PANEL_SQL, False),
    (R.daily_inventory, R.DAILY_INVENTORY_SQL, False),
    (R.product_daily_turnover, R.PRODUCT_DAILY_TURNOVER_SQL, False),
    (R.daily_price_band, R.DAILY_PRICE_BAND_SQL, False),
    (R.product_stock, R.PRODUCT_STOCK_SQL, False),
    (R.product_comparison, R.PRODUCT_COMPARISON_SQL, False),
    (R.employee_sales, R.EMPLOYEE_SALES_SQL, False),
    (R.revenue_quartiles, R.REVENUE_QUARTILES_SQL, False),
    (R.inventory_optimization, R.INVENTORY_OPTIMIZATION_SQL, False),
    (R.category_performance, R.CATEGORY_PERFORMANCE_SQL, False),
    (R.monthly_growth, R.MONTHLY_GROWTH_SQL, False),
    (R.peak_month, R.PEAK_MONTH_SQL, False),
    (R.product_list, R.PRODUCT_LIST_SQL, False),
    (R.category_list, R.CATEGORY_LIST_SQL, True),
    (R.top_reserved_products, R.TOP_RESERVED_PRODUCTS_SQL, False),
    (R.kpi_summary, R.KPI_SUMMARY_SQL, False),
    (R.top_product_prices, R.TOP_PRODUCT_PRICES_SQL, False),
    (R.dashboard_tables, R.DASHBOARD_TABLES_SQL, False),
    (R.trend_report_90d, R.TREND_REPORT_90D_SQL, False),
    (R.filter_trailing_days, R.FILTER_TRAILING_DAYS_SQL, False),
    (R.filter_date_range, R.FILTER_DATE_RANGE_SQL, False),
    (R.filter_dimensions, R.FILTER_DIMENSIONS_SQL, False),
    (R.unit_cost_margin, R.UNIT_COST_MARGIN_SQL, False),
    (R.clean_numeric, R.CLEAN_NUMERIC_SQL, False),
    (R.drop_incomplete, R.DROP_INCOMPLETE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_report_matches_sql(spark, request, folder, job, sql, ordered):
    base = request.getfixturevalue(folder)
    compare_with_sql(job(spark, base), sql, base, ordered=ordered)
