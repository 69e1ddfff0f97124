"""The analytics page: every figure of the page from one filtered input.

The filtered lines are cached once; the three series backtests, the five
descriptive reports and the sales and price figures are all derived from
that one scan.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import filters, ml, reports, series_models, timeseries, trend
from tillcast.operators.series_models import TEST_DAYS
from tillcast.sources.tables import read_sales

ANALYTICS_COLUMNS = ["date", "product_id", "product_name", "category", "price", "stock_level",
                     "quantity_sold", "reservations", "revenue", "unit_cost", "employee_id"]


def analytics_tables(sales: DataFrame, days: int | None = 30, category: str | None = None,
                     product_id: str | None = None) -> dict[str, DataFrame]:
    """All analytics tables for one filter, keyed by name."""
    rows = filters.report_filter(sales.select(*ANALYTICS_COLUMNS), days, category, product_id).cache()
    daily_revenue = series_models.daily_totals(rows, "revenue", by_product=False)
    panel = reports.daily_panel(rows, by_product=False)
    return {
        "revenue_series": timeseries.revenue_moving_avg(rows),
        "inventory_series": reports.daily_inventory(rows),
        "reservation_series": timeseries.reservations_moving_avg(rows),
        "revenue_backtest": series_models.backtest_series(
            daily_revenue, series_models.REVENUE_ORDER, min_dates=30, fill_calendar=True).drop(*TEST_DAYS),
        "inventory_backtest": ml.backtest_stock(timeseries.daily_stock_features(rows)),
        "reservation_backtest": trend.backtest_with_regressors(
            panel, "reservations", ["avg_stock", "quantity_sold"]).drop(*TEST_DAYS),
        "product_turnover": reports.product_daily_turnover(rows),
        "top_reserved": reports.top_reserved_products(rows),
        "price_band": reports.daily_price_band(rows),
        "sales_by_seller": reports.employee_sales(rows),
        "sales_trend": timeseries.sales_trend(rows),
        "sales_metrics": timeseries.sales_metrics(rows),
        "price_metrics": timeseries.price_metrics(rows),
    }


def _long(name: str, table: DataFrame) -> DataFrame:
    """A table as one row for each of its figures: numbers in ``value``, words in ``text``."""
    item = next((c for c in ("product_id", "employee_id") if c in table.columns), None)
    figures = [F.struct(F.lit(c).alias("figure"), (F.lit(None) if t == "string" else F.col(c)).cast("double").alias("value"),
                        (F.col(c) if t == "string" else F.lit(None)).cast("string").alias("text"))
               for c, t in table.dtypes if c not in ("date", item)]
    return table.select(F.lit(name).alias("section"),
                        (F.col("date") if "date" in table.columns else F.lit(None)).cast("date").alias("date"),
                        (F.col(item) if item else F.lit(None)).cast("string").alias("item"),
                        F.explode(F.array(*figures)).alias("_f")).select("section", "date", "item", "_f.*")


def analytics_report(spark: SparkSession, base_dir: str, days: int | None = 30,
                     category: str | None = None, product_id: str | None = None) -> DataFrame:
    """Every table of the page as (section, date, item, figure, value, text) rows.

    ``item`` is the product or seller of a row.  A backtest on too few days
    has a status or NULL errors.
    """
    tables = analytics_tables(read_sales(spark, base_dir), days, category, product_id)
    return functools.reduce(DataFrame.unionByName, [_long(name, table) for name, table in tables.items()])
