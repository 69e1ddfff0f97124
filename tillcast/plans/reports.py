"""Named report jobs over the sales lines of a table folder.

Each job takes ``(spark, base_dir)``, reads ``daily_sales`` (and other tables)
from that folder and returns a DataFrame.  Where a job's result can be stated
in plain SQL, the statement sits beside it as a ``*_SQL`` constant written for
DuckDB over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.columns import calendar_columns, money_text, number_text, percent_text
from tillcast.operators import filters, reports, timeseries
from tillcast.sources.tables import REPORT_COLUMNS, read_sales

# Shared SQL fragments: finite revenue sum and a NULL-skipping integer sum, 0 over no values.
_FIN_REV = "coalesce(sum(CASE WHEN isfinite(revenue) THEN revenue END), 0.0)"


def _isum(c: str) -> str:
    return f"CAST(coalesce(sum({c}), 0) AS BIGINT)"


_FIRST_NAME = ("(min({'d': date, 'n': product_name}) FILTER "
               "(WHERE date IS NOT NULL AND product_name IS NOT NULL)).n")


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar fields of every distinct date in the sales data."""
    dates = read_sales(spark, base_dir).where(F.col("date").isNotNull()).select("date").distinct()
    return dates.withColumns(calendar_columns("date"))


CALENDAR_FEATURES_SQL = """
SELECT date, CAST(isodow(date) - 1 AS INT) AS day_of_week, CAST(month(date) AS INT) AS month,
       CAST(day(date) AS INT) AS day_of_month, CAST(quarter(date) AS INT) AS quarter,
       CAST(weekofyear(date) AS INT) AS week_of_year,
       CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INT) AS is_weekend,
       CAST(CASE WHEN day(date) = 1 THEN 1 ELSE 0 END AS INT) AS is_month_start,
       CAST(CASE WHEN date = last_day(date) THEN 1 ELSE 0 END AS INT) AS is_month_end
FROM (SELECT DISTINCT date FROM daily_sales WHERE date IS NOT NULL)
"""


def divide_or_one(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line, units sold over stock where a zero stock counts as one."""
    df = read_sales(spark, base_dir).select("source_file_id", "line_no", "quantity_sold",
                                            "stock_level")
    return filters.with_sales_stock_ratio(df)


DIVIDE_OR_ONE_SQL = """
SELECT source_file_id, line_no, quantity_sold, stock_level,
       quantity_sold / (CASE WHEN stock_level = 0 THEN 1 ELSE stock_level END)::DOUBLE AS ratio
FROM daily_sales
"""


def daily_series(spark: SparkSession, base_dir: str, measure: str = "revenue",
                 by_product: bool = True) -> DataFrame:
    """Daily total of one measure, per product or for the whole data set."""
    return reports.daily_series(read_sales(spark, base_dir), measure, by_product) \
        .select("product_id", "date", "value")


DAILY_SERIES_SQL = """
SELECT product_id, date, coalesce(sum(CASE WHEN isfinite(revenue) THEN revenue END), 0.0) AS value
FROM daily_sales WHERE date IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id, date
"""


def daily_panel(spark: SparkSession, base_dir: str, by_product: bool = True) -> DataFrame:
    """Per day (and product): mean stock, summed units, reservations and revenue, row count."""
    return reports.daily_panel(read_sales(spark, base_dir), by_product)


DAILY_PANEL_SQL = f"""
SELECT product_id, date, avg(stock_level) AS avg_stock, {_isum('quantity_sold')} AS quantity_sold,
       {_isum('reservations')} AS reservations, {_FIN_REV} AS revenue,
       CAST(count(*) AS BIGINT) AS row_count
FROM daily_sales WHERE date IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id, date
"""


def daily_inventory(spark: SparkSession, base_dir: str, product_id: str | None = None) -> DataFrame:
    """Daily stock, units, reservations and turnover for the inventory chart."""
    return reports.daily_inventory(read_sales(spark, base_dir), product_id)


DAILY_INVENTORY_SQL = f"""
SELECT date, avg_stock, quantity_sold, reservations,
       quantity_sold / (CASE WHEN avg_stock = 0 THEN 1 ELSE avg_stock END) AS turnover_ratio
FROM (SELECT date, avg(stock_level) AS avg_stock, {_isum('quantity_sold')} AS quantity_sold,
             {_isum('reservations')} AS reservations
      FROM daily_sales WHERE date IS NOT NULL GROUP BY date)
"""


def product_daily_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product and day: units sold over mean stock."""
    return reports.product_daily_turnover(read_sales(spark, base_dir))


PRODUCT_DAILY_TURNOVER_SQL = f"""
SELECT date, product_id, quantity_sold, avg_stock,
       quantity_sold / (CASE WHEN avg_stock = 0 THEN 1 ELSE avg_stock END) AS turnover
FROM (SELECT date, product_id, {_isum('quantity_sold')} AS quantity_sold,
             avg(stock_level) AS avg_stock
      FROM daily_sales WHERE date IS NOT NULL AND product_id IS NOT NULL GROUP BY date, product_id)
"""


def daily_price_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unweighted mean, lowest and highest price per day."""
    return reports.daily_price_band(read_sales(spark, base_dir))


DAILY_PRICE_BAND_SQL = """
SELECT date, avg(p) AS avg_price, min(p) AS min_price, max(p) AS max_price
FROM (SELECT date, CASE WHEN isfinite(price) THEN price END AS p FROM daily_sales
      WHERE date IS NOT NULL) GROUP BY date
"""


def product_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: display name and mean stock level."""
    return reports.product_stock(read_sales(spark, base_dir))


PRODUCT_STOCK_SQL = f"""
SELECT product_id, {_FIRST_NAME} AS product_name, avg(stock_level) AS avg_stock
FROM daily_sales WHERE product_id IS NOT NULL GROUP BY product_id
"""


def product_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product totals with turnover ratio and revenue per unit."""
    return reports.product_comparison(read_sales(spark, base_dir))


PRODUCT_COMPARISON_SQL = f"""
SELECT product_id, product_name, revenue, quantity_sold, reservations, avg_stock,
       quantity_sold / (CASE WHEN avg_stock = 0 THEN 1 ELSE avg_stock END) AS turnover_ratio,
       revenue / (CASE WHEN quantity_sold = 0 THEN 1 ELSE quantity_sold END)::DOUBLE
           AS revenue_per_unit
FROM (SELECT product_id, {_FIRST_NAME} AS product_name, {_FIN_REV} AS revenue,
             {_isum('quantity_sold')} AS quantity_sold, {_isum('reservations')} AS reservations,
             avg(stock_level) AS avg_stock
      FROM daily_sales WHERE product_id IS NOT NULL GROUP BY product_id)
"""


def employee_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, units and line count per employee."""
    return reports.employee_sales(read_sales(spark, base_dir))


EMPLOYEE_SALES_SQL = f"""
SELECT employee_id, {_FIN_REV} AS revenue, {_isum('quantity_sold')} AS quantity_sold,
       CAST(count(*) AS BIGINT) AS rows
FROM daily_sales WHERE employee_id IS NOT NULL GROUP BY employee_id
"""


def revenue_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines split into four revenue tiers at the exact revenue quartiles, with tier totals."""
    return reports.revenue_quartiles(read_sales(spark, base_dir), exact=True)


REVENUE_QUARTILES_SQL = """
WITH r AS (SELECT revenue, quantity_sold FROM daily_sales WHERE isfinite(revenue)),
e AS (SELECT quantile_cont(revenue, 0.25) AS q1, quantile_cont(revenue, 0.5) AS q2,
             quantile_cont(revenue, 0.75) AS q3, max(revenue) AS q4 FROM r),
t AS (SELECT CASE WHEN revenue <= q1 THEN 'Low' WHEN revenue <= q2 THEN 'Medium'
                  WHEN revenue <= q3 THEN 'High' ELSE 'Premium' END AS tier, revenue, quantity_sold
      FROM r, e),
tiers AS (SELECT 'Low' AS tier, q1 AS upper_edge FROM e UNION ALL SELECT 'Medium', q2 FROM e
          UNION ALL SELECT 'High', q3 FROM e UNION ALL SELECT 'Premium', q4 FROM e)
SELECT tiers.tier, upper_edge, coalesce(sum(revenue), 0.0) AS revenue,
       CAST(coalesce(sum(quantity_sold), 0) AS BIGINT) AS quantity_sold,
       CAST(count(t.tier) AS BIGINT) AS rows
FROM tiers LEFT JOIN t ON tiers.tier = t.tier GROUP BY tiers.tier, upper_edge
"""


def inventory_optimization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product stock mean and spread, totals, turnover and days of inventory."""
    return reports.inventory_optimization(read_sales(spark, base_dir))


INVENTORY_OPTIMIZATION_SQL = f"""
SELECT product_id, avg_stock, stock_std, total_sold, total_reservations,
       total_sold / (CASE WHEN avg_stock = 0 THEN 1 ELSE avg_stock END) AS turnover_ratio,
       CASE WHEN total_sold / 30.0 + 1 <> 0 THEN avg_stock / (total_sold / 30.0 + 1) END
           AS days_of_inventory
FROM (SELECT product_id, avg(stock_level) AS avg_stock, stddev_samp(stock_level) AS stock_std,
             {_isum('quantity_sold')} AS total_sold, {_isum('reservations')} AS total_reservations
      FROM daily_sales WHERE product_id IS NOT NULL GROUP BY product_id)
"""


def category_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category totals, mean stock and share of total revenue."""
    return reports.category_performance(read_sales(spark, base_dir))


CATEGORY_PERFORMANCE_SQL = f"""
SELECT category, revenue, quantity_sold, reservations, avg_stock,
       CASE WHEN sum(revenue) OVER () <> 0 THEN revenue / sum(revenue) OVER () * 100 END
           AS market_share
FROM (SELECT category, {_FIN_REV} AS revenue, {_isum('quantity_sold')} AS quantity_sold,
             {_isum('reservations')} AS reservations, avg(stock_level) AS avg_stock
      FROM daily_sales WHERE category IS NOT NULL GROUP BY category)
"""


def monthly_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent change in revenue from the first to the last calendar month."""
    return reports.monthly_growth(read_sales(spark, base_dir))


MONTHLY_GROWTH_SQL = f"""
WITH m AS (SELECT date_trunc('month', date)::DATE AS month, {_FIN_REV} AS revenue
           FROM daily_sales WHERE date IS NOT NULL GROUP BY 1),
e AS (SELECT min(month) AS fm, max(month) AS lm, count(*) AS n FROM m)
SELECT fm AS first_month, lm AS last_month, f.revenue AS first_revenue, l.revenue AS last_revenue,
       CASE WHEN n = 1 THEN 0.0 WHEN f.revenue = 0 THEN NULL
            ELSE round_even((l.revenue - f.revenue) / f.revenue * 100 * 10, 0) / 10 END
           AS growth_rate
FROM e JOIN m f ON f.month = fm JOIN m l ON l.month = lm
"""


def peak_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The year-month with the most revenue, labelled like 'March 2024'."""
    return reports.peak_month(read_sales(spark, base_dir))


PEAK_MONTH_SQL = f"""
SELECT month AS month_start, strftime(month, '%B %Y') AS label, revenue
FROM (SELECT date_trunc('month', date)::DATE AS month, {_FIN_REV} AS revenue
      FROM daily_sales WHERE date IS NOT NULL GROUP BY 1)
ORDER BY revenue DESC, month ASC LIMIT 1
"""


def product_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct products with their display names."""
    return reports.product_list(read_sales(spark, base_dir))


PRODUCT_LIST_SQL = f"""
SELECT product_id, {_FIRST_NAME} AS product_name
FROM daily_sales WHERE product_id IS NOT NULL GROUP BY product_id
"""


def category_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct categories, sorted, for the filter menu."""
    return reports.category_list(read_sales(spark, base_dir))


CATEGORY_LIST_SQL = """
SELECT DISTINCT category FROM daily_sales WHERE category IS NOT NULL ORDER BY category COLLATE C
"""


def top_reserved_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten products with the most reservations."""
    return reports.top_reserved_products(read_sales(spark, base_dir))


TOP_RESERVED_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY reservations DESC, product_id) AS INT) AS rank,
       product_id, product_name, reservations
FROM (SELECT product_id, {_FIRST_NAME} AS product_name, {_isum('reservations')} AS reservations
      FROM daily_sales WHERE product_id IS NOT NULL GROUP BY product_id)
ORDER BY rank LIMIT 10
"""


def kpi_summary(spark: SparkSession, base_dir: str, days: int | None = None,
                category: str | None = None, product_id: str | None = None) -> DataFrame:
    """Headline figures: total revenue, products, mean stock and total reservations."""
    df = filters.report_filter(read_sales(spark, base_dir), days, category, product_id)
    return reports.kpi_summary(df)


KPI_SUMMARY_SQL = f"""
SELECT {_FIN_REV} AS total_revenue, CAST(count(DISTINCT product_id) AS BIGINT) AS products,
       avg(stock_level) AS avg_stock, {_isum('reservations')} AS total_reservations
FROM daily_sales
"""


def top_product_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily mean price of the five products with the most revenue."""
    return reports.top_product_prices(read_sales(spark, base_dir))


TOP_PRODUCT_PRICES_SQL = f"""
WITH top AS (SELECT product_id, CAST(row_number() OVER (ORDER BY rev DESC, product_id) AS INT) AS rank
             FROM (SELECT product_id, {_FIN_REV} AS rev FROM daily_sales
                   WHERE product_id IS NOT NULL GROUP BY product_id)
             ORDER BY rank LIMIT 5)
SELECT rank, s.product_id, date, avg(CASE WHEN isfinite(price) THEN price END) AS avg_price
FROM daily_sales s JOIN top ON s.product_id = top.product_id
WHERE date IS NOT NULL GROUP BY rank, s.product_id, date
"""


def dashboard_tables(spark: SparkSession, base_dir: str, days: int = 7,
                     category: str | None = None, product_id: str | None = None) -> DataFrame:
    """The four dashboard tables for the last ``days`` days, from one aggregation."""
    df = filters.report_filter(read_sales(spark, base_dir), days, category, product_id)
    return reports.dashboard_tables(df)


DASHBOARD_TABLES_SQL = f"""
WITH f AS (SELECT * FROM daily_sales
           WHERE date BETWEEN (SELECT max(date) FROM daily_sales) - 6
                          AND (SELECT max(date) FROM daily_sales)),
d AS (SELECT date, {_FIN_REV} AS revenue, {_isum('reservations')} AS reservations
      FROM f GROUP BY date),
p AS (SELECT product_id, {_FIRST_NAME} AS product_name, {_FIN_REV} AS revenue,
             {_isum('quantity_sold')} AS quantity_sold, {_isum('reservations')} AS reservations,
             avg(stock_level) AS avg_stock
      FROM f WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT 'daily_revenue' AS view, date, NULL::VARCHAR AS product_id, NULL::VARCHAR AS product_name,
       revenue, NULL::BIGINT AS quantity_sold, NULL::BIGINT AS reservations,
       NULL::DOUBLE AS avg_stock FROM d
UNION ALL SELECT 'daily_reservations', date, NULL, NULL, NULL, NULL, reservations, NULL FROM d
UNION ALL SELECT 'product_stock', NULL, product_id, product_name, NULL, NULL, NULL, avg_stock FROM p
UNION ALL SELECT 'product_comparison', NULL, product_id, product_name, revenue, quantity_sold,
                 reservations, avg_stock FROM p
"""


def format_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category report with display-formatted numbers."""
    perf = reports.category_performance(read_sales(spark, base_dir))
    return perf.select("category", money_text("revenue").alias("revenue_text"),
                       percent_text("market_share").alias("share_text"),
                       number_text("quantity_sold", 0).alias("quantity_text"),
                       number_text("avg_stock", 2).alias("stock_text"))


def trend_report_90d(spark: SparkSession, base_dir: str, days: int = 90) -> DataFrame:
    """How sales trended over the last ``days`` days: daily totals with moving averages."""
    df = filters.filter_trailing_days(read_sales(spark, base_dir), days)
    return timeseries.trend_report(df)


TREND_REPORT_90D_SQL = f"""
WITH d AS (SELECT date, {_FIN_REV} AS revenue, {_isum('quantity_sold')} AS quantity_sold,
                  {_isum('reservations')} AS reservations, avg(stock_level) AS avg_stock
           FROM daily_sales
           WHERE date BETWEEN (SELECT max(date) FROM daily_sales) - 89
                          AND (SELECT max(date) FROM daily_sales)
           GROUP BY date)
SELECT date, revenue, quantity_sold, reservations, avg_stock,
       CASE WHEN count(revenue) OVER w7 = 7 THEN avg(revenue) OVER w7 END AS revenue_ma7,
       CASE WHEN count(revenue) OVER w30 = 30 THEN avg(revenue) OVER w30 END AS revenue_ma30,
       CASE WHEN count(quantity_sold) OVER w7 = 7 THEN avg(quantity_sold) OVER w7 END AS quantity_ma7
FROM d
WINDOW w7 AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""


def filter_trailing_days(spark: SparkSession, base_dir: str, label: str = "Last 30 days",
                         category: str | None = None) -> DataFrame:
    """Lines of the last N days (from the whole data set's latest date), then a category."""
    df = read_sales(spark, base_dir).select(*REPORT_COLUMNS)
    return filters.filter_by_label(df, label, category)


FILTER_TRAILING_DAYS_SQL = """
SELECT date, product_id, product_name, category, price, stock_level, quantity_sold, reservations,
       revenue, source_file_id, line_no
FROM daily_sales
WHERE date BETWEEN (SELECT max(date) FROM daily_sales) - 29 AND (SELECT max(date) FROM daily_sales)
"""


def filter_date_range(spark: SparkSession, base_dir: str,
                      text: str = "custom:2023-01-01,2023-03-31") -> DataFrame:
    """Lines whose date lies in a range given as 'custom:start,end'."""
    df = read_sales(spark, base_dir).select(*REPORT_COLUMNS)
    return filters.filter_date_range(df, text=text)


FILTER_DATE_RANGE_SQL = """
SELECT date, product_id, product_name, category, price, stock_level, quantity_sold, reservations,
       revenue, source_file_id, line_no
FROM daily_sales WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
"""


def filter_dimensions(spark: SparkSession, base_dir: str, category: str | None = "Pain Relief",
                      product_id: str | None = None) -> DataFrame:
    """Lines of one category and/or one product (exact match)."""
    df = read_sales(spark, base_dir).select(*REPORT_COLUMNS)
    return filters.filter_dimensions(df, category, product_id)


FILTER_DIMENSIONS_SQL = """
SELECT date, product_id, product_name, category, price, stock_level, quantity_sold, reservations,
       revenue, source_file_id, line_no
FROM daily_sales WHERE category = 'Pain Relief'
"""


def unit_cost_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line with its unit cost (default 40% of price) and percentage margin."""
    df = read_sales(spark, base_dir).select("source_file_id", "line_no", "date", "product_id",
                                            "price", "unit_cost")
    return filters.with_unit_cost_margin(df)


UNIT_COST_MARGIN_SQL = """
SELECT source_file_id, line_no, date, product_id, price, uc AS unit_cost,
       CASE WHEN price <> 0 THEN (price - uc) / price * 100 END AS margin
FROM (SELECT *, coalesce(unit_cost, 0.4 * price) AS uc FROM daily_sales)
"""


def clean_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five measures with missing, non-finite and negative values set to 0."""
    df = read_sales(spark, base_dir).select("source_file_id", "line_no", "date", "product_id",
                                            "price", "stock_level", "quantity_sold",
                                            "reservations", "revenue")
    return filters.clean_numeric(df)


CLEAN_NUMERIC_SQL = """
SELECT source_file_id, line_no, date, product_id,
       CASE WHEN isfinite(price) AND price >= 0 THEN price ELSE 0.0 END AS price,
       CASE WHEN stock_level >= 0 THEN stock_level ELSE 0 END AS stock_level,
       CASE WHEN quantity_sold >= 0 THEN quantity_sold ELSE 0 END AS quantity_sold,
       CASE WHEN reservations >= 0 THEN reservations ELSE 0 END AS reservations,
       CASE WHEN isfinite(revenue) AND revenue >= 0 THEN revenue ELSE 0.0 END AS revenue
FROM daily_sales
"""


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines with every model input present and finite."""
    return filters.drop_incomplete(read_sales(spark, base_dir).select(*REPORT_COLUMNS))


DROP_INCOMPLETE_SQL = """
SELECT date, product_id, product_name, category, price, stock_level, quantity_sold, reservations,
       revenue, source_file_id, line_no
FROM daily_sales
WHERE date IS NOT NULL AND product_id IS NOT NULL AND stock_level IS NOT NULL
  AND quantity_sold IS NOT NULL AND reservations IS NOT NULL
  AND isfinite(price) AND isfinite(revenue)
"""
