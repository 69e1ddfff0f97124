"""Row filters and row-level projections of sales lines.

The date filters resolve the data set's latest date first (a one-row
aggregate) and then filter on a literal, so the predicate reaches the
Parquet scan as a pushed filter and can prune files and row groups.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import (
    INTEGER_MEASURES, MEASURES, clean_measure, div_or_one, is_finite,
)

# Range labels of the report filter menu and their day counts.
TRAILING_LABELS = {"Last 7 days": 7, "Last 30 days": 30, "Last 90 days": 90, "Last 365 days": 365}
DEFAULT_TRAILING_DAYS = 30
CUSTOM_RANGE = re.compile(r"^custom:(\d{4}-\d{2}-\d{2}),(\d{4}-\d{2}-\d{2})$")
ALL_CATEGORIES = "All Categories"


def latest_date(df: DataFrame) -> dt.date | None:
    """The greatest non-NULL date: a single-row aggregate brought to the driver."""
    return df.agg(F.max("date").alias("d")).first()["d"]


def trailing_days_bounds(df: DataFrame, days: int) -> tuple[dt.date, dt.date] | None:
    last = latest_date(df)
    if last is None:
        return None
    return last - dt.timedelta(days=days - 1), last


def filter_between(df: DataFrame, start, end) -> DataFrame:
    """Rows with start <= date <= end; NULL dates never pass."""
    return df.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def filter_trailing_days(df: DataFrame, days: int | None) -> DataFrame:
    """The last ``days`` calendar days ending at the latest date of ``df`` (inclusive).

    The latest date comes from the frame passed in, before any other filter.
    ``None`` keeps every row.
    """
    if days is None:
        return df
    bounds = trailing_days_bounds(df, days)
    if bounds is None:
        return df.limit(0)
    return filter_between(df, *bounds)


def days_for_label(label: str | None) -> int | None:
    """'Last N days' gives N; any other non-empty label 30; an empty label no filter."""
    if label is None or label == "":
        return None
    return TRAILING_LABELS.get(label, DEFAULT_TRAILING_DAYS)


def filter_dimensions(df: DataFrame, category: str | None = None,
                      product_id: str | None = None) -> DataFrame:
    """Exact equality on category and product_id; empty values and 'All Categories' skip."""
    if category and category != ALL_CATEGORIES and "category" in df.columns:
        df = df.where(F.col("category") == F.lit(category))
    if product_id:
        df = df.where(F.col("product_id") == F.lit(product_id))
    return df


def filter_by_label(df: DataFrame, label: str | None, category: str | None = None) -> DataFrame:
    """Report filter by range label: latest date found first, then the category."""
    return filter_dimensions(filter_trailing_days(df, days_for_label(label)), category=category)


def parse_range(text: str) -> tuple[dt.date, dt.date] | None:
    m = CUSTOM_RANGE.match(text.strip()) if text else None
    if not m:
        return None
    try:
        return dt.date.fromisoformat(m.group(1)), dt.date.fromisoformat(m.group(2))
    except ValueError:
        return None


def filter_date_range(df: DataFrame, start=None, end=None, text: str | None = None) -> DataFrame:
    """Rows with start <= date <= end, from two dates or a 'custom:A,B' text.

    A malformed text means the last 30 days of the data.
    """
    if text is not None:
        parsed = parse_range(text)
        if parsed is None:
            return filter_trailing_days(df, DEFAULT_TRAILING_DAYS)
        start, end = parsed
    return filter_between(df, start, end)


def report_filter(df: DataFrame, days: int | None = None, category: str | None = None,
                  product_id: str | None = None) -> DataFrame:
    """Trailing-days window from the unfiltered latest date, then dimension filters."""
    return filter_dimensions(filter_trailing_days(df, days), category, product_id)


def with_unit_cost_margin(df: DataFrame, default_cost_ratio: float = 0.4) -> DataFrame:
    """unit_cost defaults to 40% of price; margin = (price - cost) / price * 100.

    A supplied cost is never overwritten; margin is NULL for a NULL or zero price.
    """
    if "unit_cost" in df.columns:
        cost = F.coalesce(F.col("unit_cost"), F.col("price") * F.lit(default_cost_ratio))
    else:
        cost = F.col("price") * F.lit(default_cost_ratio)
    return (df.withColumn("unit_cost", cost)
            .withColumn("margin", F.try_divide(F.col("price") - F.col("unit_cost"), F.col("price"))
                        * F.lit(100.0)))


def clean_numeric(df: DataFrame) -> DataFrame:
    """The five measures made safe for models: NULL, non-finite and negative become 0."""
    return df.withColumns({m: clean_measure(m, integer=m in INTEGER_MEASURES) for m in MEASURES})


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with every model input present and finite price and revenue."""
    needed = ["date", "product_id", "price", "stock_level", "quantity_sold",
              "reservations", "revenue"]
    cond = F.lit(True)
    for c in needed:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond & is_finite("price") & is_finite("revenue"))


def with_sales_stock_ratio(df: DataFrame) -> DataFrame:
    """ratio = quantity_sold / stock_level with a zero stock counting as one."""
    return df.withColumn("ratio", div_or_one("quantity_sold", "stock_level"))
