"""A six-line hand-sized example with values worked out from the formulas.

The lines are made up for the test: three products over a week, with a zero
stock, a zero sale and a gap in the calendar.
"""

import datetime as dt

import pytest

from tillcast.operators import filters, reports, timeseries
from tillcast.sources.tables import SALES_SCHEMA, bind_by_name

ROWS = [
    ("2024-01-30", "P001", "Alpha", "OTC", 10.0, 100, 10, 2, 100.0),
    ("2024-01-31", "P001", "Alpha", "OTC", 12.0, 80, 5, 0, 60.0),
    ("2024-02-01", "P001", "Alpha", "OTC", 10.0, 60, 20, 4, 200.0),
    ("2024-01-30", "P002", "Beta", "RX", 50.0, 0, 2, 3, 100.0),
    ("2024-02-01", "P002", "Beta", "RX", 40.0, 0, 0, 3, 0.0),
    ("2024-02-07", "P003", "Gamma", "OTC", 5.0, 30, 8, 1, 40.0),
]


@pytest.fixture(scope="module")
def hand(spark):
    df = spark.createDataFrame(
        [(dt.date.fromisoformat(r[0]), *r[1:]) for r in ROWS],
        "date date, product_id string, product_name string, category string, price double, "
        "stock_level bigint, quantity_sold bigint, reservations bigint, revenue double")
    return bind_by_name(df, SALES_SCHEMA)


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_trailing_days_use_latest_date_before_category(hand):
    assert filters.filter_trailing_days(hand, 7).count() == 3
    assert filters.filter_by_label(hand, "Last 7 days", "RX").count() == 1


def test_daily_revenue(hand):
    got = {r["date"].isoformat(): r["value"] for r in reports.daily_series(hand).collect()}
    assert got == {"2024-01-30": 200.0, "2024-01-31": 60.0, "2024-02-01": 200.0, "2024-02-07": 40.0}


def test_product_comparison_ratios(hand):
    got = by(reports.product_comparison(hand), "product_id")
    assert got["P001"]["turnover_ratio"] == pytest.approx(0.4375)
    assert got["P001"]["revenue_per_unit"] == pytest.approx(10.2857, abs=1e-4)
    assert got["P002"]["turnover_ratio"] == pytest.approx(2.0)
    assert got["P002"]["revenue_per_unit"] == pytest.approx(50.0)
    assert got["P003"]["turnover_ratio"] == pytest.approx(0.2667, abs=1e-4)


def test_revenue_quartile_tiers(hand):
    got = by(reports.revenue_quartiles(hand), "tier")
    assert [got[t]["upper_edge"] for t in ("Low", "Medium", "High")] == [45.0, 80.0, 100.0]
    assert {t: got[t]["revenue"] for t in got} == {"Low": 40.0, "Medium": 60.0, "High": 200.0,
                                                   "Premium": 200.0}


def test_inventory_statistics(hand):
    got = by(reports.inventory_optimization(hand), "product_id")
    assert got["P001"]["stock_std"] == pytest.approx(20.0)
    assert got["P001"]["days_of_inventory"] == pytest.approx(36.9231, abs=1e-4)
    assert got["P002"]["stock_std"] == 0.0 and got["P002"]["days_of_inventory"] == 0.0
    assert got["P003"]["stock_std"] is None
    assert got["P003"]["days_of_inventory"] == pytest.approx(23.6842, abs=1e-4)


def test_market_share(hand):
    got = {r["category"]: r["market_share"] for r in reports.category_performance(hand).collect()}
    assert got == pytest.approx({"OTC": 80.0, "RX": 20.0})


def test_growth_and_peak_month(hand):
    g = reports.monthly_growth(hand).first()
    assert g["growth_rate"] == -7.7
    assert reports.peak_month(hand).first()["label"] == "January 2024"
    m = timeseries.sales_metrics(hand).first()
    assert m["growth_rate"] == -80.0 and m["peak_month"] == "January" and m["seasonality"] is None


def test_price_metrics(hand):
    p = timeseries.price_metrics(hand).first()
    assert p["volatility"] == 103.4 and p["margin_trend"] == 0.0


def test_calendar_fill(hand):
    daily = reports.daily_series(hand)
    filled = timeseries.fill_calendar(daily, ["product_id"]).collect()
    assert len(filled) == 9
    gaps = [r for r in filled if r["filled"]]
    assert len(gaps) == 5 and all(r["value"] == 125.0 for r in gaps)


def test_price_elasticity(hand):
    got = {(r["product_id"], r["price"]): r["elasticity"]
           for r in timeseries.price_elasticity(hand).collect()}
    assert got[("P001", 12.0)] == pytest.approx(-4.1667, abs=1e-4)
    assert got[("P002", 50.0)] == pytest.approx(8.0)
    assert sum(v is None for v in got.values()) == 3


def test_top_reserved(hand):
    got = [(r["product_id"], r["reservations"]) for r in
           reports.top_reserved_products(hand).orderBy("rank").collect()]
    assert got == [("P001", 6), ("P002", 6), ("P003", 1)]


def test_display_formats(spark):
    from tillcast.functions.columns import money_text, number_text, percent_text
    df = spark.createDataFrame([(1234.5, 12.345, 1234, 1234.5), (-1234.5, None, 0, None)],
                               "r double, s double, q bigint, a double")
    got = [tuple(r) for r in df.select(money_text("r"), percent_text("s"), number_text("q", 0),
                                       number_text("a", 2)).collect()]
    assert got == [("$1,234.50", "12.3%", "1,234", "1,234.50"), ("$-1,234.50", "-", "0", "-")]
