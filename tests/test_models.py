"""Model jobs recover planted structure; chunked windows equal plain windows.

All series below are made up for the tests: planted coefficients, weekly
patterns and clusters with seeded noise.
"""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillcast.operators import arima, features, series_models
from tillcast.operators.arima import Order
from tillcast.sources.tables import distinct_lines, read_sales

START = dt.date(2022, 1, 3)


def _series_frame(spark, series: dict[str, np.ndarray]):
    rows = [(k, START + dt.timedelta(days=i), float(v)) for k, ys in series.items()
            for i, v in enumerate(ys)]
    return spark.createDataFrame(rows, "product_id string, date date, y double")


def _arima_path(rng, n, phi, theta, level=500.0):
    e = rng.normal(size=n)
    w = np.zeros(n)
    for t in range(1, n):
        w[t] = phi * w[t - 1] + e[t] + theta * e[t - 1]
    return level + np.cumsum(w)


def test_fit_recovers_planted_arma_coefficients():
    rng = np.random.default_rng(7)
    y = _arima_path(rng, 800, 0.6, 0.3)
    f = arima.fit(y, Order(1, 1, 1))
    assert f.ok
    assert abs(f.arma[0] - 0.6) < 0.1 and abs(f.arma[1] - 0.3) < 0.1


def test_fit_recovers_regression_coefficient_with_seasonal_errors():
    rng = np.random.default_rng(3)
    n = 500
    x = rng.normal(size=n).cumsum()
    weekly = np.tile([6.0, 0, 0, 0, 0, 3, 9], n // 7 + 1)[:n]
    y = 2.5 * x + weekly + _arima_path(rng, n, 0.4, 0.0, 0.0)
    f = arima.fit(y, Order(1, 1, 1, 1, 1, 1, 7), exog=x[:, None])
    assert f.ok and abs(f.beta[0] - 2.5) < 0.2


def test_backtests_beat_the_naive_forecast_and_isolate_short_series(spark):
    rng = np.random.default_rng(11)
    keys = [f"P{i}" for i in range(8)]
    series = {k: _arima_path(rng, 300, 0.8, 0.0) for k in keys}
    series["SHORT"] = np.arange(6, dtype=float)
    out = {r["product_id"]: r for r in series_models.backtest_series(
        _series_frame(spark, series), series_models.PLAIN_ORDER).collect()}
    assert out["SHORT"]["status"] == "too_short" and out["SHORT"]["rmse"] is None
    model_sse = naive_sse = 0.0
    for k in keys:
        y = series[k]
        assert out[k]["status"] == "ok" and out[k]["n_train"] == 240
        model_sse += out[k]["mse"] * 60
        naive_sse += float(np.sum((y[240:] - y[239]) ** 2))
    assert model_sse < naive_sse


def test_forecast_intervals_bracket_the_forecast(spark):
    rng = np.random.default_rng(5)
    series = {f"P{i}": _arima_path(rng, 120, 0.5, 0.2) for i in range(3)}
    fc = series_models.forecast_series(_series_frame(spark, series), series_models.WEEKLY_ORDER)
    rows = fc.collect()
    assert len(rows) == 90
    assert all(r["lower"] <= r["forecast"] <= r["upper"] for r in rows)
    widths = {}
    for r in rows:
        widths.setdefault(r["product_id"], []).append(r["upper"] - r["lower"])
    assert all(w[-1] >= w[0] for w in widths.values())


def test_differencing_order_tells_random_walk_from_noise(spark):
    rng = np.random.default_rng(2)
    series = {"WALK": np.cumsum(rng.normal(size=400)), "NOISE": rng.normal(size=400)}
    got = {r["product_id"]: r["d"] for r in series_models.differencing_order(
        _series_frame(spark, series)).collect()}
    assert got == {"WALK": 1, "NOISE": 0}


def test_order_search_prefers_ar_terms_for_an_ar_series(spark):
    rng = np.random.default_rng(4)
    e = rng.normal(size=500)
    y = np.zeros(500)
    for t in range(2, 500):
        y[t] = 0.7 * y[t - 1] - 0.3 * y[t - 2] + e[t]
    got = series_models.arima_order_search(_series_frame(spark, {"AR": y})).collect()[0]
    assert got["d"] == 0 and got["p"] >= 2 and got["fits_ok"] == 16


def test_chunked_line_windows_equal_plain_windows(spark, sf001):
    sales = read_sales(spark, sf001)
    small = features.line_window_features(sales, chunk_rows=40).orderBy("source_file_id", "line_no")
    lines = distinct_lines(features.model_lines(sales))
    w = Window.partitionBy("product_id").orderBy(*features.LINE_ORDER)
    plain = lines.select("source_file_id", "line_no",
                         F.lag("quantity_sold", 7, 0).over(w).alias("sales_lag_7"),
                         F.avg("stock_level").over(w.rowsBetween(-29, 0)).alias("stock_ma_30"))
    a = {(r["source_file_id"], r["line_no"]): (r["sales_lag_7"], r["stock_ma_30"])
         for r in small.collect()}
    b = {(r["source_file_id"], r["line_no"]): (r["sales_lag_7"], r["stock_ma_30"])
         for r in plain.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0]
        assert abs(a[k][1] - b[k][1]) < 1e-9


def test_product_models_report_every_kind_and_isolate_a_bad_series(spark):
    rng = np.random.default_rng(12)
    rows = [(p, START + dt.timedelta(days=i), float(10 + rng.normal()), 5.0 if p != "BAD" else None, float(rng.integers(9)))
            for p in ("A", "B", "BAD") for i in range(60)]
    daily = spark.createDataFrame(rows, "product_id string, date date, revenue double, price double, quantity_sold double")
    got = {r["product_id"]: r for r in series_models.fit_product_models(daily, ["revenue"]).collect()}
    assert {p: (r["status"], r["n_days"]) for p, r in got.items()} == {"A": ("ok", 60), "B": ("ok", 60), "BAD": ("failed", 60)}
    assert got["BAD"]["rmse"] is None and got["A"]["rmse"] != got["B"]["rmse"]


def test_order_search_over_many_series_finds_each_ones_order(spark):
    rng = np.random.default_rng(13)
    series = {"WALK": np.cumsum(rng.normal(size=200)), "NOISE": rng.normal(size=200), "SHORT": np.arange(5.0)}
    got = {r["product_id"]: r for r in series_models.arima_order_search(_series_frame(spark, series)).collect()}
    assert {p: r["d"] for p, r in got.items()} == {"WALK": 1, "NOISE": 0}
    for p, r in got.items():
        fits = [arima.fit(series[p], Order(a, r["d"], b), condition=3) for a in range(4) for b in range(4)]
        assert r["fits_ok"] == sum(f.ok for f in fits) and np.isclose(r["aic"], min(f.aic for f in fits if f.ok), rtol=1e-3)
