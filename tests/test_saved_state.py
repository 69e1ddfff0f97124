"""Saved models forecast like fresh fits; backtest errors follow from their days; the best model wins.

All series are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillcast.operators import arima, series_models
from tillcast.plans import forecasts, reports
from tillcast.sources import stores

START = dt.date(2023, 1, 2)
FEW_TREES = dict(trees=3, rate=0.3, depth=3)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Sales of three products over 90 to 140 days, a few of them without any."""
    rng, rows = np.random.default_rng(8), []
    for p, n in (("A", 140), ("B", 90), ("C", 12)):
        for i in range(n):
            if i % 17 != 5:
                sold = int(20 + 8 * (i % 7 == 4) + rng.integers(0, 6))
                rows.append((START + dt.timedelta(days=i), p, 2.5 + i % 3, 200 - sold, sold, int(rng.integers(0, 5)), sold * 2.5,
                             int(rng.integers(0, 9)), sold, i + 1))
    folder = str(tmp_path_factory.mktemp("shop"))
    cols = ("date date, product_id string, price double, stock_level long, quantity_sold long, reservations long, revenue double, "
            "stock_in long, stock_out long, line_no long")
    (spark.createDataFrame(rows, cols).withColumn("source_file_id", F.ascii("product_id").cast("long"))
     .withColumn("loaded_at", F.col("date").cast("timestamp")).withColumn("unit_cost", F.lit(None).cast("double"))
     .withColumns({c: F.lit("x") for c in ("product_name", "category", "employee_id")}).write.parquet(f"{folder}/daily_sales.parquet"))
    return folder


def test_division_by_doubling_equals_the_recursion():
    rng = np.random.default_rng(1)
    u, coefs = rng.normal(size=(3, 200)), np.array([[1, 0.9, 0.2], [1, -1.1, 0.4], [1, 0, 0]])
    for lag in (1, 7):
        e = u.copy()
        for t in range(200):
            for k in (1, 2):
                if t >= k * lag:
                    e[:, t] -= coefs[:, k] * e[:, t - k * lag]
        assert np.allclose(arima._divide(u, coefs, lag), e, atol=1e-9)


def test_saved_models_forecast_like_a_fresh_fit(spark, shop, tmp_path, monkeypatch):
    store = str(tmp_path / "models")
    trained = forecasts.train_all_products(spark, shop, store, str(tmp_path / "accuracy")).toPandas()
    daily = series_models.product_daily_frame(reports.read_sales(spark, shop)).toPandas().sort_values("date")
    monkeypatch.setattr(forecasts, "fit_and_store", None)  # nothing may be fitted from here on
    for kind, (target, regressors) in series_models.PRESETS.items():
        got = forecasts.product_horizon_forecast(spark, shop, kind, 12, store).toPandas().set_index(["product_id", "step"]).sort_index()
        assert set(got.index.get_level_values(0)) == set(trained[(trained["model_type"] == kind) & (trained["status"] == "ok")]["product_id"])
        rows = daily[daily["product_id"] == "A"]
        y, x = rows[target].to_numpy(float), rows[regressors].to_numpy(float)
        f = arima.fit(y, series_models.WEEKLY_ORDER, exog=x, max_iter=50)
        point, half = arima.forecast(y, f, 12, x, np.repeat(x[-1:], 12, 0))
        assert np.allclose(got.loc["A"]["forecast"], point) and np.allclose(got.loc["A"]["upper_ci"], point + half)
        assert got.loc["A"]["date"].iloc[0] == rows["date"].iloc[-1] + dt.timedelta(days=1)
    mean = spark.read.parquet(str(tmp_path / "accuracy")).toPandas().set_index("model_type")["mean_accuracy"]
    assert np.allclose(mean, trained.groupby("model_type")["accuracy"].mean()[mean.index])


def test_inventory_rows_of_the_training_job_are_the_inventory_model(spark, shop, tmp_path):
    both = [forecasts.train_all_products(spark, shop).where("model_type = 'inventory'").drop("model_type"),
            forecasts.product_inventory_model(spark, shop)]
    one, other = (df.select("product_id", "mae", "rmse").toPandas().set_index("product_id").sort_index() for df in both)
    pd.testing.assert_frame_equal(one, other)


def test_later_versions_are_current(spark, shop, tmp_path):
    store = str(tmp_path / "models")
    for _ in range(2):
        forecasts.product_sales_model(spark, shop, store)
    saved = stores.read_store(spark, store, stores.MODEL_SCHEMA)
    assert saved.groupBy("product_id", "model_kind").count().where("count <> 2").count() == 0
    assert saved.select("model_id").distinct().count() == saved.count()
    assert forecasts.product_horizon_forecast(spark, shop, "sales", 5, store).groupBy("product_id").count().where("count <> 5").count() == 0
