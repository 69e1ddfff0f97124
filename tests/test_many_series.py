"""Fits of many series at once, and stores of many upload files.

All series and lines below are made up for the tests.
"""

import datetime as dt
import glob
import re

import numpy as np
import pandas as pd

from tillcast.operators import arima, series_models
from tillcast.operators.arima import Order
from tillcast.plans import batches
from tillcast.sources import stores
from tillcast.sources.tables import SALES_SCHEMA

START = dt.date(2023, 1, 2)


def _walks(n: int) -> list[np.ndarray]:
    rng = np.random.default_rng(8)
    return [100 + rng.normal(size=40 + 7 * i).cumsum() for i in range(n)]


def test_series_fitted_together_fit_as_alone(monkeypatch):
    monkeypatch.setattr(arima, "TOGETHER", 12)
    series = [*_walks(20), np.arange(3.0), np.full(50, np.nan), np.full(60, 4.0)]
    regressors = [np.column_stack([np.sin(np.arange(len(y))), np.arange(len(y)) % 5]) for y in series]
    for order, exogs in ((Order(1, 1, 1), None), (Order(1, 1, 1, 1, 1, 1, 7), regressors), (Order(0, 1, 0), None)):
        together = arima.fit_many(series, order, exogs, max_iter=50)
        for i, f in enumerate(together):
            alone = arima.fit(series[i], order, exogs and exogs[i], max_iter=50)
            assert f.ok == alone.ok and len(f.residuals) == len(alone.residuals)
            assert not f.ok or np.isclose(f.sse, alone.sse, rtol=1e-3, atol=1e-9)


def test_series_stay_whole_however_they_arrive(spark, monkeypatch):
    series = {f"P{i:02}": y for i, y in enumerate(_walks(15))}
    rows = [(p, START + dt.timedelta(days=i), float(v)) for p, y in series.items() for i, v in enumerate(y)]
    daily = spark.createDataFrame(rows, "product_id string, date date, y double").repartition(5)

    def lengths(found):
        return [{"product_id": s["product_id"].iloc[0], "n": len(s), "sorted": bool(s["date"].is_monotonic_increasing)} for s in found]

    monkeypatch.setattr(series_models, "DAYS_AT_ONCE", 60)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    try:
        got = series_models.on_whole_series(daily, ["product_id"], lengths, "product_id string, n long, sorted boolean").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r["product_id"]: r["n"] for r in got} == {p: len(y) for p, y in series.items()}
    assert len(got) == len(series) and all(r["sorted"] for r in got)


def _lines(spark, files: int):
    sales = spark.range(200 * files).selectExpr("id % 200 + 1 AS line_no", "id div 200 AS source_file_id",
                                                "DATE'2024-01-01' AS date", "'A' AS product_id")
    have = set(sales.columns)
    return sales.selectExpr(*[f"CAST({f.name if f.name in have else 'NULL'} AS {f.dataType.simpleString()}) AS {f.name}"
                              for f in SALES_SCHEMA.fields])


def test_a_small_upload_is_loaded_as_one_file(spark, tmp_path):
    good, _ = batches.load_sales_lines(spark, _lines(spark, 5), str(tmp_path))
    assert good.count() == 1000
    written = glob.glob(f"{tmp_path}/lines/*/*.parquet")
    assert len(written) == len({re.search(r"source_file_id=(\d+)", p)[1] for p in written}) == 5


def test_many_partitions_are_emptied(spark, tmp_path):
    path = f"{tmp_path}/store"
    stores.write_partitions(_lines(spark, 40), path, spread_col="line_no", block=stores.LINE_BLOCK)
    gone = spark.range(1, 40).selectExpr("id AS source_file_id")
    assert stores.empty_partitions(spark, path, gone) == dict.fromkeys(range(1, 40), 200)
    assert [tuple(r) for r in spark.read.parquet(path).groupBy("source_file_id").count().collect()] == [(0, 200)]
    assert stores.empty_partitions(spark, path, gone) == {}


def test_saved_models_of_a_batch_are_forecast_in_one_frame():
    model = {"coefficients": [0.0] * 4 + [2.0], "sigma": 1.0, "recent_values": [5.0] * 16, "recent_errors": [0.0] * 8,
             "recent_regressors": [[1.0]] * 16, "history_end": dt.date(2024, 2, 28)}
    days = series_models._next_days(pd.DataFrame([{"product_id": p, **model} for p in "ab"]), 2, series_models.WEEKLY_ORDER)
    assert list(zip(days["product_id"], days["step"], days["date"])) == [
        (p, h, dt.date(2024, 2, 28) + dt.timedelta(days=h)) for p in "ab" for h in (1, 2)]
    assert np.allclose(days["forecast"], 5.0) and (days["lower_ci"] < days["forecast"]).all()
