"""Forecasts over all files can be read back from their stores."""

import datetime as dt

from tillcast.plans import forecasts
from tillcast.sources import stores


def test_revenue_and_reservation_forecasts_are_stored(spark, sf001, tmp_path):
    for job, kind, column in ((forecasts.revenue_forecast, "revenue", "forecasted_revenue"),
                              (forecasts.reservations_forecast, "reservation", "forecasted_reservations")):
        path = f"{tmp_path}/{kind}"
        given = {r["date"]: r[column] for r in job(spark, sf001, store_path=path).collect()}
        stored = stores.read_store(spark, path, stores.FORECAST_SCHEMA).collect()
        assert len(stored) == 30 and {r["forecast_date"]: r["forecast_value"] for r in stored} == given
        assert {(r["product_id"], r["forecast_type"]) for r in stored} == {("ALL", kind)}
        assert all(r["model_version"] and r["confidence_lower"] <= r["forecast_value"] for r in stored)


def test_stock_predictions_are_stored_with_all_figures(spark, tmp_path):
    rows = [(i, dt.date(2024, 1, i), 10.0 * i, 2.0 * i, 2.0, 5.0) for i in range(1, 4)]
    columns = ["forecasted_stock", "days_to_zero", "reorder_point", "optimal_order_qty"]
    df = spark.createDataFrame(rows, "step int, date date, " + ", ".join(f"{c} double" for c in columns))
    for _ in range(2):  # a second run replaces the first
        stores.save_predictions(df, f"{tmp_path}/stock")
    stored = stores.read_store(spark, f"{tmp_path}/stock", stores.PREDICTION_SCHEMA)
    assert sorted(map(tuple, stored.select("prediction_date", *columns).collect())) == [r[1:] for r in rows]
