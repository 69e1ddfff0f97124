"""Named seasonal ARIMA jobs: forecasts, backtests, order selection and per-product models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import reports, trend
from tillcast.operators import series_models as sm
from tillcast.plans.ingest import RESERVATION_MODEL, REVENUE_MODEL
from tillcast.plans.saved_models import current_models
from tillcast.session import new_work_dir
from tillcast.sources import stores
from tillcast.sources.tables import read_sales


def revenue_forecast(spark: SparkSession, base_dir: str, by_product: bool = False,
                     horizon: int = 30, store_path: str | None = None) -> DataFrame:
    """Daily revenue 30 days ahead with SARIMA (2,1,2)(1,1,1,7), calendar gaps mean-filled.

    The forecasts are saved to the store at ``store_path``, or to a fresh one.
    """
    daily = sm.daily_totals(read_sales(spark, base_dir), "revenue", by_product)
    out = sm.forecast_series(daily, sm.REVENUE_ORDER, horizon, min_dates=30, fill_calendar=True).checkpoint()
    stores.save_forecasts(out, store_path or new_work_dir(spark, "forecasts"), "revenue", REVENUE_MODEL)
    return out.select("product_id", "step", "date", F.col("forecast").alias("forecasted_revenue"),
                      F.col("lower").alias("confidence_lower"),
                      F.col("upper").alias("confidence_upper"), "status")


def revenue_backtest(spark: SparkSession, base_dir: str, by_product: bool = False) -> DataFrame:
    """Hold out the last 20% of dates, forecast them in one pass, report rounded errors."""
    daily = sm.daily_totals(read_sales(spark, base_dir), "revenue", by_product)
    out = sm.backtest_series(daily, sm.REVENUE_ORDER, min_dates=30, fill_calendar=True)
    return out.select("product_id", "n_train", "n_test",
                      *[(F.rint(F.col(c) * 100) / 100).alias(c) for c in ("mape", "r2", "rmse")])


def arima_backtest(spark: SparkSession, base_dir: str, measure: str = "revenue",
                   by_product: bool = True) -> DataFrame:
    """ARIMA(1,1,1) on any daily total with an 80/20 chronological split."""
    daily = sm.daily_totals(read_sales(spark, base_dir), measure, by_product)
    return sm.backtest_series(daily, sm.PLAIN_ORDER, min_dates=10).drop(*sm.TEST_DAYS)


def differencing_order(spark: SparkSession, base_dir: str, by_product: bool = True) -> DataFrame:
    """Per product, the augmented Dickey-Fuller statistic and the chosen differencing order."""
    daily = sm.daily_totals(read_sales(spark, base_dir), "revenue", by_product)
    return sm.differencing_order(daily)


def arima_order_search(spark: SparkSession, base_dir: str, by_product: bool = True) -> DataFrame:
    """Per product, the least-AIC ARIMA (p, q) at its chosen differencing order."""
    daily = sm.daily_totals(read_sales(spark, base_dir), "revenue", by_product)
    return sm.arima_order_search(daily)


def generic_sarima(spark: SparkSession, base_dir: str, measure: str = "quantity_sold",
                   by_product: bool = True) -> DataFrame:
    """SARIMA (1,1,1)(1,1,1,7) forecasts of any daily measure, 30 days ahead."""
    daily = sm.daily_totals(read_sales(spark, base_dir), measure, by_product)
    return sm.forecast_series(daily, sm.WEEKLY_ORDER, 30, min_dates=30)


_METRIC_COLS = ["product_id", "n_days", "status", "mae", "rmse", "r2", "accuracy"]


def fit_and_store(spark: SparkSession, base_dir: str, kinds: list[str], store_path: str) -> DataFrame:
    """Fit the per-product presets and save every fitted model to the model store.

    The fitted table is checkpointed once so the store write and the caller
    read the same fits without refitting.
    """
    daily = sm.product_daily_frame(read_sales(spark, base_dir))
    models = sm.fit_product_models(daily, kinds).checkpoint()
    stores.save_models(stores.new_versions(sm.saved_rows(models)), store_path)
    return models


def _one_kind(spark: SparkSession, base_dir: str, kind: str, store_path: str | None) -> DataFrame:
    return fit_and_store(spark, base_dir, [kind], store_path or new_work_dir(spark, "models")).select(*_METRIC_COLS)


def product_sales_model(spark: SparkSession, base_dir: str, store_path: str | None = None) -> DataFrame:
    """Per product seasonal ARIMA of units sold on price, stock and reservations; in-sample errors."""
    return _one_kind(spark, base_dir, "sales", store_path)


def product_inventory_model(spark: SparkSession, base_dir: str, store_path: str | None = None) -> DataFrame:
    """Per product seasonal ARIMA of stock on units sold, received and issued; in-sample errors."""
    return _one_kind(spark, base_dir, "inventory", store_path)


def product_revenue_model(spark: SparkSession, base_dir: str, store_path: str | None = None) -> DataFrame:
    """Per product seasonal ARIMA of revenue on units sold and price; in-sample errors."""
    return _one_kind(spark, base_dir, "revenue", store_path)


def product_horizon_forecast(spark: SparkSession, base_dir: str, forecast_type: str = "sales",
                             n_days: int = 30, store_path: str | None = None) -> DataFrame:
    """Forecasts of the next days by each product's current saved model, regressors held at their last value.

    Models come from the store at ``store_path``, where the training jobs of this
    module save them; nothing is fitted.  Without a store, one is trained first.
    """
    if store_path is None:
        store_path = new_work_dir(spark, "models")
        fit_and_store(spark, base_dir, [forecast_type], store_path)
    saved = stores.read_store(spark, store_path, stores.MODEL_SCHEMA)
    return sm.forecast_saved(current_models(saved, sm.SAVED_KIND + forecast_type), n_days)


def train_all_products(spark: SparkSession, base_dir: str, store_path: str | None = None,
                       report_path: str | None = None) -> DataFrame:
    """Sales, inventory and revenue models for every product, saved to the model store.

    The mean accuracy of each model type is written to ``report_path``, or to a fresh folder.
    """
    models = fit_and_store(spark, base_dir, list(sm.PRESETS), store_path or new_work_dir(spark, "models"))
    sm.mean_accuracy_by_type(models).write.parquet(report_path or new_work_dir(spark, "accuracy"))
    return models.select("product_id", "model_type", "status", "n_days", "mae", "rmse", "r2",
                         "accuracy")


def _panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.daily_panel(read_sales(spark, base_dir), by_product=False)


def reservations_forecast(spark: SparkSession, base_dir: str, horizon: int = 30,
                          store_path: str | None = None) -> DataFrame:
    """Daily reservations 30 days ahead: trend, weekly and yearly terms, stock and sales regressors.

    The forecasts are saved to the store at ``store_path``, or to a fresh one.
    """
    out = trend.forecast_with_regressors(_panel(spark, base_dir), "reservations",
                                         ["avg_stock", "quantity_sold"], horizon).checkpoint()
    stores.save_forecasts(out, store_path or new_work_dir(spark, "forecasts"), "reservation", RESERVATION_MODEL)
    return out.select("step", "date", F.col("forecast").alias("forecasted_reservations"),
                      "lower", "upper")


def reservations_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold out the last 20% of days and score the reservations model on them."""
    out = trend.backtest_with_regressors(_panel(spark, base_dir), "reservations",
                                         ["avg_stock", "quantity_sold"])
    return out.select("n_train", "n_test", "status", "rmse", "precision")


def weekly_trend_backtest(spark: SparkSession, base_dir: str, measure: str = "revenue",
                          by_product: bool = True) -> DataFrame:
    """Trend plus weekly terms on a min-max scaled daily total, guarded errors, floored at 0."""
    daily = sm.daily_totals(read_sales(spark, base_dir), measure, by_product)
    out = trend.scaled_backtest(daily, multiplicative=False, floor_zero=True, guard=True)
    return out.select("product_id", "n_train", "n_test", "status", "rmse", "mae", "r2", "mape")


def multiplicative_backtest(spark: SparkSession, base_dir: str, by_product: bool = True) -> DataFrame:
    """Trend times (1 + weekly and yearly seasonality) on scaled daily revenue."""
    daily = sm.daily_totals(read_sales(spark, base_dir), "revenue", by_product)
    return trend.scaled_backtest(daily, multiplicative=True, floor_zero=False, guard=False).drop(*sm.TEST_DAYS)


def model_accuracy_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean in-sample accuracy and fitted/failed counts per model type across all products."""
    report = new_work_dir(spark, "accuracy")
    train_all_products(spark, base_dir, report_path=report)
    return spark.read.parquet(report)
