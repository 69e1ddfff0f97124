"""Seasonal ARIMA jobs over many daily series: forecasts, backtests, order selection and
per-product models with regressors.

Spark reduces sales lines to daily series (a map-side-combined aggregation),
shuffles them by series key, and each task fits its series many at a time.  The
fitted parameters come back as rows, so the fits of thousands of products
run in parallel and no series passes through the driver.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import finite_or_null, sum_or_zero
from tillcast.operators import arima
from tillcast.operators.arima import Order
from tillcast.operators.features import fill_gaps
from tillcast.operators.reports import ALL

REVENUE_ORDER = Order(2, 1, 2, 1, 1, 1, 7)
WEEKLY_ORDER = Order(1, 1, 1, 1, 1, 1, 7)
PLAIN_ORDER = Order(1, 1, 1)


def daily_totals(sales: DataFrame, measure: str, by_product: bool) -> DataFrame:
    """(product_id, date, y): the daily sum of finite values; product_id 'ALL' unless keyed."""
    df = sales.where(F.col("date").isNotNull())
    key = F.col("product_id") if by_product else F.lit(ALL).alias("product_id")
    if by_product:
        df = df.where(F.col("product_id").isNotNull())
    return df.groupBy(key, "date").agg(
        F.coalesce(F.sum(finite_or_null(F.col(measure).cast("double"))), F.lit(0.0)).alias("y"))


def _metrics(y: np.ndarray, p: np.ndarray) -> dict:
    e = y - p
    mse = float(np.mean(e * e))
    sst = float(np.sum((y - y.mean()) ** 2))
    if sst == 0:
        r2 = 1.0 if np.all(e == 0) else 0.0
    else:
        r2 = 1.0 - float(np.sum(e * e)) / sst
    nz = y != 0
    mape = float(np.mean(np.abs(e[nz] / y[nz])) * 100.0) if nz.any() else None
    return {"mse": mse, "rmse": float(np.sqrt(mse)), "mae": float(np.mean(np.abs(e))), "r2": r2,
            "mape": mape}


#: Days that a task gathers before it fits the series they make up.
DAYS_AT_ONCE = 200_000


def on_whole_series(rows: DataFrame, key: list[str], run: Callable[[list[pd.DataFrame]], list], schema: str) -> DataFrame:
    """``run`` on lists of series, each a frame in order of its dates; it gives one frame or row (a dict) for each.

    A series is all rows with the same ``key``.  A task holds about
    ``DAYS_AT_ONCE`` days at a time, and at least one whole series.
    """
    def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[list[pd.DataFrame]]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= DAYS_AT_ONCE:
                days = pd.concat(held, ignore_index=True)
                series = [s for _, s in days.groupby(key, sort=False, dropna=False)]
                held, size = series[-1:], len(series[-1])  # its other days may follow
                if len(series) > 1:
                    yield series[:-1]
        if size:
            yield [s for _, s in pd.concat(held, ignore_index=True).groupby(key, sort=False, dropna=False)]

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in schema.split(", ")]
        for series in gathered(batches):
            out = run([s.reset_index(drop=True) for s in series])
            frame = pd.DataFrame(out) if isinstance(out[0], dict) else pd.concat(out, ignore_index=True)
            yield frame[names]

    return rows.repartition(*key).sortWithinPartitions(*key, "date").mapInPandas(apply, schema)


# ---------------------------------------------------------------- forecasts

FORECAST_SCHEMA = ("product_id string, step int, date date, forecast double, lower double, "
                   "upper double, status string")


def _forecast_group(order: Order, horizon: int, min_dates: int, fill_calendar: bool, key: str):
    def forecast(pdf: pd.DataFrame, y: np.ndarray, f: arima.Fit | None) -> pd.DataFrame:
        last = pdf["date"].iloc[-1]
        dates = [last + dt.timedelta(days=h) for h in range(1, horizon + 1)]
        out = {key: pdf[key].iloc[0], "step": np.arange(1, horizon + 1, dtype=np.int32),
               "date": dates}
        status = "failed"
        point = lower = upper = np.full(horizon, np.nan)
        if f is not None and f.ok:
            point, half = arima.forecast(y, f, horizon)
            if np.all(np.isfinite(point)) and np.all(np.isfinite(half)):
                lower, upper, status = point - half, point + half, "ok"
            else:
                point = np.full(horizon, np.nan)
        out.update({"forecast": point, "lower": lower, "upper": upper, "status": status})
        return pd.DataFrame(out)

    def run(series: list[pd.DataFrame]) -> list[pd.DataFrame]:
        values = [arima.fill_mean(s["date"], s["y"]) if fill_calendar else s["y"].to_numpy(dtype=float) for s in series]
        enough = [i for i, s in enumerate(series) if len(s) >= min_dates]
        fits = dict(zip(enough, arima.fit_many([values[i] for i in enough], order)))
        return [forecast(s, values[i], fits.get(i)) for i, s in enumerate(series)]
    return run


def forecast_series(daily: DataFrame, order: Order, horizon: int = 30, min_dates: int = 30,
                    fill_calendar: bool = False, key: str = "product_id") -> DataFrame:
    """Per series: ``horizon`` forecasts with 95% intervals after the last observed date.

    ``key`` names the series column (a product, or an upload file).
    """
    key_type = dict(daily.dtypes)[key]
    schema = FORECAST_SCHEMA.replace("product_id string", f"{key} {key_type}")
    return on_whole_series(daily.select(key, "date", "y"), [key],
                           _forecast_group(order, horizon, min_dates, fill_calendar, key), schema)


# ---------------------------------------------------------------- backtests

BACKTEST_SCHEMA = ("product_id string, n_train bigint, n_test bigint, status string, mse double, "
                   "rmse double, mae double, r2 double, mape double, dates array<date>, "
                   "actual array<double>, predicted array<double>")

#: Columns of a backtest that hold its test days, for ``test_days``.
TEST_DAYS = ["dates", "actual", "predicted"]


def arima_paths(series: list[tuple[list[dt.date], np.ndarray, list[dt.date]]], order: Order,
                fill_calendar: bool) -> list[np.ndarray | None]:
    """Forecasts of each series (its dates and values) on later dates; None where the fit fails.

    With ``fill_calendar`` missing days count as days with the mean value;
    without, the dates of a series follow each other, whatever lies between.
    """
    values = [arima.fill_mean(dates, y) if fill_calendar else y for dates, y, _ in series]
    paths: list[np.ndarray | None] = []
    for (dates, _, wanted), y, f in zip(series, values, arima.fit_many(values, order)):
        steps = np.array([(d - dates[-1]).days for d in wanted]) if fill_calendar else np.arange(1, len(wanted) + 1)
        path = arima.forecast(y, f, int(steps.max()))[0][steps - 1] if f.ok else None
        paths.append(path if path is not None and np.all(np.isfinite(path)) else None)
    return paths


def backtest_row(schema: str, pdf: pd.DataFrame, target: str, n_train: int, status: str,
                 predicted: np.ndarray | None = None) -> dict:
    """A backtest's row for one series, without errors: its test days and what was predicted for them.

    A series that is 'too_short' has no test days; a failed fit keeps them, without predictions.
    """
    row = dict.fromkeys(column.split()[0] for column in schema.split(", "))
    row |= {"product_id": pdf["product_id"].iloc[0], "n_train": n_train, "n_test": len(pdf) - n_train, "status": status}
    if status == "too_short":
        return row
    test = pdf.iloc[n_train:]
    return row | {"dates": list(test["date"]), "actual": test[target].to_numpy(dtype=float),
                  "predicted": [None] * len(test) if predicted is None else predicted}


def test_days(backtests: DataFrame) -> DataFrame:
    """``product_id, date, actual, prediction, residual``: every test day of backtested series."""
    days = backtests.select("product_id", F.explode(F.arrays_zip("dates", "actual", "predicted")).alias("d"))
    return days.select("product_id", F.col("d.dates").alias("date"), F.col("d.actual").alias("actual"),
                       F.col("d.predicted").alias("prediction"),
                       (F.col("d.actual") - F.col("d.predicted")).alias("residual"))


def _backtest_group(order: Order, min_dates: int, fill_calendar: bool, train_fraction: float):
    def run(series: list[pd.DataFrame]) -> list[dict]:
        rows, asked = [], {}
        for i, pdf in enumerate(series):
            n_train = int(np.floor(train_fraction * len(pdf)))
            rows.append(functools.partial(backtest_row, BACKTEST_SCHEMA, pdf, "y", n_train))
            if len(pdf) >= min_dates and n_train < len(pdf):
                dates, y = list(pdf["date"]), pdf["y"].to_numpy(dtype=float)
                asked[i] = (dates[:n_train], y[:n_train], dates[n_train:]), y[n_train:]
        paths = dict(zip(asked, arima_paths([s for s, _ in asked.values()], order, fill_calendar)))
        return [row("too_short") if i not in asked else row("failed") if paths[i] is None
                else row("ok", paths[i]) | _metrics(asked[i][1], paths[i]) for i, row in enumerate(rows)]
    return run


def backtest_series(daily: DataFrame, order: Order, min_dates: int = 10,
                    fill_calendar: bool = False, train_fraction: float = 0.8) -> DataFrame:
    """Fit on the first 80% of each series' dates, forecast the rest, score the holdout."""
    return on_whole_series(daily.select("product_id", "date", "y"), ["product_id"],
                           _backtest_group(order, min_dates, fill_calendar, train_fraction), BACKTEST_SCHEMA)


# ---------------------------------------------------------------- order selection

ADF_SCHEMA = "product_id string, n bigint, adf_stat double, d int"


def _adf_group(min_dates: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        n = len(pdf)
        stat, d = None, None
        if n >= min_dates:
            d, stat = arima.differencing_order(pdf["y"].to_numpy(dtype=float))
            stat = float(stat) if np.isfinite(stat) else None
        return pd.DataFrame([{"product_id": pdf["product_id"].iloc[0], "n": n, "adf_stat": stat,
                              "d": d}]).astype({"d": "Int32"})
    return run


def differencing_order(daily: DataFrame, min_dates: int = 10) -> DataFrame:
    """Per series: ADF statistic of the levels and the chosen differencing order."""
    return (daily.select("product_id", "date", "y").groupBy("product_id")
            .applyInPandas(_adf_group(min_dates), ADF_SCHEMA))


GRID_SCHEMA = "product_id string, p int, d int, q int, aic double, ok boolean"


def _grid_group(max_p: int, pairs: list[tuple[int, int]]):
    def run(series: list[pd.DataFrame]) -> list[pd.DataFrame]:
        found = []
        for d in sorted({int(s["d"].iloc[0]) for s in series}):
            alike = [s for s in series if s["d"].iloc[0] == d]
            values = [s["y"].to_numpy(dtype=float) for s in alike]
            for p, q in pairs:
                aic = [f.aic if f.ok and np.isfinite(f.aic) else None
                       for f in arima.fit_many(values, Order(p, d, q), condition=max_p)]
                found.append(pd.DataFrame({"product_id": [s["product_id"].iloc[0] for s in alike], "p": p, "d": d,
                                           "q": q, "aic": pd.Series(aic, dtype=float), "ok": [a is not None for a in aic]}))
        return found
    return run


def arima_order_search(daily: DataFrame, max_p: int = 3, max_q: int = 3,
                       min_dates: int = 10) -> DataFrame:
    """Least-AIC (p, q) per series at its ADF-chosen d, ties to the earlier pair.

    All candidates condition on the same first ``max_p`` rows so their AICs compare.
    """
    orders = differencing_order(daily, min_dates).where(F.col("d").isNotNull())
    grid = [(p, q) for p in range(max_p + 1) for q in range(max_q + 1)]
    rows = daily.join(orders.select("product_id", "d"), "product_id").select("product_id", "date", "y", "d")
    fits = on_whole_series(rows, ["product_id"], _grid_group(max_p, grid), GRID_SCHEMA)
    best = fits.groupBy("product_id").agg(
        F.min_by(F.struct("p", "q", "aic"),
                 F.struct(F.when(F.col("ok"), 0).otherwise(1), F.col("aic"), F.col("p"), F.col("q")))
        .alias("b"),
        F.count_if("ok").cast("int").alias("fits_ok"), F.first("d").alias("d"))
    return best.select(
        "product_id",
        F.when(F.col("fits_ok") > 0, F.col("b.p")).otherwise(F.lit(1)).cast("int").alias("p"),
        F.col("d").cast("int").alias("d"),
        F.when(F.col("fits_ok") > 0, F.col("b.q")).otherwise(F.lit(1)).cast("int").alias("q"),
        F.when(F.col("fits_ok") > 0, F.col("b.aic")).alias("aic"), "fits_ok")


# ---------------------------------------------------------------- per-product models

# Model presets: target and regressors of each per-product seasonal ARIMA model.
PRESETS = {
    "sales": ("quantity_sold", ["price", "stock_level", "reservations"]),
    "inventory": ("stock_level", ["quantity_sold", "stock_in", "stock_out"]),
    "revenue": ("revenue", ["quantity_sold", "price"]),
}
ARMA_NAMES = ["ar_1", "ma_1", "sar_7", "sma_7"]


def product_daily_frame(sales: DataFrame) -> DataFrame:
    """Per product and date: summed counts, revenue and stock flows, mean price and stock.

    NULL price and stock are filled forward, then backward.
    """
    daily = (sales.where(F.col("date").isNotNull() & F.col("product_id").isNotNull())
             .groupBy("product_id", "date")
             .agg(F.avg(finite_or_null("price")).alias("price"),
                  F.avg(finite_or_null("stock_level")).alias("stock_level"),
                  sum_or_zero("quantity_sold").alias("quantity_sold"),
                  sum_or_zero("reservations").alias("reservations"),
                  F.coalesce(F.sum(finite_or_null("revenue")), F.lit(0.0)).alias("revenue"),
                  sum_or_zero("stock_in").alias("stock_in"), sum_or_zero("stock_out").alias("stock_out")))
    return fill_gaps(daily, ["product_id"], ["price", "stock_level"])


MODEL_SCHEMA = ("product_id string, model_type string, status string, n_days bigint, mae double, "
                "rmse double, r2 double, accuracy double, history_end date, "
                "feature_names array<string>, coefficients array<double>, sigma double, "
                "recent_values array<double>, recent_errors array<double>, "
                "recent_regressors array<array<double>>")


def _model_group(order: Order, max_iter: int):
    def blank(pdf: pd.DataFrame) -> dict:
        return {"product_id": pdf["product_id"].iloc[0], "model_type": pdf["model_type"].iloc[0], "status": "failed",
                "n_days": len(pdf), "mae": None, "rmse": None, "r2": None, "accuracy": None,
                "history_end": pdf["date"].iloc[-1], "feature_names": None, "coefficients": None,
                "sigma": None, "recent_values": None, "recent_errors": None, "recent_regressors": None}

    def result(y: np.ndarray, x: np.ndarray, keep: list[int], regs: list[str], f: arima.Fit) -> dict:
        if not f.ok:
            return {}
        pred = arima.one_step_predictions(y, f)
        mask = np.arange(len(y)) >= order.lost
        mask &= np.isfinite(pred)
        if not mask.any():
            return {}
        m = _metrics(y[mask], pred[mask])
        ybar = float(np.mean(y[mask]))
        values, errors = arima.memory(order)
        beta = np.zeros(len(regs))
        beta[keep] = f.beta
        return dict(status="ok", mae=m["mae"], rmse=m["rmse"], r2=m["r2"],
                    accuracy=(100.0 * (1.0 - m["mae"] / ybar)) if ybar != 0 else None,
                    feature_names=ARMA_NAMES + regs, coefficients=list(f.arma) + list(beta),
                    sigma=float(np.sqrt(f.sigma2)), recent_values=list(y[-values:]),
                    recent_errors=list(f.residuals[-errors:]), recent_regressors=[list(r) for r in x[-values:]])

    def run(series: list[pd.DataFrame]) -> list[dict]:
        rows, ready = [blank(pdf) for pdf in series], {}
        for i, pdf in enumerate(series):
            target, regs = PRESETS[rows[i]["model_type"]]
            y, x = pdf[target].to_numpy(dtype=float), pdf[regs].to_numpy(dtype=float)
            if np.all(np.isfinite(y)) and np.all(np.isfinite(x)):
                # Constant regressors carry no information after differencing; drop them.
                ready[i] = y, x, [j for j in range(x.shape[1]) if np.ptp(x[:, j]) > 0], regs
        fits = arima.fit_many([r[0] for r in ready.values()], order, [x[:, keep] for _, x, keep, _ in ready.values()], max_iter=max_iter)
        for (i, known), f in zip(ready.items(), fits):
            rows[i] |= result(*known, f)
        return rows
    return run


def fit_product_models(daily: DataFrame, kinds: list[str], order: Order = WEEKLY_ORDER,
                       max_iter: int = 50) -> DataFrame:
    """Fit each preset in ``kinds`` for every product; one row per (product, model type).

    The row carries in-sample errors after the differencing rows and all that the
    model store keeps: the parameters, and the last values, errors and
    regressors, from which forecasts go on.
    """
    types = daily.sparkSession.createDataFrame([(k,) for k in kinds], "model_type string")
    cols = sorted({c for k in kinds for c in [PRESETS[k][0], *PRESETS[k][1]]})
    rows = daily.select("product_id", "date", *cols).crossJoin(F.broadcast(types))
    return on_whole_series(rows, ["product_id", "model_type"], _model_group(order, max_iter), MODEL_SCHEMA)


SAVED_KIND = "sarimax_"


def _next_days(batch: pd.DataFrame, horizon: int, order: Order) -> pd.DataFrame:
    """Forecasts of all saved models of a batch in one frame, as each frame on its own has a cost."""
    steps, points, halves, dates = np.arange(1, horizon + 1), [], [], []
    for m in batch.itertuples(index=False):
        parameters = np.asarray(m.coefficients, float)
        share = np.stack(m.recent_regressors).astype(float) @ parameters[order.n_arma:]
        f = arima.Fit(True, order, arma=parameters[:order.n_arma], sigma2=m.sigma ** 2)
        point, half = arima.extend(f, np.asarray(m.recent_values) - share, np.asarray(m.recent_errors), horizon)
        points.append(point + share[-1])
        halves.append(half)
        dates += [m.history_end + dt.timedelta(days=int(h)) for h in steps]
    point, half = (np.concatenate([np.zeros(0), *parts]) for parts in (points, halves))
    return pd.DataFrame({"product_id": np.repeat(batch["product_id"].to_numpy(dtype=object), horizon),
                         "step": np.tile(steps.astype(np.int32), len(batch)), "date": dates,
                         "forecast": point, "lower_ci": point - half, "upper_ci": point + half})


def forecast_saved(models: DataFrame, horizon: int, order: Order = WEEKLY_ORDER) -> DataFrame:
    """The next ``horizon`` days by saved per-product models, without fitting anything.

    ``models`` has the current model of each product.  Regressors stay at
    their last value; intervals hold 95%.  Models without a complete saved
    state, as older versions may be, give no rows.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_next_days(batch, horizon, order) for batch in batches)

    state = ["coefficients", "sigma", "recent_values", "recent_errors", "recent_regressors"]
    complete = models.where(F.forall("coefficients", lambda c: c.isNotNull()) & (F.size("recent_values") > 0))
    return complete.na.drop(subset=state).select("product_id", "history_end", *state).mapInPandas(
        run, "product_id string, step int, date date, forecast double, lower_ci double, upper_ci double")


def saved_rows(models: DataFrame) -> DataFrame:
    """Fitted models as new versions for the model store."""
    kind = F.concat(F.lit(SAVED_KIND), F.col("model_type"))
    return models.where(F.col("status") == "ok").withColumns({"model_kind": kind, "intercept": F.lit(0.0)})


def mean_accuracy_by_type(models: DataFrame) -> DataFrame:
    return models.groupBy("model_type").agg(
        F.avg("accuracy").alias("mean_accuracy"),
        F.count_if(F.col("status") == "ok").alias("fitted"),
        F.count_if(F.col("status") != "ok").alias("failed"))
