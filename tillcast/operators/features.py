"""Feature tables for the stock and revenue models.

Row-level features (lags, rolling means, change rates) follow each product's
sales lines in (date, source_file_id, line_no) order.  They are computed with
the chunked windows of ``sequence`` so that the best-selling product, with a
large share of all lines, is spread over many tasks instead of one.

Daily features work on one row per product and day and use plain windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.columns import (
    INTEGER_MEASURES, MEASURES, calendar_columns, clean_measure, clip, finite_or_null,
    is_finite, sum_or_zero,
)
from tillcast.operators.quantiles import column_percentiles
from tillcast.operators.sequence import DEFAULT_CHUNK_ROWS, dense_position, halo_windows, trailing
from tillcast.sources.tables import distinct_lines

# Measure column -> feature prefix used in the feature names.
FEATURE_PREFIX = {"quantity_sold": "sales", "reservations": "reservations", "stock_level": "stock"}
LAGS = (1, 3, 7)
ROLLING = (1, 3, 7, 30)
RATE_NAMES = {"quantity_sold": "sales_rate", "stock_level": "stock_rate",
              "reservations": "reservation_rate"}
LINE_ORDER = ["date", "source_file_id", "line_no"]


def model_lines(sales: DataFrame) -> DataFrame:
    """Lines with a date and product, and the three count measures cleaned.

    Copies of a line are still present here; ``with_line_position`` drops them.
    """
    lines = sales.where(F.col("date").isNotNull() & F.col("product_id").isNotNull())
    return lines.withColumns({m: clean_measure(m, integer=True) for m in FEATURE_PREFIX})


def with_line_position(lines: DataFrame) -> DataFrame:
    """Keep each line once and add ``_pos``, its rank within its product in
    (date, file, line) order.

    Blocks are (date, source_file_id): contiguous in that order, and no block
    holds more than one file's lines of one product and day, so the best
    seller's lines spread over many blocks.  Copies of a line fall into the
    same block and are dropped there.
    """
    return dense_position(lines, ["product_id"], ["date", "source_file_id"], ["line_no"],
                          dedupe_on="line_no")


def _line_window_columns(w, lags: bool, rolling: bool, rates: bool) -> dict[str, Column]:
    cols: dict[str, Column] = {}
    for m, prefix in FEATURE_PREFIX.items():
        x = F.col(m)
        if lags:
            for n in LAGS:
                cols[f"{prefix}_lag_{n}"] = F.lag(x, n, 0).over(w).cast("bigint")
        if rolling:
            for n in ROLLING:
                cols[f"{prefix}_ma_{n}"] = F.avg(x).over(trailing(w, n))
        if rates:
            prev = F.lag(x, 1).over(w)
            rate = F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise(
                (x - prev).cast("double") / prev.cast("double"))
            cols[RATE_NAMES[m]] = clip(rate, -1.0, 1.0)
    return cols


def line_window_features(sales: DataFrame, lags: bool = True, rolling: bool = True,
                         rates: bool = True, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Lags, trailing means and change rates per product over its cleaned lines."""
    lines = with_line_position(model_lines(sales))
    halo = max(max(ROLLING) - 1 if rolling else 0, max(LAGS) if lags else 0, 1)
    return halo_windows(lines, ["product_id"], "_pos", halo,
                        lambda w: _line_window_columns(w, lags, rolling, rates),
                        chunk_rows=chunk_rows).drop("_pos")


def stock_ratios(sales: DataFrame, cap: float = 10.0) -> DataFrame:
    """Units sold and reserved over stock, clipped to [0, cap]; 0 for zero stock."""
    lines = distinct_lines(sales).withColumns(
        {m: clean_measure(m, integer=True) for m in FEATURE_PREFIX})

    def ratio(num):
        return F.when(F.col("stock_level") == 0, F.lit(0.0)).otherwise(
            clip(F.col(num) / F.col("stock_level"), 0.0, cap))
    return lines.select("source_file_id", "line_no",
                        ratio("quantity_sold").alias("sales_stock_ratio"),
                        ratio("reservations").alias("reservation_stock_ratio"))


def winsorize(df: DataFrame, keys: list[str], columns: list[str], lower: float = 0.05,
              upper: float = 0.95, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Clip each column to its per-key ``lower`` and ``upper`` percentiles (as doubles).

    Bounds are a grouped table (one row per key) joined back.  Exact bounds
    interpolate between closest ranks and are computed by ranking the values
    near them, which spills instead of holding a key's values in memory;
    ``exact=False`` uses ``percentile_approx`` with bounded memory instead.
    """
    if exact:
        bounds = column_percentiles(df, keys, columns, [lower, upper]).withColumnsRenamed({c: f"_b_{c}" for c in columns})
    else:
        bounds = df.groupBy(*keys).agg(*[
            F.percentile_approx(F.col(c).cast("double"), [lower, upper], accuracy).alias(f"_b_{c}")
            for c in columns])
    out = df.join(bounds, keys)
    return out.withColumns({
        c: F.least(F.greatest(F.col(c).cast("double"), F.col(f"_b_{c}")[0]), F.col(f"_b_{c}")[1])
        for c in columns}).drop(*[f"_b_{c}" for c in columns])


def winsorize_lines(sales: DataFrame) -> DataFrame:
    """Per product, every cleaned measure clipped to its 5th and 95th percentile."""
    lines = distinct_lines(sales.where(F.col("date").isNotNull() & F.col("product_id").isNotNull()))
    cleaned = lines.select("source_file_id", "line_no", "product_id", *[
        clean_measure(m, integer=m in INTEGER_MEASURES).alias(m) for m in MEASURES])
    return winsorize(cleaned, ["product_id"], list(MEASURES))


def inventory_features(sales: DataFrame) -> DataFrame:
    """The row-level stock model feature table.

    Cleaning, calendar fields, lags, rolling means (including 30-row means of
    reservations), change rates and stock ratios, then per-product winsorising
    of every numeric feature and a final pass that turns any non-finite value
    into 0.  ``stock_level`` stays unclipped as the target.
    """
    lines = sales.where(F.col("date").isNotNull() & F.col("product_id").isNotNull())
    cleaned = lines.select("source_file_id", "line_no", "product_id", "date", *[
        clean_measure(m, integer=m in INTEGER_MEASURES).alias(m) for m in MEASURES])
    positioned = with_line_position(cleaned)
    feats = halo_windows(positioned, ["product_id"], "_pos", 29,
                         lambda w: _line_window_columns(w, True, True, True)).drop("_pos")
    cal = {k: v for k, v in calendar_columns("date").items()}
    feats = feats.withColumns(cal)

    def ratio(num):
        return F.when(F.col("stock_level") == 0, F.lit(0.0)).otherwise(
            clip(F.col(num) / F.col("stock_level"), 0.0, 10.0))
    feats = feats.withColumns({"sales_stock_ratio": ratio("quantity_sold"),
                               "reservation_stock_ratio": ratio("reservations")})
    skip = {"source_file_id", "line_no", "product_id", "date", "stock_level", *cal}
    numeric = [c for c, t in feats.dtypes if c not in skip and t in ("double", "bigint", "int")]
    feats = winsorize(feats, ["product_id"], numeric)
    return feats.withColumns({c: F.when(is_finite(c), F.col(c)).otherwise(F.lit(0.0))
                              for c in numeric})


def prepare_series(sales: DataFrame) -> DataFrame:
    """Per product daily series with price and stock gaps filled forward then backward."""
    daily = (sales.where(F.col("date").isNotNull() & F.col("product_id").isNotNull())
             .groupBy("product_id", "date")
             .agg(F.avg(finite_or_null("price")).alias("price"),
                  F.avg(finite_or_null("stock_level")).alias("stock_level"),
                  sum_or_zero("quantity_sold").alias("quantity_sold"),
                  sum_or_zero("reservations").alias("reservations"),
                  F.coalesce(F.sum(finite_or_null("revenue")), F.lit(0.0)).alias("revenue")))
    return fill_gaps(daily, ["product_id"], ["price", "stock_level"]).select(
        "product_id", "date", "price", "stock_level", "quantity_sold", "reservations", "revenue",
        F.weekday("date").cast("int").alias("day_of_week"), F.month("date").cast("int").alias("month"),
        F.quarter("date").cast("int").alias("quarter"),
        F.avg("quantity_sold").over(trailing(Window.partitionBy("product_id").orderBy("date"), 7))
        .alias("target_ma_7"),
        F.avg("quantity_sold").over(trailing(Window.partitionBy("product_id").orderBy("date"), 30))
        .alias("target_ma_30"))


def fill_gaps(daily: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Fill NULLs with the last earlier value, else the next later one, per key in date order."""
    w = Window.partitionBy(*keys).orderBy("date")
    back = w.rowsBetween(Window.unboundedPreceding, 0)
    ahead = w.rowsBetween(0, Window.unboundedFollowing)
    return daily.withColumns({
        c: F.coalesce(F.last(c, ignorenulls=True).over(back), F.first(c, ignorenulls=True).over(ahead))
        for c in columns})


def product_dates(sales: DataFrame) -> DataFrame:
    return (sales.where(F.col("date").isNotNull() & F.col("product_id").isNotNull())
            .select("product_id", "date").distinct())


def chronological_split(series: DataFrame, keys: list[str], train_fraction: float = 0.8) -> DataFrame:
    """Number each key's rows in date order; the first floor(f * n) are 'train'."""
    w = Window.partitionBy(*keys).orderBy("date")
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    rn = F.row_number().over(w)
    return series.withColumns({"row_number": rn.cast("int"), "_n": n}).withColumn(
        "split", F.when(F.col("row_number") <= F.floor(F.col("_n") * F.lit(train_fraction)),
                        F.lit("train")).otherwise(F.lit("test"))).drop("_n")


def expanding_folds(series: DataFrame, keys: list[str], n_splits: int = 3) -> DataFrame:
    """Expanding-window folds: fold i tests t = n div (splits + 1) rows after all earlier rows."""
    w = Window.partitionBy(*keys).orderBy("date")
    pos = F.row_number().over(w) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    base = series.withColumns({"_pos": pos, "_n": n}).withColumn(
        "_t", F.floor(F.col("_n") / F.lit(n_splits + 1)))
    base = base.where(F.col("_t") > 0)
    folded = base.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))))
    start = F.col("_n") - (F.lit(n_splits) - F.col("fold")) * F.col("_t")
    folded = folded.where(F.col("_pos") < start + F.col("_t"))
    role = F.when(F.col("_pos") < start, F.lit("train")).otherwise(F.lit("test"))
    return folded.withColumn("role", role).withColumn("fold", F.col("fold").cast("int")) \
        .drop("_pos", "_n", "_t")


def future_frame(sales: DataFrame, horizon: int = 30) -> DataFrame:
    """Each product's next ``horizon`` days with regressors at their mean or last value."""
    daily = (sales.where(F.col("date").isNotNull() & F.col("product_id").isNotNull())
             .groupBy("product_id", "date")
             .agg(F.avg(finite_or_null("price")).alias("p"),
                  F.avg(finite_or_null("stock_level")).alias("s"),
                  sum_or_zero("quantity_sold").alias("q")))
    per = daily.groupBy("product_id").agg(
        F.max("date").alias("_last"), F.avg("p").alias("price_mean"),
        F.avg("s").alias("stock_mean"), F.max_by("q", "date").alias("quantity_last"))
    return per.select("product_id", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
                      "_last", "price_mean", "stock_mean", "quantity_last") \
        .select("product_id", F.col("step").cast("int"), F.date_add("_last", F.col("step")).alias("date"),
                "price_mean", "stock_mean", "quantity_last")
