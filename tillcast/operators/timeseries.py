"""Daily time-series operators: moving averages, trend reports, calendar filling,
seasonal decomposition and headline sales and price figures.

They work on daily series (one row per key and date), which are already
reduced by a map-side-combined aggregation, so a per-key window holds one row
per day whatever the raw data volume.  Frames count rows, not calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.columns import finite_or_null, round_half_even, sum_finite, sum_or_zero
from tillcast.operators.reports import ALL
from tillcast.operators.sequence import strict_mean, strict_stddev


def _daily_totals(df: DataFrame, by_product: bool) -> DataFrame:
    df = df.where(F.col("date").isNotNull())
    key = F.col("product_id") if by_product else F.lit(ALL).alias("product_id")
    if by_product:
        df = df.where(F.col("product_id").isNotNull())
    return (df.groupBy(key, "date")
            .agg(sum_finite("revenue").alias("revenue"),
                 sum_or_zero("quantity_sold").alias("quantity_sold"),
                 sum_or_zero("reservations").alias("reservations"),
                 F.avg("stock_level").alias("avg_stock")))


def revenue_moving_avg(df: DataFrame, product_id: str | None = None) -> DataFrame:
    """Daily revenue with strict 7- and 30-row means."""
    if product_id is not None:
        df = df.where(F.col("product_id") == product_id)
    daily = (df.where(F.col("date").isNotNull()).groupBy("date")
             .agg(sum_finite("revenue").alias("revenue")))
    w = Window.orderBy("date")
    return daily.select("date", "revenue",
                        strict_mean(F.col("revenue"), w, 7).alias("ma7"),
                        strict_mean(F.col("revenue"), w, 30).alias("ma30"))


def reservations_moving_avg(df: DataFrame, product_id: str | None = None) -> DataFrame:
    if product_id is not None:
        df = df.where(F.col("product_id") == product_id)
    daily = (df.where(F.col("date").isNotNull()).groupBy("date")
             .agg(sum_or_zero("reservations").alias("reservations")))
    w = Window.orderBy("date")
    return daily.select("date", "reservations",
                        strict_mean(F.col("reservations"), w, 7).alias("ma7"))


def sales_trend(df: DataFrame, by_product: bool = False) -> DataFrame:
    """Daily revenue, quantity and reservations with strict moving averages."""
    daily = _daily_totals(df, by_product)
    w = Window.partitionBy("product_id").orderBy("date")
    return daily.select(
        "product_id", "date", "revenue", "quantity_sold", "reservations",
        strict_mean(F.col("revenue"), w, 7).alias("revenue_ma7"),
        strict_mean(F.col("revenue"), w, 30).alias("revenue_ma30"),
        strict_mean(F.col("quantity_sold"), w, 7).alias("quantity_ma7"))


def trend_report(df: DataFrame) -> DataFrame:
    """Daily totals of already-filtered rows with strict 7/30-row revenue and 7-row quantity means."""
    daily = _daily_totals(df, by_product=False).drop("product_id")
    w = Window.orderBy("date")
    return daily.select(
        "date", "revenue", "quantity_sold", "reservations", "avg_stock",
        strict_mean(F.col("revenue"), w, 7).alias("revenue_ma7"),
        strict_mean(F.col("revenue"), w, 30).alias("revenue_ma30"),
        strict_mean(F.col("quantity_sold"), w, 7).alias("quantity_ma7"))


def price_elasticity(df: DataFrame) -> DataFrame:
    """Per product, change in units sold from each price to the next lower price."""
    per = (df.where(F.col("product_id").isNotNull() & finite_or_null("price").isNotNull())
           .groupBy("product_id", "price")
           .agg(sum_or_zero("quantity_sold").alias("quantity_sold")))
    w = Window.partitionBy("product_id").orderBy("price")
    p_lag = F.lag("price").over(w)
    q_lag = F.lag("quantity_sold").over(w)
    out = per.withColumns({"_p": p_lag, "_q": q_lag})

    def one(den):
        return F.when(F.col(den) == 0, F.lit(1.0)).otherwise(F.col(den).cast("double"))
    out = out.withColumn("price_change", (F.col("price") - F.col("_p")) / one("_p")) \
        .withColumn("quantity_change", (F.col("quantity_sold") - F.col("_q")) / one("_q"))
    out = out.withColumn("elasticity", F.col("quantity_change") / one("price_change"))
    return out.select("product_id", "price", "quantity_sold", "price_change",
                      "quantity_change", "elasticity")


def fill_calendar(daily: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Complete each key's daily series with missing days, filled with its mean observed value.

    The calendar per key is generated from its first and last date, one row
    per day, and joined back on (keys, date).
    """
    bounds = daily.groupBy(*keys).agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"),
                                      F.avg(value).alias("_mean"))
    cal = bounds.select(*keys, "_mean",
                        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY")))
                        .alias("date"))
    joined = cal.join(daily.select(*keys, "date", value), [*keys, "date"], "left")
    return joined.select(*keys, "date",
                         F.coalesce(F.col(value), F.col("_mean")).alias(value),
                         F.col(value).isNull().alias("filled"))


def seasonal_decompose(series: DataFrame, keys: list[str], period: int,
                       value: str = "value") -> DataFrame:
    """Additive decomposition with a centred moving-average trend.

    Odd periods average ``period`` rows; even periods average ``period + 1``
    rows with half weight at both ends.  The seasonal part is the mean
    detrended value per phase (position mod period), centred on zero.
    Series shorter than two periods give no rows.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    pos = F.row_number().over(w) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    base = (series.select(*keys, "date", F.col(value).alias("value"))
            .withColumns({"_pos": pos, "_n": n}).where(F.col("_n") >= 2 * period))
    base = base.withColumn("trend", _trend_expr(period, w))
    base = base.withColumn("_phase", F.col("_pos") % period)
    phase_means = (base.groupBy(*keys, "_phase")
                   .agg(F.avg(F.col("value") - F.col("trend")).alias("_pm")))
    wk = Window.partitionBy(*keys)
    phase_means = phase_means.withColumn("_seasonal", F.col("_pm") - F.avg("_pm").over(wk))
    out = base.join(phase_means.select(*keys, "_phase", "_seasonal"), [*keys, "_phase"])
    return out.select(*keys, "date", "value", "trend", F.col("_seasonal").alias("seasonal"),
                      (F.col("value") - F.col("trend") - F.col("_seasonal")).alias("residual"))


def _trend_expr(period: int, w):
    half = period // 2
    centred = w.rowsBetween(-half, half)
    x = F.col("value")
    if period % 2:
        return F.when(F.count(x).over(centred) == period, F.avg(x).over(centred))
    raw = (F.sum(x).over(centred) - F.lit(0.5) * F.lag(x, half).over(w)
           - F.lit(0.5) * F.lead(x, half).over(w)) / F.lit(float(period))
    return F.when(F.count(x).over(centred) == period + 1, raw)


def seasonality_label(daily: DataFrame, keys: list[str], period: int = 7,
                      min_days: int = 14) -> DataFrame:
    """Weekly seasonality strength per key, on the calendar-filled daily series."""
    filled = fill_calendar(daily, keys)
    days = filled.groupBy(*keys).agg(F.count(F.lit(1)).alias("days"))
    dec = seasonal_decompose(filled, keys, period)
    strength = dec.groupBy(*keys).agg(
        F.try_divide(F.stddev_pop("seasonal"), F.stddev_pop("value")).alias("strength"))
    out = days.join(strength, keys, "left")
    s = F.col("strength")
    label = (F.when(F.col("days") < min_days, F.lit("Insufficient data"))
             .when(s > 0.5, F.lit("Strong")).when(s > 0.3, F.lit("Moderate"))
             .otherwise(F.lit("Weak")))
    return out.select(*keys, F.col("days").cast("bigint").alias("days"),
                      F.when(F.col("days") >= min_days, s).alias("strength"),
                      label.alias("label"))


def sales_metrics(df: DataFrame, period: int = 30) -> DataFrame:
    """Growth first to last day, peak month name pooled across years, seasonality strength."""
    daily = (df.where(F.col("date").isNotNull()).groupBy("date")
             .agg(sum_finite("revenue").alias("value")))
    ends = daily.agg(F.min_by("value", "date").alias("first"), F.max_by("value", "date").alias("last"))
    growth = ends.select(round_half_even(
        F.try_divide(F.col("last") - F.col("first"), F.col("first")) * F.lit(100.0), 1)
        .alias("growth_rate"))
    months = daily.groupBy(F.date_format("date", "MMMM").alias("m")).agg(F.sum("value").alias("v"))
    wm = Window.orderBy(F.col("v").desc(), F.col("m").asc())
    peak = months.withColumn("_r", F.row_number().over(wm)).where("_r = 1") \
        .select(F.col("m").alias("peak_month"))
    keyed = daily.withColumn("k", F.lit(ALL))
    dec = seasonal_decompose(keyed, ["k"], period)
    seas = dec.where(F.col("trend").isNotNull()).agg(
        round_half_even(F.try_divide(F.stddev_pop("seasonal"), F.stddev_pop("residual")), 2)
        .alias("seasonality"))
    return _one_row(growth, peak, seas)


def _one_row(*frames: DataFrame) -> DataFrame:
    """Join one-row frames side by side; a frame with no row contributes NULLs."""
    out = frames[0].withColumn("_j", F.lit(1))
    for f in frames[1:]:
        out = out.join(F.broadcast(f.withColumn("_j", F.lit(1))), "_j", "left")
    return out.drop("_j")


def price_metrics(df: DataFrame, default_cost_ratio: float = 0.4) -> DataFrame:
    """Price volatility (100 x sample std of daily mean-price changes) and margin trend."""
    d = df.where(F.col("date").isNotNull())
    daily = (d.groupBy("date").agg(F.avg(finite_or_null("price")).alias("p"))
             .where(F.col("p").isNotNull()))
    w = Window.orderBy("date")
    changes = daily.withColumn("c", F.try_divide(F.col("p") - F.lag("p").over(w),
                                                 F.lag("p").over(w)))
    vol = changes.agg(round_half_even(F.stddev_samp("c") * F.lit(100.0), 1).alias("volatility"))
    cost = F.coalesce(F.col("unit_cost"), F.col("price") * F.lit(default_cost_ratio)) \
        if "unit_cost" in df.columns else F.col("price") * F.lit(default_cost_ratio)
    price = F.col("price")
    margin = F.when(price.isNotNull() & (price != 0), (price - cost) / price * F.lit(100.0))
    dm = (d.groupBy("date").agg(F.avg(margin).alias("m")).where(F.col("m").isNotNull()))
    trend = dm.agg((F.max_by("m", "date") - F.min_by("m", "date")).alias("t")) \
        .select(round_half_even("t", 1).alias("margin_trend"))
    return _one_row(vol, trend)


def daily_stock_features(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Ten daily features for the stock model, over the whole data set or per key."""
    keys = keys or []
    daily = (df.where(F.col("date").isNotNull()).groupBy(*keys, "date")
             .agg(F.avg("stock_level").alias("avg_stock"),
                  sum_or_zero("quantity_sold").alias("quantity_sold"),
                  sum_or_zero("reservations").alias("reservations"),
                  sum_finite("revenue").alias("revenue")))
    w = Window.partitionBy(*keys).orderBy("date")
    return daily.select(
        *keys, "date", "avg_stock",
        F.weekday("date").cast("int").alias("day_of_week"),
        F.month("date").cast("int").alias("month"),
        F.dayofmonth("date").cast("int").alias("day"),
        F.weekofyear("date").cast("int").alias("week_of_year"),
        "quantity_sold", "reservations", "revenue",
        strict_mean(F.col("avg_stock"), w, 7).alias("stock_ma_7"),
        strict_stddev(F.col("avg_stock"), w, 7).alias("stock_std_7"),
        strict_mean(F.col("quantity_sold"), w, 7).alias("sales_ma_7"))


def revenue_features(df: DataFrame) -> DataFrame:
    """Eleven features on daily revenue; rows with any NULL feature (the first 14) dropped."""
    daily = (df.where(F.col("date").isNotNull()).groupBy("date")
             .agg(sum_finite("revenue").alias("revenue")))
    w = Window.orderBy("date")
    r = F.col("revenue")
    dow = F.weekday("date").cast("int")
    out = daily.select(
        "date", "revenue", dow.alias("day_of_week"), F.month("date").cast("int").alias("month"),
        F.dayofmonth("date").cast("int").alias("day"), F.quarter("date").cast("int").alias("quarter"),
        F.when(dow >= 5, 1).otherwise(0).cast("int").alias("is_weekend"),
        F.lag(r, 1).over(w).alias("lag_1"), F.lag(r, 7).over(w).alias("lag_7"),
        F.lag(r, 14).over(w).alias("lag_14"),
        strict_mean(r, w, 1).alias("ma_1"), strict_mean(r, w, 7).alias("ma_7"),
        strict_mean(r, w, 14).alias("ma_14"))
    return out.na.drop()
