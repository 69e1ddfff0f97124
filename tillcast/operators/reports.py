"""Aggregating reports over sales lines.

Every operator takes a DataFrame of sales lines and returns a small result.
All of them are one hash aggregation whose partial (map-side) step collapses
the best-selling product's many rows before the shuffle, so a hot product
costs no more than a cold one after the first stage.

Sums follow one rule: money sums only finite values, counts sum non-NULL
values, and a sum over no values is 0.  Stock is a snapshot and is averaged,
never summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.columns import (
    div_or_one, finite_or_null, first_name, is_finite, round_half_even, sum_finite,
    sum_or_zero,
)
from tillcast.operators.quantiles import exact_percentiles

ALL = "ALL"


def _series_key(df: DataFrame, by_product: bool) -> tuple[DataFrame, F.Column]:
    """Drop rows without a date (and product when keyed); return the series key column."""
    df = df.where(F.col("date").isNotNull())
    if by_product:
        return df.where(F.col("product_id").isNotNull()), F.col("product_id")
    return df, F.lit(ALL).alias("product_id")


def daily_series(df: DataFrame, measure: str = "revenue", by_product: bool = False) -> DataFrame:
    """Daily total of one measure: (product_id, date, value); product_id 'ALL' unless keyed."""
    df, key = _series_key(df, by_product)
    return (df.groupBy(key, "date")
            .agg(sum_finite(F.col(measure).cast("double")).alias("value")))


def daily_panel(df: DataFrame, by_product: bool = False) -> DataFrame:
    """Per day: mean stock, summed quantity, reservations and revenue, and the row count."""
    df, key = _series_key(df, by_product)
    return (df.groupBy(key, "date")
            .agg(F.avg("stock_level").alias("avg_stock"),
                 sum_or_zero("quantity_sold").alias("quantity_sold"),
                 sum_or_zero("reservations").alias("reservations"),
                 sum_finite("revenue").alias("revenue"),
                 F.count(F.lit(1)).alias("row_count")))


def daily_inventory(df: DataFrame, product_id: str | None = None) -> DataFrame:
    """Daily stock, sales, reservations and turnover (quantity over mean stock, 0 stock as 1)."""
    if product_id is not None:
        df = df.where(F.col("product_id") == product_id)
    return (df.where(F.col("date").isNotNull()).groupBy("date")
            .agg(F.avg("stock_level").alias("avg_stock"),
                 sum_or_zero("quantity_sold").alias("quantity_sold"),
                 sum_or_zero("reservations").alias("reservations"))
            .withColumn("turnover_ratio", div_or_one("quantity_sold", "avg_stock")))


def product_daily_turnover(df: DataFrame) -> DataFrame:
    return (df.where(F.col("date").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("date", "product_id")
            .agg(sum_or_zero("quantity_sold").alias("quantity_sold"),
                 F.avg("stock_level").alias("avg_stock"))
            .withColumn("turnover", div_or_one("quantity_sold", "avg_stock")))


def daily_price_band(df: DataFrame) -> DataFrame:
    p = finite_or_null("price")
    return (df.where(F.col("date").isNotNull()).groupBy("date")
            .agg(F.avg(p).alias("avg_price"), F.min(p).alias("min_price"),
                 F.max(p).alias("max_price")))


def _by_name(df: DataFrame) -> DataFrame:
    """Totals per product and name, with the name's earliest date.

    Lines shrink here by hash aggregation; picking a product's first name,
    which needs a sort, then runs over the few names left.
    """
    return (df.where(F.col("product_id").isNotNull()).groupBy("product_id", "product_name")
            .agg(F.min("date").alias("date"), sum_finite("revenue").alias("revenue"),
                 sum_or_zero("quantity_sold").alias("quantity_sold"),
                 sum_or_zero("reservations").alias("reservations"),
                 F.sum("stock_level").alias("_stock"), F.count("stock_level").alias("_stock_rows")))


def _mean_stock() -> Column:
    return F.try_divide(F.sum("_stock").cast("double"), F.sum("_stock_rows")).alias("avg_stock")


def product_stock(df: DataFrame) -> DataFrame:
    """Per product: display name (earliest date) and mean stock."""
    return _by_name(df).groupBy("product_id").agg(first_name().alias("product_name"), _mean_stock())


def product_comparison(df: DataFrame) -> DataFrame:
    return (_by_name(df).groupBy("product_id")
            .agg(first_name().alias("product_name"),
                 sum_finite("revenue").alias("revenue"),
                 F.sum("quantity_sold").alias("quantity_sold"),
                 F.sum("reservations").alias("reservations"), _mean_stock())
            .withColumn("turnover_ratio", div_or_one("quantity_sold", "avg_stock"))
            .withColumn("revenue_per_unit", div_or_one("revenue", "quantity_sold")))


def employee_sales(df: DataFrame) -> DataFrame:
    return (df.where(F.col("employee_id").isNotNull()).groupBy("employee_id")
            .agg(sum_finite("revenue").alias("revenue"),
                 sum_or_zero("quantity_sold").alias("quantity_sold"),
                 F.count(F.lit(1)).alias("rows")))


TIERS = ("Low", "Medium", "High", "Premium")


def quartile_edges(df: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """One row: min, q25, q50, q75, max of finite revenue.

    ``exact`` ranks the distinct values (a spilling sort, one task for the
    whole data set); otherwise ``percentile_approx`` bounds memory by
    ``accuracy`` and its rank error is at most 1/accuracy.
    """
    r = finite_or_null("revenue")
    ends = df.agg(F.min(r).alias("e0"), F.max(r).alias("e4"))
    if exact:
        qs = exact_percentiles(df.select(r.alias("r")), [], "r", [0.25, 0.5, 0.75],
                               ["e1", "e2", "e3"])
    else:
        qs = df.agg(F.percentile_approx(r, [0.25, 0.5, 0.75], accuracy).alias("q")).select(
            F.col("q")[0].alias("e1"), F.col("q")[1].alias("e2"), F.col("q")[2].alias("e3"))
    return ends.crossJoin(qs).select("e0", "e1", "e2", "e3", "e4")


def revenue_quartiles(df: DataFrame, exact: bool = True) -> DataFrame:
    """Four revenue tiers at the quartiles: Low [min, q25], Medium, High, Premium (right-closed).

    The edges are a one-row aggregate, so joining them to the lines is a
    broadcast of one row.  Equal edges make the tiering ambiguous, and the job
    then fails with no rows, as a binning on non-increasing edges must.
    """
    rows = df.where(is_finite("revenue"))
    edges = quartile_edges(rows, exact=exact)
    e = edges.first()
    if e is None or e["e0"] is None:
        raise ValueError("no finite revenue to tier")
    vals = [e["e0"], e["e1"], e["e2"], e["e3"], e["e4"]]
    if any(vals[i] >= vals[i + 1] for i in range(4)):
        raise ValueError(f"revenue quartile edges are not increasing: {vals}")
    r = F.col("revenue")
    tier = (F.when(r <= F.lit(vals[1]), F.lit(TIERS[0]))
            .when(r <= F.lit(vals[2]), F.lit(TIERS[1]))
            .when(r <= F.lit(vals[3]), F.lit(TIERS[2]))
            .otherwise(F.lit(TIERS[3])))
    totals = (rows.groupBy(tier.alias("tier"))
              .agg(F.sum("revenue").alias("revenue"),
                   sum_or_zero("quantity_sold").alias("quantity_sold"),
                   F.count(F.lit(1)).alias("rows")))
    spark = df.sparkSession
    frame = spark.createDataFrame(
        [(t, float(vals[i + 1])) for i, t in enumerate(TIERS)], "tier string, upper_edge double")
    return (frame.join(F.broadcast(totals), "tier", "left")
            .select("tier", "upper_edge",
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                    F.coalesce("quantity_sold", F.lit(0)).cast("bigint").alias("quantity_sold"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def inventory_optimization(df: DataFrame, days: float = 30.0) -> DataFrame:
    """Per product stock statistics; ``days`` is the fixed 30-day divisor of sales."""
    out = (df.where(F.col("product_id").isNotNull()).groupBy("product_id")
           .agg(F.avg("stock_level").alias("avg_stock"),
                F.stddev_samp("stock_level").alias("stock_std"),
                sum_or_zero("quantity_sold").alias("total_sold"),
                sum_or_zero("reservations").alias("total_reservations")))
    den = F.col("total_sold") / F.lit(days) + F.lit(1.0)
    return (out.withColumn("turnover_ratio", div_or_one("total_sold", "avg_stock"))
            .withColumn("days_of_inventory", F.try_divide(F.col("avg_stock"), den)))


def category_performance(df: DataFrame) -> DataFrame:
    """Per category totals and revenue share; the grand total is a one-row broadcast."""
    per = (df.where(F.col("category").isNotNull()).groupBy("category")
           .agg(sum_finite("revenue").alias("revenue"),
                sum_or_zero("quantity_sold").alias("quantity_sold"),
                sum_or_zero("reservations").alias("reservations"),
                F.avg("stock_level").alias("avg_stock")))
    w = Window.partitionBy()
    # The per-category table is tiny (one row per category), so a global window
    # over it is a single small task.
    return per.withColumn(
        "market_share", F.try_divide(F.col("revenue"), F.sum("revenue").over(w)) * F.lit(100.0))


def monthly_revenue(df: DataFrame) -> DataFrame:
    return (df.where(F.col("date").isNotNull())
            .groupBy(F.trunc("date", "month").alias("month"))
            .agg(sum_finite("revenue").alias("revenue")))


def monthly_growth(df: DataFrame) -> DataFrame:
    m = monthly_revenue(df)
    out = m.agg(F.min_by(F.struct("month", "revenue"), "month").alias("f"),
                F.max_by(F.struct("month", "revenue"), "month").alias("l"),
                F.count(F.lit(1)).alias("n"))
    growth = (F.when(F.col("n") == 1, F.lit(0.0))
              .otherwise(round_half_even(
                  F.try_divide(F.col("l.revenue") - F.col("f.revenue"), F.col("f.revenue"))
                  * F.lit(100.0), 1)))
    return out.where(F.col("n") > 0).select(
        F.col("f.month").alias("first_month"), F.col("l.month").alias("last_month"),
        F.col("f.revenue").alias("first_revenue"), F.col("l.revenue").alias("last_revenue"),
        growth.alias("growth_rate"))


MONTH_LABEL = "MMMM yyyy"


def peak_month(df: DataFrame) -> DataFrame:
    """The year-month with the most revenue; the earliest wins a tie."""
    m = monthly_revenue(df)
    best = m.agg(F.max_by(F.struct("month", "revenue"),
                          F.struct(F.col("revenue"), F.negative(F.unix_date("month")))).alias("b"))
    return best.where(F.col("b").isNotNull()).select(
        F.col("b.month").alias("month_start"),
        F.date_format("b.month", MONTH_LABEL).alias("label"),
        F.col("b.revenue").alias("revenue"))


def product_list(df: DataFrame) -> DataFrame:
    return _by_name(df).groupBy("product_id").agg(first_name().alias("product_name"))


def category_list(df: DataFrame) -> DataFrame:
    """Distinct categories sorted by code point (binary string order)."""
    return df.where(F.col("category").isNotNull()).select("category").distinct() \
        .orderBy("category")


def top_reserved_products(df: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most reservations; a top-k report, so the limit is the feature."""
    per = _by_name(df).groupBy("product_id").agg(first_name().alias("product_name"),
                                                 F.sum("reservations").alias("reservations"))
    top = per.orderBy(F.col("reservations").desc(), F.col("product_id").asc()).limit(k)
    w = Window.orderBy(F.col("reservations").desc(), F.col("product_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "product_id", "product_name", "reservations")


def kpi_summary(df: DataFrame) -> DataFrame:
    return df.agg(sum_finite("revenue").alias("total_revenue"),
                  F.count_distinct("product_id").cast("bigint").alias("products"),
                  F.avg("stock_level").alias("avg_stock"),
                  sum_or_zero("reservations").alias("total_reservations"))


def top_product_prices(df: DataFrame, k: int = 5) -> DataFrame:
    """Daily mean price of the k products with the most revenue.

    The top-k list has at most k rows by construction, so broadcasting it into
    a left-semi join has a proven size bound.
    """
    df = df.where(F.col("product_id").isNotNull())
    per = df.groupBy("product_id").agg(sum_finite("revenue").alias("revenue"))
    w = Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    top = (per.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(k)
           .select("product_id", F.row_number().over(w).cast("int").alias("rank")))
    return (df.where(F.col("date").isNotNull())
            .join(F.broadcast(top), "product_id")
            .groupBy("rank", "product_id", "date")
            .agg(F.avg(finite_or_null("price")).alias("avg_price")))


def dashboard_tables(df: DataFrame) -> DataFrame:
    """The four dashboard tables from one scan, in one long table keyed by ``view``.

    A grouping-sets aggregation computes the per-date and per-product totals
    in one pass (one scan, one shuffle); each aggregate row then expands into
    the two views it feeds, so no branch re-reads or re-aggregates the input.
    """
    d = df.where(F.col("date").isNotNull())
    agg = (d.groupingSets([["date"], ["product_id"]], "date", "product_id")
           .agg(sum_finite("revenue").alias("revenue"),
                sum_or_zero("quantity_sold").alias("quantity_sold"),
                sum_or_zero("reservations").alias("reservations"),
                F.avg("stock_level").alias("avg_stock"),
                first_name().alias("product_name"),
                F.grouping_id().alias("gid")))
    agg = agg.where((F.col("gid") == 1) | F.col("product_id").isNotNull())
    null_str = F.lit(None).cast("string")
    null_dbl = F.lit(None).cast("double")
    null_long = F.lit(None).cast("bigint")
    null_date = F.lit(None).cast("date")

    def view(name, date, pid, pname, revenue, qty, resv, stock):
        return F.struct(F.lit(name).alias("view"), date.alias("date"), pid.alias("product_id"),
                        pname.alias("product_name"), revenue.alias("revenue"),
                        qty.alias("quantity_sold"), resv.alias("reservations"),
                        stock.alias("avg_stock"))
    c = F.col
    by_date = F.array(
        view("daily_revenue", c("date"), null_str, null_str, c("revenue"), null_long, null_long,
             null_dbl),
        view("daily_reservations", c("date"), null_str, null_str, null_dbl, null_long,
             c("reservations"), null_dbl))
    by_product = F.array(
        view("product_stock", null_date, c("product_id"), c("product_name"), null_dbl, null_long,
             null_long, c("avg_stock")),
        view("product_comparison", null_date, c("product_id"), c("product_name"), c("revenue"),
             c("quantity_sold"), c("reservations"), c("avg_stock")))
    rows = agg.select(F.explode(F.when(c("gid") == 1, by_date).otherwise(by_product)).alias("v"))
    return rows.select("v.*")
