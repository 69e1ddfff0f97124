"""Named time-series, feature, scaling and evaluation jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import evaluation, features, reports, scaling, timeseries
from tillcast.sources.tables import read_sales

# DuckDB fragment: each (source_file_id, line_no) once, with a date and product.
_LINES = """(SELECT * FROM daily_sales WHERE date IS NOT NULL AND product_id IS NOT NULL
   QUALIFY row_number() OVER (PARTITION BY source_file_id, line_no) = 1)"""
_CLEAN3 = """CASE WHEN quantity_sold >= 0 THEN quantity_sold ELSE 0 END AS q,
       CASE WHEN reservations >= 0 THEN reservations ELSE 0 END AS r,
       CASE WHEN stock_level >= 0 THEN stock_level ELSE 0 END AS s"""
_FIN_REV = "coalesce(sum(CASE WHEN isfinite(revenue) THEN revenue END), 0.0)"
_PRODUCT_DAILY_REVENUE = f"""(SELECT product_id, date, {_FIN_REV} AS y FROM daily_sales
   WHERE date IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id, date)"""
_NAIVE7 = f"""(SELECT product_id, date, y, lag(y, 7) OVER (PARTITION BY product_id ORDER BY date) AS p
   FROM {_PRODUCT_DAILY_REVENUE} QUALIFY p IS NOT NULL)"""


def revenue_moving_avg(spark: SparkSession, base_dir: str, product_id: str | None = None) -> DataFrame:
    """Daily revenue with strict 7- and 30-row moving averages (whole data set or one product)."""
    return timeseries.revenue_moving_avg(read_sales(spark, base_dir), product_id)


REVENUE_MOVING_AVG_SQL = f"""
SELECT date, revenue,
       CASE WHEN count(revenue) OVER w7 = 7 THEN avg(revenue) OVER w7 END AS ma7,
       CASE WHEN count(revenue) OVER w30 = 30 THEN avg(revenue) OVER w30 END AS ma30
FROM (SELECT date, {_FIN_REV} AS revenue FROM daily_sales WHERE date IS NOT NULL GROUP BY date)
WINDOW w7 AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""


def reservations_moving_avg(spark: SparkSession, base_dir: str,
                            product_id: str | None = None) -> DataFrame:
    """Daily reservations with a strict 7-row moving average (whole data set or one product)."""
    return timeseries.reservations_moving_avg(read_sales(spark, base_dir), product_id)


RESERVATIONS_MOVING_AVG_SQL = """
SELECT date, reservations,
       CASE WHEN count(reservations) OVER w7 = 7 THEN avg(reservations) OVER w7 END AS ma7
FROM (SELECT date, CAST(coalesce(sum(reservations), 0) AS BIGINT) AS reservations
      FROM daily_sales WHERE date IS NOT NULL GROUP BY date)
WINDOW w7 AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def sales_trend(spark: SparkSession, base_dir: str, by_product: bool = False) -> DataFrame:
    """Daily revenue, units and reservations with strict moving averages over the whole history."""
    return timeseries.sales_trend(read_sales(spark, base_dir), by_product)


SALES_TREND_SQL = f"""
SELECT product_id, date, revenue, quantity_sold, reservations,
       CASE WHEN count(revenue) OVER w7 = 7 THEN avg(revenue) OVER w7 END AS revenue_ma7,
       CASE WHEN count(revenue) OVER w30 = 30 THEN avg(revenue) OVER w30 END AS revenue_ma30,
       CASE WHEN count(quantity_sold) OVER w7 = 7 THEN avg(quantity_sold) OVER w7 END AS quantity_ma7
FROM (SELECT 'ALL' AS product_id, date, {_FIN_REV} AS revenue,
             CAST(coalesce(sum(quantity_sold), 0) AS BIGINT) AS quantity_sold,
             CAST(coalesce(sum(reservations), 0) AS BIGINT) AS reservations
      FROM daily_sales WHERE date IS NOT NULL GROUP BY date)
WINDOW w7 AS (PARTITION BY product_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY product_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""


def price_elasticity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product, the change in units sold from each price to the next lower one."""
    return timeseries.price_elasticity(read_sales(spark, base_dir))


PRICE_ELASTICITY_SQL = """
WITH g AS (SELECT product_id, price, CAST(coalesce(sum(quantity_sold), 0) AS BIGINT) AS quantity_sold
           FROM daily_sales WHERE product_id IS NOT NULL AND isfinite(price)
           GROUP BY product_id, price),
l AS (SELECT *, lag(price) OVER w AS pl, lag(quantity_sold) OVER w AS ql FROM g
      WINDOW w AS (PARTITION BY product_id ORDER BY price)),
c AS (SELECT *, (price - pl) / (CASE WHEN pl = 0 THEN 1 ELSE pl END) AS price_change,
             (quantity_sold - ql) / (CASE WHEN ql = 0 THEN 1 ELSE ql END)::DOUBLE AS quantity_change
      FROM l)
SELECT product_id, price, quantity_sold, price_change, quantity_change,
       quantity_change / (CASE WHEN price_change = 0 THEN 1 ELSE price_change END) AS elasticity
FROM c
"""


def _product_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.daily_series(read_sales(spark, base_dir), "revenue", by_product=True)


def fill_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's daily revenue with missing days filled by its mean observed day."""
    daily = _product_daily_revenue(spark, base_dir)
    return timeseries.fill_calendar(daily, ["product_id"]).withColumnRenamed("value", "revenue")


FILL_CALENDAR_SQL = f"""
WITH d AS {_PRODUCT_DAILY_REVENUE},
b AS (SELECT product_id, min(date) AS lo, max(date) AS hi, avg(y) AS m FROM d GROUP BY product_id),
c AS (SELECT product_id, m, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM b)
SELECT c.product_id, c.date, coalesce(d.y, c.m) AS revenue, d.y IS NULL AS filled
FROM c LEFT JOIN d ON c.product_id = d.product_id AND c.date = d.date
"""


def seasonal_decompose(spark: SparkSession, base_dir: str, period: int = 7,
                       by_product: bool = True) -> DataFrame:
    """Additive trend, seasonal and residual parts of each product's daily revenue."""
    daily = reports.daily_series(read_sales(spark, base_dir), "revenue", by_product)
    return timeseries.seasonal_decompose(daily, ["product_id"], period)


SEASONAL_DECOMPOSE_SQL = f"""
WITH d AS (SELECT product_id, date, y AS value,
                  row_number() OVER (PARTITION BY product_id ORDER BY date) - 1 AS pos,
                  count(*) OVER (PARTITION BY product_id) AS n
           FROM {_PRODUCT_DAILY_REVENUE}),
t AS (SELECT *, CASE WHEN count(value) OVER w = 7 THEN avg(value) OVER w END AS trend FROM d
      WHERE n >= 14
      WINDOW w AS (PARTITION BY product_id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
p AS (SELECT product_id, pos % 7 AS phase, avg(value - trend) AS pm FROM t GROUP BY 1, 2),
s AS (SELECT product_id, phase, pm - avg(pm) OVER (PARTITION BY product_id) AS seasonal FROM p)
SELECT t.product_id, date, value, trend, seasonal, value - trend - seasonal AS residual
FROM t JOIN s ON t.product_id = s.product_id AND t.pos % 7 = s.phase
"""


def seasonality_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly seasonality strength and label per product on its calendar-filled revenue."""
    daily = _product_daily_revenue(spark, base_dir)
    return timeseries.seasonality_label(daily, ["product_id"])


SEASONALITY_LABEL_SQL = f"""
WITH d AS {_PRODUCT_DAILY_REVENUE},
b AS (SELECT product_id, min(date) AS lo, max(date) AS hi, avg(y) AS m FROM d GROUP BY product_id),
c AS (SELECT product_id, m, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM b),
f AS (SELECT c.product_id, c.date, coalesce(d.y, c.m) AS value,
             row_number() OVER (PARTITION BY c.product_id ORDER BY c.date) - 1 AS pos,
             count(*) OVER (PARTITION BY c.product_id) AS n
      FROM c LEFT JOIN d ON c.product_id = d.product_id AND c.date = d.date),
t AS (SELECT *, CASE WHEN count(value) OVER w = 7 THEN avg(value) OVER w END AS trend FROM f
      WINDOW w AS (PARTITION BY product_id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
p AS (SELECT product_id, pos % 7 AS phase, avg(value - trend) AS pm FROM t GROUP BY 1, 2),
s AS (SELECT product_id, phase, pm - avg(pm) OVER (PARTITION BY product_id) AS seasonal FROM p),
g AS (SELECT t.product_id, max(n) AS days,
             CASE WHEN stddev_pop(value) <> 0 THEN stddev_pop(seasonal) / stddev_pop(value) END AS st
      FROM t JOIN s ON t.product_id = s.product_id AND t.pos % 7 = s.phase GROUP BY t.product_id)
SELECT b.product_id, CAST(coalesce(g.days, (SELECT max(n) FROM f WHERE f.product_id = b.product_id))
                          AS BIGINT) AS days,
       CASE WHEN g.days >= 14 THEN g.st END AS strength,
       CASE WHEN coalesce(g.days, 0) < 14 THEN 'Insufficient data' WHEN g.st > 0.5 THEN 'Strong'
            WHEN g.st > 0.3 THEN 'Moderate' ELSE 'Weak' END AS label
FROM b LEFT JOIN g ON b.product_id = g.product_id
"""


def sales_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growth from first to last day, peak month name across years, and seasonality strength."""
    return timeseries.sales_metrics(read_sales(spark, base_dir))


SALES_METRICS_SQL = f"""
WITH d AS (SELECT date, {_FIN_REV} AS v FROM daily_sales WHERE date IS NOT NULL GROUP BY date),
p AS (SELECT date, v, row_number() OVER (ORDER BY date) - 1 AS pos, count(*) OVER () AS n FROM d),
t AS (SELECT *, CASE WHEN count(v) OVER w = 31 THEN (sum(v) OVER w - 0.5 * lag(v, 15) OVER o
                                                    - 0.5 * lead(v, 15) OVER o) / 30.0 END AS trend
      FROM p WHERE n >= 60
      WINDOW w AS (ORDER BY date ROWS BETWEEN 15 PRECEDING AND 15 FOLLOWING), o AS (ORDER BY date)),
ph AS (SELECT pos % 30 AS phase, avg(v - trend) AS pm FROM t GROUP BY 1),
s AS (SELECT phase, pm - avg(pm) OVER () AS seasonal FROM ph),
r AS (SELECT s.seasonal, v - trend - s.seasonal AS resid FROM t JOIN s ON t.pos % 30 = s.phase
      WHERE trend IS NOT NULL),
e AS (SELECT arg_min(v, date) AS f, arg_max(v, date) AS l FROM d)
SELECT CASE WHEN f <> 0 THEN round_even((l - f) / f * 100 * 10, 0) / 10 END AS growth_rate,
       (SELECT m FROM (SELECT strftime(date, '%B') AS m, sum(v) AS tot FROM d GROUP BY 1)
        ORDER BY tot DESC, m LIMIT 1) AS peak_month,
       (SELECT round_even(stddev_pop(seasonal) / stddev_pop(resid) * 100, 0) / 100 FROM r) AS seasonality
FROM e
"""


def price_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price volatility of daily mean prices and the margin trend from first to last day."""
    return timeseries.price_metrics(read_sales(spark, base_dir))


PRICE_METRICS_SQL = """
WITH d AS (SELECT date, avg(CASE WHEN isfinite(price) THEN price END) AS p FROM daily_sales
           WHERE date IS NOT NULL GROUP BY date HAVING p IS NOT NULL),
c AS (SELECT (p - lag(p) OVER (ORDER BY date)) / nullif(lag(p) OVER (ORDER BY date), 0) AS c FROM d),
m AS (SELECT date, avg(CASE WHEN price <> 0 THEN
                     (price - coalesce(unit_cost, 0.4 * price)) / price * 100 END) AS m
      FROM daily_sales WHERE date IS NOT NULL GROUP BY date HAVING m IS NOT NULL)
SELECT round_even(stddev_samp(c) * 100 * 10, 0) / 10 AS volatility,
       (SELECT round_even((arg_max(m, date) - arg_min(m, date)) * 10, 0) / 10 FROM m) AS margin_trend
FROM c
"""


def daily_stock_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten daily features of the stock model over the whole data set."""
    return timeseries.daily_stock_features(read_sales(spark, base_dir))


DAILY_STOCK_FEATURES_SQL = f"""
SELECT date, avg_stock, CAST(isodow(date) - 1 AS INT) AS day_of_week, CAST(month(date) AS INT) AS month,
       CAST(day(date) AS INT) AS day, CAST(weekofyear(date) AS INT) AS week_of_year,
       quantity_sold, reservations, revenue,
       CASE WHEN count(avg_stock) OVER w = 7 THEN avg(avg_stock) OVER w END AS stock_ma_7,
       CASE WHEN count(avg_stock) OVER w = 7 THEN stddev_samp(avg_stock) OVER w END AS stock_std_7,
       CASE WHEN count(quantity_sold) OVER w = 7 THEN avg(quantity_sold) OVER w END AS sales_ma_7
FROM (SELECT date, avg(stock_level) AS avg_stock,
             CAST(coalesce(sum(quantity_sold), 0) AS BIGINT) AS quantity_sold,
             CAST(coalesce(sum(reservations), 0) AS BIGINT) AS reservations, {_FIN_REV} AS revenue
      FROM daily_sales WHERE date IS NOT NULL GROUP BY date)
WINDOW w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def revenue_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eleven daily revenue features of the revenue model, warm-up rows dropped."""
    return timeseries.revenue_features(read_sales(spark, base_dir))


REVENUE_FEATURES_SQL = f"""
SELECT * FROM (
SELECT date, revenue, CAST(isodow(date) - 1 AS INT) AS day_of_week, CAST(month(date) AS INT) AS month,
       CAST(day(date) AS INT) AS day, CAST(quarter(date) AS INT) AS quarter,
       CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INT) AS is_weekend,
       lag(revenue, 1) OVER w AS lag_1, lag(revenue, 7) OVER w AS lag_7,
       lag(revenue, 14) OVER w AS lag_14, revenue AS ma_1,
       CASE WHEN count(revenue) OVER w7 = 7 THEN avg(revenue) OVER w7 END AS ma_7,
       CASE WHEN count(revenue) OVER w14 = 14 THEN avg(revenue) OVER w14 END AS ma_14
FROM (SELECT date, {_FIN_REV} AS revenue FROM daily_sales WHERE date IS NOT NULL GROUP BY date)
WINDOW w AS (ORDER BY date), w7 AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w14 AS (ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
WHERE lag_14 IS NOT NULL AND ma_14 IS NOT NULL
"""


def lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product, units, reservations and stock 1, 3 and 7 lines back (0 when none)."""
    out = features.line_window_features(read_sales(spark, base_dir), lags=True, rolling=False,
                                        rates=False)
    return out.select("source_file_id", "line_no", "product_id", "date",
                      *[f"{p}_lag_{n}" for p in features.FEATURE_PREFIX.values()
                        for n in features.LAGS])


LAG_FEATURES_SQL = f"""
SELECT source_file_id, line_no, product_id, date,
       lag(q, 1, 0) OVER w AS sales_lag_1, lag(q, 3, 0) OVER w AS sales_lag_3,
       lag(q, 7, 0) OVER w AS sales_lag_7,
       lag(r, 1, 0) OVER w AS reservations_lag_1, lag(r, 3, 0) OVER w AS reservations_lag_3,
       lag(r, 7, 0) OVER w AS reservations_lag_7,
       lag(s, 1, 0) OVER w AS stock_lag_1, lag(s, 3, 0) OVER w AS stock_lag_3,
       lag(s, 7, 0) OVER w AS stock_lag_7
FROM (SELECT source_file_id, line_no, product_id, date, {_CLEAN3} FROM {_LINES})
WINDOW w AS (PARTITION BY product_id ORDER BY date, source_file_id, line_no)
"""


def rolling_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product, trailing means of units, reservations and stock over 1, 3, 7 and 30 lines."""
    out = features.line_window_features(read_sales(spark, base_dir), lags=False, rolling=True,
                                        rates=False)
    return out.select("source_file_id", "line_no",
                      *[f"{p}_ma_{n}" for p in features.FEATURE_PREFIX.values()
                        for n in features.ROLLING])


def _rolling_sql() -> str:
    cols = []
    for src, p in (("q", "sales"), ("r", "reservations"), ("s", "stock")):
        for n in (1, 3, 7, 30):
            cols.append(f"avg({src}) OVER (w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) "
                        f"AS {p}_ma_{n}")
    return (f"SELECT source_file_id, line_no, {', '.join(cols)}\n"
            f"FROM (SELECT source_file_id, line_no, product_id, date, {_CLEAN3} FROM {_LINES})\n"
            "WINDOW w AS (PARTITION BY product_id ORDER BY date, source_file_id, line_no)")


ROLLING_FEATURES_SQL = _rolling_sql()


def change_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product, clipped relative change of units, stock and reservations from the previous line."""
    out = features.line_window_features(read_sales(spark, base_dir), lags=False, rolling=False,
                                        rates=True)
    return out.select("source_file_id", "line_no", "sales_rate", "stock_rate", "reservation_rate")


CHANGE_RATES_SQL = f"""
SELECT source_file_id, line_no,
       CASE WHEN lag(q) OVER w IS NULL OR lag(q) OVER w = 0 THEN 0.0
            ELSE least(greatest((q - lag(q) OVER w) / (lag(q) OVER w)::DOUBLE, -1), 1) END AS sales_rate,
       CASE WHEN lag(s) OVER w IS NULL OR lag(s) OVER w = 0 THEN 0.0
            ELSE least(greatest((s - lag(s) OVER w) / (lag(s) OVER w)::DOUBLE, -1), 1) END AS stock_rate,
       CASE WHEN lag(r) OVER w IS NULL OR lag(r) OVER w = 0 THEN 0.0
            ELSE least(greatest((r - lag(r) OVER w) / (lag(r) OVER w)::DOUBLE, -1), 1) END
           AS reservation_rate
FROM (SELECT source_file_id, line_no, product_id, date, {_CLEAN3} FROM {_LINES})
WINDOW w AS (PARTITION BY product_id ORDER BY date, source_file_id, line_no)
"""


def winsorize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product, every cleaned measure clipped to its 5th and 95th percentile."""
    return features.winsorize_lines(read_sales(spark, base_dir)).select(
        "source_file_id", "line_no", "product_id", "price", "stock_level", "quantity_sold",
        "reservations", "revenue")


def _winsorize_sql() -> str:
    clean = ("CASE WHEN isfinite(price) AND price >= 0 THEN price ELSE 0 END AS price, "
             "CASE WHEN stock_level >= 0 THEN stock_level ELSE 0 END::DOUBLE AS stock_level, "
             "CASE WHEN quantity_sold >= 0 THEN quantity_sold ELSE 0 END::DOUBLE AS quantity_sold, "
             "CASE WHEN reservations >= 0 THEN reservations ELSE 0 END::DOUBLE AS reservations, "
             "CASE WHEN isfinite(revenue) AND revenue >= 0 THEN revenue ELSE 0 END AS revenue")
    ms = ["price", "stock_level", "quantity_sold", "reservations", "revenue"]
    bounds = ", ".join(f"quantile_cont({m}, 0.05) AS lo_{m}, quantile_cont({m}, 0.95) AS hi_{m}"
                       for m in ms)
    clipped = ", ".join(f"least(greatest(c.{m}, lo_{m}), hi_{m}) AS {m}" for m in ms)
    return (f"WITH c AS (SELECT source_file_id, line_no, product_id, {clean} FROM {_LINES}),\n"
            f"b AS (SELECT product_id, {bounds} FROM c GROUP BY product_id)\n"
            f"SELECT source_file_id, line_no, c.product_id, {clipped}\n"
            "FROM c JOIN b ON c.product_id = b.product_id")


WINSORIZE_SQL = _winsorize_sql()


def stock_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line, units sold and reserved over stock, clipped to 0..10."""
    return features.stock_ratios(read_sales(spark, base_dir))


STOCK_RATIOS_SQL = f"""
SELECT source_file_id, line_no,
       CASE WHEN s = 0 THEN 0.0 ELSE least(greatest(q / s::DOUBLE, 0), 10) END AS sales_stock_ratio,
       CASE WHEN s = 0 THEN 0.0 ELSE least(greatest(r / s::DOUBLE, 0), 10) END
           AS reservation_stock_ratio
FROM (SELECT source_file_id, line_no, {_CLEAN3} FROM daily_sales
      QUALIFY row_number() OVER (PARTITION BY source_file_id, line_no) = 1)
"""


def inventory_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full row-level feature table of the stock model."""
    return features.inventory_features(read_sales(spark, base_dir))


def prepare_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product daily series with price and stock gaps filled and partial target means."""
    return features.prepare_series(read_sales(spark, base_dir))


PREPARE_SERIES_SQL = """
WITH d AS (SELECT product_id, date, avg(CASE WHEN isfinite(price) THEN price END) AS price,
                  avg(stock_level) AS stock_level,
                  CAST(coalesce(sum(quantity_sold), 0) AS BIGINT) AS quantity_sold,
                  CAST(coalesce(sum(reservations), 0) AS BIGINT) AS reservations,
                  coalesce(sum(CASE WHEN isfinite(revenue) THEN revenue END), 0.0) AS revenue
           FROM daily_sales WHERE date IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2)
SELECT product_id, date,
       coalesce(last_value(price IGNORE NULLS) OVER wb, first_value(price IGNORE NULLS) OVER wf) AS price,
       coalesce(last_value(stock_level IGNORE NULLS) OVER wb,
                first_value(stock_level IGNORE NULLS) OVER wf) AS stock_level,
       quantity_sold, reservations, revenue, CAST(isodow(date) - 1 AS INT) AS day_of_week,
       CAST(month(date) AS INT) AS month, CAST(quarter(date) AS INT) AS quarter,
       avg(quantity_sold) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS target_ma_7,
       avg(quantity_sold) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS target_ma_30
FROM d
WINDOW w AS (PARTITION BY product_id ORDER BY date),
       wb AS (PARTITION BY product_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       wf AS (PARTITION BY product_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""


def chronological_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's dates numbered in order, the first 80% marked train and the rest test."""
    dates = features.product_dates(read_sales(spark, base_dir))
    return features.chronological_split(dates, ["product_id"])


CHRONOLOGICAL_SPLIT_SQL = """
SELECT product_id, date, CAST(rn AS INT) AS row_number,
       CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
FROM (SELECT product_id, date, row_number() OVER (PARTITION BY product_id ORDER BY date) AS rn,
             count(*) OVER (PARTITION BY product_id) AS n
      FROM (SELECT DISTINCT product_id, date FROM daily_sales
            WHERE date IS NOT NULL AND product_id IS NOT NULL))
"""


def expanding_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three expanding-window folds per product: a quarter-sized test block after all earlier dates."""
    dates = features.product_dates(read_sales(spark, base_dir))
    return features.expanding_folds(dates, ["product_id"]).select("product_id", "fold", "date", "role")


EXPANDING_FOLDS_SQL = """
WITH d AS (SELECT product_id, date, row_number() OVER (PARTITION BY product_id ORDER BY date) - 1 AS pos,
                  count(*) OVER (PARTITION BY product_id) // 4 AS t,
                  count(*) OVER (PARTITION BY product_id) AS n
           FROM (SELECT DISTINCT product_id, date FROM daily_sales
                 WHERE date IS NOT NULL AND product_id IS NOT NULL)),
f AS (SELECT d.*, fold FROM d, (SELECT unnest([0, 1, 2]) AS fold) WHERE t > 0)
SELECT product_id, CAST(fold AS INT) AS fold, date,
       CASE WHEN pos < n - (3 - fold) * t THEN 'train' ELSE 'test' END AS role
FROM f WHERE pos < n - (3 - fold) * t + t
"""


def future_frame(spark: SparkSession, base_dir: str, horizon: int = 30) -> DataFrame:
    """Each product's next days with regressors held at their mean or last value."""
    return features.future_frame(read_sales(spark, base_dir), horizon)


FUTURE_FRAME_SQL = """
WITH d AS (SELECT product_id, date, avg(CASE WHEN isfinite(price) THEN price END) AS p,
                  avg(stock_level) AS s, CAST(coalesce(sum(quantity_sold), 0) AS BIGINT) AS q
           FROM daily_sales WHERE date IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2),
g AS (SELECT product_id, max(date) AS last, avg(p) AS price_mean, avg(s) AS stock_mean,
             arg_max(q, date) AS quantity_last FROM d GROUP BY 1)
SELECT product_id, CAST(step AS INT) AS step, (last + CAST(step AS INTEGER))::DATE AS date, price_mean, stock_mean,
       quantity_last
FROM g, (SELECT unnest(range(1, 31)) AS step)
"""

_SCALE_FEATURES = """(SELECT product_id,
       coalesce(sum(CASE WHEN isfinite(revenue) THEN revenue END), 0.0) AS revenue,
       CAST(coalesce(sum(quantity_sold), 0) AS BIGINT) AS quantity_sold,
       avg(stock_level) AS avg_stock, avg(CASE WHEN isfinite(price) THEN price END) AS avg_price
FROM daily_sales WHERE product_id IS NOT NULL GROUP BY product_id)"""


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-product features standardised over all products (population deviation)."""
    feats = scaling.product_features(read_sales(spark, base_dir))
    out = scaling.standard_scale(feats, {"revenue": "revenue_z", "quantity_sold": "quantity_z",
                                         "avg_stock": "stock_z", "avg_price": "price_z"})
    return out.select("product_id", "revenue_z", "quantity_z", "stock_z", "price_z")


STANDARD_SCALE_SQL = f"""
WITH f AS {_SCALE_FEATURES},
s AS (SELECT avg(revenue) AS mr, stddev_pop(revenue) AS sr, avg(quantity_sold) AS mq,
             stddev_pop(quantity_sold) AS sq, avg(avg_stock) AS ms, stddev_pop(avg_stock) AS ss,
             avg(avg_price) AS mp, stddev_pop(avg_price) AS sp FROM f)
SELECT product_id, (revenue - mr) / (CASE WHEN sr = 0 THEN 1 ELSE sr END) AS revenue_z,
       (quantity_sold - mq) / (CASE WHEN sq = 0 THEN 1 ELSE sq END) AS quantity_z,
       (avg_stock - ms) / (CASE WHEN ss = 0 THEN 1 ELSE ss END) AS stock_z,
       (avg_price - mp) / (CASE WHEN sp = 0 THEN 1 ELSE sp END) AS price_z
FROM f, s
"""


def robust_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-product features scaled by median and interquartile range over all products."""
    feats = scaling.product_features(read_sales(spark, base_dir))
    out = scaling.robust_scale(feats, {"revenue": "revenue_r", "quantity_sold": "quantity_r",
                                       "avg_stock": "stock_r", "avg_price": "price_r"})
    return out.select("product_id", "revenue_r", "quantity_r", "stock_r", "price_r")


def _robust_sql() -> str:
    cols = [("revenue", "revenue_r"), ("quantity_sold", "quantity_r"), ("avg_stock", "stock_r"),
            ("avg_price", "price_r")]
    stats = ", ".join(f"quantile_cont({c}, 0.25) AS a_{c}, quantile_cont({c}, 0.5) AS m_{c}, "
                      f"quantile_cont({c}, 0.75) AS b_{c}" for c, _ in cols)
    scaled = ", ".join(f"({c} - m_{c}) / (CASE WHEN b_{c} - a_{c} = 0 THEN 1 ELSE b_{c} - a_{c} END)"
                       f" AS {o}" for c, o in cols)
    return f"WITH f AS {_SCALE_FEATURES},\ns AS (SELECT {stats} FROM f)\nSELECT product_id, {scaled} FROM f, s"


ROBUST_SCALE_SQL = _robust_sql()


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's daily revenue mapped to 0..1 with the bounds kept for mapping back."""
    daily = _product_daily_revenue(spark, base_dir).withColumnRenamed("value", "revenue")
    return scaling.minmax_scale(daily, ["product_id"], "revenue").select(
        "product_id", "date", "revenue", "scaled", "lo", "hi")


MINMAX_SCALE_SQL = f"""
SELECT product_id, date, y AS revenue,
       CASE WHEN hi = lo THEN 0.0 ELSE (y - lo) / (hi - lo) END AS scaled, lo, hi
FROM (SELECT *, min(y) OVER (PARTITION BY product_id) AS lo, max(y) OVER (PARTITION BY product_id) AS hi
      FROM {_PRODUCT_DAILY_REVENUE})
"""


def _naive(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.naive_lag_predictions(_product_daily_revenue(spark, base_dir), ["product_id"])


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product errors of a seven-day-lag naive revenue forecast."""
    return evaluation.regression_metrics(_naive(spark, base_dir), ["product_id"])


REGRESSION_METRICS_SQL = f"""
SELECT product_id, CAST(count(*) AS BIGINT) AS n, avg((y - p) * (y - p)) AS mse,
       sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
       CASE WHEN var_pop(y) = 0 THEN (CASE WHEN max(abs(y - p)) = 0 THEN 1.0 ELSE 0.0 END)
            ELSE 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2,
       CASE WHEN count(*) FILTER (WHERE y = 0 AND y - p <> 0) > 0 THEN NULL
            ELSE 100 * avg(CASE WHEN y <> 0 THEN abs((y - p) / y) END) END AS mape
FROM {_NAIVE7} GROUP BY product_id
"""


def guarded_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product display-safe errors of the seven-day-lag naive revenue forecast."""
    return evaluation.guarded_metrics(_naive(spark, base_dir), ["product_id"])


GUARDED_METRICS_SQL = f"""
SELECT product_id, CAST(count(*) AS BIGINT) AS n, avg((y - p) * (y - p)) AS mse,
       sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
       CASE WHEN var_pop(y) * count(*) = 0 THEN 0.0
            ELSE greatest(1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)), -1) END AS r2,
       coalesce(least(100 * avg(CASE WHEN y <> 0 THEN abs((y - p) / y) END), 1000), 0.0) AS mape
FROM {_NAIVE7} GROUP BY product_id
"""


def accuracy_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product accuracy, clipped precision and normalised accuracy of the naive forecast."""
    return evaluation.accuracy_scores(_naive(spark, base_dir), ["product_id"])


ACCURACY_SCORES_SQL = f"""
SELECT product_id,
       100 - CASE WHEN count(*) FILTER (WHERE y = 0 AND y - p <> 0) > 0 THEN NULL
                  ELSE 100 * avg(CASE WHEN y <> 0 THEN abs((y - p) / y) END) END AS accuracy,
       coalesce(least(greatest(100 - 100 * avg(CASE WHEN y <> 0 THEN abs((y - p) / y) END), 0), 100),
                0.0) AS precision,
       CASE WHEN avg(y) <> 0 THEN 100 * (1 - avg(abs(y - p)) / avg(y)) END AS normalised_accuracy
FROM {_NAIVE7} GROUP BY product_id
"""


def residual_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product and day: actual, naive prediction, residual and signed percentage error."""
    return evaluation.residual_rows(_naive(spark, base_dir), ["product_id"])


def residual_histogram(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Per product, a 20-bin histogram of the naive forecast's residuals."""
    rows = evaluation.residual_rows(_naive(spark, base_dir), ["product_id"])
    return evaluation.residual_histogram(rows, ["product_id"], bins)


RESIDUAL_DIAGNOSTICS_SQL = f"""
SELECT product_id, date, y AS actual, p AS prediction, y - p AS residual,
       CASE WHEN y <> 0 THEN 100 * (y - p) / y END AS pct_error
FROM {_NAIVE7}
"""


def baseline_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of a seven-line moving-average baseline over all lines in file order, per measure."""
    out = evaluation.moving_average_baseline(read_sales(spark, base_dir), [])
    return out.select("measure", "n", "mae", "rmse", "mape")


BASELINE_METRICS_SQL = """
WITH l AS (SELECT * FROM daily_sales QUALIFY row_number() OVER (PARTITION BY source_file_id, line_no) = 1),
m AS (SELECT 'revenue' AS measure, source_file_id, line_no, revenue AS x FROM l
      UNION ALL SELECT 'stock_level', source_file_id, line_no, stock_level::DOUBLE FROM l
      UNION ALL SELECT 'reservations', source_file_id, line_no, reservations::DOUBLE FROM l),
b AS (SELECT measure, x, avg(x) OVER (PARTITION BY measure ORDER BY source_file_id, line_no
                                      ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS b
      FROM m WHERE isfinite(x))
SELECT measure, CAST(count(*) AS BIGINT) AS n, avg(abs(x - b)) AS mae, sqrt(avg((x - b) * (x - b))) AS rmse,
       100 * avg(CASE WHEN x <> 0 THEN abs((x - b) / x) END) AS mape
FROM b GROUP BY measure
"""
