"""Jobs on the days of each product: a clean table of them, odd sales and times without stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.columns import finite_or_null, sum_or_zero
from tillcast.plans.alerts import REPEATED_UPLOADS_SQL, repeated_uploads
from tillcast.session import new_work_dir
from tillcast.sources.tables import (
    LINE_KEY, current_sales, distinct_lines, files_with_status, read_sales, read_table, split_quarantine,
)

SUMS = ("quantity_sold", "reservations", "revenue", "stock_in", "stock_out")
MEANS = ("price", "stock_level")
#: Earlier dates of the same weekday that a date is compared with.
WEEKS = 13


def _sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_sales(read_sales(spark, base_dir), read_table(spark, base_dir, "upload_log"))


def _most_frequent(counted: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Each key's ``value`` with the most lines; the smallest text on a tie."""
    lines = counted.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.sum("line_count").alias("_n"))
    return lines.groupBy(*keys).agg(F.min_by(value, F.struct(-F.col("_n"), F.col(value))).alias(value))


def clean_days(lines: DataFrame, path: str) -> None:
    """Write one row per product and day to ``path/clean``, and lines without either to ``path/quarantine``.

    Names and categories differ in spaces and case between lines.  A product
    gets the ones that most of its lines have, and a category one spelling for
    all products.  All choices are made on totals by product, day, name and
    category.  ``lines`` may hold copies of a line, which count once.  Copies share their
    product and day, so lines are shuffled by these once, for both the copies and the totals.
    """
    tidy = lines.withColumns({c: F.nullif(F.trim(c), F.lit("")) for c in ("product_id", "product_name", "category")})
    good, bad = split_quarantine(tidy)
    distinct_lines(bad).write.parquet(f"{path}/quarantine")
    totals = {c: F.sum(finite_or_null(c) if c in ("price", "revenue") else F.col(c)).alias(c) for c in (*SUMS, *MEANS)}
    counts = [F.count(finite_or_null(c) if c == "price" else F.col(c)).alias(f"n_{c}") for c in MEANS]
    once = good.repartition("product_id", "date").dropDuplicates(["product_id", "date", *LINE_KEY])
    (once.groupBy("product_id", "date", "product_name", "category").agg(F.count(F.lit(1)).alias("line_count"), *totals.values(), *counts)
     .write.parquet(f"{path}/totals"))
    parts = lines.sparkSession.read.parquet(f"{path}/totals").withColumn("lower_category", F.lower("category"))
    spelling = _most_frequent(parts, ["lower_category"], "category")
    category = _most_frequent(parts, ["product_id"], "lower_category").join(spelling, "lower_category").drop("lower_category")
    days = parts.groupBy("product_id", "date").agg(
        *(F.sum(c).alias(c) for c in (*SUMS, "line_count")), *((F.sum(c) / F.sum(f"n_{c}")).alias(c) for c in MEANS))
    (days.join(_most_frequent(parts, ["product_id"], "product_name"), "product_id", "left").join(category, "product_id", "left")
     .select("product_id", "date", "product_name", "category", *MEANS, *SUMS, "line_count").write.parquet(f"{path}/clean"))


def clean_product_days(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The table that reports should read: current sales by product and day, repeated uploads left out."""
    path = path or new_work_dir(spark, "product-days")
    twice = repeated_uploads(spark, base_dir).where("counted_twice").select(F.col("file_id").alias("source_file_id"))
    files = files_with_status(read_table(spark, base_dir, "upload_log"), "completed").join(twice, "source_file_id", "left_anti")
    clean_days(read_sales(spark, base_dir).join(files.checkpoint(), "source_file_id", "left_semi"), path)
    return spark.read.parquet(f"{path}/clean")


CLEAN_PRODUCT_DAYS_SQL = f"""
WITH r AS ({REPEATED_UPLOADS_SQL}),
done AS (SELECT file_id FROM upload_log GROUP BY file_id HAVING arg_max(status, logged_at) = 'completed'),
l AS (SELECT * REPLACE (nullif(trim(product_id, ' '), '') AS product_id, nullif(trim(product_name, ' '), '') AS product_name,
                        nullif(trim(category, ' '), '') AS category)
      FROM daily_sales WHERE source_file_id IN (SELECT file_id FROM done)
        AND source_file_id NOT IN (SELECT file_id FROM r WHERE counted_twice)
      QUALIFY row_number() OVER (PARTITION BY source_file_id, line_no) = 1),
g AS (SELECT * FROM l WHERE date IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, product_name FROM g WHERE product_name IS NOT NULL GROUP BY product_id, product_name
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, product_name) = 1),
k AS (SELECT product_id, lower(category) AS low FROM g WHERE category IS NOT NULL GROUP BY product_id, lower(category)
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, low) = 1),
s AS (SELECT lower(category) AS low, category FROM g WHERE category IS NOT NULL GROUP BY category
      QUALIFY row_number() OVER (PARTITION BY low ORDER BY count(*) DESC, category) = 1),
d AS (SELECT product_id, date, avg(price) FILTER (isfinite(price)) AS price, avg(stock_level) AS stock_level,
             sum(quantity_sold) AS quantity_sold, sum(reservations) AS reservations,
             sum(revenue) FILTER (isfinite(revenue)) AS revenue, sum(stock_in) AS stock_in, sum(stock_out) AS stock_out,
             count(*) AS line_count FROM g GROUP BY ALL)
SELECT product_id, date, product_name, category, price, stock_level, quantity_sold, reservations, revenue, stock_in,
       stock_out, line_count
FROM d LEFT JOIN n USING (product_id) LEFT JOIN k USING (product_id) LEFT JOIN s USING (low)
"""


def _median(values: Column) -> Column:
    """The middle of an odd number of values."""
    return F.get(F.sort_array(values), F.lit(WEEKS // 2))


def sales_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a product sold far more or less than on the 13 last such weekdays.

    Medians make the comparison: a few odd days among the 13 hardly move them.
    """
    units = (_sales(spark, base_dir).na.drop(subset=["date", "product_id", "quantity_sold"])
             .groupBy("product_id", "date").agg(F.sum("quantity_sold").alias("units")))
    before = Window.partitionBy("product_id", F.weekday("date")).orderBy("date").rowsBetween(-WEEKS, -1)
    judged = (units.withColumn("past", F.collect_list("units").over(before)).where(F.size("past") == WEEKS)
              .withColumn("expected", _median(F.col("past")).cast("double")))
    apart = F.transform("past", lambda x: F.abs(x - F.col("expected")))
    scored = (judged.withColumn("spread", F.greatest(1.4826 * _median(apart), F.lit(1.0)))
              .withColumn("score", (F.col("units") - F.col("expected")) / F.col("spread")))
    return scored.where(F.abs("score") > 5).select("product_id", "date", "units", "expected", "spread", "score")


_LINES_SQL = """
WITH done AS (SELECT file_id FROM upload_log GROUP BY file_id HAVING arg_max(status, logged_at) = 'completed'),
l AS (SELECT * FROM daily_sales WHERE date IS NOT NULL AND product_id IS NOT NULL AND source_file_id IN (SELECT file_id FROM done)
      QUALIFY row_number() OVER (PARTITION BY source_file_id, line_no) = 1)"""

SALES_ANOMALIES_SQL = _LINES_SQL + """,
u AS (SELECT product_id, date, sum(quantity_sold)::BIGINT AS units FROM l WHERE quantity_sold IS NOT NULL GROUP BY ALL),
p AS (SELECT *, list(units) OVER (PARTITION BY product_id, dayofweek(date) ORDER BY date
                                  ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) AS past FROM u),
e AS (SELECT *, list_median(past)::DOUBLE AS expected FROM p WHERE len(past) = 13),
s AS (SELECT *, greatest(1.4826 * list_median(list_transform(past, lambda x: abs(x - expected))), 1.0) AS spread FROM e)
SELECT product_id, date, units, expected, spread, (units - expected) / spread AS score FROM s
WHERE abs((units - expected) / spread) > 5
"""


def stockout_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of days on which a product was out of stock, and the sales they probably cost.

    Each day in stock opens a period that takes in the days without stock after
    it, so the next period's first day is the day on which stock was back.
    """
    days = (_sales(spark, base_dir).where("date IS NOT NULL AND product_id IS NOT NULL").groupBy("product_id", "date")
            .agg(F.max("stock_level").alias("stock"), sum_or_zero("quantity_sold").alias("units")).where("stock IS NOT NULL"))
    in_stock, out = F.col("stock") > 0, F.col("stock") <= 0
    in_order = Window.partitionBy("product_id").orderBy("date")
    periods = days.withColumn("period", F.count_if(in_stock).over(in_order)).groupBy("product_id", "period").agg(
        F.min(F.when(in_stock, F.col("date"))).alias("in_date"), F.sum(F.when(in_stock, F.col("units"))).alias("in_units"),
        F.min(F.when(out, F.col("date"))).alias("first_date"), F.max(F.when(out, F.col("date"))).alias("last_date"),
        F.count_if(out).alias("days_out"), F.sum(F.when(out, F.col("units"))).alias("units_sold"))
    known = periods.withColumns({
        "back_date": F.lead("in_date").over(Window.partitionBy("product_id").orderBy("period")),
        "usual_units": F.avg("in_units").over(Window.partitionBy("product_id"))})
    missed = F.col("days_out") * F.col("usual_units") - F.col("units_sold")
    return known.where("days_out > 0").select(
        "product_id", "first_date", "last_date", "days_out", "back_date", "units_sold", "usual_units",
        F.when(missed.isNotNull(), F.greatest(missed, F.lit(0.0))).alias("missed_units"))


STOCKOUT_PERIODS_SQL = _LINES_SQL + """,
d AS (SELECT product_id, date, max(stock_level) > 0 AS ok, coalesce(sum(quantity_sold), 0)::BIGINT AS units
      FROM l GROUP BY ALL HAVING max(stock_level) IS NOT NULL),
b AS (SELECT *, min(date) FILTER (ok) OVER (PARTITION BY product_id ORDER BY date
                                            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS back_date,
             avg(units) FILTER (ok) OVER (PARTITION BY product_id) AS usual_units FROM d)
SELECT product_id, min(date) AS first_date, max(date) AS last_date, count(*) AS days_out, back_date,
       sum(units)::BIGINT AS units_sold, usual_units,
       CASE WHEN usual_units IS NOT NULL THEN greatest(count(*) * usual_units - sum(units), 0) END AS missed_units
FROM b WHERE NOT ok GROUP BY product_id, back_date, usual_units
"""
