"""Jobs that point at something to act on: stock that runs out, files that were uploaded twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.functions.columns import is_finite
from tillcast.operators.reports import ALL
from tillcast.sources.tables import (
    LINE_KEY, SALES_SCHEMA, current_file_status, current_sales, files_with_status, latest_rows,
    read_sales, read_table,
)

CONTENT_COLUMNS = [f for f in SALES_SCHEMA.fields if f.name not in (*LINE_KEY, "loaded_at")]


def low_stock_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose stock, by their latest stored forecast, runs out before a reorder can arrive.

    Days to zero is the forecast stock over the product's mean daily sales.
    Each alert shows the first day on which it is below the agreed lead time.
    """
    log = read_table(spark, base_dir, "upload_log")
    stored = (read_table(spark, base_dir, "inventory_prediction")
              .where(is_finite("forecasted_stock") & (F.col("product_id") != ALL))
              .join(files_with_status(log, "completed"), "source_file_id", "left_semi"))
    daily = latest_rows(stored.select("product_id", "source_file_id", "prediction_date", "created_at",
                                      "prediction_id", "forecasted_stock"),
                        ["product_id", "source_file_id", "prediction_date"], ["created_at", "prediction_id"])
    latest = daily.groupBy("product_id").agg(
        F.max(F.struct("created_at", "prediction_id", "source_file_id")).alias("_l")) \
        .select("product_id", "_l.source_file_id")
    lines = current_sales(read_sales(spark, base_dir).select(*LINE_KEY, "product_id", "date", "quantity_sold"), log)
    pace = (lines.na.drop(subset=["product_id", "date", "quantity_sold"]).groupBy("product_id", "date")
            .agg(F.sum("quantity_sold").alias("q")).groupBy("product_id").agg(F.avg("q").alias("q")))
    lead = latest_rows(read_table(spark, base_dir, "reorder_lead_time"), ["product_id"],
                       ["agreed_at", "lead_time_id"]).select("product_id", "lead_time_days")
    stock = F.col("forecasted_stock")
    days = F.when(stock <= 0, F.lit(0.0)).when(F.col("q") > 0, stock / F.col("q"))
    low = (daily.join(latest, ["product_id", "source_file_id"]).join(lead, "product_id")
           .join(pace, "product_id", "left").withColumn("days_to_zero", days)
           .where(F.col("days_to_zero") < F.col("lead_time_days")))
    first = F.min(F.struct("prediction_date", "forecasted_stock", "days_to_zero", "lead_time_days"))
    return low.groupBy("product_id").agg(first.alias("_f")).select("product_id", "_f.*")


LOW_STOCK_ALERTS_SQL = """
WITH done AS (SELECT file_id FROM upload_log GROUP BY file_id HAVING arg_max(status, logged_at) = 'completed'),
p AS (SELECT * FROM inventory_prediction WHERE isfinite(forecasted_stock) AND product_id <> 'ALL'
      AND source_file_id IN (SELECT file_id FROM done)),
l AS (SELECT product_id, source_file_id FROM p
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, prediction_id DESC) = 1),
d AS (SELECT p.* FROM p JOIN l USING (product_id, source_file_id)
      QUALIFY row_number() OVER (PARTITION BY product_id, prediction_date
                                 ORDER BY created_at DESC, prediction_id DESC) = 1),
s AS (SELECT * FROM daily_sales WHERE source_file_id IN (SELECT file_id FROM done)
      QUALIFY row_number() OVER (PARTITION BY source_file_id, line_no) = 1),
q AS (SELECT product_id, avg(q) AS q FROM (SELECT product_id, date, sum(quantity_sold) AS q FROM s
        WHERE date IS NOT NULL AND quantity_sold IS NOT NULL GROUP BY ALL) GROUP BY ALL),
t AS (SELECT * FROM reorder_lead_time
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY agreed_at DESC, lead_time_id DESC) = 1),
z AS (SELECT product_id, prediction_date, forecasted_stock,
             CASE WHEN forecasted_stock <= 0 THEN 0.0 WHEN q > 0 THEN forecasted_stock / q END AS days_to_zero,
             lead_time_days FROM d JOIN t USING (product_id) LEFT JOIN q USING (product_id))
SELECT * FROM z WHERE days_to_zero < lead_time_days
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY prediction_date) = 1
"""


def _content_hash(seed: int) -> Column:
    """A line's hash over its content; a missing value counts apart from every other value.

    Adding 0.0 turns -0.0 into 0.0, which hashes alike for all equal numbers.
    """
    parts = []
    for field in CONTENT_COLUMNS:
        value = F.col(field.name)
        parts += [value.isNull(), value + 0.0 if isinstance(field.dataType, T.DoubleType) else value]
    return F.xxhash64(F.lit(seed), *parts)


def file_contents(sales: DataFrame) -> DataFrame:
    """``file_id, n_lines`` and two sums of line hashes, equal for files of the same lines in any order."""
    hashed = sales.select(*LINE_KEY, _content_hash(1).alias("a"), _content_hash(2).alias("b"))
    once = hashed.groupBy(*LINE_KEY).agg(F.max("a").alias("a"), F.max("b").alias("b"))
    return once.groupBy(F.col("source_file_id").alias("file_id")).agg(
        F.count(F.lit(1)).alias("n_lines"), *[F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in "ab"])


def repeated_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upload files that repeat all lines of an earlier one, and whether they count sales twice.

    Lines are compared by 128 bits of hashes, so only four numbers of each
    line are shuffled.
    """
    log = read_table(spark, base_dir, "upload_log")
    status = current_file_status(log).select("file_id", "status").join(
        log.groupBy("file_id").agg(F.min("upload_date").alias("first_upload")), "file_id")
    same = Window.partitionBy("n_lines", "a", "b").orderBy("first_upload", "file_id")
    done = F.coalesce(F.col("status") == "completed", F.lit(False))
    before = F.coalesce(F.max(done).over(same.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    ordered = file_contents(read_sales(spark, base_dir)).join(status, "file_id", "left").select(
        "file_id", F.first("file_id").over(same).alias("original_file_id"), "n_lines", "status",
        F.first("status").over(same).alias("original_status"), (done & before).alias("counted_twice"))
    return ordered.where("file_id <> original_file_id")


REPEATED_UPLOADS_SQL = """
WITH s AS (SELECT file_id, arg_max(status, logged_at) AS status, min(upload_date) AS up FROM upload_log GROUP BY ALL),
l AS (SELECT * FROM daily_sales QUALIFY row_number() OVER (PARTITION BY source_file_id, line_no) = 1),
c AS (SELECT source_file_id AS file_id, count(*) AS n_lines,
             list_sort(list(row(date, product_id, product_name, category, price + 0.0, stock_level, quantity_sold,
                                reservations, revenue + 0.0, unit_cost + 0.0, employee_id, stock_in, stock_out))) AS content
      FROM l GROUP BY ALL),
o AS (SELECT file_id, n_lines, status, first_value(file_id) OVER w AS original_file_id,
             first_value(status) OVER w AS original_status,
             count(*) FILTER (status = 'completed') OVER w AS done
      FROM c LEFT JOIN s USING (file_id) WINDOW w AS (PARTITION BY content ORDER BY up, file_id))
SELECT file_id, original_file_id, n_lines, status, original_status,
       coalesce(status = 'completed' AND done > 1, false) AS counted_twice
FROM o WHERE file_id <> original_file_id
"""
