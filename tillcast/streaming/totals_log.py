"""An append-only log of streamed daily totals, its compaction to the current rows and its correction by the sales.

The log is a folder of Parquet segments.  A segment counts once a one-row
commit names it; a compaction's commit also names the segments it replaces.
As that commit is a single file, readers see either the old segments or the
new one: a job that stops midway changes nothing, and segments that a stream
appends meanwhile stay.  Replaced segments are no longer read; removing
their files is up to the storage's retention rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.columns import finite_or_null, sum_or_zero
from tillcast.session import checkpoint_root, new_work_dir
from tillcast.sources.tables import latest_rows, read_sales, read_table

KEY, ORDER = ["product_id", "date"], ["written_at", "log_id"]
#: Revenues that differ by no more are equal.
CENT_HALF = 0.005
_COMMIT = "segment string, replaced array<string>"


def append(rows: DataFrame, path: str, replaced: list[str] | None = None) -> None:
    """Add rows to the log as one segment, in place of the ``replaced`` ones."""
    name = uuid.uuid4().hex
    rows.write.parquet(f"{path}/segments/{name}")
    (rows.sparkSession.createDataFrame([(name, replaced or [])], _COMMIT).coalesce(1)
     .write.mode("append").parquet(f"{path}/commits"))


def segments(spark: SparkSession, path: str) -> list[str]:
    """The segments that count: as many as were appended since the last compaction."""
    commits = spark.read.schema(_COMMIT).parquet(f"{path}/commits")
    gone = commits.select(F.explode("replaced").alias("segment"))
    return sorted(r["segment"] for r in commits.join(gone, "segment", "left_anti").select("segment").collect())


def read_log(spark: SparkSession, path: str, names: list[str] | None = None) -> DataFrame:
    return spark.read.parquet(*[f"{path}/segments/{n}" for n in names or segments(spark, path)])


def compact(spark: SparkSession, path: str) -> None:
    """Replace the log by the latest row of each product and day; equal times go to the higher log_id."""
    names = segments(spark, path)
    append(latest_rows(read_log(spark, path, names), KEY, ORDER), path, names)


def forecast_store_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the log of streamed totals into a fresh log, compact it and return its rows."""
    path = new_work_dir(spark, "totals-log")
    append(read_table(spark, base_dir, "stream_totals_log"), path)
    compact(spark, path)
    return read_log(spark, path)


FORECAST_STORE_COMPACTION_SQL = """
SELECT * FROM stream_totals_log
QUALIFY row_number() OVER (PARTITION BY product_id, date ORDER BY written_at DESC, log_id DESC) = 1
"""


def backfill(sales: DataFrame, path: str) -> DataFrame:
    """Append the true totals of every product and day on which the log disagrees with ``sales``.

    Returns these days with both totals and the reason.  The new rows are later
    than all others, so they are the current ones; rows already there stay.
    """
    spark = sales.sparkSession
    checkpoint_root(spark)
    log = read_log(spark, path)
    totals = {"row_count": F.lit(0), "quantity_sold": F.lit(0), "revenue": F.lit(None)}
    true = sales.where("product_id IS NOT NULL AND date IS NOT NULL").groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("row_count"), sum_or_zero("quantity_sold").alias("quantity_sold"),
        F.sum(finite_or_null("revenue")).alias("revenue"))
    stored = latest_rows(log, KEY, ORDER).select(*KEY, *(F.col(c).alias(f"stored_{c}") for c in totals))
    reason = (F.when(F.col("stored_row_count").isNull(), "missing").when(F.col("row_count").isNull(), "no_sales").otherwise("different"))
    revenue, kept = F.col("revenue"), F.col("stored_revenue")
    same = ((F.col("row_count") == F.col("stored_row_count")) & (F.col("quantity_sold") == F.col("stored_quantity_sold"))
            & F.coalesce(F.abs(revenue - kept) <= CENT_HALF, revenue.isNull() & kept.isNull()))
    wrong = (true.join(stored, KEY, "full").withColumn("reason", reason)
             .withColumns({c: F.coalesce(F.col(c), zero) for c, zero in totals.items()})
             .where((F.col("reason") == "missing") | ~same)
             .select(*KEY, "reason", *totals, *(f"stored_{c}" for c in totals)).checkpoint())
    newest = log.agg(F.max("log_id").alias("last_id"), F.max("written_at").alias("last_at"))
    after = F.greatest(F.current_timestamp(), F.col("last_at") + F.expr("INTERVAL 1 MICROSECOND"))
    append(wrong.crossJoin(F.broadcast(newest)).select(  # one row
        (F.coalesce("last_id", F.lit(0)) + 1 + F.monotonically_increasing_id()).alias("log_id"), *KEY, *totals,
        after.alias("written_at")), path)
    return wrong


def stream_totals_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the log of streamed totals into a fresh log, correct it by the sales and return what was wrong."""
    path = new_work_dir(spark, "totals-log")
    append(read_table(spark, base_dir, "stream_totals_log"), path)
    return backfill(read_sales(spark, base_dir), path)


STREAM_TOTALS_BACKFILL_SQL = """
WITH s AS (SELECT product_id, date, row_count AS stored_row_count, quantity_sold AS stored_quantity_sold,
                  revenue AS stored_revenue FROM stream_totals_log
           QUALIFY row_number() OVER (PARTITION BY product_id, date ORDER BY written_at DESC, log_id DESC) = 1),
t AS (SELECT product_id, date, count(*) AS row_count, coalesce(sum(quantity_sold), 0)::BIGINT AS quantity_sold,
             sum(revenue) FILTER (isfinite(revenue)) AS revenue
      FROM daily_sales WHERE product_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
j AS (SELECT product_id, date,
             CASE WHEN stored_row_count IS NULL THEN 'missing' WHEN row_count IS NULL THEN 'no_sales' ELSE 'different' END AS reason,
             coalesce(row_count, 0) AS row_count, coalesce(quantity_sold, 0) AS quantity_sold, revenue,
             stored_row_count, stored_quantity_sold, stored_revenue
      FROM t FULL JOIN s USING (product_id, date))
SELECT * FROM j WHERE reason = 'missing' OR row_count <> stored_row_count OR quantity_sold <> stored_quantity_sold
   OR NOT coalesce(abs(revenue - stored_revenue) <= 0.005, revenue IS NULL AND stored_revenue IS NULL)
"""
