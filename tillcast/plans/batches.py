"""Jobs over upload files and the stores they fill: current data, upload history,
store clean-up, reorder figures, late rows, forecast accuracy, export and
approximate reports for very large data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.columns import (
    INTEGER_MEASURES, MEASURES, clean_measure, finite_or_null, sum_or_zero,
)
from tillcast.operators import evaluation, filters, reports
from tillcast.session import new_work_dir
from tillcast.sources import stores
from tillcast.sources.tables import (
    SALES_COLUMNS, SALES_SCHEMA, current_file_status, current_sales as _current_sales,
    distinct_lines, files_with_status, read_sales, read_table, split_quarantine, validate_columns,
)

_CURRENT_STATUS = """(SELECT file_id, arg_max(status, logged_at) AS status FROM upload_log GROUP BY file_id)"""
_COMPLETED_LINES = f"""(SELECT * FROM daily_sales
   WHERE source_file_id IN (SELECT file_id FROM {_CURRENT_STATUS} WHERE status = 'completed')
   QUALIFY row_number() OVER (PARTITION BY source_file_id, line_no) = 1)"""


def current_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of completed upload files, each file line once."""
    return _current_sales(read_sales(spark, base_dir), read_table(spark, base_dir, "upload_log"))


CURRENT_SALES_SQL = f"SELECT * FROM {_COMPLETED_LINES}"


def load_sales_lines(spark: SparkSession, sales: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate uploaded lines, write good rows partitioned by file, quarantine the rest.

    Returns the written good rows and the quarantined rows, both read back.
    """
    validate_columns(sales)
    good, bad = split_quarantine(sales.select(*SALES_COLUMNS))
    stores.write_partitions(good, f"{out_dir}/lines", spread_col="line_no", block=stores.LINE_BLOCK)
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    lines = spark.read.schema(SALES_SCHEMA).parquet(f"{out_dir}/lines").select(*SALES_COLUMNS)
    return lines, spark.read.parquet(f"{out_dir}/quarantine")


def load_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the uploaded lines into a fresh partitioned folder; return the good rows."""
    good, _ = load_sales_lines(spark, read_sales(spark, base_dir), new_work_dir(spark, "load"))
    return good


LOAD_SALES_SQL = "SELECT * FROM daily_sales WHERE date IS NOT NULL AND product_id IS NOT NULL"


def batch_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every upload file with its current status, newest upload first."""
    return current_file_status(read_table(spark, base_dir, "upload_log")) \
        .orderBy(F.col("upload_date").desc(), F.col("file_id").desc())


BATCH_HISTORY_SQL = """
SELECT file_id, arg_max(filename, logged_at) AS filename, arg_max(upload_date, logged_at) AS upload_date,
       arg_max(status, logged_at) AS status, arg_max(error_message, logged_at) AS error_message,
       max(logged_at) AS last_logged_at, CAST(count(DISTINCT (status, logged_at)) AS BIGINT) AS status_changes
FROM upload_log GROUP BY file_id ORDER BY upload_date DESC, file_id DESC
"""


def batch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per completed file: stored revenue and reservation forecasts, predictions and metrics."""
    completed = files_with_status(read_table(spark, base_dir, "upload_log"), "completed") \
        .withColumnRenamed("source_file_id", "file_id")
    fc = read_table(spark, base_dir, "product_forecast").groupBy(
        F.col("source_file_id").alias("file_id")).agg(
        F.count_if(F.col("forecast_type") == "revenue").alias("revenue_forecasts"),
        F.count_if(F.col("forecast_type") == "reservation").alias("reservation_forecasts"))
    ip = read_table(spark, base_dir, "inventory_prediction").groupBy(
        F.col("source_file_id").alias("file_id")).agg(F.count(F.lit(1)).alias("inventory_predictions"))
    mm = read_table(spark, base_dir, "model_metric").groupBy(
        F.col("source_file_id").alias("file_id")).agg(F.count(F.lit(1)).alias("metrics"))
    out = completed.join(fc, "file_id", "left").join(ip, "file_id", "left").join(mm, "file_id", "left")
    return out.select("file_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (
        "revenue_forecasts", "reservation_forecasts", "inventory_predictions", "metrics")])


BATCH_SUMMARY_SQL = f"""
SELECT file_id,
       CAST((SELECT count(*) FROM product_forecast f WHERE f.source_file_id = file_id
             AND forecast_type = 'revenue') AS BIGINT) AS revenue_forecasts,
       CAST((SELECT count(*) FROM product_forecast f WHERE f.source_file_id = file_id
             AND forecast_type = 'reservation') AS BIGINT) AS reservation_forecasts,
       CAST((SELECT count(*) FROM inventory_prediction i WHERE i.source_file_id = file_id) AS BIGINT)
           AS inventory_predictions,
       CAST((SELECT count(*) FROM model_metric m WHERE m.source_file_id = file_id) AS BIGINT) AS metrics
FROM {_CURRENT_STATUS} WHERE status = 'completed'
"""


def batch_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (upload file, product) pairs that have stored forecasts."""
    return read_table(spark, base_dir, "product_forecast").select(
        "source_file_id", "product_id").distinct()


BATCH_PRODUCTS_SQL = "SELECT DISTINCT source_file_id, product_id FROM product_forecast"


def dedup_forecast_store(spark: SparkSession, path: str) -> DataFrame:
    """Rewrite a forecast store so each file, product, type and day has one row, the latest.

    The deduplicated rows are checkpointed before the overwrite, so the
    rewrite never reads files it is replacing; a second run rewrites the same
    rows.  Returns the store as read back.
    """
    store = stores.read_store(spark, path, stores.FORECAST_SCHEMA)
    deduped = stores.latest_forecasts(store).checkpoint()
    stores.write_partitions(deduped, path)
    return stores.read_store(spark, path, stores.FORECAST_SCHEMA)


def dedup_prediction_store(spark: SparkSession, path: str) -> DataFrame:
    """Rewrite a prediction store so each file, product and day has one row, the latest."""
    store = stores.read_store(spark, path, stores.PREDICTION_SCHEMA)
    deduped = stores.latest_predictions(store).checkpoint()
    stores.write_partitions(deduped, path)
    return stores.read_store(spark, path, stores.PREDICTION_SCHEMA)


def _copy_to_store(spark: SparkSession, base_dir: str, table: str, purpose: str) -> str:
    path = new_work_dir(spark, purpose)
    stores.write_partitions(read_table(spark, base_dir, table), path)
    return path


def forecast_store_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the stored forecasts into a fresh store and deduplicate it in place."""
    return dedup_forecast_store(spark, _copy_to_store(spark, base_dir, "product_forecast", "forecasts"))


FORECAST_STORE_DEDUP_SQL = """
SELECT forecast_id, source_file_id, product_id, forecast_type, forecast_date, forecast_value,
       confidence_lower, confidence_upper, model_version, created_at
FROM product_forecast
QUALIFY row_number() OVER (PARTITION BY source_file_id, product_id, forecast_type, forecast_date
                           ORDER BY created_at DESC, forecast_id DESC) = 1
"""


def prediction_store_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the stored inventory predictions into a fresh store and deduplicate it in place."""
    return dedup_prediction_store(
        spark, _copy_to_store(spark, base_dir, "inventory_prediction", "predictions"))


PREDICTION_STORE_DEDUP_SQL = """
SELECT prediction_id, source_file_id, product_id, prediction_date, forecasted_stock, days_to_zero,
       reorder_point, optimal_order_qty, created_at
FROM inventory_prediction
QUALIFY row_number() OVER (PARTITION BY source_file_id, product_id, prediction_date
                           ORDER BY created_at DESC, prediction_id DESC) = 1
"""


def mean_daily_quantity(lines: DataFrame) -> DataFrame:
    """Per (file, product) and per (file, 'ALL'): mean over dates of daily summed quantity.

    One aggregation per (file, product, date) feeds both levels; the 'ALL'
    totals re-aggregate it, so the lines are shuffled once.  Rows without a
    product form their own group, counted in 'ALL' only.
    """
    per = (lines.where(F.col("date").isNotNull())
           .groupBy("source_file_id", "product_id", "date")
           .agg(F.sum("quantity_sold").alias("q")))
    per_product = per.where(F.col("product_id").isNotNull()) \
        .withColumn("q", F.coalesce("q", F.lit(0)))
    per_all = (per.groupBy("source_file_id", "date").agg(F.coalesce(F.sum("q"), F.lit(0)).alias("q"))
               .withColumn("product_id", F.lit(reports.ALL)))
    daily = per_product.unionByName(per_all)
    return daily.groupBy("source_file_id", "product_id").agg(F.avg("q").alias("q"))


def with_reorder_figures(pred: DataFrame, mean_quantity: DataFrame,
                         reorder_ratio: float = 0.2, order_ratio: float = 0.5) -> DataFrame:
    """days_to_zero = s / q for positive stock s, else 0; reorder and order quantities from s."""
    s = F.col("forecasted_stock")
    out = pred.join(mean_quantity, ["source_file_id", "product_id"], "left")
    days = F.when(s.isNull(), F.lit(None)).when(s > 0, F.try_divide(s, F.col("q"))) \
        .otherwise(F.lit(0.0))
    return out.withColumns({"days_to_zero": days.cast("double"),
                            "reorder_point": s * F.lit(reorder_ratio),
                            "optimal_order_qty": s * F.lit(order_ratio)}).drop("q")


def reorder_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill days to zero and reorder figures for stored stock forecasts and write them back."""
    pred = stores.latest_predictions(read_table(spark, base_dir, "inventory_prediction"))
    lines = distinct_lines(read_sales(spark, base_dir))
    filled = with_reorder_figures(pred, mean_daily_quantity(lines))
    path = new_work_dir(spark, "predictions")
    stores.write_partitions(filled.select(*[f.name for f in stores.PREDICTION_SCHEMA.fields]), path)
    back = stores.read_store(spark, path, stores.PREDICTION_SCHEMA)
    return back.select("source_file_id", "product_id", "prediction_date", "forecasted_stock",
                       "days_to_zero", "reorder_point", "optimal_order_qty")


REORDER_POLICY_SQL = """
WITH p AS (SELECT * FROM inventory_prediction
           QUALIFY row_number() OVER (PARTITION BY source_file_id, product_id, prediction_date
                                      ORDER BY created_at DESC, prediction_id DESC) = 1),
l AS (SELECT * FROM daily_sales WHERE date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY source_file_id, line_no) = 1),
d AS (SELECT source_file_id, product_id, date, coalesce(sum(quantity_sold), 0) AS q FROM l
      WHERE product_id IS NOT NULL GROUP BY 1, 2, 3
      UNION ALL SELECT source_file_id, 'ALL', date, coalesce(sum(quantity_sold), 0) FROM l GROUP BY 1, 3),
m AS (SELECT source_file_id, product_id, avg(q) AS q FROM d GROUP BY 1, 2)
SELECT p.source_file_id, p.product_id, prediction_date, forecasted_stock,
       CASE WHEN forecasted_stock IS NULL THEN NULL
            WHEN forecasted_stock > 0 THEN (CASE WHEN q <> 0 THEN forecasted_stock / q END)
            ELSE 0.0 END AS days_to_zero,
       forecasted_stock * 0.2 AS reorder_point, forecasted_stock * 0.5 AS optimal_order_qty
FROM p LEFT JOIN m ON p.source_file_id = m.source_file_id AND p.product_id = m.product_id
"""


def forecast_band(spark: SparkSession, base_dir: str, width: float = 0.1) -> DataFrame:
    """Fixed plus or minus ``width`` bounds around the latest stored forecasts."""
    fc = stores.latest_forecasts(read_table(spark, base_dir, "product_forecast"))
    return fc.select("source_file_id", "product_id", "forecast_type", "forecast_date", "forecast_value",
                     (F.col("forecast_value") * F.lit(1.0 - width)).alias("lower"),
                     (F.col("forecast_value") * F.lit(1.0 + width)).alias("upper"))


FORECAST_BAND_SQL = """
SELECT source_file_id, product_id, forecast_type, forecast_date, forecast_value,
       forecast_value * 0.9 AS lower, forecast_value * 1.1 AS upper
FROM product_forecast
QUALIFY row_number() OVER (PARTITION BY source_file_id, product_id, forecast_type, forecast_date
                           ORDER BY created_at DESC, forecast_id DESC) = 1
"""


def late_rows_rerun(spark: SparkSession, base_dir: str, watermark_days: int = 7) -> DataFrame:
    """Product-days with rows arriving more than ``watermark_days`` days after their date."""
    df = read_sales(spark, base_dir).where(F.col("date").isNotNull() & F.col("product_id").isNotNull())
    # Midnight UTC at the start of date + watermark_days + 1, whatever the session time zone.
    cutoff = F.timestamp_seconds(
        F.unix_date(F.date_add("date", watermark_days + 1)).cast("bigint") * F.lit(86400))
    late = F.col("loaded_at") >= cutoff
    out = df.groupBy("product_id", "date").agg(
        F.count_if(late).alias("late_rows"), F.count(F.lit(1)).alias("all_rows"),
        F.min(F.when(late, F.col("loaded_at"))).alias("first_late_at"),
        F.count_distinct(F.when(late, F.col("source_file_id"))).alias("late_files"))
    return out.where(F.col("late_rows") > 0).select(
        "product_id", "date", F.col("late_rows").cast("bigint"), F.col("all_rows").cast("bigint"),
        "first_late_at", F.col("late_files").cast("bigint"))


LATE_ROWS_RERUN_SQL = """
SELECT product_id, date, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows,
       CAST(count(*) AS BIGINT) AS all_rows, min(loaded_at) FILTER (WHERE late) AS first_late_at,
       CAST(count(DISTINCT source_file_id) FILTER (WHERE late) AS BIGINT) AS late_files
FROM (SELECT *, loaded_at >= (date + 8)::TIMESTAMP AT TIME ZONE 'UTC' AS late FROM daily_sales
      WHERE date IS NOT NULL AND product_id IS NOT NULL)
GROUP BY product_id, date HAVING count(*) FILTER (WHERE late) > 0
"""


def daily_actuals(lines: DataFrame) -> DataFrame:
    """Per date: revenue and reservations, per product and for 'ALL' (one long table).

    The lines are aggregated once per (product, date); 'ALL' re-aggregates
    those partial totals, so the lines are shuffled only once.
    """
    per = (lines.where(F.col("date").isNotNull()).groupBy("product_id", "date")
           .agg(F.sum(finite_or_null("revenue")).alias("revenue"),
                F.sum("reservations").alias("reservations")))
    per_product = per.where(F.col("product_id").isNotNull()).select(
        "product_id", "date", F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("reservations", F.lit(0)).cast("bigint").alias("reservations"))
    per_all = (per.groupBy("date").agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
                                       sum_or_zero("reservations").alias("reservations"))
               .withColumn("product_id", F.lit(reports.ALL)))
    return per_product.unionByName(per_all)


def forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score stored revenue and reservation forecasts against what was actually sold."""
    fc = stores.latest_forecasts(read_table(spark, base_dir, "product_forecast")) \
        .where(F.col("forecast_type").isin("revenue", "reservation"))
    actual = daily_actuals(current_sales(spark, base_dir))
    pairs = fc.join(actual, (fc.product_id == actual.product_id) & (fc.forecast_date == actual.date)) \
        .select(fc.source_file_id, fc.product_id, fc.forecast_type, fc.forecast_value.alias("f"),
                F.when(fc.forecast_type == "revenue", actual.revenue)
                .otherwise(actual.reservations.cast("double")).alias("y"))
    e = F.col("y") - F.col("f")
    return pairs.groupBy("source_file_id", "product_id", "forecast_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.avg(F.when(F.col("y") != 0, F.abs(e / F.col("y")))) * F.lit(100.0)).alias("mape"),
        F.avg(F.col("f") - F.col("y")).alias("bias"))


FORECAST_ACCURACY_SQL = f"""
WITH f AS (SELECT * FROM product_forecast WHERE forecast_type IN ('revenue', 'reservation')
           QUALIFY row_number() OVER (PARTITION BY source_file_id, product_id, forecast_type, forecast_date
                                      ORDER BY created_at DESC, forecast_id DESC) = 1),
l AS {_COMPLETED_LINES},
a AS (SELECT product_id, date, coalesce(sum(CASE WHEN isfinite(revenue) THEN revenue END), 0.0) AS rev,
             coalesce(sum(reservations), 0)::DOUBLE AS res
      FROM l WHERE date IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
      UNION ALL
      SELECT 'ALL', date, coalesce(sum(CASE WHEN isfinite(revenue) THEN revenue END), 0.0),
             coalesce(sum(reservations), 0)::DOUBLE
      FROM l WHERE date IS NOT NULL GROUP BY 2),
p AS (SELECT f.source_file_id, f.product_id, f.forecast_type, forecast_value AS fv,
             CASE WHEN forecast_type = 'revenue' THEN rev ELSE res END AS y
      FROM f JOIN a ON f.product_id = a.product_id AND f.forecast_date = a.date)
SELECT source_file_id, product_id, forecast_type, CAST(count(*) AS BIGINT) AS n, avg(abs(y - fv)) AS mae,
       sqrt(avg((y - fv) * (y - fv))) AS rmse,
       100 * avg(CASE WHEN y <> 0 THEN abs((y - fv) / y) END) AS mape, avg(fv - y) AS bias
FROM p GROUP BY 1, 2, 3
"""

# CSV options shared by the export writer and reader, so a round trip is exact.
CSV_OPTIONS = {"header": "true", "nanValue": "NaN", "positiveInf": "Infinity",
               "negativeInf": "-Infinity", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
               "dateFormat": "yyyy-MM-dd", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def export_rows(df: DataFrame, path: str) -> None:
    """Write one CSV file with a header, rows in date order.

    One task sorts and writes them: the export is a filtered report, bounded by
    its filter window and not by the table.
    """
    df.repartition(1).sortWithinPartitions("date").write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported CSV back with the sales schema and the export's options."""
    return spark.read.schema(SALES_SCHEMA).options(**CSV_OPTIONS).csv(path)


def export_csv(spark: SparkSession, base_dir: str, days: int = 30, category: str | None = None,
               product_id: str | None = None) -> DataFrame:
    """Export the filtered rows to a CSV file in a fresh folder and return them as read back."""
    df = filters.report_filter(read_sales(spark, base_dir).select(*SALES_COLUMNS), days, category,
                               product_id)
    path = new_work_dir(spark, "export")
    export_rows(df, path)
    return read_export(spark, path)


EXPORT_CSV_SQL = """
SELECT * FROM daily_sales
WHERE date BETWEEN (SELECT max(date) FROM daily_sales) - 29 AND (SELECT max(date) FROM daily_sales)
"""


FILE_TABLES = ("daily_sales", "product_forecast", "inventory_prediction", "model_metric")


def purge_store(spark: SparkSession, root: str) -> DataFrame:
    """Take the rows of purged files out of the four tables under ``root``; report rows removed.

    Purged files are those whose current status is 'purged'.  The tables are
    partitioned by file, and only the purged files' partitions are touched.  A
    second run removes nothing.
    """
    purged = files_with_status(read_table(spark, root, "upload_log"), "purged").checkpoint()
    removed = [(table, file_id, rows) for table in FILE_TABLES
               for file_id, rows in stores.empty_partitions(spark, f"{root}/{table}.parquet", purged).items()]
    counts = spark.createDataFrame(removed, "table_name string, source_file_id bigint, rows_removed bigint")
    every = purged.select(F.explode(F.array(*map(F.lit, FILE_TABLES))).alias("table_name"), "source_file_id")
    return (every.join(F.broadcast(counts), ["table_name", "source_file_id"], "left")
            .select("table_name", "source_file_id", F.coalesce("rows_removed", F.lit(0)).cast("bigint").alias("rows_removed")))


def purge_files(spark: SparkSession, base_dir: str, out_root: str) -> DataFrame:
    """Copy the upload log and the four tables to ``out_root``, partitioned by file, and purge them there.

    For tables that are not partitioned yet; the input stays as it is.
    """
    read_table(spark, base_dir, "upload_log").write.mode("errorifexists").parquet(f"{out_root}/upload_log.parquet")
    for table in FILE_TABLES:
        df = read_table(spark, base_dir, table)
        stores.write_partitions(df, f"{out_root}/{table}.parquet", spread_col="line_no" if "line_no" in df.columns else None, block=stores.LINE_BLOCK)
    return purge_store(spark, out_root)


def purge_batch(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Remove purged upload files from the partitioned tables under ``store_root``; report rows removed.

    Without a store, the tables are first copied into a fresh one.
    """
    if store_root is not None:
        return purge_store(spark, store_root)
    return purge_files(spark, base_dir, new_work_dir(spark, "purged"))


PURGE_BATCH_SQL = f"""
WITH p AS (SELECT file_id FROM {_CURRENT_STATUS} WHERE status = 'purged'),
t AS (SELECT 'daily_sales' AS table_name, source_file_id FROM daily_sales
      UNION ALL SELECT 'product_forecast', source_file_id FROM product_forecast
      UNION ALL SELECT 'inventory_prediction', source_file_id FROM inventory_prediction
      UNION ALL SELECT 'model_metric', source_file_id FROM model_metric),
names AS (SELECT unnest(['daily_sales', 'product_forecast', 'inventory_prediction', 'model_metric'])
          AS table_name)
SELECT names.table_name, p.file_id AS source_file_id,
       CAST((SELECT count(*) FROM t WHERE t.table_name = names.table_name
             AND t.source_file_id = p.file_id) AS BIGINT) AS rows_removed
FROM names, p
"""


def approx_revenue_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue tiers at approximate quartiles (bounded memory, rank error under 1e-4)."""
    return reports.revenue_quartiles(read_sales(spark, base_dir), exact=False)


def approx_distinct_products(spark: SparkSession, base_dir: str, log_entries: int = 14) -> DataFrame:
    """Distinct products per category and month by theta sketches.

    A sketch is exact up to about ``2 ** log_entries`` products and keeps its
    memory fixed beyond that, with a relative error of about 1%.
    """
    df = read_sales(spark, base_dir).where(
        F.col("date").isNotNull() & F.col("category").isNotNull() & F.col("product_id").isNotNull())
    return (df.groupBy("category", F.trunc("date", "month").alias("month")).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("product_id", log_entries)).cast("bigint").alias("products"),
        F.count(F.lit(1)).cast("bigint").alias("rows")))


def approx_winsorize_bounds(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per product and measure, 5th and 95th percentile clipping bounds with bounded memory.

    One sketch per group gives its values at every thousandth of its ranks; the
    bounds are interpolated between the two values next to their rank.
    """
    lines = distinct_lines(read_sales(spark, base_dir).where(
        F.col("date").isNotNull() & F.col("product_id").isNotNull()))
    long = lines.select("product_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"),
                 clean_measure(m, integer=m in INTEGER_MEASURES).cast("double").alias("x"))
        for m in MEASURES])).alias("m")).select("product_id", "m.measure", "m.x")
    sketched = long.groupBy("product_id", "measure").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("x", [i / 1000 for i in range(1001)], accuracy).alias("grid"))

    def value(place: F.Column) -> F.Column:
        return F.get("grid", F.round((place + 0.5) / F.col("n") * 1000).cast("int"))

    def bound(q: float) -> F.Column:
        at = F.lit(q) * (F.col("n") - 1)
        low = value(F.floor(at))
        return low + (at - F.floor(at)) * (value(F.ceil(at)) - low)

    return sketched.select("product_id", "measure", "n", bound(0.05).alias("lo"), bound(0.95).alias("hi"))


def store_metrics(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Baseline metric rows per file, written to the metric store (replacing the file's rows)."""
    m = evaluation.moving_average_baseline(lines, ["source_file_id"])
    files = lines.select("source_file_id").distinct()
    types = spark.createDataFrame(list(evaluation.BASELINE_MEASURES.items()),
                                  "measure string, model_type string")
    grid = files.crossJoin(F.broadcast(types))
    out = grid.join(m, ["source_file_id", "measure"], "left").select(
        stores.id_from("source_file_id", "model_type").alias("metric_id"), "source_file_id",
        F.lit(reports.ALL).alias("product_id"), "model_type", "mape", "rmse", "mae",
        F.current_timestamp().alias("created_at"))
    stores.write_partitions(out, path)
    return stores.read_store(spark, path, stores.METRIC_SCHEMA)


def store_model_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moving-average baseline errors per upload file, written to a fresh metric store."""
    out = store_metrics(spark, read_sales(spark, base_dir), new_work_dir(spark, "metrics"))
    return out.select("source_file_id", "product_id", "model_type", "mape", "rmse", "mae")


STORE_MODEL_METRICS_SQL = """
WITH l AS (SELECT * FROM daily_sales QUALIFY row_number() OVER (PARTITION BY source_file_id, line_no) = 1),
m AS (SELECT 'arima_sales' AS model_type, source_file_id, line_no, revenue AS x FROM l
      UNION ALL SELECT 'xgb_inventory', source_file_id, line_no, stock_level::DOUBLE FROM l
      UNION ALL SELECT 'prophet_resv', source_file_id, line_no, reservations::DOUBLE FROM l),
b AS (SELECT model_type, source_file_id, x,
             avg(x) OVER (PARTITION BY model_type, source_file_id ORDER BY line_no
                          ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS b
      FROM m WHERE isfinite(x)),
g AS (SELECT DISTINCT source_file_id, model_type FROM m)
SELECT g.source_file_id, 'ALL' AS product_id, g.model_type,
       100 * avg(CASE WHEN x <> 0 THEN abs((x - b) / x) END) AS mape,
       sqrt(avg((x - b) * (x - b))) AS rmse, avg(abs(x - b)) AS mae
FROM g LEFT JOIN b ON g.source_file_id = b.source_file_id AND g.model_type = b.model_type
GROUP BY g.source_file_id, g.model_type
"""
