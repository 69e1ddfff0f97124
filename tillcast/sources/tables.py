"""Readers for the sales lines and the upload log.

The sales table holds one row per uploaded CSV line.  The upload log is an
append-only list of status rows; a file's current status is on its latest row.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.session import size_shuffles

SALES_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("stock_level", T.LongType()),
    T.StructField("quantity_sold", T.LongType()),
    T.StructField("reservations", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("unit_cost", T.DoubleType()),
    T.StructField("employee_id", T.StringType()),
    T.StructField("stock_in", T.LongType()),
    T.StructField("stock_out", T.LongType()),
    T.StructField("source_file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])
SALES_COLUMNS = [f.name for f in SALES_SCHEMA.fields]

# Columns an upload file must carry; a file missing any of them is rejected whole.
REQUIRED_UPLOAD_COLUMNS = ("date", "product_id", "price", "stock_level",
                           "quantity_sold", "reservations", "revenue")

# Columns the reports read (the narrow projection most operators need).
REPORT_COLUMNS = ["date", "product_id", "product_name", "category", "price", "stock_level",
                  "quantity_sold", "reservations", "revenue", "source_file_id", "line_no"]

LINE_KEY = ["source_file_id", "line_no"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name``; the session's shuffles are sized for it."""
    table = spark.read.parquet(table_path(base_dir, name))
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    size_shuffles(spark, path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength())
    return table


def read_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "daily_sales")


def missing_columns(columns, required=REQUIRED_UPLOAD_COLUMNS) -> list[str]:
    present = {c.lower() for c in columns}
    return [c for c in required if c not in present]


def validate_columns(df: DataFrame, required=REQUIRED_UPLOAD_COLUMNS) -> DataFrame:
    """Reject input that lacks a required column before any job runs."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise ValueError(f"sales input is missing required columns: {', '.join(missing)}")
    return df


def bind_by_name(df: DataFrame, schema: T.StructType = SALES_SCHEMA) -> DataFrame:
    """Cast known columns by name to the fixed schema, add absent optional ones as NULL.

    Binding by name (not position) keeps reordered files correct.  ``try_cast``
    turns unparsable text into NULL instead of failing the whole job.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name)
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif df.schema[src].dataType == f.dataType:
            cols.append(F.col(f"`{src}`").alias(f.name))
        else:
            cols.append(F.col(f"`{src}`").try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_sales_csv(spark: SparkSession, paths) -> DataFrame:
    """Read uploaded CSV files: header row, every field as text, then bind by name.

    Each file is bound by its own header, so files may order their columns
    differently; one that lacks a required column is rejected wherever it
    comes.  One job finds the headers, and each distinct header is one read.
    """
    start = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value",
        F.monotonically_increasing_id().alias("row")).where("block = 0")
    headers: dict[str, list[str]] = {}
    for r in start.groupBy("path").agg(F.min_by("value", "row").alias("header")).orderBy("path").collect():
        headers.setdefault(r["header"], []).append(r["path"])
    reads = []
    for files in headers.values():
        raw = spark.read.option("header", True).option("inferSchema", False).csv(files)
        reads.append(bind_by_name(validate_columns(raw)))
    if not reads:
        raise ValueError("sales input is empty")
    return functools.reduce(DataFrame.unionByName, reads)


def split_quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good rows (date and product_id present) and quarantined rows with a reason."""
    bad_reason = (F.when(F.col("date").isNull() & F.col("product_id").isNull(),
                         F.lit("missing date and product_id"))
                  .when(F.col("date").isNull(), F.lit("missing date"))
                  .when(F.col("product_id").isNull(), F.lit("missing product_id")))
    good = df.where(F.col("date").isNotNull() & F.col("product_id").isNotNull())
    bad = df.where(F.col("date").isNull() | F.col("product_id").isNull()) \
        .withColumn("reason", bad_reason)
    return good, bad


def current_file_status(upload_log: DataFrame) -> DataFrame:
    """One row per file_id: the status row with the latest logged_at.

    Rows with equal (file_id, logged_at) are copies, so ``max_by`` over a
    struct is exact; it is a partial aggregate that combines map-side.
    """
    cur = F.max_by(F.struct("filename", "upload_date", "status", "error_message", "logged_at"),
                   F.col("logged_at"))
    return (upload_log.groupBy("file_id")
            .agg(cur.alias("cur"),
                 F.count_distinct("status", "logged_at").cast("bigint").alias("status_changes"))
            .select("file_id", "cur.filename", "cur.upload_date", "cur.status",
                    "cur.error_message", F.col("cur.logged_at").alias("last_logged_at"),
                    "status_changes"))


def files_with_status(upload_log: DataFrame, status: str) -> DataFrame:
    """file_ids whose current status equals ``status`` (one column, ``source_file_id``)."""
    return (current_file_status(upload_log)
            .where(F.col("status") == status)
            .select(F.col("file_id").alias("source_file_id")))


def distinct_lines(sales: DataFrame) -> DataFrame:
    """Each (source_file_id, line_no) once.

    Copies of a line are identical (a loader retry), so any copy will do.  The
    shuffle is keyed by the line, which spreads evenly whatever the product.
    """
    return sales.dropDuplicates(LINE_KEY)


def current_sales(sales: DataFrame, upload_log: DataFrame) -> DataFrame:
    """Lines of files whose current status is 'completed', each line once.

    The completed-file list is one row per file, a tiny fraction of the lines;
    a left-semi join lets adaptive execution broadcast it when small and fall
    back to a shuffle join otherwise.
    """
    completed = files_with_status(upload_log, "completed")
    return distinct_lines(sales.join(completed, "source_file_id", "left_semi")).select(*sales.columns)


def latest_rows(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (earlier columns take precedence).

    ``max_by`` over a struct of the whole row is a partial aggregate, so
    duplicates collapse map-side before the shuffle and nothing is sorted.
    """
    cols = df.columns
    best = F.max_by(F.struct(*cols), F.struct(*order))
    return df.groupBy(*key).agg(best.alias("_row")).select(*[F.col(f"_row.{c}").alias(c) for c in cols])
