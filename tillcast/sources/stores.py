"""Result stores: forecasts, inventory predictions, metrics and saved models.

Stores are Parquet folders partitioned by ``source_file_id``.  Every write of
a file's results uses dynamic partition overwrite, so writing the same file
again replaces exactly that file's partition and a rerun changes nothing.
Readers see only files whose current upload status allows it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.sources.tables import latest_rows

FORECAST_SCHEMA = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("source_file_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("forecast_type", T.StringType()),
    T.StructField("forecast_date", T.DateType()),
    T.StructField("forecast_value", T.DoubleType()),
    T.StructField("confidence_lower", T.DoubleType()),
    T.StructField("confidence_upper", T.DoubleType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])
PREDICTION_SCHEMA = T.StructType([
    T.StructField("prediction_id", T.LongType()),
    T.StructField("source_file_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("prediction_date", T.DateType()),
    T.StructField("forecasted_stock", T.DoubleType()),
    T.StructField("days_to_zero", T.DoubleType()),
    T.StructField("reorder_point", T.DoubleType()),
    T.StructField("optimal_order_qty", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])
METRIC_SCHEMA = T.StructType([
    T.StructField("metric_id", T.LongType()),
    T.StructField("source_file_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("mape", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])
MODEL_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("model_kind", T.StringType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("history_end", T.DateType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("feature_names", T.ArrayType(T.StringType())),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("recent_values", T.ArrayType(T.DoubleType())),
    T.StructField("recent_errors", T.ArrayType(T.DoubleType())),
    T.StructField("recent_regressors", T.ArrayType(T.ArrayType(T.DoubleType()))),
])

FORECAST_KEY = ["source_file_id", "product_id", "forecast_type", "forecast_date"]
PREDICTION_KEY = ["source_file_id", "product_id", "prediction_date"]


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row per (file, product, type, day): latest created_at, then highest id."""
    return latest_rows(forecasts, FORECAST_KEY, ["created_at", "forecast_id"])


def latest_predictions(predictions: DataFrame) -> DataFrame:
    return latest_rows(predictions, PREDICTION_KEY, ["created_at", "prediction_id"])


#: Line numbers of one upload file that are written together.
LINE_BLOCK = 100_000
#: Partitions that are emptied at the same time.
EMPTIED_AT_ONCE = 16


def write_partitions(df: DataFrame, path: str, partition_col: str = "source_file_id",
                     spread_col: str | None = None, spread: int = 16, block: int = 1) -> None:
    """Replace exactly the partitions present in ``df``; other files' rows stay untouched.

    Rows are clustered by the partition column first, so each partition gets
    a few files instead of one per writing task.  ``spread_col`` splits a
    partition over up to ``spread`` tasks by that column's value (for example
    the line number), so one upload file holding a large share of all lines
    is still written in parallel; the split is deterministic, so a retried
    task writes the same rows.  Each ``block`` values that follow each other stay
    together, so that a partition of few lines is one file.
    """
    if spread_col is None:
        clustered = df.repartition(partition_col)
    else:
        clustered = df.repartition(partition_col, F.pmod(F.col(spread_col) if block == 1 else F.floor(F.col(spread_col) / block), F.lit(spread)))
    (clustered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def empty_partitions(spark: SparkSession, path: str, files: DataFrame, col: str = "source_file_id") -> dict[int, int]:
    """Replace the rows of ``files`` (one column of file ids) in a partitioned store with none.

    Returns how many rows each file had.  Other files' partitions are neither listed, read
    nor written, and each one's partition gets an empty file in place of its rows.
    A store without a partition for these files, as before the first file with results, is left as it is.
    """
    folders = [f"{path}/{col}={r[0]}" for r in files.distinct().collect()]
    folders = [folder for folder in folders if is_store(spark, folder)]
    if not folders:
        return {}
    spark.catalog.refreshByPath(path)
    store = spark.read.option("basePath", path).parquet(*folders)
    held = {r[col]: r["count"] for r in store.groupBy(col).count().collect()}
    none = spark.createDataFrame([], store.drop(col).schema)
    with ThreadPoolExecutor(EMPTIED_AT_ONCE) as pool:  # each is a small job of its own
        list(pool.map(lambda file_id: none.write.mode("overwrite").parquet(f"{path}/{col}={file_id}"), held))
    spark.catalog.refreshByPath(path)
    return held


def save_forecasts(df: DataFrame, path: str, forecast_type: str, model_version: str | F.Column) -> None:
    """Add forecasts over all files to a forecast store, replacing earlier ones over all files.

    ``df`` has product_id, date, forecast, lower and upper; rows without a
    forecast are not stored.  The file id is null, as no single file gave them.
    """
    kind = F.lit(forecast_type)
    rows = df.where(F.col("forecast").isNotNull()).select(
        id_from("product_id", kind, "date").alias("forecast_id"), F.lit(None).cast("bigint").alias("source_file_id"),
        "product_id", kind.alias("forecast_type"), F.col("date").alias("forecast_date"),
        F.col("forecast").alias("forecast_value"), F.col("lower").alias("confidence_lower"),
        F.col("upper").alias("confidence_upper"), F.lit(model_version).alias("model_version"),
        F.current_timestamp().alias("created_at"))
    write_partitions(rows, path, spread_col="forecast_id")


def save_predictions(df: DataFrame, path: str) -> None:
    """Add stock predictions over all files, with their three reorder figures, to a prediction store."""
    product = F.lit("ALL")
    rows = df.select(
        id_from(product, "date").alias("prediction_id"), F.lit(None).cast("bigint").alias("source_file_id"),
        product.alias("product_id"), F.col("date").alias("prediction_date"), "forecasted_stock", "days_to_zero",
        "reorder_point", "optimal_order_qty", F.current_timestamp().alias("created_at"))
    write_partitions(rows, path)


def merge_predictions(df: DataFrame, path: str, file_id: int) -> None:
    """Store stock predictions by product under an upload file, in place of earlier ones for the same products.

    Only that file's partition is rewritten; what it holds on other products stays.
    """
    spark = df.sparkSession
    new = df.select(
        id_from(F.lit(file_id), "product_id", "date").alias("prediction_id"), F.lit(file_id).cast("bigint").alias("source_file_id"),
        "product_id", F.col("date").alias("prediction_date"), "forecasted_stock", "days_to_zero", "reorder_point",
        "optimal_order_qty", F.current_timestamp().alias("created_at"))
    if is_store(spark, path):
        held = read_store(spark, path, PREDICTION_SCHEMA).where(F.col("source_file_id") == file_id)
        new = new.unionByName(held.join(df.select("product_id").distinct(), "product_id", "left_anti")).checkpoint()
    write_partitions(new, path, spread_col="prediction_id")


def new_versions(models: DataFrame) -> DataFrame:
    """Fitted models (product_id, model_kind, ...) with the id, time and file path of a new version."""
    key = ["product_id", "model_kind"]
    return models.withColumn("trained_at", F.current_timestamp()).withColumns({
        "model_id": id_from(*key, "trained_at"),
        "file_path": F.concat(F.lit("models/"), F.col("model_kind"), F.lit("_"), F.col("product_id"), F.lit(".bin"))})


def save_models(versions: DataFrame, path: str) -> None:
    """Append new versions to a model store; earlier versions stay.

    Columns of ``MODEL_SCHEMA`` that a kind of model does not have are NULL.
    """
    columns = [(F.col(f.name) if f.name in versions.columns else F.lit(None)).cast(f.dataType).alias(f.name)
               for f in MODEL_SCHEMA.fields]
    versions.select(*columns).write.mode("append").partitionBy("model_kind").parquet(path)


def is_store(spark: SparkSession, path: str) -> bool:
    """Whether a store has been written at ``path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned store back with its columns in schema order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def without_files(df: DataFrame, files: DataFrame, col: str = "source_file_id") -> DataFrame:
    """Rows whose file is not in ``files`` (a one-column frame of file ids)."""
    return df.join(files.select(F.col(files.columns[0]).alias(col)), col, "left_anti")


def id_from(*cols) -> F.Column:
    """A deterministic 63-bit row id derived from the row's key, so reruns reuse ids."""
    return F.xxhash64(*cols).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def purged_file_ids(upload_log: DataFrame) -> list[int]:
    """Ids of files whose current status is 'purged' (one small row per purged file)."""
    from tillcast.sources.tables import files_with_status
    return [r[0] for r in files_with_status(upload_log, "purged").collect()]


def visible(df: DataFrame, purged_ids: list[int], col: str = "source_file_id") -> DataFrame:
    """Rows of files that are not purged.

    The ids are literals, so on a store partitioned by ``col`` the filter
    prunes the purged partitions at planning time: their files are never
    listed or read, and purging needs no rewrite of the surviving data.
    """
    if not purged_ids:
        return df
    return df.where(~F.col(col).isin(purged_ids))
