"""Spark session and scratch-space helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
PARTITIONS_CONF = "spark.sql.shuffle.partitions"
TASK_BYTES_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SCAN_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Bytes of a table's files for each shuffle partition.
TABLE_BYTES = 10_000_000
#: Compressed bytes that a task reads from a shuffle; rows take some 30 times as much in memory.
TASK_BYTES = "8m"
#: Bytes of files that a task reads; sales lines take some 10 times as much once they are grouped.
SCAN_BYTES = "32m"


def build_session(master: str | None = None, app_name: str = "tillcast",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session configured for the operators in this package.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, skew-join splitting handles the best-selling product, and the
    session time zone is UTC because all timestamps in the tables are UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    return builder.getOrCreate()


def size_shuffles(spark: SparkSession, table_bytes: int) -> None:
    """Have jobs of this session shuffle into as many tasks as a table of this size needs.

    The memory of a task grows with its rows, so the number of tasks has to grow
    with the table.  The session's number of partitions is raised, never
    lowered, as adaptive execution joins small ones again.  What a task reads
    at most, from files or from a shuffle, is set only where the session leaves it open.
    """
    wanted = -(-table_bytes // TABLE_BYTES)
    if wanted > int(spark.conf.get(PARTITIONS_CONF)):
        spark.conf.set(PARTITIONS_CONF, wanted)
    for name, most in ((TASK_BYTES_CONF, TASK_BYTES), (SCAN_BYTES_CONF, SCAN_BYTES)):
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, most)


def free_shuffles(spark: SparkSession) -> None:
    """Have the shuffle files of each query removed as soon as it has ended.

    Otherwise the files of all steps of a long job lie on the disks together until
    memory is cleaned up.  A session that sets this itself keeps its choice.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is None:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, True)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present; it names storage every executor
    can reach.  Only a local-mode session without the setting gets a fresh
    folder of its own, which is then also registered for ``checkpoint()``.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/") if not root else root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} must name a shared folder when running on a cluster")
    root = tempfile.mkdtemp(prefix="tillcast-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-reused folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
