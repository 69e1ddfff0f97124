"""Row-ordered windows that stay parallel when one key holds a large share of rows.

A window over raw lines partitioned only by product runs the best seller in a
single task, and a window with no key at all runs everything in one task.
These helpers compute the same results in bounded tasks:

1. ``dense_position`` numbers rows 0, 1, 2, ... within each key in a total
   order.  It counts rows per *block* (a coarse, contiguous slice of the
   order such as a (date, file) pair), turns the counts into running offsets
   with a window over that narrow count table, and adds a row number inside
   each block.  Only the count table is ordered per key; the rows themselves
   are sorted inside blocks.
2. ``halo_windows`` cuts each key's positions into chunks of ``chunk_rows``
   and copies the last ``halo`` rows of every chunk into the next one.  A
   trailing frame of at most ``halo`` preceding rows then sees exactly the
   rows it would see in one long partition, and copies are dropped after.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 1_000_000


def dense_position(df: DataFrame, keys: list[str], block_cols: list[Column | str],
                   order_cols: list[str], pos_col: str = "_pos",
                   dedupe_on: str | None = None) -> DataFrame:
    """Add ``pos_col``: the 0-based rank of each row within ``keys``.

    The order is ``block_cols`` then ``order_cols``; block columns must be
    monotone in that order (a prefix of it, or an integer bucket of its last
    column).  ``order_cols`` must make the order total within a block.

    ``dedupe_on`` drops exact copies that share a block and that column (the
    first order column), inside the block window itself.  Copies of a sales
    line share its product, date and file, so they meet in one block and no
    separate de-duplication shuffle is needed.  Block counts are then
    aggregated on the block partitioning the window already produced, so the
    only other shuffles carry the narrow count table.
    """
    names = []
    cols = []
    for i, b in enumerate(block_cols):
        name = b if isinstance(b, str) else f"_blk{i}"
        names.append(name)
        cols.append(F.col(b) if isinstance(b, str) else b.alias(name))
    with_blocks = df.select("*", *[c for c, b in zip(cols, block_cols) if not isinstance(b, str)])
    inside = Window.partitionBy(*keys, *names).orderBy(*order_cols)
    if dedupe_on is not None:
        prev = F.lag(dedupe_on).over(inside)
        with_blocks = with_blocks.withColumn("_prev", prev) \
            .where(F.col("_prev").isNull() | (F.col("_prev") != F.col(dedupe_on))).drop("_prev")
    numbered = with_blocks.withColumn("_rn", F.row_number().over(inside))
    counts = numbered.groupBy(*keys, *names).agg(F.max("_rn").alias("_n"))
    before = Window.partitionBy(*keys).orderBy(*names).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, *names,
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = numbered.join(offsets, [*keys, *names]) \
        .withColumn(pos_col, F.col("_off") + F.col("_rn") - F.lit(1))
    drop = ["_off", "_rn"] + [n for n, b in zip(names, block_cols) if not isinstance(b, str)]
    return out.drop(*drop)


def halo_windows(df: DataFrame, keys: list[str], pos_col: str, halo: int,
                 build: Callable[[WindowSpec], dict[str, Column]],
                 chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Evaluate trailing-window columns from ``build(window)`` in bounded chunks.

    ``build`` receives a window partitioned by (keys, chunk) and ordered by
    position; frames must look back at most ``halo`` rows and never forward.
    """
    if halo >= chunk_rows:
        raise ValueError("halo must be smaller than chunk_rows")
    pos = F.col(pos_col)
    home = F.floor(pos / F.lit(chunk_rows))
    copy_forward = (pos % F.lit(chunk_rows)) >= F.lit(chunk_rows - halo)
    chunks = F.when(copy_forward, F.array(home, home + F.lit(1))).otherwise(F.array(home))
    exploded = df.select("*", F.explode(chunks).alias("_chunk")) \
        .withColumn("_copy", F.col("_chunk") != home)
    w = Window.partitionBy(*keys, "_chunk").orderBy(pos_col)
    out = exploded.withColumns(build(w))
    return out.where(~F.col("_copy")).drop("_chunk", "_copy")


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """Frame of the current row and up to ``n - 1`` preceding rows."""
    return w.rowsBetween(-(n - 1), 0)


def strict_mean(x: Column, w: WindowSpec, n: int) -> Column:
    """Mean over the last ``n`` rows, NULL until ``n`` non-NULL values exist."""
    f = trailing(w, n)
    return F.when(F.count(x).over(f) == n, F.avg(x).over(f))


def strict_stddev(x: Column, w: WindowSpec, n: int) -> Column:
    f = trailing(w, n)
    return F.when(F.count(x).over(f) == n, F.stddev_samp(x).over(f))
