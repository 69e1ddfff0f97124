"""Deal documents into shards of equal size by histogram sort.

Documents are sorted by a hash of their text, so equal texts lie side by side.
Where the shards meet is found without moving a row: every partition counts the
rows and bytes below some candidate keys, the counts are added up, and the
candidates close in until each cut is near enough to its place (Solomonik and
Kale, 2010).  The rows then travel once, straight to their final place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.common import unused_name
from tillcast.session import new_work_dir

#: Keys are below this; the lower bits tell rows of one text apart.
KEY_END = 1 << 62
ROW_BITS = 24
#: Bytes that count for a row besides its text.
ROW_BYTES = 16
#: Candidate keys counted for each open cut in one pass.
PROBES = 31


def text_bytes(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def sort_key(doc_id: Column, text: Column) -> Column:
    """A key below ``KEY_END`` that keeps equal texts together and spreads their rows within them."""
    group = F.shiftrightunsigned(F.xxhash64(text), 2 + ROW_BITS)
    return F.shiftleft(group, ROW_BITS) + F.pmod(F.xxhash64(doc_id, text), F.lit(1 << ROW_BITS))


def count_below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many rows and bytes of ``keys`` (key, size) lie below each of the sorted probes."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1)
        for batch in batches:
            at = np.searchsorted(probes, batch["key"].to_numpy(), "right")
            rows += np.bincount(at, minlength=len(rows))
            size += np.bincount(at, batch["size"].to_numpy(float), len(rows))
        held = np.flatnonzero(rows)
        yield pd.DataFrame({"gap": held, "n": rows[held], "size": size[held].astype(np.int64)})

    sums = (keys.mapInPandas(count, "gap long, n long, size long").groupBy("gap")
            .agg(F.sum("n").alias("n"), F.sum("size").alias("size")).toPandas())
    rows, size = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
    rows[sums["gap"]], size[sums["gap"]] = sums["n"], sums["size"]
    return np.cumsum(rows)[:-1], np.cumsum(size)[:-1]


def find_cuts(keys: DataFrame, parts: int, total_rows: int, total_bytes: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys that cut the rows into ``parts`` of equal bytes, with the number of rows below each.

    A cut is settled when it is within ``slack`` bytes of its place or when no
    key comes nearer.  At most ``parts * PROBES`` candidates are held at a time.
    """
    aims = np.arange(1, parts) * (total_bytes / parts)
    at, rows, size = np.array([0, KEY_END]), np.array([0, total_rows]), np.array([0, total_bytes])
    while True:
        high = np.clip(np.searchsorted(size, aims, "right"), 1, len(at) - 1)
        low = high - 1
        open_ = (np.minimum(aims - size[low], size[high] - aims) > slack) & (rows[high] - rows[low] > 1) & (at[high] - at[low] > 1)
        if not open_.any():
            nearest = np.where(aims - size[low] <= size[high] - aims, low, high)
            return at[nearest], rows[nearest]
        gaps = np.unique(np.stack([at[low[open_]], at[high[open_]]]), axis=1)
        steps = np.arange(1, PROBES + 1)[:, None]
        width = gaps[1] - gaps[0]
        probes = np.unique(gaps[0] + width // (PROBES + 1) * steps + width % (PROBES + 1) * steps // (PROBES + 1))
        new_rows, new_size = count_below(keys, probes)
        # Only the keys next to a cut are kept, so the table stays small.
        kept = np.unique(np.concatenate([[0, len(at) - 1], low, high]))
        at, first = np.unique(np.concatenate([at[kept], probes]), return_index=True)
        rows = np.concatenate([rows[kept], new_rows])[first]
        size = np.concatenate([size[kept], new_size])[first]


def deal(docs: DataFrame, shards: int, slack: float = 0.01, part_bytes: int = 1 << 30) -> DataFrame:
    """The documents with ``shard`` (from 0) and ``slot``, their place in it without gaps.

    Needs ``doc_id`` and ``text``; columns named shard or slot are replaced.
    A row counts the bytes of its text (none for a null one) and ``ROW_BYTES``.
    Shards differ from an equal share by ``slack`` of it, or by the one
    document that a cut runs into.  Equal texts share a shard unless a cut must
    run through them, as it does in a group larger than a shard.  Rows alike in
    both columns cannot be told apart and stay together.  The same rows always
    get the same places, except that such twins may swap.  An
    empty table gives no rows.  Each task sorts about ``part_bytes``.  Writes keys
    and sizes to the session's checkpoint folder.
    """
    spark = docs.sparkSession
    key, part = unused_name(docs, "key"), unused_name(docs, "part")
    keyed = docs.withColumn(key, sort_key(F.col("doc_id"), F.col("text")))
    path = new_work_dir(spark, "keys")
    keyed.select(F.col(key).alias("key"), text_bytes(F.col("text")).alias("size")).write.parquet(path)
    keys = spark.read.parquet(path)
    rows, size = keys.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    per_shard = max(1, -(-size // (shards * part_bytes)))
    cuts, below = find_cuts(keys, shards * per_shard, rows, size, slack * size / shards)
    starts = np.concatenate([[0], below])
    first_slots = starts - starts[np.arange(len(starts)) // per_shard * per_shard]

    @F.pandas_udf("int")
    def part_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(), "right").astype(np.int32))

    @F.pandas_udf("long")
    def first_slot(parts: pd.Series) -> pd.Series:
        return pd.Series(first_slots[parts.to_numpy()])

    inside = Window.partitionBy(part).orderBy(key, "doc_id")
    return (keyed.withColumn(part, part_of(F.col(key)))
            .withColumn("slot", F.row_number().over(inside) - 1 + first_slot(F.col(part)))
            .withColumn("shard", F.floor(F.col(part) / per_shard).cast("int")).drop(key, part))
