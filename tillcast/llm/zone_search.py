"""Mine hard negatives through zone maps over Hilbert-ordered blocks.

Vectors are sorted by label and by their place on a Hilbert curve, so that
neighbours share a block, and written as Parquet, one row for each block.  A
block's zone map holds the least and greatest value of every dimension.  Interval
arithmetic on it bounds the inner products an anchor can have in the block, which
tells which blocks the anchor has to read, and all results are exact.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.session import new_work_dir

#: The curve runs through this many dimensions, those that vary most, with so many bits in each.
AXES, BITS = 12, 5
#: Vectors in a block, anchors compared at a time, and zone maps read at a time, at most.
BLOCK = ANCHORS = 2048
ZONES = 4096


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (non-negative integers below ``2 ** bits``) on the Hilbert curve.

    Bits are turned back into the curve's own frame from the highest to the
    lowest, then read as a Gray code (Skilling, 2004).
    """
    axes = [np.asarray(c, np.int64).copy() for c in cells.T]
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for axis in axes:
            set_ = axis >> bit & 1 == 1
            swap = np.where(set_, 0, (axes[0] ^ axis) & lower)
            axes[0] ^= np.where(set_, lower, swap)
            axis ^= swap
    for before, axis in itertools.pairwise(axes):
        axis ^= before
    turn = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis ^ turn) >> bit & 1
    return key


def _rows(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(float)


def _spread(vectors: DataFrame, width: int) -> pd.DataFrame:
    """Least and greatest value and variance of each dimension."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = _rows(batch["vector"])
                yield pd.DataFrame({"axis": np.arange(width), "n": len(x), "s": x.sum(0), "q": (x * x).sum(0), "lo": x.min(0), "hi": x.max(0)})

    total, squares, n = F.sum("s"), F.sum("q"), F.sum("n")
    return (vectors.select("vector").mapInPandas(sums, "axis long, n long, s double, q double, lo double, hi double")
            .groupBy("axis").agg((squares / n - (total / n) * (total / n)).alias("var"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
            .toPandas().sort_values("axis"))


def write_blocks(vectors: DataFrame, width: int, path: str) -> None:
    """Write ``vec_id, label, vector`` as blocks in the order of labels and of the curve."""
    spread = _spread(vectors, width)
    chosen = np.sort(np.argsort(-spread["var"].to_numpy(), kind="stable")[:AXES])
    low = spread["lo"].to_numpy()[chosen]
    step = np.maximum(spread["hi"].to_numpy()[chosen] - low, 1e-300) / (1 << BITS)

    @F.pandas_udf("long")
    def place(vectors: pd.Series) -> pd.Series:
        cells = np.clip((_rows(vectors)[:, chosen] - low) / step, 0, (1 << BITS) - 1)
        return pd.Series(hilbert_keys(cells.astype(np.int64), BITS))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = itertools.count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                rows = batch.iloc[at:at + BLOCK].sort_values("vec_id", kind="stable")
                x = _rows(rows["vector"])
                yield pd.DataFrame([{"block": next(number), "n": len(rows), "first_label": rows["label"].min(), "last_label": rows["label"].max(),
                                     "low": x.min(0), "high": x.max(0), "vec_ids": rows["vec_id"].to_numpy(),
                                     "labels": rows["label"].to_numpy(), "vectors": x.tobytes()}])

    order = ["label", "place", "vec_id"]
    (vectors.withColumn("place", place("vector")).repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInPandas(pack, "block long, n long, first_label long, last_label long, low array<double>, high array<double>, "
                        "vec_ids array<long>, labels array<long>, vectors binary").write.parquet(path))


def reach(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the inner products of each vector with anything between ``low`` and ``high``."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def best_in_windows(scores: np.ndarray, tops: np.ndarray, floors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For each window, the columns of the ``k`` best scores of each row that lie in it, ties to the first.

    Scores of minus infinity never count.  Yields rows, columns and window number.
    """
    order = np.argsort(-scores, axis=1, kind="stable")
    ranked = np.take_along_axis(scores, order, 1)
    for w in range(tops.shape[1]):
        first = (ranked > tops[:, w, None]).sum(1)
        at = first[:, None] + np.arange(k)
        inside = np.minimum(at, scores.shape[1] - 1)
        value = np.take_along_axis(ranked, inside, 1)
        rows, places = np.nonzero((at < scores.shape[1]) & (value >= floors[:, w, None]) & np.isfinite(value))
        yield rows, order[rows, inside[rows, places]], w


def _on_zones(asked: DataFrame, zones: DataFrame, turns: int, use: Callable, schema: str) -> DataFrame:
    """``use(anchors, zones)`` on all anchors and all zone maps, some thousands of either at a time."""
    parts = max(1, -(-zones.count() // ZONES))
    held = (zones.withColumn("part", F.pmod(F.xxhash64("block"), F.lit(parts)))
            .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))))
    posed = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    return posed.groupBy("part", "turn").cogroup(held.groupBy("part", "turn")).applyInPandas(use, schema)


def search(asked: DataFrame, path: str, turns: int, same_label: bool, k: int) -> DataFrame:
    """``anchor_id, window, rank, vec_id, score``: the best ``k`` vectors in each window of each anchor.

    ``asked`` has ``anchor_id, label, vector, turn`` and the windows' ``tops``
    and ``floors``.  Only vectors of the anchor's label count, or only others.
    """
    blocks = asked.sparkSession.read.parquet(path)

    def choose(own: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(zones):
            return pd.DataFrame({"anchor_id": [], "block": []})
        least, most = reach(_rows(own["vector"]), _rows(zones["low"]), _rows(zones["high"]))
        label, first, last = own["label"].to_numpy()[:, None], zones["first_label"].to_numpy(), zones["last_label"].to_numpy()
        fits = (first <= label) & (label <= last) if same_label else (first != label) | (last != label)
        tops, floors = _rows(own["tops"]), _rows(own["floors"])
        hit = np.logical_or.reduce([(most >= floors[:, w, None]) & (least <= tops[:, w, None]) for w in range(tops.shape[1])])
        rows, cols = np.nonzero(fits & hit)
        return pd.DataFrame({"anchor_id": own["anchor_id"].to_numpy()[rows], "block": zones["block"].to_numpy()[cols]})

    def read(own: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(block):
            held = block.iloc[0]
            vectors = np.frombuffer(held["vectors"]).reshape(held["n"], -1)
            anchors, ids = own["anchor_id"].to_numpy(), np.asarray(held["vec_ids"])
            scores = _rows(own["vector"]) @ vectors.T
            alike = own["label"].to_numpy()[:, None] == np.asarray(held["labels"])
            scores[(alike != same_label) | (anchors[:, None] == ids)] = -np.inf
            found = [pd.DataFrame({"anchor_id": anchors[rows], "window": w, "vec_id": ids[cols], "score": scores[rows, cols]})
                     for rows, cols, w in best_in_windows(scores, _rows(own["tops"]), _rows(own["floors"]), k)]
        return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "window": [], "vec_id": [], "score": []})

    zones = blocks.select("block", "first_label", "last_label", "low", "high")
    needed = _on_zones(asked, zones, turns, choose, "anchor_id long, block long").join(asked, "anchor_id").checkpoint()
    held = blocks.select("block", "n", "vec_ids", "labels", "vectors").join(needed.select("block", F.col("turn").alias("asking")).distinct(), "block")
    found = (needed.groupBy("block", "turn").cogroup(held.groupBy("block", "asking"))
             .applyInPandas(read, "anchor_id long, window int, vec_id long, score double"))
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _least_scores(asked: DataFrame, path: str, turns: int, k: int) -> DataFrame:
    """Per anchor, a score that ``k`` others of its label reach for certain, by the zone maps alone."""
    def sure(own: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(zones):
            return pd.DataFrame({"anchor_id": [], "floor": []})
        least, _ = reach(_rows(own["vector"]), _rows(zones["low"]), _rows(zones["high"]))
        least[own["label"].to_numpy()[:, None] != zones["first_label"].to_numpy()] = -np.inf
        return pd.DataFrame({"anchor_id": own["anchor_id"], "floor": least.max(1)})

    pure = (asked.sparkSession.read.parquet(path).where((F.col("n") > k) & (F.col("first_label") == F.col("last_label")))
            .select("block", "first_label", "low", "high"))
    return (_on_zones(asked, pure, turns, sure, "anchor_id long, floor double")
            .groupBy("anchor_id").agg(F.max("floor").alias("floor")))


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """Hard negatives of each anchor: other labels that score nearly as high as one of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` of whole numbers;
    ``anchors`` says which rows are anchors.  Scores are inner products, higher
    ones first, ties to the smaller id.  An anchor's positives are its first
    ``positives`` rows of the same label.  For each, the first ``negatives``
    rows of other labels with ``low`` to ``high`` percent of its score come
    back: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Positives below zero have no such rows.  Rows with a null
    in any column or a number that is not finite take no part, nor do vectors
    of another length than most.  Rows that repeat an id all count as candidates, the
    smallest as anchor.  Scores are exact below 2 ** 53.  Writes the blocks to the session's checkpoint folder.
    """
    spark = vectors.sparkSession
    out = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    valid = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", is_finite))
             .withColumn("_anchor", F.coalesce(anchors, F.lit(False))))
    widths = valid.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n")).where("width > 0")
    most = widths.orderBy(F.desc("n"), "width").first()
    if most is None:
        return spark.createDataFrame([], out)
    valid = (valid.where(F.size("vector") == most["width"])
             .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"), "_anchor"))
    path = new_work_dir(spark, "blocks")
    write_blocks(valid.drop("_anchor"), most["width"], path)
    asked = (valid.where("_anchor").groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "vector")).alias("row"))
             .select("anchor_id", "row.label", "row.vector"))
    turns = max(1, -(-asked.count() // ANCHORS))
    asked = asked.withColumn("turn", F.pmod(F.xxhash64("anchor_id"), F.lit(turns)).cast("int"))

    sure = _least_scores(asked, path, turns, positives)
    first = search(asked.join(sure, "anchor_id", "left")
                   .withColumn("floors", F.array(F.coalesce("floor", F.lit(float("-inf")))))
                   .withColumn("tops", F.array(F.lit(float("inf")))).drop("floor"), path, turns, True, positives)
    pairs = (first.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("found"))
             .checkpoint())
    # Anchors with few positives get empty windows, so that all have the same number.
    tops = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(F.get("found", i)["score"], F.lit(-1.0)))
    windows = (asked.join(pairs, "anchor_id").withColumn("tops", F.transform(tops, lambda s: s * high / 100))
               .withColumn("floors", F.transform(tops, lambda s: s * low / 100)).drop("found"))
    near = search(windows, path, turns, False, negatives).join(pairs, "anchor_id").withColumn("positive", F.get("found", F.col("window")))
    return near.select("anchor_id", F.col("positive.vec_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                       F.col("positive.score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score"))
