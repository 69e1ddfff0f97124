"""Approximate nearest neighbours that give up most candidates after a few dimensions.

Vectors are dealt to lists around fitted centres, and a query visits the lists
nearest to it.  Inside a list, vectors are rotated at random and read in blocks
of columns.  After each block a hypothesis test asks whether the partial
distance can still belong to one of the nearest; candidates that fail it are
dropped (Gao and Long, 2023; Kuffo and others, 2025).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the centres are fitted on, at most about; every vector is indexed.
FIT_ROWS = 50_000
MOST_LISTS = 4096
#: Columns read between two tests, and how many deviations a test allows.
BLOCK, DOUBT = 16, 2.1
#: Candidates and queries of one task.
SHARD, QUERIES = 8192, 1024


def usable(vector: Column) -> Column:
    """Neither null, empty nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _rows(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, float) for v in vectors]) if len(vectors) else np.zeros((0, 0))


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 10, seed: int = 3) -> np.ndarray:
    """Centres by k-means on a sample; a centre that loses its members stays."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        own = np.concatenate([_squares(part, centres).argmin(1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        order = np.argsort(own, kind="stable")
        found, first = np.unique(own[order], return_index=True)
        centres = centres.copy()
        centres[found] = np.add.reduceat(sample[order], first) / np.diff(np.append(first, len(own)))[:, None]
    return centres


def lists_to_visit(sample: np.ndarray, centres: np.ndarray, k: int, recall: float, seed: int = 5) -> int:
    """How many lists hold ``recall`` of the true neighbours of sampled queries within the sample."""
    rng = np.random.default_rng(seed)
    picked = rng.choice(len(sample), min(200, len(sample)), replace=False)
    near = np.argpartition(_squares(sample[picked], sample), min(k, len(sample) - 1), axis=1)[:, :k + 1]
    own = np.concatenate([_squares(part, centres).argmin(1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
    ranks = _squares(sample[picked], centres).argsort(1).argsort(1)
    return int(np.quantile(np.take_along_axis(ranks, own[near], 1), recall, method="higher")) + 1


def scan(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int,
         doubt: float = DOUBT) -> Iterator[tuple[int, int, float]]:
    """Query place, id and distance of each query's nearest vectors but those of its own id.

    An id that several vectors share counts once, by its nearest one.  With
    endless ``doubt`` no candidate is given up early.
    """
    width = vectors.shape[1]
    turn = np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))[0]
    columns, turned = np.ascontiguousarray((vectors @ turn).T), queries @ turn
    for q, query in enumerate(turned):
        left = np.flatnonzero(ids != own[q])
        head = left[:4 * k]
        reach = np.sort(((columns[:, head] - query[:, None]) ** 2).sum(0))[k - 1] if len(np.unique(ids[head])) == len(head) >= k else np.inf
        partial = np.zeros(len(left))
        for at in range(0, width, BLOCK):
            block = slice(at, at + BLOCK)
            partial += ((columns[block, left] - query[block, None]) ** 2).sum(0)
            seen = min(at + BLOCK, width)
            if seen < width:
                keep = partial * (width / seen) <= reach * (1 + doubt / np.sqrt(seen)) ** 2
                left, partial = left[keep], partial[keep]
        exact = np.sqrt(((vectors[left] - queries[q]) ** 2).sum(1))
        taken: set[int] = set()
        for i in np.lexsort((ids[left], exact)):
            if ids[left[i]] not in taken:
                taken.add(ids[left[i]])
                yield q, int(ids[left[i]]), float(exact[i])
                if len(taken) == k:
                    break


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.97) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest vectors by Euclidean distance.

    Both inputs have ``vec_id`` and ``vector``.  Vectors that are not usable, lack an id, or
    differ in length from most of the sample take no part.  Equal distances
    go to the smaller id; a query never finds its own id.  The number of lists
    to visit is set so that ``recall`` of the neighbours are in them.  Queries that
    find fewer than ``k`` there visit all lists and give up no candidate.
    """
    spark = vectors.sparkSession
    valid = vectors.where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    total = valid.count()
    out = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], out)
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) < max(1.0, FIT_ROWS / total * 1_000_003)
    picked = valid.where(drawn).select("vector").limit(2 * FIT_ROWS).toPandas()["vector"]
    width = int(picked.map(len).mode()[0]) if len(picked) else len(valid.first()["vector"])
    sample = _rows(picked[picked.map(len) == width]) if len(picked) else _rows(pd.Series([valid.first()["vector"]]))
    centres = fit_centres(sample, min(MOST_LISTS, max(1, int(total ** 0.5)), max(1, len(sample) // 16)))
    visits = min(len(centres), lists_to_visit(sample, centres, k, recall))

    def deal(count: int):
        def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    far = _squares(_rows(batch["vector"]), centres)
                    lists = np.argpartition(far, count - 1, axis=1)[:, :count] if count < len(centres) else \
                        np.tile(np.arange(count), (len(far), 1))
                    yield batch.loc[batch.index.repeat(count)].assign(list=lists.ravel())
        return near

    shape = "vec_id long, vector array<double>, list int"
    fit = F.size("vector") == width
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector")]
    index = valid.where(fit).select(*columns).mapInPandas(deal(1), shape).checkpoint()
    queries = queries.where(usable(F.col("vector")) & F.col("vec_id").isNotNull() & fit).select(*columns)
    key = F.xxhash64("vec_id")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    def look(queries: DataFrame, visits: int, doubt: float) -> DataFrame:
        """The best ``k`` of each query in the ``visits`` lists nearest to it."""
        asked = queries.mapInPandas(deal(visits), shape)
        sizes = (index.groupBy("list").agg(F.count("*").alias("n"))
                 .join(asked.groupBy("list").agg(F.count("*").alias("m")), "list")
                 .select("list", F.ceil(F.col("n") / SHARD).cast("int").alias("shards"), F.ceil(F.col("m") / QUERIES).cast("int").alias("turns")))
        held = (index.join(F.broadcast(sizes), "list").withColumn("shard", F.pmod(key, F.col("shards")).cast("int"))
                .withColumn("turn", every("turns")).select("list", "shard", "turn", "vec_id", "vector"))
        posed = (asked.join(F.broadcast(sizes), "list").withColumn("turn", F.pmod(key, F.col("turns")).cast("int"))
                 .withColumn("shard", every("shards")).select("list", "shard", "turn", "vec_id", "vector"))

        def compare(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(own) and len(others):
                ids = own["vec_id"].to_numpy()
                found = [(ids[q], i, d) for q, i, d in scan(_rows(own["vector"]), _rows(others["vector"]),
                                                            others["vec_id"].to_numpy(), ids, k, doubt)]
            return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

        part = ["list", "shard", "turn"]
        found = posed.groupBy(*part).cogroup(held.groupBy(*part)).applyInPandas(compare, "query_id long, vec_id long, score double")
        best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    found = look(queries, visits, DOUBT).checkpoint()
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(full, "vec_id", "left_anti").checkpoint()
    if short.isEmpty():
        return found
    again = look(short, len(centres), float("inf"))
    return found.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(again)
