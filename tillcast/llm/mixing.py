"""Mix sources to target weights by balanced sampling with the cube method.

Every document of a source should enter the mix equally often on average
(Deville and Tille, 2004): whole copies first, then one more with a certain
probability.  The flight phase moves these probabilities to 0 or 1 along
directions that change neither the expected number of documents nor that of
words.  It runs in blocks, at most two undecided documents remain in each, and
these fly again by source until two are left to land as near the target as can be.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.common import unused_name, words

#: Documents in a block of the first flight.
BLOCK = 8192
_EDGE = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``source, source_size, n_docs`` with each source's ``target``.

    Sources by code point, null last, take the weights in turn and share
    ``share`` times all sizes.  No target is above ``most`` times its source;
    what is cut off goes to the others by weight.  The table has one row for
    each source, which is what the windows without a partition sort.
    """
    ranked = sizes.withColumn("_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_no") % len(weights) + 1).cast("int"))
    filled = Window.orderBy(F.col("_cap") / F.col("_w"), "_no")
    whole = Window.partitionBy()
    before = F.coalesce(F.sum("_cap").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = ((share * F.sum("source_size").over(whole) - before)
             / F.sum("_w").over(filled.rowsBetween(0, Window.unboundedFollowing)))
    return (ranked.withColumn("_w", turn).withColumn("_cap", most * F.col("source_size"))
            .withColumn("_level", level)
            .withColumn("_level", F.first(F.when(F.col("_level") * F.col("_w") <= F.col("_cap"), F.col("_level")), True)
                        .over(filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .withColumn("target", F.least("_cap", F.coalesce(F.col("_level") * F.col("_w"), F.col("_cap"))))
            .select("source", "source_size", "n_docs", "target"))


def fly(chance: np.ndarray, size: np.ndarray, seed: int) -> np.ndarray:
    """Move chances to 0 or 1, keeping their sum and their sum of sizes; two may stay open."""
    rng = np.random.default_rng(seed)
    p, s = chance.tolist(), size.tolist()
    held: list[int] = []
    for i in range(len(p)):
        if not _EDGE < p[i] < 1 - _EDGE:
            p[i] = float(round(p[i]))
            continue
        held.append(i)
        if len(held) < 3:
            continue
        a, b, c = held
        ways = (s[c] - s[b], s[a] - s[c], s[b] - s[a])
        if not any(ways):
            ways = (1.0, -1.0, 0.0)
        up = min((1 - p[k]) / w if w > 0 else p[k] / -w for k, w in zip(held, ways) if w)
        down = min(p[k] / w if w > 0 else (1 - p[k]) / -w for k, w in zip(held, ways) if w)
        move = up if rng.random() * (up + down) < down else -down
        for k, w in zip(held, ways):
            p[k] += move * w
            if p[k] < _EDGE or p[k] > 1 - _EDGE:
                p[k] = float(round(p[k]))
        held = [k for k in held if 0 < p[k] < 1]
    return np.array(p)


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the last open chances so that the taken size comes nearest to the expected one."""
    out, open_ = chance.copy(), np.flatnonzero((chance > 0) & (chance < 1))
    aim = (chance[open_] * size[open_]).sum()
    choices = [np.array([n >> k & 1 for k in range(len(open_))], float) for n in range(1 << len(open_))]
    out[open_] = min(choices, key=lambda x: (abs((x * size[open_]).sum() - aim), x.tolist()))
    return out


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The documents with ``mix_copies``, how often the mix takes each, and its source's figures.

    Adds ``mix_size`` (words; 0 for a null text), ``mix_source_size``,
    ``mix_target`` and ``mix_copies``; needs ``doc_id``, ``text`` and
    ``source``.  Rows alike in all three share one decision, as one document
    of their joint size.  Decisions depend on the rows alone, so reruns agree.
    Writes a small table of sizes under the session's checkpoint folder.
    """
    digest, same_id, same_source, same_text = (unused_name(docs, n) for n in ("digest", "same_id", "same_source", "same_text"))
    keyed = docs.withColumn(digest, F.xxhash64(F.coalesce("text", F.lit("")), F.length("text")))
    keys = ["doc_id", "source", "_text"]
    units = (keyed.select("doc_id", "source", F.col(digest).alias("_text"), F.size(words(F.col("text"))).cast("long").alias("_size"))
             .groupBy(*keys).agg(F.first("_size").alias("_size"), F.count("*").alias("_rows")))
    sizes = units.groupBy("source").agg(F.sum(F.col("_size") * F.col("_rows")).alias("source_size"),
                                        F.count("*").alias("n_docs"))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    spread = F.xxhash64("doc_id", "_text", F.lit("block"))
    chances = (units.join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
               .withColumn("_rate", F.round(rate, 12)).withColumn("_whole", F.floor("_rate"))
               .withColumn("_p", F.col("_rate") - F.col("_whole"))
               .withColumn("_block", F.pmod(spread, F.ceil(F.col("n_docs") / BLOCK))))
    schema = chances.schema

    def first_flight(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_text", "doc_id"], ignore_index=True)
        rows["_p"] = fly(rows["_p"].to_numpy(), (rows["_size"] * rows["_rows"]).to_numpy(float), len(rows))
        return rows

    def last_flight(rows: pd.DataFrame) -> pd.DataFrame:
        rows = first_flight(rows)
        rows["_p"] = land(rows["_p"].to_numpy(), (rows["_size"] * rows["_rows"]).to_numpy(float))
        return rows

    flown = chances.groupBy("source", "_block").applyInPandas(first_flight, schema).checkpoint()
    open_ = (F.col("_p") > 0) & (F.col("_p") < 1)
    decided = flown.where(~open_).unionByName(flown.where(open_).groupBy("source").applyInPandas(last_flight, schema))
    chosen = decided.select(F.col("doc_id").alias(same_id), F.col("source").alias(same_source), F.col("_text").alias(same_text),
                            F.col("_size").alias("mix_size"), F.col("source_size").alias("mix_source_size"),
                            F.col("target").alias("mix_target"),
                            (F.col("_whole") + F.col("_p")).cast("int").alias("mix_copies"))
    same = (F.col(digest) == F.col(same_text)) & F.col("doc_id").eqNullSafe(F.col(same_id)) \
        & F.col("source").eqNullSafe(F.col(same_source))
    return keyed.join(chosen, same).drop(digest, same_id, same_source, same_text)


def take_copies(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: each document as many times as it was taken."""
    copy = unused_name(mixed, "copy")
    return (mixed.withColumn(copy, F.explode(F.sequence(F.lit(0), F.col("mix_copies"))))
            .where(F.col(copy) > 0).select(*columns))
