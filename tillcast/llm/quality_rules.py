"""Quality rules in Spark SQL expressions: counts, and likeness to trusted texts.

Words and word pairs are hashed into a fixed number of slots.  Two multinomials
over the slots, one of trusted documents and one of all, give each text a mean
log-likelihood ratio; texts under a fixed value read unlike the trusted ones.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.common import SPACES, words

#: A power of two, so that the last bits of a hash are its slot.
SLOTS = 1 << 15
#: The least mean log-likelihood ratio of a kept document.
LEAST_RATIO = -0.06
WORD_CHAR = r"[^\x20\x09-\x0D]"


def slot(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(SLOTS - 1))


def pair_hashes(tokens: Column) -> Column:
    """A hash for each word and the one after it; the last word has one of its own."""
    return F.zip_with(tokens, F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1))), lambda a, b: F.xxhash64(a, b))


def slots(tokens: Column) -> Column:
    """The slots of all words and of all pairs of neighbours."""
    return F.concat(F.transform(tokens, lambda w: slot(F.xxhash64(w))), F.transform(pair_hashes(tokens), slot))


def marked(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """All texts, ``_trusted`` 1 for those of ``trusted_ids`` and null for others.

    The ids meet the texts in a shuffle, as they may be too many to send to every
    task; of each part only the ids are held in memory, so no text is sorted.
    """
    trusted = trusted_ids.withColumn("_trusted", F.lit(1)).hint("shuffle_hash")
    return docs.select("doc_id", "text").join(trusted, "doc_id", "left")


def learn_ratios(docs: DataFrame, trusted_ids: DataFrame) -> np.ndarray:
    """The log ratio of each slot's share among trusted documents and among all.

    ``trusted_ids`` holds distinct ``doc_id`` values, however many.  The result
    has ``SLOTS`` values, whatever the input; without a trusted document all are 0.
    """
    counted = (marked(docs, trusted_ids).select("_trusted", F.explode(slots(words(F.col("text")))).alias("slot"))
               .groupBy("slot").agg(F.count("*").alias("n"), F.count("_trusted").alias("trusted")).toPandas())
    n = np.ones((2, SLOTS))
    n[0, counted["slot"]] += counted["trusted"]
    n[1, counted["slot"]] += counted["n"]
    return np.log(n[0] / n[0].sum()) - np.log(n[1] / n[1].sum()) if counted["trusted"].sum() else np.zeros(SLOTS)


def repeated_words(pairs: Column) -> Column:
    """How many words stand in a three-word window that the text has twice or more, by its ``pair_hashes``."""
    count_windows = F.greatest(F.size(pairs) - 2, F.lit(0))
    windows = F.zip_with(F.slice(pairs, 1, count_windows), F.slice(pairs, 2, count_windows), lambda a, b: F.xxhash64(a, b))

    def covered(hashes: Column) -> Column:
        marked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(s: Column) -> Column:
            starts = F.transform(F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])),
                                 lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))
            return F.size(F.array_distinct(F.flatten(starts)))

        return F.element_at(F.transform(F.array(marked), twice), 1)

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes))

    return F.element_at(F.transform(F.array(windows), count), 1)


def judge(docs: DataFrame, ratios: np.ndarray, least: float = LEAST_RATIO) -> DataFrame:
    """Counts and verdict for every document; a null text counts as one without words.

    ``base_failed`` holds under 50 words or where over half of the words stand
    in repeated windows.  ``ratio`` is the mean log-likelihood ratio (0 without
    words), and ``kept`` tells whether it is at least ``least``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD_CHAR))
    weights = F.lit(ratios)
    found = docs.select("doc_id", text.alias("text")).withColumn("tokens", F.array_remove(F.split("text", SPACES), ""))

    def add(total: Column, hashed: Column) -> Column:
        return total + F.get(weights, slot(hashed).cast("int"))

    def by_pairs(pairs: Column) -> Column:
        singles = F.aggregate("tokens", F.lit(0.0), lambda total, w: add(total, F.xxhash64(w)))
        mean = F.aggregate(pairs, singles, add) / (2 * F.size(pairs))
        return F.struct(repeated_words(pairs).cast("long").alias("n_repeat_words"),
                        F.when(F.size(pairs) > 0, mean).otherwise(0.0).alias("ratio"))

    counted = found.select(
        "doc_id", F.size("tokens").cast("long").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.element_at(F.transform(F.array(pair_hashes(F.col("tokens"))), by_pairs), 1).alias("_found"))
    counted = counted.select("*", "_found.*").drop("_found")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("ratio") >= least))
