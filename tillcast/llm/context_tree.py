"""A language model by context-tree weighting over bytes (Willems and others, 1995).

Each byte is eight yes-or-no decisions.  Every decision keeps counts after each
context of none to ``DEPTH`` earlier bytes, and a Krichevsky-Trofimov estimate from
them.  The tree weighs the estimates of all depths by how well each has told
the training texts.  The counts stay in Spark tables: documents are scored in
blocks, and each block gets only the entries that occur in it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.word_hashes import word_hashes

DEPTH = 4
#: Text of one block, and of one step within it, in bytes.
BLOCK, STEP = 12 << 20, 2 << 20
#: Follows each text; no UTF-8 text holds this byte.
END = b"\xff"
#: Distinct n-grams times 256 up to which a table finds them faster than sorting.
TABLE = 1 << 26


def distinct_grams(data: np.ndarray, length: int = DEPTH + 1) -> tuple[np.ndarray, np.ndarray]:
    """The distinct byte n-grams of a buffer as sorted integers, and which one starts where."""
    keys, ids = np.arange(256), data
    for n in range(1, length):
        pairs = ids[:-1].astype(np.int64) << 8
        pairs |= data[n:]
        if len(keys) << 8 <= TABLE:
            place = np.zeros(len(keys) << 8, np.int32)
            place[pairs] = 1
            found = np.flatnonzero(place)
            place[found] = np.arange(len(found))
            ids = place[pairs]
        else:
            found, ids = np.unique(pairs, return_inverse=True)
        keys = keys[found >> 8] << 8 | found & 255
    return keys, ids


def _steps(texts: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts with their n-grams: first and last text, the n-grams, and each place's n-gram.

    Each text starts after ``DEPTH`` zero bytes.  A longer text than a step is one run.
    """
    first, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text) + DEPTH + 1
        if held >= STEP or i == len(texts) - 1:
            buffer = b"".join(bytes(DEPTH) + t + END for t in texts[first:i + 1]) + bytes(DEPTH)
            yield first, i + 1, *distinct_grams(np.frombuffer(buffer, np.uint8))
            first, held = i + 1, 0


def _own_places(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's n-grams start in a run's buffer, and how many it has."""
    counts = np.array([len(t) + 1 for t in texts])
    return np.concatenate([[0], np.cumsum(counts + DEPTH)[:-1]]).astype(np.int64), counts


def gram_counts(texts: list[bytes], train: np.ndarray) -> pd.DataFrame:
    """``gram, n``: all n-grams of the texts and how often training texts have each."""
    parts = []
    for first, last, keys, ids in _steps(texts):
        starts, counts = _own_places(texts[first:last])
        use = np.zeros((2, len(ids) + 1), np.int32)  # 1 from a text's first place to its last
        for row, rows in enumerate((np.ones(last - first, bool), train[first:last])):
            use[row, starts[rows]] += 1
            use[row, (starts + counts)[rows]] -= 1
        mask, trained = np.cumsum(use, axis=1)[:, :-1].astype(bool)
        present = np.bincount(ids[mask], minlength=len(keys)) > 0
        parts.append(pd.DataFrame({"gram": keys, "n": np.bincount(ids[trained], minlength=len(keys))})[present])
    return pd.concat(parts).groupby("gram", as_index=False)["n"].sum() if parts else pd.DataFrame({"gram": [], "n": []}, dtype="int64")


def _log_gamma(x: Column) -> Column:
    """The logarithm of the gamma function for x of at least one half, by Stirling's series."""
    z = x + 6
    series = (z - 0.5) * F.ln(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z * z * z)
    return series - F.ln(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def _estimate(a: Column, b: Column) -> Column:
    """The logarithm of the Krichevsky-Trofimov probability of ``a`` zeros and ``b`` ones."""
    return _log_gamma(a + 0.5) + _log_gamma(b + 0.5) - _log_gamma(a + b + 1.0) - math.log(math.pi)


def learn(docs: DataFrame) -> DataFrame:
    """``gram, log_p``: the weighted log10 probability of the last byte of each n-gram after the others.

    ``docs`` has ``text`` and the boolean ``train``.  N-grams that only other
    texts have are listed too, so every text can be scored.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield gram_counts([_bytes(t) for t in batch["text"]], batch["train"].to_numpy(bool))

    grams = (docs.select("text", "train").mapInPandas(count, "gram long, n long")
             .groupBy("gram").agg(F.sum("n").alias("n")).checkpoint())
    decisions = (grams.withColumn("_j", F.explode(F.sequence(F.lit(0), F.lit(7))))
                 .select("gram", "n", F.shiftright("gram", 8).alias("context"),
                         (F.expr("shiftright(gram & 255, 8 - _j)") + F.expr("shiftleft(1, _j)")).cast("int").alias("node"),
                         F.expr("shiftright(gram & 255, 7 - _j) & 1").alias("bit")))
    level = (decisions.groupBy("context", "node")
             .agg(F.sum(F.when(F.col("bit") == 0, F.col("n")).otherwise(0)).alias("a"), F.sum(F.col("n") * F.col("bit")).alias("b"))
             .withColumn("weighted", _estimate(F.col("a"), F.col("b"))).checkpoint())
    one = (F.col("b") + 0.5) / (F.col("a") + F.col("b") + 1.0)
    mixed = level.select("context", "node", one.alias("p"))
    for depth in reversed(range(DEPTH)):
        shorter = F.col("context").bitwiseAND((1 << 8 * depth) - 1)
        own, deeper = F.log(F.lit(0.5)) + _estimate(F.col("a"), F.col("b")), F.log(F.lit(0.5)) + F.col("below")
        top = F.greatest("own", "deeper")
        level = (level.groupBy(shorter.alias("context"), "node")
                 .agg(F.sum("a").alias("a"), F.sum("b").alias("b"), F.sum("weighted").alias("below"))
                 .withColumn("own", own).withColumn("deeper", deeper)
                 .withColumn("weighted", top + F.ln(F.exp(F.col("own") - top) + F.exp(F.col("deeper") - top)))
                 .select("context", "node", "a", "b", "weighted", F.exp(F.col("own") - F.col("weighted")).alias("leaf"))
                 .checkpoint())
        here = level.select(F.col("context").alias("shorter"), "node", "leaf", one.alias("here"))
        mixed = (mixed.withColumn("shorter", shorter).join(here, ["shorter", "node"])
                 .select("context", "node", (F.col("leaf") * F.col("here") + (1 - F.col("leaf")) * F.col("p")).alias("p")))
    taken = F.when(F.col("bit") == 1, F.col("p")).otherwise(1 - F.col("p"))
    return (decisions.select("gram", "context", "node", "bit").join(mixed, ["context", "node"])
            .groupBy("gram").agg(F.sum(F.log10(taken)).alias("log_p")))


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _words(text: str | None) -> np.ndarray:
    """Hashes of a text's lower-case words, and 0 for its end."""
    return np.append(word_hashes(text or ""), np.uint64(0)).view(np.int64)


def score(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``, boolean ``train``) with its likelihoods.

    ``score`` is the log10 probability of the text's bytes and its end, and
    ``base_score`` that of its lower-case words by add-one counts of the
    training texts.  ``n_tokens`` counts words and the end, ``n_known`` those
    that training texts have, ``train_tokens`` all of the latter's.  A null
    text counts as empty.  Words are told apart by 64-bit hashes.
    """
    model = learn(docs)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = docs.select("doc_id", "text", "train", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(size // BLOCK + 1)).alias("block"))

    def ask_words(rows: pd.DataFrame) -> pd.DataFrame:
        tokens = [_words(t) for t in rows["text"]]
        keys, places = np.unique(np.concatenate(tokens), return_inverse=True)
        trained = np.repeat(rows["train"].to_numpy(bool), [len(t) for t in tokens])
        return pd.DataFrame({"block": rows["block"].iloc[0], "key": keys, "n": np.bincount(places[trained], minlength=len(keys))})

    def ask_grams(rows: pd.DataFrame) -> pd.DataFrame:
        grams = gram_counts([_bytes(t) for t in rows["text"]], rows["train"].to_numpy(bool))["gram"]
        return pd.DataFrame({"block": rows["block"].iloc[0], "gram": grams})

    same = Window.partitionBy("key")
    words = (blocks.groupBy("block").applyInPandas(ask_words, "block long, key long, n long")
             .select("block", "key", "n", F.sum("n").over(same).cast("double").alias("value"),
                     (F.row_number().over(same.orderBy("block")) == 1).alias("first"), F.lit(False).alias("gram")))
    grams = (blocks.groupBy("block").applyInPandas(ask_grams, "block long, gram long").join(model, "gram")
             .select("block", F.col("gram").alias("key"), F.lit(0).cast("long").alias("n"), F.col("log_p").alias("value"),
                     F.lit(False).alias("first"), F.lit(True).alias("gram")))

    def rate(rows: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        texts = [_bytes(t) for t in rows["text"]]
        grams = entries[entries["gram"]].sort_values("key")
        words = entries[~entries["gram"]].sort_values("key")
        keys, log_p = grams["key"].to_numpy(), grams["value"].to_numpy()
        known, counts = words["key"].to_numpy(), words["value"].to_numpy()
        scores, base, n_tokens, n_known = [], [], [], []
        for first, last, found, ids in _steps(texts):
            starts, lengths = _own_places(texts[first:last])
            at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)  # n-grams across two texts are not read
            each = log_p[at][ids]
            bounds = np.stack([starts, starts + lengths], 1).ravel()
            scores.append(np.add.reduceat(np.append(each, 0.0), bounds)[::2])
            tokens = [_words(t) for t in rows["text"].iloc[first:last]]
            sizes = np.array([len(t) for t in tokens])
            seen = counts[np.searchsorted(known, np.concatenate(tokens))]
            begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            base.append(np.add.reduceat(np.log10(seen + 1), begins))
            n_known.append(np.add.reduceat((seen > 0).astype(np.int64), begins))
            n_tokens.append(sizes)
        out = pd.DataFrame({"doc_id": rows["doc_id"], "train": rows["train"], "n_tokens": np.concatenate(n_tokens), "n_known": np.concatenate(n_known),
                            "logs": np.concatenate(base), "score": np.concatenate(scores), "train_tokens": 0, "distinct": 0})
        out.loc[out.index[0], ["train_tokens", "distinct"]] = int(words["n"].sum()), int((words["first"] & (words["value"] > 0)).sum())
        return out

    rated = (blocks.groupBy("block").cogroup(words.unionByName(grams).groupBy("block"))
             .applyInPandas(rate, "doc_id long, train boolean, n_tokens long, n_known long, logs double, score double, "
                                  "train_tokens long, distinct long").checkpoint())
    total, distinct = rated.agg(F.sum("train_tokens"), F.sum("distinct")).first()
    return rated.select("doc_id", "train", "n_tokens", "n_known", F.lit(total or 0).cast("long").alias("train_tokens"),
                        (F.col("logs") - F.col("n_tokens") * math.log10((total or 0) + (distinct or 0) + 1)).alias("base_score"), "score")
