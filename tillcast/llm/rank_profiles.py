"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of a language by rank.  A
text is given the language whose ranks are least out of place against the
ranks of the text's own most frequent n-grams.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONGEST, EDGE, RANKS = 4, ord("_"), 300
#: Letters, and signs such as ½, ² and ①, which count as word characters.
_RUNS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


def _codes(text: str) -> np.ndarray:
    """Code points, those beyond 16 bits as 0xFFFF, so that four fit into an integer."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 0xFFFF).astype(np.int64)


def _grams(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length the packed n-grams and their places; words have an edge on either side."""
    inner = codes != EDGE
    packed, whole = codes, inner.copy()
    yield packed[whole], np.flatnonzero(whole)
    whole = np.ones(len(codes), bool)
    for n in range(2, LONGEST + 1):
        packed = (packed[:-1] << 16) | codes[n - 1:]
        whole = whole[:-1] if n == 2 else whole[:-1] & inner[n - 2:-1]
        yield packed[whole], np.flatnonzero(whole)


def _words(text: str) -> list[str]:
    """Runs of letters.  A pattern that names every sign takes ten times as long, so the few runs with one are cut here."""
    runs = _RUNS.findall(text.lower())
    if not runs or "".join(runs).isalpha():
        return runs
    return [word for run in runs for word in ([run] if run.isalpha() else "".join(c if c.isalpha() else " " for c in run).split())]


def gram_counts(words: Counter) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of counted words and how often each occurs."""
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = _codes("_" + "_".join(words) + "_")
    weights = np.repeat(np.fromiter(words.values(), float), [len(w) + 1 for w in words])
    weights = np.append(weights, weights[-1])
    parts = [(g, weights[at]) for g, at in _grams(codes)]
    grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(where, np.concatenate([w for _, w in parts])).astype(np.int64)


def learn_profiles(docs: DataFrame, ranks: int = RANKS) -> DataFrame:
    """``lang, gram, rank`` of the most frequent n-grams over all given texts.

    Rows without a text or language are left out; equal counts rank by n-gram.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words: Counter = Counter()
                for text in texts:
                    words.update(_words(text))
                grams, n = gram_counts(words)
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})

    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (docs.select("lang", "text").dropna()
            .mapInPandas(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= ranks)
            .select("lang", "gram", "rank"))


@dataclass
class Profiles:
    langs: list[str]
    grams: np.ndarray  # all profiles' n-grams, sorted; one more place stands for the others
    ranks: np.ndarray  # places x languages; a missing n-gram has rank -1
    size: int


def pack_profiles(profiles: DataFrame, ranks: int = RANKS) -> Profiles:
    """The learned profiles as arrays: at most ``ranks`` rows for each language."""
    rows = profiles.toPandas()
    langs = sorted(rows["lang"].unique())
    grams = np.unique(rows["gram"].to_numpy(np.int64))
    table = np.full((len(grams) + 1, len(langs)), -1)
    table[np.searchsorted(grams, rows["gram"]), np.searchsorted(langs, rows["lang"])] = rows["rank"]
    return Profiles(langs, grams, table, ranks)


def out_of_place(profiles: Profiles, text: str) -> np.ndarray | None:
    """The distance to each language as a share of the greatest one; None without a letter."""
    words = _words(text)
    if not words:
        return None
    found = np.concatenate([g for g, _ in _grams(_codes("_" + "_".join(words) + "_"))])
    found.sort()
    first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
    counts = np.diff(np.append(first, len(found)))
    if len(first) > profiles.size:  # the counts that can reach a rank
        least = np.partition(counts, -profiles.size)[-profiles.size]
        first, counts = first[counts >= least], counts[counts >= least]
    top = found[first[np.argsort(-counts, kind="stable")[:profiles.size]]]
    at = np.searchsorted(profiles.grams, top)
    at[profiles.grams[np.minimum(at, len(profiles.grams) - 1)] != top] = len(profiles.grams)
    theirs = profiles.ranks[at]
    own = np.arange(1, len(top) + 1)[:, None]
    return np.where(theirs < 0, profiles.size, np.abs(theirs - own)).sum(0) / (profiles.size * len(top))


def identify(text: Column, profiles: Profiles) -> Column:
    """``lang_pred`` and ``score`` (0 to 1, the nearness to that profile) of each whole text.

    Equal distances go to the language first in order.  Texts that are null or
    have no letter, or any text if no profile was learned, are ``und`` with 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            far = out_of_place(profiles, text) if text and profiles.langs else None
            out.append((UNKNOWN, 0.0) if far is None else (profiles.langs[int(far.argmin())], 1 - float(far.min())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return predict(text)
