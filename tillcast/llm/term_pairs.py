"""A factorization machine over hashed terms, for toxicity.

Besides a weight for each term, every term has a short vector; the product of
two terms' vectors weighs their meeting in one text, such as an insult and the
name of a group, which single weights cannot tell from either alone.
"""

from __future__ import annotations

import functools
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 20
STEMS = (4, 5)
#: Training steps at least, however few the texts.
LEAST_STEPS = 400
_TERM = re.compile(r"[^\W\d_]+")


@functools.lru_cache(maxsize=300_000)
def _slots(word: str) -> tuple[int, ...]:
    """The slots of a word and of its first 4 and 5 letters, which its inflected forms share."""
    terms = [word] + [word[:n] + "*" for n in STEMS if len(word) > n]
    return tuple(zlib.crc32(t.encode("utf-8", "replace")) % SLOTS for t in terms)


def term_slots(text: str) -> np.ndarray:
    """The hashed distinct terms of a whole text (runs of letters, lower case, and their stems), in order."""
    found: set[int] = set()
    found.update(*map(_slots, set(_TERM.findall(text.lower()))))
    return np.sort(np.fromiter(found, np.int32, len(found)))


@dataclass
class TermPairs:
    slots: np.ndarray    # the slots that have weights, sorted
    weights: np.ndarray
    vectors: np.ndarray  # one row for each slot
    bias: float


def _margin(model: TermPairs, columns: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log odds of texts, whose last column is always the empty one; sums of their vectors."""
    vectors = model.vectors[columns]
    sums = np.add.reduceat(vectors, starts, axis=0)
    pairs = 0.5 * ((sums ** 2).sum(1) - np.add.reduceat((vectors ** 2).sum(1), starts))
    return model.bias + np.add.reduceat(model.weights[columns], starts) + pairs, sums


def _pack(rows: list[np.ndarray], empty: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns of all rows in a line, each row closed by the empty column; first places."""
    starts = np.concatenate([[0], np.cumsum([len(r) + 1 for r in rows])[:-1]]).astype(int)
    return np.concatenate([np.append(r, empty) for r in rows]).astype(int), starts


def _association(hits: np.ndarray, total: np.ndarray, positives: int, n: int) -> np.ndarray:
    """The log-likelihood ratio statistic of each term's presence against the label."""
    seen = np.stack([hits, total - hits, positives - hits, n - positives - total + hits]).astype(float)
    share = np.array([positives / n, 1 - positives / n] * 2)[:, None]
    due = np.concatenate([np.stack([total] * 2), np.stack([n - total] * 2)]) * share
    return 2 * (seen * np.log(np.where(seen > 0, seen, 1) / np.maximum(due, 1e-12))).sum(0)


def fit(texts: list[str], labels: list[int], least: int = 5, sure: float = 10.83, size: int = 4, epochs: int = 30,
        batch: int = 128, rate: float = 0.05, decay: float = 1e-3, doubt: float = 3e-2, seed: int = 11) -> TermPairs:
    """Train by Adam on log loss.

    Terms in fewer than ``least`` texts have no weight.  Those whose presence
    goes with the label no more than chance explains (a statistic under
    ``sure``, 1 in 1,000) may still matter in pairs; they decay by ``doubt``
    instead of ``decay``, as thousands of them would drown the others' pairs.
    """
    rng = np.random.default_rng(seed)
    found = [term_slots(t) for t in texts]
    truth = np.asarray(labels, float)
    slots, calm = np.zeros(0, np.int32), np.zeros(1)
    if 0 < truth.sum() < len(truth):
        slots, at, counts = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
        hits = np.bincount(at, np.repeat(truth, [len(f) for f in found]))
        known = counts >= least
        told = _association(hits, counts, int(truth.sum()), len(truth)) >= sure
        slots, calm = slots[known], np.append(np.where(told, decay, doubt)[known], 0)
    empty = len(slots)
    model = TermPairs(slots, np.zeros(empty + 1), rng.normal(0, 0.01, (empty + 1, size)), 0.0)
    model.vectors[empty] = 0
    if len(set(labels)) < 2:
        model.bias, model.vectors[:] = (6.0 * (2 * labels[0] - 1) if len(labels) else 0.0), 0
        return model
    rows = [np.searchsorted(slots, f[np.isin(f, slots, assume_unique=True)]) for f in found]
    step = 0
    epochs = max(epochs, -(-LEAST_STEPS * batch // len(rows)))
    state = [np.zeros_like(x) for x in (model.weights, model.weights, model.vectors, model.vectors)]
    for epoch in range(epochs):
        order = rng.permutation(len(rows))
        now = rate * (1 - epoch / epochs)
        for picked in (order[i:i + batch] for i in range(0, len(order), batch)):
            step += 1
            columns, starts = _pack([rows[i] for i in picked], empty)
            margin, sums = _margin(model, columns, starts)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - truth[picked]) / len(picked)
            owner = np.repeat(np.arange(len(picked)), np.diff(np.append(starts, len(columns))))
            pull = error[owner]
            to_vectors = pull[:, None] * (sums[owner] - model.vectors[columns])
            slopes = [np.bincount(columns, pull, empty + 1) + calm * model.weights,
                      np.stack([np.bincount(columns, to_vectors[:, k], empty + 1) for k in range(size)], 1)
                      + calm[:, None] * model.vectors]
            for p, g, m, v in zip((model.weights, model.vectors), slopes, state[::2], state[1::2]):
                g[empty] = 0
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
            model.bias -= now * 5 * error.sum()
    return model


def fit_on(sample: DataFrame) -> TermPairs:
    """Fit on a bounded sample with columns ``text`` and ``label`` (see ``common.labelled_sample``)."""
    rows = sample.toPandas().sort_values(["label", "text"])
    return fit(rows["text"].tolist(), rows["label"].tolist())


def probabilities(model: TermPairs, texts: list[str]) -> np.ndarray:
    if not texts:
        return np.zeros(0)
    place = np.full(SLOTS, -1, np.int32)
    place[model.slots] = np.arange(len(model.slots))
    rows = []
    for text in texts:
        at = place[term_slots(text)]
        rows.append(at[at >= 0])
    margin, _ = _margin(model, *_pack(rows, len(model.slots)))
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def toxicity_score(text: Column, model: TermPairs) -> Column:
    """The probability, 0 to 1, that a whole text is toxic; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(probabilities(model, [t or "" for t in texts]))

    return score(text)
