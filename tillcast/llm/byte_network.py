"""A byte-level convolutional network in NumPy that tells good texts from poor ones.

Each byte becomes a short learned vector.  One of its channels tells instead
whether the last eight bytes repeat what stood up to 32 bytes before, which a
filter cannot see by itself.  Filters of 16 bytes, one every 8 bytes, cover the
whole text; each filter's greatest answer goes into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANNELS, STEP, FILTERS, REACH = 8, 8, 32, 32
#: Training steps at least, however few the texts.
LEAST_STEPS = 400
#: Bytes that go through the filters at once; each takes about 100 bytes of memory on the way.
CHUNK = 1 << 18


@dataclass
class ByteNetwork:
    embed: np.ndarray    # 256 x CHANNELS; the last channel is replaced
    filters: np.ndarray  # 2 * STEP * CHANNELS x FILTERS
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.embed, self.filters, self.bias, self.out, self.out_bias]


def _lay_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one buffer, each after STEP zero bytes and padded to whole steps; first steps."""
    sizes = np.array([1 + -(-len(t) // STEP) for t in texts])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    data = np.zeros((starts[-1] + 1) * STEP, np.uint8)
    for text, at in zip(texts, starts):
        first = (at + 1) * STEP
        data[first:first + len(text)] = np.frombuffer(text, np.uint8)
    return data, starts[:-1]


def _repeats(data: np.ndarray) -> np.ndarray:
    """1 where the eight bytes up to a position stood within the REACH bytes before it."""
    last8 = np.zeros(len(data), np.uint64)
    for back in range(8):
        last8[back:] |= data[:len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    found = np.zeros(len(data), bool)
    for lag in range(2, REACH + 1):
        found[lag:] |= last8[lag:] == last8[:-lag]
    return found & (last8 != 0)


def _vectors(net: ByteNetwork, data: np.ndarray) -> np.ndarray:
    vectors = net.embed.take(data, axis=0)
    vectors[:, -1] = _repeats(data)
    return vectors


def _answers(net: ByteNetwork, vectors: np.ndarray) -> np.ndarray:
    steps = vectors.reshape(-1, STEP * CHANNELS)
    half = STEP * CHANNELS
    return steps[:-1] @ net.filters[:half] + steps[1:] @ net.filters[half:]


def probabilities(net: ByteNetwork, texts: list[bytes]) -> np.ndarray:
    """The probability of label 1 for each whole text; long texts pass in overlapping parts."""
    peaks = np.full((len(texts), FILTERS), -np.inf, np.float32)
    parts, owners, held = [], [], 0

    def flush() -> None:
        nonlocal parts, owners, held
        if parts:
            data, starts = _lay_out(parts)
            best = np.maximum.reduceat(_answers(net, _vectors(net, data)), starts, axis=0)
            np.maximum.at(peaks, owners, best)
        parts, owners, held = [], [], 0

    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text)), CHUNK):
            part = text[max(0, at - 2 * STEP - REACH):at + CHUNK]
            parts.append(part)
            owners.append(i)
            held += len(part)
            if held >= CHUNK:
                flush()
    flush()
    hidden = np.maximum(peaks + net.bias, 0)
    return 1 / (1 + np.exp(-np.clip(hidden @ net.out + net.out_bias, -30, 30).astype(float)))


def fit(texts: list[str], labels: list[int], epochs: int = 12, batch: int = 64, rate: float = 0.004,
        seed: int = 7) -> ByteNetwork:
    """Train by Adam on log loss.  Without labels of both kinds the network answers the known one."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork(rng.normal(0, 0.5, (256, CHANNELS)).astype(np.float32),
                      rng.normal(0, 0.12, (2 * STEP * CHANNELS, FILTERS)).astype(np.float32),
                      np.zeros(FILTERS, np.float32), rng.normal(0, 0.2, FILTERS).astype(np.float32),
                      np.zeros(1, np.float32))
    if len(set(labels)) < 2:
        net.out[:] = 0
        net.out_bias[:] = 0 if not len(labels) else 6 * (2 * labels[0] - 1)
        return net
    raw = [t.encode("utf-8", "replace") for t in texts]
    truth = np.asarray(labels, np.float32)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    step, half = 0, STEP * CHANNELS
    epochs = max(epochs, -(-LEAST_STEPS * batch // len(raw)))
    for epoch in range(epochs):
        order = rng.permutation(len(raw))
        for rows in (order[i:i + batch] for i in range(0, len(order), batch)):
            step += 1
            data, starts = _lay_out([raw[r] for r in rows])
            vectors = _vectors(net, data)
            answers = _answers(net, vectors)
            ends = np.append(starts[1:], len(answers))
            at = np.stack([s + answers[s:e].argmax(0) for s, e in zip(starts, ends)])
            hidden = np.maximum(answers[at, np.arange(FILTERS)] + net.bias, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ net.out + net.out_bias, -30, 30))) - truth[rows]) / len(rows)
            back = error[:, None] * net.out * (hidden > 0)
            places = at[..., None] * STEP + np.arange(2 * STEP)
            seen = vectors[places]
            to_vectors = back[..., None, None] * net.filters.T.reshape(FILTERS, 2 * STEP, CHANNELS)
            to_vectors[..., -1] = 0
            embed = np.stack([np.bincount(data[places].ravel(), to_vectors[..., c].ravel(), 256)
                              for c in range(CHANNELS)], axis=1)
            filters = np.einsum("df,dfk->kf", back, seen.reshape(*at.shape, 2 * half))
            slopes = [embed, filters, back.sum(0), hidden.T @ error, error.sum(keepdims=True)]
            now = rate * (1 - epoch / epochs)
            for p, g, (m, v) in zip(net.parameters(), slopes, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def fit_on(sample: DataFrame) -> ByteNetwork:
    """Fit on a bounded sample with columns ``text`` and ``label`` (see ``common.labelled_sample``)."""
    rows = sample.toPandas().sort_values(["label", "text"])
    return fit(rows["text"].tolist(), rows["label"].tolist())


def quality_score(text: Column, net: ByteNetwork) -> Column:
    """The probability, 0 to 1, that a whole text is good; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(probabilities(net, [(t or "").encode("utf-8", "replace") for t in texts]))

    return score(text)
