"""Exact n-gram Jaccard join by a partition of the hashed shingles.

Two sets with a Jaccard similarity of t differ in few shingles, at most H for
their size.  The hash range is cut into more than H segments, so some segment
must agree in both sets.  Sets are indexed by what each segment holds.  Where
segments would hold few shingles, as in short texts, fewer of them are cut
and some are indexed with each shingle left out in turn as well: such a segment
only fails by two differences, so it counts twice.  A cost weighs how
many rows the index gets against how often small segments meet by chance.

Matches then meet in groups.  A small bitmap of each set bounds from below how
far two sets differ, which drops what has no near set in its group.  The
rest is verified on the whole sets, and only links that join two components
are passed on, so large groups of near copies stay small in rows.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.word_hashes import mix, word_hashes
from tillcast.session import free_shuffles

#: What a segment of at most one shingle costs, in index rows.
CHANCE_COST = 20
#: Sets compared in one task; larger groups are dealt out in pairs of shards.
SHARD = 1024
#: Up to so many ids (16 MB) are sent to every executor; more are joined by a shuffle.
FEW_IDS = 2_000_000


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Hashes of the distinct word n-grams of a whole text, sorted.

    A to Z count as lower case; a text of fewer words is one n-gram, and one
    without words has none.
    """
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    n = min(width, len(hashes))
    joined = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        joined = mix(joined ^ hashes[i:len(hashes) - n + 1 + i])
    return np.unique(joined)


def _most_differences(size: int, threshold: int) -> int:
    """How many shingles two sets of up to ``size`` may differ in at ``threshold`` per cent."""
    return 2 * size * (100 - threshold) // (100 + threshold)


@functools.lru_cache(maxsize=4096)
def plan(band: int, threshold: int) -> tuple[int, int, int]:
    """Segments, how many of them are indexed with deletions, and the slack for empty ones."""
    low, high = band_range(band, threshold)
    differences = _most_differences(high, threshold)
    best = None
    for double in range((differences + 1) // 2 + 1 if differences else 0):
        single = differences + 1 - 2 * double
        count = double + max(0, single)
        mean = low / count
        slack = math.ceil(2 * count * math.exp(-mean)) if count > 1 else 0
        count += slack
        mean = low / count
        cost = count + double * mean + CHANCE_COST * count * math.exp(-mean) * (1 + mean)
        best = min(best or (math.inf,), (cost, count, double, slack))
    return best[1:] if best else (0, 0, 0)


@functools.lru_cache(maxsize=4096)
def band_range(band: int, threshold: int) -> tuple[int, int]:
    """Sizes from ``low`` to ``high``; no set can be similar to one two bands up."""
    low = 1
    for _ in range(band):
        low = low * 100 // threshold + 1
    return low, low * 100 // threshold


def _band(size: int, threshold: int) -> int:
    band = 0
    while band_range(band, threshold)[1] < size:
        band += 1
    return band


def signatures(shingles: np.ndarray, threshold: int) -> np.ndarray:
    """Index entries of a set, for its own band and for the next, where it is the smaller one."""
    if not len(shingles):
        return np.zeros(0, np.uint64)
    own, out = _band(len(shingles), threshold), []
    mixed = mix(shingles, 2)
    for band in (own, own + 1):
        count, double, slack = plan(band, threshold)
        if not count or len(shingles) * 100 < threshold * band_range(band, threshold)[0]:
            continue
        segment = ((shingles >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
        sizes = np.bincount(segment, minlength=count)
        filled = np.flatnonzero(sizes)
        sums = np.zeros(count, np.uint64)
        sums[filled] = np.add.reduceat(mixed, np.flatnonzero(np.diff(segment, prepend=-1)))
        weight = np.where(np.arange(count) < double, 2, 1)
        spare = int(weight[sizes < weight].sum()) <= slack  # then some match is no empty one
        values, places = [sums], [np.arange(count)]
        if double:
            inner = segment < double
            values.append(sums[segment[inner]] - mixed[inner])
            places.append(segment[inner])
        values, places = np.concatenate(values), np.concatenate(places)
        if spare:
            values, places = values[values != 0], places[values != 0]
        out.append(mix(values ^ mix(places.astype(np.uint64) + np.uint64(band << 32), 2)))
    return np.unique(np.concatenate(out)) if out else np.zeros(0, np.uint64)


def parity(shingles: np.ndarray) -> bytes:
    """A bitmap of which slots hold an odd number of shingles; two sets differ in as many at least as their bitmaps."""
    bits = max(64, 1 << (2 * len(shingles)).bit_length())
    return np.packbits(np.bincount(mix(shingles, 1) % np.uint64(bits), minlength=bits) & 1).astype(np.uint8).tobytes()


def with_near_set(bitmaps: list[bytes], sizes: np.ndarray, threshold: int) -> np.ndarray:
    """Which sets may have a similar one among the others, by their bitmaps."""
    width = min(map(len, bitmaps)) // 8
    folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(b, np.uint64).reshape(-1, width), axis=0) for b in bitmaps])
    near = np.zeros(len(sizes), bool)
    for at in range(0, len(sizes), 64):
        rows = slice(at, at + 64)
        apart = np.bitwise_count(folded[rows, None] ^ folded[None]).sum(-1, dtype=np.int64)
        similar = apart * (100 + threshold) <= (sizes[rows, None] + sizes) * (100 - threshold)
        near[rows] |= similar.sum(1) > 1  # each set is near itself
    return near


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    flat = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def _index(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, and the size, fingerprint and bitmap of its set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, bitmaps = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                prints.append((mix(shingles, 0).sum(), mix(shingles, 3).sum()))
                bitmaps.append(parity(shingles))
            marks = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(marks[:, 0]), pa.array(marks[:, 1]),
                 pa.array(bitmaps, pa.binary())], ["doc_id", "n_shingles", "mark_a", "mark_b", "bitmap"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, mark_a long, mark_b long, bitmap binary")


def _entries(docs: DataFrame, width: int, threshold: int) -> DataFrame:
    """``doc_id, entry``: what each document adds to the index; rows repeated in a batch add it once."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(i.as_py(), t.as_py()) for i, t in zip(batch["doc_id"], batch["text"])}
            lists = _lists([signatures(shingle_set(text, width), threshold) for _, text in found])
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in found], pa.int64()), lists], ["doc_id", "entries"])

    return docs.mapInArrow(enter, "doc_id long, entries array<long>").select("doc_id", F.explode("entries").alias("entry"))


def _sent(ids: DataFrame) -> DataFrame:
    """Ids for a join: sent to every executor if they are few, else shuffled."""
    return F.broadcast(ids) if ids.count() <= FEW_IDS else ids


def _sets(docs: DataFrame, width: int) -> DataFrame:
    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        return _lists([shingle_set(t.as_py(), width) for t in texts])

    return docs.select("doc_id", shingles("text").alias("shingles"))


def joining_links(ids: np.ndarray, sets: list[np.ndarray], threshold: int, first: int) -> list[tuple[int, int]]:
    """Links among sets, one for each two components that they join.

    Set ``first`` is compared with all; of the others only those that it does
    not link with are, as links within a component add nothing.
    """
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    group, links = np.arange(len(sets)), []
    present = np.zeros(tokens.max() + 1, np.int32)
    for at in [first, *(i for i in range(len(sets)) if i != first)]:
        if at != first and group[at] == group[first]:
            continue
        own = tokens[starts[at]:starts[at] + sizes[at]]
        present[own] = 1
        shared = np.add.reduceat(present[tokens], starts)
        present[own] = 0
        similar = 100 * shared >= threshold * (sizes + sizes[at] - shared)
        for other in np.unique(group[similar]):
            if other != group[at]:
                links.append((int(ids[at]), int(ids[np.flatnonzero(similar & (group == other))[0]])))
                group[group == other] = group[at]
    return links


def _dealt(members: DataFrame, values: DataFrame) -> DataFrame:
    """Members of each group with their values, so that any two meet in one part of at most two shards."""
    sized = (members.groupBy("center").agg(F.count("*").alias("n"))
             .select("center", F.ceil(F.col("n") / SHARD).cast("int").alias("shards")))
    own = F.pmod(F.xxhash64("doc_id"), F.col("shards")).cast("int")
    return (members.join(sized, "center").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
            .select("center", "doc_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
            .join(values, "doc_id"))


def _near_members(members: DataFrame, bitmaps: DataFrame, threshold: int) -> DataFrame:
    """The members that may be similar to another one of their group."""

    def near(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.loc[with_near_set(list(rows["bitmap"]), rows["n_shingles"].to_numpy(), threshold), ["center", "doc_id"]]

    return (_dealt(members, bitmaps).groupBy("center", "low", "high").applyInPandas(near, "center long, doc_id long")
            .distinct().checkpoint())


def _verified(members: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """``a, b``: links between members of each group, enough to connect what is connected."""

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", ignore_index=True)
        sets = [np.asarray(s).view(np.uint64) for s in rows["shingles"]]
        return pd.DataFrame(joining_links(rows["doc_id"].to_numpy(), sets, threshold, 0), columns=["a", "b"], dtype="int64")

    return _dealt(members, sets).groupBy("center", "low", "high").applyInPandas(verify, "a long, b long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest node that each linked node reaches.

    Alternates large-star and small-star steps (Kiveris and others, 2014), whose
    rows never outgrow the links, until nothing changes.  Each round is
    written to the checkpoint folder.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .union(edges.join(least, "a").select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b") \
            .union(least.select("a", "m")).distinct().checkpoint()


def similar_groups(docs: DataFrame, width: int = 4, threshold: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents link when 100 times their common shingles are at least
    ``threshold`` times all of theirs; component_id is the smallest doc_id that
    links reach.  Texts without a word, and rows without an id, link with
    nothing.  Rows of one id are one document if their shingles agree, and
    linked in any case.
    """
    free_shuffles(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    index = _index(docs, width).checkpoint()
    marks = ["mark_a", "mark_b", "n_shingles"]
    usable = index.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    classes = usable.groupBy(*marks).agg(F.min("doc_id").alias("class_id"))
    classed = usable.select("doc_id", *marks).join(classes, marks).select("doc_id", "class_id").distinct().checkpoint()
    # one document stands for all with the same shingles
    copies = classed.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("class_id")).alias("own")).where("NOT own").select("doc_id")
    single = docs.where("doc_id IS NOT NULL").join(_sent(copies), "doc_id", "left_anti")
    center = F.first("doc_id").over(Window.partitionBy("entry").orderBy("doc_id"))
    members = (_entries(single, width, threshold).withColumn("center", center).where("center <> doc_id")
               .select("center", "doc_id").distinct().checkpoint())
    members = members.union(members.select("center", F.col("center").alias("doc_id")).distinct())
    bitmaps = usable.select("doc_id", "n_shingles", "bitmap").join(members.select("doc_id").distinct(), "doc_id", "left_semi").distinct()
    members = _near_members(members, bitmaps, threshold)
    texts = docs.join(_sent(members.select("doc_id").distinct()), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    several = (classed.groupBy("doc_id").agg(F.min("class_id").alias("b"), F.max("class_id").alias("last"))
               .where("b <> last"))  # ids whose rows differ in their shingles
    same_id = classed.join(several, "doc_id").select(F.col("class_id").alias("a"), "b")
    roots = connected(_verified(members, _sets(texts, width), threshold).union(same_id))
    found = classes.join(roots, F.col("class_id") == F.col("node"), "left") \
        .select(*marks, F.coalesce("root", "class_id").alias("component_id"))
    return (index.join(found, marks, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))
