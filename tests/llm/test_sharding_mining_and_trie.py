"""Sharding, hard negatives and the conversation trie against brute force, with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tillcast.llm import histogram_shards, prefix_trie, zone_search


def dealt(docs, **options):
    rows = histogram_shards.deal(docs, 8, **options).toPandas()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in rows.groupby("shard")["slot"])
    return rows


def test_shards_are_even_and_without_gaps(spark):
    rng = random.Random(3)
    rows = [(i, "x" * rng.randrange(400), "own") for i in range(4000)] + [(i, "copy " * 20, "own") for i in range(5000, 7000)]
    rows += [(None, None, None), (1, "", "own"), (1, "", "own"), (2, "long " * 300, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = dealt(docs)
    assert len(got) == len(rows) and list(got.columns) == ["doc_id", "text", "key", "slot", "shard"]
    size = got["text"].fillna("").str.len() + histogram_shards.ROW_BYTES
    assert (size.groupby(got["shard"]).sum() / (size.sum() / 8) - 1).abs().max() < 0.03
    split = got.dropna().groupby("text")["shard"].nunique()
    assert split.drop("copy " * 20).max() <= 2 and split["copy " * 20] >= 2  # only a group larger than a shard is spread
    again = dealt(docs.repartition(5), part_bytes=10_000)  # many sorted parts for each shard
    places = [set(zip(g["doc_id"].fillna(-1), g["text"].fillna(""), g["shard"])) for g in (dealt(docs.repartition(3)), got)]
    assert places[0] == places[1] and len(again) == len(rows)
    assert histogram_shards.deal(docs.limit(0), 8).count() == 0


def test_hilbert_curve_visits_neighbours():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = zone_search.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    data = rng.integers(-40, 60, (900, 6))
    data[100:400] = data[3]  # a large group of copies, tied everywhere
    labels = rng.integers(0, 4, 900)
    labels[7] = 99  # the only one of its label
    rows = [(i, int(labels[i]), data[i].tolist()) for i in range(900)]
    odd = [(900, None, [1] * 6), (910, 1, None), (920, 1, [1, None, 1, 1, 1, 1]), (930, 1, [1, 2]), (None, 1, [1] * 6), (940, 1, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<int>").withColumn("block", F.lit(1))
    got = {tuple(r) for r in zone_search.mine(vectors, F.col("vec_id") % 10 == 7, 3, 4).collect()}
    want = set()
    for a in range(7, 900, 10):
        scores = data @ data[a]
        ranked = [i for i in np.lexsort((np.arange(900), -scores)) if i != a]
        for p in [i for i in ranked if labels[i] == labels[a]][:3]:
            near = [i for i in ranked if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            want |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(near[:4], 1)}
    assert got == want
    assert zone_search.mine(vectors.limit(0), F.lit(True)).count() == 0


def trie_of(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, said in conversations.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            for totals, own in ((children, 1), (leaves, leaves[node]), (saved, saved[node])):
                totals[node[:-1]] += own
    ends = {n: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n)) for n, m in members.items()}
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n],
             hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in members.items()}


def test_trie_equals_brute_force(spark):
    rng = random.Random(9)  # made-up chat turns
    told = {c: [(rng.choice(["user", "assistant"]), rng.choice(["hi", "oui", "né", ""])) for _ in range(rng.randrange(6))] for c in range(300)}
    told[7] = told[8] = [("user", "hi")] * 400
    rows = [(c, n or None, *(x or None for x in turn)) for c, said in told.items() for n, turn in enumerate(said)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "hi")], "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("x"))
    ids = spark.createDataFrame([(c,) for c in told], "conv_id long")
    for limit in (1 << 16, 40):  # one subtree, then many
        assert {tuple(r) for r in prefix_trie.build(turns, ids, limit).collect()} == trie_of(told)
    assert {tuple(r) for r in prefix_trie.build(turns).collect()} == trie_of({c: said for c, said in told.items() if said})
    assert prefix_trie.build(turns.limit(0)).count() == 0


def test_queue_spills_and_keeps_its_order(tmp_path):
    queue, rng = prefix_trie.SpillingQueue(str(tmp_path), 20), random.Random(1)
    items = [(rng.randrange(50), i) for i in range(500)]
    for item in items[:400]:
        queue.push(item)
    assert any(tmp_path.iterdir())
    early = [queue.pop() for _ in range(100)]
    assert early == sorted(items[:400])[:100]
    for item in items[400:]:
        queue.push(item)
    assert [queue.pop() for _ in range(400)] == sorted(set(items) - set(early)) and queue.first() is None
    assert not any(tmp_path.iterdir())
