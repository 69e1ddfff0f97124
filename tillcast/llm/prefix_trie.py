"""The trie of all conversation beginnings, with totals of each subtree.

Conversations that begin with the same turns share a path from the root, so a
node is a distinct beginning.  Totals travel from the leaves up by time-forward
processing (Chiang et al., 1995): nodes are sorted from the deepest level up, and
each sends its totals to its parent through a priority queue, which holds them
until the parent's turn comes.  Subtrees of bounded size are worked off side by
side; their totals then go to the few nodes above them in a last pass.
"""

from __future__ import annotations

import hashlib
import heapq
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.session import new_work_dir

#: Turns of all conversations below the top of one subtree, at most.
SUBTREE_TURNS = 1 << 16
#: Messages that a queue keeps in memory.
QUEUE_ROWS = 1 << 20
NO_ENDS = hashlib.sha256().hexdigest()


class SpillingQueue:
    """A priority queue of equally long tuples of integers that writes sorted runs to ``folder`` when it is full."""

    def __init__(self, folder: str, rows: int = QUEUE_ROWS):
        self.folder, self.rows, self.heap, self.runs = folder, rows, [], []

    def push(self, item: tuple[int, ...]) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.rows:
            run = self._written(np.array(sorted(self.heap), np.int64))
            self.runs.append((next(run), len(self.runs), run))
            heapq.heapify(self.runs)
            self.heap = []

    def _written(self, items: np.ndarray) -> Iterator[tuple[int, ...]]:
        store, folder = fs.FileSystem.from_uri(self.folder)
        store.create_dir(folder)
        path = f"{folder}/{uuid.uuid4().hex}"
        with store.open_output_stream(path) as out:
            out.write(items.tobytes())
        width = items.shape[1]
        del items

        def read() -> Iterator[tuple[int, ...]]:
            with store.open_input_stream(path) as run:
                while block := run.read(8 * width * 4096):
                    yield from map(tuple, np.frombuffer(block, np.int64).reshape(-1, width).tolist())
            store.delete_file(path)
        return read()

    def first(self) -> tuple[int, ...] | None:
        tops = self.heap[:1] + [run[0] for run in self.runs[:1]]
        return min(tops) if tops else None

    def pop(self) -> tuple[int, ...]:
        if not self.runs or self.heap and self.heap[0] <= self.runs[0][0]:
            return heapq.heappop(self.heap)
        item, number, run = self.runs[0]
        after = next(run, None)
        if after is None:
            heapq.heappop(self.runs)
        else:
            heapq.heapreplace(self.runs, (after, number, run))
        return item


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each conversation and number of turns from 0, with a 128-bit hash of that beginning."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        F.octet_length(text).cast("long").alias("bytes"))
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.asc_nulls_first("turn"), "a", "b")
    placed = said.select("conv_id", "a", "b", "bytes", F.row_number().over(order).alias("depth"), F.count("*").over(whole).alias("length"))
    one, other = F.xxhash64("depth", "a", "b"), F.xxhash64("b", "depth", "a")
    so_far = whole.orderBy("depth")
    keyed = (placed.withColumns({"one": one, "other": other})
             .withColumns({"k1": F.bit_xor("one").over(so_far), "k2": F.bit_xor("other").over(so_far)})
             .select("conv_id", "depth", "length", "bytes", "k1", "k2", F.col("k1").bitwiseXOR(F.col("one")).alias("p1"),
                     F.col("k2").bitwiseXOR(F.col("other")).alias("p2")))
    starts = placed.where("depth = 1").select("conv_id", "length")
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(0).cast("long").alias("length"))
        starts = starts.unionByName(silent).groupBy("conv_id").agg(F.max("length").alias("length"))
    none = F.lit(0).cast("long")
    return keyed.unionByName(starts.select("conv_id", F.lit(0).alias("depth"), "length",
                                           *[none.alias(c) for c in ("bytes", "k1", "k2", "p1", "p2")]))


def _end_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, read in order as a stream."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, seen = None, None
        for batch in batches:
            done = []
            for k1, k2, conv_id in zip(batch["k1"].tolist(), batch["k2"].tolist(), batch["conv_id"].tolist()):
                if (k1, k2) != node:
                    if node:
                        done.append((*node, seen.hexdigest()))
                    node, seen = (k1, k2), hashlib.sha256(b"%d" % conv_id)
                else:
                    seen.update(b",%d" % conv_id)
            yield pd.DataFrame(done, columns=["k1", "k2", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, seen.hexdigest())], columns=["k1", "k2", "ends_sha256"])

    return (paths.where("depth = length").select("k1", "k2", "conv_id").repartition("k1", "k2")
            .sortWithinPartitions("k1", "k2", "conv_id").mapInPandas(digest, "k1 long, k2 long, ends_sha256 string"))


def send_up(nodes: DataFrame, folder: str, queue_rows: int = QUEUE_ROWS) -> DataFrame:
    """Nodes with ``n_children``, ``n_leaves`` and ``saved`` of their whole subtrees.

    ``s1, s2`` name the top of a node's subtree, which sends nothing on.  The
    three columns already hold what came from subtrees worked off before.
    """
    sums = ["n_children", "n_leaves", "saved"]

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queue = SpillingQueue(folder, queue_rows)
        for batch in batches:
            done = []
            columns = [batch[c].tolist() for c in ("depth", "k1", "k2", "p1", "p2", "s1", "s2", "own", *sums)]
            for depth, k1, k2, p1, p2, s1, s2, own, children, leaves, saved in zip(*columns):
                saved += own
                while (message := queue.first()) and message[:3] == (-depth, k1, k2):
                    queue.pop()
                    children, leaves, saved = children + 1, leaves + message[3], saved + message[4]
                leaves = leaves or 1
                done.append((children, leaves, saved))
                if (k1, k2) != (s1, s2):
                    queue.push((1 - depth, p1, p2, leaves, saved))
            batch[sums] = np.array(done, np.int64).reshape(-1, 3)
            yield batch

    order = [F.col("s1"), F.col("s2"), F.desc("depth"), F.col("k1"), F.col("k2")]
    return nodes.repartition("s1", "s2").sortWithinPartitions(*order).mapInPandas(work, nodes.schema)


def build(turns: DataFrame, conversations: DataFrame | None = None, subtree_turns: int = SUBTREE_TURNS) -> DataFrame:
    """One row for each distinct beginning of a conversation, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are read by
    number, null first, those with an equal number in a fixed order of their
    own.  A null role or text counts as empty; rows without a conv_id take no part.
    ``conversations`` may name ids that have no turns; these end at the root.

    Returns ``conv_id`` (the smallest that begins this way), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (bytes that need no second reading if shared beginnings are
    read once, in the whole subtree) and ``ends_sha256`` (of the ids that end
    here, ascending, joined by commas).  Tables without conversations give no rows.

    One conversation is one chain, which a single task reads as a stream.  The nodes
    above all subtrees, at most one per level for every ``subtree_turns`` turns, also
    pass through one task.  Writes to the session's checkpoint folder.
    """
    spark = turns.sparkSession
    folder = new_work_dir(spark, "trie")
    _paths(turns, conversations).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    key = ["k1", "k2"]
    below = F.sum(F.col("length") - F.col("depth") + 1)
    upper = (paths.groupBy("depth", *key).agg(below.alias("below")).where((F.col("below") > subtree_turns) | (F.col("depth") == 0))
             .select(*key, F.lit(True).alias("upper")))
    # Turns below a node grow fewer with each step down, so the upper nodes come first on every path.
    whole = Window.partitionBy("conv_id")
    cut = F.count("upper").over(whole)
    top = [F.max(F.when(F.col("depth") == F.col("cut"), F.col(k))).over(whole).alias(s) for k, s in zip(key, ("s1", "s2"))]
    marked = paths.join(upper, key, "left").withColumn("cut", cut).select("*", *top)
    none = F.lit(0).cast("long")
    marked = marked.withColumns({s: F.when(F.col("upper"), none).otherwise(F.col(s)) for s in ("s1", "s2")})
    nodes = (marked.groupBy("depth", *key).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), ((F.count("*") - 1) * F.first("bytes")).alias("own"),
        *[F.first(c).alias(c) for c in ("p1", "p2", "s1", "s2")], F.coalesce(F.first("upper"), F.lit(False)).alias("upper"))
        .withColumns({"n_children": none, "n_leaves": none, "saved": none}).checkpoint())

    lower = send_up(nodes.where("NOT upper"), f"{folder}/queue").checkpoint()
    sent = (lower.where("k1 = s1 AND k2 = s2").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2"))
            .agg(F.count("*").alias("c"), F.sum("n_leaves").alias("l"), F.sum("saved").alias("s")))
    above = (nodes.where("upper").join(sent, key, "left")
             .withColumns({a: F.coalesce(b, none) for a, b in (("n_children", "c"), ("n_leaves", "l"), ("saved", "s"))}).select(nodes.columns))
    total = send_up(above, f"{folder}/queue").unionByName(lower)
    parents = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"),
                           (F.col("depth") + 1).alias("depth"))
    return (total.join(parents, ["p1", "p2", "depth"], "left").join(_end_digests(paths), key, "left")
            .select("conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))
