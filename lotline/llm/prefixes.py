"""A trie of conversation prefixes: what conversations share from their first turn on.

Every prefix has a digest that follows from the one before it, so equal
prefixes meet by an ordinary aggregation. Totals over subtrees are then
passed up by time-forward processing: nodes are sorted from the deepest level
to the root, and each sends its totals to its parent through a priority queue
that spills. Subtrees of few conversations are the shards of this pass; the
nodes above them, which many conversations share, follow in a second pass over the
shards' sums.
"""

from __future__ import annotations

import os
import pickle
import tempfile
from collections.abc import Iterator
from hashlib import blake2b, sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.tables import saved

ROOT = bytes(16)  # digest of the empty prefix
SHARDS = 1000  # a shard holds this part of all conversations at most
HELD = 200_000  # messages that a queue keeps in memory
CHUNK = 100_000  # conversation ids written in one piece

STEP = "conv_id long, depth long, node binary, parent binary, n_bytes long, ends boolean"
TOTALS = "node binary, n_children long, n_leaves long, saved_tokens long, parent binary, shard binary"


class Messages:
    """A priority queue of (key, totals) whose overflow goes to sorted runs in
    Spark's own spill folder, in files that vanish with the task."""

    def __init__(self, held: int = HELD):
        self.held, self.heap, self.runs = held, [], []

    def push(self, key: tuple, totals: tuple) -> None:
        heappush(self.heap, (key, totals, -1))
        if len(self.heap) > self.held:
            self.spill()

    def spill(self) -> None:
        own = sorted(x for x in self.heap if x[2] < 0)
        self.heap = sorted(x for x in self.heap if x[2] >= 0)  # the heads of earlier runs
        local = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        file = tempfile.TemporaryFile(dir=local if os.path.isdir(local) else None)
        for at in range(0, len(own), 1000):
            pickle.dump(own[at:at + 1000], file)
        file.seek(0)
        self.runs.append(self.read(file, -(-len(own) // 1000)))
        self.advance(len(self.runs) - 1)

    @staticmethod
    def read(file, blocks: int) -> Iterator[tuple]:
        with file:
            for _ in range(blocks):
                yield from pickle.load(file)

    def advance(self, run: int) -> None:
        head = next(self.runs[run], None)
        if head:
            heappush(self.heap, (head[0], head[1], run))

    def take(self, key: tuple) -> list[int]:
        """Number of messages for ``key`` and sums of their totals."""
        out = [0, 0, 0]
        while self.heap and self.heap[0][0] <= key:
            _, (children, leaves, tokens), run = heappop(self.heap)
            out = [out[0] + children, out[1] + leaves, out[2] + tokens]
            if run >= 0:
                self.advance(run)
        return out


def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefix after prefix of conversations that come one after another, turn by turn."""
    last, held = None, None
    for b in batches:
        rows = []
        for conv, role, text in zip(*(b.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if conv != last:
                if held:
                    rows.append((*held, True))
                last, held = conv, (conv, 0, ROOT, None, 0)
            if text is None:  # a conversation without turns
                continue
            rows.append((*held, False))
            role, text = role.encode(), text.encode()
            node = blake2b(b"%s%d:%s%s" % (held[2], len(role), role, text), digest_size=16).digest()
            held = (conv, held[1] + 1, node, held[2], len(text))
        yield steps(rows)
    if held:
        yield steps([(*held, True)])


def steps(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.record_batch([pa.array(list(c), k) for c, k in zip(columns, kinds)],
                           ["conv_id", "depth", "node", "parent", "n_bytes", "ends"])


def pass_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of nodes that come deepest first, each after all of its children."""
    queue = Messages()
    names = ["depth", "node", "parent", "n_convs", "n_bytes", "shard", "n_children", "n_leaves", "saved_tokens"]
    for b in batches:
        out = []
        for depth, node, parent, n_convs, n_bytes, shard, *below in zip(*(b.column(c).to_pylist() for c in names)):
            sent = queue.take((-depth, node))
            children, leaves, tokens = (x + y for x, y in zip(sent, below))
            leaves, tokens = leaves if children else 1, tokens + (n_convs - 1) * n_bytes
            out.append((node, children, leaves, tokens, parent, shard))
            if parent is not None and node != shard:  # a shard's own root reports to the nodes above
                queue.push((1 - depth, parent), (1, leaves, tokens))
        kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        yield pa.record_batch([pa.array(list(c), k) for c, k in zip(zip(*out) if out else [[]] * 6, kinds)],
                              ["node", "n_children", "n_leaves", "saved_tokens", "parent", "shard"])


def joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted conversation ids of each node in long strings, so that many tasks share a node's ids."""
    node, ids = None, []

    def piece():
        return pa.record_batch({"node": pa.array([node], pa.binary()), "first": [ids[0]], "ids": [",".join(map(str, ids))]})

    for b in batches:
        for k, conv in zip(b.column("node").to_pylist(), b.column("conv_id").to_pylist()):
            if ids and (k != node or len(ids) >= CHUNK):
                yield piece()
                ids = []
            node = k
            ids.append(conv)
    if ids:
        yield piece()


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, state = None, None
    for b in batches:
        out = []
        for k, ids in zip(b.column("node").to_pylist(), b.column("ids").to_pylist()):
            if k == node:
                state.update(b"," + ids.encode())
                continue
            if state:
                out.append((node, state.hexdigest()))
            node, state = k, sha256(ids.encode())
        yield pa.record_batch({"node": pa.array([x[0] for x in out], pa.binary()), "ends_sha256": pa.array([x[1] for x in out], pa.string())})
    if state:
        yield pa.record_batch({"node": pa.array([node], pa.binary()), "ends_sha256": [state.hexdigest()]})


def prefix_trie(turns: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row for each distinct prefix of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns go by ``turn``, a missing one first, then by role and text; a missing role or text
    is empty. A row whose ``turn``, ``role`` and ``text`` are all missing adds no turn
    but its conversation. Repeated rows are turns of their own; rows without ``conv_id`` belong to
    no conversation; other columns are not read. No turns give no rows.

    Returns ``conv_id`` (the smallest that starts with the prefix), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` (over the subtree: UTF-8 bytes of
    last turns that need not be kept again), ``ends_sha256`` (of the sorted, comma-joined ids of
    the conversations that end here), and ``node``, the prefix's digest.
    """
    empty = F.col("turn").isNull() & F.col("role").isNull() & F.col("text").isNull()
    known = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.when(~empty, F.coalesce("text", F.lit(""))).alias("text"))
    # One task reads a conversation turn by turn, whatever its length.
    steps = saved(known.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(follow, STEP), "prefixes")
    nodes = saved(steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes")), "nodes")
    most = (nodes.where("depth = 0").agg(F.max("n_convs")).first()[0] or 0) // shards
    upper = nodes.where(F.col("n_convs") > most)
    # A conversation's first node below the upper ones is the root of its shard.
    roots = (steps.join(upper.select("node"), "node", "left_anti").groupBy("conv_id")
             .agg(F.min(F.struct("depth", "node"))["node"].alias("shard")))
    none = [F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    lower = (nodes.where(F.col("n_convs") <= most).join(roots, "conv_id").select("*", *none)
             .repartition("shard").sortWithinPartitions(F.desc("depth"), "node").mapInArrow(pass_up, TOTALS))
    lower = saved(lower, "shard-totals")
    sums = (lower.where("node = shard").groupBy(F.col("parent").alias("node"))
            .agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    below = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    above = (upper.join(sums, "node", "left").select(*upper.columns, F.lit(None).cast("binary").alias("shard"), *below)
             .coalesce(1).sortWithinPartitions(F.desc("depth"), "node").mapInArrow(pass_up, TOTALS))
    ended = steps.where("ends").select("node", "conv_id")
    ends = (ended.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
            .mapInArrow(joined_ids, "node binary, first long, ids string")
            .repartition("node").sortWithinPartitions("node", "first").mapInArrow(digests, "node binary, ends_sha256 string"))
    totals = lower.unionByName(above).drop("parent", "shard")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, "node").join(ends, "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"), "node"))
