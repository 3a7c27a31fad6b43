"""Exact top-k search by inner product, with KD-trees over shards of vectors.

Every vector lies in one shard by a hash of its id. A query first searches
its own shard; its k-th best score there goes along to the other shards, where
the tree skips each box that cannot reach it. Queries meet shards in blocks of
bounded size, so no task holds more than one shard and one block.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.llm.tables import saved

SHARD, BLOCK, LEAF = 8192, 4096, 256  # vectors of a shard, queries of a block, vectors of a leaf
FOUND = "query_id long, vec_id long, score long"


class Tree:
    """KD-tree: medians split the widest dimension; each node has its tight bounding box."""

    def __init__(self, ids: np.ndarray, x: np.ndarray):
        self.order, self.nodes, boxes = np.arange(len(x)), [], []
        todo = [(0, len(x), None)]
        while todo:
            a, b, parent = todo.pop()
            part = x[self.order[a:b]]
            low, high = part.min(0), part.max(0)
            if parent is not None:
                self.nodes[parent][2].append(len(self.nodes))
            if b - a > LEAF and (high > low).any():
                d, mid = int(np.argmax(high - low)), (b - a) // 2
                self.order[a:b] = self.order[a:b][np.argpartition(part[:, d], mid)]
                todo += [(a, a + mid, len(self.nodes)), (a + mid, b, len(self.nodes))]
            self.nodes.append((a, b, []))
            boxes.append((low, high))
        self.ids, self.x = ids[self.order], x[self.order]
        self.low, self.high = (np.array(side).T for side in zip(*boxes))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int):
        """(query, vector, score) of up to k best for each query, none under ``least``."""
        bounds = np.maximum(queries, 0) @ self.high + np.minimum(queries, 0) @ self.low
        for own, q, bound, kth in zip(query_ids, queries, bounds, least):
            best: list[tuple] = []  # (-score, id), the best first
            heap = [(-bound[0], 0)]
            while heap and -heap[0][0] >= kth:
                a, b, below = self.nodes[heappop(heap)[1]]
                for node in below:
                    if bound[node] >= kth:
                        heappush(heap, (-bound[node], node))
                if not below:
                    score = self.x[a:b] @ q
                    at = np.flatnonzero((score >= kth) & (self.ids[a:b] != own))
                    best = sorted(best + list(zip((-score[at]).tolist(), self.ids[a:b][at].tolist())))[:k]
                    if len(best) == k:
                        kth = max(kth, -best[-1][0])
            yield from ((own, i, -s) for s, i in best)


def arrays(t: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and components; doubles while they hold every inner product exactly."""
    x = t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
    safe = x.size == 0 or float(np.abs(x).max()) ** 2 * x.shape[1] < 2 ** 53
    return t["vec_id"].to_numpy(), x.astype(np.float64) if safe else x


def found(rows) -> pa.Table:
    q, v, s = zip(*rows) if (rows := list(rows)) else ([], [], [])
    return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(v, pa.int64()),
                     "score": pa.array([int(x) for x in s], pa.int64())})


def top_k(embeddings: DataFrame, is_query: str = "vec_id % 50 = 0", k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best other vectors of every query.

    Components count as floor(256 * x); the score is their inner product,
    equal scores go to the smaller ``vec_id``. Vectors that are missing or
    empty, hold a missing or non-finite component or have no id take no part,
    and vectors meet only others of as many components. Rows that repeat an
    id count once, with the least of their vectors.
    """
    vectors = (embeddings.where("vec_id is not null and size(embedding) > 0")
               .where(F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))))
               .groupBy("vec_id").agg(F.min(F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))).alias("vector"))
               .withColumn("n", F.size("vector")))
    vectors = saved(vectors, "vectors")
    of = vectors.agg(F.count("*"), F.count_if(F.expr(is_query))).first()
    shards, blocks = 1 + of[0] // SHARD, 1 + of[1] // BLOCK
    vectors = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    queries = vectors.where(is_query)

    def at_home(t: pa.Table) -> pa.Table:
        ids, x = arrays(t)
        mine = np.isin(ids, t["query"].to_numpy())
        return found(Tree(ids, x).search(ids[mine], x[mine], np.full(mine.sum(), -np.inf), k))

    def elsewhere(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return found([])
        q_ids, q = arrays(right)
        return found(Tree(*arrays(left)).search(q_ids, q, right["least"].to_numpy(), k))

    home = (vectors.withColumn("query", F.expr(f"if({is_query}, vec_id, null)"))
            .groupBy("shard", "n").applyInArrow(at_home, FOUND))
    least = home.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("least"))
    sent = (queries.join(least, F.col("vec_id") == F.col("query_id"), "left")
            .select(*[F.col(c).alias(c) for c in ("vec_id", "vector", "n")], F.coalesce(F.col("least").cast("double"), F.lit(float("-inf"))).alias("least"),
                    F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"),
                    F.explode(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("shard"))).alias("shard")))
    shown = vectors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    key = ["shard", "block", "n"]
    others = shown.groupBy(*key).cogroup(sent.groupBy(*key)).applyInArrow(elsewhere, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (home.unionByName(others).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
