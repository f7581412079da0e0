"""Exact top-k by inner product over KD-trees, one per shard of the vectors.

Each tree splits its vectors at the median of their widest dimension and keeps a
tight box around every node. A query visits nodes by the highest inner product
that their box allows, and stops when none can beat the k-th best score found so
far. That score is carried from shard to shard.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropyard.llm.staging import staged

LEAF = 256
#: Vectors in a shard, and queries that search a shard together.
SHARD, QUERIES = 8192, 2048


class KDTree:
    """Nodes in breadth-first order: boxes, children and, at the leaves, rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF):
        order = np.arange(len(ids))
        self.low, self.high, self.children, self.rows = [], [], [], []
        waiting = [order]
        for rows in waiting:
            part = vectors[rows]
            low, high = part.min(axis=0), part.max(axis=0)
            self.low.append(low)
            self.high.append(high)
            if len(rows) <= leaf or not (high > low).any():
                self.children.append(())
                self.rows.append((ids[rows], part))
                continue
            split = np.argpartition(part[:, np.argmax(high - low)], len(rows) // 2)
            self.children.append((len(waiting), len(waiting) + 1))
            self.rows.append(None)
            waiting += [rows[split[: len(rows) // 2]], rows[split[len(rows) // 2 :]]]
        self.low, self.high = np.array(self.low), np.array(self.high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Highest inner product of each query with any point of each box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, own: int, query: np.ndarray, bounds: np.ndarray, best: list[tuple[float, int]], k: int) -> None:
        """Improve ``best``, a heap of (score, -id) with at most ``k`` entries; ``own`` is not a candidate."""
        nodes = [(-bounds[0], 0)]
        while nodes:
            bound, node = heapq.heappop(nodes)
            if len(best) == k and -bound < best[0][0]:
                return
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(nodes, (-bounds[child], child))
                continue
            ids, vectors = self.rows[node]
            scores = vectors @ query
            at = np.flatnonzero(scores >= best[0][0]) if len(best) == k else np.arange(len(ids))
            for i in at[np.lexsort((ids[at], -scores[at]))]:
                if ids[i] == own:
                    continue
                entry = (float(scores[i]), -int(ids[i]))
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
                else:
                    break


def _packed(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("id", kind="stable")
    return pd.DataFrame({
        "block": [rows["block"].iat[0]],
        "ids": [rows["id"].to_numpy("<i8").tobytes()],
        "vectors": [np.stack(rows["vector"].to_numpy()).astype("<f8").tobytes()],
    })


def _blocks(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Rows of ``id``, ``vector`` in blocks of about ``size``, each packed into one row."""
    n = max(1, math.ceil(vectors.count() / size))
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n)))
    return staged(dealt.groupBy("block").applyInPandas(_packed, "block long, ids binary, vectors binary"), name)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but its own.

    Both tables have ``id`` (long) and ``vector`` (array<double>, all of one length,
    whole numbers up to 2**20 for exact scores). Ties go to the smaller id; with
    fewer vectors than ``k``, all are returned. Returns ``query_id``, ``rank`` from 1,
    ``vec_id``, ``score``. Rows with a null id or vector, or with a null or
    non-finite component, take no part. Repeated rows are candidates each.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[tuple[int, int], tuple] = {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = np.frombuffer(row.ids, "<i8")
                tree = KDTree(ids, np.frombuffer(row.vectors, "<f8").reshape(len(ids), -1))
                own = np.frombuffer(row.q_ids, "<i8")
                asked = np.frombuffer(row.q_vectors, "<f8").reshape(len(own), -1)
                bounds = tree.bounds(asked)
                heaps = best.setdefault(row.q_block, (own, [[] for _ in own]))[1]
                for i, q in enumerate(asked):
                    tree.search(own[i], q, bounds[i], heaps[i], k)
        found = [(q, -v, s) for own, heaps in best.values() for q, heap in zip(own, heaps) for s, v in heap]
        yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "int64"})

    sound = "id is not null and vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    shards = _blocks(vectors.where(sound).select("id", "vector"), SHARD, "shards")
    asked = _blocks(queries.where(sound).select("id", "vector"), QUERIES, "queries").toDF("q_block", "q_ids", "q_vectors")
    # Every block of queries meets every shard: a stated set of queries against all rows.
    found = (
        shards.repartition(max(1, min(shards.count(), 4 * shards.sparkSession.sparkContext.defaultParallelism)), "block")
        .crossJoin(asked)
        .mapInPandas(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
