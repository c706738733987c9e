"""Exact top-k search by inner product with a ball tree in every shard.

Vectors are dealt over shards of about ``SHARD_ROWS``, each with its own ball
tree.  For a query q, no vector in a ball of centre c and radius r scores more
than ``q.c + |q| r``.  Nodes are opened by that bound, highest first, and left
out once it is below the query's k-th score so far.  Queries travel in blocks.
Each block first searches one shard; the k-th scores found there go with it to
all others, so that most of their nodes stay closed.

Components are floored after multiplying by ``scale``, so scores are whole
numbers and exact while they stay below 2^53.  Ties go to the smaller id.
Vectors that are null or hold a null or non-finite component take no part.
Only vectors of equal length are compared.  Rows that repeat an id compete
each for itself, but never answer their own id's query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adrates.llm.tables import stored

SHARD_ROWS = 8192
QUERY_ROWS = 512
LEAF_ROWS = 256
_PACKED = "dim int, {0} int, ids binary, vectors binary"
_FOUND = "query_id long, vec_id long, score long"


def _pack(df: DataFrame, key: str) -> DataFrame:
    """One row for each group of vectors."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(group["vector"].to_numpy()) if len(group) else np.zeros((0, 0))
        return pd.DataFrame({"dim": [group["dim"].iloc[0]], key: [group[key].iloc[0]], "ids": [group["id"].to_numpy("<i8").tobytes()], "vectors": [vectors.astype("<f8").tobytes()]})

    return df.groupBy("dim", key).applyInPandas(pack, _PACKED.format(key))


def _unpack(ids: bytes, vectors: bytes, dim: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, "<i8")
    return ids, np.frombuffer(vectors, "<f8").reshape(len(ids), dim)


class BallTree:
    """Balls over rows, split at the median of the widest component."""

    def __init__(self, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.order = np.arange(len(vectors))
        self.nodes: list[tuple[np.ndarray, float, int, int, int, int]] = []  # centre, radius, first, end, two children
        self._build(vectors, 0, len(vectors), leaf_rows)

    def _build(self, vectors: np.ndarray, first: int, end: int, leaf_rows: int) -> int:
        rows = vectors[self.order[first:end]]
        centre = rows.mean(axis=0)
        radius = float(np.sqrt(((rows - centre) ** 2).sum(axis=1).max()))
        at = len(self.nodes)
        self.nodes.append((centre, radius, first, end, -1, -1))
        if end - first > leaf_rows and radius:
            half = (end - first) // 2
            self.order[first:end] = self.order[first:end][np.argpartition(rows[:, np.ptp(rows, axis=0).argmax()], half)]
            self.nodes[at] = (centre, radius, first, end, self._build(vectors, first, first + half, leaf_rows), self._build(vectors, first + half, end, leaf_rows))
        return at


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Best ``k`` ids and scores for each query that reach its ``floor``; -inf where there are fewer."""
    tree = BallTree(vectors)
    ids, vectors = ids[tree.order], vectors[tree.order]
    norms = np.sqrt((queries**2).sum(axis=1))
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    best = np.full((len(queries), k), -np.inf)

    def bound(node: int, some: np.ndarray) -> np.ndarray:
        centre, radius = tree.nodes[node][:2]
        exact = queries[some] @ centre + norms[some] * radius
        return exact + 1e-9 * (1 + abs(exact) + norms[some] * (radius + np.sqrt(centre @ centre)))  # more than rounding can take away

    some = np.arange(len(queries))
    limits = bound(0, some)
    heap = [(-limits.max(initial=-np.inf), 0, some, limits)]
    while heap:
        _, node, some, limits = heapq.heappop(heap)
        open_ = limits >= np.maximum(floor[some], best[some, -1])
        some = some[open_]
        if not len(some):
            continue
        _, _, first, end, left, right = tree.nodes[node]
        if left >= 0:
            for child in (left, right):
                limits = bound(child, some)
                heapq.heappush(heap, (-limits.max(), child, some, limits))
            continue
        scores = queries[some] @ vectors[first:end].T
        scores[query_ids[some][:, None] == ids[None, first:end]] = -np.inf
        all_scores = np.concatenate((best[some], scores), axis=1)
        all_ids = np.concatenate((best_ids[some], np.broadcast_to(ids[first:end], scores.shape)), axis=1)
        top = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
        best[some], best_ids[some] = np.take_along_axis(all_scores, top, 1), np.take_along_axis(all_ids, top, 1)
    best[best < floor[:, None]] = -np.inf
    return best_ids, best


def _search_all(joined: DataFrame, k: int) -> DataFrame:
    """Search every row's shard for every row's block of queries."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples():
                query_ids, queries = _unpack(r.query_ids, r.queries, r.dim)
                floor = np.frombuffer(r.floor, "<f8") if r.floor is not None else np.full(len(query_ids), -np.inf)
                ids, scores = search(*_unpack(r.ids, r.vectors, r.dim), query_ids, queries, floor, k)
                found = scores > -np.inf
                yield pd.DataFrame({"query_id": np.repeat(query_ids, found.sum(axis=1)), "vec_id": ids[found], "score": scores[found].astype(np.int64)})

    return joined.select("dim", "query_ids", "queries", "floor", "ids", "vectors").mapInPandas(run, _FOUND)


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int, scale: float = 256.0) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best rows of ``vectors`` for each row of ``queries``.

    Both have ``id`` and ``vector``.
    """

    def ready(df: DataFrame) -> DataFrame:
        whole = df.select(F.col("id").cast("long"), F.col("vector").cast("array<double>"))
        bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        whole = whole.filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.coalesce(F.exists("vector", bad), F.lit(True)))
        return whole.select("id", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"), F.size("vector").alias("dim"))

    def dealt(df: DataFrame, key: str, rows: int) -> tuple[DataFrame, int]:
        n = max(1, -(-df.count() // rows))
        return stored(_pack(df.withColumn(key, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")), key), key), n

    shards, n_shards = dealt(ready(vectors), "shard", SHARD_ROWS)
    blocks, _ = dealt(ready(queries), "block", QUERY_ROWS)
    blocks = blocks.select("dim", "block", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.pmod("block", F.lit(n_shards)).alias("home"))

    first = stored(_search_all(blocks.withColumn("floor", F.lit(None).cast("binary")).join(shards.withColumnRenamed("shard", "home"), ["dim", "home"]), k), "first-shard")
    kth = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("score")).filter(F.col("n") >= k).select("query_id", "score")

    def with_floor(group: pd.DataFrame, floors: pd.DataFrame) -> pd.DataFrame:
        known = dict(zip(floors["query_id"], floors["score"]))
        for at, r in group.iterrows():
            group.at[at, "floor"] = np.array([known.get(i, -np.inf) for i in np.frombuffer(r["query_ids"], "<i8").tolist()], "<f8").tobytes()
        return group

    n_blocks = max(1, -(-queries.count() // QUERY_ROWS))
    floors = kth.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)).cast("int"))
    schema = "dim int, block int, query_ids binary, queries binary, home int, floor binary"
    blocks = blocks.withColumn("floor", F.lit(None).cast("binary")).groupBy("block").cogroup(floors.groupBy("block")).applyInPandas(with_floor, schema)
    others = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))).filter("shard != home")
    rest = _search_all(others.join(shards, ["dim", "shard"]), k)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = first.union(rest).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")
