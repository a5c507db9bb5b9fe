"""Approximate nearest neighbours by inner product, with a vantage-point tree per shard.

Inner products do not obey the triangle inequality.  So every vector gets one more coordinate
that brings all of them to the length of the longest, and queries get a zero there: the nearest
vector by distance is then the one with the largest inner product.  A subtree is skipped when the triangle
inequality, with the current search radius scaled by `factor`, rules it out; factor 1 is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 4_096
LEAF_VECTORS = 256
EXACT_PAIRS = 32_768
ROUNDING = 1e-13


class VantageTree:
    """A tree over rows of `points`: each inner node splits its rows by their distance to one of them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.vectors = ids, vectors
        rest = np.maximum(longest**2 - (vectors**2).sum(axis=1), 0)
        self.points = np.concatenate([vectors, np.sqrt(rest)[:, None]], axis=1)
        self.longest = longest
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF_VECTORS:
            return rows
        # The row farthest from the first one lies at the edge, where distances spread most.
        far = rows[np.argmax(((self.points[rows] - self.points[rows[0]]) ** 2).sum(axis=1))]
        distance = np.sqrt(((self.points[rows] - self.points[far]) ** 2).sum(axis=1))
        order = np.argsort(distance, kind="stable")
        half = len(rows) // 2
        near, beyond = order[:half], order[half:]
        bounds = [(distance[part].min(), distance[part].max()) for part in (near, beyond)]
        return far, bounds, (self._build(rows[near]), self._build(rows[beyond]))

    def _candidates(self, rough: np.ndarray, queries: np.ndarray, rows: np.ndarray, k: int,
                    least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of the rows that can be among the k best of each query, padded with -1 and -inf.

        The products are summed in one fixed order.  A matrix product may round equal vectors differently, and they would no
        longer tie.
        """
        if len(rows) > k and np.isneginf(least).any():
            least = np.maximum(least, np.partition(rough, -k, axis=1)[:, -k])
        margin = ROUNDING * ((queries**2).sum(axis=1) + self.longest**2)
        query, row = np.nonzero((rough >= (least - margin)[:, None]) & ~np.isneginf(rough))
        count = np.bincount(query, minlength=len(queries))
        place = np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count)
        ids = np.full((len(queries), count.max(initial=0)), -1, dtype=np.int64)
        ids[query, place] = self.ids[rows[row]]
        exact = np.full(ids.shape, -np.inf)
        for start in range(0, len(query), EXACT_PAIRS):
            part = slice(start, start + EXACT_PAIRS)
            exact[query[part], place[part]] = (queries[query[part]] * self.vectors[rows[row[part]]]).sum(axis=1)
        return ids, exact

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the k best rows for each query, best first, ties to the smaller id.

        Missing ones have id -1 and product -inf.  A query does not find its own id.
        """
        best = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), -1, dtype=np.int64)
        squares = (queries**2).sum(axis=1) + self.longest**2
        slack = np.sqrt(ROUNDING) * self.longest

        def scan(rows: np.ndarray, active: np.ndarray) -> None:
            scores = queries[active] @ self.vectors[rows].T
            scores[query_ids[active][:, None] == self.ids[rows]] = -np.inf
            # Most leaves hold nothing for most queries; only the others are sorted.
            better = (scores >= (best[active, -1] - ROUNDING * squares[active])[:, None]).any(axis=1)
            active = active[better]
            ids, scores = self._candidates(scores[better], queries[active], rows, k, best[active, -1])
            scores = np.concatenate([best[active], scores], axis=1)
            ids = np.concatenate([found[active], ids], axis=1)
            order = np.lexsort((ids, -scores), axis=1)[:, :k]
            best[active] = np.take_along_axis(scores, order, axis=1)
            found[active] = np.where(np.isneginf(best[active]), -1, np.take_along_axis(ids, order, axis=1))

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                return scan(node, active)
            vantage, bounds, children = node
            distance = np.sqrt(np.maximum(squares[active] - 2 * queries[active] @ self.vectors[vantage], 0))
            gaps = np.stack([np.maximum(np.maximum(low - distance, distance - high), 0) for low, high in bounds])
            middle = (bounds[0][1] + bounds[1][0]) / 2
            first = (distance > middle).astype(int)
            for turn in (0, 1):
                for side in (0, 1):
                    mine = first == side if turn == 0 else first != side
                    radius = np.sqrt(np.maximum(squares[active] - 2 * best[active, -1], 0))
                    visit(children[side], active[mine & (gaps[side] <= factor * radius + slack)])

        visit(self.root, np.arange(len(queries)))
        return found, best


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding is there, is not zero and has only finite numbers."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0)
                         & F.col("vec_id").isNotNull()).select("vec_id", "embedding")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0) -> DataFrame:
    """The k vectors with the largest inner product for every query: (query_id, rank, vec_id, score).

    `vectors` and `queries` have vec_id and embedding; a query does not find its own vec_id.
    Vectors that are null, zero or not finite take no part, and rows that repeat a vec_id count once.  Every shard holds about SHARD_VECTORS vectors and every
    block BLOCK_QUERIES queries, so memory does not grow with either table.  Factors below 1 search less;
    they may miss some neighbours, and smaller ids among equal vectors.
    """
    vectors, queries = usable(vectors), usable(queries)
    size = vectors.agg(F.count("*").alias("n"), F.max(F.aggregate(
        "embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("square")).first()
    shards = max(1, -(-size["n"] // SHARD_VECTORS))
    longest = float(np.sqrt(size["square"] or 0.0)) * (1 + 1e-12)
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def search(key: tuple, own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if own.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "found": []}, dtype=object)
        matrix = lambda rows: np.array(rows["embedding"].tolist(), dtype=np.float64)
        own, asked = own.drop_duplicates("vec_id").sort_values("vec_id"), asked.drop_duplicates("vec_id")
        tree = VantageTree(own["vec_id"].to_numpy(), matrix(own), longest)
        ids, scores = tree.search(asked["vec_id"].to_numpy(), matrix(asked), k, factor)
        return pd.DataFrame({"query_id": asked["vec_id"], "found": [
            [{"score": s, "vec_id": i} for i, s in zip(row.tolist(), score.tolist()) if i >= 0]
            for row, score in zip(ids, scores)]})

    sharded = vectors.withColumn("shard", part(shards)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = queries.withColumn("block", part(blocks)).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    found = sharded.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
        search, "query_id long, found array<struct<score: double, vec_id: long>>")
    best_first = lambda a, b: (F.when(a.score > b.score, -1).when(a.score < b.score, 1)
                               .when(a.vec_id < b.vec_id, -1).when(a.vec_id > b.vec_id, 1).otherwise(0))
    merged = found.groupBy("query_id").agg(F.flatten(F.collect_list("found")).alias("found"))
    top = F.slice(F.array_sort("found", best_first), 1, k)
    return merged.select("query_id", F.posexplode(top).alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")
