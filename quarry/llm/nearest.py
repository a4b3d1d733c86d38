"""Nearest neighbours by inner product, with a vantage-point tree for each shard of vectors.

A tree splits vectors by their distance to a vantage point. A search enters the nearer side first and
the other only if the triangle inequality leaves room for a closer vector there; ``factor`` relaxes
that test: at 1 the search is exact, above 1 it skips sides that are unlikely to help.

Inner products obey no triangle inequality. Each vector therefore gets one more component that brings
all of them to the length of the longest; the distance then orders them as the inner product does.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read, stored
from quarry.session import ship_package

_LEAF = 256


class VantageTree:
    """A tree over the rows of ``points``, which all have the same length."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= _LEAF:
            return rows
        # the point farthest from the first one stands at the edge, which parts the rest best
        first = np.linalg.norm(self.points[rows] - self.points[rows[0]], axis=1)
        vantage = self.points[rows[first.argmax()]]
        away = np.linalg.norm(self.points[rows] - vantage, axis=1)
        middle = np.median(away)
        inside = away <= middle
        if inside.all():  # many equal vectors: half of them make a side as good as any
            inside = np.arange(len(rows)) < len(rows) // 2
        return vantage, (away[inside].min(), away[inside].max()), (away[~inside].min(), away[~inside].max()), \
            self._build(rows[inside]), self._build(rows[~inside])


class _Nearest:
    """The best ``k`` candidates of each query so far: highest score, then smallest id."""

    def __init__(self, queries: np.ndarray, own: np.ndarray, k: int):
        self.queries, self.own, self.k = queries, own, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def offer(self, rows: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        scores = np.round(self.queries[rows] @ vectors.T, 12)
        scores[self.own[rows][:, None] == ids] = -np.inf
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        best = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)


def search_tree(tree: VantageTree, vectors: np.ndarray, ids: np.ndarray, lifted: np.ndarray, best: _Nearest,
                length: float, factor: float) -> None:
    """Offer ``best`` every vector of ``tree`` that may be among the nearest of a query.

    ``lifted`` holds the queries with a last component of 0. The squared distance of a query to a vector
    is its own squared length plus ``length`` squared, less twice their inner product.
    """
    squares = (lifted ** 2).sum(axis=1) + length ** 2

    def visit(node, rows: np.ndarray) -> None:
        if not len(rows):
            return
        if isinstance(node, np.ndarray):
            best.offer(rows, vectors[node], ids[node])
            return
        vantage, near_range, far_range, inside, outside = node
        away = np.linalg.norm(lifted[rows] - vantage, axis=1)
        nearer_in = away <= (near_range[1] + far_range[0]) / 2
        visit(inside, rows[nearer_in])
        visit(outside, rows[~nearer_in])
        # what the k-th best so far leaves room for
        reach = np.sqrt(np.maximum(squares[rows] - 2 * best.scores[rows, -1], 0)) + 1e-9
        for child, (low, high), late in ((inside, near_range, ~nearer_in), (outside, far_range, nearer_in)):
            gap = np.maximum(np.maximum(low - away, away - high), 0)
            visit(child, rows[late & (factor * gap <= reach)])

    visit(tree.root, np.arange(len(lifted)))


def nearest_neighbours(vectors: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20,
                       factor: float = 1.0, shard_rows: int = 16384, query_rows: int = 4096) -> DataFrame:
    """``(query_id, rank, id, score)``: for each row where ``is_query`` holds, the ``k`` others with the
    largest inner product, ties to the smaller id; fewer if there are no more.

    Null and all-zero vectors, and those with a null or non-finite component or another number of
    components than most, take no part; of rows that repeat an id, one does. Shards hold about ``shard_rows`` vectors; queries visit every
    shard in blocks of about ``query_rows``, each pair of shard and block a task of its own.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))
    usable = usable.groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.min(v.cast("array<double>")).alias("vector"), F.max(is_query).alias("query"))
    usable = stored(usable, "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    sizes = usable.groupBy(F.size("vector").alias("size")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("query").cast("long")).alias("queries"), F.max(square).alias("square"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    width, n, queries, longest = tuple(most) if most else (0, 0, 0, 0.0)
    shards, blocks, length = -(-n // shard_rows) or 1, -(-(queries or 0) // query_rows) or 1, float(np.sqrt(longest)) * (1 + 1e-12)
    usable = usable.where(F.size("vector") == width)

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def search(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(candidates) or not len(asked):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        points, ids = np.stack(candidates["vector"]).astype(float), candidates["id"].to_numpy()
        queries, own = np.stack(asked["vector"]).astype(float), asked["id"].to_numpy()
        rest = np.sqrt(np.maximum(length ** 2 - (points ** 2).sum(axis=1), 0))
        best = _Nearest(queries, own, k)
        search_tree(VantageTree(np.column_stack([points, rest])), points, ids, np.column_stack([queries, np.zeros(len(queries))]),
                    best, length, factor)
        row, rank = np.nonzero(best.scores > -np.inf)
        found = best.ids[row, rank]
        order = np.argsort(ids, kind="stable")
        place = order[np.searchsorted(ids, found, sorter=order)]
        # the score itself is summed in one order for all pairs, so equal vectors score equally
        scores = np.einsum("ij,ij->i", queries[row], points[place])
        return pd.DataFrame({"query_id": own[row], "id": found, "score": scores})

    found = dealt(usable, "shard", shards, "block", blocks).groupBy("shard", "block").cogroup(
        dealt(usable.where("query"), "block", blocks, "shard", shards).groupBy("shard", "block")).applyInPandas(
        search, "query_id long, id long, score double")
    nearest = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "id", "score"))), 1, k)
    best = found.groupBy("query_id").agg(nearest.alias("best")).select("query_id", F.posexplode("best").alias("rank", "b"))
    return best.select("query_id", (F.col("rank") + 1).alias("rank"), "b.id", "b.score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    found = nearest_neighbours(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
