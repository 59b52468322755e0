"""Approximate nearest neighbours by largest inner product, with one vantage-point tree per shard.

An extra coordinate gives all vectors the length of the longest one; the largest inner product with a
query is then the smallest distance from it, so the triangle inequality holds. A tree splits its vectors
at the median distance from a vantage point. A query skips a side if its distance from the border, times
``relax``, exceeds its current k-th distance: ``relax`` 1 gives exact results, more skips more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table

SHARD_ROWS, BLOCK_ROWS, LEAF_ROWS = 4096, 4096, 192


class VantageTree:
    """Vectors of one shard; ``search`` answers a block of queries together."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.vectors = ids, vectors
        extra = np.sqrt(np.maximum(longest**2 - np.einsum("nd,nd->n", vectors, vectors), 0))
        self.points, self.longest = np.c_[vectors, extra], longest
        self.root = self._split(np.arange(len(ids)))

    def _split(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        vantage = self.points[rows[len(rows) // 2]]
        far = np.sqrt(np.square(self.points[rows] - vantage).sum(1))
        border = float(np.median(far))
        inside = far <= border
        if inside.all():  # half of the vectors or more lie at the border: some of these go outside, nothing nearer
            inside[np.argsort(far, kind="stable")[len(rows) // 2 :]] = False
        return vantage, border, self._split(rows[inside]), self._split(rows[~inside])

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best per query, best first, padded with -inf."""
        n = len(queries)
        ids, scores = np.full((n, k), np.iinfo(np.int64).max), np.full((n, k), -np.inf)
        points = np.c_[queries, np.zeros(n)]
        squares = np.einsum("nd,nd->n", queries, queries) + self.longest**2

        def visit(node, q: np.ndarray) -> None:
            if not len(q):
                return
            if isinstance(node, np.ndarray):
                # einsum adds up each pair in the same order, so that equal vectors tie exactly
                found = np.einsum("qd,nd->qn", queries[q], self.vectors[node])
                found[own[q][:, None] == self.ids[node]] = -np.inf
                all_ids = np.c_[ids[q], np.broadcast_to(self.ids[node], found.shape)]
                all_scores = np.c_[scores[q], found]
                best = np.lexsort((all_ids, -all_scores), axis=-1)[:, :k]
                ids[q], scores[q] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_scores, best, 1)
                return
            vantage, border, inner, outer = node
            far = np.sqrt(np.square(points[q] - vantage).sum(1))
            within = far <= border
            visit(inner, q[within])
            visit(outer, q[~within])
            reach = np.sqrt(np.maximum(squares[q] - 2 * scores[q, -1], 0)) + 1e-9
            other = np.abs(far - border) * relax <= reach
            visit(outer, q[within & other])
            visit(inner, q[~within & other])

        visit(self.root, np.arange(n))
        return ids, scores


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, relax: float = 1.0) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each of ``queries``.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score`` in double precision; ties go to the smaller ``vec_id``. A query never finds its own id.
    NULL or zero vectors, those with NULL or non-finite components, and those of another length than
    most take no part, nor do rows without id. Repeated rows of ``vectors`` are separate candidates;
    a query id counts once. Every shard answers every block of queries, with groups of bounded size.
    """
    spark = vectors.sparkSession
    value = F.col("embedding").cast("array<double>")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = lambda df: df.select(F.col("vec_id").cast("long"), value.alias("embedding")).where("vec_id is not null and embedding is not null").where(~bad & F.exists("embedding", lambda x: x != 0))
    norm = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)
    kinds = usable(vectors).groupBy(F.size("embedding").alias("width")).agg(F.count("*").alias("n"), F.max(norm).alias("norm"))
    shape = kinds.orderBy(F.desc("n"), "width").first()
    out = "query_id long, rank int, vec_id long, score double"
    if shape is None:
        return spark.createDataFrame([], out)
    width, longest = shape["width"], float(np.sqrt(shape["norm"]))
    asked = usable(queries).where(F.size("embedding") == width).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    shards, blocks = -(-shape["n"] // SHARD_ROWS), -(-max(1, asked.count()) // BLOCK_ROWS)
    spread = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    mine = lambda n, name: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(name)
    stored = usable(vectors).where(F.size("embedding") == width).select("*", mine(shards, "shard"), spread(blocks, "block"))
    asked = asked.select("*", mine(blocks, "block"), spread(shards, "shard"))

    def answer(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        tree = VantageTree(left["vec_id"].to_numpy(), np.stack(left["embedding"].to_numpy()), longest)
        own = right["vec_id"].to_numpy()
        ids, scores = tree.search(own, np.stack(right["embedding"].to_numpy()), k, relax)
        found = np.isfinite(scores)
        return pd.DataFrame({"query_id": np.broadcast_to(own[:, None], ids.shape)[found], "vec_id": ids[found], "score": scores[found]})

    keys = ["shard", "block"]
    found = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(answer, "query_id long, vec_id long, score double")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, location: str, k: int = 20, relax: float = 1.25) -> DataFrame:
    """Neighbours of every twentieth stored vector (``vec_id`` divisible by 20) among all others."""
    vectors = read_table(spark, location, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k, relax)
