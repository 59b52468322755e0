"""Centroid clustering of vectors in whole numbers, with Ptolemaic pivots.

Components become whole numbers, so every sum and distance is exact and a run gives the same clusters whatever
the partitions. Each vector keeps its distances to a few fixed pivots. For pivots p and q, Ptolemy's inequality
says that a vector x and a centroid c lie at least ``|d(x,p) d(c,q) - d(x,q) d(c,p)| / d(p,q)`` apart. These
bounds are rounded down; only centroids that they don't rule out are measured.
"""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage_table
from .common import read_table

SCALE, PIVOTS = 1024, 4
#: Components below this give squared distances that fit 64 bits; larger ones are computed as Python integers.
SMALL = 1 << 27
#: More than the relative error of the double-precision steps of a bound.
SLACK = 1e-12
LONGEST = np.iinfo(np.int64).max


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of the rows of ``a`` from ``b``, one vector or one for each row."""
    if max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)) >= SMALL:
        a, b = a.astype(object), b.astype(object)
    return np.square(a - b).sum(-1)


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distances of all vectors from each of a few points, in double precision."""
    return np.stack([np.sqrt(squared(vectors, p).astype(float)) for p in points], axis=1) if len(points) else np.empty((len(vectors), 0))


class Centroids:
    """Numbered centroids with their distances to the pivots; ``nearest`` assigns vectors to them."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self.centroids, self.apart = centroids, distances(centroids, pivots)
        between = distances(pivots, pivots)
        self.pairs = [(p, q, between[p, q]) for p, q in combinations(range(len(pivots)), 2) if between[p, q] > 0]

    def bounds(self, cached: np.ndarray) -> np.ndarray:
        """At most the squared distance of each vector from each centroid."""
        least = np.zeros((len(cached), len(self.centroids)))
        for p, q, base in self.pairs:
            one, other = cached[:, p, None] * self.apart[:, q], cached[:, q, None] * self.apart[:, p]
            np.maximum(least, (np.abs(one - other) - SLACK * (one + other)) / base, out=least)
        return np.square(least) * (1 - SLACK)

    def nearest(self, vectors: np.ndarray, cached: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and exact squared distance of each vector's nearest centroid; ties go to the smaller number."""
        bounds = self.bounds(cached)
        order = np.argsort(bounds, axis=1, kind="stable")
        number = order[:, 0].copy()
        best = squared(vectors, self.centroids[number])
        for rank in range(1, len(self.centroids)):
            other = order[:, rank]
            rows = np.flatnonzero(bounds[np.arange(len(other)), other] <= best.astype(float))
            found = squared(vectors[rows], self.centroids[other[rows]])
            closer = (found < best[rows]) | ((found == best[rows]) & (other[rows] < number[rows]))
            if found.dtype == object:
                best = best.astype(object)
            best[rows[closer]], number[rows[closer]] = found[closer], other[rows[closer]]
        return number, best


def _matrix(column: pa.Array, dtype) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def whole_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """``vec_id`` and ``vector``, the components times :data:`SCALE` rounded down, of every vector with exactly
    ``size`` components, none NULL or not finite."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kept = vectors.where((F.size(x) == size) & finite)
    return kept.select(F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * SCALE).cast("long")).alias("vector"))


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, seed: int = 3) -> DataFrame:
    """One row per kept vector: ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (its sums over the cluster and over all), ``centroid_sha256`` of the final centroid.

    Vectors that :func:`whole_vectors` leaves out take no part. The first centroids are the vectors whose ids, with
    ``seed``, have the smallest SHA-256. Each round assigns all vectors and moves every non-empty centroid to the
    mean, rounded down. Repeated rows weigh more; a row without id never starts a centroid, unless none has one.
    Fewer vectors than ``clusters`` give fewer centroids, none give no rows. Sums beyond 64 bits show as the largest
    64-bit number.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, size)
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(hashed.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        none = F.lit(None).cast("long")
        return whole.select("vec_id", none.cast("int").alias("cluster"), none.alias("distance"), none.alias("cluster_inertia"), none.alias("inertia"), F.lit("").alias("centroid_sha256"))
    centroids = np.array([r.vector for r in first], np.int64)
    pivots = centroids[:PIVOTS]

    def measured(batches):
        for batch in batches:
            cached = distances(_matrix(batch.column(1), np.int64), pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cached), pa.list_(pa.float64()))], ["vec_id", "vector", "pivots"])

    whole = stage_table(spark, whole.mapInArrow(measured, "vec_id long, vector array<long>, pivots array<double>"), "vectors")

    def moved(now: Centroids):
        """Sums of the vectors of each cluster, one row per task, cluster and component."""

        def add(batches):
            rows, totals = np.zeros(len(now.centroids), np.int64), np.zeros(now.centroids.shape, object)
            for batch in batches:
                found = _matrix(batch.column(1), np.int64)
                number, _ = now.nearest(found, _matrix(batch.column(2), float))
                for k in np.unique(number):
                    own = found[number == k]
                    rows[k] += len(own)
                    totals[k] += (own if np.abs(own).max() < SMALL else own.astype(object)).sum(0)
            k, at = np.nonzero(np.broadcast_to(rows[:, None], totals.shape))
            total = pa.array(totals[k, at].tolist(), pa.decimal128(38, 0)) if len(k) else pa.array([], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(at), pa.array(rows[k]), total], ["cluster", "place", "n", "total"])

        sums = whole.mapInArrow(add, "cluster long, place long, n long, total decimal(38,0)")
        return sums.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()

    for _ in range(rounds):
        now = Centroids(centroids, pivots)
        centroids = centroids.copy()
        for r in moved(now):
            centroids[r.cluster, r.place] = int(r.total) // r.n
    last = Centroids(centroids, pivots)

    def assigned(batches):
        for batch in batches:
            number, apart = last.nearest(_matrix(batch.column(1), np.int64), _matrix(batch.column(2), float))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(number.astype(np.int32)), pa.array(np.minimum(apart, LONGEST).astype(np.int64))], ["vec_id", "cluster", "distance"])

    placed = stage_table(spark, whole.select("vec_id", "vector", "pivots").mapInArrow(assigned, "vec_id long, cluster int, distance long"), "clusters")
    total = placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()
    inertia = {r.cluster: int(r.total) for r in total}
    texts = [",".join(map(str, c.tolist())).encode() for c in centroids]
    rows = [(k, min(LONGEST, inertia[k]), min(LONGEST, sum(inertia.values())), hashlib.sha256(texts[k]).hexdigest()) for k in sorted(inertia)]
    named = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Clusters of all embeddings."""
    return cluster_vectors(read_table(spark, location, "embeddings"))
