"""Clusters against whole-number arithmetic in plain Python."""

import hashlib
import random
from math import floor, inf, nan

import pytest

from wardflow.llm.clustering import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, pivots int"


def plain_clusters(vectors, clusters, rounds, size):
    kept = [(i, [floor(1024 * x) for x in v]) for i, v in vectors if v is not None and len(v) == size and all(x is not None and abs(x) < inf for x in v)]
    named = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in kept)
    centres = [v for _, v in named[:clusters]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min((apart(v, c), k) for k, c in enumerate(centres)) for _, v in kept]
    for _ in range(rounds):
        near = [k for _, k in assign()]
        for k in range(len(centres)):
            own = [v for (_, v), n in zip(kept, near) if n == k]
            if own:
                centres[k] = [sum(xs) // len(own) for xs in zip(*own)]
    final = assign()
    inertia = [sum(d for d, n in final if n == k) for k in range(len(centres))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, k, d, inertia[k], min(sum(inertia), 2**63 - 1), digest[k]) for (i, _), (d, k) in zip(kept, final))


def f32(x):
    """Multiples of 1/4096 are the same in single and double precision."""
    return round(x * 4096) / 4096


@pytest.mark.parametrize("scale", [1, 2**17])  # the larger one leaves what 64-bit sums hold
def test_clusters_equal_plain_arithmetic(spark, scale):
    draw = random.Random(5)
    centres = [[draw.uniform(-1, 1) for _ in range(6)] for _ in range(4)]
    vectors = [(k, [f32(x + draw.gauss(0, 0.3)) * scale for x in draw.choice(centres)]) for k in range(300)]
    vectors += [(400 + k, vectors[0][1]) for k in range(150)]  # a third of the rows are copies
    vectors += [(600, None), (601, [0.0] * 5), (602, [nan] + [0.0] * 5), (603, [inf] + [0.0] * 5), (604, [None] + [0.0] * 5), (605, []), vectors[7]]
    rows = spark.createDataFrame([(i, v, 1, "x", 2) for i, v in vectors], SCHEMA).repartition(5)
    found = cluster_vectors(rows, clusters=5, rounds=6, size=6)
    assert sorted(map(tuple, found.collect())) == plain_clusters(vectors, 5, 6, 6)


def test_few_equal_and_no_vectors(spark):
    make = lambda rows: spark.createDataFrame([(i, v, 1, "x", 2) for i, v in rows], SCHEMA)
    same = [(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [0.5, 0.5])]
    assert sorted(map(tuple, cluster_vectors(make(same), size=2).collect())) == plain_clusters(same, 8, 10, 2)
    empty = cluster_vectors(make(same), size=3)
    assert empty.collect() == [] and empty.schema.simpleString() == cluster_vectors(make(same), size=2).schema.simpleString()
