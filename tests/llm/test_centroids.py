"""Clustering against a plain Python version, on vectors made up for the tests."""

import hashlib
import math
import random

import numpy as np

from pulseboard.llm import centroids
from pulseboard.llm.scratch import Scratch

VECTORS = "vec_id long, embedding array<float>"


def brute_force(rows, count, rounds, scale, seed):
    kept = {k: [math.floor(scale * x) for x in v] for k, v in rows}
    order = sorted(kept, key=lambda k: hashlib.sha256(f"{seed}:{k}".encode()).hexdigest())
    centres = [kept[k] for k in order[:count]]

    def nearest(v):
        return min((sum((x - c) ** 2 for x, c in zip(v, centre)), k) for k, centre in enumerate(centres))

    for _ in range(rounds):
        members = {}
        for v in kept.values():
            members.setdefault(nearest(v)[1], []).append(v)
        for k, vectors in members.items():
            centres[k] = [sum(column) // len(vectors) for column in zip(*vectors)]
    found = {k: nearest(v) for k, v in kept.items()}
    total = {c: sum(d for d, k in found.values() if k == c) for _, c in found.values()}
    return {k: (c, d, total[c], sum(total.values()), centres[c]) for k, (d, c) in found.items()}


def test_clusters_equal_brute_force(spark):
    rng = random.Random(6)
    rows = [(k, [round(rng.gauss(k % 3, 0.5), 2) for _ in range(4)]) for k in range(200)]
    rows = [(k, spark_floats(v)) for k, v in rows]
    odd = [(900, None), (901, [1.0, 2.0]), (902, [1.0, None, 2.0, 3.0]), (903, [float("nan")] * 4),
           (904, [float("-inf")] * 4), (905, [])]
    for count in (5, 8):
        found = centroids.cluster_vectors(
            spark.createDataFrame(rows + odd, VECTORS), Scratch(spark, "test-clusters"), count,
            rounds=4, length=4).collect()
        assert {r.vec_id: tuple(r)[1:] for r in found} == brute_force(rows, count, 4, 1024, 3)


def spark_floats(values):
    """The values as 32-bit floats hold them."""
    return [float(np.float32(x)) for x in values]


def test_few_and_equal_vectors(spark):
    same = [(1, [0.5, -0.5], "a"), (1, [0.5, -0.5], "b"), (None, [0.5, -0.5], None)]
    table = spark.createDataFrame(same, VECTORS + ", cluster string")
    found = centroids.cluster_vectors(table, Scratch(spark, "test-same"), length=2).collect()
    assert [(r.cluster, r.distance, r.inertia) for r in found] == [(0, 0, 0)] * 3
    none = centroids.cluster_vectors(table.limit(0), Scratch(spark, "test-same"), length=2)
    assert none.count() == 0 and none.columns == list(found[0].asDict())
