"""Clusters against plain distances over all pairs, on small made-up vectors."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from forkrank.llm import centroids


def plain(vectors: dict, ids: list, rounds: int):
    """The definition: exact Python integers, every pair compared."""
    places = [vectors[i] for i in ids]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(places))
    for _ in range(rounds):
        members: dict = {}
        for v in vectors.values():
            members.setdefault(nearest(v)[1], []).append(v)
        for k, rows in members.items():
            places[k] = [sum(x) // len(rows) for x in zip(*rows)]
    return {i: nearest(v) for i, v in vectors.items()}, places


@pytest.mark.parametrize("spread", [0.02, 1.0, 300.0])
def test_clusters_by_brute_force(spark, spread):
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(6, 8))
    floats = [(middles[i % 6] + spread * rng.normal(size=8)).tolist() for i in range(300)] + [[0.5] * 8] * 40 + [[-0.001] * 8]
    rows = [(i, v, "mine") for i, v in enumerate(floats)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0] * 7, "x"), (903, [float("nan")] * 8, "x"), (904, [float("inf")] * 8, "x"),
           (905, [None] * 8, "x"), (906, [1e30] * 8, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster string")
    found, places = centroids.cluster_vectors(table, centroids.grid(F.col("embedding"), 8), "vec_id", F.sha2(F.col("vec_id").cast("string"), 256), 12, 3)
    whole = {i: [math.floor(256 * x) for x in v] for i, v in enumerate(floats)}
    first = sorted(whole, key=lambda i: hashlib.sha256(str(i).encode()).hexdigest())[:12]
    expected, expected_places = plain(whole, first, 3)
    assert {r.vec_id: (r.distance, r.cluster) for r in found.collect()} == expected
    assert places.tolist() == expected_places
    for row in centroids.with_inertia(found, places).collect():
        assert row.cluster_inertia == sum(d for d, k in expected.values() if k == row.cluster)
        assert row.inertia == sum(d for d, _ in expected.values())
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, expected_places[row.cluster])).encode()).hexdigest()


def test_bounds_hold_and_rule_out_far_centroids():
    rng = np.random.default_rng(4)
    places = rng.integers(-3000, 3000, (16, 64))
    vectors = places[rng.integers(0, 16, 2000)] + rng.integers(-200, 200, (2000, 64))
    simplex = centroids.Simplex(places)
    apexes = simplex.apexes(centroids._squares(vectors, simplex.pivots).astype(float))
    best, distance, compared = centroids.nearest(vectors, apexes, places, simplex)
    every = centroids._squares(vectors, places)
    assert (best == every.argmin(1)).all() and (distance == every.min(1)).all()
    assert compared < 0.2 * every.size


def test_few_equal_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0]), (2, [0.5, 1.0]), (None, [9.0, 9.0])], "id long, v array<double>")
    found, places = centroids.cluster_vectors(table, centroids.grid(F.col("v"), 2), "id", F.col("id"), 40, 2)
    assert sorted((r.id or 0, r.cluster, r.distance) for r in found.collect()) == [(0, 3, 0), (1, 0, 0), (2, 0, 0), (2, 0, 0)]
    found, places = centroids.cluster_vectors(table.limit(0), centroids.grid(F.col("v"), 2), "id", F.col("id"))
    assert centroids.with_inertia(found, places).count() == 0
