"""Clusters of vectors against a search of all centroids in Python's whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from riskloom.llm import clusters


@pytest.mark.parametrize("spread", [1, 50, clusters.LARGEST])
def test_nearest_centroid(spread):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (500, 6))
    centroids = np.concatenate([rng.integers(-spread, spread + 1, (20, 6)), vectors[:3], vectors[:3]])
    all_distances = ((vectors[:, None] - centroids) ** 2).sum(2)
    number, distance = clusters.nearest(vectors, centroids)
    assert (number == all_distances.argmin(1)).all() and (distance == all_distances.min(1)).all()


def _brute_force(rows, settings):
    kept = [(i, [math.floor(settings.scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == settings.components and all(x is not None and math.isfinite(x) for x in v)]
    drawn = sorted(kept, key=lambda r: hashlib.sha256(f"{settings.seed}:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in drawn[:settings.clusters]]

    def assigned():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(settings.rounds):
        found = assigned()
        for n in range(len(centroids)):
            mine = [v for (_, v), (_, m) in zip(kept, found) if m == n]
            if mine:
                centroids[n] = [sum(column) // len(mine) for column in zip(*mine)]
    found = assigned()
    return {(i, n, d, sum(e for e, m in found if m == n), sum(e for e, _ in found),
             hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()) for (i, _), (d, n) in zip(kept, found)}


def test_clusters(spark):
    rng = np.random.default_rng(5)
    settings = clusters.Settings(clusters=5, rounds=4, components=4)
    rows = [(i, [float(x) for x in rng.normal(i % 3, 0.4, 4)]) for i in range(120)]
    rows += [(200 + i, [0.25, -0.5, 0.125, 1.0]) for i in range(60)]
    rows += [(300, None), (301, []), (302, [1.0] * 3), (303, [1.0, None, 1.0, 1.0]), (304, [float("nan")] * 4),
             (305, [1.0, float("-inf"), 1.0, 1.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, scaled string")
    found = clusters.clustered(table.repartition(3), settings).collect()
    assert {tuple(r) for r in found} == _brute_force(rows, settings) and len(found) == 180


def test_few_and_extreme_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert clusters.clustered(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, [1e30] * 64), (None, [-1e30] * 64), (1, [1e30] * 64)]
    found = clusters.clustered(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r["distance"] for r in found) == [0, 0, 0]
