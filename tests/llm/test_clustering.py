"""Clustering against a version that compares every vector with every centroid."""

import hashlib

import numpy as np

from depotflow.llm import clustering
from depotflow.llm.jobs import clustered_vectors


def plain_clusters(vectors, k, rounds, scale=64):
    points = {i: [int(np.floor(scale * x)) for x in v] for i, v in vectors}
    centroids = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for p in points.values():
            groups.setdefault(nearest(p)[1], []).append(p)
        centroids = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centroids)]
    return {i: nearest(p)[::-1] for i, p in points.items()}, centroids


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    grid = rng.integers(-3, 4, (400, 4)) / 2  # coarse, so that many distances are equal
    near = np.repeat(rng.normal(scale=3, size=(9, 4)), 60, axis=0) + rng.normal(scale=0.2, size=(540, 4))
    for x, k in ((grid, 7), (near, 12), (np.vstack([grid, near]), 30), (grid[:3], 5), (np.ones((20, 4)), 4)):
        rows = [*enumerate(x.tolist())]
        frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
        for rounds in (0, 3):
            found, centroids = clustering.cluster_vectors(frame, n_clusters=k, rounds=rounds, dims=4)
            want, means = plain_clusters(rows, k, rounds)
            assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == want
            assert centroids.tolist() == means


def test_search_skips_distances(monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.integers(-40_000, 40_000, (64, 2))
    points = np.repeat(centres, 50, axis=0) + rng.integers(-20, 20, (3200, 2))
    done = []
    count = clustering.squared_distances
    monkeypatch.setattr(clustering, "squared_distances", lambda p, c: done.append(len(p)) or count(p, c))
    start = np.zeros(len(points), int)
    found = clustering.assign(points, start, start + 1, start + np.inf, start * 0.0, clustering.Centroids(centres))
    assert (found[0] == np.repeat(np.arange(64), 50)).all() and sum(done) < len(points) * 40
    done.clear()
    again = clustering.assign(points, *found, clustering.Centroids(centres + 1, np.full(64, 2 ** 0.5)))
    assert (again[0] == found[0]).all() and sum(done) == 0


def test_odd_vectors_are_left_out(spark, scratch):
    odd = [(1, None), (2, []), (3, [1.0] * 63), (4, [None] * 64), (5, [float("nan")] * 64), (6, [float("inf")] * 64), (7, [1e30] * 64)]
    good = [(None, [0.5] * 64), (8, [0.5] * 64), (8, [0.5] * 64), (9, [-0.25] * 64)]
    frame = spark.createDataFrame([(i, v, "x", 1) for i, v in [*odd, *good]], "vec_id long, embedding array<double>, cluster string, point long")
    frame.write.parquet(f"{scratch}/a/embeddings.parquet")
    rows = clustered_vectors(spark, f"{scratch}/a").collect()
    assert sorted((r.vec_id or 0, r.distance, r.inertia) for r in rows) == [(0, 0, 0), (8, 0, 0), (8, 0, 0), (9, 0, 0)]
    digests = {hashlib.sha256(",".join([str(n)] * 64).encode()).hexdigest() for n in (32, -16)}
    assert {r.centroid_sha256 for r in rows} == digests
    frame.filter("vec_id < 8").write.parquet(f"{scratch}/b/embeddings.parquet")
    assert clustered_vectors(spark, f"{scratch}/b").count() == 0
