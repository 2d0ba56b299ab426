"""Clusters against a plain version that computes every distance."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from murmur.llm import centroid_clusters


def plain_version(rows, k, rounds, size):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        own = [[v for _, v in kept if nearest(v)[1] == n] for n in range(len(centroids))]
        centroids = [[sum(x) // len(x) for x in zip(*vs)] if vs else c for vs, c in zip(own, centroids)]
    found = [(i, *nearest(v)) for i, v in kept]
    total, digest = sum(d for _, d, _ in found), [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, n, d, sum(e for _, e, m in found if m == n), total, digest[n]) for i, d, n in found]


def test_clusters_match_a_plain_version(spark):
    draw = random.Random(2)
    rows = [(i, [draw.gauss(i % 5, 0.4) for _ in range(8)]) for i in range(300)]
    rows += [(i, [0.5] * 8) for i in range(300, 400)]  # copies, as near to one centroid as to the next
    rows += [(7, [1.0] * 8), (7, [1.0] * 8), (7, [2.0] * 8), (None, [0.0] * 8), (None, [0.0] * 8)]
    odd = [(900, None), (901, []), (902, [1.0] * 7), (903, [1.0] * 7 + [None]), (904, [math.nan] * 8), (905, [math.inf] * 8), (906, [1.0] * 9)]
    vectors = spark.createDataFrame([(*r, "?") for r in rows + odd], "vec_id long, embedding array<double>, cluster string")
    names = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    for k, rounds in ((6, 3), (40, 1), (500, 0)):
        got = [tuple(r) for r in centroid_clusters.cluster_vectors(vectors, k, rounds, 8).select(*names).collect()]
        assert sorted(got, key=str) == sorted(plain_version(rows, k, rounds, 8), key=str)
    assert centroid_clusters.cluster_vectors(vectors.limit(0), size=8).count() == 0


def test_search_finds_the_nearest_of_many_centroids():
    draw = np.random.default_rng(3)
    for largest in (2, 40, centroid_clusters.LARGEST - 1):
        centroids, vectors = (draw.integers(-largest, largest, (n, 16)) for n in (300, 500))
        vectors[:50] = centroids[:50]
        number, distance = centroid_clusters.NearestCentroid(centroids).search(vectors)
        every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_every_vector_of_the_odd_tables_has_a_cluster(spark, odd_tables):
    usable = spark.read.parquet(f"{odd_tables}/embeddings.parquet").where("size(embedding) = 64 AND forall(embedding, x -> abs(x) < 1000)")
    assert centroid_clusters.clustered_embeddings(spark, odd_tables).count() == usable.count() > 0
