"""Clusters against a comparison of all vectors with all centroids."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from pricefence.llm import clusters


def plain_clusters(vectors, k, rounds):
    """(cluster, distance) by id, with Python's whole numbers."""
    kept = {i: [int(np.floor(float(x) * 256)) for x in v] for i, v in vectors
            if v is not None and len(v) == 4 and all(x is not None and np.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:k]]
    for turn in range(rounds + 1):
        found = {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for i, v in kept.items()}
        if turn < rounds:
            members = [[kept[i] for i in found if found[i][1] == j] for j in range(len(centroids))]
            centroids = [[sum(column) // len(m) for column in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return {i: (j, d) for i, (d, j) in found.items()}, centroids


@pytest.mark.parametrize("n, k", [(700, 12), (3, 12)])
def test_clusters_equal_plain_ones(spark, n, k):
    draw = np.random.default_rng(n)
    # few different values give ties, empty clusters and repeated vectors
    vectors = [(i, [float(x) for x in draw.choice([-1.5, 0.0, 0.3, 2.0, 7.25], 4) + draw.choice([0, 0, 0.01])]) for i in range(n)]
    vectors += [(n, None), (n + 1, []), (n + 2, [1.0, None, 1.0, 1.0]), (n + 3, [float("nan")] * 4), (n + 4, [float("inf")] * 4), (n + 5, [1.0] * 5)]
    table = spark.createDataFrame([(i, v, 1) for i, v in vectors], "vec_id long, embedding array<float>, key int")
    found, centroids = clusters.cluster_vectors(table, size=4, clusters=k, sample=50)
    single = [(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in vectors]
    expected, last = plain_clusters(single, k, 5)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == expected and centroids.tolist() == last


def test_no_vector_at_all(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert clusters.cluster_vectors(table)[0].count() == 0


def test_query_sums_add_up(spark, data_dir):
    rows = clusters.embedding_clusters(spark, f"{data_dir}/odd").collect()
    assert len({r.inertia for r in rows}) == 1 and sum(r.distance for r in rows) == rows[0].inertia
    assert all(sum(r.distance for r in rows if r.cluster == c) == s for c, s in {(r.cluster, r.cluster_inertia) for r in rows})
