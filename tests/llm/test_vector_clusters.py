"""Clusters against a plain version on the integers, with vectors made up here."""

import hashlib

import numpy as np
import pytest

from matchcast.llm.vector_clusters import cluster_vectors, dots, pack, unpack


def plain(vectors, k, rounds=5, seed=2):
    x = {i: np.floor(np.array(v, float) * 256).astype(int) for i, v in vectors}
    start = sorted(x, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]
    centroids = [x[i] for i in start]

    def nearest(v):
        far = [int(((v - c) ** 2).sum()) for c in centroids]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        groups = {}
        for v in x.values():
            groups.setdefault(nearest(v)[0], []).append(v)
        centroids = [np.sum(groups[i], 0) // len(groups[i]) if i in groups else c for i, c in enumerate(centroids)]
    return {i: nearest(v) for i, v in x.items()}, centroids


def test_planes_hold_the_numbers():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-500, 500, (7, 64)), rng.integers(-40, 40, (3, 64))
    left, right = pack(a, 10), pack(b, 8)
    assert (unpack(left) == a).all() and (dots(left[:, None], right) == a @ b.T).all()


@pytest.mark.parametrize("k", [1, 7, 400])
def test_clusters_match_the_plain_version(spark, k):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(9, 64)) / 8
    usable = [(i, (centres[i % 9] + rng.normal(size=64) * 0.05 * (i % 2)).astype(np.float32).tolist()) for i in range(300)]
    usable.append((300, [90000.0, -3.5] + [0.0] * 62))
    odd = [(400, None), (401, [1.0] * 63), (402, [float("nan")] * 64), (403, [None] * 64), (404, [float("inf")] * 64),
           (405, [1e30] * 64), (406, [])]
    rows = [(i, v, "x", 1) for i, v in usable + odd]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, cluster string, n int").repartition(3)
    expected, centroids = plain(usable, k)
    found = cluster_vectors(vectors, k=k).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected and len(found) == len(usable)
    for r in found:
        assert r.centroid == centroids[r.cluster].tolist()
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)
        assert r.inertia == sum(d for _, d in expected.values())
    assert cluster_vectors(vectors.limit(0)).count() == 0
    repeated = cluster_vectors(vectors.union(vectors), k=3).collect()
    assert len(repeated) == 2 * len(usable)
