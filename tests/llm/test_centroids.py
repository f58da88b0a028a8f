"""Clusters of vectors against a plain comparison with every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from shopflow.llm import centroids


def brute(rows, count, size, rounds, salt):
    """Ids, and the clusters, distances and centroids after ``rounds``, by comparing everything."""
    kept = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"{salt}{r[0]}".encode()).hexdigest(), r[1]))[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        mine = [nearest(v)[1] for _, v in kept]
        for k in set(mine):
            own = [v for (_, v), m in zip(kept, mine) if m == k]
            centres[k] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centres


def test_search_equals_all_distances():
    rng = np.random.default_rng(3)
    for spread in (1, 40, centroids.LARGEST):
        vectors, centres = (rng.integers(-spread, spread + 1, (n, 6)) for n in (500, 30))
        distances = ((vectors[:, None] - centres) ** 2).sum(2)
        number, best = centroids.nearest(vectors, centres)
        assert (number == distances.argmin(1)).all() and (best == distances.min(1)).all()


def test_clusters_equal_a_plain_run(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(i % 4, 0.6, 3).astype("float32").tolist(), "x") for i in range(300)]
    rows += [(300, None, "x"), (301, [1.0, 2.0], "x"), (302, [1.0, None, 2.0], "x"), (303, [float("nan"), 0.0, 0.0], None),
             (304, [float("inf"), 0.0, 0.0], None), (5, rows[5][1], "again"), (5, rows[5][1], "again"), (305, [], "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string").repartition(5)
    found = centroids.fit(vectors, 7, 3, 4, salt="a:")
    wanted, centres = brute([r[:2] for r in rows], 7, 3, 4, "a:")
    assert found.tolist() == centres
    assert sorted(map(tuple, centroids.assign(vectors, found).collect())) == wanted


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(1, [0.5, 1.0]), (2, [3.0, 4.0])], schema)
    assert sorted(r["distance"] for r in centroids.assign(few, centroids.fit(few, 9, 2, 3)).collect()) == [0, 0]
    empty = spark.createDataFrame([], schema)
    assert centroids.assign(empty, centroids.fit(empty, 9, 2, 3)).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_on_landed_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "embedding").collect()]
    wanted, centres = brute(rows, 40, 64, 5, "2:")
    found = centroids.embedding_clusters(spark, path).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in found) == wanted
    inertia = [sum(d for _, k, d in wanted if k == c) for c in range(len(centres))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    assert all((r["cluster_inertia"], r["inertia"], r["centroid_sha256"])
               == (inertia[r["cluster"]], sum(inertia), digests[r["cluster"]]) for r in found)
