"""Clustering against a plain computation with Python's integers.  All vectors are made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from stellate.llm import clustering


def clusters_by_hand(rows, dims, clusters, rounds, scale):
    """(vec_id, cluster, distance) per usable row, and the final centroids."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centres = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if k in groups else c for k, c in enumerate(centres)]
    return [(i, nearest(v)[1], nearest(v)[0]) for i, v in kept], centres


@pytest.fixture(scope="module")
def embeddings():
    r = random.Random(5)
    rows = [(i, [r.gauss(i % 3, 0.4) for _ in range(64)]) for i in range(120)]
    rows += [(i, rows[7][1]) for i in range(200, 230)]  # copies
    rows += [(300, None), (301, []), (302, [0.0] * 63), (303, [None] + [0.0] * 63), (304, [math.nan] + [0.0] * 63),
             (305, [math.inf] * 64), (306, [0.0] * 64), (307, [-0.001] * 64), (308, [1000.0] * 64)]
    return rows


def test_clusters_equal_a_plain_computation(spark, embeddings, tmp_path):
    frame = spark.createDataFrame([(i, v, "x") for i, v in embeddings], "vec_id long, embedding array<double>, cluster string")
    frame.repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = clustering.clustered_embeddings(spark, str(tmp_path)).collect()
    expected, centres = clusters_by_hand(embeddings, 64, 16, 3, 64)
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in found) == sorted(expected)
    for r in found:
        assert r["cluster_inertia"] == sum(d for _, c, d in expected if c == r["cluster"])
        assert r["inertia"] == sum(d for *_, d in expected)
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centres[r["cluster"]])).encode()).hexdigest()


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [5, 5]), (1, [5, 5]), (None, [-3, 4])], "vec_id long, vector array<long>")
    assert sorted(r["distance"] for r in clustering.cluster_vectors(few, clusters=16, rounds=2).collect()) == [0, 0, 0]
    assert clustering.cluster_vectors(few.limit(0), clusters=16, rounds=2).count() == 0


@pytest.mark.parametrize("spread", [1, 3, 1 << 20])
def test_search_equals_all_distances(spread):
    """Small spreads give many equal distances, large ones try the rounding of the bounds."""
    r = np.random.default_rng(spread)
    vectors, centres = r.integers(-spread, spread + 1, (3000, 6)), r.integers(-spread, spread + 1, (90, 6))
    every = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
    owner, distance = clustering.Centroids(centres).nearest(vectors)
    assert (owner == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_components_too_large_for_exact_distances_are_refused(spark):
    large = spark.createDataFrame([(1, [1 << 40, 0])], "vec_id long, vector array<long>")
    with pytest.raises(Exception, match="too large for exact distances"):
        clustering.cluster_vectors(large, clusters=2, rounds=1).count()
