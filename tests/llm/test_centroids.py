"""Centroid clustering against plain rounds that measure every distance; all vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wxarchive.llm import centroids


def plain_rounds(vectors, start, rounds):
    history = [start]
    for _ in range(rounds):
        cluster = centroids.squared_distances(vectors, history[-1]).argmin(1)
        means = [vectors[cluster == c].sum(0) // (cluster == c).sum() if (cluster == c).any() else old for c, old in enumerate(history[-1])]
        history.append(np.array(means))
    return np.array(history)


@pytest.mark.parametrize("seed", range(4))
def test_bounds_give_the_nearest_centroid_and_spare_work(seed):
    rng = np.random.default_rng(seed)
    middles = rng.integers(-500, 500, (6, 4))
    # Small whole numbers, so that many vectors lie equally near to two centroids.
    vectors = np.concatenate([middles[rng.integers(0, 6, 2_000)] + rng.integers(-90, 90, (2_000, 4)), rng.integers(0, 3, (500, 4))])
    history = plain_rounds(vectors, vectors[:6], 12)
    bounds, measured = None, 0
    for now in range(len(history)):
        bounds, failed = centroids.assign(vectors, bounds, history[: now + 1])
        assert (bounds.cluster == centroids.squared_distances(vectors, history[now]).argmin(1)).all()
        measured += failed.sum()
    assert measured < 0.8 * len(history) * len(vectors)


def clustered(spark, rows, **options):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string").repartition(3)
    vectors = centroids.whole_vectors(frame, "vec_id", "embedding", 2, 10)
    return centroids.cluster_vectors(vectors, F.col("vec_id"), **options).collect()


def test_jobs_equal_plain_rounds(spark):
    rng = np.random.default_rng(7)
    values = rng.normal(size=(300, 2)).astype(np.float32)
    whole = np.floor(values.astype(float) * 10).astype(int)
    history = plain_rounds(whole, whole[:5], 6)
    distances = centroids.squared_distances(whole, history[-1])
    cluster, distance = distances.argmin(1), distances.min(1)
    found = clustered(spark, [(i, v.tolist(), None) for i, v in enumerate(values)], clusters=5, rounds=6)
    assert sorted(r["vec_id"] for r in found) == list(range(300))
    for r in found:
        i = r["vec_id"]
        assert (r["cluster"], r["distance"], r["inertia"]) == (cluster[i], distance[i], distance.sum())
        assert r["cluster_inertia"] == distance[cluster == cluster[i]].sum()
        assert r["centroid"] == history[-1][cluster[i]].tolist()


def test_odd_rows(spark):
    nan = float("nan")
    unusable = [(1, None), (2, []), (3, [1.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [float("-inf"), 1.0]), (7, [1e30, 0.0])]
    usable = [(8, [0.0, 0.0]), (8, [0.0, 0.0]), (None, [-0.01, 5.0])]
    found = clustered(spark, [(*r, "x") for r in unusable + usable], clusters=2)
    assert sorted((r["vec_id"] or 0, r["distance"]) for r in found) == [(0, 0), (8, 0), (8, 0)]
    assert clustered(spark, [(1, None, None)]) == []
    # Fewer vectors than clusters.
    assert [tuple(r)[:3] for r in clustered(spark, [(1, [1.0, 2.0], None)])] == [(1, 0, 0)]
