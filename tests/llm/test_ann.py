"""Neighbour search against brute force; all vectors are made up."""

from __future__ import annotations

import numpy as np

from wxarchive.llm import ann

SCHEMA = "vec_id long, embedding array<float>, score double"


def brute_force(vectors, queries, k):
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids], float)
    result = {}
    for q in queries:
        scores = matrix @ np.array(vectors[q], float)
        order = [j for j in np.lexsort([ids, -scores]) if ids[j] != q][:k]
        result[q] = [(int(ids[j]), float(scores[j])) for j in order]
    return result


def search(spark, rows, k=20):
    from pyspark.sql import functions as F

    frame = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in ann.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def test_recall_of_learned_partitions(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(10, 32))
    matrix = (centres[rng.integers(0, 10, 4000)] + 1.5 * rng.normal(size=(4000, 32))).astype(np.float32)
    found = search(spark, [(i, v, None) for i, v in enumerate(matrix.tolist())])
    truth = brute_force(dict(enumerate(matrix.tolist())), range(0, 4000, 20), 20)
    assert found.keys() == truth.keys() and all(len(v) == 20 for v in found.values())
    hits = [len({i for i, _ in found[q]} & {i for i, _ in truth[q]}) / 20 for q in truth]
    assert np.mean(hits) >= 0.9


def test_ties_odd_vectors_and_repeated_rows_match_brute_force(spark):
    good = {i: [float(i % 3 + 1), float(i % 2)] for i in range(0, 90)}
    odd = [(200, None), (220, [0.0, 0.0]), (201, [float("nan"), 1.0]), (240, [float("inf"), 1.0]), (202, [None, 1.0]), (203, []), (204, [1.0]), (None, [1.0, 1.0])]
    rows = [(i, v, 0.5) for i, v in [*good.items(), *odd, (7, good[7]), (20, good[20])]]
    assert search(spark, rows) == brute_force(good, range(0, 90, 20), 20)


def test_groups_stay_bounded_and_every_pair_meets_once(spark, monkeypatch):
    monkeypatch.setattr(ann, "BLOCK", 50)
    monkeypatch.setattr(ann, "QUERY_BLOCK", 20)
    visits = spark.range(200).selectExpr("id AS query", "array(1.0D) AS asked", "0 AS part")
    placed = spark.range(300).selectExpr("id AS near", "array(1.0D) AS e", "0 AS part")
    queries, candidates = ann._in_blocks(visits, placed)
    keys = ["part", "block", "turn"]
    assert max(r["count"] for r in queries.groupBy(*keys).count().collect()) <= 2 * 20
    assert max(r["count"] for r in candidates.groupBy(*keys).count().collect()) <= 2 * 50
    met = queries.join(candidates, keys).select("query", "near")
    assert met.count() == met.distinct().count() == 200 * 300
    good = {i: [float(i % 7 + 1), float(i % 5)] for i in range(1200)}
    assert search(spark, [(i, v, None) for i, v in good.items()]).keys() == set(range(0, 1200, 20))


def test_partitions_grow_with_the_vectors():
    assert [ann.partitions_for(n) for n in (0, 10**6, 10**8)] == [64, 64, 512]


def test_few_or_no_vectors(spark):
    assert search(spark, [(20, [1.0, 0.0], None), (3, [0.5, 0.5], None)]) == {20: [(3, 0.5)]}
    assert search(spark, [(20, [1.0, 0.0], None)]) == {}
    assert search(spark, [(20, None, None)]) == {}


def test_partitions_are_balanced():
    rng = np.random.default_rng(0)
    vectors = np.vstack([rng.normal(size=(900, 8)) * 0.1 + 3, rng.normal(size=(100, 8))])
    part = ann._balanced_partitions(vectors, ann._neighbour_graph(vectors, 10), 8)
    assert np.bincount(part, minlength=8).max() <= np.ceil(1.1 * 1000 / 8)
