"""Nearest neighbours by inner product, through learned partitions.

A sample of the vectors is joined into a neighbour graph, and the graph is cut
into partitions of equal size with few links between them.  A small linear
classifier learns to name the partitions in which a vector's neighbours lie.
It assigns every vector to a partition and routes a query to its most probable
ones, where all candidates are scored exactly.

Equal vectors are searched once, so a vector shared by many rows costs no more
than any other.
"""

from __future__ import annotations

from math import isqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Distinct vectors that the partitions are learned from, and partitions, at least;
# both grow with the root of the number of vectors.
MAX_TRAINING_VECTORS = 10_000
PARTITIONS = 64
GRAPH_NEIGHBOURS = 10
# Share of true neighbours that the routed partitions must hold for held-out queries.
RECALL = 0.97
# Candidates and queries compared in one task at a time, about.
BLOCK = 20_000
QUERY_BLOCK = 20_000


class Router(NamedTuple):
    weights: np.ndarray  # dimension and a constant by partition
    probes: int  # partitions that a query visits

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions of each vector, most probable first."""
        return np.argsort(-_scores(vectors, self.weights), axis=1, kind="stable")


def _scores(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    # Scaled to one length, so that long vectors are routed like short ones.
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit @ weights[:-1] + weights[-1]


def _neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest others of each vector."""
    graph = np.empty((len(vectors), k), np.int64)
    for at in range(0, len(vectors), 1_000):
        scores = vectors[at : at + 1_000] @ vectors.T
        scores[np.arange(len(scores)), at + np.arange(len(scores))] = -np.inf
        graph[at : at + 1_000] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return graph


def _balanced_partitions(vectors: np.ndarray, graph: np.ndarray, partitions: int) -> np.ndarray:
    """Split at medians of main directions, then move vertices to where most of their neighbours are.

    A move needs a free place; every partition holds at most a tenth more than its share.
    """
    n = len(vectors)
    part = np.zeros(n, np.int64)
    for _ in range(int(np.log2(partitions))):
        halves = np.zeros(n, np.int64)
        for p in range(part.max() + 1):
            members = np.flatnonzero(part == p)
            centred = vectors[members] - vectors[members].mean(0)
            main = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            halves[members[np.argsort(centred @ main, kind="stable")[len(members) // 2 :]]] = 1
        part = part * 2 + halves
    room = int(np.ceil(1.1 * n / partitions))
    both = np.concatenate([np.stack([np.repeat(np.arange(n), graph.shape[1]), graph.ravel()], 1)] * 2)
    both[len(both) // 2 :] = both[len(both) // 2 :, ::-1]
    for _ in range(10):
        links = np.bincount(both[:, 0] * partitions + part[both[:, 1]], minlength=n * partitions).reshape(n, partitions)
        wish = links.argmax(1)
        gain = links[np.arange(n), wish] - links[np.arange(n), part]
        size = np.bincount(part, minlength=partitions)
        for v in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if size[wish[v]] < room:
                size[part[v]] -= 1
                size[wish[v]] += 1
                part[v] = wish[v]
    return part


def _train_classifier(vectors: np.ndarray, goal: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Softmax regression towards the shares of a vector's neighbours in each partition."""
    x = np.hstack([vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.ones((len(vectors), 1))])
    weights = np.zeros((x.shape[1], goal.shape[1]))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, rounds + 1):
        scores = x @ weights
        shares = np.exp(scores - scores.max(1, keepdims=True))
        slope = x.T @ (shares / shares.sum(1, keepdims=True) - goal) / len(x)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.3 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return weights


def train_router(vectors: np.ndarray, neighbours: int, partitions: int = PARTITIONS, recall: float = RECALL) -> Router:
    """Learn partitions from a sample, and how many of them a query must visit for the wanted recall."""
    held = max(1, len(vectors) // 10)
    known = vectors[held:]
    partitions = 2 ** int(np.log2(max(1, min(partitions, len(known) // (4 * GRAPH_NEIGHBOURS)))))
    if partitions == 1:
        return Router(np.zeros((vectors.shape[1] + 1, 1)), 1)
    graph = _neighbour_graph(known, GRAPH_NEIGHBOURS)
    part = _balanced_partitions(known, graph, partitions)
    around = np.eye(partitions)[part[np.hstack([graph, np.arange(len(known))[:, None]])]].mean(1)
    weights = _train_classifier(known, around)
    router = Router(weights, partitions)

    k = min(neighbours, len(known))
    nearest = np.argpartition(-(vectors[:held] @ known.T), k - 1, axis=1)[:, :k]
    rank = np.argsort(router.order(vectors[:held]), axis=1)
    home = router.order(known)[:, 0]
    visited = np.take_along_axis(rank, home[nearest], axis=1)
    found = [(visited < m).mean() for m in range(1, partitions + 1)]
    return Router(weights, 1 + int(np.argmax(np.array(found) >= recall)))


def _usable(vectors: DataFrame, vec_id: str, embedding: str, is_query: Column) -> DataFrame:
    """Rows with an id and a finite vector other than zero, of the most common length."""
    e = F.col("e")
    finite = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(embedding).alias("e"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    good = rows.where(F.col("id").isNotNull() & e.isNotNull() & finite & F.exists(e, lambda x: x != 0))
    common = good.groupBy(F.size("e").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("e") == (common["n"] if common else 0))


def _best_pairs(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of each query; ties go to the smaller id."""
    result = [pd.DataFrame({"query": [], "near": [], "score": []}).astype({"query": "int64", "near": "int64"})]
    if len(queries) and len(candidates):
        c, ids = np.stack(candidates["e"]).astype(float), candidates["near"].to_numpy()
        for at in range(0, len(queries), 500):
            some = queries.iloc[at : at + 500]
            q = np.stack(some["asked"]).astype(float)
            scores = q @ c.T
            worst = np.partition(scores, -min(k, len(c)), axis=1)[:, -min(k, len(c))]
            # A little slack, for the product of matrices rounds otherwise than that of two vectors.
            row, col = np.nonzero(scores >= (worst - 1e-9 * (1 + np.abs(scores).max(1)))[:, None])
            exact = np.einsum("ij,ij->i", q[row], c[col])
            order = np.lexsort([ids[col], -exact, row])
            row, col, exact = row[order], col[order], exact[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            top = place < k
            result.append(pd.DataFrame({"query": some["query"].to_numpy()[row[top]], "near": ids[col[top]], "score": exact[top]}))
    return pd.concat(result)


def partitions_for(vectors: int) -> int:
    return max(PARTITIONS, 2 ** int(np.log2(max(1, isqrt(vectors) // 16))))


def _in_blocks(visits: DataFrame, placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Queries and candidates of each ``part``, dealt so that every pair meets in one (part, block, turn).

    Each candidate block meets each block of queries in a group of its own, so
    no group grows with the table.
    """
    # One row per partition.
    blocks = placed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    turns = visits.groupBy("part").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("turns"))
    sizes = F.broadcast(blocks.join(turns, "part").checkpoint())
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda key, n: F.pmod(F.xxhash64(key), n)
    queries = visits.join(sizes, "part").select(
        "query", "asked", "part", own("query", "turns").alias("turn"), each("blocks").alias("block")
    )
    candidates = placed.join(sizes, "part").select(
        "near", "e", "part", own("near", "blocks").alias("block"), each("turns").alias("turn")
    )
    return queries, candidates


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    neighbours: int = 20,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    max_training_vectors: int = MAX_TRAINING_VECTORS,
) -> DataFrame:
    """Rows (query_id, rank, vec_id, score) with the nearest found of each query row.

    Every row but the query's own is a candidate.  Scores are inner products
    in double precision, and ties go to the smaller id.  Vectors that are null,
    zero, of another length than most, or that hold null or non-finite numbers
    take no part, nor do rows without an id.  Repeated rows count once.
    """
    usable = _usable(vectors, vec_id, embedding, is_query)
    # One more than asked for, since a query may meet itself.
    k = neighbours + 1
    # Spark drops all but the first k ids of a vector before it gathers them.
    ranked = usable.withColumn("place", F.dense_rank().over(Window.partitionBy("e").orderBy("id"))).where(F.col("place") <= k)
    distinct = (
        ranked.groupBy("e").agg(F.sort_array(F.collect_set("id")).alias("ids")).withColumn("near", F.col("ids")[0]).checkpoint()
    )
    asked = usable.where("asks").select("id", "e").distinct()
    queries = asked.join(distinct.select("e", F.col("near").alias("query")), "e").select("id", "query").checkpoint()

    partitions = partitions_for(distinct.count())
    wanted = max(max_training_vectors, 5 * GRAPH_NEIGHBOURS * partitions) if partitions > PARTITIONS else max_training_vectors
    sample = distinct.orderBy(F.xxhash64("near"), "near").limit(wanted).select("e").toPandas()
    if sample.empty:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    router = train_router(np.stack(sample["e"]).astype(float), neighbours, partitions)

    def route(probes: int) -> Column:
        @F.pandas_udf("array<int>")
        def parts(rows: pd.Series) -> pd.Series:
            return pd.Series(list(router.order(np.stack(rows).astype(float))[:, :probes].astype(np.int32)), dtype=object)

        return parts("e")

    placed = distinct.select("near", "e", route(1)[0].alias("part"))
    asking = distinct.join(queries.select("query").distinct(), F.col("near") == F.col("query"), "left_semi")
    visits = asking.select(F.col("near").alias("query"), F.col("e").alias("asked"), F.explode(route(router.probes)).alias("part"))
    asking, candidates = _in_blocks(visits, placed)
    keys = ["part", "block", "turn"]
    pairs = asking.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(
        lambda q, c: _best_pairs(q, c, k), "query long, near long, score double"
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "near")
    top = pairs.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)

    # Each distinct vector stands for all its ids again.
    entry = F.struct((-F.col("score")).alias("lower"), F.col("id").alias("vec_id"))
    found = (
        top.join(distinct.select("near", "ids"), "near")
        .select("query", "score", F.explode("ids").alias("id"))
        .groupBy("query")
        .agg(F.slice(F.sort_array(F.collect_list(entry)), 1, k).alias("found"))
    )
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("id")), 1, neighbours)
    return (
        queries.join(found, "query")
        .select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "x"))
        .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "x.vec_id", (-F.col("x.lower")).alias("score"))
    )
