"""Exact centroid clustering that looks again only at vectors whose bounds fail.

For each vector its distances to all centroids are kept as of the round that
last measured them.  Meanwhile the centroids move, so the bounds are loosened
by how far each centroid is from where it was then.  That is the norm of its
whole displacement, taken from the history of centroids; it is never more than
the sum of its single moves.  A vector stays with its centroid while that one
is surely nearer than all others, and is measured again otherwise.

Vectors are packed into blocks that stay where they are.  Only the bounds, a
fraction of their size, are written in each round and sent to their blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 4_096
# Larger components could overflow the 64 bits of a squared distance.
MAX_COMPONENT = 2**27
BOUNDS = "block long, cluster binary, since binary, distances binary, moved array<long>"
PLACED = "vec_ids array<long>, clusters array<int>, distances array<long>, inertia array<long>"


class Bounds(NamedTuple):
    cluster: np.ndarray
    since: np.ndarray  # round that measured the distances
    distances: np.ndarray  # to every centroid as it was then


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact, for whole numbers."""
    wide = vectors.astype(np.int64)
    return np.stack([((wide - c) ** 2).sum(1) for c in centroids], axis=1)


def assign(vectors: np.ndarray, bounds: Bounds | None, history: np.ndarray) -> tuple[Bounds, np.ndarray]:
    """Nearest centroid of each vector in the last round of ``history``, and which vectors were measured for it.

    ``history`` holds the centroids of all rounds; equally near ones tie to the smaller number.
    """
    now, n = len(history) - 1, len(vectors)
    if bounds is None:
        bounds = Bounds(np.zeros(n, np.int32), np.zeros(n, np.int32), np.zeros((n, history.shape[1])))
        failed = np.ones(n, bool)
    else:
        moved = np.sqrt(((history - history[-1]).astype(float) ** 2).sum(2))[bounds.since]
        rows = np.arange(n)
        farthest = bounds.distances[rows, bounds.cluster] + moved[rows, bounds.cluster]
        nearest = bounds.distances - moved
        nearest[rows, bounds.cluster] = np.inf
        # The slack covers rounding; a tie always fails.
        failed = farthest * (1 + 1e-9) + 1e-6 >= nearest.min(1)
    if failed.any():
        exact = squared_distances(vectors[failed], history[-1])
        bounds = Bounds(*(b.copy() for b in bounds))
        bounds.cluster[failed], bounds.since[failed], bounds.distances[failed] = exact.argmin(1), now, np.sqrt(exact)
    return bounds, failed


def _sums(vectors: np.ndarray, cluster: np.ndarray, k: int) -> np.ndarray:
    """For each cluster, its number of vectors and the sum of each component."""
    members = [vectors[cluster == c] for c in range(k)]
    return np.stack([np.append(len(m), m.sum(0, dtype=np.int64)) for m in members])


def _pack(rows: DataFrame) -> DataFrame:
    """Blocks of ids and whole-number vectors."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), BLOCK):
                some = frame.iloc[at : at + BLOCK]
                ids = [None if pd.isna(i) else int(i) for i in some["vec_id"]]
                yield pd.DataFrame({"vec_ids": [ids], "vectors": [np.stack(some["vector"]).astype("<i4").tobytes()]})

    return rows.mapInPandas(pack, "vec_ids array<long>, vectors binary").withColumn("block", F.monotonically_increasing_id())


def _unpack(row: dict, dimension: int, k: int) -> tuple[np.ndarray, Bounds | None]:
    vectors = np.frombuffer(row["vectors"], "<i4").reshape(-1, dimension)
    if "since" not in row:
        return vectors, None
    ints = (np.frombuffer(row[c], np.int32) for c in ("cluster", "since"))
    return vectors, Bounds(*ints, np.frombuffer(row["distances"]).reshape(-1, k))


def _next_bounds(blocks: DataFrame, history: np.ndarray) -> DataFrame:
    """Bounds of each block after one more round, and what its vectors change in the sums of the clusters."""
    k, dimension = history.shape[1:]

    def update(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.to_dict("records"):
                vectors, old = _unpack(row, dimension, k)
                new, measured = assign(vectors, old, history)
                moved = _sums(vectors[measured], new.cluster[measured], k)
                if old is not None:
                    moved -= _sums(vectors[measured], old.cluster[measured], k)
                packed = [row["block"], *(b.tobytes() for b in new), moved.ravel()]
                yield pd.DataFrame([packed], columns=["block", "cluster", "since", "distances", "moved"])

    return blocks.mapInPandas(update, BOUNDS).checkpoint()


def _last_places(blocks: DataFrame, history: np.ndarray) -> DataFrame:
    """Cluster and exact squared distance of each vector, and the sums of these distances, by block."""
    k, dimension = history.shape[1:]

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.to_dict("records"):
                vectors, old = _unpack(row, dimension, k)
                cluster = assign(vectors, old, history)[0].cluster
                distance = ((vectors - history[-1][cluster]) ** 2).sum(1)
                inertia = [int(distance[cluster == c].sum()) for c in range(k)]
                yield pd.DataFrame([[row["vec_ids"], cluster, distance, inertia]], columns=["vec_ids", "clusters", "distances", "inertia"])

    return blocks.mapInPandas(place, PLACED).checkpoint()


def _added_up(blocks: DataFrame, column: str, length: int) -> np.ndarray:
    """Sum of an array column over all rows, place by place."""
    sums = np.zeros(length, np.int64)
    for r in blocks.select(F.posexplode(column).alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).collect():
        sums[r["at"]] = r["x"]
    return sums


def whole_vectors(vectors: DataFrame, vec_id: str, embedding: str, dimension: int, scale: int) -> DataFrame:
    """Rows (vec_id, vector) with each component x as the whole number ``floor(scale * x)``.

    Vectors of another length, or with a null, non-finite or too large
    component (beyond ``MAX_COMPONENT``) take no part.
    """
    scaled = F.transform(F.col(embedding), lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(F.col(embedding), lambda x: F.coalesce(F.abs(x.cast("double")) < MAX_COMPONENT / scale, F.lit(False)))
    usable = (F.size(embedding) == dimension) & fits
    return vectors.where(F.coalesce(usable, F.lit(False))).select(F.col(vec_id).alias("vec_id"), scaled.alias("vector"))


def cluster_vectors(
    vectors: DataFrame,
    order: Column,
    clusters: int = 8,
    rounds: int = 10,
) -> DataFrame:
    """Cluster whole-number vectors (vec_id, vector; see :func:`whole_vectors`), and measure each one's distance.

    The centroids start as the vectors that come first by ``order``, and then
    by id and components.  Each round assigns every vector to the nearest one
    (squared Euclidean distance; ties go to the smaller number) and moves the
    centroid to the mean of its vectors, rounded down; one without vectors
    stays.  With fewer vectors than ``clusters``, each is a centroid.

    Columns: vec_id, cluster, distance, cluster_inertia and inertia (sums of
    distances over the cluster and over all), centroid.  Repeated rows and
    null ids are vectors like any other; no vector gives no row.
    """
    spark = vectors.sparkSession
    first = vectors.orderBy(order, "vec_id", "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
        )
    history = np.array([[r["vector"] for r in first]], np.int64)
    k, dimension = history.shape[1:]

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = _pack(vectors).checkpoint().repartition(tasks, "block").persist(StorageLevel.DISK_ONLY)
    try:
        known, sums = blocks, np.zeros((k, dimension + 1), np.int64)
        for _ in range(rounds):
            bounds = _next_bounds(known, history)
            known = blocks.join(bounds.drop("moved").hint("shuffle_hash"), "block")
            sums += _added_up(bounds, "moved", sums.size).reshape(sums.shape)
            full = sums[:, 0] > 0
            moved = history[-1].copy()
            moved[full] = sums[full, 1:] // sums[full, :1]
            if (moved == history[-1]).all():
                break
            history = np.concatenate([history, moved[None]])
        placed = _last_places(known, history)
    finally:
        blocks.unpersist()

    inertia = _added_up(placed, "inertia", k)
    each = placed.select(F.inline(F.arrays_zip("vec_ids", "clusters", "distances"))).toDF("vec_id", "cluster", "distance")
    of_cluster = lambda values: F.get(F.lit(values), F.col("cluster"))
    return each.select(
        "*",
        of_cluster([int(i) for i in inertia]).cast("long").alias("cluster_inertia"),
        F.lit(int(inertia.sum())).cast("long").alias("inertia"),
        of_cluster([[int(x) for x in c] for c in history[-1]]).cast("array<long>").alias("centroid"),
    )
