"""Clusters of vectors around centroids, in whole numbers.

A vector finds its nearest centroid in a tournament.  Whether it lies nearer
to one centroid or to another is the sign of a linear test against the plane
halfway between them; normals and thresholds of these planes are computed
once for all pairs.  One centroid loses each test, so that all but one are
out after as many tests as there are other centroids, and only the winner's
distance is computed.  Everything is a whole number, so results are exact
and do not depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import saved

CENTROIDS = 16
ROUNDS = 3
SIZE = 64  # components of a vector
SCALE = 64  # steps that one unit of a component is divided into
LARGEST = 2**27  # components from here on could give distances beyond a BIGINT
BLOCK = 4096  # vectors compared at a time


class Tournament:
    """The nearest of some centroids, ties to the one with the smaller number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        lengths = (centroids**2).sum(axis=1)
        # A point p lies nearer to j than to i if 2 (j - i) p > |j|^2 - |i|^2.
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = lengths[None, :] - lengths[:, None]

    def winners(self, points: np.ndarray) -> np.ndarray:
        """The number of the nearest centroid of each point."""
        best = np.zeros(len(points), np.int64)
        for start in range(0, len(points), BLOCK):
            block, leader = points[start : start + BLOCK], best[start : start + BLOCK]
            for rival in range(1, len(self.centroids)):
                side = np.einsum("np,np->n", block, self.normals[leader, rival]) - self.thresholds[leader, rival]
                leader[side > 0] = rival
        return best

    def distances(self, points: np.ndarray, winners: np.ndarray) -> np.ndarray:
        """The squared distance of each point to its centroid."""
        return ((points - self.centroids[winners]) ** 2).sum(axis=1)


def _matrix(points: pa.Array, size: int) -> np.ndarray:
    return np.asarray(points.flatten()).astype(np.int64).reshape(-1, size)


def whole_points(vectors: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """``vec_id, point`` for the vectors of ``size`` finite components, each as the integer ``floor(scale * x)``."""

    def step(x):
        scaled = F.floor(F.lit(float(scale)) * x.cast("double"))
        too_large = F.raise_error(F.concat(F.lit("vector component too large to cluster: "), x.cast("string")))
        return F.when(F.abs(scaled) < LARGEST, scaled.cast("int")).otherwise(too_large.cast("int"))

    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    kept = vectors.filter((F.size(vector) == size) & finite)
    return kept.select(F.col(id_col).alias("vec_id"), F.transform(vector, step).alias("point"))


def first_centroids(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """The points with the smallest digests of their ids, in that order; repeated ids are ordered by their points."""
    known = points.filter(F.col("vec_id").isNotNull())
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = known.select(digest.alias("digest"), "point").orderBy("digest", "point").limit(count)
    return np.array([row.point for row in chosen.collect()], np.int64)


def moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floored mean of the points nearest to it; one without points stays."""
    tournament, size = Tournament(centroids), centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), size + 1), np.int64)  # the last column counts points
        for batch in batches:
            found = _matrix(batch.column(0), size)
            winners = tournament.winners(found)
            order = np.argsort(winners, kind="stable")
            present, starts, counts = np.unique(winners[order], return_index=True, return_counts=True)
            if len(present):
                sums[present, :size] += np.add.reduceat(found[order], starts, axis=0)
                sums[present, size] += counts
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], names=["cell", "n"])

    totals = np.zeros(len(centroids) * (size + 1), np.int64)
    summed = points.select("point").mapInArrow(add_up, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    for row in summed.collect():  # one row for each component of each centroid
        totals[row.cell] = row.n
    totals = totals.reshape(len(centroids), size + 1)
    filled = totals[:, size] > 0
    out = centroids.copy()
    out[filled] = totals[filled, :size] // totals[filled, size:]
    return out


def cluster(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    count: int = CENTROIDS,
    rounds: int = ROUNDS,
    size: int = SIZE,
    scale: int = SCALE,
    seed: int = 1,
) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for each vector that can take part.

    Vectors that are null, of another size, or that hold null or non-finite
    components are left out; a finite component of ``LARGEST / scale`` or
    more is an error.  Repeated rows count each time.  A vector without an id
    is assigned to a cluster but never starts one.  With fewer vectors than
    ``count`` each starts a cluster of its own.  Without any, or without any
    id, the result is empty.
    """
    points = saved(whole_points(vectors, id_col, vector_col, size, scale))
    centroids = first_centroids(points, count, seed)
    if not len(centroids):
        points, centroids = points.limit(0), np.zeros((1, size), np.int64)
    for _ in range(rounds):
        centroids = moved(points, centroids)
    tournament = Tournament(centroids)

    @F.arrow_udf("struct<cluster: int, distance: long>")
    def assigned(column: pa.Array) -> pa.Array:
        found = _matrix(column, size)
        winners = tournament.winners(found)
        return pa.StructArray.from_arrays(
            [pa.array(winners.astype(np.int32)), pa.array(tournament.distances(found, winners))], names=["cluster", "distance"]
        )

    placed = saved(points.select("vec_id", assigned("point").alias("found")).select("vec_id", "found.*"))
    inertia = [0] * len(centroids)
    for row in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect():  # one row for each cluster
        inertia[row.cluster] = row.inertia
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return placed.select(
        "vec_id",
        "cluster",
        "distance",
        F.get(F.lit(inertia).cast("array<long>"), F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(inertia)).cast("long").alias("inertia"),
        F.get(F.lit(digests), F.col("cluster")).alias("centroid_sha256"),
    )
