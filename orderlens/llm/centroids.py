"""Clustering by k-means with exact whole numbers, the nearest centroid found by the threshold algorithm.

In every dimension the centroids stand in a list sorted by their value. From a
vector's own value, the lists are walked outward on both sides, all dimensions
at once. A centroid met for the first time is compared in full. One not yet
met lies beyond the frontier in every dimension, so it is farther away than
the frontier's squares sum up to. Once that sum is above the best distance,
the search ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import import_on_workers, saved

ROWS = 4096  # vectors searched at a time
FARTHEST = np.iinfo(np.int64).max


class CentroidLists:
    """Centroids (whole numbers, one a row) with their order in each dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        count, width = centroids.shape
        self.dimensions = np.arange(width)
        # A border on either side stands for the ends of the lists.
        self.order = np.zeros((count + 2, width), np.int64)
        self.order[1:-1] = np.argsort(centroids, axis=0, kind="stable")
        self.values = np.take_along_axis(centroids, self.order[1:-1], axis=0)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, the smaller of equally near ones, and the squared distance.

        Distances must fit 64 bits.
        """
        count = len(self.centroids)
        beyond = max(vectors.max(initial=0), self.centroids.max()) - min(vectors.min(initial=0), self.centroids.min()) + 1
        low = np.stack([np.searchsorted(self.values[:, j], vectors[:, j]) for j in self.dimensions], axis=1)
        high = low + 1
        values = np.pad(self.values, ((1, 1), (0, 0)))
        distances = np.full((len(vectors), count), FARTHEST)
        open_rows = np.arange(len(vectors))
        while len(open_rows):
            own = vectors[open_rows]
            below = np.where(low > 0, own - values[low, self.dimensions], beyond)
            above = np.where(high <= count, values[high, self.dimensions] - own, beyond)
            frontier = np.minimum(below, above)
            going = (frontier**2).sum(axis=1) <= distances[open_rows].min(axis=1)
            going &= (distances[open_rows] == FARTHEST).any(axis=1)
            open_rows, own, low, high, down = open_rows[going], own[going], low[going], high[going], (below <= above)[going]
            met = np.zeros((len(open_rows), count), bool)
            met[np.arange(len(open_rows))[:, None], self.order[np.where(down, low, high), self.dimensions]] = True
            rows, numbers = np.nonzero(met & (distances[open_rows] == FARTHEST))
            distances[open_rows[rows], numbers] = ((own[rows] - self.centroids[numbers]) ** 2).sum(axis=1)
            low, high = low - down, high + ~down
        return distances.argmin(axis=1), distances.min(axis=1)


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def sums_by_centroid(vectors: DataFrame, centroids: np.ndarray) -> dict[int, list[int]]:
    """For each centroid that is the nearest of any vector: how many, and the sum of every component.

    Tasks send one row of sums for each centroid, not their vectors.
    """
    count, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, sums = CentroidLists(centroids), np.zeros((count, width + 1), np.int64)
        for batch in batches:
            own = matrix(batch.column("vector"), width)
            for i in range(0, len(own), ROWS):
                numbers, _ = lists.nearest(own[i : i + ROWS])
                sums[:, 0] += np.bincount(numbers, minlength=count)
                np.add.at(sums[:, 1:], numbers, own[i : i + ROWS])
        used = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["number", "sums"])

    each = vectors.select("vector").mapInArrow(add, "number long, sums array<long>").select("number", F.posexplode("sums").alias("place", "part"))
    totals = each.groupBy("number", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    found: dict[int, list[int]] = {}
    for row in totals.orderBy("number", "place").collect():  # as many as the centroids' components
        found.setdefault(row.number, []).append(int(row.total))
    return found


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id``, the number of the nearest centroid as ``cluster``, and the squared ``distance``."""
    width = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = CentroidLists(centroids)
        for batch in batches:
            own = matrix(batch.column("vector"), width)
            for i in range(0, len(own), ROWS):
                numbers, distances = lists.nearest(own[i : i + ROWS])
                yield pa.RecordBatch.from_arrays([batch.column("id")[i : i + ROWS], pa.array(numbers.astype(np.int32)), pa.array(distances)], ["id", "cluster", "distance"])

    return vectors.select("id", "vector").mapInArrow(assign, "id long, cluster int, distance long")


def clustered(vectors: DataFrame, count: int = 8, rounds: int = 10, start: Callable = lambda i: F.xxhash64(i)) -> DataFrame:
    """The cluster of every vector after ``rounds`` of k-means.

    ``vectors`` has ``id`` (long) and ``vector``, arrays of whole numbers, all
    of one length and without nulls. The first centroids are the ``count``
    vectors with the smallest ``start(id)``, in that order; of equal ones, that
    with the smaller components. Each round puts every vector with its nearest centroid and
    moves each centroid to the rounded-down mean of its vectors; one without
    vectors stays. Repeated rows and null ids count as vectors of their own.
    Fewer vectors than ``count`` give as many clusters, none give no rows.

    Returns id, cluster, distance (squared), cluster_inertia, inertia (the
    distances summed over the cluster and over all) and centroid_sha256 (of
    the centroid's components, comma-joined).
    """
    import_on_workers(vectors.sparkSession)
    vectors = saved(vectors.select("id", "vector"))
    first = vectors.orderBy(start(F.col("id")), "vector").limit(count).collect()
    if not first:
        return vectors.selectExpr("id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "'' centroid_sha256")
    centroids = np.array([r.vector for r in first], np.int64)
    for _ in range(rounds):
        moved = centroids.copy()
        for number, (n, *sums) in sums_by_centroid(vectors, centroids).items():
            moved[number] = [total // n for total in sums]
        if (moved == centroids).all():
            break  # later rounds would change nothing either
        centroids = moved
    result = saved(assigned(vectors, centroids))
    inertia = {r.cluster: int(r.total) for r in result.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(number, total, sum(inertia.values()), digests[number]) for number, total in inertia.items()]
    clusters = vectors.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return result.join(F.broadcast(clusters), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")  # one row for each cluster
