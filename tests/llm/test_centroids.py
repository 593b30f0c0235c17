"""Clusters and nearest centroids against plain loops. All vectors are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import centroids, metric_tree


@pytest.mark.parametrize("count,width,spread", [(1, 3, 9), (8, 64, 300), (40, 2, 4), (300, 5, 1000)])
def test_nearest_centroid_equals_all_distances(count, width, spread):
    rng = np.random.default_rng(count)
    own, vectors = rng.integers(-spread, spread, (count, width)), rng.integers(-2 * spread, 2 * spread, (500, width))
    own[-1] = own[0]  # equally near: the smaller number
    numbers, distances = centroids.CentroidLists(own).nearest(vectors)
    every = ((vectors[:, None] - own[None]) ** 2).sum(axis=2)
    assert (numbers == every.argmin(axis=1)).all() and (distances == every.min(axis=1)).all()


def expected(rows, count, rounds):
    own = [v for _, v in sorted(rows, key=lambda r: (sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:count]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(own))
    for _ in range(rounds):
        held = [[v for _, v in rows if near(v)[1] == i] for i in range(len(own))]
        own = [[sum(x) // len(h) for x in zip(*h)] if h else c for h, c in zip(held, own)]
    found = [(i, near(v)) for i, v in rows]
    total = lambda k: sum(d for _, (d, c) in found if k in (c, None))
    return sorted((i, c, d, total(c), total(None), sha256(",".join(map(str, own[c])).encode()).hexdigest()) for i, (d, c) in found)


@pytest.mark.parametrize("size", [3, 200])
def test_clusters_equal_plain_k_means(spark, size):
    rng = random.Random(size)
    rows = [(i, [rng.randrange(-40, 40) + 100 * (i % 3) for _ in range(5)]) for i in range(size)]
    rows += [rows[0], rows[0], (999, rows[1][1])]
    frame = spark.createDataFrame(rows, "id long, vector array<long>").repartition(4)
    found = centroids.clustered(frame, 8, 4, lambda i: F.sha2(F.concat(F.lit("3:"), i.cast("string")), 256))
    assert found.columns == ["id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect())) == expected(rows, 8, 4)


def test_no_vectors_and_broken_ones(spark):
    rows = [(1, None), (2, [1.0, None]), (3, [1.0]), (4, [float("inf"), 0.0]), (5, [0.5, -0.1]), (None, [2.0, 3.0])]
    frame = spark.createDataFrame(rows, "id long, e array<double>").select("id", metric_tree.whole_numbers(F.col("e")).alias("vector")).filter(F.size("vector") == 2)
    found = centroids.clustered(frame, 1)
    assert {(r.id, r.cluster) for r in found.collect()} == {(5, 0), (None, 0)}
    assert centroids.clustered(frame.limit(0)).collect() == []
