"""Exact top-k search against brute force, on clustered vectors, copies and odd rows that the tests build."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import metric_tree

SCHEMA = "id long, vector array<long>"


def clustered(per_cluster: int) -> np.ndarray:
    """Six tight clusters far apart."""
    rng = np.random.default_rng(5)
    directions = np.linalg.qr(rng.normal(size=(8, 8)))[0][:6]
    return np.concatenate([np.rint(1000 * d + rng.normal(scale=15, size=(per_cluster, 8))) for d in directions]).astype(np.int64)


def by_brute_force(vectors: np.ndarray, queries: range, k: int) -> set[tuple[int, int, int, int]]:
    best = set()
    for q in queries:
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(len(vectors)), -scores)).tolist() if i != q][:k]
        best |= {(q, rank, i, int(scores[i])) for rank, i in enumerate(order, 1)}
    return best


@pytest.mark.parametrize("block_rows", [40, 10_000])
@pytest.mark.parametrize("scale", [1, 2**20])  # products of the larger ones aren't exact as floats
def test_search_equals_brute_force(spark, block_rows, scale):
    vectors = clustered(60) * scale
    vectors[::3] = vectors[0]  # a third of all rows are copies
    frame = spark.createDataFrame([*enumerate(vectors.tolist()), (7, vectors[7].tolist())], SCHEMA)
    found = metric_tree.search(frame, F.col("id") % 20 == 0, k=5, block_rows=block_rows).collect()
    assert len(found) == 5 * 18
    assert {tuple(r) for r in found} == by_brute_force(vectors, range(0, 360, 20), 5)


def test_queries_see_only_regions_that_can_hold_a_better_score(spark):
    vectors = clustered(100)
    frame = spark.createDataFrame([*enumerate(vectors.tolist())], SCHEMA)
    longest = float((vectors**2).sum(axis=1).max())
    regions, _ = metric_tree.regions_of(frame, 8, longest, block_rows=25, count=24)
    blocks = lambda ranges: sum(last - first + 1 for first, last in ranges)
    assert blocks(regions.within(vectors[0], None)) == regions.blocks.sum() >= 24
    tenth = np.sort(vectors @ vectors[0])[-11]
    assert blocks(regions.within(vectors[0], int(tenth))) <= regions.blocks.sum() / 3


def test_search_of_empty_and_short_vectors(spark):
    everything = F.lit(True)
    assert metric_tree.search(spark.createDataFrame([], SCHEMA), everything).collect() == []
    frame = spark.createDataFrame([(1, []), (2, [3]), (3, [1, 5]), (4, None)], SCHEMA)
    found = metric_tree.search(frame, everything).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 0), (1, 2, 3, 0), (2, 1, 3, 3), (2, 2, 1, 0), (3, 1, 2, 3), (3, 2, 1, 0)]
