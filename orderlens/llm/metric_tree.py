"""Exact top-k search by inner product with M-trees.

Vectors are dealt into regions by the nearest of a few centres, and large
regions into blocks. A worker builds one tree per block. Each node is a page of
entries around a centre, and stores the distances from the centre and a
covering radius. A search opens the nodes nearest to the query first. By the
triangle inequality, the stored distances exclude nodes and vectors without
computing their distance to the query.

Each query first searches the block that it lies in. Only regions whose
covering radius allows a better score than the worst found there see it too.

One more coordinate gives all vectors the same length. Distance to the query
then orders them exactly as the inner product does, in reverse.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import import_on_workers, saved

PAGE = 256
FAN_OUT = 12
BLOCK_ROWS = 8192
REGIONS = 1024  # at most; their centres and radii are sent to every task
SLACK = 1e-6  # of the distances at hand, so that rounding never excludes an equal score
EXACT = 2.0**52  # whole numbers up to here are exact as floats

FOUND = pa.list_(pa.struct([("id", pa.int64()), ("score", pa.int64())]))
RANGES = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row of whole numbers for each vector, filled up with zeros."""
    filled = np.zeros((len(vectors), width), np.int64)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    filled[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return filled


def even_length(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with a coordinate more, which brings their squared length to ``longest``."""
    points = vectors.astype(np.float64)
    return np.column_stack([points, np.sqrt(np.maximum(0.0, longest - (points**2).sum(axis=1)))])


class Node:
    """A centre, its covering radius, and either child nodes or a page of vectors with their distances from it."""

    def __init__(self, centre: np.ndarray, radius: float):
        self.centre, self.radius = centre, radius
        self.children: list[Node] = []
        self.page: np.ndarray | None = None
        self.distances: np.ndarray | None = None  # from the centre, of the page's vectors or of the children's centres


class MetricTree:
    """Vectors of whole numbers, with ids; the order of rows breaks no ties."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.longest = float((vectors.astype(np.float64) ** 2).sum(axis=1).max(initial=0.0))
        self.points = even_length(vectors, self.longest)
        self.random = np.random.default_rng(7)
        self.root = self.build(np.arange(len(ids)), self.points.mean(axis=0)) if len(ids) else None

    def build(self, rows: np.ndarray, centre: np.ndarray) -> Node:
        distances = np.linalg.norm(self.points[rows] - centre, axis=1)
        node = Node(centre, float(distances.max()))
        if len(rows) <= PAGE:
            node.page, node.distances = rows, distances
            return node
        centres = self.points[self.random.choice(rows, FAN_OUT, replace=False)]
        nearest = ((centres**2).sum(axis=1) - 2 * self.points[rows] @ centres.T).argmin(axis=1)
        if np.bincount(nearest).max() == len(rows):  # copies of one vector
            nearest = np.arange(len(rows)) % FAN_OUT
        node.children = [self.build(part, centres[i]) for i in range(FAN_OUT) if (part := rows[nearest == i]).size]
        node.distances = np.array([np.linalg.norm(child.centre - centre) for child in node.children])
        return node

    def scores(self, rows: np.ndarray, query: np.ndarray, point: np.ndarray) -> np.ndarray:
        if (self.longest * float(point @ point)) ** 0.5 < EXACT:
            return (self.points[rows] @ point).astype(np.int64)
        return self.vectors[rows] @ query

    def search(self, query: np.ndarray, k: int, own_id: int, least: int | None = None) -> list[tuple[int, int]]:
        """The ``k`` highest (score, id), ties to the smaller id, without the vector ``own_id`` and scores below ``least``."""
        if self.root is None:
            return []
        point = np.append(query.astype(np.float64), 0.0)
        base = float(point @ point) + self.longest
        slack = SLACK * (1.0 + base**0.5)
        distance_of = lambda score: max(0.0, base - 2 * score) ** 0.5 + slack
        best: list[tuple[int, int]] = []  # a heap of (score, -id), the worst first
        reach = np.inf if least is None else distance_of(least)
        to_root = float(np.linalg.norm(point - self.root.centre))
        waiting = [(to_root - self.root.radius, 0, to_root, self.root)]
        opened = 0
        while waiting and waiting[0][0] <= reach:
            _, _, distance, node = heapq.heappop(waiting)
            near = np.abs(distance - node.distances)
            if node.page is None:
                for child, bound in zip(node.children, near.tolist(), strict=True):
                    if bound - child.radius <= reach:
                        away = float(np.linalg.norm(point - child.centre))
                        if away - child.radius <= reach:
                            opened += 1
                            heapq.heappush(waiting, (away - child.radius, opened, away, child))
                continue
            rows = node.page[near <= reach]
            scores = self.scores(rows, query, point)
            if least is not None:
                good = scores >= least
                rows, scores = rows[good], scores[good]
            for score, i in zip(scores.tolist(), self.ids[rows].tolist(), strict=True):
                if i == own_id:
                    continue
                if len(best) < k:
                    heapq.heappush(best, (score, -i))
                elif (score, -i) > best[0]:
                    heapq.heapreplace(best, (score, -i))
            if len(best) == k:
                least = best[0][0]
                reach = distance_of(least)
        return [(score, -i) for score, i in sorted(best, reverse=True)]


class Regions:
    """Centres with covering radii, and the numbers of the blocks that hold each region's vectors."""

    def __init__(self, centres: np.ndarray, longest: float):
        self.centres, self.longest = centres, longest
        self.radius = np.full(len(centres), -np.inf)
        self.first = np.zeros(len(centres), np.int64)
        self.blocks = np.zeros(len(centres), np.int64)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector the number of its region and the distance from the centre."""
        points = even_length(vectors, self.longest)
        region = ((self.centres**2).sum(axis=1) - 2 * points @ self.centres.T).argmin(axis=1)
        return region, np.linalg.norm(points - self.centres[region], axis=1)

    def within(self, query: np.ndarray, least: int | None) -> list[tuple[int, int]]:
        """First and last block of each region that can hold a score of ``least`` or more."""
        point = np.append(query.astype(np.float64), 0.0)
        base = float(point @ point) + self.longest
        reach = np.inf if least is None else max(0.0, base - 2 * least) ** 0.5 + SLACK * (1.0 + base**0.5)
        near = (np.linalg.norm(self.centres - point, axis=1) - self.radius <= reach) & (self.blocks > 0)
        return [(first, first + n - 1) for first, n in zip(self.first[near].tolist(), self.blocks[near].tolist(), strict=True)]


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component; null for vectors that are null or hold null or non-finite ones."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("long")))


def regions_of(rows: DataFrame, width: int, longest: float, block_rows: int, count: int) -> tuple[Regions, Column]:
    """``count`` regions around vectors chosen by a hash of their ids, and the block of each row."""
    chosen = rows.orderBy(F.xxhash64("id"), "id", "vector").limit(count).select("vector").toArrow().column("vector").combine_chunks()
    regions = Regions(even_length(matrix(chosen, width), longest), longest)

    @F.arrow_udf("region int, distance double")
    def placed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            region, distance = regions.nearest(matrix(batch, width))
            yield pa.StructArray.from_arrays([pa.array(region, pa.int32()), pa.array(distance)], ["region", "distance"])

    sizes = rows.select(placed("vector").alias("p")).groupBy("p.region").agg(F.count("*").alias("n"), F.max("p.distance").alias("radius"))
    for region, n, radius in sizes.collect():
        regions.radius[region], regions.blocks[region] = radius, -(-n // block_rows)
    regions.first = np.cumsum(regions.blocks) - regions.blocks
    region = placed("vector")["region"]
    of_region = lambda numbers: F.get(F.lit(numbers.tolist()), region)
    return regions, of_region(regions.first) + F.pmod(F.xxhash64("id"), of_region(regions.blocks))


def blockwise(width: int, answer: Callable[[MetricTree, pa.RecordBatch, np.ndarray], pa.RecordBatch]) -> Callable:
    """Builds each block's tree from its vectors, then answers the block's queries, which follow them."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, tree = None, [], None
        for batch in batches:
            blocks, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "asks"))
            starts = np.flatnonzero(np.r_[True, (blocks[1:] != blocks[:-1]) | (asks[1:] != asks[:-1])][: len(blocks)]).tolist()
            for start, end in zip(starts, [*starts[1:], len(blocks)], strict=True):
                if blocks[start] != block:
                    block, held, tree = blocks[start], [], None
                part = batch.slice(start, end - start)
                rows = matrix(part.column("vector"), width)
                if not asks[start]:
                    held.append((part.column("id").to_numpy(), rows))
                    continue
                if tree is None:
                    ids, vectors = (np.concatenate(c) for c in zip(*held, strict=True))
                    new = np.r_[True, (ids[1:] != ids[:-1]) | (vectors[1:] != vectors[:-1]).any(axis=1)]
                    tree, held = MetricTree(ids[new], vectors[new]), []
                yield answer(tree, part, rows)

    return found


def search(vectors: DataFrame, is_query: Column, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` highest inner products of each query among all other ids.

    ``vectors`` has ``id`` (long) and ``vector`` (whole numbers whose products
    fit 64 bits); rows with a null in either are left out, and equal rows
    count once. Shorter vectors count as filled up with zeros. Returns
    query_id, rank (from 1), id and score, ties to the smaller id. Every block
    of candidates sees the queries as a stream, so memory holds one block.

    How many blocks see a query depends on the vectors: few where they form
    clusters, nearly all where they point in random directions.
    """
    import_on_workers(vectors.sparkSession)
    rows = vectors.select("id", "vector").filter(F.col("id").isNotNull() & F.col("vector").isNotNull())
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    count, longest, width = rows.agg(F.count("*"), F.max(square), F.max(F.size("vector"))).first()
    width, blocks = width or 0, max(1, -(-count // block_rows))
    regions, block = regions_of(rows, width, longest or 0.0, block_rows, min(blocks, REGIONS))
    blocks = max(1, int(regions.blocks.sum()))

    def own_block(tree: MetricTree, part: pa.RecordBatch, queries: np.ndarray) -> pa.RecordBatch:
        found = [tree.search(q, k, i) for q, i in zip(queries, part.column("id").to_pylist(), strict=True)]
        least = [f[-1][0] if len(f) == k else None for f in found]
        near = [regions.within(q, s) for q, s in zip(queries, least, strict=True)]
        results = [pa.array([[(i, s) for s, i in f] for f in found], FOUND), pa.array(least, pa.int64()), pa.array(near, RANGES)]
        return pa.RecordBatch.from_arrays([*(part.column(c) for c in ("block", "id", "vector")), *results], ["own", "id", "vector", "found", "least", "near"])

    def other_block(tree: MetricTree, part: pa.RecordBatch, queries: np.ndarray) -> pa.RecordBatch:
        asked = zip(queries, part.column("id").to_pylist(), part.column("least").to_pylist(), strict=True)
        found = [(i, other, score) for q, i, least in asked for score, other in tree.search(q, k, i, least)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 3, ["query_id", "id", "score"])

    points = rows.select(block.alias("block"), F.lit(False).alias("asks"), "id", "vector", F.lit(None).cast("long").alias("least"))
    dealt = lambda queries: points.union(queries).repartition(blocks, "block").sortWithinPartitions("block", "asks", "id", "vector")
    queries = points.filter(is_query).distinct().withColumn("asks", F.lit(True))
    ranges = "array<struct<first: bigint, last: bigint>>"
    schema = f"own long, id long, vector array<long>, found array<struct<id: bigint, score: bigint>>, least long, near {ranges}"
    first = saved(dealt(queries).mapInArrow(blockwise(width, own_block), schema))

    others = first.select("own", "id", "vector", "least", F.explode("near").alias("r")).select("*", F.explode(F.sequence("r.first", "r.last")).alias("block"))
    others = others.filter("block <> own").select("block", F.lit(True).alias("asks"), "id", "vector", "least")
    further = dealt(others).mapInArrow(blockwise(width, other_block), "query_id long, id long, score long")
    near = first.select(F.col("id").alias("query_id"), F.inline("found")).union(further)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
