"""A Merkle tree over a dataset: one digest for the whole, and for each row a short proof that it belongs.

Rows are leaves of their group's tree, in the order of a key, and the groups'
roots are leaves of one more tree. Each run of eight neighbours is hashed into
one node. Consecutive leaves form superblocks. First every superblock is
reduced to its own top, and so on upwards. On the way back, the nodes that a
superblock's proofs need from outside are cogrouped with its leaves, so one
small group holds all that its rows need: it finishes the reduction, joins the
proofs and folds them. No group holds more than ``BLOCK`` nodes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import import_on_workers, saved

FAN = 8
STEPS = 3
BLOCK = FAN**STEPS  # nodes of a superblock; its top stands STEPS levels above them
DIGEST = 64  # hex digits

NODES = "tree string, at long, size long, digest string"
OUTER = "tree string, at long, before array<string>, after array<string>, subroot string, root string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(columns: Sequence[Column]) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text; a null as ``-``."""
    field = lambda value: F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*(field(c.cast("string")) for c in columns)), 256)


def ranked(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``at``, the place in the row's ``tree`` from 0 by ``order``, and ``size``, the tree's number of rows.

    Sorting deals ranges of rows to partitions. Only how many rows of a tree
    each partition holds is needed to number them all.
    """
    placed = saved(rows.orderBy("tree", *order).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    counts = placed.groupBy("tree", part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    starts = counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return placed.withColumn("part", part).join(starts, ["tree", "part"]).withColumn("at", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def levels_of(digests: list[str], size: int) -> list[list[str]]:
    """The nodes of a superblock level by level, up to its top, or to the root of a tree of ``size`` nodes that is smaller."""
    levels = [digests]
    while len(levels) <= STEPS and size > 1:
        size = -(-size // FAN)
        below = levels[-1]
        levels.append([digest("".join(below[i : i + FAN])) for i in range(0, len(below), FAN)])
    return levels


def proofs(levels: list[list[str]], before: Sequence[str], after: Sequence[str]) -> list[tuple[list[str], list[str]]]:
    """For each lowest node, its siblings on either side by level; ``before`` and ``after`` are those of the top."""
    above = [(list(before), list(after))]
    for nodes in reversed(levels[:-1]):
        runs = ["".join(nodes[i : i + FAN]) for i in range(0, len(nodes), FAN)]
        cut = lambda i: (DIGEST * (i % FAN), DIGEST * (i % FAN + 1))
        above = [([runs[i // FAN][: cut(i)[0]], *above[i // FAN][0]], [runs[i // FAN][cut(i)[1] :], *above[i // FAN][1]]) for i in range(len(nodes))]
    return above


def folded(node: str, before: Sequence[str], after: Sequence[str]) -> str:
    """The root that a node and its siblings lead to."""
    for left, right in zip(before, after, strict=True):
        node = digest(left + node + right)
    return node


def block() -> Column:
    return F.floor(F.col("at") / BLOCK).cast("long")


def tops(nodes: DataFrame) -> DataFrame:
    """The top of every superblock, as nodes of the next tree up."""

    def top(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        size = int(rows["size"].iloc[0])
        found = levels_of(rows.sort_values("at")["digest"].tolist(), size)[-1]
        return pd.DataFrame({"tree": [key[0]], "at": [key[1]], "size": [-(-size // BLOCK)], "digest": found})

    return nodes.select("tree", "at", "size", "digest").groupBy("tree", block().alias("block")).applyInPandas(top, NODES)


def stacked(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the tops above them, up to one node for each tree."""
    stack = [nodes]
    while (stack[-1].agg(F.max("size")).first()[0] or 1) > 1:
        stack.append(saved(tops(stack[-1])))
    return stack


def outer_of(nodes: DataFrame, outer: DataFrame) -> DataFrame:
    """The siblings above each node, given those above each superblock."""

    def join(key: tuple, rows: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        rows, known = rows.sort_values("at"), top.iloc[0]
        found = proofs(levels_of(rows["digest"].tolist(), int(rows["size"].iloc[0])), known["before"], known["after"])
        before, after = map(list, zip(*found, strict=True))
        return pd.DataFrame({"tree": rows["tree"], "at": rows["at"], "before": before, "after": after, "subroot": known["subroot"], "root": known["root"]})

    return nodes.groupBy("tree", block().alias("block")).cogroup(outer.groupBy("tree", "at")).applyInPandas(join, OUTER)


def descended(stack: list[DataFrame], outer: DataFrame) -> DataFrame:
    """The siblings above each superblock of the lowest nodes, given those above each tree's root."""
    for nodes in reversed(stack[1:]):
        outer = outer_of(nodes, outer)
    return outer


def manifest(rows: DataFrame, fields: Sequence[str], key: str, group: str, received: Mapping[str, str] | None = None) -> DataFrame:
    """The proof of every row of ``rows``, and whether the row as received still leads to the root.

    A leaf is the digest of ``fields``. The leaves of one value of ``group``
    (a string or null) stand in the order of ``key``, nulls first, and the
    groups in the order of their values as UTF-8 bytes, null first.
    ``received`` names the column that holds a field's value in the copy to be
    checked, for fields that may differ there.

    Returns ``key``, leaf, subroot (the group's), root, proof_sha256 (the
    digest of all siblings, from the leaf's upwards), folded_root (from the
    leaf as received and the siblings) and verified. Repeated rows are leaves
    of their own, and equal keys stand in the order of their leaves. An empty
    table has no root and returns no rows.
    """
    import_on_workers(rows.sparkSession)
    received = received or {}
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), leaf([F.col(c) for c in fields]).alias("digest"), leaf([F.col(received.get(c, c)) for c in fields]).alias("received"))
    # Copies of one row have a place of their own, so that sorting can part them.
    leaves = ranked(saved(leaves).withColumn("copy", F.monotonically_increasing_id()), ["key", "digest", "copy"]).drop("copy")
    stack = stacked(leaves)
    one = F.lit("").alias("tree")
    groups = ranked(stack[-1].select(one, F.col("tree").alias("group"), "digest"), ["group"])
    upper = stacked(groups)
    none = F.array().cast("array<string>")
    first = F.lit(0).cast("long").alias("at")
    root = upper[-1].select(one, first, none.alias("before"), none.alias("after"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    of_groups = outer_of(groups, descended(upper, root)).join(groups.select("at", "group", "digest"), "at")
    of_groups = of_groups.select(F.col("group").alias("tree"), first, "before", "after", F.col("digest").alias("subroot"), "root")

    def prove(_: tuple, nodes: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        nodes, known = nodes.sort_values("at"), top.iloc[0]
        found = proofs(levels_of(nodes["digest"].tolist(), int(nodes["size"].iloc[0])), known["before"], known["after"])
        roots = [folded(node, *siblings) for node, siblings in zip(nodes["received"], found, strict=True)]
        digests = [digest("".join(left + right for left, right in zip(*siblings, strict=True))) for siblings in found]
        return pd.DataFrame(
            {"key": nodes["key"], "leaf": nodes["digest"], "subroot": known["subroot"], "root": known["root"], "proof_sha256": digests, "folded_root": roots, "verified": [r == known["root"] for r in roots]}
        )

    kind = rows.select(F.col(key).alias("key")).schema["key"].dataType.simpleString()
    schema = f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    blocks = leaves.groupBy("tree", block().alias("block"))
    return blocks.cogroup(descended(stack, of_groups).groupBy("tree", "at")).applyInPandas(prove, schema).withColumnRenamed("key", key)
