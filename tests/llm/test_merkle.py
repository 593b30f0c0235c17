"""Dataset proofs against a tree built in one place. All rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest

from orderlens.llm import merkle

H = lambda text: sha256(text.encode()).hexdigest()
SCHEMA = "doc_id long, lang string, text string, copy string, tree string, at long"


def reduced(nodes: list[str], paths: list[list[tuple[str, str]]], members: list[list[int]]) -> str:
    """The root of ``nodes``; adds each level's siblings to the paths of the members below."""
    while len(nodes) > 1:
        parents, below = [], []
        for i in range(0, len(nodes), 8):
            run = nodes[i : i + 8]
            for k in range(len(run)):
                for m in members[i + k]:
                    paths[m].append(("".join(run[:k]), "".join(run[k + 1 :])))
            parents.append(H("".join(run)))
            below.append([m for group in members[i : i + 8] for m in group])
        nodes, members = parents, below
    return nodes[0]


def expected(rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = [H("".join(map(field, r[:3]))) for r in rows]
    received = [H("".join(map(field, (*r[:2], r[3])))) for r in rows]
    paths = [[] for _ in rows]
    subroots, groups = {}, {}
    for lang in sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted((i for i, r in enumerate(rows) if r[1] == lang), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, leaves[i]))
        groups[lang] = own
        subroots[lang] = reduced([leaves[i] for i in own], paths, [[i] for i in own])
    root = reduced(list(subroots.values()), paths, list(groups.values()))
    out = []
    for i, r in enumerate(rows):
        node = received[i]
        for left, right in paths[i]:
            node = H(left + node + right)
        proof = H("".join(left + right for left, right in paths[i]))
        out.append((r[0], leaves[i], subroots[r[1]], root, proof, node, node == root))
    return out


def rows_of(count: int):
    langs = ["en", "en", "en", "en", "de", "é", None, "", "z"]
    rows = [(i * 7 % count, langs[i % 9], f"Text {i}" * (i % 4), f"Text {i}" * (i % 4) if i % 5 else "changed", "own", i) for i in range(count)]
    return [*rows, (None, "en", None, None, None, None), (0, "lone", "x", "x", "own", 1), *[rows[0]] * 3]


@pytest.mark.parametrize("count", [1, 9, 700, 5000])
def test_proofs_equal_a_tree_built_in_one_place(spark, count):
    rows = rows_of(count)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = merkle.manifest(table, ["doc_id", "lang", "text"], "doc_id", "lang", received={"text": "copy"})
    key = lambda r: (r[0] is not None, r)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    same = lambda rows: sorted((tuple("" if v is None else str(v) for v in r) for r in rows))
    assert same(found.collect()) == same(expected(rows))


def test_one_row_and_no_rows(spark):
    rows = [(5, None, "only", "only", "", 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    fields = ["doc_id", "lang", "text"]
    (row,) = merkle.manifest(table, fields, "doc_id", "lang").collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == H("")
    assert merkle.manifest(table.limit(0), fields, "doc_id", "lang").collect() == []
