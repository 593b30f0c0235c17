"""Mined URL rules. All URLs are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from orderlens.llm import url_rules

RULES = [url_rules.HostRule("block", "bad.example"), url_rules.HostRule("allow", "good.example")]


def judged(spark, urls):
    pages = spark.createDataFrame([(u, "own") for u in urls], "url string, Tokens string")
    return {r.url: r.url_verdict for r in url_rules.judged(pages, RULES, min_support=0.05).collect()}


def test_rules_are_mined_from_listed_hosts_and_reach_deep_tokens(spark):
    deep = "/".join("abcdefghijklmnopqrstuvwxyz")  # one long path in common, whose parts never occur apart
    labelled = [f"http://h{i}.bad.example/{deep}/casino/{i}" for i in range(40)] + [f"http://h{i}.good.example/{deep}/garden/{i}" for i in range(40)]
    open_urls = [f"http://a.b.c.d.e.f.other.example/{deep}/casino/7", f"http://other.example/{deep}/garden/7", "http://other.example/", "http://x.example/casino"]
    found = judged(spark, [*labelled, *open_urls, None, "", labelled[0]])
    assert [found[u].verdict for u in open_urls] == ["block", "allow", "allow", "block"]
    assert all(found[u].rule is None for u in open_urls) and found[None].verdict == "allow"


def test_mined_rules_have_their_support_and_confidence(spark):
    rows = [(["host:x", "path:a"], "block")] * 18 + [(["host:x", "path:b"], "allow")] * 20 + [(["host:x", "path:a", "path:c"], "allow")] * 2 + [([], "allow")] * 10
    rules = url_rules.mine(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.03, 0.85)
    assert {(r.groups, r.verdict, round(r.confidence, 3), round(r.support, 3)) for r in rules} == {
        ((("path:a",),), "block", 0.9, 0.36),
        ((("path:b",),), "allow", 1.0, 0.4),
        ((("path:c",),), "allow", 1.0, 0.04),
    }


def test_all_of_many_groups_are_mined(spark):
    chance = random.Random(5)
    names = [f"path:{c}" for c in "abcdefghijklmnopqrst"]
    rows = []
    for _ in range(60):  # 13 to 15 tokens each; a verdict needs two of the most frequent ones
        own = sorted(chance.sample(names[2:], 13) + [x for x in names[:2] if chance.random() < 0.8])
        rows.append((own, "block" if {"path:a", "path:b"} <= set(own) else "allow"))
    seen: dict[tuple, Counter] = {}
    for own, verdict in rows:
        for size in range(1, 5):
            for part in combinations(own, size):
                seen.setdefault(part, Counter())[verdict] += 1
    expected: dict[tuple, tuple] = {}
    for part in sorted(seen, key=len):
        (verdict, hits), n = seen[part].most_common(1)[0], seen[part].total()
        inside = (expected.get(x) for size in range(1, len(part)) for x in combinations(part, size))
        if hits >= 0.2 * 60 and hits / n >= 0.9 and not any(r and r[0] == verdict and r[1] >= hits / n for r in inside):
            expected[part] = (verdict, hits / n, hits / 60)
    found = url_rules.mine(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.2, 0.9)
    short = {tuple(sorted(g[0] for g in r.groups)): (r.verdict, r.confidence, r.support) for r in found if len(r.groups) < 5}
    assert short == expected and short["path:a", "path:b"][:2] == ("block", 1.0)


def test_nested_folders_give_no_combinations(spark):
    folders = [f"path:{i:02}x" for i in range(40)]
    rows = [([*folders[: i % 40 + 1], f"path:{word}"], verdict) for i in range(80) for word, verdict in (("casino", "block"), ("garden", "allow"))]
    rules = url_rules.mine(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.005, 0.9)
    assert {(r.groups, r.verdict) for r in rules} == {((("path:casino",),), "block"), ((("path:garden",),), "allow")}


def test_nothing_to_mine(spark):
    assert url_rules.mine(spark.createDataFrame([], "tokens array<string>, verdict string")) == []
    assert url_rules.judged(spark.createDataFrame([], "url string"), RULES).select(F.col("url_verdict.*")).collect() == []
