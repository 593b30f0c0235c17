"""Exact quantiles against sorting each group, on samples the test builds."""

from __future__ import annotations

import math
import random

from orderlens.operators.quantiles import exact_quantiles

TARGETS = {"p10": "0.1", "p50": "0.5", "p90": "0.9", "p100": "1"}


def brute(values: list[float], q: float) -> float:
    d = sorted(values)
    return d[max(math.ceil(round(q * len(d), 9)), 1) - 1]


def test_matches_sorting_with_a_crowded_bucket(spark):
    rng = random.Random(7)
    rows = []
    # Group "hot": thousands of distinct values inside one coarse bucket, a
    # few far away, repeated values and negatives.
    for _ in range(6000):
        rows.append(("hot", rng.randint(0, 3_599_999_999) / 3_600_000_000.0))
    rows += [("hot", -5.25), ("hot", -5.25), ("hot", 40.0), ("hot", 0.5), ("hot", 0.5)]
    # Group "thin": one value; group "spread": integers over a wide range.
    rows.append(("thin", 2.0))
    rows += [("spread", float(rng.randint(-500, 500))) for _ in range(777)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "x", TARGETS).collect()}
    groups: dict[str, list[float]] = {}
    for g, x in rows:
        groups.setdefault(g, []).append(x)
    assert set(got) == set(groups)
    for g, xs in groups.items():
        for name, q in TARGETS.items():
            assert got[g][name] == brute(xs, float(q)), (g, name)


def test_fanouts_do_not_change_the_answer(spark):
    rng = random.Random(11)
    rows = [("a", rng.uniform(-3, 3)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, x double")
    plain = exact_quantiles(df, ["g"], "x", TARGETS, fanouts=()).collect()[0]
    deep = exact_quantiles(df, ["g"], "x", TARGETS, width=2.0, fanouts=(16, 16, 16)).collect()[0]
    xs = [x for _, x in rows]
    for name, q in TARGETS.items():
        assert plain[name] == deep[name] == brute(xs, float(q))
