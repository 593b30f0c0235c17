"""Change points, the hazard model and expected orders against plain computations. All rows built here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators import drivers, people, repeat, returning
from orderlens.plans import studies
from orderlens.sources.tables import MarketTables

LAST = "2023-08-01"


@pytest.mark.parametrize("seed", range(12))
def test_segments_cost_the_least_of_all_divisions(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(1, 11))
    x = np.log1p(np.concatenate([rng.integers(0, 4, n // 2), rng.integers(20, 26, n - n // 2)])) if seed % 4 else np.full(n, 2.0)
    price = 3 * (np.mean(np.diff(x) ** 2) / 2 if n > 1 else 0) * math.log(n)
    cost = lambda starts: sum(((p - p.mean()) ** 2).sum() + price for p in np.split(x, starts[1:]))
    every = [(0, *cut) for size in range(n) for cut in combinations(range(1, n), size)]
    least = min(map(cost, every))
    equal = [s for s in every if cost(s) <= least + 1e-9]
    assert tuple(drivers.segments_of(x)) == min(equal, key=lambda s: (len(s), [-k for k in s]))


def test_weeks_without_orders_count_and_partial_weeks_do_not(spark):
    day = lambda text: dt.datetime.fromisoformat(text)
    placed = ["2023-01-04", "2023-01-09", "2023-01-15", "2023-01-29", "2023-02-06"]  # a Wednesday first, so weeks start on January 9th
    orders = spark.createDataFrame([(f"o{i}", f"c{i}", day(p)) for i, p in enumerate(placed)], "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz")
    customers = spark.createDataFrame([(f"c{i}", "p", " sp " if i else "RJ") for i in range(5)], "customer_id string, customer_unique_id string, customer_state string")
    rows = drivers.volume_change_points(orders, customers, "2023-02-10").collect()
    assert {r.customer_state for r in rows} == {"SP"} and sum(r.orders for r in rows) == 3
    assert min(r.segment_start for r in rows) == dt.date(2023, 1, 9) and max(r.segment_end for r in rows) == dt.date(2023, 2, 5)


def test_hazard_cases_match_the_survival_curve(spark, sf001):
    t = MarketTables(spark, sf001)
    cases = returning.second_order_cases(t.orders, t.customers, t.payments, t.reviews, LAST).collect()
    for r in repeat.repeat_survival_curve(t.orders, t.customers, LAST).collect():
        assert sum(c.people for c in cases if c.month >= r.month_number) == r.at_risk
        assert sum(c.people for c in cases if c.again and c.month == r.month_number) == r.events


def test_hazard_model_equals_regression_on_single_cases(spark):
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(60):
        facts = [bool(x) for x in rng.integers(0, 2, 5)]
        rows.append((*facts, [None, "A", "B", "C"][rng.integers(0, 4)], int(rng.integers(0, 14)), bool(rng.integers(0, 2)), int(rng.integers(1, 9))))
    rows = [(*r[:7], r[7] and r[6] <= 12, r[8]) for r in rows]
    schema = ", ".join(f"{name} boolean" for name in returning.FACTORS) + ", region string, month int, again boolean, people long"
    found = {r.factor: r for r in returning.repeat_hazard_model(spark.createDataFrame(rows, schema)).collect()}
    sizes = {region: sum(r[8] for r in rows if r[5] == region) for region in "ABC"}
    regions = sorted(set("ABC") - {max(sizes, key=lambda k: (sizes[k], -ord(k)))})
    assert list(found) == [*returning.FACTORS, *regions]
    x, y = [], []
    for r in rows:
        for month in range(min(r[6], 12) + 1):
            case = [float(month == m) for m in range(13)] + [float(f) for f in r[:5]] + [float(r[5] == region) for region in regions]
            x += [case] * r[8]
            y += [float(r[7] and month == r[6])] * r[8]
    x, y, b = np.array(x), np.array(y), np.zeros(18 + len(regions))
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ b))
        curve = x.T @ ((p * (1 - p))[:, None] * x) + 0.01 * np.eye(len(b))
        b -= np.linalg.solve(curve, x.T @ (p - y) + 0.01 * b)
    errors = np.sqrt(np.diag(np.linalg.inv(curve)))
    for k, r in enumerate(found.values()):
        assert r.odds_ratio == pytest.approx(math.exp(b[13 + k]), rel=1e-8) and r.standard_error == pytest.approx(errors[13 + k], rel=1e-6)


def test_expected_orders_on_months_already_known(spark, sf001):
    t = MarketTables(spark, sf001)
    placed = people.timed_person_orders(t.orders, t.customers).cache()
    start, end = dt.date(2023, 3, 1), dt.date(2023, 9, 1)
    before = placed.where(F.col(people.TS) < F.lit(start).cast("timestamp_ntz"))
    rate = returning.fit_order_rate(placed, start, (end - start).days)
    assert rate == pytest.approx(returning.fit_order_rate(before, start, (end - start).days))  # later orders change nothing
    later = placed.where((F.col(people.TS) >= F.lit(start).cast("timestamp_ntz")) & (F.col(people.TS) < F.lit(end).cast("timestamp_ntz"))).groupBy(people.PERSON).count()
    rows = returning.expected_future_orders(placed, rate, start).join(later, people.PERSON, "left").fillna(0).where("orders_to_date <= 100").toPandas()
    actual = rows["count"].sum()
    assert len(rows) == before.select(people.PERSON).distinct().count() - 1  # without the shared account
    assert abs(rows.expected_orders.sum() - actual) <= 0.1 * actual + 3 * actual**0.5
    came = rows["count"] > 0
    auc = lambda score: (score.rank()[came].sum() - came.sum() * (came.sum() + 1) / 2) / (came.sum() * (~came).sum())
    assert auc(rows.expected_orders) >= auc(rows.last_order_at)


def test_studies_of_no_orders(spark, sf0001):
    t = MarketTables(spark, sf0001)
    none = t.orders.limit(0)
    assert drivers.shipping_leak_hotspots(none, t.customers, t.payments, LAST).collect() == []
    assert drivers.region_gap_drivers(none, t.customers, t.payments, LAST).collect() == []
    assert drivers.volume_change_points(none, t.customers, "2023-08-31").collect() == []
    cases = returning.second_order_cases(none, t.customers, t.payments, t.reviews, LAST)
    assert [(r.factor, r.odds_ratio) for r in returning.repeat_hazard_model(cases).collect()] == [(name, 1.0) for name in returning.FACTORS]
    assert studies.expected_future_orders(spark, t.folder, "2021-01-01", "2021-02-01").collect() == []
