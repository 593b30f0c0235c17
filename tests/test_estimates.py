"""Approximate and sampled queries stay inside their stated error bounds.

Each estimate is compared with an exact brute-force computation over the
same extracts.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from orderlens.operators import approx, reviews
from orderlens.operators.people import PERSON, TS, customer_orders
from orderlens.functions import month_start
from orderlens.sources.schemas import ORDERS
from orderlens.sources.tables import MarketTables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def t(spark):
    return MarketTables.load(spark, os.path.join(data_root(), "sf0.01"))


def test_monthly_active_estimate_within_bound(t):
    est = {r[0]: r[2] for r in approx.approx_monthly_active_customers(t.orders, t.customers).collect()}
    co = customer_orders(t.orders, t.customers).where(F.col(TS).isNotNull())
    exact = {r[0]: r[1] for r in co.groupBy(month_start(TS)).agg(F.count_distinct(PERSON)).collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        if n < 100:
            assert est[m] == n
        else:
            assert abs(est[m] - n) <= 0.05 * n


def test_value_quantiles_rank_bound(t):
    got = approx.approx_order_value_quantiles_by_state(t.orders, t.customers, t.payments).collect()
    vals = (
        t.payments.distinct().groupBy("order_id").agg(F.sum("payment_value").cast("double").alias("v")).where("v IS NOT NULL")
    )
    dim = t.customers.select("customer_id", F.upper(F.trim("customer_state")).alias("st")).distinct()
    sample = (
        t.orders.select("order_id", "customer_id").join(dim, "customer_id").where("st IS NOT NULL AND st <> ''")
        .select("st", "order_id").distinct().join(vals, "order_id")
    )
    by_state = {}
    for st, v in sample.select("st", "v").collect():
        by_state.setdefault(st, []).append(v)
    for row in got:
        xs = sorted(by_state[row["customer_state"]])
        n = len(xs)
        assert row["orders"] == n
        for q, value in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            share = sum(1 for x in xs if x <= value) / n
            assert q - 0.01 - 1.0 / n <= share <= q + 0.01 + 1.0 / n


def test_top_cities_are_exact(t):
    got = approx.approx_top_cities(t.orders, t.customers).collect()
    assert len(got) == 20 and len({(r[0], r[1]) for r in got}) == 20
    counts = (
        t.orders.select("customer_id")
        .join(t.customers.select("customer_id", F.lower(F.trim("customer_city")).alias("c"), F.upper(F.trim("customer_state")).alias("s")).distinct(), "customer_id")
        .groupBy("c", "s").count()
    )
    exact = {(r[0], r[1]): r[2] for r in counts.collect()}
    for city, state, n in got:
        assert exact[(city, state)] == n


def test_sampled_rate_close_to_exact(spark):
    big = MarketTables.load(spark, os.path.join(data_root(), "sf0.1"))
    row = approx.sampled_repeat_rate(big.orders, big.customers).first()
    per = customer_orders(big.orders, big.customers, "order_id").groupBy(PERSON).agg(F.count_distinct("order_id").alias("n"))
    total, rep = per.agg(F.count("*"), F.count_if(F.col("n") > 1)).first()
    assert abs(row["sampled_customers"] - 0.1 * total) <= 0.1 * 0.1 * total
    assert abs(row["estimated_rate_pct"] - 100.0 * rep / total) <= 1.0


def test_gap_significance_matches_direct_formula(t):
    by = reviews.repeat_rate_by_first_review(t.orders, t.customers, t.reviews)
    (n1, r1), (n2, r2) = [(r["customers"], r["repeat_customers"]) for r in by.collect()]
    got = approx.repeat_rate_gap_significance(by).first()
    p = (r1 + r2) / (n1 + n2)
    z = (r2 / n2 - r1 / n1) / math.sqrt(p * (1 - p) * (1 / n1 + 1 / n2))
    assert got["gap_pp"] == pytest.approx(100 * (r2 / n2 - r1 / n1), abs=1e-9)
    assert got["z"] == pytest.approx(z, rel=1e-9)
    assert got["p_value"] == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-9)
    assert got["significant"] == (got["p_value"] < 0.05)


def test_error_function(spark):
    from orderlens.operators.repeat import erfc

    values = [i / 20 for i in range(140)]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", erfc(F.col("x")).alias("y")).collect()
    assert all(r.y == pytest.approx(math.erfc(r.x), rel=1e-10) for r in rows)


def test_stage_duration_quantiles_of_known_hours(spark):
    """Made-up orders of one month, approved 1 to 200 hours after purchase; repeated rows count once."""
    start = dt.datetime(2022, 3, 1)
    rows = [(f"o{h}", "k", "approved", start, start + dt.timedelta(hours=h), None, None, None) for h in range(1, 201)]
    got = approx.approx_stage_duration_quantiles(spark.createDataFrame(rows + rows[:50], ORDERS)).collect()
    assert [(r.purchase_month, r.pairs) for r in got] == [(start.date(), 200)]
    assert abs(got[0].p50_hours - 100) <= 1 and abs(got[0].p90_hours - 180) <= 1
