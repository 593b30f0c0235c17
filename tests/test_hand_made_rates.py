"""First orders, review scores and region ranks on hand-made rows with known answers.

All keys, people and amounts are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime as T
from decimal import Decimal

import pytest

from orderlens.operators import people, reviews, segments
from orderlens.sources.schemas import CUSTOMERS, ORDERS, REVIEWS


@pytest.fixture(scope="module")
def shop(spark):
    """A and C came back, B has two orders of the same second, D came once, E has no time."""
    bought = [("a1", "A", T(2018, 1, 5)), ("a2", "A", T(2018, 2, 5)), ("b2", "B", T(2018, 1, 9)), ("b1", "B", T(2018, 1, 9)), ("c1", "C", T(2018, 2, 1)), ("c2", "C", T(2018, 7, 1)), ("d1", "D", T(2018, 3, 1)), ("e1", "E", None)]
    orders = spark.createDataFrame([(o, "k" + o, "created", at, None, None, None, None) for o, _, at in bought], ORDERS)
    customers = spark.createDataFrame([("k" + o, who, "01001", "x", "SP") for o, who, _ in bought], CUSTOMERS)
    scores = [("a1", 5), ("a2", 1), ("b1", None), ("c1", 4), ("d1", 1)]
    asked = spark.createDataFrame([("r" + o, o, score, None, None, T(2018, 8, 1), None) for o, score in scores], REVIEWS)
    return orders, customers, asked


def test_first_orders_break_ties_by_id(shop):
    found = people.first_orders(*shop[:2]).collect()
    assert {(r[0], r["first_order_id"], r["total_orders"]) for r in found} == {("A", "a1", 2), ("B", "b1", 2), ("C", "c1", 2), ("D", "d1", 1), ("E", "e1", 1)}


def test_repeat_rate_by_review_score(shop):
    found = reviews.repeat_rate_by_review_score(*shop).collect()
    assert [(r["review_score"], r["customers"], r["repeat_customers"], float(r["repeat_purchase_rate_pct"])) for r in found] == [(1, 1, 0, 0.0), (4, 1, 1, 100.0), (5, 1, 1, 100.0), (None, 1, 1, 100.0)]


def test_censoring_balance_counts_full_windows(shop):
    """Six months before August 2018 end with February, so only D's first order is too late; a missing score counts as low."""
    found = reviews.censoring_balance(*shop, last_complete_month="2018-08-01").collect()
    assert [(r["customers"], r["fair_window_customers"], float(r["fair_window_pct"])) for r in found] == [(2, 1, 50.0), (2, 2, 100.0)]


def test_segment_ranking_and_comparison(spark):
    rows = [("SP", 100, 3.0, Decimal("50.00")), ("RJ", 40, 5.0, Decimal("60.00")), ("MG", 16, 3.0, Decimal("40.00"))]
    regions = spark.createDataFrame(rows, "customer_state string, order_count long, repeat_purchase_rate_pct double, avg_order_value decimal(18,2)")
    ranked = [(r[0], r[1], r[2], r[3], r[4] and float(r[4])) for r in segments.segment_ranking(regions).collect()]
    assert ranked == [("SP", 100, 2, 2, 2.5), ("RJ", 40, 1, 1, 2.5), ("MG", 16, 2, 3, None)]
    groups = spark.createDataFrame([("satisfied", 4.0)], "review_group string, repeat_purchase_rate_pct double")
    assert {tuple(r) for r in segments.repeat_rate_comparison(groups, regions).collect()} == {("review", "satisfied", 4.0), ("state", "SP", 3.0), ("state", "RJ", 5.0), ("state", "MG", 3.0)}
