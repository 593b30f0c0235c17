"""Delivery against the promised day, on hand-made orders with known answers.

All keys, people and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from orderlens.operators import quality
from orderlens.plans.ingest import clean_orders
from orderlens.sources.schemas import CUSTOMERS, ORDERS

T = dt.datetime
PROMISED = T(2018, 1, 20)


def oid(n: int) -> str:
    return f"{n:032x}"


def _orders(spark):
    rows = [
        # Delivered late in the evening of the promised day: on time by calendar day.
        (oid(1), "c1", "delivered", T(2018, 1, 2), None, None, T(2018, 1, 20, 23), PROMISED),
        (oid(2), "c2", "delivered", T(2018, 1, 3), None, None, T(2018, 1, 18), PROMISED),
        (oid(3), "c3", "delivered", T(2018, 1, 4), None, None, T(2018, 1, 25), PROMISED),
        # The same order arriving twice merges into one order.
        (oid(3), "c3", "delivered", T(2018, 1, 4), None, None, T(2018, 1, 25), PROMISED),
        (oid(4), "c4", "delivered", T(2018, 1, 31, 23, 59), None, None, T(2018, 1, 31), PROMISED),
        # Not delivered, or delivered without a promise: not counted.
        (oid(5), "c5", "shipped", T(2018, 1, 5), None, None, None, PROMISED),
        (oid(6), "c6", "delivered", T(2018, 1, 6), None, None, T(2018, 1, 9), None),
        (oid(7), "c7", "delivered", T(2018, 2, 1), None, None, T(2018, 2, 10), T(2018, 2, 15)),
        # Customer without a region: dropped.
        (oid(8), "c8", "delivered", T(2018, 1, 7), None, None, T(2018, 1, 30), PROMISED),
    ]
    return spark.createDataFrame(rows, ORDERS)


def _customers(spark):
    rows = [
        ("c1", "A", "01001", "x", "SP"),
        ("c2", "B", "01001", "x", " sp "),
        ("c3", "C", "01001", "x", "SP"),
        ("c3", "C", "01001", "x", "SP"),
        ("c4", "D", "01001", "x", "SP"),
        ("c5", "E", "01001", "x", "SP"),
        ("c6", "F", "01001", "x", "SP"),
        ("c7", "G", "20000", "y", "RJ"),
        ("c8", "H", "20000", "y", None),
    ]
    return spark.createDataFrame(rows, CUSTOMERS)


def test_delivery_promise_accuracy(spark):
    out = quality.delivery_promise_accuracy(clean_orders(_orders(spark)), _customers(spark))
    assert out.columns == [
        "customer_state",
        "purchase_month",
        "delivered_orders",
        "early_orders",
        "on_time_orders",
        "late_orders",
        "late_pct",
        "mean_delay_days",
        "median_delay_days",
        "p90_delay_days",
        "max_delay_days",
    ]
    got = {(r["customer_state"], r["purchase_month"]): tuple(r)[2:] for r in out.collect()}
    # SP, January: delays -2, 0, 5 and 11 days.
    assert got[("SP", dt.date(2018, 1, 1))] == (4, 1, 1, 2, 50.0, 3.5, 0.0, 11.0, 11)
    assert got[("RJ", dt.date(2018, 2, 1))] == (1, 1, 0, 0, 0.0, -5.0, -5.0, -5.0, -5)
    assert len(got) == 2


def test_delivery_promise_accuracy_matches_brute_force(spark):
    """Percentiles over many delays match sorting each group's delays."""
    rows = []
    customers = []
    for i in range(400):
        state = ("SP", "RJ", "MG")[i % 3]
        delay = (i * 37) % 61 - 30
        delivered = PROMISED + dt.timedelta(days=delay)
        rows.append((oid(100 + i), f"k{i}", "delivered", T(2018, 1 + i % 2, 3), None, None, delivered, PROMISED))
        customers.append((f"k{i}", f"p{i}", "01001", "x", state))
    out = quality.delivery_promise_accuracy(
        clean_orders(spark.createDataFrame(rows, ORDERS)), spark.createDataFrame(customers, CUSTOMERS)
    )
    groups: dict[tuple, list[int]] = {}
    for i in range(400):
        key = (("SP", "RJ", "MG")[i % 3], dt.date(2018, 1 + i % 2, 1))
        groups.setdefault(key, []).append((i * 37) % 61 - 30)
    for r in out.collect():
        d = sorted(groups[(r["customer_state"], r["purchase_month"])])
        n = len(d)
        assert r["delivered_orders"] == n
        assert r["median_delay_days"] == d[-(-n // 2) - 1]
        assert r["p90_delay_days"] == d[-(-9 * n // 10) - 1]
        assert r["max_delay_days"] == d[-1]
        assert r["late_orders"] == sum(x > 0 for x in d)
    assert out.count() == len(groups)
