"""Model queries against brute-force fits on made-up rows, and held-out accuracy on real extracts.

All keys, people, dates and amounts built below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import numpy as np

from orderlens.operators import models
from orderlens.sources.schemas import CUSTOMERS, ORDERS, PAYMENTS
from orderlens.sources.tables import read_table
from tests.conftest import data_root

T = dt.datetime


def oid(n: int) -> str:
    return f"{n:032x}"


def test_forecast_matches_least_squares(spark):
    # SP: 3, 5, ... orders in the twelve months up to 2023-06, one month empty;
    # RJ: a single order in 2023-06; a July order lies after the cutoff.
    sp_counts = {m: 3 + 2 * m for m in range(12)}
    sp_counts[4] = 0
    rows, n = [], 0
    for m, c in sp_counts.items():
        month = dt.date(2022, 7, 1)
        y, mo = divmod(month.month - 1 + m, 12)
        for i in range(c):
            n += 1
            rows.append((oid(n), "c_sp", "delivered", T(month.year + y, mo + 1, 1 + i % 27), None, None, None, None))
    rows.append((oid(n + 1), "c_rj", "delivered", T(2023, 6, 9), None, None, None, None))
    rows.append((oid(n + 2), "c_sp", "delivered", T(2023, 7, 2), None, None, None, None))
    orders = spark.createDataFrame(rows, ORDERS)
    customers = spark.createDataFrame([("c_sp", "p1", "1", "x", "SP"), ("c_rj", "p2", "2", "y", "RJ")], CUSTOMERS)
    got = {
        (r["customer_state"], r["forecast_month"]): (r["forecast_orders"], r["trend_per_month"])
        for r in models.monthly_order_forecast(orders, customers, "2023-06-01").collect()
    }
    x = np.arange(-11, 1, dtype=float)
    for state, ys in (("SP", [sp_counts[m] for m in range(12)]), ("RJ", [0] * 11 + [1])):
        slope, intercept = np.polyfit(x, np.array(ys, dtype=float), 1)
        for step, month in ((1, dt.date(2023, 7, 1)), (2, dt.date(2023, 8, 1)), (3, dt.date(2023, 9, 1))):
            forecast, trend = got[(state, month)]
            assert abs(forecast - max(0.0, intercept + slope * step)) < 1e-9
            assert abs(trend - slope) < 1e-9
    assert len(got) == 6


def test_rfm_values_and_segments(spark):
    orders = spark.createDataFrame(
        [
            (oid(1), "c1", "delivered", T(2023, 1, 1), None, None, None, None),
            (oid(1), "c1", "delivered", T(2023, 1, 1), None, None, None, None),
            (oid(2), "c2", "delivered", T(2023, 3, 1), None, None, None, None),
            (oid(3), "c3", "delivered", T(2023, 3, 11), None, None, None, None),
            (oid(4), "c4", "delivered", T(2023, 2, 1), None, None, None, None),
            (oid(5), "c5", "delivered", T(2023, 2, 1), None, None, None, None),
            (oid(6), "c6", "delivered", None, None, None, None, None),
        ],
        ORDERS,
    )
    customers = spark.createDataFrame(
        [("c1", "A", "1", "x", "SP"), ("c2", "A", "1", "x", "SP"), ("c3", "B", "1", "x", "SP"),
         ("c4", "C", "1", "x", "SP"), ("c5", "D", "1", "x", "SP"), ("c6", "E", "1", "x", "SP")],
        CUSTOMERS,
    )
    payments = spark.createDataFrame(
        [(oid(1), 1, "card", 1, Decimal("10.00")), (oid(1), 1, "card", 1, Decimal("10.00")),
         (oid(2), 1, "card", 1, Decimal("5.50")), (oid(3), 1, "card", 1, Decimal("7.00")),
         (oid(4), 1, "card", 1, Decimal("20.00")), (oid(5), 1, "card", 1, Decimal("20.00"))],
        PAYMENTS,
    )
    out = {r["customer_unique_id"]: r for r in models.rfm_kmeans_segments(orders, customers, payments, k=2).collect()}
    assert set(out) == {"A", "B", "C", "D"}
    assert (out["A"]["recency_days"], out["A"]["frequency"], out["A"]["monetary"]) == (10.0, 2, Decimal("15.50"))
    assert (out["B"]["recency_days"], out["B"]["frequency"], out["B"]["monetary"]) == (0.0, 1, Decimal("7.00"))
    assert out["C"]["recency_days"] == 38.0 and out["C"]["monetary"] == Decimal("20.00")
    # Identical features land in the same segment; segments are 0..k-1.
    assert out["C"]["segment"] == out["D"]["segment"]
    assert {r["segment"] for r in out.values()} <= {0, 1}


def test_review_text_beats_majority_on_held_out_reviews(spark):
    rows = models.review_text_rows(read_table(spark, os.path.join(data_root(), "sf0.01"), "market_reviews"))
    train, holdout = models.review_text_split(rows)
    model = models.review_text_pipeline().fit(train)
    scored = models.score_review_text(model, holdout).join(holdout.select("review_id", "order_id", "label"), ["review_id", "order_id"])
    r = scored.selectExpr(
        "avg(cast((p_satisfied >= 0.5) = (label = 1.0) as double)) AS accuracy", "avg(label) AS positive_share"
    ).collect()[0]
    majority = max(r["positive_share"], 1 - r["positive_share"])
    assert r["accuracy"] > majority + 0.05


def test_repeat_propensity_ranks_held_out_people_above_chance(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from orderlens.sources.tables import MarketTables

    t = MarketTables.load(spark, os.path.join(data_root(), "sf0.01"))
    feats = models.first_order_features(t.orders, t.customers, t.payments, t.reviews)
    train, holdout = models.repeat_propensity_split(feats)
    scored = models.score_repeat_propensity(models.fit_repeat_propensity(train), holdout)
    rows = scored.join(holdout.select("customer_unique_id", "label"), "customer_unique_id")
    stats = rows.selectExpr(
        "count(*) AS n", "count(DISTINCT customer_unique_id) AS people",
        "min(repeat_probability) AS lo", "max(repeat_probability) AS hi",
    ).collect()[0]
    assert stats["n"] == stats["people"] == holdout.count()
    assert 0.0 <= stats["lo"] <= stats["hi"] <= 1.0
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="repeat_probability").evaluate(
        rows.selectExpr("label", "repeat_probability")
    )
    assert auc > 0.5


def test_repeat_propensity_learns_from_facts_that_are_named(spark):
    """Made-up people: those who gave five stars come back, whatever their region."""
    rows = [(f"p{i}", "SP", 3.0, 0.0, float(i % 5 + 1), 0.0, 0.0, 0.0, float(i % 5 == 4)) for i in range(200)]
    columns = "customer_unique_id string, region string, log_value double, no_value double, score double, no_score double, delay_days double, not_delivered double, label double"
    people = spark.createDataFrame(rows, columns)
    model = models.fit_repeat_propensity(people, models.FACTS)
    found = {r.customer_unique_id: r.repeat_probability for r in models.score_repeat_propensity(model, people).collect()}
    assert found["p4"] > 0.4 > 0.1 > found["p0"]
    only_region = models.fit_repeat_propensity(people)
    assert {round(r.repeat_probability, 6) for r in models.score_repeat_propensity(only_region, people).collect()} == {0.2}
