"""Ten hand-made orders with known answers, plus the tie, NULL and empty-input rules.

All keys, people and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.operators import cohorts, funnel, people, quality, repeat, reviews, segments, values
from orderlens.sources.schemas import CUSTOMERS, ORDERS, PAYMENTS, REVIEWS

T = dt.datetime
Y = T(2018, 1, 1)  # any milestone time
CUTOFF = "2018-08-01"


def _orders(spark):
    rows = [
        ("o01", "c01", "delivered", T(2018, 1, 31, 23, 59, 59), Y, Y, Y, T(2018, 2, 20)),
        ("o02", "c02", "delivered", T(2018, 2, 1, 0, 0, 0), Y, Y, Y, T(2018, 2, 20)),
        ("o03", "c03", "delivered", T(2018, 1, 10, 12), Y, Y, Y, T(2018, 2, 20)),
        ("o04", "c04", "shipped", T(2018, 1, 10, 12), Y, Y, None, T(2018, 2, 20)),
        ("o05", "c05", "approved", T(2018, 2, 28, 9), Y, None, None, T(2018, 3, 20)),
        ("o06", "c06", "approved", T(2018, 9, 3, 9), Y, None, None, T(2018, 9, 20)),
        ("o07", "c07", "delivered", T(2018, 3, 1, 0), None, Y, Y, T(2018, 3, 20)),
        ("o08", "c08", "created", T(2018, 10, 2, 8), None, None, None, T(2018, 10, 20)),
        ("o09", "c09", "delivered", T(2018, 1, 20, 10), Y, Y, Y, T(2018, 2, 20)),
        ("o10", "c10", "approved", T(2018, 4, 5, 10), Y, None, None, T(2018, 4, 20)),
    ]
    return spark.createDataFrame(rows, ORDERS)


def _customers(spark):
    rows = [
        ("c01", "A", "01001", "x", "SP"),
        ("c02", "A", "01001", "x", "SP"),
        ("c03", "B", "20000", "y", "RJ"),
        ("c04", "B", "20000", "y", "RJ"),
        ("c05", "C", "01001", "x", "SP"),
        ("c06", "C", "30000", "z", "MG"),
        ("c07", "D", "01001", "x", "SP"),
        ("c08", "E", "20000", "y", "RJ"),
        ("c09", "F", "30000", "z", "MG"),
    ]
    return spark.createDataFrame(rows, CUSTOMERS)


def _payments(spark):
    rows = [
        ("o01", 1, "credit_card", 1, Decimal("60.00")),
        ("o01", 2, "voucher", 1, Decimal("40.00")),
        ("o02", 1, "credit_card", 1, Decimal("50.00")),
        ("o03", 1, "credit_card", 1, Decimal("30.00")),
        ("o04", 1, "credit_card", 1, Decimal("70.00")),
        ("o05", 1, "credit_card", 1, Decimal("25.00")),
        ("o06", 1, "credit_card", 1, Decimal("80.00")),
        ("o08", 1, "credit_card", 1, Decimal("20.00")),
        ("o09", 1, "credit_card", 1, Decimal("10.00")),
        ("o99", 1, "credit_card", 1, Decimal("16.00")),
    ]
    return spark.createDataFrame(rows, PAYMENTS)


def _reviews(spark):
    d = dt.datetime
    rows = [
        ("r1", "o01", 1, None, None, d(2018, 2, 5), None),
        ("r2", "o01", 5, None, None, d(2018, 2, 9), None),
        ("r3", "o03", 3, None, None, d(2018, 1, 20), None),
        ("r4", "o03", 5, None, None, d(2018, 1, 20), None),
        ("r5", "o04", 5, None, None, d(2018, 1, 21), None),
        ("r6", "o06", 5, None, None, d(2018, 9, 10), None),
        ("r7", "o07", None, None, None, d(2018, 3, 9), None),
        ("r8", "o09", 4, None, None, d(2018, 1, 30), None),
    ]
    return spark.createDataFrame(rows, REVIEWS)


@pytest.fixture(scope="module")
def t(spark):
    return _orders(spark), _customers(spark), _payments(spark), _reviews(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_order_funnel(t):
    o, *_ = t
    assert rows(funnel.order_funnel(o).orderBy("stage_order")) == [
        (1, "Order Placed", 10, 100.0, None, None),
        (2, "Approved", 8, 80.0, 2, 20.0),
        (3, "Shipped", 6, 60.0, 2, 25.0),
        (4, "Delivered", 5, 50.0, 1, 16.67),
    ]


def test_cohort_retention(t):
    o, c, *_ = t
    got = rows(cohorts.cohort_retention(o, c, CUTOFF).orderBy("cohort_month", "month_number"))
    d = dt.date
    assert got == [
        (d(2018, 1, 1), 0, 3, 3, 100.0, 7, True),
        (d(2018, 1, 1), 1, 3, 1, 33.33, 7, True),
        (d(2018, 2, 1), 0, 1, 1, 100.0, 6, True),
        (d(2018, 2, 1), 7, 1, 1, 100.0, 6, False),
        (d(2018, 3, 1), 0, 1, 1, 100.0, 5, True),
        (d(2018, 10, 1), 0, 1, 1, 100.0, -2, False),
    ]


def test_repeat_rate_by_first_review(t):
    o, c, _, r = t
    got = rows(reviews.repeat_rate_by_first_review(o, c, r))
    assert got == [("1-3 stars (unsatisfied)", 2, 1, 50.0), ("4-5 stars (satisfied)", 2, 1, 50.0)]
    latest = dict(rows(reviews.latest_reviews(r)))
    assert latest["o01"] == 5 and latest["o03"] == 3 and latest["o07"] is None


def test_geo_segmentation(t):
    o, c, p, _ = t
    assert rows(segments.geo_segmentation(o, c, p)) == [
        ("SP", 4, 3, 1, 33.33, 58.33),
        ("RJ", 3, 2, 1, 50.0, 40.0),
        ("MG", 2, 2, 0, 0.0, 45.0),
    ]


def test_overall_and_window_rates(t):
    o, c, *_ = t
    assert rows(repeat.overall_repeat_rate(o, c)) == [(6, 3, 50.0)]
    got = rows(repeat.repeat_rate_by_observation_window(o, c, CUTOFF))
    assert got == [("6mo+ observation window", 4, 3, 75.0), ("under 6mo observation window (censored)", 2, 0, 0.0)]


def test_value_at_risk(t):
    o, _, p, _ = t
    assert rows(values.funnel_value_at_risk(o, p)) == [(2, 9, 44.56, 89.11)]


def test_retention_matrix_masks_unobserved(t):
    o, c, *_ = t
    m = rows(cohorts.retention_matrix(cohorts.cohort_retention(o, c, CUTOFF), min_size=1, min_months=6))
    assert m[0][:3] == ("2018-01", 100.0, 33.33) and all(v is None for v in m[0][3:])
    assert m[1][0] == "2018-02" and m[1][1] == 100.0 and all(v is None for v in m[1][2:])


def test_audits(t):
    o, c, _, r = t
    assert rows(reviews.duplicate_review_audit(r)) == [(6, 2, 2, 0)]
    assert rows(quality.simultaneous_order_audit(o, c)) == [(1, 1, 2)]
    assert rows(reviews.censoring_balance(o, c, r, CUTOFF)) == [
        ("1-3 stars (unsatisfied)", 2, 1, 50.0),
        ("4-5 stars (satisfied)", 2, 2, 100.0),
    ]


def test_empty_inputs(spark):
    o = spark.createDataFrame([], ORDERS)
    c = spark.createDataFrame([], CUSTOMERS)
    f = rows(funnel.order_funnel(o).orderBy("stage_order"))
    assert [r[2] for r in f] == [0, 0, 0, 0] and all(r[3] is None for r in f)
    assert rows(repeat.overall_repeat_rate(o, c)) == [(0, 0, None)]
    assert rows(funnel.biggest_funnel_leak(funnel.order_funnel(o))) == []


def test_negative_leak_and_label(spark):
    o = spark.createDataFrame(
        [("a", "ca", "shipped", Y, Y, Y, None, Y), ("b", "cb", "shipped", Y, None, Y, None, Y)], ORDERS
    )
    rep = rows(funnel.funnel_report(funnel.order_funnel(o)))
    assert rep[2][4] == -1 and rep[2][7] == "--1 (-100.00%)"
    assert rep[3][7] == "-2 (100.00%)" and rep[3][8] is True


def test_biggest_leak_exact_tie_on_large_counts(spark):
    # Made-up counts: both first transitions lose exactly a third, and the
    # cross products exceed the range of a 64-bit integer.
    counts = spark.createDataFrame(
        [(9 * 10**12, 6 * 10**12, 4 * 10**12, 4 * 10**12)], "placed long, approved long, shipped long, delivered long"
    )
    f = funnel.funnel_from_counts(counts)
    assert rows(funnel.biggest_funnel_leak(f)) == [("Order Placed", "Approved", 3 * 10**12, 33.33)]
    flags = [r[8] for r in rows(funnel.funnel_report(f))]
    assert flags == [False, True, False, False]


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(23, 4000), (-23, 4000), (1, 3), (2, 3)], "a long, b long")
    from orderlens.functions import pct

    assert [r[0] for r in df.select(pct("a", "b")).collect()] == [0.58, -0.58, 33.33, 66.67]


def test_review_ties_break_on_id_then_score(spark):
    d = dt.datetime(2020, 1, 1)
    r = spark.createDataFrame(
        [("r2", "o", 1, None, None, d, None), ("r1", "o", None, None, None, d, None), ("r1", "o", 4, None, None, d, None)],
        REVIEWS,
    )
    assert rows(reviews.latest_reviews(r)) == [("o", 4)]


def test_results_do_not_depend_on_partitioning(t):
    o, c, p, r = t
    a = rows(segments.geo_segmentation(o, c, p))
    b = rows(segments.geo_segmentation(o.repartition(7), c.repartition(3), p.repartition(5)))
    assert a == b
    assert sorted(rows(people.first_orders(o, c))) == sorted(rows(people.first_orders(o.repartition(4), c.repartition(2))))


def test_no_python_udf_in_plans(t):
    o, c, p, r = t
    for df in (
        cohorts.cohort_retention(o, c, CUTOFF),
        segments.geo_segmentation(o, c, p),
        reviews.repeat_rate_by_first_review(o, c, r),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_order_funnel_scans_orders_once(t):
    o, *_ = t
    plan = funnel.order_funnel(o)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") + plan.count("Relation") <= 1


def test_funnel_state_counts(t):
    o, c, *_ = t
    got = {r[0]: r[1:5] for r in rows(funnel.funnel_by_state(o, c))}
    assert got["SP"] == (4, 3, 3, 3) and got["RJ"] == (3, 2, 2, 1)


def test_month_offsets_count_calendar_months(spark):
    from orderlens.functions import months_from

    df = spark.createDataFrame([(dt.date(2018, 1, 31), dt.date(2018, 2, 1))], "a date, b date")
    assert df.select(months_from("a", "b")).first()[0] == 1
    assert df.select(F.lit(1)).count() == 1


def test_recommended_settings_scale_with_input(spark):
    from orderlens.plans import settings

    small = settings.recommended_conf(10 * 1024 * 1024, 8)
    big = settings.recommended_conf(100 * 1024**4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(big["spark.sql.shuffle.partitions"]) == 122_880  # 60 TiB shuffled, in 512 MiB each
    applied = settings.apply_unset(spark, small)
    # The test session was built with its own shuffle partition count, which wins.
    assert "spark.sql.shuffle.partitions" not in applied
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
