"""Plan shape of every read-only job: the properties that keep it working on skewed data.

A person or order key can hold a large share of all rows (a shared guest
account), so no job may gather a key's rows into one window task; the only
person-keyed window is the first-two-orders ranking, which must be cut to two
rows per person in every task before its shuffle. No job may evaluate Python
row by row.
"""

from __future__ import annotations

import os
import re

import pytest

from orderlens.plans import jobs
from tests.conftest import data_root

READ_ONLY_JOBS = (
    "order_funnel", "stage_counts", "funnel_value_at_risk", "biggest_funnel_leak", "funnel_report",
    "funnel_by_purchase_month", "funnel_by_state", "stage_durations", "value_at_risk_by_state",
    "milestone_sequence_audit", "cohort_retention", "retention_matrix", "acquisition_cohorts",
    "order_activity", "cohort_sizes", "eligible_cohorts", "retention_range", "monthly_order_volume",
    "retention_by_state", "average_retention_curve", "overall_repeat_rate",
    "repeat_rate_by_observation_window", "censoring_bias", "censoring_balance", "customer_orders",
    "orders_per_customer", "first_orders", "repeat_rate_by_cohort_month", "time_to_second_order",
    "repeat_survival_curve", "repeat_rate_by_first_review", "latest_reviews", "duplicate_review_audit",
    "geo_segmentation", "top_segments", "order_values", "average_order_value", "segment_ranking",
    "repeat_rate_comparison", "repeat_rate_by_review_score", "key_profile", "simultaneous_order_audit",
    "orphan_payments_audit", "orders_without_customer_audit", "region_code_audit",
    "late_delivery_rate_by_state", "delivery_promise_accuracy", "review_score_by_delivery_delay",
    "payment_mix_by_month", "review_text_profile", "approx_monthly_active_customers",
    "approx_order_value_quantiles_by_state", "approx_stage_duration_quantiles", "approx_top_cities",
    "sampled_repeat_rate", "repeat_rate_gap_significance", "repeat_rate",
)

ROW_KEYS = ("customer_unique_id", "customer_id", "order_id", "review_id")


def _plan(spark, name: str) -> str:
    df = getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001"))
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_window_over_a_row_key(spark, name):
    plan = _plan(spark, name)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for key in ROW_KEYS:
        if not re.search(rf"windowspecdefinition\({key}#", plan):
            continue
        # Allowed only behind a partial top-k that runs before the shuffle.
        assert re.search(rf"WindowGroupLimit \[{key}#\d+\], .*, Partial", plan), (name, key)


def test_known_partial_top_two(spark):
    assert re.search(r"WindowGroupLimit \[customer_unique_id#\d+\], .*row_number\(\), 2, Partial", _plan(spark, "time_to_second_order"))


def test_ingest_counts_versions_without_a_key_window(spark):
    from orderlens.plans import ingest
    from orderlens.sources.tables import read_table

    folder = os.path.join(data_root(), "sf0.001")
    for split, table in ((ingest.customer_rows, "market_customers"), (ingest.payment_rows, "market_payments")):
        clean, quarantine = split(read_table(spark, folder, table))
        for df in (clean, quarantine):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "windowspecdefinition" not in plan, table
