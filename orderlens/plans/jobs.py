"""Runnable analyses: each function reads the extracts in ``source_dir`` and returns its result.

Every function takes ``(spark, source_dir)``, where ``source_dir`` holds
``market_orders``, ``market_customers``, ``market_payments`` and
``market_reviews``, each as ``.parquet`` or ``.csv``. Analyses that judge how
long people were observed also take ``last_complete_month``. Results are lazy
DataFrames, except for jobs that write tables, which return the written
table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import approx, cohorts, funnel, lifetime, people, quality, repeat, reviews, segments, values
from orderlens.operators.cohorts import DEFAULT_CUTOFF
from orderlens.plans import ingest as _ingest
from orderlens.plans import report as _report
from orderlens.plans import tables as _tables
from orderlens.sources.sinks import job_folder
from orderlens.sources.tables import MarketTables, read_table


def _t(spark: SparkSession, source_dir: str) -> MarketTables:
    return MarketTables.load(spark, source_dir)


def _orders(spark, source_dir):
    return read_table(spark, source_dir, "market_orders")


# ---------------------------------------------------------------- funnel

def order_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.order_funnel(_orders(spark, source_dir))


def stage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.stage_counts(_orders(spark, source_dir))


def funnel_value_at_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return values.funnel_value_at_risk(t.orders, t.payments)


def biggest_funnel_leak(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.biggest_funnel_leak(funnel.order_funnel(_orders(spark, source_dir)))


def funnel_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.funnel_report(funnel.order_funnel(_orders(spark, source_dir)))


def funnel_by_purchase_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.funnel_by_purchase_month(_orders(spark, source_dir))


def funnel_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return funnel.funnel_by_state(t.orders, t.customers)


def stage_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.stage_durations(_orders(spark, source_dir))


def value_at_risk_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return values.value_at_risk_by_state(t.orders, t.customers, t.payments)


def milestone_sequence_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.milestone_sequence_audit(_orders(spark, source_dir))


# ---------------------------------------------------------------- cohorts

def cohort_retention(spark: SparkSession, source_dir: str, last_complete_month: str = DEFAULT_CUTOFF) -> DataFrame:
    t = _t(spark, source_dir)
    return cohorts.cohort_retention(t.orders, t.customers, last_complete_month)


def retention_matrix(spark: SparkSession, source_dir: str, last_complete_month: str = DEFAULT_CUTOFF) -> DataFrame:
    return cohorts.retention_matrix(cohort_retention(spark, source_dir, last_complete_month))


def acquisition_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return people.acquisition_cohorts(t.orders, t.customers)


def order_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return cohorts.order_activity(t.orders, t.customers)


def cohort_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return cohorts.cohort_sizes(t.orders, t.customers)


def eligible_cohorts(spark: SparkSession, source_dir: str, last_complete_month: str = DEFAULT_CUTOFF) -> DataFrame:
    return cohorts.eligible_cohorts(cohort_retention(spark, source_dir, last_complete_month))


def retention_range(spark: SparkSession, source_dir: str, last_complete_month: str = DEFAULT_CUTOFF) -> DataFrame:
    return cohorts.retention_range(cohort_retention(spark, source_dir, last_complete_month))


def monthly_order_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.monthly_order_volume(_orders(spark, source_dir))


def retention_by_state(spark: SparkSession, source_dir: str, last_complete_month: str = DEFAULT_CUTOFF) -> DataFrame:
    t = _t(spark, source_dir)
    return cohorts.retention_by_state(t.orders, t.customers, last_complete_month)


def average_retention_curve(spark: SparkSession, source_dir: str, last_complete_month: str = DEFAULT_CUTOFF) -> DataFrame:
    return cohorts.average_retention_curve(cohort_retention(spark, source_dir, last_complete_month))


# ---------------------------------------------------------------- repeat

def overall_repeat_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return repeat.overall_repeat_rate(t.orders, t.customers)


def repeat_rate_by_observation_window(spark: SparkSession, source_dir: str, last_complete_month: str = DEFAULT_CUTOFF) -> DataFrame:
    t = _t(spark, source_dir)
    return repeat.repeat_rate_by_observation_window(t.orders, t.customers, last_complete_month)


def censoring_bias(spark: SparkSession, source_dir: str, last_complete_month: str = DEFAULT_CUTOFF) -> DataFrame:
    t = _t(spark, source_dir)
    windows = repeat.repeat_rate_by_observation_window(t.orders, t.customers, last_complete_month)
    return repeat.censoring_bias(windows)


def censoring_balance(spark: SparkSession, source_dir: str, last_complete_month: str = DEFAULT_CUTOFF) -> DataFrame:
    t = _t(spark, source_dir)
    return reviews.censoring_balance(t.orders, t.customers, t.reviews, last_complete_month)


def customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return people.customer_orders_report(t.orders, t.customers)


def orders_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return people.orders_per_customer(t.orders, t.customers)


def first_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return people.first_orders(t.orders, t.customers)


def repeat_rate_by_cohort_month(spark: SparkSession, source_dir: str, last_complete_month: str = DEFAULT_CUTOFF) -> DataFrame:
    t = _t(spark, source_dir)
    return repeat.repeat_rate_by_cohort_month(t.orders, t.customers, last_complete_month)


def time_to_second_order(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return repeat.time_to_second_order(t.orders, t.customers)


def repeat_survival_curve(spark: SparkSession, source_dir: str, last_complete_month: str = DEFAULT_CUTOFF) -> DataFrame:
    t = _t(spark, source_dir)
    return repeat.repeat_survival_curve(t.orders, t.customers, last_complete_month)


def repeat_rate_by_first_review(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return reviews.repeat_rate_by_first_review(t.orders, t.customers, t.reviews)


def repeat_rate_by_review_score(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return reviews.repeat_rate_by_review_score(t.orders, t.customers, t.reviews)


def latest_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.latest_reviews(read_table(spark, source_dir, "market_reviews"))


def duplicate_review_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.duplicate_review_audit(read_table(spark, source_dir, "market_reviews"))


def repeat_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return repeat.repeat_rate_by_state(t.orders, t.customers)


def repeat_rate_gap_significance(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.repeat_rate_gap_significance(repeat_rate_by_first_review(spark, source_dir))


# ---------------------------------------------------------------- regions and value

def geo_segmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return segments.geo_segmentation(t.orders, t.customers, t.payments)


def top_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return segments.top_segments(t.orders, t.customers)


def order_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return values.order_values(read_table(spark, source_dir, "market_payments"))


def average_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return values.average_order_value(t.orders, t.customers, t.payments)


def segment_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.segment_ranking(geo_segmentation(spark, source_dir))


def repeat_rate_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.repeat_rate_comparison(
        repeat_rate_by_first_review(spark, source_dir), geo_segmentation(spark, source_dir)
    )


def payment_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return values.payment_mix_by_month(t.orders, _ingest.clean_payments(t.payments))


def cohort_lifetime_value(spark: SparkSession, source_dir: str, last_complete_month: str = DEFAULT_CUTOFF) -> DataFrame:
    t = _t(spark, source_dir)
    return lifetime.cohort_lifetime_value(t.orders, t.customers, t.payments, last_complete_month)


def complaint_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifetime.complaint_phrases(_t(spark, source_dir).reviews)


def first_order_experience_effect(
    spark: SparkSession, source_dir: str, last_complete_month: str = DEFAULT_CUTOFF
) -> DataFrame:
    t = _t(spark, source_dir)
    return lifetime.first_order_experience_effect(t.orders, t.customers, t.reviews, last_complete_month)


# ---------------------------------------------------------------- quality

def key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return quality.key_profile(
        {
            "market_orders": t.orders,
            "market_customers": t.customers,
            "market_payments": t.payments,
            "market_reviews": t.reviews,
        }
    )


def simultaneous_order_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return quality.simultaneous_order_audit(t.orders, t.customers)


def orphan_payments_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return quality.orphan_payments_audit(t.orders, t.payments, t.reviews)


def orders_without_customer_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return quality.orders_without_customer_audit(t.orders, t.customers, t.payments, t.reviews)


def region_code_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.region_code_audit(read_table(spark, source_dir, "market_customers"))


def late_delivery_rate_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return quality.late_delivery_rate_by_state(_ingest.clean_orders(t.orders), t.customers)


def delivery_promise_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return quality.delivery_promise_accuracy(_ingest.clean_orders(t.orders), t.customers)


def review_score_by_delivery_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return reviews.review_score_by_delivery_delay(_ingest.clean_orders(t.orders), t.reviews)


def review_text_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.review_text_profile(read_table(spark, source_dir, "market_reviews"))


# ---------------------------------------------------------------- approximate

def approx_monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return approx.approx_monthly_active_customers(t.orders, t.customers)


def approx_order_value_quantiles_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return approx.approx_order_value_quantiles_by_state(t.orders, t.customers, t.payments)


def approx_stage_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_stage_duration_quantiles(_orders(spark, source_dir))


def approx_top_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return approx.approx_top_cities(t.orders, t.customers)


def sampled_repeat_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return approx.sampled_repeat_rate(t.orders, t.customers)


# ---------------------------------------------------------------- written tables

ingest_orders = _ingest.ingest_orders
ingest_customers = _ingest.ingest_customers
ingest_payments = _ingest.ingest_payments
ingest_reviews = _ingest.ingest_reviews
customer_profile_table = _tables.customer_profile_table
order_facts_table = _tables.order_facts_table


def growth_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the eight report tables under the session's shared folder."""
    return _report.growth_report(spark, source_dir, job_folder(spark, "growth_report"))


def sql_over_views(spark: SparkSession, source_dir: str, sql: str | None = None) -> DataFrame:
    """Run analyst SQL over the four tables registered as views (default: paid orders per status)."""
    _t(spark, source_dir).register_views()
    return spark.sql(sql or DEFAULT_VIEW_SQL)


# Default analyst query: order rows, paid value and reviewed share per normalized status.
DEFAULT_VIEW_SQL = """
WITH v AS (
  SELECT order_id, SUM(payment_value) AS order_value FROM market_payments GROUP BY order_id
), r AS (
  SELECT DISTINCT order_id FROM market_reviews
)
SELECT lower(trim(o.order_status)) AS order_status,
       COUNT(*) AS order_rows,
       CAST(SUM(v.order_value) AS DECIMAL(28,2)) AS paid_value,
       COUNT(r.order_id) AS reviewed_rows
FROM market_orders o
LEFT JOIN v ON v.order_id = o.order_id
LEFT JOIN r ON r.order_id = o.order_id
GROUP BY lower(trim(o.order_status))
"""


# ---------------------------------------------------------------- models

def _model_path(spark: SparkSession, job: str) -> str:
    from orderlens.sources.sinks import new_run_id

    return f"{job_folder(spark, job)}/models/{new_run_id()}"


def repeat_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on people first seen before 2022-11, save the model, score the 2022-11..2023-01 holdout."""
    from orderlens.operators import models
    from orderlens.sources.sinks import saved

    t = _t(spark, source_dir)
    feats = saved(models.first_order_features(t.orders, t.customers, t.payments, t.reviews))
    train, holdout = models.repeat_propensity_split(feats)
    model = models.fit_repeat_propensity(train)
    model.save(_model_path(spark, "repeat_propensity_model"))
    return models.score_repeat_propensity(model, holdout)


def review_text_satisfaction_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a text classifier on reviews before 2023-05, save it, score later reviews."""
    from orderlens.operators import models

    rows = models.review_text_rows(read_table(spark, source_dir, "market_reviews"))
    train, holdout = models.review_text_split(rows)
    model = models.review_text_pipeline().fit(train)
    model.write().save(_model_path(spark, "review_text_satisfaction_model"))
    return models.score_review_text(model, holdout)


def rfm_kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    from orderlens.operators import models

    t = _t(spark, source_dir)
    return models.rfm_kmeans_segments(t.orders, t.customers, t.payments)


def monthly_order_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast the three months after the last complete month found in the data."""
    from orderlens.operators import models

    t = _t(spark, source_dir)
    last = cohorts.monthly_order_volume(t.orders).select("last_complete_month").first()
    cutoff = last[0] if last and last[0] else DEFAULT_CUTOFF
    return models.monthly_order_forecast(t.orders, t.customers, cutoff)
