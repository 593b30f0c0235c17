"""Approximate and sampled estimates, and the review-gap significance test.

Sketches keep memory per group bounded: HyperLogLog sketches for distinct
people (``hll_sketch_agg``, compact binary sketches that can also be stored
and merged later) and Greenwald-Khanna summaries for quantiles
(``percentile_approx``), both merged across tasks by partial aggregation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import month_start, normalize_state
from orderlens.operators.funnel import duration_samples
from orderlens.operators.people import PERSON, TS, customer_dim, customer_orders
from orderlens.operators.repeat import two_proportion_test
from orderlens.operators.reviews import review_group_labels
from orderlens.operators.values import order_values

# log2 of the HyperLogLog sketch size: relative standard error about
# 1.04 / sqrt(2**14) = 0.8%, so a 5% bound is about six errors away.
HLL_LG_K = 14
# Rank accuracy of percentile_approx: the rank error is at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_monthly_active_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct order_ids (exact) and estimated distinct people per purchase month.

    A sketch counts exactly while it holds few people. The sketches have an
    aggregate of their own, so there is one per month and task; together with
    the exact count there would be one per order.
    """
    co = customer_orders(orders, customers).where(F.col(TS).isNotNull())
    co = co.select(month_start(TS).alias("purchase_month"), "order_id", PERSON)
    counted = co.groupBy("purchase_month").agg(F.count_distinct("order_id").alias("orders"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(PERSON, HLL_LG_K)).cast("double")
    return counted.join(co.groupBy("purchase_month").agg(estimate.alias("active_customers_estimate")), "purchase_month")


def approx_order_value_quantiles_by_state(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of paid order value per normalized region."""
    vals = (
        payments.distinct()
        .groupBy("order_id")
        .agg(F.sum("payment_value").alias("order_value"))
        .where(F.col("order_value").isNotNull())
    )
    dim = customer_dim(customers, "customer_state").select(
        "customer_id", normalize_state("customer_state").alias("customer_state")
    )
    sample = (
        orders.select("order_id", "customer_id")
        .join(dim, "customer_id")
        .where(F.col("customer_state").isNotNull())
        .select("customer_state", "order_id")
        .distinct()
        .join(vals, "order_id")
    )
    q = F.percentile_approx(F.col("order_value").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = sample.groupBy("customer_state").agg(F.count("*").alias("orders"), q.alias("q"))
    return agg.select(
        "customer_state", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_stage_duration_quantiles(orders: DataFrame) -> DataFrame:
    """Approximate median and p90 of hours between milestones per transition and month."""
    samples = duration_samples(orders, extra={"purchase_month": month_start(TS)}).where(
        F.col("purchase_month").isNotNull()
    )
    q = F.percentile_approx("hours", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = samples.groupBy("transition", "purchase_month").agg(F.count("*").alias("pairs"), q.alias("q"))
    return agg.select(
        "transition", "purchase_month", "pairs", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours")
    )


def approx_top_cities(orders: DataFrame, customers: DataFrame, k: int = 20) -> DataFrame:
    """The k (city, region) pairs with most order rows.

    Counting is a hash aggregate whose memory per task is bounded by the
    number of distinct cities it sees (spilling beyond), with partial
    counts merged after the shuffle; the counts are therefore exact, well
    inside the error any counting sketch would allow, and the top k is
    taken without a full sort.
    """
    dim = customer_dim(customers, "customer_city", "customer_state").select(
        "customer_id",
        F.lower(F.trim("customer_city")).alias("customer_city"),
        F.upper(F.trim("customer_state")).alias("customer_state"),
    )
    counts = (
        orders.select("customer_id")
        .join(dim, "customer_id")
        .groupBy("customer_city", "customer_state")
        .agg(F.count("*").alias("n"))
    )
    top = counts.orderBy(F.desc("n"), F.asc("customer_city"), F.asc("customer_state")).limit(k)
    return top.select("customer_city", "customer_state", F.col("n").cast("double").alias("orders_estimate"))


def sampled_repeat_rate(orders: DataFrame, customers: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Repeat rate estimated from a Bernoulli sample of people.

    A person is in the sample when a seeded 64-bit hash of their id falls
    below ``fraction`` of the hash range, so all of a person's orders are in
    or out together and the sample is the same on every run and partition.
    The filter runs before the per-person shuffle, so only sampled rows move.
    """
    h = F.xxhash64(F.col(PERSON), F.lit(seed))
    # Map the signed hash to [0, 1) and keep values below the fraction.
    u = (h.cast("decimal(20,0)") + F.lit(Decimal(2**63))) / F.lit(Decimal(2**64))
    co = customer_orders(orders, customers, "order_id").where(u < F.lit(fraction))
    per = co.groupBy(PERSON).agg(F.count_distinct("order_id").alias("n"))
    agg = per.agg(F.count("*").alias("sampled_customers"), F.count_if(F.col("n") > 1).alias("repeat_customers"))
    return agg.select(
        "sampled_customers",
        F.coalesce("repeat_customers", F.lit(0)).cast("long").alias("repeat_customers"),
        F.when(
            F.col("sampled_customers") > 0, F.lit(100.0) * F.col("repeat_customers") / F.col("sampled_customers")
        ).alias("estimated_rate_pct"),
    )


def repeat_rate_gap_significance(by_review: DataFrame, satisfied_from: int = 4) -> DataFrame:
    """Pooled two-proportion z-test of satisfied against unsatisfied first-order reviewers."""
    low, high = review_group_labels(satisfied_from)
    g = F.col("review_group")
    agg = by_review.agg(
        F.max(F.when(g == low, F.col("customers"))).cast("double").alias("n1"),
        F.max(F.when(g == low, F.col("repeat_customers"))).cast("double").alias("r1"),
        F.max(F.when(g == high, F.col("customers"))).cast("double").alias("n2"),
        F.max(F.when(g == high, F.col("repeat_customers"))).cast("double").alias("r2"),
    )
    t = two_proportion_test(F.col("n1"), F.col("r1"), F.col("n2"), F.col("r2"))
    valid = (F.col("n1") > 0) & (F.col("n2") > 0)
    return agg.select(
        F.when(valid, t["gap_pp"]).alias("gap_pp"),
        F.when(valid, t["z"]).alias("z"),
        F.when(valid, t["p_value"]).alias("p_value"),
    ).select("gap_pp", "z", "p_value", F.coalesce(F.col("p_value") < 0.05, F.lit(False)).alias("significant"))


__all__ = [
    "approx_monthly_active_customers",
    "approx_order_value_quantiles_by_state",
    "approx_stage_duration_quantiles",
    "approx_top_cities",
    "order_values",
    "repeat_rate_gap_significance",
    "sampled_repeat_rate",
]
