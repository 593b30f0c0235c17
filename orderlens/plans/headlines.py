"""The headline findings of the growth report, one row each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import cohorts, funnel, people, repeat, reviews, segments, values
from orderlens.operators.cohorts import DEFAULT_CUTOFF
from orderlens.plans.history import written
from orderlens.sources.sinks import work_root
from orderlens.sources.tables import MarketTables


def headline_findings(t: MarketTables, last_complete_month: str | None = None) -> DataFrame:
    """finding, label and value; a finding without a source row has neither of the last two.

    Without ``last_complete_month``, the latest month that isn't sparse is used.
    """
    if last_complete_month is None:
        row = cohorts.monthly_order_volume(t.orders).select("last_complete_month").first()
        last_complete_month = row[0] if row and row[0] else DEFAULT_CUTOFF
    work_root(t.spark)
    resolved = people.resolved_orders(t.orders, t.customers).checkpoint()  # joined once for all findings
    leak = funnel.biggest_funnel_leak(funnel.order_funnel(t.orders))
    windows = repeat.repeat_rate_by_observation_window(resolved, None, last_complete_month)
    by_review = reviews.repeat_rate_by_first_review(resolved, None, t.reviews)
    retention = cohorts.retention_range(cohorts.cohort_retention(resolved, None, last_complete_month))
    regions = segments.geo_segmentation(resolved, None, t.payments)

    rate = "repeat_purchase_rate_pct"
    fair, low = repeat.FAIR_LABEL.format(m=6), reviews.review_group_labels()[0]
    of = lambda column, label, same: F.max(F.when((F.col(column) == label) == same, F.col(rate)))
    best = lambda column: F.min(F.when(F.col(column).isNotNull(), F.struct((-F.col(column)).alias("v"), "customer_state")))
    none = F.lit(None).cast("string")

    def findings(source: DataFrame, **found: tuple[Column, Column]) -> DataFrame:
        rows = (F.struct(F.lit(k).alias("finding"), label.alias("label"), v.cast("double").alias("value")) for k, (label, v) in found.items())
        return source.select(F.inline(F.array(*rows)))

    top = regions.agg(best(rate).alias("r"), best("avg_order_value").alias("v"))
    # Each source has one row here.
    return reduce(
        DataFrame.union,
        [
            findings(
                leak.agg(F.first(F.concat_ws(" to ", "from_stage", "to_stage")).alias("l"), F.first("dropoff_pct_of_prev_stage").alias("v")),
                biggest_leak=(F.col("l"), F.col("v")),
            ),
            findings(values.funnel_value_at_risk(t.orders, t.payments), value_at_risk=(none, F.col("estimated_value_at_risk"))),
            findings(repeat.overall_repeat_rate(resolved, None), overall_repeat_rate=(none, F.col("overall_repeat_rate_pct"))),
            findings(
                windows.agg(of("observation_bucket", fair, True).alias("f"), of("observation_bucket", fair, False).alias("c")),
                fair_window_repeat_rate=(none, F.col("f")),
                censored_repeat_rate=(none, F.col("c")),
            ),
            findings(
                by_review.agg(of("review_group", low, True).alias("u"), of("review_group", low, False).alias("s")),
                unsatisfied_repeat_rate=(none, F.col("u")),
                satisfied_repeat_rate=(none, F.col("s")),
            ),
            findings(
                retention,
                lowest_month_1_retention=(none, F.col("min_retention_pct")),
                highest_month_1_retention=(none, F.col("max_retention_pct")),
            ),
            findings(
                top,
                best_repeat_region=(F.col("r.customer_state"), -F.col("r.v")),
                best_value_region=(F.col("v.customer_state"), -F.col("v.v")),
            ),
        ],
    )


def headline_report(spark: SparkSession, source_dir: str, last_complete_month: str | None = None) -> DataFrame:
    """Write the findings table and return it; a rerun replaces it. The extracts may be CSV or Parquet."""
    t = MarketTables(spark, source_dir).as_parquet()
    return written(spark, "headline_report", headline_findings(t, last_complete_month))
