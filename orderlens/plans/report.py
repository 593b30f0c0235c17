"""The growth report: every headline analysis over shared inputs, written together.

The eight result tables are written into one new run and committed only
when all of them are complete; readers always see the newest complete run,
so a rerun replaces the report and a failed run leaves the previous report
readable.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import cohorts, funnel, people, repeat, reviews, segments, values
from orderlens.operators.cohorts import DEFAULT_CUTOFF
from orderlens.sources.sinks import publish, run_path, work_root
from orderlens.sources.tables import MarketTables

REPORT_TABLES = (
    "order_funnel",
    "cohort_retention",
    "repeat_rate_by_first_review",
    "geo_segmentation",
    "overall_repeat_rate",
    "repeat_rate_by_observation_window",
    "funnel_value_at_risk",
    "retention_matrix",
)


def growth_results(t: MarketTables, last_complete_month: str | _dt.date = DEFAULT_CUTOFF) -> dict[str, DataFrame]:
    """The eight results by name. Orders and customers are joined once, into a table that six of them read."""
    work_root(t.spark)
    resolved = people.resolved_orders(t.orders, t.customers).checkpoint()
    retention = cohorts.cohort_retention(resolved, None, last_complete_month).checkpoint()
    return {
        "order_funnel": funnel.order_funnel(t.orders),
        "cohort_retention": retention,
        "repeat_rate_by_first_review": reviews.repeat_rate_by_first_review(resolved, None, t.reviews),
        "geo_segmentation": segments.geo_segmentation(resolved, None, t.payments),
        "overall_repeat_rate": repeat.overall_repeat_rate(resolved, None),
        "repeat_rate_by_observation_window": repeat.repeat_rate_by_observation_window(resolved, None, last_complete_month),
        "funnel_value_at_risk": values.funnel_value_at_risk(t.orders, t.payments),
        "retention_matrix": cohorts.retention_matrix(retention),
    }


def growth_report(
    spark: SparkSession, source_dir: str, output_dir: str, last_complete_month: str | _dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Run the report into ``output_dir``; return (result_name, row_count) per table."""
    run_id = publish(spark, output_dir, growth_results(MarketTables(spark, source_dir).as_parquet(), last_complete_month))
    counts = None
    for name in REPORT_TABLES:
        c = spark.read.parquet(run_path(output_dir, run_id, name)).agg(
            F.lit(name).alias("result_name"), F.count("*").alias("row_count")
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts
