"""Customer regions: busiest regions, their repeat rates and mean order value.

Region here is ``customer_state`` as stored on the order's customer row, so
one person can appear in several regions; a person with one order in each
of two regions is a non-repeater in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import pct, round_ratio
from orderlens.operators.people import PERSON, customer_orders
from orderlens.operators.repeat import repeat_rate
from orderlens.operators.values import order_values, rounded_mean


def _region_rows(orders: DataFrame, customers: DataFrame | None) -> DataFrame:
    """Order rows (as given) joined to their customer row, region not NULL."""
    return customer_orders(orders, customers, "order_id").where(F.col("customer_state").isNotNull())


def top_segments(orders: DataFrame, customers: DataFrame, k: int = 5) -> DataFrame:
    """The k regions with most joined order rows; ties to the smaller region."""
    counts = _region_rows(orders, customers).groupBy("customer_state").agg(F.count("*").alias("order_count"))
    top = counts.orderBy(F.desc("order_count"), F.asc("customer_state")).limit(k)
    w = Window.orderBy(F.desc("order_count"), F.asc("customer_state"))
    return top.select("customer_state", "order_count", F.row_number().over(w).cast("int").alias("rank"))


def geo_segmentation(orders: DataFrame, customers: DataFrame, payments: DataFrame, k: int = 5) -> DataFrame:
    """Volume, repeat rate and mean paid order value of the k busiest regions.

    One pass aggregates (region, person) and then regions, carrying row
    counts, distinct orders and the value sum and count together, so the
    joined order rows are scanned once; the top k is taken last.
    """
    rows = _region_rows(orders, customers).join(order_values(payments).select("order_id", "order_value"), "order_id", "left")
    per_person = rows.groupBy("customer_state", PERSON).agg(
        F.count("*").alias("rows"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("order_value").alias("value"),
        F.count("order_value").alias("paid"),
    )
    per_region = per_person.groupBy("customer_state").agg(
        F.sum("rows").alias("order_count"),
        F.count("*").alias("customers"),
        F.count_if(F.col("total_orders") > 1).alias("repeat_customers"),
        F.sum("value").alias("_total"),
        F.sum("paid").alias("_paid"),
    )
    top = per_region.orderBy(F.desc("order_count"), F.asc("customer_state")).limit(k)
    return top.select(
        "customer_state",
        F.col("order_count").cast("long"),
        "customers",
        F.col("repeat_customers").cast("long"),
        pct("repeat_customers", "customers").alias("repeat_purchase_rate_pct"),
        rounded_mean("_total", "_paid").alias("avg_order_value"),
    ).orderBy(F.desc("order_count"), F.asc("customer_state"))


def segment_ranking(segments: DataFrame) -> DataFrame:
    """Rank regions on repeat rate and order value; volume as a multiple of the next region."""
    by_volume = Window.orderBy(F.desc("order_count"), F.asc("customer_state"))
    return segments.select(
        "customer_state",
        "order_count",
        F.rank().over(Window.orderBy(F.desc_nulls_last("repeat_purchase_rate_pct"))).cast("int").alias("repeat_rank"),
        F.rank().over(Window.orderBy(F.desc_nulls_last("avg_order_value"))).cast("int").alias("value_rank"),
        round_ratio(F.col("order_count"), F.lead("order_count").over(by_volume), 2).alias("volume_multiple_of_next"),
    ).orderBy(F.desc("order_count"), F.asc("customer_state"))


def repeat_rate_comparison(by_review: DataFrame, by_segment: DataFrame) -> DataFrame:
    """Review-group and region repeat rates in one long table."""
    a = by_review.select(
        F.lit("review").alias("dimension"), F.col("review_group").alias("group_label"), "repeat_purchase_rate_pct"
    )
    b = by_segment.select(
        F.lit("state").alias("dimension"), F.col("customer_state").alias("group_label"), "repeat_purchase_rate_pct"
    )
    return a.unionByName(b)


__all__ = ["geo_segmentation", "repeat_rate", "repeat_rate_comparison", "segment_ranking", "top_segments"]
