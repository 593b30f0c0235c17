"""Reviews: the current review of each order, and repeat rates by first-order review.

An order can hold several reviews, often on the same date and with
different scores. The current review is the newest by creation date, then
the smallest review_id (binary order), then the smallest score with NULL
last. It is chosen by one ``min`` over a sort-key struct, a hash aggregate
with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import date_lit, month_start, pct, row_digest
from orderlens.operators.cohorts import DEFAULT_CUTOFF
from orderlens.operators.people import PERSON, first_orders
from orderlens.operators.repeat import fair_window, repeat_rate

EPOCH = "1970-01-01 00:00:00"


def review_rank_key() -> F.Column:
    """Ascending sort key that puts the current review of an order first."""
    age = F.timestamp_diff("MICROSECOND", F.col("review_creation_date"), F.lit(EPOCH).cast("timestamp_ntz"))
    return F.struct(
        age.alias("age"),
        F.col("review_id").alias("review_id"),
        F.col("review_score").isNull().alias("no_score"),
        F.col("review_score").alias("review_score"),
        F.col("review_creation_date").alias("review_creation_date"),
    )


def current_reviews(reviews: DataFrame) -> DataFrame:
    """order_id, review_id, review_score, review_creation_date of each order's current review."""
    best = reviews.groupBy("order_id").agg(F.min(review_rank_key()).alias("r"))
    return best.select("order_id", "r.review_id", "r.review_score", "r.review_creation_date")


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """order_id and the score of its current review (NULL kept)."""
    return current_reviews(reviews).select("order_id", "review_score")


def review_group_labels(satisfied_from: int = 4) -> tuple[str, str]:
    low = f"1-{satisfied_from - 1} stars (unsatisfied)"
    high = f"{satisfied_from}-5 stars (satisfied)"
    return low, high


def first_order_reviews(orders: DataFrame, customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """People whose first order has a review: person, total_orders, first purchase, score."""
    fo = first_orders(orders, customers)
    rv = latest_reviews(reviews)
    return fo.join(rv, fo["first_order_id"] == rv["order_id"], "inner").select(
        PERSON, "total_orders", "first_purchase_at", "review_score"
    )


def review_group(satisfied_from: int = 4) -> F.Column:
    low, high = review_group_labels(satisfied_from)
    return F.when(F.col("review_score") >= satisfied_from, F.lit(high)).otherwise(F.lit(low))


def repeat_rate_by_first_review(
    orders: DataFrame, customers: DataFrame, reviews: DataFrame, satisfied_from: int = 4
) -> DataFrame:
    """Repeat rate split by the current review score of each person's first order."""
    fr = first_order_reviews(orders, customers, reviews).withColumn("review_group", review_group(satisfied_from))
    low, _ = review_group_labels(satisfied_from)
    return repeat_rate(fr, ("review_group",)).orderBy(F.col("review_group") != low)


def repeat_rate_by_review_score(orders: DataFrame, customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Repeat rate for each exact first-order score, NULL as its own row."""
    fr = first_order_reviews(orders, customers, reviews)
    return repeat_rate(fr, ("review_score",)).orderBy(F.col("review_score").asc_nulls_last())


def censoring_balance(
    orders: DataFrame,
    customers: DataFrame,
    reviews: DataFrame,
    last_complete_month: str | _dt.date = DEFAULT_CUTOFF,
    min_months: int = 6,
    satisfied_from: int = 4,
) -> DataFrame:
    """Share of each first-order review group with a fair observation window.

    The first order puts timed orders first, so its time is the person's
    earliest non-NULL purchase whenever one exists.
    """
    fr = first_order_reviews(orders, customers, reviews).select(
        review_group(satisfied_from).alias("review_group"),
        fair_window(month_start("first_purchase_at"), last_complete_month, min_months).alias("fair"),
    )
    agg = fr.groupBy("review_group").agg(
        F.count("*").alias("customers"), F.count_if("fair").alias("fair_window_customers")
    )
    low, _ = review_group_labels(satisfied_from)
    return agg.select(
        "review_group",
        "customers",
        "fair_window_customers",
        pct("fair_window_customers", "customers").alias("fair_window_pct"),
    ).orderBy(F.col("review_group") != low)


def duplicate_review_audit(reviews: DataFrame) -> DataFrame:
    """Orders reviewed, reviewed more than once, with disagreeing scores; reused review ids.

    Rows are told apart by a digest, so the review texts stay out of the shuffle.
    """
    rows = reviews.select("order_id", "review_id", "review_score", row_digest(reviews.columns).alias("row")).distinct()
    per_order = rows.groupBy("order_id").agg(
        F.count("*").alias("n"),
        F.count("review_score").alias("scored"),
        F.min("review_score").alias("lo"),
        F.max("review_score").alias("hi"),
    )
    conflicting = (F.col("lo") != F.col("hi")) | ((F.col("scored") > 0) & (F.col("scored") < F.col("n")))
    orders_part = per_order.agg(
        F.count("*").alias("orders_reviewed"),
        F.count_if(F.col("n") > 1).alias("duplicated_orders"),
        F.count_if(F.coalesce(conflicting, F.lit(False))).alias("conflicting_orders"),
    )
    reused = (
        rows.groupBy("review_id")
        .agg((F.min("order_id") != F.max("order_id")).alias("reused"))
        .agg(F.count_if("reused").alias("reused_review_ids"))
    )
    return orders_part.crossJoin(reused).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
          ("orders_reviewed", "duplicated_orders", "conflicting_orders", "reused_review_ids")]
    )


def review_text_profile(reviews: DataFrame) -> DataFrame:
    """Message length, line breaks, padding and emoji per review score."""
    msg = F.col("review_comment_message")
    rows = reviews.select(
        "review_score",
        row_digest(reviews.columns).alias("row"),
        F.char_length(msg).alias("chars"),
        msg.rlike("[\\r\\n]").alias("multiline"),
        (msg.startswith(" ") | msg.endswith(" ")).alias("padded"),
        msg.rlike("[\\x{1F300}-\\x{10FFFF}]").alias("with_emoji"),
    ).distinct()
    return rows.groupBy("review_score").agg(
        F.count("*").alias("reviews"),
        F.count("chars").alias("with_message"),
        F.avg("chars").alias("mean_chars"),
        F.max("chars").cast("int").alias("max_chars"),
        F.count_if("multiline").alias("multiline"),
        F.count_if("padded").alias("padded"),
        F.count_if("with_emoji").alias("with_emoji"),
    ).orderBy(F.col("review_score").asc_nulls_last())


# Delivery delay buckets in days (delivery day minus promised day), in order.
DELAY_BUCKETS = ("not_delivered", "early_7plus", "early", "on_time", "late_1_7", "late_8plus")


def delay_bucket(delivered, estimated) -> F.Column:
    d = F.datediff(F.col(delivered).cast("date"), F.col(estimated).cast("date"))
    return (
        F.when(F.col(delivered).isNull(), F.lit("not_delivered"))
        .when(d <= -7, F.lit("early_7plus"))
        .when(d <= -1, F.lit("early"))
        .when(d == 0, F.lit("on_time"))
        .when(d <= 7, F.lit("late_1_7"))
        .otherwise(F.lit("late_8plus"))
    )


def review_score_by_delivery_delay(clean_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean score and low-score share of reviewed orders by delivery delay bucket."""
    scored = latest_reviews(reviews).where(F.col("review_score").isNotNull())
    joined = clean_orders.select(
        "order_id", delay_bucket("order_delivered_customer_date", "order_estimated_delivery_date").alias("delay_bucket")
    ).join(scored, "order_id")
    agg = joined.groupBy("delay_bucket").agg(
        F.count("*").alias("orders"),
        F.avg("review_score").alias("mean_score"),
        F.count_if(F.col("review_score").isin(1, 2)).alias("_low"),
    )
    order = F.array_position(F.array(*[F.lit(b) for b in DELAY_BUCKETS]), F.col("delay_bucket"))
    return agg.select("delay_bucket", "orders", "mean_score", pct("_low", "orders").alias("low_score_pct")).orderBy(order)
