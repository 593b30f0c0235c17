"""Reporting tables: one row per person, and one row per order.

Both are written as committed runs so downstream reports read a complete
table; the person table is keyed (sorted within files) by person and the
order table by order_id.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import date_lit, month_start, months_from
from orderlens.operators.cohorts import DEFAULT_CUTOFF
from orderlens.operators.people import PERSON, TS, customer_dim, customer_orders
from orderlens.operators.reviews import latest_reviews
from orderlens.plans.ingest import merged_orders_keep_untimed
from orderlens.sources.sinks import job_folder, publish, read_published
from orderlens.sources.tables import MarketTables


def first_order_profiles(orders: DataFrame, customers: DataFrame | None, last_complete_month: str | _dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Per person: first order, cohort, lifetime orders, first region and months observed."""
    co = customer_orders(orders, customers, "order_id", TS).where(F.col(TS).isNotNull())
    per = co.groupBy(PERSON).agg(
        F.min(F.struct(F.col(TS).alias("ts"), F.col("order_id").alias("oid"), F.col("customer_state").alias("st"))).alias("f"),
        F.count_distinct("order_id").alias("total_orders"),
    )
    people = per.select(
        PERSON,
        F.col("f.oid").alias("first_order_id"),
        F.col("f.ts").alias("first_purchase_at"),
        month_start(F.col("f.ts")).alias("cohort_month"),
        "total_orders",
        F.col("f.st").alias("first_state"),
    )
    return people.withColumns({"is_repeat": F.col("total_orders") > 1, "observed_months": months_from("cohort_month", date_lit(last_complete_month))})


def customer_profiles(
    orders: DataFrame, customers: DataFrame | None, reviews: DataFrame, last_complete_month: str | _dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Per person: first order, cohort, lifetime orders, first region and first-order review."""
    rv = latest_reviews(reviews).withColumnRenamed("order_id", "first_order_id")
    return first_order_profiles(orders, customers, last_complete_month).join(rv, "first_order_id", "left").select(
        PERSON,
        "first_order_id",
        "first_purchase_at",
        "cohort_month",
        "total_orders",
        "first_state",
        F.col("review_score").alias("first_review_score"),
        "is_repeat",
        "observed_months",
    )


def order_facts(orders: DataFrame, customers: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per order: person, region, paid value, current review score and reached milestones."""
    merged = merged_orders_keep_untimed(orders)
    values = payments.distinct().groupBy("order_id").agg(F.sum("payment_value").cast("decimal(28,2)").alias("order_value"))
    return (
        merged.join(customer_dim(customers), "customer_id", "left")
        .join(values, "order_id", "left")
        .join(latest_reviews(reviews), "order_id", "left")
        .select(
            "order_id",
            PERSON,
            "customer_state",
            TS,
            "order_value",
            "review_score",
            F.col("order_approved_at").isNotNull().alias("is_approved"),
            F.col("order_delivered_carrier_date").isNotNull().alias("is_shipped"),
            F.col("order_delivered_customer_date").isNotNull().alias("is_delivered"),
        )
    )


def customer_profile_table(spark: SparkSession, source_dir: str, last_complete_month: str = DEFAULT_CUTOFF) -> DataFrame:
    """Write the person table keyed by customer_unique_id and return it."""
    t = MarketTables.load(spark, source_dir)
    df = customer_profiles(t.orders, t.customers, t.reviews, last_complete_month)
    folder = job_folder(spark, "customer_profile_table")
    publish(spark, folder, {"profiles": df.sortWithinPartitions(PERSON)})
    return read_published(spark, folder, "profiles")


def order_facts_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the order fact table (partitioned by purchase month) and return it."""
    t = MarketTables.load(spark, source_dir)
    df = order_facts(t.orders, t.customers, t.payments, t.reviews)
    folder = job_folder(spark, "order_facts_table")
    # Rows of a month come together before the write, so files follow the data and not tasks times months.
    out = df.withColumn("purchase_month", month_start(TS)).hint("rebalance", "purchase_month")
    publish(spark, folder, {"facts": out}, partition_by={"facts": ["purchase_month"]})
    cols = [c for c in df.columns]
    return read_published(spark, folder, "facts").select(*cols)
