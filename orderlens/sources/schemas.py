"""Declared schemas of the four marketplace extracts.

Readers bind columns by name against these schemas; extra columns in a
file are ignored and a missing required column is an error.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ORDERS = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("order_status", StringType()),
        StructField("order_purchase_timestamp", TimestampNTZType()),
        StructField("order_approved_at", TimestampNTZType()),
        StructField("order_delivered_carrier_date", TimestampNTZType()),
        StructField("order_delivered_customer_date", TimestampNTZType()),
        StructField("order_estimated_delivery_date", TimestampNTZType()),
    ]
)

CUSTOMERS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("customer_unique_id", StringType()),
        StructField("customer_zip_code_prefix", StringType()),
        StructField("customer_city", StringType()),
        StructField("customer_state", StringType()),
    ]
)

PAYMENTS = StructType(
    [
        StructField("order_id", StringType()),
        StructField("payment_sequential", IntegerType()),
        StructField("payment_type", StringType()),
        StructField("payment_installments", IntegerType()),
        StructField("payment_value", DecimalType(18, 2)),
    ]
)

REVIEWS = StructType(
    [
        StructField("review_id", StringType()),
        StructField("order_id", StringType()),
        StructField("review_score", IntegerType()),
        StructField("review_comment_title", StringType()),
        StructField("review_comment_message", StringType()),
        StructField("review_creation_date", TimestampNTZType()),
        StructField("review_answer_timestamp", TimestampNTZType()),
    ]
)

SCHEMAS = {
    "market_orders": ORDERS,
    "market_customers": CUSTOMERS,
    "market_payments": PAYMENTS,
    "market_reviews": REVIEWS,
}

# Milestone columns in funnel order.
MILESTONES = (
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)
