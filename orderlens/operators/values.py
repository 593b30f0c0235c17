"""Paid order value, mean order value and the value at risk of funnel leaks.

Money stays ``decimal`` through every sum, so totals do not depend on how
rows are partitioned; means are the exact decimal sum over the count, and
rounding is half away from zero on the exact fraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import month_start, normalize_state, pct_decimal, round_ratio
from orderlens.operators.funnel import stage_counts
from orderlens.operators.people import customer_dim

MONEY = "decimal(28,2)"


def order_values(payments: DataFrame) -> DataFrame:
    """Per order_id in payments: sum of non-NULL payment_value and the row count."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").cast(MONEY).alias("order_value"),
        F.count("*").alias("payment_rows"),
    )


def cents(c) -> F.Column:
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(38,2)") * 100


def rounded_mean(total: str, count: str) -> F.Column:
    """total / count for a decimal total, rounded half away from zero to cents."""
    return round_ratio(f"CAST(({total}) AS DECIMAL(38,2)) * 100", count, 0) / F.lit(100.0)


def exact_mean(total, count) -> F.Column:
    """Unrounded total / count as a double; NULL for an empty count."""
    t = F.col(total) if isinstance(total, str) else total
    n = F.col(count) if isinstance(count, str) else count
    return F.when(n > 0, t.cast("double") / n.cast("double"))


def scaled_rounded(factor: str, total: str, count: str) -> F.Column:
    """factor * total / count, rounded half away from zero to cents."""
    num = f"CAST(({factor}) AS DECIMAL(38,0)) * (CAST(({total}) AS DECIMAL(38,2)) * 100)"
    return round_ratio(num, count, 0) / F.lit(100.0)


def average_order_value(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Unrounded mean paid value: over all paid order_ids, and per stored region.

    The overall row averages every order_id of payments, whether or not it
    is in the orders table. Region rows average the joined order rows (as
    given, repeats again) whose order has a non-NULL value.
    """
    values = order_values(payments)
    overall = values.agg(
        F.lit("all").alias("scope"),
        F.lit(None).cast("string").alias("customer_state"),
        F.count("order_value").alias("orders_with_payment"),
        exact_mean(F.sum("order_value"), F.count("order_value")).alias("avg_order_value"),
    )
    joined = (
        orders.select("order_id", "customer_id")
        .join(customer_dim(customers, "customer_state"), "customer_id")
        .where(F.col("customer_state").isNotNull())
        .join(values.select("order_id", "order_value"), "order_id")
        .where(F.col("order_value").isNotNull())
    )
    by_state = joined.groupBy("customer_state").agg(
        F.count("*").alias("orders_with_payment"),
        exact_mean(F.sum("order_value"), F.count("*")).alias("avg_order_value"),
    )
    return overall.unionByName(by_state.select(F.lit("state").alias("scope"), *by_state.columns))


def funnel_value_at_risk(
    orders: DataFrame,
    payments: DataFrame,
    from_stage: str = "Approved",
    to_stage: str = "Shipped",
) -> DataFrame:
    """Net loss between two stages times the unrounded mean paid order value."""
    names = {"Order Placed": "placed", "Approved": "approved", "Shipped": "shipped", "Delivered": "delivered"}
    counts = stage_counts(orders).select((F.col(names[from_stage]) - F.col(names[to_stage])).alias("leak_count"))
    values = order_values(payments).agg(
        F.count("*").alias("orders_with_payment"),
        F.sum("order_value").alias("_total"),
        F.count("order_value").alias("_paid"),
    )
    return counts.crossJoin(values).select(
        F.col("leak_count").cast("long"),
        F.col("orders_with_payment").cast("long"),
        rounded_mean("_total", "_paid").alias("avg_order_value"),
        scaled_rounded("leak_count", "_total", "_paid").alias("estimated_value_at_risk"),
    )


def value_at_risk_by_state(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Approved-to-shipped leak and mean paid value per normalized region."""
    values = order_values(payments).select("order_id", "order_value")
    joined = (
        orders.select("order_id", "customer_id", "order_approved_at", "order_delivered_carrier_date")
        .join(customer_dim(customers, "customer_state"), "customer_id")
        .withColumn("state", normalize_state("customer_state"))
        .where(F.col("state").isNotNull())
        .join(values, "order_id", "left")
    )
    agg = joined.groupBy("state").agg(
        (F.count("order_approved_at") - F.count("order_delivered_carrier_date")).alias("leak_count"),
        F.sum("order_value").alias("_total"),
        F.count("order_value").alias("_paid"),
    )
    return agg.select(
        F.col("state").alias("customer_state"),
        F.col("leak_count").cast("long"),
        rounded_mean("_total", "_paid").alias("avg_order_value"),
        scaled_rounded("leak_count", "_total", "_paid").alias("estimated_value_at_risk"),
    )


def payment_mix_by_month(orders: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """Paid value and rows by payment type and the order's purchase month."""
    months = (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy("order_id")
        .agg(month_start(F.min("order_purchase_timestamp")).alias("purchase_month"))
    )
    joined = clean_payments.join(months, "order_id")
    cells = joined.groupBy("purchase_month", "payment_type").agg(
        F.count("*").alias("payment_rows"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").cast(MONEY).alias("total_value"),
    )
    month_total = F.sum("total_value").over(Window.partitionBy("purchase_month"))
    return cells.select(
        "purchase_month",
        "payment_type",
        "payment_rows",
        "orders",
        "total_value",
        pct_decimal("total_value", month_total).alias("value_share_pct"),
    )
