"""Data-quality audits of the join keys, ties, orphans and region spellings.

Every audit is an aggregate or an anti/semi join on keys; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import month_start, normalize_state, pct
from orderlens.operators.people import PERSON, TS, customer_dim
from orderlens.operators.quantiles import percentile_disc, with_running_counts

# Join keys profiled by key_profile, as (table, column) in report order.
KEYS = (
    ("market_orders", "order_id"),
    ("market_orders", "customer_id"),
    ("market_customers", "customer_id"),
    ("market_customers", "customer_unique_id"),
    ("market_payments", "order_id"),
    ("market_reviews", "review_id"),
    ("market_reviews", "order_id"),
)


def key_profile(tables: dict[str, DataFrame], keys=KEYS) -> DataFrame:
    """Rows, NULLs, exact distinct values and uniqueness of each join key."""
    parts = []
    for table, column in keys:
        df = tables[table]
        parts.append(
            df.agg(
                F.count("*").alias("rows"),
                (F.count("*") - F.count(column)).alias("null_values"),
                F.count_distinct(column).alias("distinct_values"),
            ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(
        "is_unique", (F.col("distinct_values") == F.col("rows")) & (F.col("null_values") == 0)
    )


def simultaneous_order_audit(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """People with two distinct orders at one instant, overall and on the first order.

    Orders are reduced to distinct (person, instant, order) triples, so
    identical rows of either table count once without deduplicating whole
    rows. The triples are hash partitioned on (person, instant) once: the
    distinct, the count per instant and the semi join back to tied instants
    all run on that partitioning without another shuffle, and a busy person's
    orders still spread over tasks by instant.
    """
    co = (
        orders.where(F.col(TS).isNotNull())
        .select("order_id", "customer_id", TS)
        .join(customer_dim(customers, PERSON), "customer_id")
        .select(PERSON, TS, "order_id")
        .repartition(PERSON, TS)
        .distinct()
    )
    instants = co.groupBy(PERSON, TS).agg(F.count("*").alias("n"))
    per_person = instants.groupBy(PERSON).agg(
        F.max("n").alias("max_n"),
        F.min(F.struct(F.col(TS).alias("ts"), F.col("n").alias("n"))).alias("first"),
    )
    people = per_person.agg(
        F.count_if(F.col("max_n") >= 2).alias("persons_with_tie"),
        F.count_if(F.col("first.n") >= 2).alias("persons_with_tied_first_order"),
    )
    tied = (
        co.join(instants.where(F.col("n") >= 2), [PERSON, TS], "left_semi")
        .agg(F.count_distinct("order_id").alias("tied_orders"))
    )
    return people.crossJoin(tied).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("persons_with_tie", "persons_with_tied_first_order", "tied_orders")]
    )


def orphan_payments_audit(orders: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Payments and reviews naming order_ids that never appear in the orders table."""
    known = orders.select("order_id").distinct()
    pay = payments.join(known, "order_id", "left_anti").agg(
        F.lit("payments").alias("source"),
        F.count_distinct("order_id").alias("orphan_orders"),
        F.count("*").alias("orphan_rows"),
        F.coalesce(F.sum("payment_value"), F.lit(0)).cast("decimal(28,2)").alias("orphan_value"),
    )
    rev = reviews.join(known, "order_id", "left_anti").agg(
        F.lit("reviews").alias("source"),
        F.count_distinct("order_id").alias("orphan_orders"),
        F.count("*").alias("orphan_rows"),
        F.lit(None).cast("decimal(28,2)").alias("orphan_value"),
    )
    return pay.unionByName(rev)


def orders_without_customer_audit(
    orders: DataFrame, customers: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Orders lacking a customer, payment or review; customer rows lacking an order.

    Counts are of distinct non-NULL keys; the base of each share is the
    distinct keys (NULL included) of the table checked. Each distinct key set
    is marked and left joined once: per order_id the three missing flags come
    from one-to-one joins on the order_id partitioning, and per customer key
    one join to the customers seen in orders, so each table is read once and
    two single-row aggregates give all four checks.
    """

    def present(df: DataFrame, key: str, flag: str) -> DataFrame:
        return df.select(key).distinct().withColumn(flag, F.lit(True))

    order_keys = orders.select("order_id", "customer_id").distinct()
    with_customer = order_keys.join(present(customers, "customer_id", "_c"), "customer_id", "left")
    per_order = (
        with_customer.groupBy("order_id")
        .agg(F.max(F.col("_c").isNull()).alias("_no_customer"))
        .join(present(payments, "order_id", "_p"), "order_id", "left")
        .join(present(reviews, "order_id", "_r"), "order_id", "left")
    )
    known = F.col("order_id").isNotNull()
    order_side = per_order.agg(
        F.count("*").alias("_orders"),
        F.count_if(known & F.col("_no_customer")).alias("_no_customer"),
        F.count_if(known & F.col("_p").isNull()).alias("_no_payment"),
        F.count_if(known & F.col("_r").isNull()).alias("_no_review"),
    )
    customer_side = (
        customers.select("customer_id")
        .distinct()
        .join(present(orders, "customer_id", "_o"), "customer_id", "left")
        .agg(
            F.count("*").alias("_customers"),
            F.count_if(F.col("customer_id").isNotNull() & F.col("_o").isNull()).alias("_no_order"),
        )
    )
    checks = F.array(
        *[
            F.struct(F.lit(name).alias("check_name"), F.col(found).alias("keys"), F.col(base).alias("_base"))
            for name, found, base in (
                ("order_without_customer", "_no_customer", "_orders"),
                ("customer_without_order", "_no_order", "_customers"),
                ("order_without_payment", "_no_payment", "_orders"),
                ("order_without_review", "_no_review", "_orders"),
            )
        ]
    )
    return (
        order_side.crossJoin(customer_side)
        .select(F.inline(checks))
        .select("check_name", F.col("keys").cast("long"), pct("keys", "_base").alias("pct_of_base"))
    )


def region_code_audit(customers: DataFrame) -> DataFrame:
    """Stored region spellings that differ from their normalized code (NULL included)."""
    counts = customers.groupBy(F.col("customer_state").alias("stored_state")).agg(F.count("*").alias("rows"))
    norm = normalize_state("stored_state")
    return counts.select("stored_state", norm.alias("normalized_state"), "rows").where(
        F.col("stored_state").isNull() | F.col("normalized_state").isNull()
        | (F.col("stored_state") != F.col("normalized_state"))
    )


def _regional_orders(clean_orders: DataFrame, customers: DataFrame, *columns: str) -> DataFrame:
    """Merged orders with their normalized region; orders without one are dropped."""
    dim = customer_dim(customers, "customer_state").select(
        "customer_id", normalize_state("customer_state").alias("customer_state")
    )
    return (
        clean_orders.select("order_id", "customer_id", *columns)
        .join(dim, "customer_id")
        .where(F.col("customer_state").isNotNull())
    )


def delivery_promise_accuracy(clean_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How delivery compared with the promised day, per normalized region and purchase month.

    Over orders with both a delivery time and a promised date, ``delay_days``
    is the delivery day minus the promised day (negative when early). Each
    (region, month) row counts early, on-time and late orders, gives the late
    share, and the mean, median, 90th percentile (``percentile_disc``) and
    maximum delay, so a region whose tail grows in one month stands out even
    when its mean barely moves.

    Delays are whole days, so the orders are first reduced to a histogram of
    (region, month, delay) counts, partially aggregated in every task before
    its one shuffle. The histogram is bounded by the calendar span of the
    data, not by the orders of a busy region, and every figure, the exact
    percentiles included, is computed from it.
    """
    joined = _regional_orders(
        clean_orders, customers, TS, "order_delivered_customer_date", "order_estimated_delivery_date"
    ).where(F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull())
    keys = ["customer_state", "purchase_month"]
    hist = (
        joined.select(
            "customer_state",
            month_start(TS).alias("purchase_month"),
            F.datediff(
                F.col("order_delivered_customer_date").cast("date"), F.col("order_estimated_delivery_date").cast("date")
            ).alias("delay_days"),
        )
        .groupBy(*keys, "delay_days")
        .agg(F.count("*").alias("_n"))
    )
    delay, n = F.col("delay_days"), F.col("_n")
    out = with_running_counts(hist, keys, "delay_days", "_n").groupBy(*keys).agg(
        F.sum(n).cast("long").alias("delivered_orders"),
        F.sum(F.when(delay < 0, n).otherwise(0)).cast("long").alias("early_orders"),
        F.sum(F.when(delay == 0, n).otherwise(0)).cast("long").alias("on_time_orders"),
        F.sum(F.when(delay > 0, n).otherwise(0)).cast("long").alias("late_orders"),
        (F.sum(delay.cast("long") * n) / F.sum(n)).cast("double").alias("mean_delay_days"),
        percentile_disc("delay_days", "0.5").cast("double").alias("median_delay_days"),
        percentile_disc("delay_days", "0.9").cast("double").alias("p90_delay_days"),
        F.max(delay).alias("max_delay_days"),
    )
    return out.select(
        *keys,
        "delivered_orders",
        "early_orders",
        "on_time_orders",
        "late_orders",
        pct("late_orders", "delivered_orders").alias("late_pct"),
        "mean_delay_days",
        "median_delay_days",
        "p90_delay_days",
        "max_delay_days",
    )


def late_delivery_rate_by_state(clean_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of delivered orders arriving after the promised day, per normalized region."""
    joined = _regional_orders(clean_orders, customers, "order_delivered_customer_date", "order_estimated_delivery_date")
    delay = F.datediff(F.col("order_delivered_customer_date").cast("date"), F.col("order_estimated_delivery_date").cast("date"))
    delivered = F.col("order_delivered_customer_date").isNotNull()
    agg = joined.groupBy("customer_state").agg(
        F.count_if(delivered).alias("delivered_orders"),
        F.count_if(delivered & (delay > 0)).alias("late_orders"),
        F.avg(F.when(delivered & (delay > 0), delay)).alias("mean_days_late"),
    )
    return agg.select(
        "customer_state",
        "delivered_orders",
        "late_orders",
        pct("late_orders", "delivered_orders").alias("late_pct"),
        F.col("mean_days_late").cast("double"),
    )
