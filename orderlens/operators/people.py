"""Resolving orders to the people behind them, and per-person facts.

``customer_id`` is a per-order key; the person is ``customer_unique_id``.
Every per-person figure is a ``groupBy`` aggregate with map-side partial
aggregation, so a person holding a large share of all orders (a shared
guest-checkout account) is pre-aggregated in every task before the shuffle
and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import month_start, row_digest

PERSON = "customer_unique_id"
TS = "order_purchase_timestamp"


def customer_dim(customers: DataFrame, *columns: str) -> DataFrame:
    """One customer row per ``customer_id`` with the requested columns.

    Customer rows that share a ``customer_id`` are copies of each other, so
    the distinct projected rows are one per key. Rows are hash partitioned
    on ``customer_id`` first: the distinct then needs no shuffle of its own
    (that partitioning clusters all its keys), it runs as a hash aggregate
    rather than a sort, and a sort-merge join to orders on ``customer_id``
    reuses the same partitioning.
    """
    cols = columns or (PERSON, "customer_state")
    return customers.select("customer_id", *cols).repartition("customer_id").distinct()


def resolved_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each orders row with its person and region, for analyses that share one join.

    Analyses take this table as ``orders``, with None for ``customers``. A
    digest of the whole order row keeps different rows of one order apart.
    """
    rows = orders.select("order_id", "customer_id", TS, row_digest(orders.columns).alias("row"))
    return rows.join(customer_dim(customers), "customer_id")


def customer_orders(orders: DataFrame, customers: DataFrame | None, *order_columns: str) -> DataFrame:
    """Each orders row joined to its customer row (inner; order rows repeat as given).

    Without ``customers``, ``orders`` are ``resolved_orders``.
    """
    cols = order_columns or ("order_id", TS)
    if customers is None:
        return orders.select(*cols, PERSON, "customer_state")
    o = orders.select("customer_id", *cols)
    return o.join(customer_dim(customers), "customer_id", "inner").drop("customer_id")


def customer_orders_report(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """order_id, person, region as stored and purchase time of every joined row."""
    return customer_orders(orders, customers).select("order_id", PERSON, "customer_state", TS)


def orders_per_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders per person, with the first and last purchase time."""
    co = customer_orders(orders, customers)
    return co.groupBy(PERSON).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.min(TS).alias("first_purchase_at"),
        F.max(TS).alias("last_purchase_at"),
    )


def first_order_key(ts: str = TS, order_id: str = "order_id") -> F.Column:
    """Sort key of a person's orders: timed orders first, then time, then id."""
    return F.struct(F.col(ts).isNull().alias("no_ts"), F.col(ts).alias("ts"), F.col(order_id).alias("order_id"))


def first_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each person's earliest order and the count of their joined distinct order rows.

    Identical rows of both tables count once. A stale and a complete copy of
    one order are different rows and both count. The earliest order puts
    NULL purchase times last and breaks ties by the smaller ``order_id``.
    """
    co = customer_orders(orders.distinct(), customers)
    agg = co.groupBy(PERSON).agg(
        F.min(first_order_key()).alias("first"),
        F.count("*").alias("total_orders"),
    )
    return agg.select(
        PERSON,
        F.col("first.order_id").alias("first_order_id"),
        F.col("first.ts").alias("first_purchase_at"),
        "total_orders",
    )


def acquisition_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Month of each person's earliest purchase (NULL if no order has a time)."""
    co = customer_orders(orders, customers)
    return co.groupBy(PERSON).agg(month_start(F.min(TS)).alias("cohort_month"))


def person_order_stats(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person: distinct orders and cohort month of the earliest timed purchase."""
    co = customer_orders(orders, customers)
    return co.groupBy(PERSON).agg(
        F.count_distinct("order_id").alias("total_orders"),
        month_start(F.min(TS)).alias("cohort_month"),
    )


def timed_person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (person, order_id) with the order's earliest purchase time.

    Identical rows count once and orders without a time are ignored. The
    grouping by (person, order_id) already collapses identical rows, so no
    whole-row distinct (a shuffle of every column) runs first.
    """
    co = customer_orders(orders, customers).where(F.col(TS).isNotNull())
    return co.groupBy(PERSON, "order_id").agg(F.min(TS).alias(TS))


def first_two_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person with timed orders: first and second order times (second may be NULL).

    Orders are ranked by time, then ``order_id``. ``row_number() <= 2`` is
    planned as a window group limit, applied partially before the shuffle,
    so each task sends at most two rows per person.
    """
    from pyspark.sql import Window

    po = timed_person_orders(orders, customers)
    w = Window.partitionBy(PERSON).orderBy(F.col(TS).asc(), F.col("order_id").asc())
    top = po.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 2)
    return top.groupBy(PERSON).agg(
        F.min(F.when(F.col("rn") == 1, F.col(TS))).alias("first_at"),
        F.min(F.when(F.col("rn") == 2, F.col(TS))).alias("second_at"),
    )
