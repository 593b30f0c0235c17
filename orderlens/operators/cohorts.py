"""Monthly acquisition cohorts and retention with censoring flags.

A person's cohort is the month of their earliest purchase. A cohort cell
(cohort_month, month_number) counts the people of the cohort with any order
in that calendar month. The cutoff ``last_complete_month`` only flags cells
as observed or not; it never filters orders.

Cells are built from one row per (person, order month): at most one row per
month of history per person, so even an account holding a large share of
all orders contributes a handful of rows after the first aggregation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import date_lit, month_start, months_from, normalize_state, pct
from orderlens.operators.people import PERSON, TS, customer_orders

DEFAULT_CUTOFF = "2023-08-01"


def person_month_sets(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person with timed orders: the set of months they ordered in.

    ``collect_set`` aggregates partially in every task, and a set holds at
    most one entry per month of history, so a person with a large share of
    all orders still sends only a few months per task through the shuffle.
    """
    co = customer_orders(orders, customers, TS).where(F.col(TS).isNotNull())
    return co.groupBy(PERSON).agg(F.collect_set(month_start(TS)).alias("months"))


def person_months(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (person, order_month) over timed orders with a customer row."""
    sets = person_month_sets(orders, customers)
    return sets.select(PERSON, F.explode("months").alias("order_month"))


def cohort_sizes(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """People acquired per month (month of their earliest timed purchase)."""
    sets = person_month_sets(orders, customers)
    return sets.groupBy(F.array_min("months").alias("cohort_month")).agg(F.count("*").alias("cohort_customers"))


def cells_from_month_sets(sets: DataFrame) -> DataFrame:
    """Sparse retention cells (cohort, month_number, sizes, active) from per-person month sets."""
    tagged = sets.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("order_month"))
    tagged = tagged.select("cohort_month", months_from("cohort_month", "order_month").alias("month_number"))
    cells = tagged.groupBy("cohort_month", "month_number").agg(F.count("*").alias("active_customers"))
    # Every cohort has its month-0 cell, whose count is the cohort size.
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_customers", size)


def _cells_from_person_months(pm: DataFrame) -> DataFrame:
    """Sparse retention cells from distinct (person, order_month) rows."""
    sets = pm.groupBy(PERSON).agg(F.collect_set("order_month").alias("months"))
    return cells_from_month_sets(sets)


def _flag_cells(cells: DataFrame, last_complete_month) -> DataFrame:
    observed = months_from("cohort_month", date_lit(last_complete_month))
    return cells.select(
        "cohort_month",
        F.col("month_number").cast("int"),
        F.col("cohort_customers").cast("long"),
        F.col("active_customers").cast("long"),
        pct("active_customers", "cohort_customers").alias("retention_pct"),
        observed.alias("observed_months"),
        (F.col("month_number") <= observed).alias("is_cell_observed"),
    )


def retention_cells(pm: DataFrame, last_complete_month: str | _dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Flagged retention cells from distinct (person, order_month) rows."""
    return _flag_cells(_cells_from_person_months(pm), last_complete_month)


def cohort_retention(
    orders: DataFrame, customers: DataFrame, last_complete_month: str | _dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Share of each cohort active N months later, flagged by observation.

    One shuffle by person builds each person's month set; the cells are
    then an aggregate over (cohort, month) pairs, a table of at most
    months x months rows, so the window that spreads the month-0 count over
    a cohort's cells runs on a tiny input.
    """
    return _flag_cells(cells_from_month_sets(person_month_sets(orders, customers)), last_complete_month)


def order_activity(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every distinct timed (order, person, time) tagged with cohort month and offset.

    The distinct over the three projected columns makes identical rows count
    once, so the orders are not de-duplicated on every column first.
    """
    co = (
        customer_orders(orders, customers, "order_id", TS)
        .where(F.col(TS).isNotNull())
        .select("order_id", PERSON, TS)
        .distinct()
    )
    cohorts = co.groupBy(PERSON).agg(month_start(F.min(TS)).alias("cohort_month"))
    # As a new expression, the key has a shuffle of its own. Spark splits a person with very many
    # orders only in joins whose sides are both shuffled for them.
    cohorts = cohorts.withColumn(PERSON, F.concat(PERSON, F.lit("")))
    tagged = co.join(cohorts, PERSON)
    return tagged.select(
        "order_id",
        PERSON,
        TS,
        "cohort_month",
        month_start(TS).alias("order_month"),
        months_from("cohort_month", month_start(TS)).alias("month_number"),
    )


def eligible_cohorts(
    retention: DataFrame, min_size: int = 100, min_months: int = 6
) -> DataFrame:
    """Cohorts with at least ``min_size`` people and ``min_months`` observed months."""
    return (
        retention.where(F.col("month_number") == 0)
        .where((F.col("cohort_customers") >= min_size) & (F.col("observed_months") >= min_months))
        .select("cohort_month", "cohort_customers", "observed_months")
    )


def retention_matrix(
    retention: DataFrame, min_size: int = 100, min_months: int = 6, max_month: int = 11
) -> DataFrame:
    """Cohort-by-month grid of observed retention of eligible cohorts.

    Every retention row carries its cohort's size and observed months, so
    eligibility is a row filter and the retention cells are read once. The
    month columns are fixed (m0..max_month), so the schema never depends on
    the data and the pivot needs no extra job to find its values.
    """
    eligible = (F.col("cohort_customers") >= min_size) & (F.col("observed_months") >= min_months)
    cells = retention.where(eligible & (F.col("month_number") <= max_month))
    months = list(range(max_month + 1))
    shown = F.when(F.col("is_cell_observed"), F.col("retention_pct"))
    grid = cells.groupBy("cohort_month").agg(
        *[F.max(F.when(F.col("month_number") == m, shown)).alias(f"m{m}") for m in months]
    )
    return grid.select(
        F.date_format("cohort_month", "yyyy-MM").alias("cohort_month"),
        *[F.col(f"m{m}").cast("double") for m in months],
    ).orderBy("cohort_month")


def retention_range(
    retention: DataFrame, month_number: int = 1, min_size: int = 100, min_months: int = 6
) -> DataFrame:
    """Lowest and highest retention at one offset over eligible cohorts (missing cell = 0)."""
    eligible = (
        (F.col("cohort_customers") >= min_size)
        & (F.col("observed_months") >= min_months)
        & (F.col("observed_months") >= month_number)
    )
    per_cohort = (
        retention.where(eligible)
        .groupBy("cohort_month")
        .agg(F.max(F.when(F.col("month_number") == month_number, F.col("retention_pct"))).alias("r"))
        .select(F.coalesce("r", F.lit(0.0)).alias("r"))
    )
    return per_cohort.agg(
        F.lit(month_number).cast("int").alias("month_number"),
        F.count("*").alias("cohorts"),
        F.min("r").alias("min_retention_pct"),
        F.max("r").alias("max_retention_pct"),
    )


def average_retention_curve(retention: DataFrame, max_month: int = 11) -> DataFrame:
    """Retention pooled over cohorts observed at least that many months.

    Each cohort's month-0 row contributes its size to every month it was
    observed for; each observed cell contributes its active count. Both come
    from one read of the retention cells.
    """
    spark = retention.sparkSession
    months = spark.range(0, max_month + 1).select(F.col("id").cast("int").alias("month_number"))
    # A cohort first seen after the cutoff (negative observed months) is
    # observed at no month and contributes nothing.
    sizes = retention.where((F.col("month_number") == 0) & (F.col("observed_months") >= 0)).select(
        F.explode(F.sequence(F.lit(0), F.least(F.col("observed_months"), F.lit(max_month)))).alias("month_number"),
        F.lit(1).alias("cohorts"),
        F.col("cohort_customers").alias("customers"),
        F.lit(0).cast("long").alias("active_customers"),
    )
    active = retention.where(
        (F.col("month_number") <= F.col("observed_months")) & (F.col("month_number") <= max_month)
    ).select(
        "month_number",
        F.lit(0).alias("cohorts"),
        F.lit(0).cast("long").alias("customers"),
        "active_customers",
    )
    pooled = sizes.unionByName(active).groupBy("month_number").agg(
        F.sum("cohorts").alias("cohorts"), F.sum("customers").alias("customers"), F.sum("active_customers").alias("active_customers")
    )
    out = months.join(pooled, "month_number", "left").select(
        "month_number",
        F.coalesce("cohorts", F.lit(0)).cast("long").alias("cohorts"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        F.coalesce("active_customers", F.lit(0)).cast("long").alias("active_customers"),
    )
    return out.withColumn("retention_pct", pct("active_customers", "customers")).orderBy("month_number")


def retention_by_state(
    orders: DataFrame, customers: DataFrame, last_complete_month: str | _dt.date = DEFAULT_CUTOFF, months: int = 3
) -> DataFrame:
    """Month-1..3 retention of each acquisition region, for people observed 3+ months.

    A person's region is the normalized region of their first order
    (earliest purchase, ties to the smaller order_id). Each person's active
    months are gathered as a set of month starts, bounded by the months of
    history rather than by the person's order count.
    """
    co = customer_orders(orders, customers, "order_id", TS).where(F.col(TS).isNotNull())
    per_person = co.groupBy(PERSON).agg(
        F.min(F.struct(F.col(TS).alias("ts"), F.col("order_id").alias("oid"), F.col("customer_state").alias("st"))).alias("first"),
        F.collect_set(month_start(TS)).alias("months"),
    )
    cohort = month_start(F.col("first.ts"))
    people = per_person.select(
        normalize_state(F.col("first.st")).alias("customer_state"),
        cohort.alias("cohort_month"),
        "months",
    ).where(F.col("customer_state").isNotNull())
    people = people.where(months_from("cohort_month", date_lit(last_complete_month)) >= months)
    flags = [
        F.array_contains("months", F.add_months("cohort_month", k)).cast("int").alias(f"retained_m{k}")
        for k in range(1, months + 1)
    ]
    agg = people.select("customer_state", *flags).groupBy("customer_state").agg(
        F.count("*").alias("customers"), *[F.sum(f"retained_m{k}").alias(f"retained_m{k}") for k in range(1, months + 1)]
    )
    return agg.select(
        "customer_state",
        "customers",
        *[F.col(f"retained_m{k}").cast("long").alias(f"retained_m{k}") for k in range(1, months + 1)],
        *[pct(f"retained_m{k}", "customers").alias(f"m{k}_pct") for k in range(1, months + 1)],
    )


def monthly_order_volume(orders: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Distinct orders per month of their earliest purchase, flagging sparse months.

    The median and the last complete month are windows over the monthly rows
    (one per month, a table bounded by the calendar span), so the orders are
    aggregated once rather than once per figure joined back.
    """
    per_order = (
        orders.where(F.col(TS).isNotNull())
        .groupBy("order_id")
        .agg(month_start(F.min(TS)).alias("purchase_month"))
    )
    monthly = per_order.groupBy("purchase_month").agg(F.count("*").alias("orders"))
    every_month = Window.partitionBy()
    flagged = monthly.withColumn("median_orders", F.median("orders").over(every_month).cast("double")).withColumn(
        "is_complete", F.col("orders") >= F.lit(min_share) * F.col("median_orders")
    )
    return flagged.select(
        "purchase_month",
        "orders",
        "median_orders",
        "is_complete",
        F.max(F.when(F.col("is_complete"), F.col("purchase_month"))).over(every_month).alias("last_complete_month"),
    ).orderBy("purchase_month")
