"""Repeat-purchase rates: overall, per region, per cohort and by observation window.

A repeater is a person with more than one distinct order_id, ever: two
orders in the same second are two orders, a repeated order row is one.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import date_lit, let, month_start, months_from, pct, round_ratio
from orderlens.operators.cohorts import DEFAULT_CUTOFF
from orderlens.operators.people import PERSON, TS, customer_orders, first_two_orders, person_order_stats

FAIR_LABEL = "{m}mo+ observation window"
CENSORED_LABEL = "under {m}mo observation window (censored)"


def repeat_rate(per_customer: DataFrame, by: tuple[str, ...] = (), total: str = "total_orders") -> DataFrame:
    """Share of people with ``total`` > 1, per group of ``by`` (or one row)."""
    aggs = [
        F.count("*").alias("customers"),
        F.count_if(F.col(total) > 1).alias("repeat_customers"),
    ]
    g = per_customer.groupBy(*by).agg(*aggs) if by else per_customer.agg(*aggs)
    return g.select(
        *by,
        "customers",
        F.coalesce("repeat_customers", F.lit(0)).cast("long").alias("repeat_customers"),
        pct("repeat_customers", "customers").alias("repeat_purchase_rate_pct"),
    )


def repeat_rate_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Repeat rate within each stored region; one person counts once per region."""
    co = customer_orders(orders, customers, "order_id")
    per = co.groupBy("customer_state", PERSON).agg(F.count_distinct("order_id").alias("total_orders"))
    return repeat_rate(per, ("customer_state",))


def overall_repeat_rate(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: people, repeaters and the repeat rate (also for empty input)."""
    co = customer_orders(orders, customers, "order_id")
    per = co.groupBy(PERSON).agg(F.count_distinct("order_id").alias("total_orders"))
    r = repeat_rate(per)
    return r.select(
        F.col("customers").alias("total_customers"),
        "repeat_customers",
        F.col("repeat_purchase_rate_pct").alias("overall_repeat_rate_pct"),
    )


def fair_window(cohort_month, last_complete_month, min_months: int) -> F.Column:
    """True when the cohort month is at least ``min_months`` before the cutoff."""
    return F.coalesce(cohort_month <= F.add_months(date_lit(last_complete_month), -min_months), F.lit(False))


def repeat_rate_by_observation_window(
    orders: DataFrame,
    customers: DataFrame,
    last_complete_month: str | _dt.date = DEFAULT_CUTOFF,
    min_months: int = 6,
) -> DataFrame:
    """Repeat rate of people observed ``min_months``+ against the censored rest."""
    stats = person_order_stats(orders, customers)
    bucket = F.when(
        fair_window(F.col("cohort_month"), last_complete_month, min_months), F.lit(FAIR_LABEL.format(m=min_months))
    ).otherwise(F.lit(CENSORED_LABEL.format(m=min_months)))
    r = repeat_rate(stats.withColumn("observation_bucket", bucket), ("observation_bucket",))
    order = F.when(F.col("observation_bucket") == FAIR_LABEL.format(m=min_months), 0).otherwise(1)
    return r.orderBy(order)


def censoring_bias(window_rates: DataFrame, min_months: int = 6) -> DataFrame:
    """Naive, fair and censored rates, their ratio and the censored share of people."""
    fair = F.col("observation_bucket") == FAIR_LABEL.format(m=min_months)

    def pick(cond, c):
        return F.max(F.when(cond, F.col(c)))

    agg = window_rates.agg(
        F.sum("customers").alias("n"),
        F.sum("repeat_customers").alias("r"),
        pick(fair, "customers").alias("nf"),
        pick(fair, "repeat_customers").alias("rf"),
        pick(~fair, "customers").alias("nc"),
        pick(~fair, "repeat_customers").alias("rc"),
        pick(fair, "repeat_purchase_rate_pct").alias("fair_rate_pct"),
        pick(~fair, "repeat_purchase_rate_pct").alias("censored_rate_pct"),
    )
    # (rf / nf) / (rc / nc) = rf * nc / (nf * rc), rounded on the exact fraction.
    ratio = round_ratio("CAST(rf AS DECIMAL(38,0)) * nc", "CAST(nf AS DECIMAL(38,0)) * rc", 2)
    return agg.select(
        pct("r", "n").alias("naive_rate_pct"),
        "fair_rate_pct",
        "censored_rate_pct",
        F.when((F.col("rc") > 0) & (F.col("nf") > 0), ratio).alias("fair_to_censored_ratio"),
        pct("coalesce(nc, 0)", "n").alias("censored_share_pct"),
    )


def repeat_rate_by_cohort_month(
    orders: DataFrame, customers: DataFrame, last_complete_month: str | _dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Repeat rate of each acquisition month's people, with months observed."""
    stats = person_order_stats(orders, customers).where(F.col("cohort_month").isNotNull())
    r = repeat_rate(stats, ("cohort_month",))
    return r.withColumn("observed_months", months_from("cohort_month", date_lit(last_complete_month))).orderBy(
        "cohort_month"
    )


# Gap buckets of days between a person's first and second order: label,
# lower bound (inclusive), upper bound (exclusive); 'same_instant' is exactly 0.
GAP_BUCKETS = (
    ("same_instant", None, None),
    ("(0,1)", 0, 1),
    ("[1,7)", 1, 7),
    ("[7,30)", 7, 30),
    ("[30,90)", 30, 90),
    ("[90,180)", 90, 180),
    ("[180,365)", 180, 365),
    ("365+", 365, None),
)


def time_to_second_order(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """People with two or more orders, by days from the first to the second order."""
    two = first_two_orders(orders, customers).where(F.col("second_at").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col("first_at"), F.col("second_at"))
    day = F.lit(86_400_000_000)
    bucket = F.when(micros == 0, F.lit("same_instant"))
    for label, lo, hi in GAP_BUCKETS[1:]:
        cond = micros > 0 if lo == 0 else micros >= day * lo
        if hi is not None:
            cond = cond & (micros < day * hi)
        bucket = bucket.when(cond, F.lit(label))
    counts = two.groupBy(bucket.alias("gap_bucket")).agg(F.count("*").alias("customers"))
    spark = orders.sparkSession
    labels = spark.createDataFrame([(lbl, i) for i, (lbl, _, _) in enumerate(GAP_BUCKETS)], "gap_bucket string, _o int")
    out = labels.join(counts, "gap_bucket", "left").select(
        "gap_bucket", "_o", F.coalesce("customers", F.lit(0)).cast("long").alias("customers")
    )
    # The total spans the eight bucket rows only; a window over them keeps the
    # people aggregate from being planned twice, as a join to its own total would.
    total = F.sum("customers").over(Window.partitionBy())
    return (
        out.select("gap_bucket", "customers", pct("customers", total).alias("pct_of_repeaters"), "_o")
        .orderBy("_o")
        .drop("_o")
    )


def repeat_survival_curve(
    orders: DataFrame,
    customers: DataFrame,
    last_complete_month: str | _dt.date = DEFAULT_CUTOFF,
    max_month: int = 12,
) -> DataFrame:
    """Kaplan-Meier probability of not yet having ordered again, by months since the first order.

    A second order in a month after the cutoff is not yet observed, so the
    person is censored at the cutoff; people first seen after the cutoff are
    dropped. Survival multiplies (1 - events / at_risk) over the months; the
    product is formed as exp(sum(log(...))) over the few month rows.
    """
    cutoff = date_lit(last_complete_month)
    two = first_two_orders(orders, customers)
    first_m = month_start("first_at")
    second_m = month_start("second_at")
    people = two.where(first_m <= cutoff).select(
        F.when(second_m.isNotNull() & (second_m <= cutoff), months_from(first_m, second_m)).alias("event_month"),
        months_from(first_m, cutoff).alias("censor_month"),
    )
    last = F.coalesce("event_month", "censor_month")
    spark = orders.sparkSession
    months = spark.range(0, max_month + 1).select(F.col("id").cast("int").alias("month_number"))
    # Per person one time and whether it is an event; counted per time value.
    times = people.groupBy(last.alias("t")).agg(
        F.count("*").alias("n_at"), F.count("event_month").alias("n_events")
    )
    grid = months.crossJoin(F.broadcast(times))
    per_month = grid.groupBy("month_number").agg(
        F.sum(F.when(F.col("t") >= F.col("month_number"), F.col("n_at")).otherwise(0)).alias("at_risk"),
        F.sum(F.when(F.col("t") == F.col("month_number"), F.col("n_events")).otherwise(0)).alias("events"),
    )
    per_month = months.join(per_month, "month_number", "left").select(
        "month_number",
        F.coalesce("at_risk", F.lit(0)).cast("long").alias("at_risk"),
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
    )
    factor = F.when(F.col("at_risk") > 0, F.lit(1.0) - F.col("events") / F.col("at_risk")).otherwise(F.lit(1.0))
    # Running product over the max_month + 1 month rows; a zero factor makes
    # every later survival zero. The window spans only those rows.
    upto = Window.orderBy("month_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    a = per_month.withColumn("_f", factor)
    return a.select(
        "month_number",
        "at_risk",
        "events",
        F.when(F.min("_f").over(upto) <= 0, F.lit(0.0)).otherwise(F.exp(F.sum(F.log("_f")).over(upto))).alias("survival"),
    ).orderBy("month_number")


def two_proportion_test(n1, r1, n2, r2) -> dict:
    """Two-sided pooled z-test of r2/n2 against r1/n1 as Column expressions."""
    p1 = r1 / n1
    p2 = r2 / n2
    pooled = (r1 + r2) / (n1 + n2)
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / n1 + F.lit(1.0) / n2))
    z = F.when(se > 0, (p2 - p1) / se)
    return {"gap_pp": F.lit(100.0) * (p2 - p1), "z": z, "p_value": erfc(F.abs(z) / F.lit(math.sqrt(2.0)))}


def erfc(x) -> F.Column:
    """Complementary error function for x >= 0, to 14 places.

    Below 2 the series of positive terms exp(-x*x) * (2x)^(2n+1) * n! / (2n+1)! is summed,
    above it the continued fraction is computed from its 60th level.
    """
    count = F.sequence(F.lit(1), F.lit(60))
    start = F.struct(x.alias("term"), x.alias("sum"))
    grow = lambda done, n: let(done["term"] * 2 * x * x / (2 * n + 1), lambda term: F.struct(term.alias("term"), (done["sum"] + term).alias("sum")))
    near = 1 - 2 / math.sqrt(math.pi) * F.exp(-x * x) * F.aggregate(count, start, grow, lambda done: done["sum"])
    far = F.exp(-x * x) / math.sqrt(math.pi) / F.aggregate(F.reverse(count), x, lambda done, n: x + n / 2 / done)
    return F.when(x < 2, near).otherwise(far)
