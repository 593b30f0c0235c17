"""What lies behind differences: where orders leak, what moves regional gaps, and when volumes shifted."""

from __future__ import annotations

import datetime as _dt
import math
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import date_lit, normalize_state
from orderlens.operators.people import TS, customer_dim
from orderlens.operators.values import order_values
from orderlens.plans.ingest import clean_orders
from orderlens.plans.tables import first_order_profiles

LEAK_ATTRIBUTES = ("approval_days", "customer_state", "payment_type", "purchase_month", "purchase_weekday")


def single_payment_type(payments: DataFrame) -> DataFrame:
    """order_id and the only payment type of each paid order, 'mixed' where there are several."""
    types = payments.groupBy("order_id").agg(F.min("payment_type").alias("low"), F.max("payment_type").alias("high"))
    return types.select("order_id", F.when(F.col("low") == F.col("high"), F.col("low")).otherwise("mixed").alias("payment_type"))


def shipping_leak_hotspots(orders: DataFrame, customers: DataFrame, payments: DataFrame, last_complete_month: str | _dt.date) -> DataFrame:
    """Approved orders that no carrier has, against the usual share, by one attribute and by two.

    Orders are counted by all attributes together first. That table has a
    row for each combination, not for each order, and all others come from it.
    """
    approved = clean_orders(orders).where(F.col("order_approved_at").isNotNull() & (F.col(TS) < F.add_months(date_lit(last_complete_month), 1)))
    days = F.datediff(F.col("order_approved_at").cast("date"), F.col(TS).cast("date"))
    facts = approved.join(customer_dim(customers, "customer_state"), "customer_id", "left").join(single_payment_type(payments), "order_id", "left")
    cells = facts.groupBy(
        F.when(days <= 0, "0").when(days >= 3, "3+").otherwise(days.cast("string")).alias("approval_days"),
        F.coalesce(normalize_state("customer_state"), F.lit("none")).alias("customer_state"),
        F.coalesce("payment_type", F.lit("none")).alias("payment_type"),
        F.date_format(TS, "yyyy-MM").alias("purchase_month"),
        (F.weekday(TS) + 1).cast("string").alias("purchase_weekday"),
    ).agg(F.count("*").alias("n"), F.count_if(F.col("order_delivered_carrier_date").isNull() & F.col("order_delivered_customer_date").isNull()).alias("lost"))
    names = [(a, "") for a in LEAK_ATTRIBUTES] + list(combinations(LEAK_ATTRIBUTES, 2))
    keys = [F.struct(F.lit(a).alias("attribute_1"), F.col(a).alias("value_1"), F.lit(b).alias("attribute_2"), (F.col(b) if b else F.lit("")).alias("value_2")) for a, b in names]
    spread = cells.select("n", "lost", F.inline(F.array(*keys)))
    found = spread.groupBy("attribute_1", "value_1", "attribute_2", "value_2").agg(F.sum("n").alias("approved_orders"), F.sum("lost").alias("unshipped_orders"))
    # Every order has one value of the first attribute, so its single rows add up to all orders.
    whole = Window.partitionBy()
    all_of = lambda c: F.sum(F.when((F.col("attribute_1") == LEAK_ATTRIBUTES[0]) & (F.col("attribute_2") == ""), F.col(c))).over(whole)
    expected = F.col("approved_orders") * (all_of("unshipped_orders") / all_of("approved_orders"))
    found = found.withColumn("expected_unshipped", expected)
    return found.withColumn("leak_ratio", F.when(F.col("expected_unshipped") > 0, F.col("unshipped_orders") / F.col("expected_unshipped")))


def region_gap_drivers(
    orders: DataFrame, customers: DataFrame, payments: DataFrame, last_complete_month: str | _dt.date, min_months: int = 6
) -> DataFrame:
    """How much of each region's lead or lag comes from its mix of first orders.

    For repeat purchase and order value, a region's mean stands beside that of
    all others, and beside what the others would have with the region's own
    mix of a factor's groups.
    """
    people = first_order_profiles(orders, customers, last_complete_month).where(F.col("observed_months") >= min_months)
    people = people.select("first_order_id", "cohort_month", "is_repeat", normalize_state("first_state").alias("customer_state")).where("customer_state is not null")
    clean = clean_orders(orders).select(F.col("order_id").alias("first_order_id"), F.datediff(F.col("order_delivered_customer_date").cast("date"), F.col(TS).cast("date")).alias("days"))
    first = lambda frame: frame.withColumnRenamed("order_id", "first_order_id")
    facts = people.join(clean, "first_order_id", "left").join(first(single_payment_type(payments)), "first_order_id", "left")
    facts = facts.join(first(order_values(payments.distinct())), "first_order_id", "left")
    weeks = F.when(F.col("days").isNull(), "undelivered").when(F.col("days") >= 28, "4").otherwise(F.greatest(F.floor(F.col("days") / 7), F.lit(0)).cast("string"))
    factor = lambda name, group: F.struct(F.lit(name).alias("factor"), group.alias("group"))
    measure = lambda name, value: F.struct(F.lit(name).alias("measure"), value.cast("decimal(28,2)").alias("value"))
    factors = F.array(factor("delivery_weeks", weeks), factor("payment_type", F.coalesce("payment_type", F.lit("none"))), factor("cohort_month", F.col("cohort_month").cast("string")))
    measures = F.array(measure("repeat", F.col("is_repeat").cast("int")), measure("order_value", F.col("order_value")))
    each = facts.select("customer_state", F.explode(factors).alias("f"), measures.alias("measures")).select("customer_state", "f.*", F.inline("measures")).where("value is not null")
    cells = each.groupBy("customer_state", "measure", "factor", "group").agg(F.count("*").alias("n"), F.sum("value").alias("total"))
    # From here on there is one row for each region and group, not for each person.
    around, inside, every = (Window.partitionBy("measure", "factor", *more) for more in (["group"], ["customer_state"], []))
    mean = lambda total, n: F.when(n > 0, total.cast("double") / n)
    without = lambda column, own, window, own_window: F.sum(column).over(window) - (F.sum(column).over(own_window) if own_window else F.col(own))
    cells = cells.select(
        "*",
        F.sum("n").over(inside).alias("customers"),
        F.sum("total").over(inside).alias("region_total"),
        mean(without("total", None, every, inside), without("n", None, every, inside)).alias("others_mean"),
        mean(without("total", "total", around, None), without("n", "n", around, None)).alias("others_in_group"),
    )
    share = F.col("n") / F.col("customers") * F.coalesce("others_in_group", "others_mean")
    return cells.groupBy("customer_state", "measure", "factor").agg(
        F.first("customers").alias("customers"),
        mean(F.first("region_total"), F.first("customers")).alias("region_mean"),
        F.first("others_mean").alias("others_mean"),
        F.sum(share).alias("expected_mean"),
    )


def segments_of(x: np.ndarray) -> list[int]:
    """Where the segments of a weekly series start, so that their squared errors and a price for each segment add up to the least.

    Of equally good divisions, that with fewer segments wins, then that with the longer first one.
    """
    n = len(x)
    noise = float(np.mean(np.diff(x) ** 2)) / 2 if n > 1 else 0.0
    price = 3 * noise * math.log(n)
    sums, squares = np.concatenate([[0.0], np.cumsum(x)]), np.concatenate([[0.0], np.cumsum(x**2)])
    best: list[tuple[float, int, int]] = [(0.0, 0, n)] * (n + 1)  # cost from a week on, segments, end of the first
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        errors = np.maximum(squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i), 0)
        costs = errors + price + np.array([best[e][0] for e in ends])
        near = np.flatnonzero(costs <= costs.min() + 1e-9)
        end = min((best[ends[k]][1], -int(ends[k])) for k in near)
        best[i] = float(costs[-end[1] - i - 1]), end[0] + 1, -end[1]
    starts, i = [], 0
    while i < n:
        starts.append(i)
        i = best[i][2]
    return starts


def volume_change_points(orders: DataFrame, customers: DataFrame, last_day: str | _dt.date) -> DataFrame:
    """The stretches of weeks in which a region's order volume kept its level, until ``last_day``.

    Orders are counted by region and week first, so a region's series has one
    number for each week of history, and a task divides one series at a time.
    """
    timed = orders.groupBy("order_id").agg(F.min(TS).cast("date").alias("day"), F.min("customer_id").alias("customer_id")).where("day is not null")
    placed = timed.join(customer_dim(customers, "customer_state"), "customer_id").select("day", normalize_state("customer_state").alias("customer_state")).where("customer_state is not null")
    daily = placed.groupBy("customer_state", "day").agg(F.count("*").alias("n"))
    monday = F.date_sub("day", F.weekday("day"))
    earliest = F.min("day").over(Window.partitionBy())
    weekly = daily.withColumn("first_week", F.next_day(F.date_sub(earliest, 1), "Mon")).withColumn("week", monday)
    weekly = weekly.where((F.col("week") >= F.col("first_week")) & (F.date_add("week", 6) <= date_lit(last_day)))
    weekly = weekly.groupBy("customer_state", "first_week", "week").agg(F.sum("n").alias("n"))
    last = _dt.date.fromisoformat(str(last_day))

    def divide(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        first = rows["first_week"].iloc[0]
        counts = np.zeros(((last - first).days + 1) // 7, np.int64)
        counts[[(week - first).days // 7 for week in rows["week"]]] = rows["n"]
        starts = segments_of(np.log1p(counts))
        found, before = [], None
        for start, end in zip(starts, [*starts[1:], len(counts)], strict=True):
            total = int(counts[start:end].sum())
            mean = total / (end - start)
            found.append((key[0], first + _dt.timedelta(7 * start), first + _dt.timedelta(7 * end - 1), total, mean, mean / before if before else None))
            before = mean
        return pd.DataFrame(found, columns=["customer_state", "segment_start", "segment_end", "orders", "mean_weekly_orders", "change_ratio"])

    return weekly.groupBy("customer_state").applyInPandas(divide, "customer_state string, segment_start date, segment_end date, orders long, mean_weekly_orders double, change_ratio double")
