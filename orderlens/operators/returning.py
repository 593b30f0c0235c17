"""Whether and when people order again: a month-by-month hazard model, and orders to expect.

Both models are fitted on counts of people with equal facts, a table whose
size doesn't grow with the number of people, so Spark counts and NumPy fits.
"""

from __future__ import annotations

import datetime as _dt
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import date_lit, month_start, months_from, normalize_state
from orderlens.operators.people import PERSON, TS, first_two_orders, resolved_orders, timed_person_orders
from orderlens.operators.values import order_values
from orderlens.plans.ingest import clean_orders
from orderlens.plans.tables import customer_profiles
from orderlens.sources.sinks import saved

FACTORS = ("late_delivery", "not_delivered", "low_score", "no_score", "high_value")
LAST_MONTH = 12
PENALTY = 0.005


def second_order_cases(orders: DataFrame, customers: DataFrame, payments: DataFrame, reviews: DataFrame, last_complete_month: str | _dt.date) -> DataFrame:
    """People with equal first-order facts, counted by the month of their second order or the last one observed.

    ``month`` counts from the first order and stops after ``LAST_MONTH``;
    ``again`` says whether the second order came then.
    """
    resolved = resolved_orders(orders, customers)
    people = customer_profiles(resolved, None, reviews, last_complete_month).where("observed_months >= 0")
    second = month_start("second_at")
    again = F.when(second <= date_lit(last_complete_month), months_from("cohort_month", second))
    delivered = clean_orders(orders).select(F.col("order_id").alias("first_order_id"), "order_delivered_customer_date", "order_estimated_delivery_date")
    value = order_values(payments.distinct()).select(F.col("order_id").alias("first_order_id"), "order_value")
    facts = people.join(first_two_orders(resolved, None), PERSON).join(delivered, "first_order_id", "left").join(value, "first_order_id", "left")
    late = F.col("order_delivered_customer_date").cast("date") > F.col("order_estimated_delivery_date").cast("date")
    facts = saved(
        facts.select(
            F.coalesce(late, F.lit(False)).alias("late_delivery"),
            F.isnull("order_delivered_customer_date").alias("not_delivered"),
            F.coalesce(F.col("first_review_score") < 4, F.lit(False)).alias("low_score"),
            F.isnull("first_review_score").alias("no_score"),
            "order_value",
            normalize_state("first_state").alias("region"),
            F.least(F.coalesce(again, "observed_months"), F.lit(LAST_MONTH + 1)).alias("month"),
            (again <= LAST_MONTH).alias("again"),
        )
    )
    mean = facts.agg(F.sum("order_value").alias("total"), F.count("order_value").alias("paid"))
    high = F.coalesce(F.col("order_value") * F.col("paid") > F.col("total"), F.lit(False))
    facts = facts.crossJoin(F.broadcast(mean)).withColumn("high_value", high)  # one row
    return facts.groupBy(*FACTORS, "region", "month", F.coalesce("again", F.lit(False)).alias("again")).agg(F.count("*").alias("people"))


def repeat_hazard_model(cases: DataFrame) -> DataFrame:
    """How first-order facts change the odds of a second order in any month, from ``second_order_cases``.

    Logistic regression with a term for each month since the first order, one
    for each fact and one for each region but the largest. People who haven't
    ordered again count for the months in which they could have. A small
    penalty on squared coefficients keeps rare facts finite.
    """
    rows = cases.collect()  # one for each combination of facts
    sizes: dict[str, int] = {}
    for r in rows:
        if r.region is not None:
            sizes[r.region] = sizes.get(r.region, 0) + r.people
    largest = min(sizes, key=lambda region: (-sizes[region], region), default=None)
    names = [*FACTORS, *sorted(sizes.keys() - {largest})]
    place = {name: k for k, name in enumerate(names)}
    facts = np.zeros((len(rows), len(names)))
    at_risk, events = np.zeros((len(rows), LAST_MONTH + 1)), np.zeros((len(rows), LAST_MONTH + 1))
    for i, r in enumerate(rows):
        facts[i, : len(FACTORS)] = [r[name] for name in FACTORS]
        if r.region in place:
            facts[i, place[r.region]] = 1
        at_risk[i, : r.month + 1] = r.people
        if r.again:
            events[i, r.month] = r.people
    months = LAST_MONTH + 1
    b = np.zeros(months + len(names))

    def slopes(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        odds = b[:months] + (facts @ b[months:])[:, None]
        chance = 1 / (1 + np.exp(-odds))
        loss = float((at_risk * np.logaddexp(0, odds) - events * odds).sum() + PENALTY * b @ b)
        error, weight = at_risk * chance - events, at_risk * chance * (1 - chance)
        curve = np.diag(np.concatenate([weight.sum(axis=0), np.zeros(len(names))]))
        curve[months:, months:] = facts.T @ (weight.sum(axis=1)[:, None] * facts)
        curve[months:, :months] = facts.T @ weight
        curve[:months, months:] = curve[months:, :months].T
        return loss, np.concatenate([error.sum(axis=0), error.sum(axis=1) @ facts]) + 2 * PENALTY * b, curve + 2 * PENALTY * np.eye(len(b))

    loss, slope, curve = slopes(b)
    for _ in range(100):
        step = np.linalg.solve(curve, slope)
        while (found := slopes(b - step))[0] > loss and np.abs(step).max() > 1e-12:
            step /= 2
        b, (loss, slope, curve) = b - step, found
        if np.abs(step).max() < 1e-12:
            break
    errors = np.sqrt(np.diag(np.linalg.inv(curve)))
    result = [(name, float(np.exp(b[months + k])), float(errors[months + k])) for k, name in enumerate(names)]
    return cases.sparkSession.createDataFrame(result, "factor string, odds_ratio double, standard_error double")


class OrderRate(NamedTuple):
    """Orders to expect from a person: exp(constant + recency * log(1 + days since the last order) + frequency * log(orders))."""

    constant: float
    recency: float
    frequency: float


def orders_before(placed: DataFrame, day: _dt.date) -> DataFrame:
    """Orders and time of the latest for everyone who ordered before ``day``."""
    before = placed.where(F.col(TS) < F.lit(day).cast("timestamp_ntz"))
    return before.groupBy(PERSON).agg(F.count("*").alias("orders_to_date"), F.max(TS).alias("last_order_at"))


def days_since(column: str, day: _dt.date) -> F.Column:
    return F.timestamp_diff("SECOND", F.col(column), F.lit(day).cast("timestamp_ntz")) / 86400


def fit_order_rate(placed: DataFrame, as_of: _dt.date, length: int, most_orders: int = 100) -> OrderRate:
    """Learn from the ``length`` days before ``as_of`` how many orders people placed, by what was known when these days began.

    People with more than ``most_orders`` are shared accounts and left out.
    """
    start = as_of - _dt.timedelta(length)
    known = orders_before(placed, start).where(F.col("orders_to_date") <= most_orders)
    within = placed.where((F.col(TS) >= F.lit(start).cast("timestamp_ntz")) & (F.col(TS) < F.lit(as_of).cast("timestamp_ntz"))).groupBy(PERSON).agg(F.count("*").alias("later"))
    facts = known.join(within, PERSON, "left").where(F.coalesce("later", F.lit(0)) <= most_orders)
    cells = facts.groupBy(F.floor(days_since("last_order_at", start)).alias("days"), "orders_to_date").agg(F.count("*").alias("people"), F.sum(F.coalesce("later", F.lit(0))).alias("later"))
    rows = np.array([tuple(r) for r in cells.collect()], float).reshape(-1, 4)  # days of history times order counts
    facts, people, later = np.column_stack([np.ones(len(rows)), np.log1p(rows[:, 0] + 0.5), np.log(rows[:, 1])]), rows[:, 2], rows[:, 3]
    b = np.array([np.log((later.sum() + 0.5) / (people.sum() + 1.0)), 0.0, 0.0])
    for _ in range(50):
        expected = people * np.exp(np.clip(facts @ b, -30, 10))
        step = np.linalg.solve(facts.T @ (expected[:, None] * facts) + 1e-3 * np.eye(3), facts.T @ (later - expected) - 1e-3 * b * [0, 1, 1])
        b = b + np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-10:
            break
    return OrderRate(*map(float, b))


def expected_future_orders(placed: DataFrame, rate: OrderRate, as_of: _dt.date) -> DataFrame:
    """Orders to expect of everyone who ordered before ``as_of``, within as many days as ``rate`` was learned from."""
    log_rate = rate.constant + rate.recency * F.log1p(days_since("last_order_at", as_of)) + rate.frequency * F.log("orders_to_date")
    return orders_before(placed, as_of).select(PERSON, "orders_to_date", "last_order_at", F.exp(log_rate).alias("expected_orders"))


__all__ = ["OrderRate", "expected_future_orders", "fit_order_rate", "repeat_hazard_model", "second_order_cases", "timed_person_orders"]
