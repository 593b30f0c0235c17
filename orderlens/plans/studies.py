"""Studies of what moves the figures, as jobs over a folder of extracts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import drivers, people, returning
from orderlens.operators.cohorts import DEFAULT_CUTOFF
from orderlens.sources.sinks import job_folder, publish, saved
from orderlens.sources.tables import MarketTables


def shipping_leak_hotspots(spark: SparkSession, source_dir: str, last_complete_month: str = DEFAULT_CUTOFF) -> DataFrame:
    """Where approved orders fail to reach a carrier more often than usual."""
    t = MarketTables(spark, source_dir)
    return drivers.shipping_leak_hotspots(t.orders, t.customers, t.payments, last_complete_month)


def region_gap_drivers(spark: SparkSession, source_dir: str, last_complete_month: str = DEFAULT_CUTOFF) -> DataFrame:
    """How much of each region's lead or lag its mix of first orders explains."""
    t = MarketTables(spark, source_dir)
    return drivers.region_gap_drivers(t.orders, t.customers, t.payments, last_complete_month)


def volume_change_points(spark: SparkSession, source_dir: str, last_day: str = "2023-08-31") -> DataFrame:
    """When each region's weekly orders moved to a new level."""
    t = MarketTables(spark, source_dir)
    return drivers.volume_change_points(t.orders, t.customers, last_day)


def repeat_hazard_model(spark: SparkSession, source_dir: str, last_complete_month: str = DEFAULT_CUTOFF) -> DataFrame:
    """What speeds up or delays a second order."""
    t = MarketTables(spark, source_dir)
    return returning.repeat_hazard_model(returning.second_order_cases(t.orders, t.customers, t.payments, t.reviews, last_complete_month))


def expected_future_orders(spark: SparkSession, source_dir: str, as_of: str = "2023-03-01", end: str = "2023-09-01") -> DataFrame:
    """How many orders each person will place from ``as_of`` until ``end``, judged by what was known before; the model is saved."""
    t = MarketTables(spark, source_dir)
    start, until = _dt.date.fromisoformat(as_of), _dt.date.fromisoformat(end)
    placed = saved(people.timed_person_orders(t.orders, t.customers))
    rate = returning.fit_order_rate(placed, start, (until - start).days)
    publish(spark, job_folder(spark, "expected_future_orders"), {"model": spark.createDataFrame([rate])})
    return returning.expected_future_orders(placed, rate, start)
