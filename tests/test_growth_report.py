"""The growth report against its parts, and what a failed run leaves behind."""

from __future__ import annotations

import os

import pytest

from orderlens.plans import jobs, report
from orderlens.sources.sinks import read_published
from orderlens.sources.tables import MarketTables


def rows(frame):
    return sorted(map(str, frame.collect()))


def test_report_tables_equal_their_own_analyses_and_outlive_a_failure(spark, sf0001, tmp_path, monkeypatch):
    folder = os.path.join(tmp_path, "report")
    counts = {r.result_name: r.row_count for r in report.growth_report(spark, sf0001, folder).collect()}
    assert list(counts) == list(report.REPORT_TABLES)
    first = {}
    for name in report.REPORT_TABLES:
        first[name] = rows(read_published(spark, folder, name))
        assert first[name] == rows(getattr(jobs, name)(spark, sf0001)), name
        assert counts[name] == len(first[name])

    results = report.growth_results

    def broken(t, month):
        found = results(t, month)
        found["funnel_value_at_risk"] = found["funnel_value_at_risk"].selectExpr("raise_error('disk full') AS leak_count")
        return found

    monkeypatch.setattr(report, "growth_results", broken)
    with pytest.raises(Exception, match="disk full"):
        report.growth_report(spark, sf0001, folder, "2023-01-01")
    assert {name: rows(read_published(spark, folder, name)) for name in report.REPORT_TABLES} == first


def test_orders_meet_customers_once(spark, sf0001):
    found = report.growth_results(MarketTables(spark, sf0001))
    for name in ("overall_repeat_rate", "repeat_rate_by_observation_window", "cohort_retention", "retention_matrix"):
        assert "market_customers" not in found[name]._jdf.queryExecution().toString(), name


def test_a_file_that_lacks_a_column_is_an_error_among_whole_ones(spark, sf0001, tmp_path):
    from orderlens.sources.tables import MissingColumnError, read_table

    orders = read_table(spark, sf0001, "market_orders")
    path = os.path.join(tmp_path, "market_orders.parquet")
    orders.coalesce(1).write.parquet(path)
    orders.limit(5).drop("order_approved_at").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(MissingColumnError, match="order_approved_at"):
        read_table(spark, str(tmp_path), "market_orders")


def test_tables_open_without_a_job(spark, sf0001, tmp_path):
    jobs_run = lambda: spark.sparkContext.statusTracker().getJobIdsForGroup("opening")
    customers = MarketTables(spark, sf0001).customers
    customers.coalesce(2).write.option("header", True).csv(os.path.join(tmp_path, "market_customers.csv"))
    spark.sparkContext.setJobGroup("opening", "tables are opened")
    try:
        opened = [MarketTables(spark, sf0001).orders, MarketTables(spark, str(tmp_path)).customers]
        assert list(jobs_run()) == []
        assert opened[1].count() == customers.count()
        assert len(jobs_run()) > 0
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
