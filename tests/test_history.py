"""Reports over time against plain Python, saved SQL, and extracts as CSV. Hand-made rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderlens.operators import lifetime
from orderlens.plans import headlines, history, jobs
from orderlens.sources.schemas import MILESTONES, REVIEWS, SCHEMAS
from orderlens.sources.tables import MarketTables, MissingColumnError, read_table

LAST = dt.date(2023, 8, 1)


def number(month: dt.date | dt.datetime) -> int:
    return month.year * 12 + month.month


@pytest.fixture(scope="module")
def placed(spark, sf0001):
    """Each order's purchase time, person, earliest milestones and paid value, by plain Python."""
    t = MarketTables(spark, sf0001)
    person = {r.customer_id: r.customer_unique_id for r in t.customers.collect()}
    value = defaultdict(int)
    for r in {tuple(r) for r in t.payments.collect()}:
        value[r[0]] += r[4] or 0
    rows = defaultdict(list)
    for r in t.orders.collect():
        rows[r.order_id].append(r)
    least = lambda found, c: min((r[c] for r in found if r[c] is not None), default=None)
    orders = {k: (least(v, "order_purchase_timestamp"), person.get(least(v, "customer_id")), [least(v, c) for c in MILESTONES], value[k]) for k, v in rows.items()}
    return [o for o in orders.values() if o[0]]


def test_history_repeats_what_was_known_at_each_month_end(spark, sf0001, placed):
    t = MarketTables(spark, sf0001)
    found = {r.as_of_month: tuple(r)[1:7] + tuple(r)[8:10] for r in history.kpi_history(t.orders, t.customers, LAST).collect()}
    expected = {}
    for month in {at.date().replace(day=1) for at, *_ in placed}:
        if month > LAST:
            continue
        end = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
        known = [o for o in placed if o[0] < end]
        people = defaultdict(list)
        for at, who, *_ in known:
            if who:
                people[who].append(at)
        fair = [v for v in people.values() if number(month) - number(min(v)) >= 6]
        reached = [sum(o[2][i] is not None and o[2][i] < end for o in known) for i in range(3)]
        repeats = lambda groups: sum(len(v) > 1 for v in groups)
        expected[month] = (len(known), *reached, len(people), repeats(people.values()), len(fair), repeats(fair))
    assert found == expected


def test_lifetime_value_adds_up_over_months(spark, sf0001, placed):
    t = MarketTables(spark, sf0001)
    found = {(r[0], r[1]): (r[2], r[3]) for r in lifetime.cohort_lifetime_value(t.orders, t.customers, t.payments, LAST).collect()}
    people = defaultdict(list)
    for at, who, _, value in placed:
        if who:
            people[who].append((at, value))
    expected = defaultdict(lambda: [0, 0])
    for orders in people.values():
        first = min(orders)[0]
        for k in range(number(LAST) - number(first) + 1):
            cell = expected[first.date().replace(day=1), k]
            cell[0] += 1
            cell[1] += sum(v for at, v in orders if number(at) - number(first) <= k)
    assert found == {k: tuple(v) for k, v in expected.items()}


def test_phrases_need_neighbouring_words(spark):
    at = dt.datetime(2023, 1, 1)
    texts = [("a", 1, "Não\r\n veio,  não VEIO nada"), ("b", 5, "não veio"), ("c", 2, None), ("d", None, "não veio"), ("e", 5, "1x2 ok"), ("f", 5, "palavra " * 20_000)]
    rows = spark.createDataFrame([(i, i, score, None, text, at, at) for i, score, text in texts], REVIEWS)
    found = {r.phrase: (r.unsatisfied_reviews, r.satisfied_reviews) for r in lifetime.complaint_phrases(rows.union(rows)).collect()}
    assert found == {"não veio": (1, 1), "veio nada": (1, 0), "palavra palavra": (0, 1)}


def test_worklist_holds_approved_orders_no_carrier_has(spark, sf0001):
    t = MarketTables(spark, sf0001)
    found = history.unshipped_orders(t.orders, t.customers, t.payments, "2023-10-31").collect()
    shipped, approved = set(), set()
    for r in t.orders.where("order_purchase_timestamp IS NOT NULL").collect():
        if r.order_delivered_carrier_date or r.order_delivered_customer_date:
            shipped.add(r.order_id)
        if r.order_approved_at:
            approved.add(r.order_id)
    assert sorted(r.order_id for r in found) == sorted(approved - shipped)
    assert all(r.waiting_days == (dt.date(2023, 10, 31) - r.order_approved_at.date()).days for r in found)


def test_first_order_experience_counts_everyone_once(spark, sf0001):
    t = MarketTables(spark, sf0001)
    rows = {r.experience: r for r in lifetime.first_order_experience_effect(t.orders, t.customers, t.reviews, LAST).collect()}
    assert set(rows) == {"late_delivery", "not_delivered", "low_score"}
    late, missing = rows["late_delivery"], rows["not_delivered"]
    assert late.exposed_customers + late.other_customers == missing.other_customers
    empty = lifetime.first_order_experience_effect(t.orders.limit(0), t.customers, t.reviews, LAST).collect()
    assert [(r.exposed_customers, r.crude_ratio) for r in empty] == [(0, None)] * 3


def test_saved_sql_binds_arguments_as_values(spark, sf0001, tmp_path):
    query = tmp_path / "query.sql"
    query.write_text("-- Orders of one status.\nSELECT count(*) AS n FROM market_orders\nWHERE order_status = :status;\n", encoding="utf-8")
    run = lambda **arguments: history.run_sql_file(spark, sf0001, str(query), arguments, "orders_of_status").first().n
    assert run(status="delivered") > 0
    assert run(status="' OR 1 = 1 --") == 0
    with pytest.raises(Exception, match="UNBOUND_SQL_PARAMETER"):
        run()


def test_analyses_read_csv_files_with_columns_in_any_order(spark, sf0001, tmp_path):
    for name in SCHEMAS:
        rows = read_table(spark, sf0001, name)
        for half, columns in ((F.col("order_id" if "order_id" in rows.columns else "customer_id") < "8", rows.columns), (None, rows.columns[::-1])):
            part = rows.where(half) if half is not None else rows.exceptAll(rows.where(F.col("order_id" if "order_id" in rows.columns else "customer_id") < "8"))
            part.select(columns).write.mode("append").options(header=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, timestampNTZFormat="yyyy-MM-dd HH:mm:ss").csv(str(tmp_path / f"{name}.csv"))
    assert jobs.order_funnel(spark, str(tmp_path)).collect() == jobs.order_funnel(spark, sf0001).collect()
    rows = lambda folder: sorted(map(str, headlines.headline_findings(MarketTables(spark, folder)).collect()))
    assert len(rows(sf0001)) == 11
    assert rows(str(tmp_path)) == rows(sf0001)


@pytest.mark.parametrize("kind", ["csv", "parquet"])
def test_a_missing_column_is_an_error(spark, sf0001, tmp_path, kind):
    rows = read_table(spark, sf0001, "market_orders").drop("order_purchase_timestamp")
    path = os.path.join(tmp_path, f"market_orders.{kind}")
    rows.write.format(kind).option("header", True).save(path)
    with pytest.raises(MissingColumnError, match="order_purchase_timestamp"):
        jobs.order_funnel(spark, str(tmp_path))
