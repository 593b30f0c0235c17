"""Written reports for daily work: figures as they stood at past month ends, orders to ship, and saved SQL."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import date_lit, month_start, normalize_state, pct
from orderlens.operators.cohorts import DEFAULT_CUTOFF
from orderlens.operators.lifetime import paid_values, placed_orders
from orderlens.operators.people import PERSON, TS, customer_dim
from orderlens.plans.ingest import clean_orders
from orderlens.sources.schemas import MILESTONES
from orderlens.sources.sinks import job_folder, publish, read_published
from orderlens.sources.tables import MarketTables

FIGURES = ("placed", "approved", "shipped", "delivered", "customers", "repeat_customers", "fair_customers", "fair_repeat_customers")


def written(spark: SparkSession, name: str, result: DataFrame) -> DataFrame:
    """Replace the published table ``name`` by ``result`` and read it back."""
    folder = job_folder(spark, name)
    publish(spark, folder, {name: result})
    return read_published(spark, folder, name)


def kpi_history(
    orders: DataFrame, customers: DataFrame, last_complete_month: str | _dt.date = DEFAULT_CUTOFF, min_months: int = 6
) -> DataFrame:
    """Funnel and repeat figures at the end of each month with orders, from what was known by then.

    Every order and person adds one to a figure in the month from which it
    counts. Running totals over the months then give all past states at once.
    """

    def counted_from(months: dict[str, Column]) -> Column:
        return F.explode(F.array(*(F.struct(F.lit(k).alias("figure"), v.alias("month")) for k, v in months.items()))).alias("x")

    placed = placed_orders(orders, *(F.min(c).alias(c) for c in MILESTONES))
    since = lambda c: F.when(F.col(c).isNotNull(), month_start(F.greatest(TS, c)))
    stages = dict(zip(FIGURES, (month_start(TS), *map(since, MILESTONES)), strict=False))
    of_orders = placed.select(counted_from(stages))

    monthly = placed.select("customer_id", TS).join(customer_dim(customers, PERSON), "customer_id").where(F.col(PERSON).isNotNull())
    monthly = monthly.groupBy(PERSON, month_start(TS).alias("month")).agg(F.count("*").alias("n"))
    # A person has at most one row a month here, however many orders.
    people = monthly.groupBy(PERSON).agg(F.array_sort(F.collect_list(F.struct("month", "n"))).alias("m"))
    first = F.col("m")[0]["month"]
    second = F.when(F.col("m")[0]["n"] > 1, first).otherwise(F.get("m", 1)["month"])
    fair = F.add_months(first, min_months)
    fair_second = F.when(second.isNotNull(), F.greatest(second, fair))
    of_people = people.select(counted_from(dict(zip(FIGURES[4:], (first, second, fair, fair_second), strict=True))))

    steps = of_orders.union(of_people).where("x.month IS NOT NULL").groupBy("x.month").pivot("x.figure", list(FIGURES)).count()
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one row per month
    totals = steps.select(
        F.col("month").alias("as_of_month"),
        F.col("placed").isNotNull().alias("has_orders"),
        *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in FIGURES),
    )
    return totals.where(F.col("has_orders") & (F.col("as_of_month") <= date_lit(last_complete_month))).select(
        "as_of_month",
        *FIGURES[:6],
        pct("repeat_customers", "customers").alias("repeat_rate_pct"),
        *FIGURES[6:],
        pct("fair_repeat_customers", "fair_customers").alias("fair_repeat_rate_pct"),
    )


def monthly_kpi_history(
    spark: SparkSession, source_dir: str, last_complete_month: str = DEFAULT_CUTOFF, min_months: int = 6
) -> DataFrame:
    """Write the history of the headline figures and return it; a rerun replaces it."""
    t = MarketTables(spark, source_dir)
    return written(spark, "monthly_kpi_history", kpi_history(t.orders, t.customers, last_complete_month, min_months))


def unshipped_orders(
    orders: DataFrame, customers: DataFrame, payments: DataFrame, as_of: str | _dt.date | None = None
) -> DataFrame:
    """Approved orders that no carrier has, with days waited by ``as_of`` (default: the last day anything happened)."""
    clean = clean_orders(orders)
    waiting = clean.where("order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NULL AND order_delivered_customer_date IS NULL")
    if as_of is None:
        # One row.
        waiting = waiting.crossJoin(F.broadcast(clean.agg(F.max(F.greatest(TS, *MILESTONES)).cast("date").alias("as_of"))))
    else:
        waiting = waiting.withColumn("as_of", date_lit(as_of))
    regions = customers.groupBy("customer_id").agg(F.min(normalize_state("customer_state")).alias("customer_state"))
    return (
        waiting.join(regions, "customer_id", "left")
        .join(paid_values(payments), "order_id", "left")
        .select(
            "order_id",
            "customer_state",
            "order_status",
            "order_approved_at",
            F.date_diff("as_of", F.col("order_approved_at").cast("date")).alias("waiting_days"),
            (F.col("order_estimated_delivery_date").cast("date") < F.col("as_of")).alias("is_overdue"),
            F.col("order_value").cast("decimal(28,2)").alias("order_value"),
        )
    )


def unshipped_orders_worklist(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """Write the list of orders to ship and return it; a rerun replaces it."""
    t = MarketTables(spark, source_dir)
    return written(spark, "unshipped_orders_worklist", unshipped_orders(t.orders, t.customers, t.payments, as_of))


def run_sql_file(spark: SparkSession, source_dir: str, sql_path: str, arguments: dict, name: str) -> DataFrame:
    """Run the query in a UTF-8 file over the four tables as views, write its result as ``name`` and return it.

    The query names its arguments as ``:argument``; they are bound as values,
    never as SQL text. A missing one is an error before anything is written.
    """
    MarketTables(spark, source_dir).register_views()
    query = spark.read.text(sql_path, wholetext=True).first()[0]
    return written(spark, name, spark.sql(query.strip().removesuffix(";"), args=arguments))
