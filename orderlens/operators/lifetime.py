"""What customers are worth over time, what they complain about, and what a bad start costs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import date_lit, month_start, months_from, normalize_state
from orderlens.operators.cohorts import DEFAULT_CUTOFF
from orderlens.operators.people import PERSON, TS, customer_dim
from orderlens.operators.reviews import latest_reviews

DELIVERED, PROMISED = "order_delivered_customer_date", "order_estimated_delivery_date"


def placed_orders(orders: DataFrame, *more: Column) -> DataFrame:
    """One row per order with a purchase time: the earliest, and the smallest customer_id."""
    merged = orders.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"), F.min(TS).alias(TS), *more)
    return merged.where(F.col(TS).isNotNull())


def paid_values(payments: DataFrame) -> DataFrame:
    """order_id and its exact paid value; identical payment rows count once."""
    return payments.distinct().groupBy("order_id").agg(F.sum("payment_value").alias("order_value"))


def cohort_lifetime_value(
    orders: DataFrame, customers: DataFrame, payments: DataFrame, last_complete_month: str | _dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Paid value to date per acquired customer, for each cohort and month since the first order.

    People are reduced to one row per month before they are brought together,
    so an account with very many orders stays as small as any other.
    """
    placed = placed_orders(orders).join(customer_dim(customers, PERSON), "customer_id").where(F.col(PERSON).isNotNull())
    monthly = (
        placed.join(paid_values(payments), "order_id", "left")
        .groupBy(PERSON, month_start(TS).alias("month"))
        .agg(F.sum("order_value").alias("value"))
    )
    people = monthly.groupBy(PERSON).agg(
        F.min("month").alias("cohort_month"), F.collect_list(F.struct("month", "value")).alias("months")
    )
    last = date_lit(last_complete_month)
    people = people.where(F.col("cohort_month") <= last).select("cohort_month", F.explode("months").alias("m"))
    number = months_from("cohort_month", "m.month").alias("month_number")
    cells = people.groupBy("cohort_month", number).agg(F.count("*").alias("active"), F.sum("m.value").alias("value"))
    # From here on there is at most one row per pair of months.
    sizes = cells.where("month_number = 0").select("cohort_month", F.col("active").alias("cohort_customers"))
    grid = sizes.select("*", F.explode(F.sequence(F.lit(0), months_from("cohort_month", last))).alias("month_number"))
    so_far = Window.partitionBy("cohort_month").orderBy("month_number").rowsBetween(Window.unboundedPreceding, 0)
    to_date = F.sum(F.coalesce("value", F.lit(0).cast("decimal(28,2)"))).over(so_far).cast("decimal(28,2)")
    return (
        grid.join(cells.drop("active"), ["cohort_month", "month_number"], "left")
        .withColumn("paid_value_to_date", to_date)
        .select(
            "cohort_month",
            "month_number",
            "cohort_customers",
            "paid_value_to_date",
            (F.col("paid_value_to_date").cast("double") / F.col("cohort_customers")).alias("value_per_customer"),
        )
    )


def phrases(text: Column) -> Column:
    """The distinct pairs of neighbouring words with nothing but white space between them, in lower case."""
    word, space = r"\p{L}[\p{L}\p{M}]*+", r"[\s\p{Z}\x{85}]++"
    runs = F.regexp_extract_all(F.lower(text), F.lit(f"{word}(?:{space}{word})*+"), F.lit(0))

    def pairs(run: Column) -> Column:
        words = F.split(run, space)
        return F.transform(
            F.slice(F.arrays_zip(words.alias("a"), F.slice(words, 2, F.size(words)).alias("b")), 1, F.size(words) - 1),
            lambda p: F.concat_ws(" ", p["a"], p["b"]),
        )

    return F.array_distinct(F.flatten(F.transform(runs, pairs)))


def complaint_phrases(reviews: DataFrame, satisfied_from: int = 4) -> DataFrame:
    """Two-word phrases with the number of reviews of either group that hold them, and their log odds ratio."""
    rows = reviews.distinct().where("review_comment_message IS NOT NULL AND review_score IS NOT NULL")
    rows = rows.select((F.col("review_score") < satisfied_from).alias("low"), "review_comment_message")
    groups = [F.count_if("low"), F.count_if(~F.col("low"))]
    totals = rows.agg(groups[0].alias("all_u"), groups[1].alias("all_s"))
    counts = rows.select("low", F.explode(phrases(F.col("review_comment_message"))).alias("phrase")).groupBy("phrase")
    odds = lambda n, total: F.log((F.col(n) + 0.5) / (F.col(total) - F.col(n) + 0.5))
    return (
        counts.agg(groups[0].alias("unsatisfied_reviews"), groups[1].alias("satisfied_reviews"))
        .crossJoin(F.broadcast(totals))  # one row
        .withColumn("log_odds", odds("unsatisfied_reviews", "all_u") - odds("satisfied_reviews", "all_s"))
        .drop("all_u", "all_s")
    )


def first_order_experience_effect(
    orders: DataFrame,
    customers: DataFrame,
    reviews: DataFrame,
    last_complete_month: str | _dt.date = DEFAULT_CUTOFF,
    min_months: int = 6,
) -> DataFrame:
    """Repeat purchase after a late, missing or badly reviewed first order against other first orders.

    ``adjusted_ratio`` is the Mantel-Haenszel risk ratio over strata of first
    purchase month and region, so it compares like with like.
    """
    placed = placed_orders(orders, F.max(DELIVERED).alias("delivered"), F.max(PROMISED).alias("promised"))
    dim = customers.groupBy("customer_id").agg(F.min(PERSON).alias(PERSON), F.min(normalize_state("customer_state")).alias("region"))
    first = F.min(F.struct(TS, "order_id", "delivered", "promised", "region")).alias("f")
    people = placed.join(dim, "customer_id").where(F.col(PERSON).isNotNull()).groupBy(PERSON).agg(first, F.count("*").alias("n"))
    people = people.select("f.*", (F.col("n") > 1).alias("repeats"), month_start(f"f.{TS}").alias("month"))
    people = people.where(months_from("month", date_lit(last_complete_month)) >= min_months)
    scores = latest_reviews(reviews).select("order_id", F.coalesce(F.col("review_score") < 4, F.lit(True)).alias("low"))
    exposures = {
        "late_delivery": F.col("delivered").cast("date") > F.col("promised").cast("date"),
        "not_delivered": F.col("delivered").isNull(),
        "low_score": F.col("low"),
    }
    each = F.explode(F.array(*(F.struct(F.lit(k).alias("experience"), v.alias("exposed")) for k, v in exposures.items())))
    sides = people.join(scores, "order_id", "left").select("month", "region", "repeats", each.alias("x")).where("x.exposed IS NOT NULL")
    exposed, repeats = F.col("x.exposed"), F.col("repeats")
    strata = sides.groupBy("x.experience", "month", "region").agg(
        F.count_if(exposed).alias("e"),
        F.count_if(exposed & repeats).alias("a"),
        F.count_if(~exposed).alias("m"),
        F.count_if(~exposed & repeats).alias("b"),
    )
    total = strata.groupBy("experience").agg(
        *(F.sum(c).alias(c) for c in "eamb"),
        F.sum(F.expr("a * m / (e + m)")).alias("with"),
        F.sum(F.expr("b * e / (e + m)")).alias("without"),
    )
    names = orders.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, exposures))).alias("experience"))
    count = lambda c, name: F.coalesce(c, F.lit(0)).cast("long").alias(name)
    return names.join(total, "experience", "left").select(
        "experience",
        count("e", "exposed_customers"),
        count("a", "exposed_repeaters"),
        count("m", "other_customers"),
        count("b", "other_repeaters"),
        F.expr("try_divide(try_divide(a, e), try_divide(b, m))").alias("crude_ratio"),
        F.try_divide("with", "without").alias("adjusted_ratio"),
    )
