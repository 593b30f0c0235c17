"""Ingest jobs: validate raw extracts, merge repeated rows and quarantine rejects.

Each ``*_rows`` function returns ``(clean, quarantine)`` DataFrames; the
``ingest_*`` jobs write both as one committed run of tables (see
``orderlens.sources.sinks``), so a rerun replaces the results and never
appends to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import is_key, normalize_state, normalize_status
from orderlens.sources.schemas import CUSTOMERS, ORDERS, PAYMENTS, REVIEWS
from orderlens.sources.sinks import job_folder, publish, read_published
from orderlens.sources.tables import read_table

TS = "order_purchase_timestamp"
MILESTONE_COLUMNS = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
LATEST_COLUMNS = MILESTONE_COLUMNS + ("order_estimated_delivery_date",)
STATUS_RANK = "status_rank"


# ---------------------------------------------------------------- orders

def order_rejection_reason() -> F.Column:
    """First failing rule of an order row, or NULL for a valid row."""
    return F.when(~is_key("order_id"), F.lit("bad_order_id")).when(F.col(TS).isNull(), F.lit("null_purchase_time"))


def with_status_rank(rows: DataFrame) -> DataFrame:
    """Attach the status rank of each raw row: fewer filled milestones rank later.

    ``status_rank`` is the negated number of non-NULL milestones, so the
    smallest (rank, normalized status) pair names the status to keep.
    """
    filled = sum(F.col(c).isNotNull().cast("int") for c in MILESTONE_COLUMNS)
    return rows.withColumn(STATUS_RANK, -filled).withColumn("order_status", normalize_status("order_status"))


def merge_order_rows(ranked: DataFrame) -> DataFrame:
    """One row per order_id: earliest purchase, latest non-NULL milestones, best status.

    The aggregate is associative and idempotent (min, max and a min over
    (rank, status)), so merging in any split or order, or merging a batch
    twice, gives the same table. ``ranked`` must carry ``status_rank``.
    """
    merged = ranked.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min(F.struct(F.col(STATUS_RANK).alias("r"), F.col("order_status").alias("s"))).alias("_st"),
        F.min(TS).alias(TS),
        *[F.max(c).alias(c) for c in LATEST_COLUMNS],
    )
    return merged.select(
        "order_id",
        "customer_id",
        F.col("_st.s").alias("order_status"),
        TS,
        *LATEST_COLUMNS,
        F.col("_st.r").alias(STATUS_RANK),
    )


def order_columns(df: DataFrame) -> DataFrame:
    return df.select([f.name for f in ORDERS.fields])


def order_rows(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean orders, quarantine) for raw order rows."""
    tagged = orders.withColumn("reason", order_rejection_reason())
    quarantine = tagged.where(F.col("reason").isNotNull())
    clean = order_columns(merge_order_rows(with_status_rank(tagged.where(F.col("reason").isNull()).drop("reason"))))
    return clean, quarantine


def clean_orders(orders: DataFrame) -> DataFrame:
    """Valid orders merged to one row per order_id."""
    return order_rows(orders)[0]


def merged_orders_keep_untimed(orders: DataFrame) -> DataFrame:
    """Orders merged per order_id as in ingest, but keeping rows without a purchase time."""
    return order_columns(merge_order_rows(with_status_rank(orders)))


def with_version_count(rows: DataFrame, keys: list[str], name: str = "versions") -> DataFrame:
    """Attach how many of ``rows`` share each key (NULL keys count as one key).

    The count is a grouped aggregate, reduced in every task before its
    shuffle, joined back on the key. A key that holds a large share of the
    rows is then split across tasks by adaptive skew-join handling, instead of
    being buffered whole by one task as a window over the key would be.
    """
    counted = rows.groupBy(*keys).agg(F.count("*").alias(name))
    renamed = counted.select(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)], name)
    cond = [rows[k].eqNullSafe(renamed[f"_key_{i}"]) for i, k in enumerate(keys)]
    return rows.join(renamed, cond, "left").drop(*[f"_key_{i}" for i in range(len(keys))])


# ---------------------------------------------------------------- customers

def normalize_customers(customers: DataFrame) -> DataFrame:
    zip_ = F.trim("customer_zip_code_prefix")
    return customers.select(
        "customer_id",
        "customer_unique_id",
        F.when(F.length(zip_) < 5, F.lpad(zip_, 5, "0")).otherwise(zip_).alias("customer_zip_code_prefix"),
        F.lower(F.trim("customer_city")).alias("customer_city"),
        normalize_state("customer_state").alias("customer_state"),
    )


def customer_rows(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean customers, quarantine): normalized, deduplicated, conflicts and bad keys rejected."""
    rows = with_version_count(normalize_customers(customers).distinct(), ["customer_id"], "_versions")
    versions = F.col("_versions")
    reason = (
        F.when(~is_key("customer_id"), F.lit("bad_customer_id"))
        .when(~is_key("customer_unique_id"), F.lit("bad_customer_unique_id"))
        .when(versions > 1, F.lit("conflicting_rows"))
    )
    tagged = rows.withColumn("reason", reason).drop("_versions")
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    return clean.select([f.name for f in CUSTOMERS.fields]), tagged.where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- payments

def payment_rows(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean payments, quarantine): exact repeats dropped, bad or conflicting rows rejected."""
    rows = payments.distinct()
    invalid = (
        F.when(F.col("payment_value").isNull(), F.lit("null_value"))
        .when(F.col("payment_value") < 0, F.lit("negative_value"))
        .when(F.col("payment_sequential") < 1, F.lit("bad_sequential"))
    )
    tagged = rows.withColumn("reason", invalid)
    valid = with_version_count(tagged.where(F.col("reason").isNull()), ["order_id", "payment_sequential"], "_versions")
    valid = valid.withColumn("reason", F.when(F.col("_versions") > 1, F.lit("conflicting_rows"))).drop("_versions")
    clean = valid.where(F.col("reason").isNull()).select(
        "order_id",
        "payment_sequential",
        F.lower(F.trim("payment_type")).alias("payment_type"),
        "payment_installments",
        F.col("payment_value").cast("decimal(18,2)"),
    )
    quarantine = tagged.where(F.col("reason").isNotNull()).unionByName(valid.where(F.col("reason").isNotNull()))
    return clean, quarantine


def clean_payments(payments: DataFrame) -> DataFrame:
    return payment_rows(payments)[0]


# ---------------------------------------------------------------- reviews

def review_rows(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean reviews, quarantine): exact repeats dropped, out-of-range scores rejected."""
    rows = reviews.distinct()
    bad = F.col("review_score").isNotNull() & ~F.col("review_score").between(1, 5)
    tagged = rows.withColumn("reason", F.when(bad, F.lit("score_out_of_range")))
    clean = tagged.where(F.col("reason").isNull()).select([f.name for f in REVIEWS.fields])
    return clean, tagged.where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- jobs

def _ingest(spark: SparkSession, source_dir: str, table: str, job: str, split, key: list[str]) -> DataFrame:
    raw = read_table(spark, source_dir, table)
    clean, quarantine = split(raw)
    folder = job_folder(spark, job)
    publish(spark, folder, {"clean": clean.sortWithinPartitions(*key), "quarantine": quarantine})
    return read_published(spark, folder, "clean")


def ingest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write clean orders (one row per order_id) and the quarantine; return the clean table."""
    return _ingest(spark, source_dir, "market_orders", "ingest_orders", order_rows, ["order_id"])


def ingest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write clean customers (one row per customer_id) and the quarantine."""
    return _ingest(spark, source_dir, "market_customers", "ingest_customers", customer_rows, ["customer_id"])


def ingest_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write clean payments (one row per order_id, payment_sequential) and the quarantine."""
    return _ingest(
        spark, source_dir, "market_payments", "ingest_payments", payment_rows, ["order_id", "payment_sequential"]
    )


def ingest_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write clean reviews (distinct rows, text kept as is) and the quarantine."""
    return _ingest(spark, source_dir, "market_reviews", "ingest_reviews", review_rows, ["order_id"])
