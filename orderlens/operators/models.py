"""Learned and fitted models: repeat propensity, review-text satisfaction,
RFM segments and a per-region order forecast.

Features are built with DataFrame operations and the models are Spark ML
estimators, so training and scoring run distributed; only fitted
coefficients and cluster centres are ever small.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    NGram,
    RegexTokenizer,
    SQLTransformer,
    StandardScaler,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import date_lit, month_start, months_from, normalize_state
from orderlens.operators.people import PERSON, TS, customer_dim, customer_orders, first_two_orders
from orderlens.operators.reviews import latest_reviews
from orderlens.plans.ingest import merged_orders_keep_untimed
from orderlens.sources.sinks import saved

# ---------------------------------------------------------------- repeat propensity

REPEAT_WINDOW_DAYS = 180
MAX_ORDERS = 100
TRAIN_BEFORE = "2022-11-01"
HOLDOUT_UNTIL = "2023-02-01"


def first_order_features(orders: DataFrame, customers: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per person: first-order facts, order count and whether they reordered within 180 days."""
    co = customer_orders(orders, customers, "order_id", TS).where(F.col(TS).isNotNull())
    per = co.groupBy(PERSON).agg(
        F.min(F.struct(F.col(TS).alias("ts"), F.col("order_id").alias("oid"), F.col("customer_state").alias("st"))).alias("f"),
        F.count_distinct("order_id").alias("total_orders"),
    )
    two = first_two_orders(orders, customers).select(PERSON, "second_at")
    merged = merged_orders_keep_untimed(orders).select(
        F.col("order_id").alias("oid"),
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "order_approved_at",
    )
    values = payments.distinct().groupBy("order_id").agg(F.sum("payment_value").cast("double").alias("order_value"))
    rv = latest_reviews(reviews)
    people = per.select(
        PERSON,
        "total_orders",
        F.col("f.ts").alias("first_purchase_at"),
        F.col("f.oid").alias("oid"),
        F.coalesce(normalize_state(F.col("f.st")), F.lit("UNKNOWN")).alias("region"),
    )
    feats = (
        people.join(two, PERSON, "left")
        .join(merged, "oid", "left")
        .join(values.withColumnRenamed("order_id", "oid"), "oid", "left")
        .join(rv.withColumnRenamed("order_id", "oid"), "oid", "left")
    )
    gap = F.timestamp_diff("SECOND", F.col("first_purchase_at"), F.col("second_at"))
    delay = F.datediff(F.col("order_delivered_customer_date").cast("date"), F.col("order_estimated_delivery_date").cast("date"))
    return feats.select(
        PERSON,
        "first_purchase_at",
        "total_orders",
        "region",
        F.coalesce(F.log1p("order_value"), F.lit(0.0)).alias("log_value"),
        F.col("order_value").isNull().cast("double").alias("no_value"),
        F.coalesce(F.col("review_score").cast("double"), F.lit(0.0)).alias("score"),
        F.col("review_score").isNull().cast("double").alias("no_score"),
        F.coalesce(delay.cast("double"), F.lit(0.0)).alias("delay_days"),
        F.col("order_delivered_customer_date").isNull().cast("double").alias("not_delivered"),
        F.month("first_purchase_at").cast("string").alias("purchase_month_of_year"),
        F.coalesce(gap <= REPEAT_WINDOW_DAYS * 86400, F.lit(False)).cast("double").alias("label"),
    )


# Prior weight (in people) that pulls a small region's repeat rate toward the overall rate.
REGION_PRIOR = 50
# What is known of a first order. By default only the region's repeat rate is
# used: the other facts told nothing of repeat purchase in months held out.
FACTS = ("region_rate", "log_value", "no_value", "score", "no_score", "delay_days", "not_delivered")
FEATURES = FACTS[:1]


def repeat_propensity_pipeline(features: tuple[str, ...] = FEATURES) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="numeric"),
            StandardScaler(inputCol="numeric", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, maxIter=50),
        ]
    )


def repeat_propensity_split(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    eligible = features.where(F.col("total_orders") <= MAX_ORDERS)
    first = F.col("first_purchase_at")
    train = eligible.where(first < F.lit(TRAIN_BEFORE).cast("timestamp_ntz"))
    holdout = eligible.where(
        (first >= F.lit(TRAIN_BEFORE).cast("timestamp_ntz")) & (first < F.lit(HOLDOUT_UNTIL).cast("timestamp_ntz"))
    )
    return train, holdout


def region_rates(train: DataFrame) -> DataFrame:
    """Smoothed training repeat rate per region (one row per region)."""
    overall = train.agg(F.avg("label").alias("_g"))
    per = train.groupBy("region").agg(F.sum("label").alias("_r"), F.count("*").alias("_n"))
    return per.crossJoin(overall).select(
        "region", ((F.col("_r") + F.lit(REGION_PRIOR) * F.col("_g")) / (F.col("_n") + F.lit(REGION_PRIOR))).alias("region_rate")
    )


def with_region_rate(people: DataFrame, rates: DataFrame, train: DataFrame) -> DataFrame:
    overall = train.agg(F.avg("label").alias("_g"))
    # One row per region: Spark broadcasts it when its measured size is under
    # the broadcast threshold and shuffles it otherwise, since region codes
    # are not bounded by the data's promises. ``overall`` is one row.
    return (
        people.join(rates, "region", "left")
        .crossJoin(F.broadcast(overall))
        .withColumn("region_rate", F.coalesce("region_rate", "_g"))
        .drop("_g")
    )


class RepeatPropensityModel:
    """Region rate table plus a fitted pipeline; both saved side by side."""

    def __init__(self, rates: DataFrame, train: DataFrame, pipeline: PipelineModel, features: tuple[str, ...]):
        self.rates = rates
        self.train = train
        self.pipeline = pipeline
        self.features = features

    def save(self, path: str) -> None:
        self.pipeline.write().save(f"{path}/pipeline")
        self.rates.write.parquet(f"{path}/region_rates")


def fit_repeat_propensity(train: DataFrame, features: tuple[str, ...] = FEATURES) -> RepeatPropensityModel:
    """Fit on ``features``, any of ``FACTS``; several passes read ``train``, so pass rows that are stored."""
    rates = region_rates(train)
    pipeline = repeat_propensity_pipeline(features).fit(with_region_rate(train, rates, train))
    return RepeatPropensityModel(rates, train, pipeline, features)


def score_repeat_propensity(model: RepeatPropensityModel, people: DataFrame) -> DataFrame:
    scored = model.pipeline.transform(with_region_rate(people, model.rates, model.train))
    return scored.select(PERSON, vector_to_array("probability")[1].alias("repeat_probability"))


# ---------------------------------------------------------------- review text

TEXT_HOLDOUT_FROM = "2023-05-01"


def review_text_rows(reviews: DataFrame) -> DataFrame:
    """Distinct reviews with a message and a score; text normalized for case, padding and line breaks."""
    rows = reviews.distinct().where(F.col("review_comment_message").isNotNull() & F.col("review_score").isNotNull())
    text = F.lower(F.trim(F.regexp_replace("review_comment_message", "\\r\\n?", "\n")))
    return rows.select(
        "review_id",
        "order_id",
        "review_creation_date",
        text.alias("text"),
        (F.col("review_score") >= 4).cast("double").alias("label"),
    )


def review_text_pipeline(features: int = 1 << 16) -> Pipeline:
    """Words and word pairs, hashed into one sparse vector, IDF-weighted, logistic regression."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern="[^\\p{L}\\p{N}]+", gaps=True, toLowercase=True),
            NGram(n=2, inputCol="words", outputCol="bigrams"),
            SQLTransformer(statement="SELECT *, concat(words, bigrams) AS terms FROM __THIS__"),
            HashingTF(inputCol="terms", outputCol="tf", numFeatures=features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.002, maxIter=50),
        ]
    )


def review_text_split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    cut = F.lit(TEXT_HOLDOUT_FROM).cast("timestamp_ntz")
    return rows.where(F.col("review_creation_date") < cut), rows.where(F.col("review_creation_date") >= cut)


def score_review_text(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(
        "review_id", "order_id", "review_creation_date", vector_to_array("probability")[1].alias("p_satisfied")
    )


# ---------------------------------------------------------------- RFM segments

def rfm_table(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Per person: days since last purchase (to the newest purchase in the data),
    distinct orders and total paid value over distinct payment rows."""
    co = customer_orders(orders, customers, "order_id", TS).where(F.col(TS).isNotNull())
    values = payments.distinct().groupBy("order_id").agg(F.sum("payment_value").alias("order_value"))
    per_order = co.select(PERSON, "order_id", TS).groupBy(PERSON, "order_id").agg(F.min(TS).alias(TS))
    joined = per_order.join(values, "order_id", "left")
    per = joined.groupBy(PERSON).agg(
        F.max(TS).alias("last_purchase_at"),
        F.count("*").alias("frequency"),
        F.coalesce(F.sum("order_value"), F.lit(0)).cast("decimal(28,2)").alias("monetary"),
    )
    newest = per.agg(F.max("last_purchase_at").alias("_now"))
    return per.crossJoin(newest).select(
        PERSON,
        (F.timestamp_diff("SECOND", F.col("last_purchase_at"), F.col("_now")) / 86400.0).alias("recency_days"),
        "frequency",
        "monetary",
    )


def rfm_pipeline(k: int = 4, seed: int = 17) -> Pipeline:
    return Pipeline(
        stages=[
            SQLTransformer(
                statement=(
                    "SELECT *, log1p(recency_days) AS r_log, log1p(frequency) AS f_log, "
                    "log1p(CAST(monetary AS DOUBLE)) AS m_log FROM __THIS__"
                )
            ),
            VectorAssembler(inputCols=["r_log", "f_log", "m_log"], outputCol="rfm"),
            StandardScaler(inputCol="rfm", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=50, featuresCol="features", predictionCol="segment"),
        ]
    )


def rfm_kmeans_segments(orders: DataFrame, customers: DataFrame, payments: DataFrame, k: int = 4) -> DataFrame:
    """Assign every person to one of k RFM segments by k-means on log-scaled, standardized RFM."""
    rfm = saved(rfm_table(orders, customers, payments))  # read by each pass of k-means
    model = rfm_pipeline(k).fit(rfm)
    return model.transform(rfm).select(PERSON, "recency_days", "frequency", "monetary", F.col("segment").cast("int"))


# ---------------------------------------------------------------- forecast

def monthly_region_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders per normalized region and month of the order's earliest purchase."""
    per_order = (
        orders.where(F.col(TS).isNotNull())
        .groupBy("order_id", "customer_id")
        .agg(month_start(F.min(TS)).alias("month"))
    )
    dim = customer_dim(customers, "customer_state").select(
        "customer_id", normalize_state("customer_state").alias("customer_state")
    )
    joined = per_order.join(dim, "customer_id").where(F.col("customer_state").isNotNull())
    return joined.groupBy("customer_state", "month").agg(F.count_distinct("order_id").alias("orders"))


def monthly_order_forecast(
    orders: DataFrame,
    customers: DataFrame,
    last_complete_month: str | _dt.date,
    history_months: int = 12,
    horizon: int = 3,
) -> DataFrame:
    """Linear-trend forecast of orders per region for the months after ``last_complete_month``.

    Per region, an ordinary least-squares line is fitted (``regr_slope`` /
    ``regr_intercept``, partial aggregates) to the last ``history_months``
    complete months, with months missing from the data counted as zero;
    forecasts are floored at zero. Months after the cutoff are treated as
    not yet complete and are forecast rather than used.
    """
    spark = orders.sparkSession
    cutoff = date_lit(last_complete_month)
    monthly = monthly_region_orders(orders, customers)
    regions = monthly.select("customer_state").distinct()
    offsets = spark.range(0, history_months).select(F.col("id").cast("int").alias("back"))
    grid = regions.crossJoin(F.broadcast(offsets)).select(
        "customer_state", F.add_months(cutoff, -F.col("back")).alias("month"), (-F.col("back")).cast("double").alias("x")
    )
    hist = grid.join(monthly, ["customer_state", "month"], "left").select(
        "customer_state", "x", F.coalesce("orders", F.lit(0)).cast("double").alias("y")
    )
    fit = hist.groupBy("customer_state").agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.avg("y").alias("mean_orders"),
    )
    steps = spark.range(1, horizon + 1).select(F.col("id").cast("int").alias("step"))
    out = fit.crossJoin(F.broadcast(steps)).select(
        "customer_state",
        F.add_months(cutoff, F.col("step")).alias("forecast_month"),
        F.greatest(F.lit(0.0), F.coalesce(F.col("intercept") + F.col("slope") * F.col("step"), F.col("mean_orders"))).alias(
            "forecast_orders"
        ),
        F.col("slope").alias("trend_per_month"),
    )
    return out.orderBy("customer_state", "forecast_month")


__all__ = [
    "first_order_features",
    "fit_repeat_propensity",
    "monthly_order_forecast",
    "months_from",
    "repeat_propensity_split",
    "review_text_pipeline",
    "review_text_rows",
    "review_text_split",
    "rfm_kmeans_segments",
    "score_repeat_propensity",
    "score_review_text",
]
