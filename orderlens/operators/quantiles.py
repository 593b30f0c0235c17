"""Exact lower quantiles without collecting a group into one task.

The q-quantile of a sample is its smallest value v with at least q of the
sample at or below v (``percentile_disc``). Collecting a whole group to sort
it does not scale, so the search narrows down in passes:

1. count the sample per coarse bucket (``floor(value / width)``), take
   running counts over the buckets (a small table) and find the bucket
   holding the target rank ``ceil(q * n)``;
2. for each refinement fan-out, count only the rows of that bucket in
   buckets ``fan-out`` times finer and find the finer bucket holding the
   rank, carrying the count of rows below it;
3. count the distinct values inside the finest bucket only and pick the
   value whose running count first reaches the rank.

Every pass is a partial aggregation. A window never holds more than one
fan-out of buckets, or the distinct values of one finest bucket, for one
(group, quantile), however many rows a group has.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UPTO = (Window.unboundedPreceding, Window.currentRow)


def exact_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    targets: dict[str, str],
    width: float = 1.0,
    fanouts: tuple[int, ...] = (2**20,),
) -> DataFrame:
    """One row per group of ``keys`` with one column per target quantile.

    ``targets`` maps output column names to quantiles given as decimal
    strings (``"0.9"``), so ranks are computed exactly. Buckets start
    ``width`` wide and each fan-out divides them further; choose them so the
    finest bucket holds few distinct values at the value's resolution (one
    hour split 2**20 ways is 3.4 ms, a few thousand microsecond values).
    """
    spark = df.sparkSession
    widths = [float(width)]
    for f in fanouts:
        widths.append(widths[-1] / f)
    path = [f"_b{i}" for i in range(len(widths))]
    v = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    v = v.select(*keys, "_v", *[F.floor(F.col("_v") / F.lit(w)).alias(p) for w, p in zip(widths, path)])
    qs = spark.createDataFrame(
        [(name, Decimal(q)) for name, q in targets.items()], "_name string, _q decimal(10,6)"
    )
    coarse = v.groupBy(*keys, path[0]).agg(F.count("*").alias("_n"))
    coarse = coarse.select(
        *keys,
        path[0],
        "_n",
        F.sum("_n").over(Window.partitionBy(*keys).orderBy(path[0]).rowsBetween(*UPTO)).alias("_cum"),
        F.sum("_n").over(Window.partitionBy(*keys)).alias("_total"),
    )
    # Rank of the answer: ceil(q * n), at least 1. The targets are few.
    ranked = coarse.crossJoin(F.broadcast(qs)).withColumn(
        "_rank", F.greatest(F.ceil(F.col("_q") * F.col("_total")), F.lit(1)).cast("long")
    )
    hit = _holding_rank(ranked, keys, path[:1])
    for level in range(1, len(widths)):
        # Rows of the bucket holding the rank, in buckets one fan-out finer.
        finer = (
            v.join(hit, [*keys, *path[:level]])
            .groupBy(*keys, "_name", "_rank", "_before", *path[: level + 1])
            .agg(F.count("*").alias("_n"))
        )
        order = Window.partitionBy(*keys, "_name").orderBy(path[level]).rowsBetween(*UPTO)
        finer = finer.withColumn("_cum", F.col("_before") + F.sum("_n").over(order))
        hit = _holding_rank(finer, keys, path[: level + 1])
    # The hit table has one row per group and quantile; its size is bounded
    # by the number of groups, not by the sample.
    values = v.join(hit, [*keys, *path]).groupBy(*keys, "_name", "_rank", "_before", "_v").agg(
        F.count("*").alias("_c")
    )
    wv = Window.partitionBy(*keys, "_name").orderBy("_v").rowsBetween(*UPTO)
    picked = (
        values.withColumn("_run", F.col("_before") + F.sum("_c").over(wv))
        .where(F.col("_run") >= F.col("_rank"))
        .groupBy(*keys, "_name")
        .agg(F.min("_v").alias("_answer"))
    )
    out = picked.groupBy(*keys).pivot("_name", list(targets)).agg(F.first("_answer"))
    return out.select(*keys, *[F.col(n).cast("double").alias(n) for n in targets])


def _holding_rank(buckets: DataFrame, keys: list[str], path: list[str]) -> DataFrame:
    """The bucket whose running count first reaches ``_rank``, with the rows below it as ``_before``."""
    below = F.col("_cum") - F.col("_n")
    return buckets.where((below < F.col("_rank")) & (F.col("_cum") >= F.col("_rank"))).select(
        *keys, "_name", "_rank", below.alias("_before"), *path
    )


def with_running_counts(hist: DataFrame, keys: list[str], value: str, count: str) -> DataFrame:
    """A (keys, value, count) histogram with each group's running count ``_cum`` and total ``_total``.

    For values with few distinct levels per group (whole days, scores) the
    histogram is small: it is bounded by the number of levels, not by the rows
    of a group, so a window over each group's levels stays cheap however
    skewed the groups are. Aggregating the result by ``keys`` reuses the
    window's partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.withColumns(
        {"_cum": F.sum(count).over(w), "_total": F.sum(count).over(Window.partitionBy(*keys))}
    )


def percentile_disc(value: str, q: str) -> F.Column:
    """Aggregate over ``with_running_counts`` rows: the smallest value with at least q of the group at or below it."""
    rank = F.greatest(F.ceil(F.col("_total") * F.lit(Decimal(q))), F.lit(1))
    return F.min(F.when(F.col("_cum") >= rank, F.col(value)))
