"""Fulfilment funnel: stage counts, drop-offs, leaks and durations.

Stages are counted independently over order rows: an order can be shipped
without an approval time, so a later stage may exceed an earlier one and
drop-offs may be negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import hours_between, month_start, normalize_status, pct
from orderlens.operators.people import customer_dim
from orderlens.operators.quantiles import exact_quantiles

# Funnel stages in order: label and the milestone column that marks them.
STAGES = (
    ("Order Placed", None),
    ("Approved", "order_approved_at"),
    ("Shipped", "order_delivered_carrier_date"),
    ("Delivered", "order_delivered_customer_date"),
)
STAGE_COUNT_COLUMNS = ("placed", "approved", "shipped", "delivered")

# Consecutive milestone pairs whose durations are measured.
TRANSITIONS = (
    ("purchase_to_approval", "order_purchase_timestamp", "order_approved_at"),
    ("approval_to_carrier", "order_approved_at", "order_delivered_carrier_date"),
    ("carrier_to_delivery", "order_delivered_carrier_date", "order_delivered_customer_date"),
)


def stage_count_aggs(stages=STAGES) -> list:
    out = []
    for (_, column), name in zip(stages, STAGE_COUNT_COLUMNS):
        out.append((F.count("*") if column is None else F.count(column)).alias(name))
    return out


def stage_counts(orders: DataFrame, stages=STAGES) -> DataFrame:
    """One row: all order rows, and the non-NULL values of each milestone."""
    return orders.agg(*stage_count_aggs(stages))


def funnel_from_counts(counts: DataFrame, stages=STAGES, keys: tuple[str, ...] = ()) -> DataFrame:
    """Turn stage count columns into one row per stage, with shares and drop-offs.

    The count row is unpivoted with one ``stack`` generator, so the counts
    are read once and the query stays a single projection.
    """
    names = STAGE_COUNT_COLUMNS[: len(stages)]
    entries = []
    for i, (label, _) in enumerate(stages):
        prev = names[i - 1] if i > 0 else "NULL"
        safe = label.replace("'", "\\'")
        entries.append(f"{i + 1}, '{safe}', CAST({names[i]} AS BIGINT), CAST({prev} AS BIGINT)")
    keys_sql = "".join(f"`{k}`, " for k in keys)
    stacked = counts.selectExpr(
        f"{keys_sql}CAST({names[0]} AS BIGINT) AS _first",
        f"stack({len(stages)}, {', '.join(entries)}) AS (stage_order, stage, orders, prev)",
    )
    return stacked.select(
        *keys,
        F.col("stage_order").cast("int").alias("stage_order"),
        "stage",
        "orders",
        pct("orders", "_first").alias("pct_of_total"),
        F.expr("CAST(prev - orders AS BIGINT)").alias("dropoff_count"),
        pct("prev - orders", "prev").alias("dropoff_pct_of_prev_stage"),
    )


def order_funnel(orders: DataFrame, stages=STAGES) -> DataFrame:
    """Orders reaching each stage, share of the first stage and drop from the previous."""
    return funnel_from_counts(stage_counts(orders, stages), stages)


def with_leak_flag(funnel: DataFrame) -> DataFrame:
    """Funnel rows with ``from_stage`` and ``is_biggest_leak`` on the worst transition.

    The worst transition has the highest drop rate among those whose previous
    stage has orders; the earliest wins ties. Rates are compared exactly as
    cross-multiplied decimals, so equal rates are never split by floating
    point error and large counts cannot overflow. The comparison runs over a
    window on the funnel's stage rows (one per stage, bounded by the stage
    list), so the funnel is computed once instead of once per self-join.
    """
    w = Window.orderBy("stage_order")
    rows = funnel.withColumns(
        {"from_stage": F.lag("stage").over(w), "_prev": F.lag("orders").over(w).cast("decimal(38,0)")}
    )
    candidate = F.col("_prev").isNotNull() & (F.col("_prev") > 0)
    drop = F.col("dropoff_count").cast("decimal(38,0)")
    stages = F.collect_list(
        F.when(candidate, F.struct(F.col("stage_order").alias("o"), drop.alias("d"), F.col("_prev").alias("p")))
    ).over(Window.partitionBy())
    me_o, me_d, me_p = F.col("stage_order"), drop, F.col("_prev")
    beaten = F.exists(
        stages, lambda x: (x["d"] * me_p > me_d * x["p"]) | ((x["d"] * me_p == me_d * x["p"]) & (x["o"] < me_o))
    )
    return rows.withColumn("is_biggest_leak", F.coalesce(candidate & ~beaten, F.lit(False))).drop("_prev")


def biggest_funnel_leak(funnel: DataFrame) -> DataFrame:
    """The transition with the highest drop rate; the earliest wins ties."""
    return (
        with_leak_flag(funnel)
        .where("is_biggest_leak")
        .select("from_stage", F.col("stage").alias("to_stage"), "dropoff_count", "dropoff_pct_of_prev_stage")
    )


def _thousands(c) -> F.Column:
    """Integer with comma thousands separators; a negative keeps its minus sign."""
    digits = F.format_number(F.abs(c).cast("long"), 0)
    return F.when(c < 0, F.concat(F.lit("-"), digits)).otherwise(digits)


def funnel_report(funnel: DataFrame) -> DataFrame:
    """The funnel with display labels and a flag on the target stage of the biggest leak."""
    pct_text = F.format_string("%.2f", F.col("dropoff_pct_of_prev_stage"))
    label = F.when(
        (F.col("stage_order") > 1) & F.col("dropoff_pct_of_prev_stage").isNotNull(),
        F.concat(F.lit("-"), _thousands(F.col("dropoff_count")), F.lit(" ("), pct_text, F.lit("%)")),
    )
    return (
        with_leak_flag(funnel)
        .select(
            "stage_order",
            "stage",
            "orders",
            "pct_of_total",
            "dropoff_count",
            "dropoff_pct_of_prev_stage",
            _thousands(F.col("orders")).alias("orders_label"),
            label.alias("dropoff_label"),
            "is_biggest_leak",
        )
        .orderBy("stage_order")
    )


def funnel_by_purchase_month(orders: DataFrame) -> DataFrame:
    """Stage counts and shares of the first stage for each purchase month."""
    counts = (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(month_start("order_purchase_timestamp").alias("purchase_month"))
        .agg(*stage_count_aggs())
    )
    return counts.select(
        "purchase_month",
        *STAGE_COUNT_COLUMNS,
        pct("approved", "placed").alias("approved_pct"),
        pct("shipped", "placed").alias("shipped_pct"),
        pct("delivered", "placed").alias("delivered_pct"),
    )


def funnel_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Stage counts per customer region as stored (NULL is its own group)."""
    o = orders.select("customer_id", *[c for _, c in STAGES if c])
    joined = o.join(customer_dim(customers, "customer_state"), "customer_id")
    counts = joined.groupBy("customer_state").agg(*stage_count_aggs())
    return counts.select(
        "customer_state",
        *STAGE_COUNT_COLUMNS,
        pct("delivered", "placed").alias("delivered_pct"),
        pct("approved - shipped", "approved").alias("shipped_dropoff_pct"),
    )


def duration_samples(orders: DataFrame, extra: dict | None = None) -> DataFrame:
    """(transition, hours) for every distinct order row with both milestones set.

    ``extra`` maps further output column names to expressions over the order
    row. The distinct rows are computed once and each row is expanded into
    its three transitions with one ``explode``, so every use of the samples
    shares a single scan and a single de-duplicating shuffle.
    """
    extra = extra or {}
    pairs = F.array(
        *[F.struct(F.lit(name).alias("transition"), hours_between(a, b).alias("hours")) for name, a, b in TRANSITIONS]
    )
    rows = orders.distinct()
    return (
        rows.select(*[c.alias(n) for n, c in extra.items()], F.explode(pairs).alias("_t"))
        .select(*extra, "_t.transition", "_t.hours")
        .where(F.col("hours").isNotNull())
    )


def stage_durations(orders: DataFrame) -> DataFrame:
    """Exact duration distribution (hours) between consecutive milestones."""
    samples = duration_samples(orders)
    stats = samples.groupBy("transition").agg(
        F.count("*").alias("pairs"),
        F.count_if(F.col("hours") < 0).alias("negative_pairs"),
        F.avg("hours").alias("mean_hours"),
        F.max("hours").alias("max_hours"),
    )
    q = exact_quantiles(samples, ["transition"], "hours", {"p50_hours": "0.5", "p90_hours": "0.9"})
    names = samples.sparkSession.createDataFrame([(t[0],) for t in TRANSITIONS], "transition string")
    return (
        names.join(stats, "transition", "left")
        .join(q, "transition", "left")
        .select(
            "transition",
            F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
            F.coalesce("negative_pairs", F.lit(0)).cast("long").alias("negative_pairs"),
            "mean_hours",
            "p50_hours",
            "p90_hours",
            "max_hours",
        )
    )


# Milestone anomalies, in report order.
ANOMALIES = (
    "shipped_without_approval",
    "delivered_without_shipping",
    "approval_before_purchase",
    "carrier_before_purchase",
    "carrier_before_approval",
    "delivery_before_carrier",
    "status_delivered_without_delivery",
    "canceled_after_shipping",
)


def _anomaly_flags() -> dict:
    p, a, c, d = (
        F.col("order_purchase_timestamp"),
        F.col("order_approved_at"),
        F.col("order_delivered_carrier_date"),
        F.col("order_delivered_customer_date"),
    )
    status = normalize_status("order_status")
    return {
        "shipped_without_approval": c.isNotNull() & a.isNull(),
        "delivered_without_shipping": d.isNotNull() & c.isNull(),
        "approval_before_purchase": a < p,
        "carrier_before_purchase": c < p,
        "carrier_before_approval": c < a,
        "delivery_before_carrier": d < c,
        "status_delivered_without_delivery": (status == "delivered") & d.isNull(),
        "canceled_after_shipping": (status == "canceled") & c.isNotNull(),
    }


def milestone_sequence_audit(orders: DataFrame) -> DataFrame:
    """Distinct orders showing each milestone anomaly on any of their rows."""
    flags = _anomaly_flags()
    per_order = orders.groupBy("order_id").agg(
        *[F.max(F.coalesce(flags[k], F.lit(False)).cast("int")).alias(k) for k in ANOMALIES]
    )
    totals = per_order.agg(F.count("*").alias("_orders"), *[F.sum(k).alias(k) for k in ANOMALIES])
    stacked = totals.select(
        "_orders",
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("anomaly"), F.col(k).alias("orders")) for k in ANOMALIES])
        ).alias("r"),
    )
    return stacked.select(
        "r.anomaly",
        F.coalesce(F.col("r.orders"), F.lit(0)).cast("long").alias("orders"),
        pct("coalesce(r.orders, 0)", "_orders").alias("pct_of_orders"),
    )
