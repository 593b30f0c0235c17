"""Column expressions: rounding, month arithmetic and value cleaning."""

from orderlens.functions.expressions import (
    date_lit,
    days_between,
    hours_between,
    is_key,
    let,
    micros_between,
    money_mean,
    month_start,
    months_from,
    normalize_state,
    normalize_status,
    pct,
    pct_decimal,
    round_money_mean,
    round_ratio,
    row_digest,
)

__all__ = [
    "date_lit",
    "days_between",
    "hours_between",
    "is_key",
    "let",
    "micros_between",
    "money_mean",
    "month_start",
    "months_from",
    "normalize_state",
    "normalize_status",
    "pct",
    "pct_decimal",
    "round_money_mean",
    "round_ratio",
    "row_digest",
]
