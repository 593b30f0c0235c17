"""Column expressions shared by the analyses.

Everything here builds plain Catalyst expressions, so it stays inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Region codes, postal prefixes and keys are cleaned with these rules.
KEY_PATTERN = "^[0-9a-f]{32}$"
ZIP_WIDTH = 5


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def round_ratio(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """num / den rounded half away from zero to ``places`` decimals, as a double.

    Both operands must be integral (long or decimal with scale 0). The
    rounding is exact integer arithmetic, floor((2|n| * 10^p + |d|) / 2|d|),
    so 100 * 23 / 4000 gives 0.58 and no floating point error can move a
    result across a rounding boundary. A zero or NULL denominator gives NULL.

    Operands given as strings are SQL expressions (a column name is one);
    the whole formula is then parsed once on the JVM, which keeps building
    a query cheap. Column operands are combined expression by expression.
    """
    scale = 10**places
    if isinstance(num, str) and isinstance(den, str):
        n = f"CAST(({num}) AS DECIMAL(38,0))"
        d = f"CAST(({den}) AS DECIMAL(38,0))"
        return F.expr(
            f"CASE WHEN {d} IS NULL OR {d} = 0 OR {n} IS NULL THEN CAST(NULL AS DOUBLE) "
            f"ELSE CAST(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END "
            f"* ((abs({n}) * {2 * scale} + abs({d})) div (2 * abs({d}))) AS DOUBLE) / {float(scale)} END"
        )
    n = col(num).cast("decimal(38,0)")
    d = col(den).cast("decimal(38,0)")
    scaled = (F.abs(n) * F.lit(2 * scale) + F.abs(d)).cast("decimal(38,0)")
    # `div` truncates toward zero; both operands are non-negative, so this
    # is the floor of the exact quotient.
    q = F.call_function("div", scaled, (F.abs(d) * F.lit(2)).cast("decimal(38,0)"))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = signed.cast("double") / F.lit(float(scale))
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(value)


def pct(a: str | Column, b: str | Column) -> Column:
    """100 * a / b rounded half away from zero to two places; NULL when b is 0."""
    if isinstance(a, str) and isinstance(b, str):
        return round_ratio(f"CAST(({a}) AS DECIMAL(38,0)) * 100", b, 2)
    return round_ratio(col(a).cast("decimal(38,0)") * 100, b, 2)


def pct_decimal(a: str | Column, b: str | Column) -> Column:
    """pct() for money amounts with two decimal places (compared in cents)."""
    if isinstance(a, str) and isinstance(b, str):
        return round_ratio(f"CAST(({a}) AS DECIMAL(38,2)) * 10000", f"CAST(({b}) AS DECIMAL(38,2)) * 100", 2)
    return round_ratio(col(a).cast("decimal(38,2)") * 10000, col(b).cast("decimal(38,2)") * 100, 2)


def round_money_mean(total: str | Column, count: str | Column) -> Column:
    """Exact mean of decimal(2) amounts, total / count, rounded to two places."""
    return round_ratio(col(total).cast("decimal(38,2)") * 100, col(count), 0) / F.lit(100.0)


def money_mean(total: str | Column, count: str | Column) -> Column:
    """Unrounded mean of decimal amounts as a double."""
    return F.when(col(count) > 0, col(total).cast("double") / col(count)).otherwise(F.lit(None).cast("double"))


def month_start(ts: str | Column) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(col(ts).cast("date"), "month")


def months_from(start: str | Column, end: str | Column) -> Column:
    """Calendar month boundaries crossed from ``start`` to ``end`` (signed).

    31 January to 1 February is one month, because only the months count.
    """
    s, e = col(start), col(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")


def row_digest(columns: Sequence[str]) -> Column:
    """A 64-bit hash of whole rows: equal rows share it, also where values are NULL.

    The hash of a value passes over NULLs, so which ones are NULL is hashed too.
    """
    return F.xxhash64(*columns, *(F.isnull(c) for c in columns))


def date_lit(value: str | _dt.date) -> Column:
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def normalize_state(c: str | Column) -> Column:
    """Region code trimmed of spaces and upper-cased; empty becomes NULL."""
    v = F.upper(F.trim(col(c)))
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)


def normalize_status(c: str | Column) -> Column:
    return F.lower(F.trim(col(c)))


def is_key(c: str | Column) -> Column:
    """True for a 32-character lower-case hex key."""
    return F.coalesce(col(c).rlike(KEY_PATTERN), F.lit(False))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """end - start in microseconds; zoneless, so no daylight-saving shifts."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """(end - start) in hours, negative when end is earlier."""
    return micros_between(start, end).cast("double") / F.lit(3_600_000_000.0)


def days_between(start: str | Column, end: str | Column) -> Column:
    """(end - start) in (fractional) days."""
    return micros_between(start, end).cast("double") / F.lit(86_400_000_000.0)
