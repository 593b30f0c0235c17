"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("market_orders", "market_customers", "market_payments", "market_reviews")


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> str | None:
    """None when the two bags of rows match (floats within ``rel``), else a message."""
    a = sorted((tuple(norm(v) for v in r) for r in a), key=lambda r: tuple(str(x) for x in r))
    b = sorted((tuple(norm(v) for v in r) for r in b), key=lambda r: tuple(str(x) for x in r))
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    # Sort with rounded floats so tiny float differences do not reorder rows.
    def k(r):
        return tuple(("%.6g" % x) if isinstance(x, float) else str(x) for x in r)

    a = sorted(a, key=k)
    b = sorted(b, key=k)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"{ra} != {rb}"
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    return f"{ra} != {rb}"
            elif x != y:
                return f"{ra} != {rb}"
    return None
