"""DuckDB SQL stating what a query returns, used to check the Spark results.

Each ``<query>.sql`` file in this folder reads the four extracts as views
named ``market_orders``, ``market_customers``, ``market_payments`` and
``market_reviews``.
"""

from __future__ import annotations

from importlib import resources


def all_sql() -> dict[str, str]:
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return dict(sorted(out.items()))
