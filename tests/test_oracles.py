"""Each query with a DuckDB statement of its result matches it on real extracts."""

from __future__ import annotations

import os

import pytest

from orderlens import oracles
from orderlens.plans import jobs, studies
from tests.compare import duck_rows, same_rows
from tests.conftest import data_root

SQL = oracles.all_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} extracts")
    df = getattr(jobs if hasattr(jobs, name) else studies, name)(spark, path)
    cols, expected = duck_rows(SQL[name], path)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    problem = same_rows(got, expected)
    assert problem is None, problem
