"""Change-feed queries that SQL states exactly, against their DuckDB SQL."""

from __future__ import annotations

import pytest

from shopflow.plans import change_reports, oracles
from tests.compare import diff, duck_rows, spark_rows

CHANGE_QUERIES = [n for n in oracles.sql_names() if hasattr(change_reports, n)]


@pytest.mark.parametrize("name", CHANGE_QUERIES)
@pytest.mark.parametrize("which", ["small", "odd", "mid"])
def test_matches_reference_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(f"{which}_dir")
    con = request.getfixturevalue(f"duck_{which}")
    df = getattr(change_reports, name)(spark, tables_dir)
    got = spark_rows(df)
    want = duck_rows(con, oracles.load_sql(name), df.columns)
    assert got == want, diff(got, want)
