"""Every report with an expected-result statement returns the same rows as DuckDB over sf0.01."""

from __future__ import annotations

import pytest

from flowmetrics import jobs
from flowmetrics.checks import expected_sql
from tests.compare import duckdb_rows, normalised

STATEMENTS = expected_sql()


def _check(spark, root, name):
    cols, expected = duckdb_rows(root, STATEMENTS[name])
    df = getattr(jobs, name)(spark, root)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    assert normalised(got) == normalised(expected)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_expected(spark, sf01, name):
    _check(spark, sf01, name)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_expected_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)
