"""Every job with a plain-SQL statement agrees with DuckDB on the sample tables."""

from __future__ import annotations

import pytest

from frames import assert_same_rows, duck_for, started
from lendscope.plans import jobs
from lendscope.plans.sql_checks import SQL_BY_QUERY

# Reports whose row order is part of the result.
ORDERED = {"risk_distribution", "decision_sample", "auto_decisions", "broker_default_ranking"}


@pytest.fixture(scope="module")
def duck(small_dir):
    return duck_for(small_dir)


@pytest.fixture(scope="module")
def results(request, spark, small_dir):
    return started(request, spark, small_dir, jobs)


@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
def test_job_matches_sql(results, duck, name):
    actual = results[name].result()
    expected = duck.execute(SQL_BY_QUERY[name]).fetchdf()
    assert_same_rows(actual, expected, ordered=name in ORDERED)
