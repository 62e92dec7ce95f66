"""The jobs on the small copy of the tables that holds NULLs, repeated rows and
repeated keys, compared with their plain-SQL statements."""

from __future__ import annotations

import os

import pytest

from frames import assert_same_rows, data_dir, duck_for, started
from lendscope.plans import jobs
from lendscope.plans.sql_checks import SQL_BY_QUERY

ODD = os.path.join(data_dir(), "odd")
CHECKED = [
    "clean_loans",
    "quarantine_invalid_applications",
    "dedupe_exact_rows",
    "latest_revision",
    "income_brackets",
    "fit_risk_statistics",
    "enrich_loans",
    "duplicate_profile",
    "null_profile",
    "daily_quality_metrics",
    "segment_summary_all_levels",
    "score_percentiles",
    "indicator_correlations",
    "score_discrimination",
    "broker_default_ranking",
    "incoming_with_applicant_history",
    "validate_policies",
    "policy_comparison",
    "policy_default_rates",
    "upsert_latest_decisions",
    "quick_score_and_decide",
    "read_applications_csv",
    "read_applications_json",
    "write_applications_csv",
    "write_partitioned_by_risk",
    "streaming_decisions",
    "streaming_daily_decision_counts",
    "outliers_any_column",
    "decision_reasons",
    "applicant_exposure",
    "expected_default_amount",
    "broker_decision_drift",
    "score_drift_by_segment",
    "replay_past_decisions",
]


@pytest.fixture(scope="module")
def duck():
    if not os.path.isdir(ODD):
        pytest.skip("no odd tables next to the scale folders")
    return duck_for(ODD)


@pytest.fixture(scope="module")
def results(request, spark, duck):
    return started(request, spark, ODD, jobs)


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql_on_odd_tables(results, duck, name):
    actual = results[name].result()
    expected = duck.execute(SQL_BY_QUERY[name]).fetchdf()
    assert_same_rows(actual, expected, ordered=name == "broker_default_ranking")
