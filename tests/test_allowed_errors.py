"""Approximate results stay within their allowed errors, and shortcuts give the rows of the full rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendscope.operators.reports import auto_decisions
from lendscope.operators.statistics import moments_wide, quartiles_wide, stat_col
from lendscope.plans import jobs
from lendscope.plans.enrich import enrich_cleaned
from lendscope.policy import AGGRESSIVE_POLICY, CONSERVATIVE_POLICY, DEFAULT_POLICY, Policy
from lendscope.sources.tables import read_table


def test_distinct_applicants_within_a_tenth(spark, medium_dir):
    exact = read_table(spark, medium_dir, "loan_applications").groupBy("broker_id").agg(F.count("*").alias("n"), F.count_distinct("applicant_id").alias("d")).collect()
    found = {r["broker_id"]: r for r in jobs.distinct_applicants_approx(spark, medium_dir).collect()}
    assert len(found) == len(exact)
    for row in exact:
        assert found[row["broker_id"]]["applications"] == row["n"]
        assert abs(found[row["broker_id"]]["applicants"] - row["d"]) <= 0.1 * row["d"]


def test_outliers_by_quartiles_of_nearly_exact_rank(spark, medium_dir):
    clean = jobs.clean_loans(spark, medium_dir).select("LoanAmount", "Income").toPandas()
    quartiles = quartiles_wide(jobs.clean_loans(spark, medium_dir), exact=False).first()
    flagged = jobs.outliers_iqr_approx(spark, medium_dir).select("LoanAmount", "Income", "LoanAmount_outlier", "Income_outlier").toPandas()
    assert len(flagged) == len(clean)
    for feature in ("LoanAmount", "Income"):
        values = clean[feature]
        low, high = (quartiles[stat_col(q, feature)] for q in ("q1", "q3"))
        for value, p in ((low, 0.25), (high, 0.75)):
            assert (values < value).mean() - 0.05 <= p <= (values <= value).mean() + 0.05
        # Fences from quartiles 5 % of the rows further in or out enclose the allowed ones.
        outer, inner = ((values.quantile(0.25 - e), values.quantile(0.75 + e)) for e in (0.05, -0.05))
        is_out = lambda q: (flagged[feature] < q[0] - 1.5 * (q[1] - q[0])) | (flagged[feature] > q[1] + 1.5 * (q[1] - q[0]))
        assert not (is_out(outer) & ~flagged[f"{feature}_outlier"]).any() and not (flagged[f"{feature}_outlier"] & ~is_out(inner)).any()


@pytest.mark.parametrize("policy", [DEFAULT_POLICY, CONSERVATIVE_POLICY, AGGRESSIVE_POLICY, Policy(approve_threshold=0.45, reject_threshold=0.45, min_confidence=0.1)])
def test_automatic_decisions_by_score(spark, small_dir, policy):
    clean = jobs.clean_loans(spark, small_dir)
    enriched = enrich_cleaned(clean, moments_wide(clean), policy, outliers=False)
    sure = enriched.where("confidence_level = 'HIGH' and approval_decision <> 'MANUAL_REVIEW'")
    found = auto_decisions(enriched, 10**6, policy=policy).select("application_id")
    assert sorted(found.collect()) == sorted(sure.select("application_id").collect())
