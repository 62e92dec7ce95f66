"""Learned models against their acceptance rules, and the shape of the plans."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from frames import assert_same_rows
from lendscope.operators import cleaning, modeling, quality
from lendscope.operators.statistics import attach, moments_wide
from lendscope.operators.scoring import scaled_expr
from lendscope.plans import jobs, portfolio
from lendscope.plans.enrich import enrich_loans
from lendscope.policy import SCORE_FEATURES
from lendscope.sources.tables import read_table


def test_learned_weights_are_the_likelihood_optimum(spark, small_dir):
    clean = cleaning.clean_loans(read_table(spark, small_dir, "loan_applications"))
    got = {r["term"]: r["coefficient"] for r in modeling.learned_score_weights(clean).collect()}
    rows = attach(clean.where(F.col("DTIRatio").isNotNull()), moments_wide(clean)).select("Default", *[scaled_expr(f).alias(f) for f in SCORE_FEATURES]).toPandas()
    x = np.column_stack([np.ones(len(rows))] + [rows[f].to_numpy(dtype=float) for f in SCORE_FEATURES])
    y = rows["Default"].to_numpy(dtype=float)
    beta = np.zeros(x.shape[1])
    for _ in range(50):  # Newton's method on the log-likelihood
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
    for name, b in zip(["intercept", *SCORE_FEATURES], beta):
        assert math.isclose(got[name], b, rel_tol=1e-4, abs_tol=1e-8), name


def test_models_without_rows_or_debt_ratios(spark, small_dir, tmp_path, monkeypatch):
    clean = cleaning.clean_loans(read_table(spark, small_dir, "loan_applications")).limit(200).cache()
    none = modeling.saved_default_model(clean.limit(0), str(tmp_path))
    assert none is None and modeling.predict_default(none, clean).collect() == []
    assert modeling.learned_score_weights(clean.limit(0)).collect() == []
    no_ratio = clean.withColumn("DTIRatio", F.lit(None).cast("double"))
    first = modeling.predict_default(modeling.saved_default_model(no_ratio, str(tmp_path)), clean).toPandas()
    monkeypatch.setattr(modeling, "train_default_model", None)  # a saved model isn't trained again
    again = modeling.predict_default(modeling.saved_default_model(no_ratio, str(tmp_path)), clean).toPandas()
    assert len(first) == 200 and first.equals(again)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_stays_in_the_jvm_and_pushes_filters(spark, small_dir):
    plan = _plan(jobs.enrich_loans(spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    scan = jobs.clean_loans(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Age), IsNotNull(Income), IsNotNull(LoanAmount)" in scan


def test_transforms_start_no_job(spark, small_dir):
    from lendscope.operators import analytics, reports

    raw = read_table(spark, small_dir, "loan_applications")  # reading the footer is a job of its own
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    enriched = enrich_loans(raw)
    reports.segment_summary_levels(enriched)
    analytics.score_histogram(enriched)
    analytics.score_percentiles(enriched)
    assert len(tracker.getJobIdsForGroup(None)) == before
    assert enriched.columns[-1] == "recommendation"


def test_the_job_profiles_each_table_in_one_scan(spark, small_dir, tmp_path, monkeypatch):
    store, scans = portfolio._store, []

    def stored(df, path):
        if "/quality/" in path and "LoanAmount#" in df._jdf.queryExecution().optimizedPlan().toString():
            scans.append(path.rsplit("/", 1)[-1])
        return store(df, path)

    monkeypatch.setattr(portfolio, "_store", stored)
    raw = read_table(spark, small_dir, "loan_applications")
    out = portfolio.run_portfolio_job(raw, str(tmp_path))
    assert len(scans) == 2
    for df, duplicates, nulls in ((raw, out.raw_duplicates, out.raw_nulls), (out.enriched, out.enriched_duplicates, out.enriched_nulls)):
        assert duplicates.collect() == quality.duplicate_profile(df).collect()
        assert_same_rows(nulls.toPandas(), quality.null_profile(df).toPandas())


def test_segment_levels_scan_once(spark, small_dir):
    plan = _plan(jobs.segment_summary_all_levels(spark, small_dir))
    assert "Expand" in plan
