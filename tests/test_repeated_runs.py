"""Monthly reruns and nightly runs, compared with doing every run by itself."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from frames import data_dir
from lendscope.functions.quantiles import running_quantiles
from lendscope.operators.cleaning import clean_loans, rejection_reason
from lendscope.plans import jobs
from lendscope.plans.incremental import as_double_amounts, fit_history_statistics, score_records
from lendscope.plans.nightly import NightlyDecisions
from lendscope.policy import SCORE_WEIGHTS
from lendscope.sources.tables import read_table


def rerun(rows: pd.DataFrame) -> pd.DataFrame:
    """Decision, category and outlier flags of one run over ``rows``, by application."""
    score = np.full(len(rows), 0.0)
    for feature, weight in SCORE_WEIGHTS:
        x = rows[feature].astype(float)
        if x.min() < x.max():
            score += (x - x.min()) / (x.max() - x.min()) * weight
    score = (score + 0.5).clip(0, 1)
    out = pd.DataFrame({"application_id": rows["application_id"]})
    out["decision"] = np.select([score <= 0.3, score >= 0.7], ["a", "r"], "m")
    out["category"] = np.select([score <= 0.3, score <= 0.6], ["l", "m"], "h")
    for feature in ("LoanAmount", "Income"):
        q1, q3 = np.quantile(rows[feature], [0.25, 0.75], method="inverted_cdf")
        out[feature] = (rows[feature] < q1 - 1.5 * (q3 - q1)) | (rows[feature] > q3 + 1.5 * (q3 - q1))
    credit = rows["CreditScore"].astype(float)
    out["CreditScore"] = (credit - credit.mean()).abs() / credit.std() > 3
    return out.drop_duplicates("application_id").set_index("application_id")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_between_monthly_reruns(spark, folder):
    tables = os.path.join(data_dir(), folder)
    raw = read_table(spark, tables, "loan_applications").where("received_at is not null").withColumn("month", F.date_format("received_at", "yyyy-MM"))
    months = sorted(r["month"] for r in raw.select("month").distinct().collect())
    rows = clean_loans(raw).where("application_id is not null").toPandas()
    expected, before = [], None
    for month in months:
        now = rerun(rows[rows["month"] <= month])
        if before is not None:
            old, new = before, now.loc[before.index]
            changed = old != new
            expected.append((f"{month}-01", len(old), changed["decision"].sum(), changed["category"].sum(), changed[["LoanAmount", "Income", "CreditScore"]].any(axis=1).sum()))
        before = now
    found = [(str(r[0]), *r[1:]) for r in jobs.rerun_decision_changes(spark, tables).orderBy("month").collect()]
    assert found == expected
    assert sum(r[2] + r[3] + r[4] for r in found) > 0


def test_running_quantiles(spark):
    values = [5.0, 1.0, 1.0, None, float("nan"), 9.0, -2.0, 0.0, 1.0000001, 7.0]
    df = spark.createDataFrame([(i // 2, "g", v) for i, v in enumerate(values)], "step int, g string, v double")
    steps = spark.range(7).select(F.col("id").cast("int").alias("step"))
    found = {(r["step"], r["p"]): r["value"] for r in running_quantiles(df, "v", [0.25, 0.5, 1.0], ["g"], "step", steps).collect()}
    for step in range(7):
        known = [v for v in values[: 2 * step + 2] if v is not None and v == v]
        for p in (0.25, 0.5, 1.0):
            assert found[step, p] == np.quantile(known, p, method="inverted_cdf")


def simulated(records: list[dict]) -> list[tuple]:
    """The log of nightly runs done one after another over decided or rejected records."""
    standing, seen, log = {}, set(), []
    for day in sorted({r["day"] for r in records}):
        today = [r for r in records if r["day"] == day]
        fresh = {(r["application_id"], r["revision"]): r for r in today if (r["application_id"], r["revision"]) not in seen}
        seen |= set(fresh)
        passing = [r for r in fresh.values() if r["decision"]]
        old, new, replaced, changed = dict(standing), 0, 0, 0
        for r in passing:
            if r["application_id"] not in standing or r["revision"] > standing[r["application_id"]][0]:
                standing[r["application_id"]] = (r["revision"], r["decision"])
        for key, value in standing.items():
            new += key not in old
            replaced += key in old and old[key] != value
            changed += key in old and old[key][1] != value[1]
        reviews = sum(d == "MANUAL_REVIEW" for _, d in standing.values())
        log.append((day, len(today), len(today) - len(fresh), len(fresh) - len(passing), new, replaced, changed, len(passing) - new - replaced, reviews))
    return log


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nightly_runs(spark, tmp_path, folder):
    tables = os.path.join(data_dir(), folder)
    incoming = read_table(spark, tables, "incoming_applications")
    stats = fit_history_statistics(read_table(spark, tables, "loan_applications"), str(tmp_path / "statistics"))
    day = F.to_date("received_at").alias("day")
    decided = score_records(incoming, stats).select("application_id", "revision", day, F.col("approval_decision").alias("decision"))
    doubles = as_double_amounts(incoming)
    failed = doubles.where(rejection_reason(doubles, False).isNotNull()).select("application_id", "revision", day, F.lit(None).cast("string").alias("decision"))
    expected = simulated([r.asDict() for r in decided.unionByName(failed).where("day is not null").collect()])
    nights = NightlyDecisions(spark, str(tmp_path / "nights"))
    nights.run(incoming, stats)
    log = lambda: [tuple(r) for r in nights.log().orderBy("run_date").collect()]
    assert log() == expected
    # A day that is run again replaces itself.
    again = expected[len(expected) // 2][0]
    nights.run(incoming.where(F.to_date("received_at") == F.lit(again)), stats)
    assert log() == expected
    stands = nights.history().where("stood_until is null")
    assert stands.where("approval_decision = 'MANUAL_REVIEW'").count() == expected[-1][-1]


def test_corrections_replace_decisions(spark, tmp_path):
    """Made-up applications: a correction, a late first revision, a redelivery, and a failing record."""
    stats = fit_history_statistics(read_table(spark, os.path.join(data_dir(), "sf0.001"), "loan_applications"), str(tmp_path / "statistics"))
    like = read_table(spark, os.path.join(data_dir(), "sf0.001"), "incoming_applications")
    base = dict(Age=40, Income=60000, LoanAmount=9000, CreditScore=600, MonthsEmployed=5, NumCreditLines=1, InterestRate=9.0, LoanTerm=36, DTIRatio=0.3)
    at = lambda day: dt.datetime(2025, 1, day, 12, tzinfo=dt.timezone.utc)
    rows = [(1, 1, 1, {}), (1, 2, 3, {}), (2, 2, 1, {}), (2, 1, 2, {}), (3, 1, 1, {}), (3, 1, 3, {}), (4, 1, 2, {"Age": None})]
    records = [{**dict.fromkeys(like.columns), **base, **change, "application_id": i, "revision": r, "received_at": at(day)} for i, r, day, change in rows]
    nights = NightlyDecisions(spark, str(tmp_path / "nights"))
    nights.run(spark.createDataFrame([tuple(r[c] for c in like.columns) for r in records], like.schema), stats)
    found = [tuple(r)[1:5] + (r["replaced_decisions"], r["superseded"]) for r in nights.log().orderBy("run_date").collect()]
    assert [(f[0], f[1], f[2], f[3], f[4], f[5]) for f in found] == [(3, 0, 0, 3, 0, 0), (2, 0, 1, 0, 0, 1), (2, 1, 0, 0, 1, 0)]
    stood = {(r["application_id"], r["revision"]): (r["stood_from"].day, r["stood_until"] and r["stood_until"].day) for r in nights.history().collect()}
    assert stood == {(1, 1): (1, 3), (1, 2): (3, None), (2, 2): (1, None), (3, 1): (1, None)}
