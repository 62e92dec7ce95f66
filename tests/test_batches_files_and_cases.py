"""The configured batch job, growing statistics, replayed decisions, files loaded twice and similar cases.

The intake lines and applications written out here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, data_dir
from lendscope.functions.nearest import nearest
from lendscope.operators import cleaning, reconciliation, replay, similar
from lendscope.plans import jobs
from lendscope.plans.enrich import enrich_loans
from lendscope.plans.growing import GrowingStatistics
from lendscope.plans.portfolio import JobConfig, run_intake_job
from lendscope.policy import CONSERVATIVE_POLICY
from lendscope.schema import APPLICATION_FIELDS, INTAKE_HEADER
from lendscope.sources import intake
from lendscope.sources.tables import read_table

LINES = "line_id long, file_name string, line_number int, line string"
CAUTIOUS = dict(policy=CONSERVATIVE_POLICY, score_features=("CreditScore", "LoanTerm"), partition_by=("risk_category", "age_group"), report_levels=("risk_category", "age_group"), save_mode="append")


def lines_of(spark, files: dict[str, list[str]]):
    rows = [(100 * i + j, name, j + 1, line) for i, (name, lines) in enumerate(files.items()) for j, line in enumerate([INTAKE_HEADER, *lines])]
    return spark.createDataFrame(rows, LINES)


INTAKE = {"a.csv": ["30,50000,9000,700,10,2,5.5,36,0.3,0", "70,20000,8000,500,,,9.5,36,0.4,1", "17,20000,8000,500,1,1,9.5,36,0.4,1", "30,abc,1,1,1,1,1,1,1,1", "40,60000,7000,600,1,1,7,12,,0"]}


@pytest.mark.parametrize("fmt", ["json", "csv", "parquet"])
def test_configured_job(spark, tmp_path, fmt):
    config = JobConfig(output_format=fmt, **CAUTIOUS)
    out = run_intake_job(lines_of(spark, INTAKE), str(tmp_path), config)
    rows = {r["line_id"]: r for r in out.portfolio.enriched.collect()}
    assert out.portfolio.enriched.columns[:3] == ["line_id", "file_name", "Age"] and out.portfolio.enriched.columns[-1] == "recommendation"
    # Only the credit score counts, and LoanTerm has no weight.
    assert {i: r["risk_score"] for i, r in rows.items()} == {1: pytest.approx(0.2), 2: 0.5, 5: pytest.approx(0.35)}
    assert [rows[i]["risk_category"] for i in (1, 2, 5)] == ["Low" if rows[1]["risk_score"] <= 0.2 else "Medium", "High", "Medium"]
    assert rows[2]["age_group"] == "65+" and rows[5]["DTIRatio"] is None
    assert [(r["line_id"], r["reason"]) for r in out.rejected_lines.collect()] == [(4, "bad_Income")]
    assert [(r["line_id"], r["reason"]) for r in out.rejected_rows.collect()] == [(3, "age_out_of_range")]
    assert {r["level"] for r in out.portfolio.segment_reports.collect()} == {"risk_category", "age_group"}
    assert out.portfolio.approval_statistics.first()["total_applications"] == 3
    assert out.portfolio.raw_duplicates.count() == out.portfolio.enriched_duplicates.count() == 1
    assert out.portfolio.risk_distribution.agg(F.sum("count")).first()[0] == 3

    again = run_intake_job(lines_of(spark, INTAKE), str(tmp_path), config)
    other = run_intake_job(lines_of(spark, INTAKE), str(tmp_path), JobConfig(output_format=fmt, run_id="second", **CAUTIOUS))
    assert again.portfolio.enriched.count() == other.portfolio.enriched.count() == 3
    written = [f for _, _, files in os.walk(tmp_path / "enriched") for f in files if f.startswith("part-") and f.split(".")[-1] == fmt or f.endswith(f"snappy.{fmt}")]
    assert len(os.listdir(tmp_path / "enriched")) == 2 and written
    assert any("risk_category=High" in path and "age_group=65+" in path for path, *_ in os.walk(tmp_path / "enriched"))


def test_an_attempt_that_broke_off_is_not_counted(spark, tmp_path):
    config = JobConfig(output_format="json", **CAUTIOUS)
    (tmp_path / "enriched" / "run=first.0" / "risk_category=Low").mkdir(parents=True)
    assert run_intake_job(lines_of(spark, INTAKE), str(tmp_path), config).portfolio.enriched.count() == 3


def test_job_without_surviving_rows(spark, tmp_path):
    out = run_intake_job(lines_of(spark, {"a.csv": ["x"]}), str(tmp_path), JobConfig(output_format="json", **CAUTIOUS))
    assert out.portfolio.enriched.collect() == [] and out.rejected_lines.count() == 1


def test_wrong_configuration():
    with pytest.raises(ValueError, match="unsupported format"):
        JobConfig(output_format="orc7")
    with pytest.raises(ValueError, match="unsupported save mode"):
        JobConfig(save_mode="merge")


def test_late_records_move_no_earlier_month(spark, small_dir):
    history = read_table(spark, small_dir, "loan_applications")
    policies = read_table(spark, small_dir, "risk_policies")
    before = replay.bounds_known_before(cleaning.clean_loans(history)).where("month < date'2025-01-01'").toPandas()
    late = history.where("Income > 0").limit(20).withColumns({"received_at": F.lit(dt.datetime(2025, 6, 1)), "Income": F.lit(9e9)})
    grown = cleaning.clean_loans(history.unionByName(late))
    assert_same_rows(replay.bounds_known_before(grown).where("month < date'2025-01-01'").toPandas(), before)
    assert replay.replay_past_decisions(grown.limit(0), policies).collect() == []


def test_growing_statistics(spark, small_dir, tmp_path):
    clean = cleaning.clean_loans(read_table(spark, small_dir, "loan_applications")).withColumn("month", replay.month_of(F.col("received_at"))).cache()
    months = [r["month"] for r in clean.select("month").distinct().orderBy("month").collect()]
    grown = GrowingStatistics(spark, str(tmp_path))
    for month in [*months, months[3]]:
        grown.add(clean.where(F.col("month") == F.lit(month)), month)
    rows, all_values = grown.read().collect(), clean.toPandas()
    assert len(rows) == 5 * len(months)
    for r in rows:
        values = np.sort(all_values.loc[all_values["month"] <= r["month"], r["feature"]].dropna().astype(float))
        assert (r["value_count"], r["min_value"], r["max_value"]) == (len(values), values[0], values[-1])
        assert (r["mean_value"], r["stddev_value"]) == (pytest.approx(values.mean()), pytest.approx(values.std(ddof=1)))
        for p, q in ((0.25, r["q1"]), (0.75, r["q3"])):
            assert q in values
            low, high = np.searchsorted(values, q) + 1, np.searchsorted(values, q, "right")
            assert low - 0.05 * len(values) <= np.ceil(p * len(values)) <= high + 0.05 * len(values)


def test_growing_statistics_without_values(spark, tmp_path):
    one = spark.createDataFrame([(5.0, 2.0, 600, 3.0, None)], "Income double, LoanAmount double, CreditScore int, InterestRate double, DTIRatio double")
    grown = GrowingStatistics(spark, str(tmp_path))
    grown.add(one, dt.date(2025, 1, 1))
    rows = {r["feature"]: r for r in grown.read().collect()}
    assert tuple(rows["DTIRatio"][2:]) == (0, None, None, None, None, None, None)
    assert tuple(rows["Income"][2:]) == (1, 5.0, 5.0, 5.0, None, 5.0, 5.0)


def test_files_loaded_twice(spark, monkeypatch):
    draw = random.Random(4)
    row = lambda: [str(draw.choice([20, 30])), str(draw.choice([1000, 2000, 58321])), "500", "600", "1", draw.choice(["", "2"]), draw.choice(["NaN", "7"]), "36", draw.choice(["0.5", ""]), "0"]
    files = {f"f{i:02}.csv": [row() for _ in range(draw.randint(1, 9))] for i in range(30)}
    files["g.csv"] = list(reversed(files["f03.csv"])) * 2
    files["empty.csv"] = []
    styles = [lambda v: v, lambda v: f" {v} ", lambda v: f'"{v}"', lambda v: f"{v}.0" if v in ("1000", "2000", "58321") else v]
    lines = lines_of(spark, {name: [",".join(draw.choice(styles)(v) for v in r) for r in rows] for name, rows in files.items()})
    known = {tuple(r) for rows in list(files.values())[:12] for r in rows}
    history = intake.valid_rows(intake.classify_lines(lines_of(spark, {"h": [",".join(r) for r in known]}))).select(*APPLICATION_FIELDS)
    rows = intake.valid_rows(intake.classify_lines(lines))
    results = []
    for most in (2, 20, 1000):
        monkeypatch.setattr(reconciliation, "FILES_PER_VALUE", most)
        results.append({r["file_name"]: tuple(r)[1:] for r in reconciliation.reconcile_files(rows, lines, history).collect()})
    expected = {}
    for name, mine in files.items():
        matched = [tuple(r) for r in mine if tuple(r) in known]
        shared = {other: sum(r in {tuple(x) for x in theirs} for r in matched) for other, theirs in files.items() if other != name}
        twin = min(shared, key=lambda other: (-shared[other], other))
        expected[name] = (len(mine), len(matched), twin if shared[twin] else None, shared[twin])
    assert results == [expected] * 3


def test_fields_are_parsed_once(spark):
    whole = {"+5": 5, "0000000000012": 12, "-2147483648": -2147483648, "": None, "2147483648": "bad", "99999999999999": "bad", "5.0": "bad"}
    decimal = {"5.": 5.0, "-.5e1": -5.0, "-infinity": -math.inf, "1e400": math.inf, "": None, "1,5": "bad", "0x1": "bad", "NaN1": "bad"}
    texts = [(text, "1") for text in whole] + [("1", text) for text in decimal]
    lines = lines_of(spark, {"a.csv": [f'{age},"{income}",1,1,1,1,1,1,1,1' for age, income in texts]}).where("line_number > 1")
    parsed = intake.classify_lines(lines)
    found = [(r["reason"], r["Age"], r["Income"]) for r in parsed.orderBy("line_number").collect()]
    expected = [("bad_Age", None, 1.0) if v == "bad" else (None, v, 1.0) for v in whole.values()] + [("bad_Income", 1, None) if v == "bad" else (None, 1, v) for v in decimal.values()]
    assert found == expected
    # One test for digits for each of the six columns of whole numbers.
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count(intake._INT_PATTERN) == 6


def test_files_are_compared_by_lines_parsed_once(spark, tmp_path, monkeypatch):
    odd = {"a.csv": ["", "30,50000", '"30",50000.0,9000,700,10,2,nan,36,,0'], "b.csv": ["30,5e4,9000,700,10,2,NaN,36,,0"] * 2, "c.csv": []}
    lines_of(spark, odd).union(spark.createDataFrame([(900, "c.csv", None, None), (901, None, 2, odd["b.csv"][0])], LINES)).write.parquet(f"{tmp_path}/{jobs.CSV_LINES}.parquet")
    lines_of(spark, {"b.csv": []}).write.parquet(f"{tmp_path}/{jobs.ARCHIVED_LINES}.parquet")
    intake.valid_rows(intake.classify_lines(lines_of(spark, odd))).write.parquet(f"{tmp_path}/{jobs.HISTORY}.parquet")
    compare, plans = reconciliation.reconcile_files, []

    def compared(rows, files, history):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return compare(rows, files, history)

    monkeypatch.setattr(reconciliation, "reconcile_files", compared)
    found = {tuple(r) for r in jobs.intake_file_reconciliation(spark, str(tmp_path)).collect()}
    assert found == {("a.csv", 1, 1, "b.csv", 1), ("b.csv", 2, 2, "a.csv", 2), ("c.csv", 0, 0, None, 0), (None, 0, 0, None, 0)}
    assert "split(" not in plans[0]


@pytest.mark.parametrize("slack", [1.0, 1.1])
def test_nearest_points(slack):
    draw = np.random.default_rng(5)
    points = np.concatenate([draw.random((3000, 5)) ** 3, np.full((500, 5), 0.25)])
    asked = draw.random((200, 5))
    true = np.sort(np.sqrt(((asked[:, None] - points[None]) ** 2).sum(axis=2)), axis=1)[:, :5]
    of, point, distance = nearest(points, asked, 5, slack=slack)
    assert np.array_equal(of, np.repeat(np.arange(200), 5))
    assert np.allclose(distance, np.sqrt(((asked[of] - points[point]) ** 2).sum(axis=1)))
    assert (distance.reshape(-1, 5) <= slack * true + 1e-12).all()


def test_similar_cases(spark, monkeypatch):
    monkeypatch.setattr(similar, "SAMPLE_ROWS", 600)
    draw = np.random.default_rng(6)
    past = np.concatenate([draw.random((900, 5)) ** 2, np.full((40, 5), 0.3)])
    cases = np.concatenate([draw.random((60, 5)), np.full((30, 5), 0.3), np.full((1, 5), 40.0)])
    table = lambda points, first: spark.createDataFrame([(first + i, [float(x) for x in p], i % 2) for i, p in enumerate(points)], "application_id long, place array<double>, Default int")
    found = similar.similar_cases(table(cases, 10_000), table(past, 0), box_rows=40).orderBy("application_id", "position").toPandas()
    assert len(found) == 5 * len(cases) and not found.duplicated(["application_id", "past_application_id"]).any()
    distance = np.sqrt(((cases[found["application_id"] - 10_000] - past[found["past_application_id"]]) ** 2).sum(axis=1))
    true = np.sort(np.sqrt(((cases[:, None] - past[None]) ** 2).sum(axis=2)), axis=1)[:, :5]
    assert np.allclose(found["distance"], distance) and (distance.reshape(-1, 5) <= 1.1 * true + 1e-12).all()
    assert (found["past_default"] == found["past_application_id"] % 2).all()
    assert similar.similar_cases(table(cases, 10_000), table(past[:3], 0)).count() == 3 * len(cases)
    assert similar.similar_cases(table(cases, 10_000), table(past, 0).limit(0)).count() == 0


@pytest.mark.parametrize("name", ["comparable_past_cases", "intake_portfolio_job", "intake_file_reconciliation", "grow_risk_statistics"])
def test_jobs_run_on_odd_tables(spark, name):
    assert getattr(jobs, name)(spark, os.path.join(data_dir(), "odd")).count() > 0


def test_intake_job_scores_like_the_enrichment(spark, small_dir):
    rows = jobs.intake_portfolio_job(spark, small_dir)
    valid = jobs.csv_intake_validation(spark, small_dir).drop("line_number")
    expected = enrich_loans(valid, CONSERVATIVE_POLICY, weights=[("CreditScore", -0.3), ("InterestRate", 0.2), ("DTIRatio", 0.25)])
    assert_same_rows(rows.toPandas(), expected.toPandas())
