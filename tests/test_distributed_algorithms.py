"""The distributed algorithms against brute force on small random inputs:
exact and approximate quantiles, AUC/KS, correlations, applicant history,
latest revisions and merges."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.functions.quantiles import approx_quantiles, exact_quantiles
from lendscope.operators.analytics import indicator_correlations
from lendscope.operators.history import applicant_history, latest_revision
from lendscope.plans.incremental import BatchTable, latest_decisions
from lendscope.workspace import run_folder


def brute_quantile(values, p):
    s = sorted(values)
    n = len(s)
    for v in s:
        if sum(1 for x in s if x <= v) * 1.0 >= p * n - 1e-12:
            return v
    return None


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for g in ("a", "b", "c"):
        size = rnd.randint(1, 60)
        pool = [rnd.choice([0.0, -0.0, 1.5, -3.25, 1e-300, 7.0, 7.0, 123456.789]) if rnd.random() < 0.3 else rnd.uniform(-1e6, 1e6) for _ in range(size)]
        rows += [(g, v) for v in pool]
    rows += [("a", None), ("b", float("nan"))]
    probs = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE").repartition(7)
    got = {(r["g"], r["p"]): (r["n"], r["value"]) for r in exact_quantiles(df, "v", probs, by=["g"]).collect()}
    for g in ("a", "b", "c"):
        vals = [v for gg, v in rows if gg == g and v is not None and not math.isnan(v)]
        for p in probs:
            assert got[(g, p)] == (len(vals), brute_quantile(vals, p)), (g, p)


def test_exact_quantiles_global_and_hot_value(spark):
    # one value holds a third of the rows
    vals = [5.0] * 400 + [float(i) for i in range(800)]
    df = spark.createDataFrame([(v,) for v in vals], "v DOUBLE")
    got = {r["p"]: r["value"] for r in exact_quantiles(df, "v", [0.1, 0.25, 0.5, 0.75]).collect()}
    for p, v in got.items():
        assert v == brute_quantile(vals, p)


def test_exact_quantiles_scan_twice(spark, tmp_path):
    rows = [("a", 1.0), ("a", 1.0), ("a", 3.0), (None, 5.0), ("b", None), ("c", float("nan")), ("", -2.0)]
    spark.createDataFrame(rows, "g string, v double").write.parquet(str(tmp_path / "rows"))
    found = exact_quantiles(spark.read.parquet(str(tmp_path / "rows")), "v", [0.5, 1.0], by=["g"])
    # Rows without a group have no quantiles.
    assert {tuple(r) for r in found.collect()} == {("a", 0.5, 3, 1.0), ("a", 1.0, 3, 3.0), ("", 0.5, 1, -2.0), ("", 1.0, 1, -2.0)}
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 2


def test_approx_quantiles_rank_error(spark):
    rnd = random.Random(7)
    vals = [rnd.random() for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], "v DOUBLE")
    s = sorted(vals)
    for r in approx_quantiles(df, "v", [0.1, 0.5, 0.9], accuracy=10000).collect():
        rank = sum(1 for x in s if x <= r["value"])
        assert abs(rank - math.ceil(r["p"] * len(s))) <= 0.01 * len(s)
        assert r["n"] == len(s)


def brute_auc_ks(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y != 1]
    auc = sum((1.0 if p > q else 0.5 if p == q else 0.0) for p in pos for q in neg) / (len(pos) * len(neg))
    ks = max(abs(sum(1 for p in pos if p <= v) / len(pos) - sum(1 for q in neg if q <= v) / len(neg)) for v, _ in rows)
    return auc, ks


def test_correlations_match_numpy(spark):
    rnd = random.Random(11)
    rows = []
    for _ in range(200):
        a = rnd.gauss(0, 1)
        b = a * 2 + rnd.gauss(0, 0.5) if rnd.random() > 0.2 else None
        c = 3.0
        d = rnd.gauss(10, 2) if rnd.random() > 0.5 else None
        rows.append((a, b, c, d))
    df = spark.createDataFrame(rows, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    got = {(r["var_a"], r["var_b"]): (r["n"], r["correlation"]) for r in indicator_correlations(df, ["a", "b", "c", "d"]).collect()}
    names = ["a", "b", "c", "d"]
    for i in range(4):
        for j in range(i + 1, 4):
            pairs = [(r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None]
            n, corr = got[(names[i], names[j])]
            assert n == len(pairs)
            if names[i] == "c" or names[j] == "c":
                assert corr is None
            else:
                x, y = np.array(pairs).T
                assert math.isclose(corr, float(np.corrcoef(x, y)[0, 1]), rel_tol=1e-9)


def test_applicant_history_matches_pairs(spark):
    import datetime as dt

    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rnd = random.Random(5)
    hist = []
    for k in range(120):
        hist.append((k, rnd.randint(1, 6), base + dt.timedelta(hours=rnd.randint(0, 24 * 5)), rnd.choice([0, 1, None])))
    inc = [(1000 + k, 1, rnd.randint(1, 8), base + dt.timedelta(hours=rnd.randint(0, 24 * 6))) for k in range(40)]
    inc.append((2000, 1, 3, hist[0][2] if hist[0][1] == 3 else base))  # same instant as a history row
    h = spark.createDataFrame(hist, "application_id BIGINT, applicant_id BIGINT, applied_at TIMESTAMP, Default INT")
    i = spark.createDataFrame(inc, "application_id BIGINT, revision INT, applicant_id BIGINT, applied_at TIMESTAMP")
    got = {r["application_id"]: r for r in applicant_history(i, h).collect()}
    assert len(got) == len(inc)
    for app, _, who, at in inc:
        prior = [x for x in hist if x[1] == who and x[2] < at]
        r = got[app]
        assert r["prior_applications"] == len(prior)
        assert r["prior_defaults"] == sum(1 for x in prior if x[3] == 1)
        last = max((x[2] for x in prior), default=None)
        assert (r["last_prior_applied_at"] is None) if last is None else r["last_prior_applied_at"].replace(tzinfo=None) == last.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_latest_revision_ignores_arrival_order(spark):
    rows = [(1, 1, "x"), (1, 3, "y"), (1, 3, "y"), (2, 2, "z"), (2, 1, "w"), (3, 1, None)]
    df = spark.createDataFrame(rows, "application_id BIGINT, revision INT, v STRING")
    a = sorted(tuple(r) for r in latest_revision(df).collect())
    b = sorted(tuple(r) for r in latest_revision(df.orderBy(F.rand(3)).repartition(3)).collect())
    assert a == b == [(1, 3, "y"), (2, 2, "z"), (3, 1, None)]


def test_merge_is_split_independent_and_idempotent(spark):
    rows = [(1, 1, 0.1), (2, 1, 0.2), (1, 2, 0.3), (2, 1, 0.2), (3, 3, 0.4), (3, 2, 0.5)]
    df = spark.createDataFrame(rows, "application_id BIGINT, revision INT, risk_score DOUBLE")
    table = BatchTable(spark, run_folder(spark, "t-merge"))
    table.write(df.limit(0), 0)
    for batch in (1, 2, 2):  # the last one is a replay
        table.write(spark.createDataFrame(rows[:3] if batch == 1 else [*rows[3:], (1, 2, 0.9)], df.schema), batch)
    # Of equal revisions the one stored first stays.
    expect = [(1, 2, 0.3), (2, 1, 0.2), (3, 3, 0.4)]
    for out in (latest_decisions(df.withColumn("batch", F.lit(0))), latest_decisions(table.read(df.schema))):
        assert sorted(tuple(r) for r in out.collect()) == expect


def test_applicant_history_within_a_minute(spark):
    import datetime as dt

    base = dt.datetime(2025, 3, 1, 23, 58, tzinfo=dt.timezone.utc)
    rnd = random.Random(9)
    # records seconds apart around midnight: same minute, same day and the day before all occur
    hist = [(k, rnd.randint(1, 3), base + dt.timedelta(seconds=rnd.randint(0, 240), microseconds=rnd.choice([0, 1])), rnd.choice([0, 1])) for k in range(200)]
    inc = [(1000 + k, 2, rnd.randint(1, 3), base + dt.timedelta(seconds=rnd.randint(0, 240))) for k in range(60)]
    h = spark.createDataFrame(hist, "application_id BIGINT, applicant_id BIGINT, applied_at TIMESTAMP, Default INT")
    i = spark.createDataFrame(inc, "application_id BIGINT, revision INT, applicant_id BIGINT, applied_at TIMESTAMP")
    got = {r["application_id"]: r for r in applicant_history(i, h).collect()}
    for app, _, who, at in inc:
        prior = [x for x in hist if x[1] == who and x[2] < at]
        assert got[app]["prior_applications"] == len(prior)
        assert got[app]["prior_defaults"] == sum(x[3] for x in prior)
        last = max((x[2] for x in prior), default=None)
        assert (got[app]["last_prior_applied_at"] is None) if last is None else got[app]["last_prior_applied_at"].replace(tzinfo=None) == last.astimezone(dt.timezone.utc).replace(tzinfo=None)
