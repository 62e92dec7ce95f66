"""Default probabilities by score, and portfolios under stress, against plain computations."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.operators import calibration
from lendscope.plans import jobs


def isotonic(pairs):
    """The best rising fit by its min-max formula: at i, the highest over starts of the lowest mean to an end."""
    scores = sorted({s for s, _ in pairs})
    n, bad = ([sum(f(y) for s, y in pairs if s == x) for x in scores] for f in (lambda y: 1, lambda y: y))
    mean = lambda a, b: sum(bad[a : b + 1]) / sum(n[a : b + 1])
    return {x: max(min(mean(a, b) for b in range(i, len(scores))) for a in range(i + 1)) for i, x in enumerate(scores)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_steps_are_the_best_rising_fit(spark, seed):
    random.seed(seed)
    pairs = [(random.randint(0, 40) / 40, int(random.random() < 0.4)) for _ in range(120)]
    steps = calibration.score_calibration(spark.createDataFrame([*pairs, (None, 1)], "risk_score double, Default int")).collect()
    rates = [s["default_probability"] for s in steps]
    assert [s["step"] for s in steps] == list(range(1, len(steps) + 1)) and all(a < b for a, b in zip(rates, rates[1:]))
    assert sum(s["applications"] for s in steps) == 120 and sum(s["defaults"] for s in steps) == sum(y for _, y in pairs)
    for score, probability in isotonic(pairs).items():
        assert [s["default_probability"] for s in steps if s["lower_score"] <= score <= s["upper_score"]] == [pytest.approx(probability)]


def test_no_scores_give_no_steps(spark):
    scored = spark.createDataFrame([(None, 1)], "risk_score double, Default int")
    steps = calibration.score_calibration(scored)
    assert steps.count() == 0
    assert calibration.with_default_probability(scored, steps).first()["default_probability"] is None


def test_probability_of_a_new_score(spark):
    lows = [0.2, 0.2004, 0.2005, 0.7, 1.0]
    steps = spark.createDataFrame([(low, i / 10) for i, low in enumerate(lows)], "lower_score double, default_probability double")
    scores = [0.0, 0.1999, 0.2, 0.20045, 0.2005, 0.5, 0.69999, 0.7, 0.99, 1.0, None]
    found = calibration.with_default_probability(spark.createDataFrame([(s,) for s in scores], "risk_score double"), steps).collect()
    expected = {s: None if s is None else max(np.searchsorted(lows, s, side="right") - 1, 0) / 10 for s in scores}
    assert {r["risk_score"]: r["default_probability"] for r in found} == expected


def test_stressed_portfolio(spark, small_dir):
    clean = jobs.clean_loans(spark, small_dir)
    rows = jobs.stress_test_portfolio(spark, small_dir).toPandas()
    order = {"Low": 0, "Medium": 1, "High": 2}
    assert (rows["category_before"].map(order) <= rows["category_after"].map(order)).all()
    totals = clean.agg(F.count("*"), F.sum("LoanAmount"), F.sum("Default")).first()
    for _, part in rows.groupby("scenario"):
        assert part["applications"].sum() == totals[0] and part["amount"].sum() == pytest.approx(totals[1])
        assert part["expected_defaults_before"].sum() == pytest.approx(totals[2])
        assert part["expected_defaults_after"].sum() >= part["expected_defaults_before"].sum()
    assert set(rows["scenario"]) == {"rates_up", "income_down", "scores_down", "severe"}

    # One scenario again, row by row in numpy.
    frame = clean.select("Income", "LoanAmount", "CreditScore", "InterestRate", "DTIRatio").toPandas().astype(float)
    low, high = frame.min(), frame.max()
    weights = {"Income": -0.1, "LoanAmount": 0.15, "CreditScore": -0.3, "InterestRate": 0.2, "DTIRatio": 0.25}
    score = lambda f: sum((f[c] - low[c]) / (high[c] - low[c]) * w for c, w in weights.items()).add(0.5).clip(0, 1)
    after = score(frame.assign(CreditScore=frame["CreditScore"] - 50))
    scores_down = rows[rows["scenario"] == "scores_down"]
    assert scores_down["approved_before"].sum() == (score(frame) <= 0.3).sum() and scores_down["approved_after"].sum() == (after <= 0.3).sum()
    assert scores_down.loc[scores_down["category_after"] == "High", "applications"].sum() == (~(after <= 0.6)).sum()


def test_own_scenarios(spark, small_dir):
    clean = jobs.clean_loans(spark, small_dir)
    calm = calibration.stress_test(clean, {"calm": {}}).collect()
    assert all(r["category_before"] == r["category_after"] and r["approved_before"] == r["approved_after"] for r in calm)
    assert calibration.stress_test(clean.limit(0)).count() == 0
    with pytest.raises(ValueError):
        calibration.stress_test(clean, {"older": {"Age": lambda age: age + 10}})
