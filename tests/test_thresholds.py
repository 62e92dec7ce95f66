"""Tuned decision thresholds against a search through every score."""

from __future__ import annotations

import random

import pytest

from lendscope.operators.thresholds import tune_thresholds

ROWS = "risk_score double, Default int"


def searched(past, later, most, least):
    scores = sorted({s for s, _ in past})
    rate = lambda rows: sum(y for _, y in rows) / len(rows)
    low = max((t for t in scores if rate([p for p in past if p[0] <= t]) <= most), default=None)
    high = min((t for t in scores if (low is None or t > low) and rate([p for p in past if p[0] >= t]) >= least), default=None)
    approved = [y for s, y in later if low is not None and s <= low]
    rejected = [y for s, y in later if high is not None and s >= high]
    return (most, least, low, high, len(approved), sum(approved), len(rejected), sum(rejected), len(later) - len(approved) - len(rejected))


@pytest.mark.parametrize("seed", [1, 2])
def test_thresholds_match_a_full_search(spark, seed):
    random.seed(seed)
    draw = lambda n: [(s, int(random.random() < s * s)) for s in (random.randint(0, 60) / 60 for _ in range(n))]
    past, later = draw(300), draw(100)
    pairs = [(a, r) for a in (-1.0, 0.0, 0.03, 0.1, 0.2, 1.0) for r in (0.0, 0.4, 0.7, 0.9, 2.0)]
    found = tune_thresholds(spark.createDataFrame([*past, (None, 1)], ROWS), spark.createDataFrame([*later, (None, 0)], ROWS), pairs)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == [searched(past, later, a, r) for a, r in sorted(pairs)]


def test_nothing_to_learn_from(spark):
    none, later = spark.createDataFrame([], ROWS), spark.createDataFrame([(0.1, 0), (0.9, 1)], ROWS)
    assert [tuple(r) for r in tune_thresholds(none, later, [(0.1, 0.5)]).collect()] == [(0.1, 0.5, None, None, 0, 0, 0, 0, 2)]
    assert [tuple(r)[4:] for r in tune_thresholds(later, none, [(0.1, 0.5)]).collect()] == [(0, 0, 0, 0, 0)]
