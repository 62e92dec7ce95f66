"""Default probabilities behind risk scores, and how shocks would move a portfolio.

The probability of a score is the step function that never falls as the score rises and lies closest
to the observed outcomes (isotonic regression).  Neighbouring scores are pooled while a lower one has
the higher default rate.  Pools may be formed in any order, so each task first pools a range of scores,
and only the steps that are left, about the cube root of the rows, meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..policy import APPROVE, DEFAULT_POLICY, SCORE_WEIGHTS, Policy
from .decisions import decision_expr
from .scoring import risk_category_expr, risk_score_expr
from .statistics import attach, moments_wide

STEPS = "lower_score double, upper_score double, applications long, defaults long"
# Scores from 0 to 1 are looked up in this many equal cells.
CELLS = 1000


def pool_steps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pool steps, given by rising score, until their default rates rise strictly.

    Rates are compared as products of whole numbers, so ties are exact.
    """
    steps: list[tuple] = []
    for frame in frames:
        for low, high, n, bad in zip(*(frame[c].tolist() for c in frame.columns)):
            while steps and steps[-1][3] * n >= bad * steps[-1][2]:
                before = steps.pop()
                low, n, bad = before[0], n + before[2], bad + before[3]
            steps.append((low, high, n, bad))
    yield pd.DataFrame(steps, columns=["lower_score", "upper_score", "applications", "defaults"])


def score_calibration(scored: DataFrame, score: str = "risk_score", label: str = "Default") -> DataFrame:
    """One row per step: step, lower_score, upper_score, applications, defaults, default_probability.

    Rows without a score are left out; without any score there are no steps.
    """
    value = F.col(score)
    counts = scored.where(value.isNotNull()).groupBy(value.alias("lower_score")).agg(F.count("*").alias("applications"), F.sum(F.col(label).cast("long")).alias("defaults"))
    each = counts.select("lower_score", F.col("lower_score").alias("upper_score"), "applications", F.coalesce("defaults", F.lit(0)).alias("defaults"))
    by_range = each.repartitionByRange("lower_score").sortWithinPartitions("lower_score").mapInPandas(pool_steps, STEPS)
    steps = by_range.repartition(1).sortWithinPartitions("lower_score").mapInPandas(pool_steps, STEPS)
    number = F.row_number().over(Window.orderBy("lower_score"))
    return steps.select(number.alias("step"), "*", (F.col("defaults") / F.col("applications")).alias("default_probability"))


def _cell(score: Column) -> Column:
    # greatest() and least() skip NULLs.
    return F.when(score.isNotNull(), F.floor(F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0)) * CELLS).cast("int"))


def with_default_probability(df: DataFrame, steps: DataFrame, score: str = "risk_score", name: str = "default_probability") -> DataFrame:
    """Add the probability of the last step that starts at or below the score, or else of the first step.

    It is NULL where the score is, or where there are no steps.
    """
    order = Window.orderBy("lower_score")
    first = F.when(F.row_number().over(order) == 1, 0).otherwise(_cell(F.col("lower_score")))
    spans = steps.select("lower_score", "default_probability", first.alias("_from"), F.coalesce(_cell(F.lead("lower_score").over(order)), F.lit(CELLS)).alias("_to"))
    cells = spans.select(F.explode(F.sequence("_from", "_to")).alias("_cell"), F.struct("lower_score", "default_probability").alias("_step"))
    # At most CELLS + 1 rows, which hold each step once or a few times.
    lookup = F.broadcast(cells.groupBy("_cell").agg(F.sort_array(F.collect_list("_step")).alias("_steps")))
    last = F.try_element_at(F.filter("_steps", lambda s: s["lower_score"] <= F.col(score)), F.lit(-1))
    found = F.coalesce(last, F.try_element_at("_steps", F.lit(1)))["default_probability"]
    return df.withColumn("_cell", _cell(F.col(score))).join(lookup, "_cell", "left").withColumn(name, found).drop("_cell", "_steps")


Shock = Mapping[str, Callable[[Column], Column]]

RATES_UP: Shock = {"InterestRate": lambda rate: rate + 3}
INCOME_DOWN: Shock = {"Income": lambda income: income * 0.8, "DTIRatio": lambda ratio: ratio / 0.8}
SCORES_DOWN: Shock = {"CreditScore": lambda score: score - 50}
SCENARIOS: Mapping[str, Shock] = {
    "rates_up": RATES_UP,
    "income_down": INCOME_DOWN,
    "scores_down": SCORES_DOWN,
    "severe": {**RATES_UP, **INCOME_DOWN, **SCORES_DOWN},
}


def stress_test(clean: DataFrame, scenarios: Mapping[str, Shock] = SCENARIOS, policy: Policy = DEFAULT_POLICY, label: str = "Default") -> DataFrame:
    """How each scenario moves cleaned applications between risk categories.

    A scenario names the columns it changes and how.  Scores before and after use the bounds of the
    unchanged rows.  Expected defaults add up the calibrated default probabilities of the scores;
    rows without a score count with the default rate of all such rows.  One row per scenario and
    pair of categories that occurs.  ``clean`` is read several times, so pass a stored table.
    """
    features = [f for f, _ in SCORE_WEIGHTS]
    known = attach(clean.select(*features, label), moments_wide(clean))
    before = known.withColumn("before", risk_score_expr())
    shocked = []
    for name, shock in scenarios.items():
        unknown = set(shock) - set(features)
        if unknown:
            raise ValueError(f"scenario {name!r} changes columns that don't enter the score: {sorted(unknown)}")
        shocked.append((name, risk_score_expr(changed=shock)))
    after = F.explode(F.array(*(F.struct(F.lit(name).alias("scenario"), score.alias("after")) for name, score in shocked)))
    steps = score_calibration(before, "before", label)
    unscored = before.where("before is null").agg(F.avg(F.col(label)).alias("_unscored"))

    rows = with_default_probability(before.select("LoanAmount", "before", after.alias("_s")).select("LoanAmount", "before", "_s.*"), steps, "before", "p_before")
    # The rate of unscored rows is a single row.
    rows = with_default_probability(rows, steps, "after", "p_after").crossJoin(F.broadcast(unscored))
    category = lambda c: risk_category_expr(F.col(c), policy.low_risk, policy.medium_risk).alias(f"category_{c}")
    approved = lambda c: F.count_if(decision_expr(F.col(c), policy.approve_threshold, policy.reject_threshold) == APPROVE).alias(f"approved_{c}")
    expected = lambda c: F.sum(F.coalesce(f"p_{c}", "_unscored")).alias(f"expected_defaults_{c}")
    return rows.groupBy("scenario", category("before"), category("after")).agg(
        F.count("*").alias("applications"), F.sum("LoanAmount").alias("amount"), approved("before"), approved("after"), expected("before"), expected("after"))
