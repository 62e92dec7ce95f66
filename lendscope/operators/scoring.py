"""Batch-relative risk score: min-max scaled features, weighted, offset, clamped."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..policy import DEFAULT_POLICY, SCORE_OFFSET, SCORE_WEIGHTS, Policy
from .statistics import attach, detach, fit_risk_statistics, moments_wide, stat_col


def usable(feature: str) -> Column:
    """True when the attached bounds of ``feature`` are known and differ."""
    return F.col(stat_col("usable", feature))


def scaled_expr(feature: str, change: Callable[[Column], Column] = lambda x: x) -> Column:
    """(x - min) / (max - min) against the attached statistics; NULL if unusable."""
    lo, span = F.col(stat_col("min", feature)), F.col(stat_col("span", feature))
    x = change(F.col(feature)).cast("double")
    return F.when(usable(feature), (x - lo) / span)


def risk_score_expr(weights: Sequence[tuple[str, float]] = SCORE_WEIGHTS, changed: Mapping[str, Callable[[Column], Column]] | None = None) -> Column:
    """Weighted sum of scaled features in the given order, plus 0.5, clamped to [0, 1].

    A feature that is constant or all NULL adds nothing; a NULL value of a
    usable feature makes the score NULL.  ``changed`` features enter with the
    value its function makes of theirs.
    """
    changed = changed or {}
    total = F.lit(0.0)
    for feature, weight in weights:
        total = total + F.when(usable(feature), scaled_expr(feature, changed.get(feature, lambda x: x)) * F.lit(float(weight))).otherwise(F.lit(0.0))
    raw = total + F.lit(SCORE_OFFSET)
    return F.when(raw > 1.0, F.lit(1.0)).when(raw < 0.0, F.lit(0.0)).otherwise(raw)


def risk_category_expr(score: Column, low_risk, medium_risk) -> Column:
    """Low up to and including ``low_risk``, Medium up to ``medium_risk``, else High (NULL too)."""
    low = low_risk if isinstance(low_risk, Column) else F.lit(float(low_risk))
    med = medium_risk if isinstance(medium_risk, Column) else F.lit(float(medium_risk))
    return F.when(score <= low, F.lit("Low")).when(score <= med, F.lit("Medium")).otherwise(F.lit("High"))


def minmax_scale(df: DataFrame, stats: DataFrame | None = None, weights=SCORE_WEIGHTS) -> DataFrame:
    """Add ``<feature>_scaled`` for each weighted feature (bounds fitted on ``df`` unless given)."""
    stats = stats if stats is not None else moments_wide(df)
    with_stats = attach(df, stats)
    return detach(with_stats.withColumns({f"{f}_scaled": scaled_expr(f) for f, _ in weights if f in df.columns}))


def risk_score(df: DataFrame, stats: DataFrame | None = None, weights=SCORE_WEIGHTS) -> DataFrame:
    """Add ``risk_score``; bounds are fitted on ``df`` itself unless ``stats`` is given."""
    stats = stats if stats is not None else moments_wide(df)
    present = [(f, w) for f, w in weights if f in df.columns]
    return detach(attach(df, stats).withColumn("risk_score", risk_score_expr(present)))


def risk_category(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return df.withColumn("risk_category", risk_category_expr(F.col("risk_score"), policy.low_risk, policy.medium_risk))


def fit_and_score(df: DataFrame) -> DataFrame:
    """Score with statistics fitted on the same rows (the batch-relative score)."""
    return risk_score(df, fit_risk_statistics(df))
