"""Portfolio reports over enriched applications.

Each report is one aggregation whose partial (map-side) step collapses the rows
before the shuffle; the number of output groups is small and fixed by the
labels, so skew in a group only lengthens the partial step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import count_where, percent
from ..policy import APPROVE, DEFAULT_POLICY, HIGH, MANUAL_REVIEW, REJECT, Policy
from ..schema import SUMMARY_MEASURES
from .policies import CUTS, cut_points

SEGMENT_LEVELS = ("risk_category", "age_group", "income_bracket")


def _segment_aggs(df: DataFrame, label: str = "Default") -> list:
    measures = [m for m in SUMMARY_MEASURES if m in df.columns]
    aggs = [F.count(F.lit(1)).alias("total_count"), F.sum(F.col(label)).cast("long").alias("default_count")]
    aggs += [F.avg(F.col(m).cast("double")).alias(f"{m}_mean") for m in measures]
    aggs += [F.stddev_samp(F.col(m).cast("double")).alias(f"{m}_stddev") for m in measures]
    aggs += [F.min(m).alias(f"{m}_min") for m in measures]
    aggs += [F.max(m).alias(f"{m}_max") for m in measures]
    return aggs


def _with_default_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("default_rate", F.round(F.col("default_count") / F.col("total_count"), 4))


def segment_summary(df: DataFrame, keys: Sequence[str], label: str = "Default") -> DataFrame:
    """Per group: count, defaults, mean/stddev/min/max of every measure, default rate."""
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"unknown grouping columns: {missing}")
    return _with_default_rate(df.groupBy(*keys).agg(*_segment_aggs(df, label)))


def segment_summary_levels(df: DataFrame, levels: Sequence[str] = SEGMENT_LEVELS, label: str = "Default") -> DataFrame:
    """Every level's segment summary from one grouping-sets aggregation.

    Output: ``level``, ``group_value`` (the key as text), then the summary
    columns.  One scan serves all levels.
    """
    missing = [k for k in levels if k not in df.columns]
    if missing:
        raise ValueError(f"unknown grouping columns: {missing}")
    keyed = df.withColumns({f"_lvl_{i}": F.col(k).cast("string") for i, k in enumerate(levels)})
    cols = [f"_lvl_{i}" for i in range(len(levels))]
    agg = keyed.groupingSets([[c] for c in cols], *cols).agg(F.grouping_id().alias("_gid"), *_segment_aggs(df, label))
    n = len(levels)
    level = None
    value = None
    for i, name in enumerate(levels):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        cond = F.col("_gid") == gid
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
        value = F.when(cond, F.col(cols[i])) if value is None else value.when(cond, F.col(cols[i]))
    out = _with_default_rate(agg.withColumns({"level": level, "group_value": value}))
    return out.select("level", "group_value", *[c for c in out.columns if c not in ("level", "group_value", "_gid", *cols)])


def approval_summary(df: DataFrame, keys: Sequence[str] = ("risk_category",)) -> DataFrame:
    """Per group: decision counts and rates, HIGH-confidence share, mean score and confidence."""
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_count"),
        count_where(F.col("approval_decision") == APPROVE).alias("approved_count"),
        count_where(F.col("approval_decision") == REJECT).alias("rejected_count"),
        count_where(F.col("approval_decision") == MANUAL_REVIEW).alias("manual_review_count"),
        count_where(F.col("confidence_level") == HIGH).alias("high_confidence_count"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.avg("confidence_score").alias("avg_confidence_score"),
    )
    t = F.col("total_count")
    return agg.withColumns(
        {
            "approval_rate": percent(F.col("approved_count"), t),
            "rejection_rate": percent(F.col("rejected_count"), t),
            "manual_review_rate": percent(F.col("manual_review_count"), t),
            "high_confidence_rate": percent(F.col("high_confidence_count"), t),
        }
    )


def approval_statistics(df: DataFrame) -> DataFrame:
    """One row of portfolio KPIs; an empty input gives 0 rates and 100 automatic."""
    agg = df.agg(
        F.count(F.lit(1)).alias("total_applications"),
        count_where(F.col("approval_decision") == APPROVE).alias("_a"),
        count_where(F.col("approval_decision") == MANUAL_REVIEW).alias("_m"),
        count_where(F.col("confidence_level") == HIGH).alias("_h"),
    )
    t = F.col("total_applications")
    manual = F.when(t == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.col("_m") / t)
    return agg.select(
        t.cast("long").alias("total_applications"),
        percent(F.col("_a"), t).alias("approval_rate"),
        percent(F.col("_m"), t).alias("manual_review_rate"),
        percent(F.col("_h"), t).alias("high_confidence_rate"),
        F.round(F.lit(100.0) - manual, 2).alias("auto_decision_rate"),
    )


def share_breakdown(df: DataFrame, key: str) -> DataFrame:
    """Count and percent share of each observed value of ``key``.

    The share's denominator is a window over the aggregated rows, whose number
    is the number of distinct labels.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(F.lit(0)))
    return counts.select(key, "count", F.round(F.lit(100.0) * F.col("count") / total, 2).alias("percent"))


def decision_breakdown(df: DataFrame) -> DataFrame:
    return share_breakdown(df, "approval_decision")


def confidence_breakdown(df: DataFrame) -> DataFrame:
    return share_breakdown(df, "confidence_level")


def risk_distribution(df: DataFrame) -> DataFrame:
    """Rows per risk category, largest first; ties by category (byte order)."""
    counts = df.groupBy("risk_category").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc("count"), F.col("risk_category"))
    return counts.select("risk_category", "count", F.row_number().over(w).cast("int").alias("position")).orderBy("position")


DECISION_SAMPLE_COLUMNS = (
    "application_id",
    "Age",
    "Income",
    "LoanAmount",
    "CreditScore",
    "risk_score",
    "approval_decision",
    "confidence_level",
    "recommendation",
)
AUTO_DECISION_COLUMNS = ("application_id", "Age", "Income", "CreditScore", "risk_score", "approval_decision", "confidence_score")


def decision_sample(df: DataFrame, n: int = 10, order_by: str = "application_id") -> DataFrame:
    """The ``n`` rows first in ``order_by`` order: a repeatable review sample (a top-k)."""
    return df.orderBy(order_by).limit(n).select(*DECISION_SAMPLE_COLUMNS).orderBy(order_by)


def auto_decisions(df: DataFrame, n: int = 5, order_by: str = "application_id", policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The first ``n`` HIGH-confidence approvals and rejections under ``policy``, for audit (a top-k).

    ``policy`` is the one that decided the rows.  Its cut points select them by score alone, so the
    other decision columns are computed for the result only.
    """
    cuts = dict(zip(CUTS, cut_points(asdict(policy))))
    score = F.col("risk_score")
    auto = df.where((score <= cuts["sure_approve"]) | (score > max(cuts["below_sure_reject"], policy.approve_threshold)))
    return auto.orderBy(order_by).limit(n).select(*AUTO_DECISION_COLUMNS).orderBy(order_by)
