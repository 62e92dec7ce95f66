"""Approval decision, confidence and routing recommendation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..policy import (
    APPROVE,
    DEFAULT_POLICY,
    HIGH,
    LOW,
    MANUAL_REVIEW,
    MANUAL_REVIEW_CONFIDENCE,
    MEDIUM,
    MEDIUM_CONFIDENCE,
    RECOMMENDATIONS,
    REJECT,
    Policy,
)


def _c(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def decision_expr(score: Column, approve, reject) -> Column:
    a, r = _c(approve), _c(reject)
    return F.when(score <= a, F.lit(APPROVE)).when(score >= r, F.lit(REJECT)).otherwise(F.lit(MANUAL_REVIEW))


def confidence_expr(score: Column, approve, reject) -> Column:
    """Unrounded confidence, computed in doubles exactly as the rule states it."""
    a, r = _c(approve), _c(reject)
    one = F.lit(1.0)
    return (
        F.when(score <= a, one - score / a)
        .when(score >= r, one - (one - score) / (one - r))
        .otherwise(F.lit(MANUAL_REVIEW_CONFIDENCE))
    )


def level_expr(confidence: Column, min_confidence) -> Column:
    m = _c(min_confidence)
    return F.when(confidence >= m, F.lit(HIGH)).when(confidence >= F.lit(MEDIUM_CONFIDENCE), F.lit(MEDIUM)).otherwise(F.lit(LOW))


def recommendation_expr(decision: Column, level: Column) -> Column:
    return (
        F.when((decision == APPROVE) & (level == HIGH), F.lit(RECOMMENDATIONS["auto_approve"]))
        .when((decision == REJECT) & (level == HIGH), F.lit(RECOMMENDATIONS["auto_reject"]))
        .when(decision == MANUAL_REVIEW, F.lit(RECOMMENDATIONS["manual"]))
        .when(level == LOW, F.lit(RECOMMENDATIONS["low_confidence"]))
        .otherwise(F.lit(RECOMMENDATIONS["medium_confidence"]))
    )


def approval_decision(df: DataFrame, policy: Policy = DEFAULT_POLICY, score: str = "risk_score") -> DataFrame:
    """Add approval_decision, confidence_score (3 decimals) and confidence_level."""
    s = F.col(score)
    c = confidence_expr(s, policy.approve_threshold, policy.reject_threshold)
    return df.withColumn("_conf", c).withColumns(
        {
            "approval_decision": decision_expr(s, policy.approve_threshold, policy.reject_threshold),
            "confidence_score": F.round(F.col("_conf"), 3),
            "confidence_level": level_expr(F.col("_conf"), policy.min_confidence),
        }
    ).drop("_conf")


def recommendation(df: DataFrame) -> DataFrame:
    return df.withColumn("recommendation", recommendation_expr(F.col("approval_decision"), F.col("confidence_level")))


def decide(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return recommendation(approval_decision(df, policy))
