"""Past decisions as they would have been made then.

What was known at the start of a month is the rows received before it.  Their bounds are running
minima and maxima over one small row per month, so nothing received later can move them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import utc_day
from ..policy import DEFAULT_POLICY, HIGH, SCORE_FEATURES, Policy
from .decisions import confidence_expr, decision_expr, level_expr
from .policies import valid_policies
from .scoring import risk_score_expr
from .statistics import stat_col, with_derived


def month_of(instant: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_day(instant), "month")


def bounds_known_before(clean: DataFrame) -> DataFrame:
    """Per month of application or receipt, the feature bounds of all rows received before it."""
    values = [stat(F.col(f).cast("double")).alias(stat_col(name, f)) for f in SCORE_FEATURES for name, stat in (("min", F.min), ("max", F.max))]
    received = clean.groupBy(month_of(F.col("received_at")).alias("month")).agg(*values)
    months = clean.select(month_of(F.col("applied_at")).alias("month")).distinct().join(received, "month", "full")
    # One row per month, however many applications there are.
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    running = [getattr(F, name)(stat_col(name, f)).over(before).alias(stat_col(name, f)) for f in SCORE_FEATURES for name in ("min", "max")]
    return with_derived(months.where("month is not null").select("month", *running))


def policies_by_month(months: DataFrame, policies: DataFrame, name: str) -> DataFrame:
    """Per month, the versions of policy ``name`` in force during it, in order of their start."""
    rows = valid_policies(policies).where(F.col("policy_name") == name).join(policies.select("policy_id", "effective_from"), "policy_id")
    versions = rows.agg(F.sort_array(F.collect_list(F.struct("effective_from", "version", "policy_id", "approve_threshold", "reject_threshold", "min_confidence"))).alias("all"))
    start = F.to_timestamp(F.concat(F.col("month").cast("string"), F.lit("T00:00:00Z")))
    end = F.to_timestamp(F.concat(F.add_months("month", 1).cast("string"), F.lit("T00:00:00Z")))
    # The right side is one row, of one policy's versions.
    spread = months.select("month").crossJoin(F.broadcast(versions)).withColumns({
        "old": F.filter("all", lambda p: p["effective_from"] <= start),
        "new": F.filter("all", lambda p: (p["effective_from"] > start) & (p["effective_from"] < end)),
    })
    return spread.select("month", F.concat(F.slice("old", F.greatest(F.size("old"), F.lit(1)), 1), "new").alias("versions"))


def replay_past_decisions(clean: DataFrame, policies: DataFrame, name: str = "standard", otherwise: Policy = DEFAULT_POLICY) -> DataFrame:
    """Decide each month's applications with the bounds and policy of that time.

    An application is decided by the valid version of policy ``name`` that took effect last before
    it was made (of equal starts the higher version, then the higher id), or by ``otherwise``.
    Returns month, policy_id, approval_decision, applications, high_confidence, defaults and
    default_rate.  An empty history gives no rows.
    """
    bounds = bounds_known_before(clean)
    known = bounds.join(policies_by_month(bounds, policies, name), "month")
    # One row per month: small enough to send everywhere.
    rows = clean.withColumn("month", month_of(F.col("applied_at"))).join(F.broadcast(known), "month")
    policy = F.try_element_at(F.filter("versions", lambda p: p["effective_from"] <= F.col("applied_at")), F.lit(-1))
    decided = rows.select("month", "Default", risk_score_expr().alias("score"), policy.alias("policy"))
    approve, reject, least = (F.coalesce(F.col(f"policy.{c}"), F.lit(getattr(otherwise, c))) for c in ("approve_threshold", "reject_threshold", "min_confidence"))
    score = F.col("score")
    level = level_expr(confidence_expr(score, approve, reject), least)
    groups = decided.groupBy("month", F.col("policy.policy_id").alias("policy_id"), decision_expr(score, approve, reject).alias("approval_decision"))
    counts = groups.agg(F.count("*").alias("applications"), F.count_if(level == HIGH).alias("high_confidence"), F.count_if(F.col("Default") == 1).alias("defaults"))
    return counts.withColumn("default_rate", F.round(F.col("defaults") / F.col("applications"), 4))
