"""Following up on decisions: outlying values, reasons, exposure, expected defaults and drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import count_where, is_finite, utc_day
from ..functions.quantiles import exact_quantiles
from ..policy import APPROVE, MANUAL_REVIEW, REJECT, SCORE_WEIGHTS
from .analytics import score_band
from .outliers import iqr_flag, zscore_flag
from .scoring import scaled_expr, usable
from .statistics import attach, moments_wide, quartiles_wide, stat_col

NUMERIC_FEATURES = ("Age", "Income", "LoanAmount", "CreditScore", "MonthsEmployed", "NumCreditLines", "InterestRate", "LoanTerm", "DTIRatio")
OUTLIER_FLAGS = {"iqr": iqr_flag, "zscore": zscore_flag}
DECISIONS = (APPROVE, REJECT, MANUAL_REVIEW)
SEGMENT = ("risk_category", "channel")


def with_channel(df: DataFrame, brokers: DataFrame) -> DataFrame:
    """Add the broker's ``channel``: 'direct' without a broker, 'unknown' for one not in ``brokers``."""
    listed = brokers.select("broker_id", "channel", F.lit(True).alias("_listed"))
    channel = F.when(F.col("broker_id").isNull(), "direct").when(F.col("_listed").isNull(), "unknown").otherwise(F.col("channel"))
    return df.join(listed, "broker_id", "left").withColumn("channel", channel).drop("_listed")


def outlying_values(clean: DataFrame, features: Sequence[str] = NUMERIC_FEATURES, methods: Sequence[str] = tuple(OUTLIER_FLAGS)) -> DataFrame:
    """One row per application, column and method that flags the value.

    Any numeric column may be named.  NULL values are never flagged.
    """
    if unknown := set(methods) - set(OUTLIER_FLAGS):
        raise ValueError(f"unknown outlier methods {sorted(unknown)}; choose from {sorted(OUTLIER_FLAGS)}")
    # Both are global aggregates: one row each.
    stats = moments_wide(clean, features)
    if "iqr" in methods:
        stats = stats.crossJoin(quartiles_wide(clean, features))
    value = lambda f, m: F.struct(F.lit(f).alias("column_name"), F.lit(m).alias("method"), F.col(f).cast("double").alias("value"))
    flagged = F.array_compact(F.array(*[F.when(OUTLIER_FLAGS[m](f), value(f, m)) for f in features for m in methods]))
    rows = attach(clean.select("application_id", *features), stats)
    return rows.select("application_id", F.explode(flagged).alias("_v")).select("application_id", "_v.*")


def decision_reasons(decided: DataFrame, history: DataFrame) -> DataFrame:
    """The features that raised the score of each application that wasn't approved, strongest first.

    ``decided`` has the score features beside score and decision; ``history`` holds the cleaned rows
    that fix the bounds.  ``excess`` is a feature's part in the score less its mean part over the
    history.  A NULL score, which only a missing debt ratio causes, gives that one reason.
    """
    rows = attach(decided.where(F.col("approval_decision") != APPROVE), moments_wide(history, [f for f, _ in SCORE_WEIGHTS]))
    reasons = []
    for place, (feature, weight) in enumerate(SCORE_WEIGHTS):
        usual = (F.col(stat_col("mean", feature)) - F.col(stat_col("min", feature))) / F.col(stat_col("span", feature)) * F.lit(weight)
        excess = F.when(usable(feature), F.round(scaled_expr(feature) * F.lit(weight) - usual, 6))
        reasons.append(F.struct((-excess).alias("below"), F.lit(place).alias("place"), F.lit(feature).alias("feature"), excess.alias("excess")))
    raised = F.array_sort(F.filter(F.array(*reasons), lambda r: r["excess"] > 0))
    none = F.lit(None).cast("double")
    missing = F.array(F.struct(none.alias("below"), F.lit(0).alias("place"), F.lit("DTIRatio").alias("feature"), none.alias("excess")))
    listed = rows.select("application_id", "approval_decision", F.posexplode(F.when(F.col("risk_score").isNull(), missing).otherwise(raised)).alias("_p", "_r"))
    return listed.select("application_id", (F.col("_p") + 1).alias("position"), "approval_decision", F.col("_r.feature").alias("feature"), F.col("_r.excess").alias("excess"))


def applicant_exposure(open_applications: DataFrame, decided_applications: DataFrame) -> DataFrame:
    """Requested amounts per applicant over open and decided applications, each given once.

    An amount that is missing, not finite or not positive adds nothing, but its application counts.
    """
    amount = F.col("LoanAmount").cast("double")
    usable_amount = F.when(is_finite(amount) & (amount > 0), amount).otherwise(0.0)
    side = lambda df, is_open: df.select("applicant_id", usable_amount.alias("_amount"), F.lit(is_open).alias("_open"))
    rows = side(open_applications, True).unionByName(side(decided_applications, False))
    part = lambda is_open: F.sum(F.when(F.col("_open") == is_open, F.col("_amount")).otherwise(0.0))
    per_applicant = rows.groupBy("applicant_id").agg(
        F.count_if("_open").alias("open_applications"),
        part(True).alias("open_amount"),
        F.count_if(~F.col("_open")).alias("decided_applications"),
        part(False).alias("decided_amount"),
    ).withColumn("total_amount", F.col("open_amount") + F.col("decided_amount"))
    everyone = rows.agg(F.sum("_amount").alias("_all"))  # one row
    share = F.try_divide(F.col("total_amount"), F.col("_all"))
    return per_applicant.crossJoin(F.broadcast(everyone)).withColumn("share_of_total", share).drop("_all")


def expected_default_amount(decided: DataFrame, history: DataFrame, brokers: DataFrame, label: str = "Default") -> DataFrame:
    """Defaults and money at risk among new applications, per risk category and channel.

    Each new application gets the observed default rate of its score's band in the scored
    ``history``, or the rate of all rows where the band has none.
    """
    rate = F.try_divide(F.sum(label).cast("double"), F.count("*").cast("double"))
    # At most one row per band, and one for NULL scores.
    by_band = history.groupBy(score_band(F.col("risk_score")).alias("_band")).agg(rate.alias("_rate"))
    overall = history.agg(rate.alias("_overall"))
    rated = (
        with_channel(decided, brokers)
        .join(F.broadcast(by_band), score_band(F.col("risk_score")).eqNullSafe(F.col("_band")), "left")
        .crossJoin(F.broadcast(overall))
        .withColumn("_rate", F.coalesce("_rate", "_overall"))
    )
    return rated.groupBy(*SEGMENT).agg(
        F.count("*").alias("applications"),
        F.sum("LoanAmount").alias("requested_amount"),
        F.sum("_rate").alias("expected_defaults"),
        F.sum(F.col("_rate") * F.col("LoanAmount")).alias("expected_default_amount"),
    )


def broker_decision_drift(history: DataFrame, new: DataFrame, flag: int = 20, min_applications: int = 100) -> DataFrame:
    """Decision mix of each broker's new applications against its history.

    ``mix_shift`` is the share of applications that would have to change their decision to make both
    mixes equal.  The ``flag`` brokers with the largest shift are flagged, among those with at
    least ``min_applications`` on each side.
    """
    side = lambda df, name: df.where("broker_id is not null").select("broker_id", "approval_decision", F.lit(name).alias("_side"))
    rows = side(history, "history").unionByName(side(new, "new"))
    number = lambda name, decision=None: count_where((F.col("_side") == name) & (F.lit(True) if decision is None else F.col("approval_decision") == decision))
    counts = rows.groupBy("broker_id").agg(
        *(number(s).alias(f"{s}_count") for s in ("history", "new")),
        *(number(s, d).alias(f"_{s}_{d}") for s in ("history", "new") for d in DECISIONS),
    )
    share = lambda s, d: F.try_divide(F.col(f"_{s}_{d}").cast("double"), F.col(f"{s}_count").cast("double"))
    approved = lambda s: F.round(F.try_divide(100.0 * F.col(f"_{s}_{APPROVE}"), F.col(f"{s}_count").cast("double")), 2)
    shift = sum((F.abs(share("history", d) - share("new", d)) for d in DECISIONS), F.lit(0.0)) / 2
    drift = counts.select(
        "broker_id", "history_count", "new_count", approved("history").alias("history_approval_rate"), approved("new").alias("new_approval_rate"), F.round(shift, 6).alias("mix_shift")
    )
    enough = (F.least("history_count", "new_count") >= min_applications) & (F.col("mix_shift") > 0)
    most = drift.where(enough).orderBy(F.desc("mix_shift"), "broker_id").limit(flag).select("broker_id", F.lit(True).alias("flagged"))
    return drift.join(F.broadcast(most), "broker_id", "left").withColumn("flagged", F.coalesce("flagged", F.lit(False)))


def score_drift_by_segment(history: DataFrame, new: DataFrame, brokers: DataFrame, bands: int = 10, floor: float = 0.0001) -> DataFrame:
    """Population stability of new scores per month, risk category and channel.

    The bands are cut at the segment's own history quantiles; a score equal to a cut is in the lower
    band.  Shares are raised to at least ``floor``.  A segment without history has no ``psi``.
    """
    scored = lambda df: with_channel(df.where("risk_score is not null"), brokers)
    past = scored(history.select("broker_id", "risk_score", "risk_category"))
    fresh = scored(new.select("broker_id", "risk_score", "risk_category", F.trunc(utc_day(F.col("applied_at")), "month").alias("month")))
    cuts = exact_quantiles(past, "risk_score", [k / bands for k in range(1, bands)], by=SEGMENT)
    cuts = cuts.groupBy(*SEGMENT).agg(F.collect_list("value").alias("_cuts"))  # one row per segment
    band = F.size(F.filter("_cuts", lambda cut: cut < F.col("risk_score")))

    def counted(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        banded = df.join(F.broadcast(cuts), list(SEGMENT), "left").withColumn("_band", band)
        return banded.groupBy(*keys).agg(F.count("*").alias(f"{name}_count"), *(count_where(F.col("_band") == k).alias(f"_{name}{k}") for k in range(bands)))

    def share(name: str, k: int) -> Column:
        return F.greatest(F.try_divide(F.col(f"_{name}{k}").cast("double"), F.col(f"{name}_count").cast("double")), F.lit(floor))

    both = counted(fresh, ["month", *SEGMENT], "new").join(counted(past, SEGMENT, "history"), list(SEGMENT), "left")
    psi = sum(((share("new", k) - share("history", k)) * F.log(share("new", k) / share("history", k)) for k in range(bands)), F.lit(0.0))
    return both.select("month", *SEGMENT, "new_count", F.coalesce("history_count", F.lit(0)).alias("history_count"), F.when(F.col("history_count") > 0, psi).alias("psi"))
