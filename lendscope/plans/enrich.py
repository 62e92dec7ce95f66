"""The enrichment dataflow: clean, derive, score, band, flag, decide.

All statistics are fitted once, on the cleaned rows, into a single one-row
table that is broadcast to the row-level projection.  Nothing is collected to
the Spark driver; the whole enrichment is one lazy plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.cleaning import clean_loans
from ..operators.decisions import confidence_expr, decision_expr, level_expr, recommendation_expr
from ..operators.features import age_group_expr, income_bracket_expr, loan_to_income_expr
from ..operators.outliers import iqr_flag, zscore_flag
from ..operators.scoring import risk_category_expr, risk_score_expr
from ..operators.statistics import attach, detach, fit_risk_statistics, moments_wide
from ..policy import DEFAULT_POLICY, SCORE_WEIGHTS, Policy
from ..schema import ENRICHED_COLUMNS


def enrich_cleaned(clean: DataFrame, stats: DataFrame, policy: Policy = DEFAULT_POLICY, outliers: bool = True, weights=SCORE_WEIGHTS) -> DataFrame:
    """Append the twelve enrichment columns to cleaned rows, given fitted statistics.

    Without ``outliers`` the three outlier flags are left out, and ``stats`` needs no quartiles.
    """
    flags = {"LoanAmount_outlier": iqr_flag("LoanAmount"), "Income_outlier": iqr_flag("Income"), "CreditScore_outlier": zscore_flag("CreditScore")} if outliers else {}
    rows = attach(clean, stats)
    s = F.col("risk_score")
    conf = F.col("_conf")
    out = (
        rows.withColumns(
            {
                "loan_to_income_ratio": loan_to_income_expr(),
                "age_group": age_group_expr(),
                "income_bracket": income_bracket_expr(),
                "risk_score": risk_score_expr(weights),
            }
        )
        .withColumns(
            {
                "risk_category": risk_category_expr(s, policy.low_risk, policy.medium_risk),
                **flags,
                "approval_decision": decision_expr(s, policy.approve_threshold, policy.reject_threshold),
                "_conf": confidence_expr(s, policy.approve_threshold, policy.reject_threshold),
            }
        )
        .withColumns({"confidence_score": F.round(conf, 3), "confidence_level": level_expr(conf, policy.min_confidence)})
        .withColumn("recommendation", recommendation_expr(F.col("approval_decision"), F.col("confidence_level")))
    )
    base = [c for c in clean.columns if c not in ENRICHED_COLUMNS]
    return detach(out).select(*base, *(c for c in ENRICHED_COLUMNS if outliers or not c.endswith("_outlier")))


def enrich_loans(raw: DataFrame, policy: Policy = DEFAULT_POLICY, stats: DataFrame | None = None, outliers: bool = True, weights=SCORE_WEIGHTS) -> DataFrame:
    """Clean ``raw`` and enrich it; statistics come from the cleaned rows unless given."""
    clean = clean_loans(raw)
    stats = stats if stats is not None else fit_risk_statistics(clean) if outliers else moments_wide(clean)
    return enrich_cleaned(clean, stats, policy, outliers, weights)
