"""Scoring weights, band cuts and decision policies.

The values here define the scoring and decision rules; they are plain data so
that a policy can be swapped without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass

# Risk score weights per feature, in the order the terms are added to the score.
SCORE_WEIGHTS = (
    ("Income", -0.10),
    ("LoanAmount", 0.15),
    ("CreditScore", -0.30),
    ("InterestRate", 0.20),
    ("DTIRatio", 0.25),
)
SCORE_FEATURES = tuple(name for name, _ in SCORE_WEIGHTS)
SCORE_OFFSET = 0.5

# Age bands: exclusive upper cut and label; ages at or above the last cut are "65+".
AGE_BANDS = ((25, "18-24"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64"))
AGE_TOP_LABEL = "65+"

# Income brackets: exclusive upper cut and label; the rest is the top bracket.
INCOME_BANDS = (
    (30000, "Low (<$30K)"),
    (60000, "Lower-Middle ($30K-$60K)"),
    (100000, "Middle ($60K-$100K)"),
    (150000, "Upper-Middle ($100K-$150K)"),
)
INCOME_TOP_LABEL = "High ($150K+)"

# Valid ranges used by cleaning, inclusive unless noted.
AGE_RANGE = (18, 100)
CREDIT_SCORE_RANGE = (300, 850)
INTEREST_RATE_RANGE = (0.0, 50.0)

# Fill values for optional counts.
FILL_DEFAULTS = (("MonthsEmployed", 0), ("NumCreditLines", 1))

# Confidence at or above this (and below min_confidence) is MEDIUM.
MEDIUM_CONFIDENCE = 0.6
# Confidence given to every manual review.
MANUAL_REVIEW_CONFIDENCE = 0.5

# Decision, level and routing labels.
APPROVE, REJECT, MANUAL_REVIEW = "APPROVE", "REJECT", "MANUAL_REVIEW"
HIGH, MEDIUM, LOW = "HIGH", "MEDIUM", "LOW"
RECOMMENDATIONS = {
    "auto_approve": "Auto-approve: Low risk with high confidence",
    "auto_reject": "Auto-reject: High risk with high confidence",
    "manual": "Manual review required: Moderate risk zone",
    "low_confidence": "Manual review recommended: Low confidence in decision",
    "medium_confidence": "Review decision parameters",
}

# IQR fence multiplier and z-score limit of the outlier flags.
IQR_MULTIPLIER = 1.5
ZSCORE_LIMIT = 3.0


@dataclass(frozen=True)
class Policy:
    """Risk category cuts and decision thresholds.

    ``low_risk`` and ``medium_risk`` are inclusive upper cuts of the Low and
    Medium categories.  A score at or below ``approve_threshold`` is approved,
    at or above ``reject_threshold`` rejected, anything else goes to manual
    review.  ``min_confidence`` is the lowest confidence labelled HIGH.
    """

    low_risk: float = 0.3
    medium_risk: float = 0.6
    approve_threshold: float = 0.3
    reject_threshold: float = 0.7
    min_confidence: float = 0.8

    def __post_init__(self) -> None:
        a, r = self.approve_threshold, self.reject_threshold
        if not (0.0 < a <= r < 1.0):
            raise ValueError(f"need 0 < approve_threshold <= reject_threshold < 1, got {a}, {r}")
        if not self.low_risk <= self.medium_risk:
            raise ValueError("low_risk must not exceed medium_risk")


DEFAULT_POLICY = Policy()
CONSERVATIVE_POLICY = Policy(low_risk=0.2, medium_risk=0.4, approve_threshold=0.2, min_confidence=0.9)
AGGRESSIVE_POLICY = Policy(low_risk=0.4, medium_risk=0.7, approve_threshold=0.4, min_confidence=0.7)
DEVELOPMENT_POLICY = Policy(min_confidence=0.6)
PRODUCTION_POLICY = Policy(min_confidence=0.85)
