"""Cleaning of application rows: required fields, valid ranges, fill values.

All steps are single projections or filters, so Spark fuses them with the scan
and pushes the simple range predicates into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import finite_or_null, is_finite
from ..policy import AGE_RANGE, CREDIT_SCORE_RANGE, FILL_DEFAULTS, INTEREST_RATE_RANGE

_REQUIRED = ("Age", "Income", "LoanAmount", "CreditScore", "Default")


def _present(df: DataFrame, name: str) -> bool:
    return name in df.columns


def _is_fractional(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def _has_value(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    return is_finite(c) if _is_fractional(df, name) else c.isNotNull()


def neutralise_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and +/-infinity by NULL in every floating-point column."""
    fractional = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not fractional:
        return df
    return df.withColumns({name: finite_or_null(F.col(name)) for name in fractional})


def required_present(df: DataFrame, require_label: bool = True) -> Column:
    """Condition: every required field present (NaN and infinity count as missing)."""
    names = [n for n in _REQUIRED if _present(df, n) and (require_label or n != "Default")]
    cond = F.lit(True)
    for n in names:
        cond = cond & _has_value(df, n)
    return cond


def in_valid_ranges(df: DataFrame) -> Column:
    """Condition: age, income, amount, credit score and interest rate in range.

    NULL, NaN or infinite values fail.  Bare-column comparisons keep the
    predicates pushable into the Parquet scan.
    """
    age, credit, rate = F.col("Age"), F.col("CreditScore"), F.col("InterestRate")
    income, amount = F.col("Income"), F.col("LoanAmount")
    return (
        age.between(*AGE_RANGE)
        & (income > 0)
        & is_finite(income.cast("double"))
        & (amount > 0)
        & is_finite(amount.cast("double"))
        & credit.between(*CREDIT_SCORE_RANGE)
        & rate.between(*INTEREST_RATE_RANGE)
        & is_finite(rate.cast("double"))
    )


def drop_missing_required(df: DataFrame, require_label: bool = True) -> DataFrame:
    """Keep rows whose required fields are all present; rows are unchanged."""
    return df.where(required_present(df, require_label))


def filter_valid_ranges(df: DataFrame) -> DataFrame:
    """Keep rows inside every valid range; rows are unchanged."""
    return df.where(in_valid_ranges(df))


def fill_defaults(df: DataFrame) -> DataFrame:
    """NULL MonthsEmployed becomes 0 and NULL NumCreditLines becomes 1."""
    fills = {name: F.coalesce(F.col(name), F.lit(value).cast(df.schema[name].dataType)) for name, value in FILL_DEFAULTS if _present(df, name)}
    return df.withColumns(fills) if fills else df


def clean_loans(df: DataFrame, require_label: bool = True) -> DataFrame:
    """Full cleaning: NaN/infinity to NULL, required fields, ranges, fill values.

    Duplicates are kept.  With ``require_label=False`` rows without an outcome
    (new applications) are kept too.
    """
    # The checks below treat NaN and infinity as missing, so they run on the
    # raw columns (small filter code, pushable predicates); afterwards only
    # the unchecked floating-point columns can still hold NaN or infinity.
    kept = df.where(required_present(df, require_label) & in_valid_ranges(df))
    checked = {"Income", "LoanAmount", "InterestRate"}
    rest = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType)) and f.name not in checked]
    if rest:
        kept = kept.withColumns({name: finite_or_null(F.col(name)) for name in rest})
    return fill_defaults(kept)


# Reasons in the order they are tested.
REJECTION_REASONS = (
    "missing_age",
    "missing_income",
    "missing_loan_amount",
    "missing_credit_score",
    "missing_default",
    "age_out_of_range",
    "income_not_positive",
    "loan_amount_not_positive",
    "credit_score_out_of_range",
    "interest_rate_invalid",
)


def rejection_reason(df: DataFrame, require_label: bool = True) -> Column:
    """The first cleaning test a row fails, or NULL for a row that passes."""
    age, income, amount = F.col("Age"), F.col("Income"), F.col("LoanAmount")
    credit, rate = F.col("CreditScore"), F.col("InterestRate")
    checks = [
        ("missing_age", ~_has_value(df, "Age")),
        ("missing_income", ~_has_value(df, "Income")),
        ("missing_loan_amount", ~_has_value(df, "LoanAmount")),
        ("missing_credit_score", ~_has_value(df, "CreditScore")),
    ]
    if require_label and _present(df, "Default"):
        checks.append(("missing_default", ~_has_value(df, "Default")))
    checks += [
        ("age_out_of_range", ~age.between(*AGE_RANGE)),
        ("income_not_positive", ~(income > 0)),
        ("loan_amount_not_positive", ~(amount > 0)),
        ("credit_score_out_of_range", ~credit.between(*CREDIT_SCORE_RANGE)),
        ("interest_rate_invalid", ~(is_finite(rate.cast("double")) & rate.between(*INTEREST_RATE_RANGE))),
    ]
    expr = None
    for reason, failed in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def quarantine_invalid(df: DataFrame, require_label: bool = True) -> DataFrame:
    """Rows cleaning rejects, unchanged, plus ``reason`` (first failed test)."""
    return df.withColumn("reason", rejection_reason(df, require_label)).where(F.col("reason").isNotNull())


def split_valid_invalid(df: DataFrame, require_label: bool = True) -> tuple[DataFrame, DataFrame]:
    """(cleaned rows, quarantined rows with reason) from one tagging projection."""
    tagged = df.withColumn("_reason", rejection_reason(df, require_label))
    valid = clean_loans(tagged.where(F.col("_reason").isNull()).drop("_reason"), require_label)
    invalid = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, invalid


def dedupe_exact_rows(df: DataFrame) -> DataFrame:
    """One row per distinct whole row (NULL equals NULL, NaN equals NaN).

    Copies of one row collapse in the map-side partial aggregation, so a row
    repeated very often does not make a hot shuffle partition.
    """
    return df.distinct()


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key for tables where rows sharing the key are identical copies."""
    return df.dropDuplicates([key])
