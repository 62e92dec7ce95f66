"""Derived application features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import band, ratio
from ..policy import AGE_BANDS, AGE_TOP_LABEL, INCOME_BANDS, INCOME_TOP_LABEL


def loan_to_income_expr() -> Column:
    """LoanAmount / Income, 3 decimals half up; NULL when income is NULL or 0."""
    return F.round(ratio(F.col("LoanAmount"), F.col("Income")), 3)


def age_group_expr() -> Column:
    return band(F.col("Age"), AGE_BANDS, AGE_TOP_LABEL, fractional=False)


def income_bracket_expr() -> Column:
    return band(F.col("Income").cast("double"), INCOME_BANDS, INCOME_TOP_LABEL)


def loan_to_income(df: DataFrame) -> DataFrame:
    return df.withColumn("loan_to_income_ratio", loan_to_income_expr())


def age_groups(df: DataFrame) -> DataFrame:
    return df.withColumn("age_group", age_group_expr())


def income_brackets(df: DataFrame) -> DataFrame:
    return df.withColumn("income_bracket", income_bracket_expr())
