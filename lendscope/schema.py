"""Column names and schemas of the application tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten application fields, in the order the intake files and reports use.
APPLICATION_FIELDS = (
    "Age",
    "Income",
    "LoanAmount",
    "CreditScore",
    "MonthsEmployed",
    "NumCreditLines",
    "InterestRate",
    "LoanTerm",
    "DTIRatio",
    "Default",
)

# Spark types of the application fields in the decided history.
FIELD_TYPES = {
    "Age": T.IntegerType(),
    "Income": T.DoubleType(),
    "LoanAmount": T.DoubleType(),
    "CreditScore": T.IntegerType(),
    "MonthsEmployed": T.IntegerType(),
    "NumCreditLines": T.IntegerType(),
    "InterestRate": T.DoubleType(),
    "LoanTerm": T.IntegerType(),
    "DTIRatio": T.DoubleType(),
    "Default": T.IntegerType(),
}

# Fields every scored application must carry; the label is listed separately
# because new applications have no outcome yet.
REQUIRED_FEATURES = ("Age", "Income", "LoanAmount", "CreditScore")
LABEL = "Default"

# Measures summarised by the segment reports, in report order.
SUMMARY_MEASURES = (
    "Age",
    "Income",
    "LoanAmount",
    "CreditScore",
    "MonthsEmployed",
    "NumCreditLines",
    "InterestRate",
    "LoanTerm",
    "DTIRatio",
    "risk_score",
)

# Columns appended by the enrichment, in output order.
ENRICHED_COLUMNS = (
    "loan_to_income_ratio",
    "age_group",
    "income_bracket",
    "risk_score",
    "risk_category",
    "LoanAmount_outlier",
    "Income_outlier",
    "CreditScore_outlier",
    "approval_decision",
    "confidence_score",
    "confidence_level",
    "recommendation",
)

DECISION_COLUMNS = (
    "risk_score",
    "risk_category",
    "approval_decision",
    "confidence_score",
    "confidence_level",
    "recommendation",
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("application_id", T.LongType()),
        T.StructField("applicant_id", T.LongType()),
        T.StructField("broker_id", T.LongType()),
        T.StructField("applied_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("loan_purpose", T.StringType()),
    ]
    + [T.StructField(name, FIELD_TYPES[name]) for name in APPLICATION_FIELDS]
)

ENRICHED_TYPES = {
    "loan_to_income_ratio": T.DoubleType(),
    "age_group": T.StringType(),
    "income_bracket": T.StringType(),
    "risk_score": T.DoubleType(),
    "risk_category": T.StringType(),
    "LoanAmount_outlier": T.BooleanType(),
    "Income_outlier": T.BooleanType(),
    "CreditScore_outlier": T.BooleanType(),
    "approval_decision": T.StringType(),
    "confidence_score": T.DoubleType(),
    "confidence_level": T.StringType(),
    "recommendation": T.StringType(),
}

ENRICHED_SCHEMA = T.StructType(
    list(HISTORY_SCHEMA.fields) + [T.StructField(name, ENRICHED_TYPES[name]) for name in ENRICHED_COLUMNS]
)

# Header line of the intake CSV files.
INTAKE_HEADER = ",".join(APPLICATION_FIELDS)
