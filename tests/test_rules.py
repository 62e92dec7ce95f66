"""Row rules on small hand-built inputs: cleaning, bands, score, categories,
decisions, recommendations, outlier flags and the portfolio KPIs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lendscope.operators import cleaning, decisions, features, outliers, reports, scoring
from lendscope.operators.quality import duplicate_profile, null_profile, profile_counts
from lendscope.plans.enrich import enrich_loans
from lendscope.policy import AGGRESSIVE_POLICY, Policy

APP_SCHEMA = (
    "Age INT, Income DOUBLE, LoanAmount DOUBLE, CreditScore INT, MonthsEmployed INT, NumCreditLines INT, "
    "InterestRate DOUBLE, LoanTerm INT, DTIRatio DOUBLE, Default INT"
)

# Twelve applications whose segment reports are known (rows 9 to 12 were rebuilt from report values).
PORTFOLIO = [
    (25, 50000.0, 200000.0, 650, 24, 3, 6.5, 30, 0.35, 0),
    (35, 75000.0, 150000.0, 720, 60, 5, 4.5, 15, 0.25, 0),
    (45, 40000.0, 250000.0, 580, 12, 2, 8.5, 30, 0.55, 1),
    (30, 60000.0, 180000.0, 700, 36, 4, 5.5, 20, 0.30, 0),
    (55, 90000.0, 300000.0, 750, 120, 6, 4.0, 15, 0.20, 0),
    (28, 30000.0, 100000.0, 500, 6, 1, 12.0, 30, 0.60, 1),
    (40, 80000.0, 220000.0, 680, 84, 5, 6.0, 25, 0.33, 0),
    (22, 35000.0, 120000.0, 620, 18, 2, 7.5, 30, 0.45, 1),
    (50, 95000.0, 180000.0, 740, 96, 7, 3.8, 15, 0.22, 0),
    (42, 70000.0, 200000.0, 710, 72, 6, 5.2, 25, 0.31, 0),
    (33, 55000.0, 160000.0, 690, 48, 4, 5.8, 20, 0.28, 0),
    (29, 45000.0, 140000.0, 630, 30, 3, 7.2, 30, 0.42, 0),
]
SCORES_12 = [0.523834, 0.252592, 0.834500, 0.377810, 0.262570, 0.950000, 0.431985, 0.609802, 0.184500, 0.364358, 0.377319, 0.571350]
SCORES_8 = [0.517917, 0.242250, 0.831083, 0.370000, 0.250000, 0.950000, 0.421917, 0.606417]


def apps(spark, rows, schema=APP_SCHEMA):
    return spark.createDataFrame(rows, schema)


def test_scores_of_the_portfolio(spark):
    for rows, expected in ((PORTFOLIO, SCORES_12), (PORTFOLIO[:8], SCORES_8)):
        df = apps(spark, [(i, *r) for i, r in enumerate(rows)], "id INT, " + APP_SCHEMA)
        got = [r["risk_score"] for r in scoring.risk_score(df).orderBy("id").collect()]
        assert [round(g, 6) for g in got] == expected


@pytest.mark.parametrize(
    "level,group,count,rate,mean,std",
    [
        ("risk_category", "Low", 3, 0.0, 0.23322091932457786, 0.042487479111252516),
        ("risk_category", "Medium", 6, 0.0, 0.44110936522826766, 0.0870128175139791),
        ("risk_category", "High", 3, 1.0, 0.7981003752345216, 0.17299541218538977),
        ("age_group", "18-24", 1, 1.0, 0.6098015947467168, None),
        ("age_group", "25-34", 5, 0.2, 0.5600625703564728, 0.2345753978023781),
        ("age_group", "35-44", 3, 0.0, 0.34964524702939337, 0.09059698396834236),
        ("age_group", "45-54", 2, 0.5, 0.509499765478424, 0.4596190761076625),
        ("age_group", "55-64", 1, 0.0, 0.2625703564727955, None),
        ("income_bracket", "Lower-Middle ($30K-$60K)", 6, 0.5, 0.6444674015009381, 0.21068026727314096),
        ("income_bracket", "Middle ($60K-$100K)", 6, 0.0, 0.31230261100687934, 0.09348476924322298),
    ],
)
def test_segment_reports_of_the_portfolio(spark, level, group, count, rate, mean, std):
    enriched = enrich_loans(apps(spark, PORTFOLIO))
    row = reports.segment_summary(enriched, [level]).where(F.col(level) == group).first()
    assert row["total_count"] == count and row["default_rate"] == rate
    assert math.isclose(row["risk_score_mean"], mean, rel_tol=1e-12)
    assert (row["risk_score_stddev"] is None) if std is None else math.isclose(row["risk_score_stddev"], std, rel_tol=1e-12)
    all_levels = reports.segment_summary_levels(enriched).where((F.col("level") == level) & (F.col("group_value") == group)).first()
    assert all_levels["total_count"] == count and math.isclose(all_levels["risk_score_mean"], mean, rel_tol=1e-12)


def test_segment_report_has_44_columns(spark):
    out = reports.segment_summary(enrich_loans(apps(spark, PORTFOLIO)), ["risk_category"])
    assert len(out.columns) == 44 and out.columns[-1] == "default_rate"


# Five demonstration applicants scored without cleaning and without an outcome.
DEMO = [
    (85000, 150000, 780, 3.5, 0.20, 0.100000, "Low", "APPROVE", 0.667, "MEDIUM"),
    (25000, 180000, 480, 15.5, 0.75, 1.000000, "High", "REJECT", 1.0, "HIGH"),
    (65000, 200000, 650, 7.2, 0.45, 0.545779, "Medium", "MANUAL_REVIEW", 0.5, "LOW"),
    (75000, 180000, 720, 5.0, 0.35, 0.334134, "Medium", "MANUAL_REVIEW", 0.5, "LOW"),
    (45000, 220000, 580, 9.8, 0.62, 0.812576, "High", "REJECT", 0.375, "LOW"),
]


def test_demo_profiles(spark):
    df = spark.createDataFrame(
        [(i, d[0], d[1], d[2], d[3], d[4]) for i, d in enumerate(DEMO)],
        "id INT, Income BIGINT, LoanAmount BIGINT, CreditScore INT, InterestRate DOUBLE, DTIRatio DOUBLE",
    )
    out = decisions.approval_decision(scoring.risk_category(scoring.risk_score(df))).orderBy("id").collect()
    for row, d in zip(out, DEMO):
        assert round(row["risk_score"], 6) == d[5]
        assert (row["risk_category"], row["approval_decision"], row["confidence_score"], row["confidence_level"]) == d[6:]


def test_cleaning_keeps_only_the_sound_row(spark):
    good = (25, 50000.0, 200000.0, 650, 24, 3, 6.5, 30, 0.35, 0.0)
    faults = [
        (None, *good[1:]),
        (good[0], -50000.0, *good[2:]),
        (*good[:2], 0.0, *good[3:]),
        (*good[:3], 200, *good[4:]),
        (15, *good[1:]),
    ]
    schema = APP_SCHEMA.replace("Default INT", "Default DOUBLE")
    assert cleaning.clean_loans(apps(spark, [good, *faults], schema)).count() == 1


def test_cleaning_edges(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (18, 1.0, 1.0, 300, None, None, 0.0, None, nan, 0),  # kept: bounds inclusive, NaN DTI becomes NULL
        (100, 1.0, 1.0, 850, 5, 2, 50.0, 12, inf, 1),  # kept
        (30, nan, 1.0, 600, 1, 1, 5.0, 12, 0.3, 0),  # NaN income
        (30, inf, 1.0, 600, 1, 1, 5.0, 12, 0.3, 0),  # infinite income
        (30, 1.0, 1.0, 600, 1, 1, None, 12, 0.3, 0),  # NULL rate
        (30, 1.0, 1.0, 600, 1, 1, 50.5, 12, 0.3, 0),  # rate above 50
        (30, 1.0, 1.0, 600, 1, 1, 5.0, 12, 0.3, None),  # no outcome
        (17, 1.0, 1.0, 600, 1, 1, 5.0, 12, 0.3, 0),
        (101, 1.0, 1.0, 600, 1, 1, 5.0, 12, 0.3, 0),
    ]
    df = apps(spark, rows)
    clean = cleaning.clean_loans(df).orderBy("Age").collect()
    assert [r["Age"] for r in clean] == [18, 100]
    assert clean[0]["MonthsEmployed"] == 0 and clean[0]["NumCreditLines"] == 1 and clean[0]["LoanTerm"] is None
    assert clean[0]["DTIRatio"] is None and clean[1]["DTIRatio"] is None
    # idempotent, and clean + quarantine partition the input
    assert cleaning.clean_loans(cleaning.clean_loans(df)).count() == 2
    q = cleaning.quarantine_invalid(df)
    assert q.count() + 2 == df.count()
    reasons = [r["reason"] for r in q.orderBy("Age", "Income").collect()]
    assert sorted(reasons) == sorted(
        ["age_out_of_range", "age_out_of_range", "missing_income", "missing_income", "interest_rate_invalid", "interest_rate_invalid", "missing_default"]
    )


def test_drop_missing_and_ranges_leave_rows_unchanged(spark):
    nan = float("nan")
    rows = [(30, 1.0, 1.0, 600, None, None, None, None, nan, 0), (30, nan, 1.0, 600, 1, 1, 5.0, 12, 0.3, 0)]
    df = apps(spark, rows)
    kept = cleaning.drop_missing_required(df).collect()
    assert len(kept) == 1 and math.isnan(kept[0]["DTIRatio"]) and kept[0]["MonthsEmployed"] is None
    assert cleaning.filter_valid_ranges(df).count() == 0
    filled = cleaning.fill_defaults(df).orderBy("Income").collect()
    assert [(r["MonthsEmployed"], r["NumCreditLines"]) for r in filled] == [(0, 1), (1, 1)]


def test_loan_to_income(spark):
    df = spark.createDataFrame([(150000.0, 50000.0), (100000.0, 50000.0), (75000.0, 75000.0), (2.0005, 1.0), (1.0, 0.0)], "LoanAmount DOUBLE, Income DOUBLE")
    assert [r[0] for r in features.loan_to_income(df).select("loan_to_income_ratio").collect()] == [3.0, 2.0, 1.0, 2.001, None]


def test_bands_both_sides_of_every_cut(spark):
    ages = [None, 15, 24, 25, 34, 35, 44, 45, 54, 55, 64, 65, 104]
    got = [r[0] for r in features.age_groups(spark.createDataFrame([(a,) for a in ages], "Age INT")).select("age_group").collect()]
    assert got == [None, "18-24", "18-24", "25-34", "25-34", "35-44", "35-44", "45-54", "45-54", "55-64", "55-64", "65+", "65+"]
    incomes = [None, float("nan"), -5.0, 29999.99, 30000.0, 59999.0, 60000.0, 99999.0, 100000.0, 149999.0, 150000.0, float("inf")]
    got = [r[0] for r in features.income_brackets(spark.createDataFrame([(i,) for i in incomes], "Income DOUBLE")).select("income_bracket").collect()]
    assert got == [
        None,
        None,
        "Low (<$30K)",
        "Low (<$30K)",
        "Lower-Middle ($30K-$60K)",
        "Lower-Middle ($30K-$60K)",
        "Middle ($60K-$100K)",
        "Middle ($60K-$100K)",
        "Upper-Middle ($100K-$150K)",
        "Upper-Middle ($100K-$150K)",
        "High ($150K+)",
        "High ($150K+)",
    ]


def test_risk_category_cuts(spark):
    df = spark.createDataFrame([(s,) for s in (0.1, 0.3, 0.30000000000000004, 0.5, 0.6, 0.8, None)], "risk_score DOUBLE")
    got = [r[0] for r in scoring.risk_category(df).select("risk_category").collect()]
    assert got == ["Low", "Low", "Medium", "Medium", "Medium", "High", "High"]


def test_decisions_confidence_and_routing(spark):
    scores = [0.1, 0.5, 0.8, 0.94, 1.0, 0.7, 0.3, None]
    df = decisions.decide(spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "i INT, risk_score DOUBLE")).orderBy("i").collect()
    got = [(r["approval_decision"], r["confidence_score"], r["confidence_level"]) for r in df]
    assert got == [
        ("APPROVE", 0.667, "MEDIUM"),
        ("MANUAL_REVIEW", 0.5, "LOW"),
        ("REJECT", 0.333, "LOW"),
        ("REJECT", 0.8, "MEDIUM"),  # unrounded confidence 0.7999999999999998
        ("REJECT", 1.0, "HIGH"),
        ("REJECT", 0.0, "LOW"),
        ("APPROVE", 0.0, "LOW"),
        ("MANUAL_REVIEW", 0.5, "LOW"),
    ]
    assert df[4]["recommendation"] == "Auto-reject: High risk with high confidence"
    assert df[0]["recommendation"] == "Review decision parameters"
    assert df[2]["recommendation"] == "Manual review recommended: Low confidence in decision"
    assert df[1]["recommendation"] == "Manual review required: Moderate risk zone"
    agg = decisions.decide(spark.createDataFrame([(0.05,)], "risk_score DOUBLE"), AGGRESSIVE_POLICY).first()
    assert (agg["approval_decision"], agg["confidence_level"], agg["recommendation"]) == ("APPROVE", "HIGH", "Auto-approve: Low risk with high confidence")


def test_policy_validation():
    with pytest.raises(ValueError):
        Policy(approve_threshold=0.0)
    with pytest.raises(ValueError):
        Policy(approve_threshold=0.8, reject_threshold=0.7)
    with pytest.raises(ValueError):
        Policy(reject_threshold=1.0)


def test_score_edge_cases(spark):
    # a constant feature adds nothing; a NULL DTI makes the score NULL, never 0 or 1
    rows = [(60000.0, 1000.0, 700, 5.0, 0.2), (60000.0, 2000.0, 650, 6.0, None), (60000.0, 3000.0, 600, 7.0, 0.4)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i INT, Income DOUBLE, LoanAmount DOUBLE, CreditScore INT, InterestRate DOUBLE, DTIRatio DOUBLE")
    got = [r["risk_score"] for r in scoring.risk_score(df).orderBy("i").collect()]
    assert got[1] is None
    # row 0: lowest amount, rate and ratio, highest credit score; income is constant
    assert math.isclose(got[0], 0.5 - 0.30)
    # row 2: highest amount, rate and ratio, lowest credit score: 1.1 before the clamp
    assert got[2] == 1.0
    single = spark.createDataFrame([(1.0, 1.0, 500, 1.0, 0.1)], "Income DOUBLE, LoanAmount DOUBLE, CreditScore INT, InterestRate DOUBLE, DTIRatio DOUBLE")
    assert scoring.risk_score(single).first()["risk_score"] == 0.5
    empty = single.limit(0)
    assert scoring.risk_score(empty).count() == 0


def test_iqr_and_zscore_flags(spark):
    incomes = [50000, 55000, 60000, 52000, 200000, 10000]
    df = spark.createDataFrame([(float(x),) for x in incomes], "Income DOUBLE")
    flagged = {r["Income"] for r in outliers.outliers_iqr(df, features=("Income",)).where("Income_outlier").collect()}
    assert flagged == {200000.0, 10000.0}
    # same flags from a differently partitioned input
    flagged2 = {r["Income"] for r in outliers.outliers_iqr(df.repartition(5), features=("Income",)).where("Income_outlier").collect()}
    assert flagged2 == flagged
    # loan and income flags are not swapped
    both = spark.createDataFrame([(float(a), float(b)) for a, b in zip(incomes, [1, 2, 3, 4, 5, 6])], "Income DOUBLE, LoanAmount DOUBLE")
    out = outliers.outliers_iqr(both).where("Income_outlier").select("LoanAmount_outlier").collect()
    assert len(out) == 2 and not any(r[0] for r in out)
    scores = spark.createDataFrame([(c,) for c in [600] * 20 + [300, None]], "CreditScore INT")
    z = outliers.outliers_zscore(scores).where("CreditScore_outlier").collect()
    assert [r["CreditScore"] for r in z] == [300]
    const = spark.createDataFrame([(600,), (600,)], "CreditScore INT")
    assert outliers.outliers_zscore(const).where("CreditScore_outlier").count() == 0


def test_kpis_and_breakdowns(spark):
    rows = [(0.1, "APPROVE", "HIGH")] * 2 + [(0.5, "MANUAL_REVIEW", "LOW")] + [(0.9, "REJECT", "HIGH")] * 2
    df = spark.createDataFrame(rows, "risk_score DOUBLE, approval_decision STRING, confidence_level STRING")
    k = reports.approval_statistics(df).first()
    assert (k["total_applications"], k["approval_rate"], k["manual_review_rate"], k["high_confidence_rate"], k["auto_decision_rate"]) == (5, 40.0, 20.0, 80.0, 80.0)
    b = {r["approval_decision"]: (r["count"], r["percent"]) for r in reports.decision_breakdown(df).collect()}
    assert b == {"APPROVE": (2, 40.0), "MANUAL_REVIEW": (1, 20.0), "REJECT": (2, 40.0)}
    e = reports.approval_statistics(df.limit(0)).first()
    assert (e["total_applications"], e["approval_rate"], e["auto_decision_rate"]) == (0, 0.0, 100.0)


def test_quality_profiles(spark):
    nan = float("nan")
    df = spark.createDataFrame([(1, None, nan), (1, None, nan), (2, "a", 1.0), (2, "a ", 1.0)], "k INT, s STRING, d DOUBLE")
    p = duplicate_profile(df).first()
    assert (p["total_rows"], p["distinct_rows"], p["duplicate_count"]) == (4, 3, 1)
    assert tuple(duplicate_profile(df.limit(0)).first()) == (0, 0, 0)
    n = {r["column_name"]: (r["ordinal"], r["null_count"], r["null_percent"]) for r in null_profile(df).collect()}
    assert n == {"k": (1, 0, 0.0), "s": (2, 2, 50.0), "d": (3, 0, 0.0)}
    assert {r["null_percent"] for r in null_profile(df.limit(0)).collect()} == {0.0}
    eighth = spark.createDataFrame([(None,)] + [(1,)] * 31, "x INT")
    assert null_profile(eighth).first()["null_percent"] == 3.13


def test_profiles_from_given_counts(spark):
    nan, long_text = float("nan"), "x" * 60
    rows = spark.createDataFrame([(None, None, None), (None, None, None), (1, long_text, nan), (1, long_text, nan), (1, "", -0.0), (1, "", 0.0), (2, None, 1.0)], "k INT, `s t` STRING, d DOUBLE")
    for df in (rows, rows.limit(0)):
        counts = profile_counts(df)
        assert duplicate_profile(df, counts).collect() == duplicate_profile(df).collect()
        assert null_profile(df, counts).collect() == null_profile(df).collect()
    assert [r["null_count"] for r in null_profile(rows, profile_counts(rows)).collect()] == [2, 3, 2]


def test_outlier_flags_on_any_column(spark):
    rows = spark.createDataFrame([(0.3 + i / 1000, 50.0 + i % 5) for i in range(60)] + [(9.0, 5000.0)], "DTIRatio double, Income double")
    assert outliers.outliers_iqr(rows, ("DTIRatio",)).where("DTIRatio_outlier").count() == 1
    assert outliers.outliers_zscore(rows, "Income").where("Income_outlier").count() == 1


def test_outlying_values_of_chosen_columns(spark):
    from lendscope.operators.monitoring import outlying_values

    rows = [(i, 0.3 + i % 3 / 100, 7) for i in range(40)] + [(40, 9.0, 7), (41, None, None)]
    loans = spark.createDataFrame(rows, "application_id LONG, DTIRatio DOUBLE, Age INT")
    found = outlying_values(loans, ["DTIRatio", "Age"]).collect()
    assert sorted(tuple(r) for r in found) == [(40, "DTIRatio", "iqr", 9.0), (40, "DTIRatio", "zscore", 9.0)]
    assert [r["method"] for r in outlying_values(loans, ["DTIRatio"], ["zscore"]).collect()] == ["zscore"]
    with pytest.raises(ValueError):
        outlying_values(loans, ["Age"], ["mad"])
