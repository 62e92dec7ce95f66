"""Plain-SQL statements of what the jobs compute, for cross-checking in another engine.

Each statement runs over the application tables registered as views under
their table names (``loan_applications``, ``incoming_applications``,
``risk_policies``, ``brokers``) in DuckDB.  They restate the rules
independently of the DataFrame code and are used only by tests, never by
the jobs.  Literals are written as doubles (``0.3e0``) so no decimal
arithmetic creeps in, and rounding goes through the value's shortest decimal
text so halves round the way Spark rounds them.
"""

from __future__ import annotations


def _round(expr: str, digits: int) -> str:
    """Half-up rounding of the value's shortest decimal text."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), {digits}) AS DOUBLE)"


_HISTORY_COLUMNS = (
    "application_id, applicant_id, broker_id, applied_at, received_at, loan_purpose, Age, Income, LoanAmount, "
    "CreditScore, MonthsEmployed, NumCreditLines, InterestRate, LoanTerm, DTIRatio, \"Default\""
)

# NaN and infinity become NULL in every double column, then the cleaning rules.
CLEAN_CTE = """
neutral AS (
  SELECT application_id, applicant_id, broker_id, applied_at, received_at, loan_purpose, Age,
         CASE WHEN isfinite(Income) THEN Income END AS Income,
         CASE WHEN isfinite(LoanAmount) THEN LoanAmount END AS LoanAmount,
         CreditScore, MonthsEmployed, NumCreditLines,
         CASE WHEN isfinite(InterestRate) THEN InterestRate END AS InterestRate,
         LoanTerm,
         CASE WHEN isfinite(DTIRatio) THEN DTIRatio END AS DTIRatio,
         "Default"
  FROM loan_applications
),
clean AS (
  SELECT application_id, applicant_id, broker_id, applied_at, received_at, loan_purpose, Age, Income, LoanAmount,
         CreditScore, COALESCE(MonthsEmployed, 0) AS MonthsEmployed, COALESCE(NumCreditLines, 1) AS NumCreditLines,
         InterestRate, LoanTerm, DTIRatio, "Default"
  FROM neutral
  WHERE Age IS NOT NULL AND Income IS NOT NULL AND LoanAmount IS NOT NULL AND CreditScore IS NOT NULL
    AND "Default" IS NOT NULL
    AND Age BETWEEN 18 AND 100 AND Income > 0 AND LoanAmount > 0
    AND CreditScore BETWEEN 300 AND 850 AND InterestRate BETWEEN 0 AND 50
)"""

# Bounds, quartiles (smallest value with at least 25% / 75% of values at or below it) and moments.
STATS_CTE = """
bounds AS (
  SELECT min(Income) AS inc_lo, max(Income) AS inc_hi,
         min(LoanAmount) AS amt_lo, max(LoanAmount) AS amt_hi,
         CAST(min(CreditScore) AS DOUBLE) AS cs_lo, CAST(max(CreditScore) AS DOUBLE) AS cs_hi,
         min(InterestRate) AS ir_lo, max(InterestRate) AS ir_hi,
         min(DTIRatio) AS dti_lo, max(DTIRatio) AS dti_hi,
         avg(CAST(CreditScore AS DOUBLE)) AS cs_mean, stddev_samp(CAST(CreditScore AS DOUBLE)) AS cs_sd,
         count(Income) AS inc_n, count(LoanAmount) AS amt_n, count(CreditScore) AS cs_n,
         count(InterestRate) AS ir_n, count(DTIRatio) AS dti_n
  FROM clean
),
amt_ranked AS (
  SELECT LoanAmount AS v, count(*) OVER (ORDER BY LoanAmount RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
         count(*) OVER () AS n
  FROM clean WHERE LoanAmount IS NOT NULL
),
inc_ranked AS (
  SELECT Income AS v, count(*) OVER (ORDER BY Income RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
         count(*) OVER () AS n
  FROM clean WHERE Income IS NOT NULL
),
quart AS (
  SELECT (SELECT min(v) FROM amt_ranked WHERE 4 * le >= n) AS amt_q1,
         (SELECT min(v) FROM amt_ranked WHERE 4 * le >= 3 * n) AS amt_q3,
         (SELECT min(v) FROM inc_ranked WHERE 4 * le >= n) AS inc_q1,
         (SELECT min(v) FROM inc_ranked WHERE 4 * le >= 3 * n) AS inc_q3
),
stats AS (SELECT * FROM bounds, quart)"""


def _term(x: str, lo: str, hi: str, w: str) -> str:
    return f"CASE WHEN {lo} IS NOT NULL AND {hi} IS NOT NULL AND {lo} <> {hi} THEN ({x} - {lo}) / ({hi} - {lo}) * {w} ELSE 0e0 END"


# Score terms are added in the fixed order Income, LoanAmount, CreditScore, InterestRate, DTIRatio.
RAW_SCORE = (
    "((((((0e0 + "
    + _term("Income", "inc_lo", "inc_hi", "-0.1e0")
    + ") + "
    + _term("LoanAmount", "amt_lo", "amt_hi", "0.15e0")
    + ") + "
    + _term("CreditScore", "cs_lo", "cs_hi", "-0.3e0")
    + ") + "
    + _term("InterestRate", "ir_lo", "ir_hi", "0.2e0")
    + ") + "
    + _term("DTIRatio", "dti_lo", "dti_hi", "0.25e0")
    + ") + 0.5e0)"
)
SCORE = f"CASE WHEN {RAW_SCORE} > 1 THEN 1e0 WHEN {RAW_SCORE} < 0 THEN 0e0 ELSE {RAW_SCORE} END"

AGE_GROUP = (
    "CASE WHEN Age IS NULL THEN NULL WHEN Age < 25 THEN '18-24' WHEN Age < 35 THEN '25-34' WHEN Age < 45 THEN '35-44' "
    "WHEN Age < 55 THEN '45-54' WHEN Age < 65 THEN '55-64' ELSE '65+' END"
)
INCOME_BRACKET = (
    "CASE WHEN Income IS NULL OR isnan(Income) THEN NULL WHEN Income < 30000 THEN 'Low (<$30K)' "
    "WHEN Income < 60000 THEN 'Lower-Middle ($30K-$60K)' WHEN Income < 100000 THEN 'Middle ($60K-$100K)' "
    "WHEN Income < 150000 THEN 'Upper-Middle ($100K-$150K)' ELSE 'High ($150K+)' END"
)


def _decision(s: str, a: str = "0.3e0", r: str = "0.7e0") -> str:
    return f"CASE WHEN {s} <= {a} THEN 'APPROVE' WHEN {s} >= {r} THEN 'REJECT' ELSE 'MANUAL_REVIEW' END"


def _confidence(s: str, a: str = "0.3e0", r: str = "0.7e0") -> str:
    return f"CASE WHEN {s} <= {a} THEN 1e0 - {s} / {a} WHEN {s} >= {r} THEN 1e0 - (1e0 - {s}) / (1e0 - {r}) ELSE 0.5e0 END"


def _level(c: str, m: str = "0.8e0") -> str:
    return f"CASE WHEN {c} >= {m} THEN 'HIGH' WHEN {c} >= 0.6e0 THEN 'MEDIUM' ELSE 'LOW' END"


RECOMMENDATION = (
    "CASE WHEN approval_decision = 'APPROVE' AND confidence_level = 'HIGH' THEN 'Auto-approve: Low risk with high confidence' "
    "WHEN approval_decision = 'REJECT' AND confidence_level = 'HIGH' THEN 'Auto-reject: High risk with high confidence' "
    "WHEN approval_decision = 'MANUAL_REVIEW' THEN 'Manual review required: Moderate risk zone' "
    "WHEN confidence_level = 'LOW' THEN 'Manual review recommended: Low confidence in decision' "
    "ELSE 'Review decision parameters' END"
)

_RATIO = _round("CASE WHEN Income IS NULL OR Income = 0 THEN NULL ELSE LoanAmount / Income END", 3)

ENRICH_CTE = (
    "WITH "
    + CLEAN_CTE
    + ","
    + STATS_CTE
    + f""",
scored AS (
  SELECT c.*, {SCORE} AS risk_score, {_RATIO} AS loan_to_income_ratio,
         {AGE_GROUP} AS age_group, {INCOME_BRACKET} AS income_bracket,
         COALESCE(LoanAmount < amt_q1 - 1.5e0 * (amt_q3 - amt_q1) OR LoanAmount > amt_q3 + 1.5e0 * (amt_q3 - amt_q1), false) AS LoanAmount_outlier,
         COALESCE(Income < inc_q1 - 1.5e0 * (inc_q3 - inc_q1) OR Income > inc_q3 + 1.5e0 * (inc_q3 - inc_q1), false) AS Income_outlier,
         COALESCE(CASE WHEN cs_sd IS NULL OR cs_sd = 0 THEN false ELSE abs(CreditScore - cs_mean) / cs_sd > 3 END, false) AS CreditScore_outlier
  FROM clean c, stats
),
decided AS (
  SELECT *, {_decision('risk_score')} AS approval_decision, {_confidence('risk_score')} AS conf,
         CASE WHEN risk_score <= 0.3e0 THEN 'Low' WHEN risk_score <= 0.6e0 THEN 'Medium' ELSE 'High' END AS risk_category
  FROM scored
),
leveled AS (
  SELECT *, {_round('conf', 3)} AS confidence_score, {_level('conf')} AS confidence_level FROM decided
),
enriched AS (
  SELECT {_HISTORY_COLUMNS}, loan_to_income_ratio, age_group, income_bracket, risk_score, risk_category,
         LoanAmount_outlier, Income_outlier, CreditScore_outlier, approval_decision, confidence_score, confidence_level,
         {RECOMMENDATION} AS recommendation
  FROM leveled
)"""
)

CLEAN_LOANS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

DROP_MISSING_REQUIRED_SQL = """
SELECT * FROM loan_applications
WHERE Age IS NOT NULL AND isfinite(Income) AND isfinite(LoanAmount) AND CreditScore IS NOT NULL AND "Default" IS NOT NULL
"""

FILTER_VALID_RANGES_SQL = """
SELECT * FROM loan_applications
WHERE Age BETWEEN 18 AND 100 AND isfinite(Income) AND Income > 0 AND isfinite(LoanAmount) AND LoanAmount > 0
  AND CreditScore BETWEEN 300 AND 850 AND isfinite(InterestRate) AND InterestRate BETWEEN 0 AND 50
"""

FILL_DEFAULTS_SQL = """
SELECT application_id, applicant_id, broker_id, applied_at, received_at, loan_purpose, Age, Income, LoanAmount, CreditScore,
       COALESCE(MonthsEmployed, 0) AS MonthsEmployed, COALESCE(NumCreditLines, 1) AS NumCreditLines,
       InterestRate, LoanTerm, DTIRatio, "Default"
FROM loan_applications
"""

DEDUPE_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM loan_applications"

LATEST_REVISION_SQL = """
SELECT DISTINCT i.* FROM incoming_applications i
JOIN (SELECT application_id, max(revision) AS revision FROM incoming_applications GROUP BY application_id) m
  USING (application_id, revision)
"""

AGE_GROUPS_SQL = f"SELECT *, {AGE_GROUP} AS age_group FROM loan_applications"
INCOME_BRACKETS_SQL = f"SELECT *, {INCOME_BRACKET} AS income_bracket FROM loan_applications"
LOAN_TO_INCOME_SQL = f"WITH {CLEAN_CTE} SELECT *, {_RATIO} AS loan_to_income_ratio FROM clean"

_SCALED = ",\n".join(
    f"CASE WHEN {lo} IS NOT NULL AND {hi} IS NOT NULL AND {lo} <> {hi} THEN ({x} - {lo}) / ({hi} - {lo}) END AS {x}_scaled"
    for x, lo, hi in (
        ("Income", "inc_lo", "inc_hi"),
        ("LoanAmount", "amt_lo", "amt_hi"),
        ("CreditScore", "cs_lo", "cs_hi"),
        ("InterestRate", "ir_lo", "ir_hi"),
        ("DTIRatio", "dti_lo", "dti_hi"),
    )
)
MINMAX_SCALE_SQL = f"WITH {CLEAN_CTE}, {STATS_CTE} SELECT clean.*, {_SCALED} FROM clean, stats"

FEATURE_MINMAX_STATS_SQL = f"""
WITH {CLEAN_CTE}, {STATS_CTE}
SELECT feature, ordinal, weight, min_value, max_value,
       COALESCE(min_value IS NOT NULL AND max_value IS NOT NULL AND min_value <> max_value, false) AS usable
FROM (
  SELECT 'Income' AS feature, 1 AS ordinal, -0.1e0 AS weight, inc_lo AS min_value, inc_hi AS max_value FROM stats
  UNION ALL SELECT 'LoanAmount', 2, 0.15e0, amt_lo, amt_hi FROM stats
  UNION ALL SELECT 'CreditScore', 3, -0.3e0, cs_lo, cs_hi FROM stats
  UNION ALL SELECT 'InterestRate', 4, 0.2e0, ir_lo, ir_hi FROM stats
  UNION ALL SELECT 'DTIRatio', 5, 0.25e0, dti_lo, dti_hi FROM stats
)
"""

FIT_RISK_STATISTICS_SQL = f"""
WITH {CLEAN_CTE}, {STATS_CTE}
SELECT stat, feature, CAST(value AS DOUBLE) AS value FROM (
  SELECT 'min' AS stat, 'Income' AS feature, inc_lo AS value FROM stats
  UNION ALL SELECT 'min', 'LoanAmount', amt_lo FROM stats
  UNION ALL SELECT 'min', 'CreditScore', cs_lo FROM stats
  UNION ALL SELECT 'min', 'InterestRate', ir_lo FROM stats
  UNION ALL SELECT 'min', 'DTIRatio', dti_lo FROM stats
  UNION ALL SELECT 'max', 'Income', inc_hi FROM stats
  UNION ALL SELECT 'max', 'LoanAmount', amt_hi FROM stats
  UNION ALL SELECT 'max', 'CreditScore', cs_hi FROM stats
  UNION ALL SELECT 'max', 'InterestRate', ir_hi FROM stats
  UNION ALL SELECT 'max', 'DTIRatio', dti_hi FROM stats
  UNION ALL SELECT 'q1', 'LoanAmount', amt_q1 FROM stats
  UNION ALL SELECT 'q3', 'LoanAmount', amt_q3 FROM stats
  UNION ALL SELECT 'q1', 'Income', inc_q1 FROM stats
  UNION ALL SELECT 'q3', 'Income', inc_q3 FROM stats
  UNION ALL SELECT 'mean', 'CreditScore', cs_mean FROM stats
  UNION ALL SELECT 'stddev', 'CreditScore', cs_sd FROM stats
  UNION ALL SELECT 'count', 'Income', inc_n FROM stats
  UNION ALL SELECT 'count', 'LoanAmount', amt_n FROM stats
  UNION ALL SELECT 'count', 'CreditScore', cs_n FROM stats
  UNION ALL SELECT 'count', 'InterestRate', ir_n FROM stats
  UNION ALL SELECT 'count', 'DTIRatio', dti_n FROM stats
)
"""

RISK_SCORE_SQL = f"WITH {CLEAN_CTE}, {STATS_CTE} SELECT clean.*, {SCORE} AS risk_score FROM clean, stats"

RISK_CATEGORY_SQL = f"""
WITH {CLEAN_CTE}, {STATS_CTE}, s AS (SELECT clean.*, {SCORE} AS risk_score FROM clean, stats)
SELECT *, CASE WHEN risk_score <= 0.3e0 THEN 'Low' WHEN risk_score <= 0.6e0 THEN 'Medium' ELSE 'High' END AS risk_category FROM s
"""

OUTLIERS_IQR_SQL = f"""
WITH {CLEAN_CTE}, {STATS_CTE}
SELECT clean.*,
  COALESCE(LoanAmount < amt_q1 - 1.5e0 * (amt_q3 - amt_q1) OR LoanAmount > amt_q3 + 1.5e0 * (amt_q3 - amt_q1), false) AS LoanAmount_outlier,
  COALESCE(Income < inc_q1 - 1.5e0 * (inc_q3 - inc_q1) OR Income > inc_q3 + 1.5e0 * (inc_q3 - inc_q1), false) AS Income_outlier
FROM clean, stats
"""

OUTLIERS_ZSCORE_SQL = f"""
WITH {CLEAN_CTE}, {STATS_CTE}
SELECT clean.*, COALESCE(CASE WHEN cs_sd IS NULL OR cs_sd = 0 THEN false ELSE abs(CreditScore - cs_mean) / cs_sd > 3 END, false) AS CreditScore_outlier
FROM clean, stats
"""

OUTLIER_FENCES_SQL = f"""
WITH {CLEAN_CTE}, {STATS_CTE}
SELECT 'LoanAmount' AS feature, 'iqr' AS method, amt_q1 AS q1, amt_q3 AS q3, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev,
       amt_q1 - 1.5e0 * (amt_q3 - amt_q1) AS lower_fence, amt_q3 + 1.5e0 * (amt_q3 - amt_q1) AS upper_fence,
       amt_n AS n_values,
       (SELECT count(*) FROM clean WHERE LoanAmount < amt_q1 - 1.5e0 * (amt_q3 - amt_q1) OR LoanAmount > amt_q3 + 1.5e0 * (amt_q3 - amt_q1)) AS n_outliers
FROM stats
UNION ALL
SELECT 'Income', 'iqr', inc_q1, inc_q3, NULL, NULL, inc_q1 - 1.5e0 * (inc_q3 - inc_q1), inc_q3 + 1.5e0 * (inc_q3 - inc_q1), inc_n,
       (SELECT count(*) FROM clean WHERE Income < inc_q1 - 1.5e0 * (inc_q3 - inc_q1) OR Income > inc_q3 + 1.5e0 * (inc_q3 - inc_q1))
FROM stats
UNION ALL
SELECT 'CreditScore', 'zscore', NULL, NULL, cs_mean, cs_sd, cs_mean - 3e0 * cs_sd, cs_mean + 3e0 * cs_sd, cs_n,
       (SELECT count(*) FROM clean WHERE cs_sd > 0 AND abs(CreditScore - cs_mean) / cs_sd > 3)
FROM stats
"""

APPROVAL_DECISION_SQL = f"""
WITH {CLEAN_CTE}, {STATS_CTE}, s AS (SELECT clean.*, {SCORE} AS risk_score FROM clean, stats),
d AS (SELECT *, {_decision('risk_score')} AS approval_decision, {_confidence('risk_score')} AS conf FROM s)
SELECT {_HISTORY_COLUMNS}, risk_score, approval_decision, {_round('conf', 3)} AS confidence_score, {_level('conf')} AS confidence_level FROM d
"""

RECOMMENDATION_SQL = f"WITH a AS ({APPROVAL_DECISION_SQL}) SELECT *, {RECOMMENDATION} AS recommendation FROM a"

ENRICH_LOANS_SQL = f"{ENRICH_CTE} SELECT * FROM enriched"

DUPLICATE_PROFILE_SQL = """
SELECT count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_applications)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_applications)) AS duplicate_count
FROM loan_applications
"""

_NULL_COLUMNS = [c.strip().strip('"') for c in _HISTORY_COLUMNS.split(",")]
NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS ordinal, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
    + "CASE WHEN count(*) = 0 THEN 0e0 ELSE "
    + _round(f'100e0 * count(*) FILTER (WHERE "{c}" IS NULL) / count(*)', 2)
    + " END AS null_percent FROM loan_applications"
    for i, c in enumerate(_NULL_COLUMNS)
)

_DAY = "CAST(timezone('UTC', applied_at) AS DATE)"

DAILY_QUALITY_METRICS_SQL = f"""
WITH {CLEAN_CTE},
per_day AS (SELECT {_DAY} AS day, count(*) AS total_rows,
                   count(*) FILTER (WHERE received_at > applied_at + INTERVAL 24 HOUR) AS late_rows
            FROM loan_applications GROUP BY 1),
distinct_day AS (SELECT {_DAY} AS day, count(*) AS d FROM (SELECT DISTINCT * FROM loan_applications) GROUP BY 1),
kept AS (SELECT {_DAY} AS day, count(*) AS kept, count(*) FILTER (WHERE DTIRatio IS NULL) AS null_dti FROM clean GROUP BY 1)
SELECT p.day, p.total_rows, p.total_rows - dd.d AS duplicate_rows, p.total_rows - COALESCE(k.kept, 0) AS invalid_rows,
       COALESCE(k.null_dti, 0) AS null_dti_rows, p.late_rows
FROM per_day p JOIN distinct_day dd USING (day) LEFT JOIN kept k USING (day)
"""


def _segment_sql(key: str) -> str:
    measures = ["Age", "Income", "LoanAmount", "CreditScore", "MonthsEmployed", "NumCreditLines", "InterestRate", "LoanTerm", "DTIRatio", "risk_score"]
    cols = [f"avg(CAST({m} AS DOUBLE)) AS {m}_mean" for m in measures]
    cols += [f"stddev_samp(CAST({m} AS DOUBLE)) AS {m}_stddev" for m in measures]
    cols += [f"min({m}) AS {m}_min" for m in measures]
    cols += [f"max({m}) AS {m}_max" for m in measures]
    return (
        f"{ENRICH_CTE} SELECT {key}, count(*) AS total_count, CAST(sum(\"Default\") AS BIGINT) AS default_count, "
        + ", ".join(cols)
        + f", {_round('CAST(sum(\"Default\") AS DOUBLE) / count(*)', 4)} AS default_rate FROM enriched GROUP BY {key}"
    )


SEGMENT_SUMMARY_RISK_CATEGORY_SQL = _segment_sql("risk_category")
SEGMENT_SUMMARY_AGE_GROUP_SQL = _segment_sql("age_group")
SEGMENT_SUMMARY_INCOME_BRACKET_SQL = _segment_sql("income_bracket")

APPROVAL_SUMMARY_SQL = f"""
{ENRICH_CTE},
g AS (SELECT risk_category, count(*) AS total_count,
             count(*) FILTER (WHERE approval_decision = 'APPROVE') AS approved_count,
             count(*) FILTER (WHERE approval_decision = 'REJECT') AS rejected_count,
             count(*) FILTER (WHERE approval_decision = 'MANUAL_REVIEW') AS manual_review_count,
             count(*) FILTER (WHERE confidence_level = 'HIGH') AS high_confidence_count,
             avg(risk_score) AS avg_risk_score, avg(confidence_score) AS avg_confidence_score
      FROM enriched GROUP BY risk_category)
SELECT *, {_round('100e0 * approved_count / total_count', 2)} AS approval_rate,
          {_round('100e0 * rejected_count / total_count', 2)} AS rejection_rate,
          {_round('100e0 * manual_review_count / total_count', 2)} AS manual_review_rate,
          {_round('100e0 * high_confidence_count / total_count', 2)} AS high_confidence_rate
FROM g
"""

APPROVAL_STATISTICS_SQL = f"""
{ENRICH_CTE},
g AS (SELECT count(*) AS t, count(*) FILTER (WHERE approval_decision = 'APPROVE') AS a,
             count(*) FILTER (WHERE approval_decision = 'MANUAL_REVIEW') AS m,
             count(*) FILTER (WHERE confidence_level = 'HIGH') AS h FROM enriched)
SELECT t AS total_applications,
       CASE WHEN t = 0 THEN 0e0 ELSE {_round('100e0 * a / t', 2)} END AS approval_rate,
       CASE WHEN t = 0 THEN 0e0 ELSE {_round('100e0 * m / t', 2)} END AS manual_review_rate,
       CASE WHEN t = 0 THEN 0e0 ELSE {_round('100e0 * h / t', 2)} END AS high_confidence_rate,
       CASE WHEN t = 0 THEN 100e0 ELSE {_round('100e0 - 100e0 * m / t', 2)} END AS auto_decision_rate
FROM g
"""


def _breakdown_sql(key: str) -> str:
    return (
        f"{ENRICH_CTE} SELECT {key}, count(*) AS count, "
        + _round("100e0 * count(*) / (SELECT count(*) FROM enriched)", 2)
        + f" AS percent FROM enriched GROUP BY {key}"
    )


DECISION_BREAKDOWN_SQL = _breakdown_sql("approval_decision")
CONFIDENCE_BREAKDOWN_SQL = _breakdown_sql("confidence_level")

RISK_DISTRIBUTION_SQL = f"""
{ENRICH_CTE}, c AS (SELECT risk_category, count(*) AS count FROM enriched GROUP BY risk_category)
SELECT risk_category, count, CAST(row_number() OVER (ORDER BY count DESC, risk_category) AS INTEGER) AS position FROM c ORDER BY position
"""

DECISION_SAMPLE_SQL = f"""
{ENRICH_CTE}
SELECT application_id, Age, Income, LoanAmount, CreditScore, risk_score, approval_decision, confidence_level, recommendation
FROM enriched ORDER BY application_id LIMIT 10
"""

AUTO_DECISIONS_SQL = f"""
{ENRICH_CTE}
SELECT application_id, Age, Income, CreditScore, risk_score, approval_decision, confidence_score
FROM enriched WHERE confidence_level = 'HIGH' AND approval_decision <> 'MANUAL_REVIEW' ORDER BY application_id LIMIT 5
"""

_BUCKET = (
    "CASE WHEN risk_score IS NULL THEN NULL "
    + " ".join(f"WHEN risk_score < {k}e0 / 10e0 THEN {k}" for k in range(1, 10))
    + " ELSE 10 END"
)

SCORE_HISTOGRAM_SQL = f"""
{ENRICH_CTE},
b AS (SELECT CAST({_BUCKET} AS INTEGER) AS bucket, "Default" FROM enriched),
c AS (SELECT bucket, count(*) AS count, CAST(sum("Default") AS BIGINT) AS default_count FROM b GROUP BY bucket),
bands AS (SELECT CAST(k AS INTEGER) AS bucket, (k - 1) / 10e0 AS lower_bound, k / 10e0 AS upper_bound FROM range(1, 11) t(k))
SELECT bands.bucket, lower_bound, upper_bound, COALESCE(count, 0) AS count, COALESCE(default_count, 0) AS default_count,
       CASE WHEN COALESCE(count, 0) = 0 THEN NULL ELSE {_round('CAST(default_count AS DOUBLE) / count', 4)} END AS default_rate
FROM bands LEFT JOIN c USING (bucket)
UNION ALL
SELECT NULL, NULL, NULL, count, default_count, {_round('CAST(default_count AS DOUBLE) / count', 4)} FROM c WHERE bucket IS NULL
"""

SCORE_PERCENTILES_SQL = f"""
{ENRICH_CTE},
scoped AS (SELECT 'all' AS scope, risk_score FROM enriched WHERE risk_score IS NOT NULL
           UNION ALL SELECT risk_category, risk_score FROM enriched WHERE risk_score IS NOT NULL),
ranked AS (SELECT scope, risk_score AS v,
                  count(*) OVER (PARTITION BY scope ORDER BY risk_score RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
                  count(*) OVER (PARTITION BY scope) AS n FROM scoped),
ps AS (SELECT * FROM (VALUES (0.01e0, 1), (0.05e0, 5), (0.10e0, 10), (0.25e0, 25), (0.50e0, 50), (0.75e0, 75),
                             (0.90e0, 90), (0.95e0, 95), (0.99e0, 99)) t(p, pct))
SELECT scope, p, n, min(v) AS value FROM ranked, ps WHERE 100 * le >= pct * n GROUP BY scope, p, n
"""

DEMOGRAPHIC_RISK_CUBE_SQL = f"""
{ENRICH_CTE}
SELECT age_group, income_bracket, grouping(age_group) = 1 AS is_age_total, grouping(income_bracket) = 1 AS is_income_total,
       count(*) AS total_count, CAST(sum("Default") AS BIGINT) AS default_count,
       {_round('CAST(sum("Default") AS DOUBLE) / count(*)', 4)} AS default_rate, avg(risk_score) AS avg_risk_score
FROM enriched GROUP BY CUBE (age_group, income_bracket)
"""

DECISION_ACCURACY_SQL = f"""
{ENRICH_CTE},
g AS (SELECT approval_decision, count(*) AS applications, count(*) FILTER (WHERE "Default" = 1) AS defaults FROM enriched GROUP BY 1)
SELECT approval_decision, applications, defaults, applications - defaults AS non_defaults,
       {_round('CAST(defaults AS DOUBLE) / applications', 4)} AS default_rate,
       CASE WHEN sum(defaults) OVER () = 0 THEN NULL ELSE {_round('100e0 * defaults / sum(defaults) OVER ()', 2)} END AS share_of_all_defaults
FROM g
"""

SCORE_DISCRIMINATION_SQL = f"""
{ENRICH_CTE},
r AS (SELECT risk_score AS s, CASE WHEN "Default" = 1 THEN 1 ELSE 0 END AS pos FROM enriched WHERE risk_score IS NOT NULL),
v AS (SELECT s, sum(pos) AS p, count(*) - sum(pos) AS q FROM r GROUP BY s),
c AS (SELECT s, p, q, sum(p) OVER (ORDER BY s) AS cp, sum(q) OVER (ORDER BY s) AS cq FROM v),
t AS (SELECT sum(p) AS np, sum(q) AS nq FROM v)
SELECT CAST(COALESCE(np, 0) + COALESCE(nq, 0) AS BIGINT) AS n, CAST(COALESCE(np, 0) AS BIGINT) AS n_default,
       CASE WHEN np > 0 AND nq > 0 THEN (SELECT sum(p * ((cq - q) + 0.5e0 * q)) FROM c) / (np * nq) END AS auc,
       CASE WHEN np > 0 AND nq > 0 THEN 2e0 * (SELECT sum(p * ((cq - q) + 0.5e0 * q)) FROM c) / (np * nq) - 1e0 END AS gini,
       CASE WHEN np > 0 AND nq > 0 THEN (SELECT max(abs(cp / np - cq / nq)) FROM c) END AS ks
FROM t
"""

DAILY_DECISION_RATES_SQL = f"""
{ENRICH_CTE}
SELECT CAST(timezone('UTC', applied_at) AS DATE) AS day, count(*) AS applications,
       count(*) FILTER (WHERE approval_decision = 'APPROVE') AS approved,
       count(*) FILTER (WHERE approval_decision = 'REJECT') AS rejected,
       count(*) FILTER (WHERE approval_decision = 'MANUAL_REVIEW') AS manual_review,
       {_round("100e0 * count(*) FILTER (WHERE approval_decision = 'APPROVE') / count(*)", 2)} AS approval_rate,
       avg(risk_score) AS avg_risk_score,
       {_round('CAST(sum("Default") AS DOUBLE) / count(*)', 4)} AS default_rate
FROM enriched GROUP BY 1
"""

BROKER_DEFAULT_RANKING_SQL = f"""
WITH {CLEAN_CTE},
u AS (SELECT DISTINCT ON (application_id) * FROM clean),
g AS (SELECT broker_id, count(*) AS applications, count(*) FILTER (WHERE "Default" = 1) AS defaults
      FROM u WHERE broker_id IS NOT NULL GROUP BY broker_id HAVING count(*) >= 100),
r AS (SELECT *, CAST(defaults AS DOUBLE) / applications AS default_rate FROM g)
SELECT CAST(row_number() OVER (ORDER BY default_rate DESC, broker_id) AS INTEGER) AS position, r.broker_id, b.broker_name, b.channel,
       applications, defaults, default_rate
FROM r LEFT JOIN brokers b USING (broker_id)
ORDER BY default_rate DESC, broker_id LIMIT 20
"""

APPROVAL_SUMMARY_BY_CHANNEL_SQL = f"""
{ENRICH_CTE},
c AS (SELECT CASE WHEN e.broker_id IS NULL THEN 'direct' ELSE b.channel END AS channel, e.* FROM enriched e LEFT JOIN brokers b USING (broker_id))
SELECT channel, count(*) AS total_count,
       count(*) FILTER (WHERE approval_decision = 'APPROVE') AS approved_count,
       count(*) FILTER (WHERE approval_decision = 'REJECT') AS rejected_count,
       count(*) FILTER (WHERE approval_decision = 'MANUAL_REVIEW') AS manual_review_count,
       avg(risk_score) AS avg_risk_score,
       {_round('CAST(sum("Default") AS DOUBLE) / count(*)', 4)} AS default_rate,
       {_round("100e0 * count(*) FILTER (WHERE approval_decision = 'APPROVE') / count(*)", 2)} AS approval_rate
FROM c GROUP BY channel
"""

REPEAT_APPLICANTS_SQL = """
WITH u AS (SELECT DISTINCT ON (application_id) * FROM loan_applications)
SELECT applicant_id, count(*) AS applications, min(applied_at) AS first_applied_at, max(applied_at) AS last_applied_at,
       count(*) FILTER (WHERE "Default" = 1) AS defaults, count(DISTINCT broker_id) AS brokers
FROM u GROUP BY applicant_id HAVING count(*) >= 2
"""

INCOMING_WITH_APPLICANT_HISTORY_SQL = f"""
WITH latest AS ({LATEST_REVISION_SQL}),
h AS (SELECT DISTINCT ON (application_id) applicant_id, applied_at, "Default" FROM loan_applications)
SELECT l.application_id, l.revision, l.applicant_id,
       count(h.applied_at) AS prior_applications,
       count(*) FILTER (WHERE h."Default" = 1) AS prior_defaults,
       max(h.applied_at) AS last_prior_applied_at
FROM latest l LEFT JOIN h ON h.applicant_id = l.applicant_id AND h.applied_at < l.applied_at
GROUP BY l.application_id, l.revision, l.applicant_id
"""

VALIDATE_POLICIES_SQL = """
SELECT policy_id, lower(trim(policy_name)) AS policy_name, version, problem IS NULL AS is_valid, problem
FROM (
  SELECT *, CASE
    WHEN approve_threshold IS NULL OR reject_threshold IS NULL OR low_risk IS NULL OR medium_risk IS NULL OR min_confidence IS NULL THEN 'missing_value'
    WHEN NOT approve_threshold > 0 THEN 'approve_not_positive'
    WHEN NOT approve_threshold <= reject_threshold THEN 'approve_above_reject'
    WHEN NOT reject_threshold < 1 THEN 'reject_not_below_one'
    WHEN NOT low_risk <= medium_risk THEN 'bands_inverted'
  END AS problem
  FROM risk_policies
)
"""

POLICY_COMPARISON_SQL = f"""
{ENRICH_CTE},
v AS (SELECT p.* FROM risk_policies p JOIN ({VALIDATE_POLICIES_SQL}) c USING (policy_id) WHERE c.is_valid),
x AS (SELECT v.policy_id, lower(trim(v.policy_name)) AS policy_name, v.version,
             {_decision('e.risk_score', 'v.approve_threshold', 'v.reject_threshold')} AS decision,
             {_level(_confidence('e.risk_score', 'v.approve_threshold', 'v.reject_threshold'), 'v.min_confidence')} AS level,
             CASE WHEN e.risk_score <= v.low_risk THEN 'Low' WHEN e.risk_score <= v.medium_risk THEN 'Medium' ELSE 'High' END AS cat
      FROM enriched e, v),
g AS (SELECT policy_id, policy_name, version, count(*) AS total_count,
             count(*) FILTER (WHERE decision = 'APPROVE') AS approved_count,
             count(*) FILTER (WHERE decision = 'REJECT') AS rejected_count,
             count(*) FILTER (WHERE decision = 'MANUAL_REVIEW') AS manual_review_count,
             count(*) FILTER (WHERE level = 'HIGH') AS high_confidence_count,
             count(*) FILTER (WHERE cat = 'Low') AS low_count,
             count(*) FILTER (WHERE cat = 'Medium') AS medium_count,
             count(*) FILTER (WHERE cat = 'High') AS high_count
      FROM x GROUP BY policy_id, policy_name, version)
SELECT *, {_round('100e0 * approved_count / total_count', 2)} AS approval_rate,
          {_round('100e0 - 100e0 * manual_review_count / total_count', 2)} AS auto_decision_rate
FROM g
"""

POLICY_DEFAULT_RATES_SQL = f"""
{ENRICH_CTE},
v AS (SELECT p.* FROM risk_policies p JOIN ({VALIDATE_POLICIES_SQL}) c USING (policy_id) WHERE c.is_valid),
x AS (SELECT v.policy_id, lower(trim(v.policy_name)) AS policy_name, v.version, e."Default" = 1 AS bad,
             {_decision('e.risk_score', 'v.approve_threshold', 'v.reject_threshold')} AS decision
      FROM enriched e, v),
g AS (SELECT policy_id, policy_name, version,
             count(*) FILTER (WHERE decision = 'APPROVE') AS approved_count,
             count(*) FILTER (WHERE decision = 'APPROVE' AND bad) AS approved_defaults,
             count(*) FILTER (WHERE decision = 'REJECT') AS rejected_count,
             count(*) FILTER (WHERE decision = 'REJECT' AND bad) AS rejected_defaults,
             count(*) FILTER (WHERE decision = 'MANUAL_REVIEW') AS manual_review_count,
             count(*) FILTER (WHERE decision = 'MANUAL_REVIEW' AND bad) AS manual_review_defaults
      FROM x GROUP BY policy_id, policy_name, version)
SELECT policy_id, policy_name, version,
       approved_count, approved_defaults,
       CASE WHEN approved_count > 0 THEN {_round('CAST(approved_defaults AS DOUBLE) / approved_count', 4)} END AS approved_default_rate,
       rejected_count, rejected_defaults,
       CASE WHEN rejected_count > 0 THEN {_round('CAST(rejected_defaults AS DOUBLE) / rejected_count', 4)} END AS rejected_default_rate,
       manual_review_count, manual_review_defaults,
       CASE WHEN manual_review_count > 0 THEN {_round('CAST(manual_review_defaults AS DOUBLE) / manual_review_count', 4)} END AS manual_review_default_rate
FROM g
"""

QUARANTINE_INVALID_APPLICATIONS_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN Age IS NULL THEN 'missing_age'
    WHEN NOT COALESCE(isfinite(Income), false) THEN 'missing_income'
    WHEN NOT COALESCE(isfinite(LoanAmount), false) THEN 'missing_loan_amount'
    WHEN CreditScore IS NULL THEN 'missing_credit_score'
    WHEN "Default" IS NULL THEN 'missing_default'
    WHEN NOT Age BETWEEN 18 AND 100 THEN 'age_out_of_range'
    WHEN NOT Income > 0 THEN 'income_not_positive'
    WHEN NOT LoanAmount > 0 THEN 'loan_amount_not_positive'
    WHEN NOT CreditScore BETWEEN 300 AND 850 THEN 'credit_score_out_of_range'
    WHEN NOT COALESCE(isfinite(InterestRate) AND InterestRate BETWEEN 0 AND 50, false) THEN 'interest_rate_invalid'
  END AS reason
  FROM loan_applications
) WHERE reason IS NOT NULL
"""

READ_APPLICATIONS_PARQUET_SQL = f"""
SELECT 'history' AS source, CAST(NULL AS INTEGER) AS revision, {_HISTORY_COLUMNS} FROM loan_applications
UNION ALL
SELECT 'incoming', revision, application_id, applicant_id, broker_id, applied_at, received_at, loan_purpose, Age,
       CAST(Income AS DOUBLE), CAST(LoanAmount AS DOUBLE), CreditScore, MonthsEmployed, NumCreditLines, InterestRate,
       LoanTerm, DTIRatio, CAST(NULL AS INTEGER) FROM incoming_applications
"""

DISTINCT_APPLICANTS_SQL = "SELECT broker_id, count(*) AS applications, count(DISTINCT applicant_id) AS applicants FROM loan_applications GROUP BY broker_id"

# New applications: cleaned like history except that no outcome is required, amounts as DOUBLE.
_INCOMING_CLEAN = """
inc_neutral AS (
  SELECT application_id, revision, applicant_id, broker_id, applied_at, received_at, Age,
         CAST(Income AS DOUBLE) AS Income, CAST(LoanAmount AS DOUBLE) AS LoanAmount, CreditScore,
         CASE WHEN isfinite(InterestRate) THEN InterestRate END AS InterestRate,
         CASE WHEN isfinite(DTIRatio) THEN DTIRatio END AS DTIRatio
  FROM {source}
),
inc_clean AS (
  SELECT * FROM inc_neutral
  WHERE Age IS NOT NULL AND Income IS NOT NULL AND LoanAmount IS NOT NULL AND CreditScore IS NOT NULL
    AND Age BETWEEN 18 AND 100 AND Income > 0 AND LoanAmount > 0 AND CreditScore BETWEEN 300 AND 850
    AND InterestRate BETWEEN 0 AND 50
),
inc_scored AS (SELECT inc_clean.*, {score} AS risk_score FROM inc_clean, stats),
inc_decided AS (
  SELECT *, CASE WHEN risk_score <= 0.3e0 THEN 'Low' WHEN risk_score <= 0.6e0 THEN 'Medium' ELSE 'High' END AS risk_category,
         {decision} AS approval_decision, {confidence} AS conf FROM inc_scored
),
inc_final AS (
  SELECT application_id, revision, applicant_id, broker_id, applied_at, received_at, risk_score, risk_category, approval_decision,
         {rounded} AS confidence_score, {level} AS confidence_level FROM inc_decided
),
inc_out AS (SELECT *, {recommendation} AS recommendation FROM inc_final)"""


def _incoming_sql(source: str) -> str:
    return _INCOMING_CLEAN.format(
        source=source,
        score=SCORE,
        decision=_decision("risk_score"),
        confidence=_confidence("risk_score"),
        rounded=_round("conf", 3),
        level=_level("conf"),
        recommendation=RECOMMENDATION,
    )


INCREMENTAL_SCORING_SQL = f"""
WITH {CLEAN_CTE}, {STATS_CTE}, latest AS ({LATEST_REVISION_SQL}), {_incoming_sql('latest')}
SELECT * FROM inc_out
"""

UPSERT_LATEST_DECISIONS_SQL = f"""
WITH {CLEAN_CTE}, {STATS_CTE}, {_incoming_sql('incoming_applications')},
best AS (SELECT application_id, max(revision) AS revision FROM inc_out GROUP BY application_id)
SELECT DISTINCT inc_out.* FROM inc_out JOIN best USING (application_id, revision)
"""

STREAMING_DECISIONS_SQL = f"""
WITH {CLEAN_CTE}, {STATS_CTE}, {_incoming_sql('incoming_applications')}
SELECT DISTINCT * FROM inc_out
"""

STREAMING_DEDUP_REDELIVERIES_SQL = "SELECT DISTINCT * FROM incoming_applications"

STREAMING_DAILY_DECISION_COUNTS_SQL = f"""
WITH {CLEAN_CTE}, {STATS_CTE}, {_incoming_sql('incoming_applications')},
d AS (SELECT DISTINCT application_id, revision, applied_at, approval_decision FROM inc_out)
SELECT CAST(timezone('UTC', applied_at) AS DATE) AS day, approval_decision, count(*) AS count FROM d GROUP BY 1, 2
"""

QUICK_SCORE_AND_DECIDE_SQL = f"""
WITH clean AS (
  SELECT application_id, revision,
         CASE WHEN isfinite(CAST(Income AS DOUBLE)) THEN CAST(Income AS DOUBLE) END AS Income,
         CASE WHEN isfinite(CAST(LoanAmount AS DOUBLE)) THEN CAST(LoanAmount AS DOUBLE) END AS LoanAmount,
         CreditScore,
         CASE WHEN isfinite(InterestRate) THEN InterestRate END AS InterestRate,
         CASE WHEN isfinite(DTIRatio) THEN DTIRatio END AS DTIRatio
  FROM incoming_applications
), {STATS_CTE},
s AS (SELECT clean.*, {SCORE} AS risk_score FROM clean, stats),
d AS (SELECT *, {_decision('risk_score')} AS approval_decision, {_confidence('risk_score')} AS conf,
             CASE WHEN risk_score <= 0.3e0 THEN 'Low' WHEN risk_score <= 0.6e0 THEN 'Medium' ELSE 'High' END AS risk_category FROM s)
SELECT application_id, revision, risk_score, risk_category, approval_decision, {_round('conf', 3)} AS confidence_score, {_level('conf')} AS confidence_level FROM d
"""

SEGMENT_SUMMARY_ALL_LEVELS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{lvl}' AS level, CAST({lvl} AS VARCHAR) AS group_value, * EXCLUDE ({lvl}) FROM ({_segment_sql(lvl)})"
    for lvl in ("risk_category", "age_group", "income_bracket")
)

WRITE_SEGMENT_REPORTS_SQL = f"""
SELECT level, group_value, total_count, default_count, default_rate, risk_score_mean FROM ({SEGMENT_SUMMARY_ALL_LEVELS_SQL})
"""

WRITE_JSON_SUMMARY_REPORTS_SQL = f"""
SELECT risk_category, total_count, approved_count, rejected_count, manual_review_count, approval_rate FROM ({APPROVAL_SUMMARY_SQL})
"""

_ENRICHED_ROWS_SQL = ENRICH_LOANS_SQL

_CORR_VARS = ["Age", "Income", "LoanAmount", "CreditScore", "MonthsEmployed", "NumCreditLines", "InterestRate", "LoanTerm", "DTIRatio", "Default", "risk_score"]


def _corr_pair(a: str, b: str) -> str:
    both = f'"{a}" IS NOT NULL AND "{b}" IS NOT NULL'
    x, y = f'CAST("{a}" AS DOUBLE)', f'CAST("{b}" AS DOUBLE)'
    return (
        f"SELECT '{a}' AS var_a, '{b}' AS var_b, count(*) FILTER (WHERE {both}) AS n, "
        f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND min({x}) FILTER (WHERE {both}) < max({x}) FILTER (WHERE {both}) "
        f"AND min({y}) FILTER (WHERE {both}) < max({y}) FILTER (WHERE {both}) THEN corr({y}, {x}) END AS correlation FROM enriched"
    )


INDICATOR_CORRELATIONS_SQL = (
    ENRICH_CTE
    + " "
    + "\nUNION ALL\n".join(_corr_pair(a, b) for i, a in enumerate(_CORR_VARS) for b in _CORR_VARS[i + 1 :])
)

_BAND_SHARES = """
bands AS (SELECT CAST(k AS INTEGER) AS bucket FROM range(1, 11) t(k)),
hist AS (SELECT CAST({bucket} AS INTEGER) AS bucket FROM enriched WHERE risk_score IS NOT NULL),
new AS (SELECT CAST({bucket} AS INTEGER) AS bucket FROM inc_out WHERE risk_score IS NOT NULL),
hs AS (SELECT bands.bucket, CAST(count(hist.bucket) AS DOUBLE) / NULLIF((SELECT count(*) FROM hist), 0) AS share_history
       FROM bands LEFT JOIN hist USING (bucket) GROUP BY bands.bucket),
ns AS (SELECT bands.bucket, CAST(count(new.bucket) AS DOUBLE) / NULLIF((SELECT count(*) FROM new), 0) AS share_new
       FROM bands LEFT JOIN new USING (bucket) GROUP BY bands.bucket)"""

SCORE_DRIFT_PSI_SQL = (
    ENRICH_CTE
    + ", latest AS ("
    + LATEST_REVISION_SQL
    + "), "
    + _incoming_sql("latest")
    + ","
    + _BAND_SHARES.format(bucket=_BUCKET)
    + """
SELECT bucket, share_history, share_new,
       (greatest(COALESCE(share_new, 0), 0.0001e0) - greatest(COALESCE(share_history, 0), 0.0001e0))
       * ln(greatest(COALESCE(share_new, 0), 0.0001e0) / greatest(COALESCE(share_history, 0), 0.0001e0)) AS contribution
FROM hs JOIN ns USING (bucket)
"""
)

_NUMERIC = ("Age", "Income", "LoanAmount", "CreditScore", "MonthsEmployed", "NumCreditLines", "InterestRate", "LoanTerm", "DTIRatio")
_LONG = " UNION ALL ".join(f"SELECT application_id, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM clean WHERE {c} IS NOT NULL" for c in _NUMERIC)

OUTLIERS_ANY_COLUMN_SQL = f"""
WITH {CLEAN_CTE}, long AS ({_LONG}),
ranked AS (SELECT column_name, value, count(*) OVER (PARTITION BY column_name ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
                  count(*) OVER (PARTITION BY column_name) AS n FROM long),
q AS (SELECT column_name, min(value) FILTER (WHERE 4 * le >= n) AS q1, min(value) FILTER (WHERE 4 * le >= 3 * n) AS q3 FROM ranked GROUP BY 1),
m AS (SELECT column_name, avg(value) AS mean, stddev_samp(value) AS sd FROM long GROUP BY 1)
SELECT application_id, column_name, 'iqr' AS method, value FROM long JOIN q USING (column_name)
WHERE value < q1 - 1.5e0 * (q3 - q1) OR value > q3 + 1.5e0 * (q3 - q1)
UNION ALL
SELECT application_id, column_name, 'zscore', value FROM long JOIN m USING (column_name) WHERE sd > 0 AND abs(value - mean) / sd > 3
"""

_NEW_AND_HISTORY = f"{ENRICH_CTE}, latest AS ({LATEST_REVISION_SQL}), {_incoming_sql('latest')}"
_CHANNEL = "CASE WHEN {t}.broker_id IS NULL THEN 'direct' WHEN b.broker_id IS NULL THEN 'unknown' ELSE b.channel END AS channel"


def _excess(place: int, feature: str, key: str, weight: str) -> str:
    part = f"({{x}} - {key}_lo) / ({key}_hi - {key}_lo) * {weight}"
    usual = f"(SELECT avg({part.format(x=feature)}) FROM clean, bounds)"
    return (
        f"SELECT application_id, approval_decision, {place} AS place, '{feature}' AS feature, "
        f"{_round(part.format(x=feature) + ' - ' + usual, 6)} AS excess FROM inc_decided, bounds "
        f"WHERE approval_decision <> 'APPROVE' AND risk_score IS NOT NULL AND {key}_lo <> {key}_hi"
    )


_EXCESSES = " UNION ALL ".join(
    _excess(i, *x)
    for i, x in enumerate((("Income", "inc", "-0.1e0"), ("LoanAmount", "amt", "0.15e0"), ("CreditScore", "cs", "-0.3e0"), ("InterestRate", "ir", "0.2e0"), ("DTIRatio", "dti", "0.25e0")))
)

DECISION_REASONS_SQL = f"""
{_NEW_AND_HISTORY}, parts AS ({_EXCESSES})
SELECT application_id, CAST(row_number() OVER (PARTITION BY application_id ORDER BY excess DESC, place) AS INTEGER) AS position, approval_decision, feature, excess
FROM parts WHERE excess > 0
UNION ALL
SELECT application_id, 1, approval_decision, 'DTIRatio', NULL FROM inc_decided WHERE risk_score IS NULL
"""

APPLICANT_EXPOSURE_SQL = f"""
WITH latest AS ({LATEST_REVISION_SQL}),
r AS (SELECT applicant_id, 1 AS o, CAST(LoanAmount AS DOUBLE) AS a FROM latest
      UNION ALL SELECT applicant_id, 0, LoanAmount FROM (SELECT DISTINCT application_id, applicant_id, LoanAmount FROM loan_applications)),
u AS (SELECT applicant_id, o, CASE WHEN isfinite(a) AND a > 0 THEN a ELSE 0e0 END AS a FROM r),
g AS (SELECT applicant_id, sum(o) AS n_open, sum(a * o) AS a_open, sum(1 - o) AS n_decided, sum(a * (1 - o)) AS a_decided FROM u GROUP BY 1)
SELECT applicant_id, n_open AS open_applications, a_open AS open_amount, n_decided AS decided_applications, a_decided AS decided_amount,
       a_open + a_decided AS total_amount, (a_open + a_decided) / NULLIF(sum(a_open + a_decided) OVER (), 0) AS share_of_total
FROM g
"""

EXPECTED_DEFAULT_AMOUNT_SQL = f"""
{_NEW_AND_HISTORY},
rates AS (SELECT {_BUCKET} AS band, avg("Default") AS rate FROM enriched GROUP BY 1),
n AS (SELECT d.*, {_BUCKET} AS band, {_CHANNEL.format(t='d')} FROM inc_decided d LEFT JOIN brokers b USING (broker_id)),
x AS (SELECT n.*, COALESCE(rate, (SELECT avg("Default") FROM enriched)) AS r FROM n LEFT JOIN rates ON n.band IS NOT DISTINCT FROM rates.band)
SELECT risk_category, channel, count(*) AS applications, sum(LoanAmount) AS requested_amount, sum(r) AS expected_defaults, sum(r * LoanAmount) AS expected_default_amount
FROM x GROUP BY 1, 2
"""

BROKER_DECISION_DRIFT_SQL = f"""
{_NEW_AND_HISTORY},
r AS (SELECT broker_id, approval_decision AS d, 1 AS h, 0 AS n FROM enriched WHERE broker_id IS NOT NULL
      UNION ALL SELECT broker_id, approval_decision, 0, 1 FROM inc_out WHERE broker_id IS NOT NULL),
t AS (SELECT broker_id, CAST(sum(h) AS BIGINT) AS hc, CAST(sum(n) AS BIGINT) AS nc FROM r GROUP BY 1),
s AS (SELECT broker_id, d, sum(h) / NULLIF(any_value(hc), 0) AS hs, sum(n) / NULLIF(any_value(nc), 0) AS ns FROM r JOIN t USING (broker_id) GROUP BY 1, 2),
m AS (SELECT broker_id, CASE WHEN any_value(hc) > 0 AND any_value(nc) > 0 THEN round(sum(abs(hs - ns)) / 2, 6) END AS shift,
             CASE WHEN any_value(hc) > 0 THEN COALESCE(max(hs) FILTER (WHERE d = 'APPROVE'), 0) END AS ha,
             CASE WHEN any_value(nc) > 0 THEN COALESCE(max(ns) FILTER (WHERE d = 'APPROVE'), 0) END AS na
      FROM s JOIN t USING (broker_id) GROUP BY 1),
top AS (SELECT broker_id FROM m JOIN t USING (broker_id) WHERE hc >= 100 AND nc >= 100 AND shift > 0 ORDER BY shift DESC, broker_id LIMIT 20)
SELECT broker_id, hc AS history_count, nc AS new_count, {_round('100 * ha', 2)} AS history_approval_rate, {_round('100 * na', 2)} AS new_approval_rate,
       shift AS mix_shift, broker_id IN (SELECT broker_id FROM top) AS flagged
FROM t JOIN m USING (broker_id)
"""

_SHARE_GAPS = " + ".join(
    "(greatest(n{k} / new_count, 0.0001e0) - greatest(h{k} / history_count, 0.0001e0)) * ln(greatest(n{k} / new_count, 0.0001e0) / greatest(h{k} / history_count, 0.0001e0))".format(k=k)
    for k in range(10)
)
_CUT_COUNT = "(SELECT count(*) FROM cuts c WHERE c.risk_category = x.risk_category AND c.channel = x.channel AND c.cut < x.risk_score)"

SCORE_DRIFT_BY_SEGMENT_SQL = f"""
{_NEW_AND_HISTORY},
h AS (SELECT e.risk_score, e.risk_category, {_CHANNEL.format(t='e')} FROM enriched e LEFT JOIN brokers b USING (broker_id) WHERE risk_score IS NOT NULL),
w AS (SELECT i.risk_score, i.risk_category, CAST(date_trunc('month', timezone('UTC', applied_at)) AS DATE) AS month, {_CHANNEL.format(t='i')}
      FROM inc_out i LEFT JOIN brokers b USING (broker_id) WHERE risk_score IS NOT NULL),
ranked AS (SELECT *, count(*) OVER (PARTITION BY risk_category, channel ORDER BY risk_score RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
                  count(*) OVER (PARTITION BY risk_category, channel) AS n FROM h),
cuts AS (SELECT risk_category, channel, k, min(risk_score) AS cut FROM ranked, range(1, 10) t(k) WHERE 10 * le >= k * n GROUP BY 1, 2, 3),
hb AS (SELECT risk_category, channel, {_CUT_COUNT} AS band FROM h x),
wb AS (SELECT month, risk_category, channel, {_CUT_COUNT} AS band FROM w x),
hg AS (SELECT risk_category, channel, count(*) AS history_count, {', '.join(f'count(*) FILTER (WHERE band = {k}) AS h{k}' for k in range(10))} FROM hb GROUP BY 1, 2),
wg AS (SELECT month, risk_category, channel, count(*) AS new_count, {', '.join(f'count(*) FILTER (WHERE band = {k}) AS n{k}' for k in range(10))} FROM wb GROUP BY 1, 2, 3)
SELECT month, risk_category, channel, new_count, COALESCE(history_count, 0) AS history_count, CASE WHEN history_count > 0 THEN {_SHARE_GAPS} END AS psi
FROM wg LEFT JOIN hg USING (risk_category, channel)
"""

DECISION_ACCURACY_BY_POLICY_SQL = f"""
SELECT policy_id, policy_name, version, approved_count, approved_defaults, approved_default_rate, rejected_count, rejected_defaults, rejected_default_rate
FROM ({POLICY_DEFAULT_RATES_SQL})
"""

_MONTH = "date_trunc('month', timezone('UTC', {0}))"
REPLAY_PAST_DECISIONS_SQL = f"""
WITH {CLEAN_CTE},
dated AS (SELECT *, row_number() OVER () AS nr, {_MONTH.format('applied_at')} AS month FROM clean),
months AS (SELECT DISTINCT month FROM dated),
known AS (
  SELECT m.month, min(Income) AS inc_lo, max(Income) AS inc_hi, min(LoanAmount) AS amt_lo, max(LoanAmount) AS amt_hi,
         CAST(min(CreditScore) AS DOUBLE) AS cs_lo, CAST(max(CreditScore) AS DOUBLE) AS cs_hi,
         min(InterestRate) AS ir_lo, max(InterestRate) AS ir_hi, min(DTIRatio) AS dti_lo, max(DTIRatio) AS dti_hi
  FROM months m LEFT JOIN dated d ON timezone('UTC', d.received_at) < m.month GROUP BY m.month
),
standard AS (
  SELECT p.* FROM risk_policies p JOIN ({VALIDATE_POLICIES_SQL}) v ON p.policy_id = v.policy_id
  WHERE v.is_valid AND v.policy_name = 'standard'
),
ruled AS (
  SELECT d.*, p.policy_id, COALESCE(p.approve_threshold, 0.3e0) AS a, COALESCE(p.reject_threshold, 0.7e0) AS r, COALESCE(p.min_confidence, 0.8e0) AS m
  FROM dated d LEFT JOIN standard p ON p.effective_from <= d.applied_at
  QUALIFY row_number() OVER (PARTITION BY d.nr ORDER BY p.effective_from DESC, p.version DESC, p.policy_id DESC) = 1
),
scored AS (SELECT ruled.*, {SCORE} AS s FROM ruled JOIN known ON ruled.month = known.month),
decided AS (SELECT *, {_decision('s', 'a', 'r')} AS approval_decision, {_confidence('s', 'a', 'r')} AS conf FROM scored)
SELECT CAST(month AS DATE) AS month, policy_id, approval_decision, count(*) AS applications, count(*) FILTER (conf >= m) AS high_confidence,
       count(*) FILTER ("Default" = 1) AS defaults, {_round('count(*) FILTER ("Default" = 1) / count(*)', 4)} AS default_rate
FROM decided GROUP BY ALL
"""

SQL_BY_QUERY: dict[str, str] = {
    "outliers_any_column": OUTLIERS_ANY_COLUMN_SQL,
    "decision_reasons": DECISION_REASONS_SQL,
    "applicant_exposure": APPLICANT_EXPOSURE_SQL,
    "expected_default_amount": EXPECTED_DEFAULT_AMOUNT_SQL,
    "broker_decision_drift": BROKER_DECISION_DRIFT_SQL,
    "score_drift_by_segment": SCORE_DRIFT_BY_SEGMENT_SQL,
    "decision_accuracy_by_policy": DECISION_ACCURACY_BY_POLICY_SQL,
    "clean_loans": CLEAN_LOANS_SQL,
    "drop_missing_required": DROP_MISSING_REQUIRED_SQL,
    "filter_valid_ranges": FILTER_VALID_RANGES_SQL,
    "fill_defaults": FILL_DEFAULTS_SQL,
    "dedupe_exact_rows": DEDUPE_EXACT_ROWS_SQL,
    "latest_revision": LATEST_REVISION_SQL,
    "quarantine_invalid_applications": QUARANTINE_INVALID_APPLICATIONS_SQL,
    "age_groups": AGE_GROUPS_SQL,
    "income_brackets": INCOME_BRACKETS_SQL,
    "loan_to_income": LOAN_TO_INCOME_SQL,
    "feature_minmax_stats": FEATURE_MINMAX_STATS_SQL,
    "fit_risk_statistics": FIT_RISK_STATISTICS_SQL,
    "minmax_scale": MINMAX_SCALE_SQL,
    "risk_score": RISK_SCORE_SQL,
    "risk_category": RISK_CATEGORY_SQL,
    "outliers_iqr": OUTLIERS_IQR_SQL,
    "outliers_zscore": OUTLIERS_ZSCORE_SQL,
    "outlier_fences": OUTLIER_FENCES_SQL,
    "approval_decision": APPROVAL_DECISION_SQL,
    "recommendation": RECOMMENDATION_SQL,
    "enrich_loans": ENRICH_LOANS_SQL,
    "portfolio_risk_job": _ENRICHED_ROWS_SQL,
    "write_applications_parquet": _ENRICHED_ROWS_SQL,
    "write_applications_csv": _ENRICHED_ROWS_SQL,
    "write_applications_json": _ENRICHED_ROWS_SQL,
    "write_partitioned_by_risk": _ENRICHED_ROWS_SQL,
    "read_applications_parquet": READ_APPLICATIONS_PARQUET_SQL,
    "read_applications_csv": "SELECT * FROM loan_applications",
    "read_applications_json": "SELECT * FROM loan_applications",
    "duplicate_profile": DUPLICATE_PROFILE_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "daily_quality_metrics": DAILY_QUALITY_METRICS_SQL,
    "segment_summary_risk_category": SEGMENT_SUMMARY_RISK_CATEGORY_SQL,
    "segment_summary_age_group": SEGMENT_SUMMARY_AGE_GROUP_SQL,
    "segment_summary_income_bracket": SEGMENT_SUMMARY_INCOME_BRACKET_SQL,
    "segment_summary_all_levels": SEGMENT_SUMMARY_ALL_LEVELS_SQL,
    "write_segment_reports": WRITE_SEGMENT_REPORTS_SQL,
    "write_json_summary_reports": WRITE_JSON_SUMMARY_REPORTS_SQL,
    "approval_summary": APPROVAL_SUMMARY_SQL,
    "approval_statistics": APPROVAL_STATISTICS_SQL,
    "decision_breakdown": DECISION_BREAKDOWN_SQL,
    "confidence_breakdown": CONFIDENCE_BREAKDOWN_SQL,
    "risk_distribution": RISK_DISTRIBUTION_SQL,
    "decision_sample": DECISION_SAMPLE_SQL,
    "auto_decisions": AUTO_DECISIONS_SQL,
    "score_histogram": SCORE_HISTOGRAM_SQL,
    "score_percentiles": SCORE_PERCENTILES_SQL,
    "demographic_risk_cube": DEMOGRAPHIC_RISK_CUBE_SQL,
    "decision_accuracy": DECISION_ACCURACY_SQL,
    "score_discrimination": SCORE_DISCRIMINATION_SQL,
    "daily_decision_rates": DAILY_DECISION_RATES_SQL,
    "broker_default_ranking": BROKER_DEFAULT_RANKING_SQL,
    "approval_summary_by_channel": APPROVAL_SUMMARY_BY_CHANNEL_SQL,
    "repeat_applicants": REPEAT_APPLICANTS_SQL,
    "incoming_with_applicant_history": INCOMING_WITH_APPLICANT_HISTORY_SQL,
    "validate_policies": VALIDATE_POLICIES_SQL,
    "policy_comparison": POLICY_COMPARISON_SQL,
    "policy_default_rates": POLICY_DEFAULT_RATES_SQL,
    "incremental_scoring": INCREMENTAL_SCORING_SQL,
    "upsert_latest_decisions": UPSERT_LATEST_DECISIONS_SQL,
    "streaming_decisions": STREAMING_DECISIONS_SQL,
    "streaming_upsert_decisions": UPSERT_LATEST_DECISIONS_SQL,
    "streaming_dedup_redeliveries": STREAMING_DEDUP_REDELIVERIES_SQL,
    "streaming_daily_decision_counts": STREAMING_DAILY_DECISION_COUNTS_SQL,
    "quick_score_and_decide": QUICK_SCORE_AND_DECIDE_SQL,
    "indicator_correlations": INDICATOR_CORRELATIONS_SQL,
    "score_drift_psi": SCORE_DRIFT_PSI_SQL,
    "replay_past_decisions": REPLAY_PAST_DECISIONS_SQL,
}
