"""Jobs over a folder of application tables.

Every function here takes a SparkSession and the folder holding the Parquet
tables (``loan_applications``, ``incoming_applications``,
``application_csv_lines``, ``archived_csv_lines``, ``risk_policies``,
``brokers``) and returns a
DataFrame.  Jobs that write files write under a fresh folder beneath the
session's checkpoint root (see :mod:`lendscope.workspace`) and return what
they read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ranking import score_discrimination as _discrimination
from ..operators import analytics, calibration, cleaning, features, history, monitoring, outliers, policies, quality, reconciliation, replay, reports, reruns, scoring, similar, statistics, thresholds
from ..operators import decisions as decide_ops
from ..operators import modeling
from ..plans.enrich import enrich_loans as _enrich
from ..plans.incremental import BatchTable, KeyedDecisionTable, decide_latest, fit_history_statistics, score_records
from ..plans.incremental import incremental_scoring as _incremental
from ..plans.growing import GrowingStatistics
from ..plans.nightly import NightlyDecisions
from ..policy import CONSERVATIVE_POLICY, SCORE_FEATURES
from ..schema import ENRICHED_SCHEMA, HISTORY_SCHEMA
from ..sources import files, intake
from ..sources.tables import read_table, table_path
from ..streaming import decisions as streams
from ..workspace import checkpoint_root, run_folder

HISTORY = "loan_applications"
INCOMING = "incoming_applications"
CSV_LINES = "application_csv_lines"
ARCHIVED_LINES = "archived_csv_lines"
POLICIES = "risk_policies"
BROKERS = "brokers"

# First application day of the held-out period of the default model and of tuned thresholds.
MODEL_TEST_FROM = _dt.datetime(2025, 7, 1, tzinfo=_dt.timezone.utc)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, HISTORY)


def _clean(spark, tables_dir) -> DataFrame:
    return cleaning.clean_loans(_history(spark, tables_dir))


def _enriched(spark, tables_dir) -> DataFrame:
    return _enrich(_history(spark, tables_dir))


def _scored(spark, tables_dir) -> DataFrame:
    """Enriched rows without outlier flags, which alone need quartiles."""
    return _enrich(_history(spark, tables_dir), outliers=False)


def _stored_enriched(spark, tables_dir, columns=None) -> DataFrame:
    """Enriched rows written once under the checkpoint root and read back.

    Jobs that pass over the enriched rows more than once start from this
    stored table, so the enrichment (and its fitted statistics) runs once
    and later passes read only the columns they need.
    """
    path = run_folder(spark, "enriched")
    rows = _scored(spark, tables_dir)
    (rows.select(*columns) if columns else rows).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- cleaning -----------------------------------------------------------------

def drop_missing_required(spark, tables_dir):
    """Rows whose score inputs and outcome are all present, unchanged."""
    return cleaning.drop_missing_required(_history(spark, tables_dir))


def filter_valid_ranges(spark, tables_dir):
    """Rows inside the valid ranges of age, income, amount, credit score, rate."""
    return cleaning.filter_valid_ranges(_history(spark, tables_dir))


def fill_defaults(spark, tables_dir):
    """Every row with missing employment months and credit lines filled."""
    return cleaning.fill_defaults(_history(spark, tables_dir))


def clean_loans(spark, tables_dir):
    """The cleaned history every scoring job starts from."""
    return _clean(spark, tables_dir)


def quarantine_invalid_applications(spark, tables_dir):
    """Rows cleaning rejects with their first failed check, written beside the clean rows."""
    raw = _history(spark, tables_dir)
    valid, invalid = cleaning.split_valid_invalid(raw)
    root = run_folder(spark, "quarantine")
    valid.write.mode("overwrite").parquet(f"{root}/clean")
    invalid.write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine").select(*raw.columns, "reason")


def dedupe_exact_rows(spark, tables_dir):
    """Each distinct application record once."""
    return cleaning.dedupe_exact_rows(_history(spark, tables_dir))


def latest_revision(spark, tables_dir):
    """The current (highest) revision of every incoming application."""
    return history.latest_revision(read_table(spark, tables_dir, INCOMING))


# --- features, scores, flags, decisions ------------------------------------------

def loan_to_income(spark, tables_dir):
    """Cleaned history with the loan-to-income ratio (3 decimals, half up)."""
    return features.loan_to_income(_clean(spark, tables_dir))


def age_groups(spark, tables_dir):
    """Every history row, uncleaned, labelled with its age band (NULL age gives NULL)."""
    return features.age_groups(_history(spark, tables_dir))


def income_brackets(spark, tables_dir):
    """Every history row, uncleaned, labelled with its income bracket (NULL or NaN gives NULL)."""
    return features.income_brackets(_history(spark, tables_dir))


def feature_minmax_stats(spark, tables_dir):
    """Scaling bounds of the five weighted features over cleaned rows."""
    from ..policy import SCORE_WEIGHTS

    st = statistics.moments_wide(_clean(spark, tables_dir))
    rows = []
    for i, (f, w) in enumerate(SCORE_WEIGHTS):
        lo, hi = F.col(statistics.stat_col("min", f)), F.col(statistics.stat_col("max", f))
        rows.append(
            F.struct(
                F.lit(f).alias("feature"),
                F.lit(i + 1).alias("ordinal"),
                F.lit(float(w)).alias("weight"),
                lo.alias("min_value"),
                hi.alias("max_value"),
                F.coalesce(lo.isNotNull() & hi.isNotNull() & (lo != hi), F.lit(False)).alias("usable"),
            )
        )
    return st.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def fit_risk_statistics(spark, tables_dir):
    """Every statistic of the score and outlier steps, saved as a table and read back."""
    stats = statistics.fit_risk_statistics(_clean(spark, tables_dir))
    return statistics.save_statistics(stats, run_folder(spark, "risk-statistics"))


def minmax_scale(spark, tables_dir):
    """Cleaned history with each weighted feature rescaled to [0, 1] against the batch bounds."""
    return scoring.minmax_scale(_clean(spark, tables_dir))


def risk_score(spark, tables_dir):
    """Cleaned history with the batch-relative weighted risk score."""
    return scoring.risk_score(_clean(spark, tables_dir))


def risk_category(spark, tables_dir):
    """Cleaned, scored history banded into Low, Medium and High risk."""
    return scoring.risk_category(scoring.risk_score(_clean(spark, tables_dir)))


def outliers_iqr(spark, tables_dir):
    """Cleaned history with amount and income flagged outside the exact interquartile fences."""
    return outliers.outliers_iqr(_clean(spark, tables_dir))


def outliers_iqr_approx(spark, tables_dir):
    """As outliers_iqr, with quartiles from Spark's quantile sketch (one pass, bounded rank error)."""
    return outliers.outliers_iqr(_clean(spark, tables_dir), exact=False)


def outliers_zscore(spark, tables_dir):
    """Cleaned history with credit scores flagged beyond three sample standard deviations."""
    return outliers.outliers_zscore(_clean(spark, tables_dir))


def outlier_fences(spark, tables_dir):
    """The fences the outlier flags use and how many values fall outside them, per feature."""
    clean = _clean(spark, tables_dir)
    return outliers.outlier_fences(clean, statistics.fit_risk_statistics(clean))


def approval_decision(spark, tables_dir):
    """Cleaned, scored history with decision, rounded confidence and confidence level."""
    return decide_ops.approval_decision(scoring.risk_score(_clean(spark, tables_dir)))


def recommendation(spark, tables_dir):
    """Decided history with the routing instruction for each decision and level."""
    return decide_ops.recommendation(decide_ops.approval_decision(scoring.risk_score(_clean(spark, tables_dir))))


def enrich_loans(spark, tables_dir):
    """Cleaned history with features, score, category, flags and decisions."""
    return _enriched(spark, tables_dir)


def quick_score_and_decide(spark, tables_dir):
    """Score and decide the incoming records as given: no cleaning, bounds from the batch."""
    raw = read_table(spark, tables_dir, INCOMING)
    rows = cleaning.neutralise_non_finite(raw.withColumns({c: F.col(c).cast("double") for c in ("Income", "LoanAmount")}))
    scored = scoring.risk_category(scoring.risk_score(rows))
    decided = decide_ops.approval_decision(scored)
    return decided.select("application_id", "revision", "risk_score", "risk_category", "approval_decision", "confidence_score", "confidence_level")


# --- quality ------------------------------------------------------------------

def duplicate_profile(spark, tables_dir):
    """Rows, distinct whole rows and duplicates of the raw history."""
    return quality.duplicate_profile(_history(spark, tables_dir))


def null_profile(spark, tables_dir):
    """NULL count and share per column of the raw history, from one aggregation."""
    return quality.null_profile(_history(spark, tables_dir))


def daily_quality_metrics(spark, tables_dir):
    """Per application day: rows, duplicates, rows cleaning drops, NULL debt ratios, late arrivals."""
    return quality.daily_quality_metrics(_history(spark, tables_dir))


# --- reports ------------------------------------------------------------------

def segment_summary_risk_category(spark, tables_dir):
    """Segment report per risk category: counts, default rate and spread of every measure."""
    return reports.segment_summary(_scored(spark, tables_dir), ["risk_category"])


def segment_summary_age_group(spark, tables_dir):
    """Segment report per age group."""
    return reports.segment_summary(_scored(spark, tables_dir), ["age_group"])


def segment_summary_income_bracket(spark, tables_dir):
    """Segment report per income bracket."""
    return reports.segment_summary(_scored(spark, tables_dir), ["income_bracket"])


def segment_summary_all_levels(spark, tables_dir):
    """All three segment reports from one grouping-sets aggregation."""
    return reports.segment_summary_levels(_scored(spark, tables_dir))


def approval_summary(spark, tables_dir):
    """Per risk category: decision counts and rates, HIGH-confidence share, mean score and confidence."""
    return reports.approval_summary(_scored(spark, tables_dir))


def approval_statistics(spark, tables_dir):
    """One row of portfolio decision KPIs."""
    return reports.approval_statistics(_scored(spark, tables_dir))


def decision_breakdown(spark, tables_dir):
    """Count and percent share per approval decision."""
    return reports.decision_breakdown(_scored(spark, tables_dir))


def confidence_breakdown(spark, tables_dir):
    """Count and percent share per confidence level."""
    return reports.confidence_breakdown(_scored(spark, tables_dir))


def risk_distribution(spark, tables_dir):
    """Applications per risk category, largest first."""
    return reports.risk_distribution(_scored(spark, tables_dir))


def decision_sample(spark, tables_dir):
    """The ten decided applications first in application-id order, for review."""
    return reports.decision_sample(_scored(spark, tables_dir))


def auto_decisions(spark, tables_dir):
    """The first five HIGH-confidence approvals and rejections in application-id order, for audit."""
    return reports.auto_decisions(_scored(spark, tables_dir))


# --- analytics ----------------------------------------------------------------

def score_histogram(spark, tables_dir):
    """Scores in ten equal-width bands (all bands shown) with each band's default rate."""
    return analytics.score_histogram(_scored(spark, tables_dir))


def score_percentiles(spark, tables_dir):
    """Exact discrete score percentiles, portfolio-wide and per risk category."""
    return analytics.score_percentiles(_stored_enriched(spark, tables_dir, ["risk_score", "risk_category"]))


def score_percentiles_approx(spark, tables_dir):
    """Score percentiles from the quantile sketch, one aggregation pass."""
    return analytics.score_percentiles_approx(_scored(spark, tables_dir))


def demographic_risk_cube(spark, tables_dir):
    """Default rate and mean score for age group x income bracket with all subtotals."""
    return analytics.demographic_risk_cube(_scored(spark, tables_dir))


def indicator_correlations(spark, tables_dir):
    """Pearson correlation of every pair of indicators, outcome and score."""
    return analytics.indicator_correlations(_stored_enriched(spark, tables_dir, list(analytics.CORRELATION_VARIABLES)))


def decision_accuracy(spark, tables_dir):
    """Default rate of approved, rejected and reviewed applications."""
    return analytics.decision_accuracy(_scored(spark, tables_dir))


def score_discrimination(spark, tables_dir):
    """AUC, Gini and Kolmogorov-Smirnov distance of the score against defaults."""
    return _discrimination(_stored_enriched(spark, tables_dir, ["risk_score", "Default"]), "risk_score", "Default")


def score_drift_psi(spark, tables_dir):
    """Stability of the score: shares per band of new decisions against the history."""
    root = run_folder(spark, "drift")
    stats = _frozen_stats(spark, tables_dir, root)
    new = _incremental(read_table(spark, tables_dir, INCOMING), stats)
    return analytics.score_drift_psi(_scored(spark, tables_dir), new)


def daily_decision_rates(spark, tables_dir):
    """Daily series of decision volumes, approval rate, mean score and default rate."""
    return analytics.daily_decision_rates(_scored(spark, tables_dir))


def broker_default_ranking(spark, tables_dir):
    """The twenty brokers with the highest default rate among those with at least 100 applications."""
    unique = cleaning.one_per_key(_clean(spark, tables_dir), "application_id")
    return analytics.broker_default_ranking(unique, read_table(spark, tables_dir, BROKERS))


def approval_summary_by_channel(spark, tables_dir):
    """Decision mix, mean score and default rate per submission channel ('direct' without broker)."""
    return analytics.approval_summary_by_channel(_scored(spark, tables_dir), read_table(spark, tables_dir, BROKERS))


def distinct_applicants_approx(spark, tables_dir):
    """Per broker (NULL = direct): exact applications and approximate distinct applicants."""
    return analytics.distinct_applicants_approx(_history(spark, tables_dir))


def repeat_applicants(spark, tables_dir):
    """Applicants with at least two applications: span, defaults, brokers used."""
    return history.repeat_applicants(cleaning.one_per_key(_history(spark, tables_dir), "application_id"))


def incoming_with_applicant_history(spark, tables_dir):
    """Each new application with the applicant's earlier history applications and defaults.

    Both sides are read at several levels of time, so the columns needed are stored first, and of
    the history only the rows of applicants who apply again.
    """
    root = run_folder(spark, "applicant-history")
    columns = ["application_id", "applicant_id", "applied_at"]
    new = read_table(spark, tables_dir, INCOMING).select("revision", *columns)
    history.latest_revision(new).write.parquet(f"{root}/incoming")
    incoming = spark.read.parquet(f"{root}/incoming")
    past = _history(spark, tables_dir).select("Default", *columns).join(incoming.select("applicant_id").distinct(), "applicant_id", "left_semi")
    cleaning.one_per_key(past, "application_id").write.parquet(f"{root}/past")
    return history.applicant_history(incoming, spark.read.parquet(f"{root}/past"))


# --- policies -----------------------------------------------------------------

def validate_policies(spark, tables_dir):
    """Each policy row with its normalised name, validity and first failed check."""
    return policies.validate_policies(read_table(spark, tables_dir, POLICIES))


def policy_comparison(spark, tables_dir):
    """What every valid policy would decide on the same scored portfolio."""
    return policies.policy_comparison(_scored(spark, tables_dir), read_table(spark, tables_dir, POLICIES))


def policy_default_rates(spark, tables_dir):
    """Per valid policy: applications it would approve, reject or review, and their observed default rates."""
    return policies.policy_default_rates(_scored(spark, tables_dir), read_table(spark, tables_dir, POLICIES))


def replay_past_decisions(spark, tables_dir):
    """Every past month decided with the bounds and policy known then, against observed defaults."""
    return replay.replay_past_decisions(_clean(spark, tables_dir), read_table(spark, tables_dir, POLICIES))


def rerun_decision_changes(spark, tables_dir):
    """How many earlier decisions move from one monthly rerun to the next, only because the batch grew."""
    root = run_folder(spark, "reruns")
    runs, clean = reruns.received_runs(_history(spark, tables_dir))
    reruns.statistics_by_run(clean, runs).write.parquet(f"{root}/statistics")
    reruns.first_received(clean).write.parquet(f"{root}/applications")
    statistics_, applications = (spark.read.parquet(f"{root}/{name}") for name in ("statistics", "applications"))
    reruns.changed_applications(applications, statistics_).write.parquet(f"{root}/changed")
    return reruns.change_counts(statistics_.select("month"), applications, spark.read.parquet(f"{root}/changed"))


# --- incremental decisions ------------------------------------------------------

def _frozen_stats(spark, tables_dir, root: str) -> DataFrame:
    return fit_history_statistics(_history(spark, tables_dir), f"{root}/statistics")


def incremental_scoring(spark, tables_dir):
    """Latest revisions of new applications decided against frozen history statistics;
    the decisions are appended to a results table."""
    root = run_folder(spark, "incremental")
    stats = _frozen_stats(spark, tables_dir, root)
    decided = _incremental(read_table(spark, tables_dir, INCOMING), stats)
    decided.write.mode("append").parquet(f"{root}/decisions")
    return spark.read.parquet(f"{root}/decisions")


def _received_batches(incoming: DataFrame) -> list:
    """Monthly received_at boundaries of the feed (a handful of values)."""
    months = incoming.select(F.date_trunc("month", "received_at").alias("m")).distinct().orderBy("m").collect()
    return [r["m"] for r in months]


def _decision_schema(spark, tables_dir, stats: DataFrame) -> T.StructType:
    return score_records(read_table(spark, tables_dir, INCOMING), stats).schema


def upsert_latest_decisions(spark, tables_dir):
    """Merge the feed into a keyed decisions table batch by batch, in received_at order."""
    root = run_folder(spark, "upsert")
    stats = _frozen_stats(spark, tables_dir, root)
    incoming = read_table(spark, tables_dir, INCOMING)
    table = KeyedDecisionTable(spark, f"{root}/decisions")
    for batch_id, month in enumerate(_received_batches(incoming)):
        received = (F.col("received_at") >= F.lit(month)) & (F.col("received_at") < F.add_months(F.lit(month), 1).cast("timestamp"))
        table.merge_batch(incoming.where(received), stats, batch_id)
    return table.read(_decision_schema(spark, tables_dir, stats))


def nightly_decision_runs(spark, tables_dir):
    """What each nightly run did to the decisions: new, replaced, changed, quarantined, and open reviews."""
    root = run_folder(spark, "nightly")
    nights = NightlyDecisions(spark, f"{root}/decisions")
    nights.run(read_table(spark, tables_dir, INCOMING), _frozen_stats(spark, tables_dir, root))
    return nights.log()


# --- monitoring -----------------------------------------------------------------

def _decided_new(spark, tables_dir) -> DataFrame:
    """Latest new applications, decided against the bounds of the cleaned history."""
    return decide_latest(read_table(spark, tables_dir, INCOMING), statistics.moments_wide(_clean(spark, tables_dir)))


def outliers_any_column(spark, tables_dir):
    """Every outlying value of every numeric column, by both outlier methods, for data review."""
    return monitoring.outlying_values(_clean(spark, tables_dir))


def decision_reasons(spark, tables_dir):
    """Why each new application wasn't approved: the features that raised its score most."""
    return monitoring.decision_reasons(_decided_new(spark, tables_dir), _clean(spark, tables_dir))


def applicant_exposure(spark, tables_dir):
    """Requested amounts per applicant over open and decided applications, for concentration limits."""
    # Finding the latest revision sorts whole records, so only the needed columns go in.
    incoming = history.latest_revision(read_table(spark, tables_dir, INCOMING).select("application_id", "revision", "applicant_id", "LoanAmount"))
    return monitoring.applicant_exposure(incoming, cleaning.one_per_key(_history(spark, tables_dir), "application_id"))


def expected_default_amount(spark, tables_dir):
    """Expected defaults and money at risk among new applications, per risk category and channel."""
    return monitoring.expected_default_amount(_decided_new(spark, tables_dir), _scored(spark, tables_dir), read_table(spark, tables_dir, BROKERS))


def broker_decision_drift(spark, tables_dir):
    """Each broker's decision mix on new applications against its history, the largest moves flagged."""
    return monitoring.broker_decision_drift(_scored(spark, tables_dir), _decided_new(spark, tables_dir))


def score_drift_by_segment(spark, tables_dir):
    """Monthly stability of the score per risk category and channel, to see which segment drifts first."""
    past = _stored_enriched(spark, tables_dir, ["broker_id", "risk_score", "risk_category"])
    return monitoring.score_drift_by_segment(past, _decided_new(spark, tables_dir), read_table(spark, tables_dir, BROKERS))


def decision_accuracy_by_policy(spark, tables_dir):
    """Observed default rates of what each valid policy would approve and reject."""
    rates = policy_default_rates(spark, tables_dir)
    return rates.drop(*(c for c in rates.columns if c.startswith("manual_review")))


def comparable_past_cases(spark, tables_dir):
    """The five most similar past applications of each one in manual review, and how they turned out."""
    stats = statistics.moments_wide(_clean(spark, tables_dir))
    new = _decided_new(spark, tables_dir).where("approval_decision = 'MANUAL_REVIEW' and risk_score is not null")
    past = scoring.risk_score(_clean(spark, tables_dir), stats).where("risk_score is not null")
    once = cleaning.one_per_key(similar.scaled_features(past, stats).select("application_id", "place", "Default"), "application_id")
    return similar.similar_cases(similar.scaled_features(new, stats), once)


def grow_risk_statistics(spark, tables_dir):
    """Scoring and outlier statistics after each monthly batch, grown from saved states."""
    clean = _clean(spark, tables_dir).withColumn("month", replay.month_of(F.col("received_at")))
    grown = GrowingStatistics(spark, run_folder(spark, "growing-statistics"))
    for month in [r["month"] for r in clean.select("month").distinct().orderBy("month").collect()]:
        grown.add(clean.where(F.col("month") == F.lit(month)), month)
    return grown.read()


# --- streaming ------------------------------------------------------------------

def _incoming(spark, tables_dir) -> DataFrame:
    """The incoming table as a stream, whether it is a file or a folder of files."""
    return streams.incoming_stream(spark, streams.table_pattern(table_path(tables_dir, INCOMING)), read_table(spark, tables_dir, INCOMING).schema)


def streaming_dedup_redeliveries(spark, tables_dir):
    """The incoming feed as a stream with each record passed on once."""
    root = run_folder(spark, "stream-dedup")
    stream, table = _incoming(spark, tables_dir), BatchTable(spark, f"{root}/out")
    streams.run_once_each(stream, table, stream.schema, f"{root}/checkpoint")
    return table.read(stream.schema).drop("batch")


def streaming_decisions(spark, tables_dir):
    """Incoming records decided continuously against frozen history statistics."""
    root = run_folder(spark, "stream-decisions")
    decided = streams.decide_stream(_incoming(spark, tables_dir), _frozen_stats(spark, tables_dir, root))
    table = BatchTable(spark, f"{root}/out")
    streams.run_once_each(decided, table, decided.schema, f"{root}/checkpoint")
    return table.read(decided.schema).drop("batch")


def streaming_daily_decision_counts(spark, tables_dir):
    """Running decision counts per application day, correct for late records."""
    root = run_folder(spark, "stream-daily")
    decided = streams.decide_stream(_incoming(spark, tables_dir), _frozen_stats(spark, tables_dir, root))
    counts = BatchTable(spark, f"{root}/counts")
    streams.run_daily_counts(decided, BatchTable(spark, f"{root}/seen"), counts, f"{root}/checkpoint")
    return streams.total_counts(counts)


def streaming_upsert_decisions(spark, tables_dir):
    """A keyed decisions table kept current from the stream, highest revision winning."""
    root = run_folder(spark, "stream-upsert")
    stats = _frozen_stats(spark, tables_dir, root)
    table = KeyedDecisionTable(spark, f"{root}/decisions")
    streams.run_upsert(_incoming(spark, tables_dir), stats, table, f"{root}/checkpoint")
    return table.read(_decision_schema(spark, tables_dir, stats))


# --- files ----------------------------------------------------------------------

def read_applications_csv(spark, tables_dir):
    """History written as headed CSV files, read back by header name into its schema."""
    path = run_folder(spark, "applications-csv")
    files.write_applications(_history(spark, tables_dir), path, "csv")
    return files.read_applications(spark, path, "csv", HISTORY_SCHEMA)


def read_applications_json(spark, tables_dir):
    """History written as JSON Lines and read back into its schema."""
    path = run_folder(spark, "applications-json")
    files.write_applications(_history(spark, tables_dir), path, "json")
    return files.read_applications(spark, path, "json", HISTORY_SCHEMA)


def read_applications_parquet(spark, tables_dir):
    """Both feeds in one application schema with a source column."""
    return files.unify_feeds(_history(spark, tables_dir), read_table(spark, tables_dir, INCOMING), HISTORY_SCHEMA)


def _write_read_enriched(spark, tables_dir, fmt: str) -> DataFrame:
    path = run_folder(spark, f"enriched-{fmt}")
    files.write_applications(_enriched(spark, tables_dir), path, fmt)
    return files.read_applications(spark, path, fmt, ENRICHED_SCHEMA, same_header=True)


def write_applications_parquet(spark, tables_dir):
    """Enriched rows written as Parquet (overwrite) and read back."""
    return _write_read_enriched(spark, tables_dir, "parquet")


def write_applications_csv(spark, tables_dir):
    """Enriched rows written as headed CSV (overwrite) and read back with their schema."""
    return _write_read_enriched(spark, tables_dir, "csv")


def write_applications_json(spark, tables_dir):
    """Enriched rows written as JSON Lines (overwrite) and read back with their schema."""
    return _write_read_enriched(spark, tables_dir, "json")


def write_partitioned_by_risk(spark, tables_dir):
    """Enriched rows written as Parquet in one folder per risk category and read back."""
    path = run_folder(spark, "enriched-by-risk")
    files.write_applications(_enriched(spark, tables_dir), path, "parquet", partition_by=["risk_category"])
    return files.read_applications(spark, path, "parquet", ENRICHED_SCHEMA)


def write_segment_reports(spark, tables_dir):
    """Segment reports written as one headed CSV file per level and read back."""
    from ..plans.portfolio import write_segment_reports as _write

    base = run_folder(spark, "reports") + "/portfolio"
    return _write(_scored(spark, tables_dir), base)


def write_json_summary_reports(spark, tables_dir):
    """Segment and approval summaries written as JSON Lines; the approval summary read back."""
    from ..plans.portfolio import write_json_reports

    base = run_folder(spark, "json-reports") + "/portfolio"
    return write_json_reports(_scored(spark, tables_dir), base)


def csv_intake_validation(spark, tables_dir):
    """Typed rows of the valid intake lines; rejected lines are written to a quarantine table."""
    classified = intake.classify_lines(read_table(spark, tables_dir, CSV_LINES))
    root = run_folder(spark, "intake")
    classified.write.mode("overwrite").parquet(f"{root}/classified")
    stored = spark.read.parquet(f"{root}/classified")
    intake.rejected_lines(stored).write.mode("overwrite").parquet(f"{root}/quarantine")
    intake.file_summary(stored).write.mode("overwrite").parquet(f"{root}/counts")
    return intake.valid_rows(stored)


def csv_intake_file_summary(spark, tables_dir):
    """Per intake file: header, blank, valid and rejected line counts."""
    return intake.file_summary(intake.classify_lines(read_table(spark, tables_dir, CSV_LINES)))


def intake_file_reconciliation(spark, tables_dir):
    """Per intake file: rows that the history has, and the file that repeats most of them."""
    lines = read_table(spark, tables_dir, CSV_LINES).unionByName(read_table(spark, tables_dir, ARCHIVED_LINES))
    # Spark moves a filter below the parsing it depends on and then repeats that for every check, so parsed lines are stored first.
    parsed = run_folder(spark, "parsed-lines")
    intake.classify_lines(lines).drop("line", "reason").write.parquet(parsed)
    return reconciliation.reconcile_files(intake.valid_rows(spark.read.parquet(parsed)), lines, _history(spark, tables_dir))


# --- models -------------------------------------------------------------------

def score_calibration(spark, tables_dir):
    """The default probability behind each range of risk scores, saved and read back."""
    path = run_folder(spark, "calibration")
    calibration.score_calibration(_scored(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def stress_test_portfolio(spark, tables_dir):
    """Risk categories, approvals and expected defaults if rates rose, incomes fell or credit scores dropped."""
    rows = run_folder(spark, "stress-rows")
    _clean(spark, tables_dir).select(*SCORE_FEATURES, "Default").write.parquet(rows)
    return calibration.stress_test(spark.read.parquet(rows))


def _model_split(spark, tables_dir):
    # Model fitting passes over its input several times: store it once.
    path = run_folder(spark, "model-rows")
    cleaning.one_per_key(_clean(spark, tables_dir), "application_id").write.mode("overwrite").parquet(path)
    unique = spark.read.parquet(path)
    test_from = F.lit(MODEL_TEST_FROM).cast("timestamp")
    return unique.where(F.col("applied_at") < test_from), unique.where(F.col("applied_at") >= test_from)


def default_model_training(spark, tables_dir):
    """Fit the default model on applications before the cut date, save it, and
    predict the held-out applications from the cut date on."""
    from pyspark.ml import PipelineModel

    train, test = _model_split(spark, tables_dir)
    model = modeling.train_default_model(train)
    if model is None:
        return modeling.predict_default(None, test)
    path = run_folder(spark, "default-model")
    model.write().save(path)
    return modeling.predict_default(PipelineModel.load(path), test)


def default_model_scoring(spark, tables_dir):
    """Score the current revision of each new application with the saved default model."""
    rows = run_folder(spark, "model-rows")
    cleaning.one_per_key(_clean(spark, tables_dir), "application_id").write.parquet(rows)
    model = modeling.saved_default_model(spark.read.parquet(rows), f"{checkpoint_root(spark)}/default-models")
    new = cleaning.clean_loans(history.latest_revision(read_table(spark, tables_dir, INCOMING)), require_label=False)
    return modeling.predict_default(model, new, keep=("application_id", "revision"))


def learned_score_weights(spark, tables_dir):
    """Logistic-regression weights of the scaled score features, estimated from defaults."""
    return modeling.learned_score_weights(_clean(spark, tables_dir), work_path=run_folder(spark, "weight-rows"))


def tune_decision_thresholds(spark, tables_dir):
    """Thresholds that keep to accepted default rates before the cut date, and what they decide from then on."""
    path = run_folder(spark, "decided-scores")
    unique = cleaning.one_per_key(_scored(spark, tables_dir).select("application_id", "applied_at", "risk_score", "Default"), "application_id")
    unique.write.parquet(path)
    rows, test_from = spark.read.parquet(path), F.lit(MODEL_TEST_FROM).cast("timestamp")
    return thresholds.tune_thresholds(rows.where(F.col("applied_at") < test_from), rows.where(F.col("applied_at") >= test_from))


# --- the batch job ----------------------------------------------------------------

def portfolio_risk_job(spark, tables_dir):
    """The full batch job; returns the enriched rows read back from its Parquet output."""
    from ..plans.portfolio import run_portfolio_job

    return run_portfolio_job(_history(spark, tables_dir), run_folder(spark, "portfolio-job")).enriched


def intake_portfolio_job(spark, tables_dir):
    """The batch job over raw intake files, under a cautious configuration: JSON Lines appended by
    risk category and age group, and one CSV summary for each of these two levels."""
    from ..plans.portfolio import JobConfig, run_intake_job

    config = JobConfig(
        policy=CONSERVATIVE_POLICY, score_features=("CreditScore", "InterestRate", "DTIRatio", "LoanTerm"), output_format="json",
        save_mode="append", partition_by=("risk_category", "age_group"), report_levels=("risk_category", "age_group"))
    return run_intake_job(read_table(spark, tables_dir, CSV_LINES), run_folder(spark, "intake-job"), config).portfolio.enriched
