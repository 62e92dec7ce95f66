"""Scoring new applications against frozen statistics, and keyed upserts.

The decided history fixes the statistics once; new batches are then scored
row by row against that saved one-row table, so a decision depends only on
the record's own values and earlier decisions never move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.fs import list_dirs
from ..operators.cleaning import clean_loans, split_valid_invalid
from ..operators.decisions import confidence_expr, decision_expr, level_expr, recommendation_expr
from ..operators.history import latest_revision
from ..operators.scoring import risk_category_expr, risk_score_expr
from ..operators.statistics import attach, detach, fit_risk_statistics, load_statistics, save_statistics
from ..policy import DEFAULT_POLICY, Policy
from ..schema import DECISION_COLUMNS

RECORD_KEYS = ("application_id", "revision", "applicant_id", "broker_id", "applied_at", "received_at")


def fit_history_statistics(history: DataFrame, path: str) -> DataFrame:
    """Fit the statistics on cleaned history, save them at ``path`` and load them back."""
    stats = fit_risk_statistics(clean_loans(history))
    save_statistics(stats, path)
    return load_statistics(history.sparkSession, path)


def as_double_amounts(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in ("Income", "LoanAmount") if c in df.columns})


def decide_with(df: DataFrame, stats: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Score and decide rows (already cleaned) against the given statistics row."""
    s = F.col("risk_score")
    conf = F.col("_conf")
    scored = attach(df, stats).withColumn("risk_score", risk_score_expr())
    decided = (
        scored.withColumns(
            {
                "risk_category": risk_category_expr(s, policy.low_risk, policy.medium_risk),
                "approval_decision": decision_expr(s, policy.approve_threshold, policy.reject_threshold),
                "_conf": confidence_expr(s, policy.approve_threshold, policy.reject_threshold),
            }
        )
        .withColumns({"confidence_score": F.round(conf, 3), "confidence_level": level_expr(conf, policy.min_confidence)})
        .withColumn("recommendation", recommendation_expr(F.col("approval_decision"), F.col("confidence_level")))
    )
    return detach(decided).drop("_conf")


def score_records(records: DataFrame, stats: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Clean (outcome not required) and decide records; output keys, times and decisions."""
    clean = clean_loans(as_double_amounts(records), require_label=False)
    keys = [k for k in RECORD_KEYS if k in records.columns]
    return decide_with(clean, stats, policy).select(*keys, *DECISION_COLUMNS)


def incremental_scoring(incoming: DataFrame, stats: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Decide the latest revision of each new application against frozen statistics."""
    return score_records(latest_revision(incoming), stats, policy)


def decide_latest(incoming: DataFrame, stats: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The rows of :func:`incremental_scoring` with all columns of the cleaned record."""
    return decide_with(clean_loans(as_double_amounts(latest_revision(incoming)), require_label=False), stats, policy)


class BatchTable:
    """A table written one batch at a time, each in a folder of its own.

    Writing a batch again replaces its folder, so a replay changes nothing, and its cost depends
    on the batch alone.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def read(self, schema: T.StructType) -> DataFrame:
        """All batches, with their number in ``batch``; without any, an empty table."""
        full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        if not list_dirs(self.spark, self.root):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.root)


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """Per application the decision of its highest revision; of equal revisions the one stored first."""
    rest = [c for c in decisions.columns if c not in ("application_id", "revision", "batch")]
    best = F.max(F.struct("revision", (-F.col("batch")).alias("_first"), *rest)).alias("_best")
    columns = [F.col("application_id") if c == "application_id" else F.col(f"_best.{c}") for c in decisions.columns if c != "batch"]
    return decisions.groupBy("application_id").agg(best).select(*columns)


class KeyedDecisionTable:
    """A decisions table keyed by application_id, and the quarantine of rejected records beside it.

    Merging a batch writes that batch only.  The highest revision is chosen on reading.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.decisions = BatchTable(spark, f"{root}/decisions")
        self.quarantine = BatchTable(spark, f"{root}/quarantine")

    def merge_batch(self, records: DataFrame, stats: DataFrame, batch_id: int, policy: Policy = DEFAULT_POLICY) -> None:
        """Store the batch's decisions; the same ``batch_id`` again replaces them."""
        records = records.persist()
        try:
            _, invalid = split_valid_invalid(as_double_amounts(records), require_label=False)
            self.quarantine.write(invalid, batch_id)
            self.decisions.write(score_records(records, stats, policy), batch_id)
        finally:
            records.unpersist()

    def read(self, schema: T.StructType) -> DataFrame:
        return latest_decisions(self.decisions.read(schema))
