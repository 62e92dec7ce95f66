"""Decisions of nightly runs: what each run did, and how long every decision stood.

A run writes the decisions and the quarantine of its day, each to the day's own folder.  Running a
day again replaces them, so a run can be repeated, resumed after a failure, or done for many days
at once.  Which decision stands is derived on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import utc_day
from ..operators.cleaning import split_valid_invalid
from ..policy import DEFAULT_POLICY, MANUAL_REVIEW, Policy
from ..schema import DECISION_COLUMNS
from .incremental import RECORD_KEYS, as_double_amounts, decide_with


class NightlyDecisions:
    """Decisions and quarantined records under ``root``, one folder per day of receipt."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def run(self, records: DataFrame, stats: DataFrame, policy: Policy = DEFAULT_POLICY) -> None:
        """Decide ``records``, which hold one or more whole days; those without a time are left out."""
        dated = as_double_amounts(records).where("received_at is not null").withColumn("run_date", utc_day(F.col("received_at")))
        valid, invalid = split_valid_invalid(dated, require_label=False)
        self._write(decide_with(valid, stats, policy).select("run_date", *RECORD_KEYS, *DECISION_COLUMNS), "decisions")
        self._write(invalid, "quarantine")

    def _write(self, rows: DataFrame, name: str) -> None:
        # One task per day and few files, unless a day outgrows a task: then Spark splits it.
        rows.hint("rebalance", "run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(f"{self.root}/{name}")

    def _deliveries(self) -> DataFrame:
        """Per application, revision and day: copies delivered, whether they pass, and whether it is the first day."""
        decided = self.spark.read.parquet(f"{self.root}/decisions").select("application_id", "revision", "run_date", "approval_decision")
        failed = self.spark.read.parquet(f"{self.root}/quarantine").select("application_id", "revision", "run_date", F.lit(None).cast("string").alias("approval_decision"))
        daily = decided.unionByName(failed).groupBy("application_id", "revision", "run_date").agg(F.count("*").alias("copies"), F.max("approval_decision").alias("decision"))
        return daily.withColumn("first", F.row_number().over(Window.partitionBy("application_id", "revision").orderBy("run_date")) == 1)

    @staticmethod
    def _winners(deliveries: DataFrame) -> DataFrame:
        """Per application and day with passing records: the best of the day and the decision that stood before."""
        passing = deliveries.where("first and decision is not null")
        best = passing.groupBy("application_id", "run_date").agg(F.max(F.struct("revision", "decision")).alias("best"), F.count("*").alias("passing"))
        earlier = Window.partitionBy("application_id").orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
        return best.withColumn("before", F.max("best").over(earlier)).withColumn("stands", F.expr("before is null or best.revision > before.revision"))

    def history(self) -> DataFrame:
        """Every decision that ever stood: application_id, revision, approval_decision, and the days
        ``stood_from`` (its run) and ``stood_until`` (the run that replaced it; NULL if it stands)."""
        standing = self._winners(self._deliveries()).where("stands")
        until = F.lead("run_date").over(Window.partitionBy("application_id").orderBy("run_date"))
        return standing.select("application_id", "best.revision", F.col("best.decision").alias("approval_decision"), F.col("run_date").alias("stood_from"), until.alias("stood_until"))

    def log(self) -> DataFrame:
        """What each day's run did, and the reviews open after it."""
        deliveries = self._deliveries()
        received = deliveries.groupBy("run_date").agg(
            F.sum("copies").alias("records"), F.sum(F.col("copies") - F.col("first").cast("int")).alias("redeliveries"),
            F.count_if(F.expr("first and decision is null")).alias("quarantined"))
        review = lambda side: F.coalesce((F.col(f"{side}.decision") == MANUAL_REVIEW).cast("int"), F.lit(0))
        decided = self._winners(deliveries).groupBy("run_date").agg(
            F.count_if(F.expr("before is null")).alias("new_decisions"), F.count_if(F.expr("before is not null and stands")).alias("replaced_decisions"),
            F.count_if(F.expr("stands and best.decision <> before.decision")).alias("changed_decisions"),
            F.sum(F.col("passing") - F.col("stands").cast("int")).alias("superseded"),
            F.sum(F.when(F.col("stands"), review("best") - review("before")).otherwise(0)).alias("reviews"))
        # One row per day.
        so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
        return received.join(decided, "run_date", "left").na.fill(0).withColumn("open_reviews", F.sum("reviews").over(so_far)).drop("reviews")
