"""The portfolio batch job and its report writers.

The job enriches the applications once, writes them as Parquet partitioned by
risk category, and reads that written table back for every later output, so
the enrichment (and its statistics) is computed exactly once and the lineage
of the reports starts at durable files.  Segment reports for all levels come
from one grouping-sets aggregation; the KPI rows come from one small
aggregate of category x decision x confidence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.fs import list_dirs, list_files
from ..operators import cleaning, quality, reports
from ..operators.reports import SEGMENT_LEVELS
from ..plans.enrich import enrich_loans
from ..policy import DEFAULT_POLICY, SCORE_FEATURES, SCORE_WEIGHTS, Policy
from ..sources import files, intake

SEGMENT_READBACK_COLUMNS = (
    ("total_count", T.LongType()),
    ("default_count", T.LongType()),
    ("default_rate", T.DoubleType()),
    ("risk_score_mean", T.DoubleType()),
)


def write_segment_reports(enriched: DataFrame, base: str, levels=SEGMENT_LEVELS) -> DataFrame:
    """Write each level's segment summary as one headed CSV file in ``<base>_summary_<level>``.

    All levels are aggregated together once and stored; each level's file is
    then cut from that small stored result.  Returns the files read back by
    header name: level, group_value, total_count, default_count,
    default_rate, risk_score_mean.
    """
    spark = enriched.sparkSession
    all_levels = f"{base}_summary_all_levels"
    reports.segment_summary_levels(enriched, levels).write.mode("overwrite").parquet(all_levels)
    stored = spark.read.parquet(all_levels)
    parts = []
    for level in levels:
        one = stored.where(F.col("level") == level).drop("level").withColumnRenamed("group_value", level)
        path = f"{base}_summary_{level}"
        files.write_single_csv(one, path)
        schema = T.StructType([T.StructField(level, T.StringType())] + [T.StructField(n, t) for n, t in SEGMENT_READBACK_COLUMNS])
        back = files.read_report_csv(spark, path, schema)
        parts.append(back.select(F.lit(level).alias("level"), F.col(level).alias("group_value"), *[n for n, _ in SEGMENT_READBACK_COLUMNS]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


APPROVAL_JSON_SCHEMA = T.StructType(
    [
        T.StructField("risk_category", T.StringType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("approved_count", T.LongType()),
        T.StructField("rejected_count", T.LongType()),
        T.StructField("manual_review_count", T.LongType()),
        T.StructField("approval_rate", T.DoubleType()),
    ]
)


def write_json_reports(enriched: DataFrame, base: str) -> DataFrame:
    """Write the all-levels segment summary and the approval summary as JSON Lines
    (NULL fields kept as null) and return the approval summary read back."""
    spark = enriched.sparkSession
    files.write_applications(reports.segment_summary_levels(enriched).coalesce(1), f"{base}_segment_summary", "json")
    files.write_applications(reports.approval_summary(enriched).coalesce(1), f"{base}_approval_summary", "json")
    return spark.read.schema(APPROVAL_JSON_SCHEMA).json(f"{base}_approval_summary")


SAVE_MODES = ("append", "overwrite", "error", "ignore")


@dataclass(frozen=True)
class JobConfig:
    """What a caller may choose for a run of the batch job.

    Of ``score_features`` those without a weight add nothing.  With ``save_mode`` "append", the rows
    of each ``run_id`` are added once: running it again leaves what it wrote before.
    """

    policy: Policy = DEFAULT_POLICY
    score_features: tuple[str, ...] = SCORE_FEATURES
    output_format: str = "parquet"
    save_mode: str = "overwrite"
    partition_by: tuple[str, ...] = ("risk_category",)
    report_levels: tuple[str, ...] = SEGMENT_LEVELS
    run_id: str = "first"

    def __post_init__(self) -> None:
        files.check_format(self.output_format)
        if self.save_mode not in SAVE_MODES:
            raise ValueError(f"unsupported save mode {self.save_mode!r}; use one of {SAVE_MODES}")

    @property
    def weights(self) -> list[tuple[str, float]]:
        known = dict(SCORE_WEIGHTS)
        return [(f, known[f]) for f in self.score_features if f in known]


@dataclass
class PortfolioOutputs:
    enriched: DataFrame
    raw_duplicates: DataFrame
    raw_nulls: DataFrame
    enriched_duplicates: DataFrame
    enriched_nulls: DataFrame
    segment_reports: DataFrame
    risk_distribution: DataFrame
    approval_statistics: DataFrame
    decision_breakdown: DataFrame
    confidence_breakdown: DataFrame


@dataclass
class IntakeOutputs:
    portfolio: PortfolioOutputs
    rejected_lines: DataFrame
    rejected_rows: DataFrame


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _store_profiles(df: DataFrame, base: str) -> tuple[DataFrame, DataFrame]:
    """The duplicate and NULL profiles of ``df``, which is read once for both."""
    counts = _store(quality.profile_counts(df), f"{base}_counts")
    return _store(quality.duplicate_profile(df, counts), f"{base}_duplicates"), _store(quality.null_profile(df, counts), f"{base}_nulls")


def _run_to_append(spark: SparkSession, path: str, run_id: str) -> tuple[str, bool]:
    """Folder for the rows of ``run_id`` below ``path``, and whether it is finished already.

    An attempt that broke off has no success marker; the next one takes a folder of its own.
    """
    tried = [folder for folder in list_dirs(spark, path) if folder.rsplit("/", 1)[-1].startswith(f"run={run_id}.")]
    finished = [folder for folder in tried if list_files(spark, folder, "_SUCCESS")]
    return (finished[0], True) if finished else (f"{path}/run={run_id}.{len(tried)}", False)


def write_enriched(rows: DataFrame, path: str, config: JobConfig) -> DataFrame:
    """Write the rows as configured and return those of this run, read back."""
    spark = rows.sparkSession
    mode, finished = config.save_mode, False
    if mode == "append":
        path, finished = _run_to_append(spark, path, config.run_id)
        mode = "error"
    if not finished:
        # Plain JSON files end in .json and can be read by several tasks.
        options = {"compression": "none"} if files.check_format(config.output_format) == "json" else None
        files.write_applications(rows, path, config.output_format, mode, config.partition_by, options)
    return files.read_applications(spark, path, config.output_format, rows.schema)


def run_portfolio_job(raw: DataFrame, root: str, config: JobConfig = JobConfig()) -> PortfolioOutputs:
    """Profile, enrich once, write partitioned results, reports and KPIs under ``root``."""
    raw_dup, raw_null = _store_profiles(raw, f"{root}/quality/raw")
    enriched = write_enriched(enrich_loans(raw, config.policy, weights=config.weights), f"{root}/enriched", config)

    enr_dup, enr_null = _store_profiles(enriched, f"{root}/quality/enriched")
    segments = write_segment_reports(enriched, f"{root}/segments", config.report_levels)

    # One tiny aggregate serves the distribution, the KPI row and both breakdowns.
    mix = _store(
        enriched.groupBy("risk_category", "approval_decision", "confidence_level").agg(F.count(F.lit(1)).alias("_n")),
        f"{root}/kpis/mix",
    )
    dist = _store(_weighted_distribution(mix), f"{root}/kpis/risk_distribution")
    kpi = _store(_weighted_statistics(mix), f"{root}/kpis/approval_statistics")
    dec = _store(_weighted_breakdown(mix, "approval_decision"), f"{root}/kpis/decision_breakdown")
    conf = _store(_weighted_breakdown(mix, "confidence_level"), f"{root}/kpis/confidence_breakdown")
    return PortfolioOutputs(enriched, raw_dup, raw_null, enr_dup, enr_null, segments, dist, kpi, dec, conf)


def run_intake_job(lines: DataFrame, root: str, config: JobConfig = JobConfig()) -> IntakeOutputs:
    """The batch job over raw intake lines.

    Lines that don't parse and rows that cleaning rejects are set aside with the reason.  Without
    any row left, every output is written all the same and holds nothing to report.
    """
    lines = _store(intake.classify_lines(lines), f"{root}/lines")
    rows = intake.valid_rows(lines).drop("line_number")
    rejected = _store(intake.rejected_lines(lines), f"{root}/quarantine/lines")
    invalid = _store(cleaning.quarantine_invalid(rows), f"{root}/quarantine/rows")
    return IntakeOutputs(run_portfolio_job(rows, root, config), rejected, invalid)


def _weighted_distribution(mix: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    counts = mix.groupBy("risk_category").agg(F.sum("_n").cast("long").alias("count"))
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc("count"), F.col("risk_category"))
    return counts.select("risk_category", "count", F.row_number().over(w).cast("int").alias("position")).orderBy("position")


def _weighted_statistics(mix: DataFrame) -> DataFrame:
    from ..functions.columns import percent

    n = F.col("_n")
    agg = mix.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("total_applications"),
        F.coalesce(F.sum(F.when(F.col("approval_decision") == "APPROVE", n)), F.lit(0)).alias("_a"),
        F.coalesce(F.sum(F.when(F.col("approval_decision") == "MANUAL_REVIEW", n)), F.lit(0)).alias("_m"),
        F.coalesce(F.sum(F.when(F.col("confidence_level") == "HIGH", n)), F.lit(0)).alias("_h"),
    )
    t = F.col("total_applications")
    manual = F.when(t == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.col("_m") / t)
    return agg.select(
        "total_applications",
        percent(F.col("_a"), t).alias("approval_rate"),
        percent(F.col("_m"), t).alias("manual_review_rate"),
        percent(F.col("_h"), t).alias("high_confidence_rate"),
        F.round(F.lit(100.0) - manual, 2).alias("auto_decision_rate"),
    )


def _weighted_breakdown(mix: DataFrame, key: str) -> DataFrame:
    from pyspark.sql import Window

    counts = mix.groupBy(key).agg(F.sum("_n").cast("long").alias("count"))
    total = F.sum("count").over(Window.partitionBy(F.lit(0)))
    return counts.select(key, "count", F.round(F.lit(100.0) * F.col("count") / total, 2).alias("percent"))
