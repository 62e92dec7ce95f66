"""Outlier flags: interquartile fences and three-sigma limits.

Flags are informational; no row is dropped and a flag is never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..policy import ZSCORE_LIMIT
from .statistics import attach, detach, moments_wide, quartiles_wide, stat_col, with_derived


def iqr_fences(feature: str) -> tuple[Column, Column]:
    """The attached fences q1 - 1.5 IQR and q3 + 1.5 IQR."""
    return F.col(stat_col("lower", feature)), F.col(stat_col("upper", feature))


def iqr_flag(feature: str) -> Column:
    lower, upper = iqr_fences(feature)
    x = F.col(feature).cast("double")
    return F.coalesce((x < lower) | (x > upper), F.lit(False))


def zscore_flag(feature: str) -> Column:
    mean, std = F.col(stat_col("mean", feature)), F.col(stat_col("stddev", feature))
    x = F.col(feature).cast("double")
    return F.coalesce(F.try_divide(F.abs(x - mean), std) > F.lit(ZSCORE_LIMIT), F.lit(False))


def outliers_iqr(df: DataFrame, features=("LoanAmount", "Income"), stats: DataFrame | None = None, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Add ``<feature>_outlier`` for values strictly outside [q1 - 1.5 IQR, q3 + 1.5 IQR]."""
    stats = stats if stats is not None else quartiles_wide(df, features, exact=exact, accuracy=accuracy)
    return detach(attach(df, stats).withColumns({f"{f}_outlier": iqr_flag(f) for f in features}))


def outliers_zscore(df: DataFrame, feature: str = "CreditScore", stats: DataFrame | None = None) -> DataFrame:
    """Add ``<feature>_outlier``: |x - mean| / sample stddev > 3."""
    stats = stats if stats is not None else moments_wide(df, (feature,))
    return detach(attach(df, stats).withColumn(f"{feature}_outlier", zscore_flag(feature)))


def outlier_fences(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Fences and outlier counts of the job's three flags, one row per feature."""
    rows = attach(df.select("LoanAmount", "Income", "CreditScore"), stats)
    aggs = []
    for f in ("LoanAmount", "Income"):
        aggs += [F.count(F.col(f)).alias(f"{f}_n"), F.count_if(iqr_flag(f)).alias(f"{f}_o")]
    aggs += [F.count(F.col("CreditScore")).alias("CreditScore_n"), F.count_if(zscore_flag("CreditScore")).alias("CreditScore_o")]
    counts = rows.agg(*aggs)
    # one-row tables on both sides
    both = counts.crossJoin(with_derived(stats))
    entries = []
    for f in ("LoanAmount", "Income"):
        lower, upper = iqr_fences(f)
        entries.append(
            F.struct(
                F.lit(f).alias("feature"),
                F.lit("iqr").alias("method"),
                F.col(stat_col("q1", f)).alias("q1"),
                F.col(stat_col("q3", f)).alias("q3"),
                F.lit(None).cast("double").alias("mean"),
                F.lit(None).cast("double").alias("stddev"),
                lower.alias("lower_fence"),
                upper.alias("upper_fence"),
                F.col(f"{f}_n").cast("long").alias("n_values"),
                F.col(f"{f}_o").cast("long").alias("n_outliers"),
            )
        )
    mean, std = F.col(stat_col("mean", "CreditScore")), F.col(stat_col("stddev", "CreditScore"))
    entries.append(
        F.struct(
            F.lit("CreditScore").alias("feature"),
            F.lit("zscore").alias("method"),
            F.lit(None).cast("double").alias("q1"),
            F.lit(None).cast("double").alias("q3"),
            mean.alias("mean"),
            std.alias("stddev"),
            (mean - F.lit(ZSCORE_LIMIT) * std).alias("lower_fence"),
            (mean + F.lit(ZSCORE_LIMIT) * std).alias("upper_fence"),
            F.col("CreditScore_n").cast("long").alias("n_values"),
            F.col("CreditScore_o").cast("long").alias("n_outliers"),
        )
    )
    return both.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
