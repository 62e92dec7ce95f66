"""Population statistics of the scoring and outlier steps: fit once, reuse.

``fit_risk_statistics`` returns a one-row DataFrame (a global aggregate, so its
size is fixed) holding every statistic the score and the outlier flags need.
Attaching it to row-level data is a broadcast of that single row.  The same
statistics can be saved in long form (``stat, feature, value``) and loaded back
to score later batches against frozen values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.quantiles import approx_quantiles, exact_quantiles
from ..policy import SCORE_FEATURES

IQR_FEATURES = ("LoanAmount", "Income")
ZSCORE_FEATURES = ("CreditScore",)
STAT_PREFIX = "_st_"


def stat_col(stat: str, feature: str) -> str:
    return f"{STAT_PREFIX}{feature}_{stat}"


def _long(df: DataFrame, features) -> DataFrame:
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])).alias("_x")
    ).select("_x.feature", "_x.value")


def quartiles_wide(df: DataFrame, features=IQR_FEATURES, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """One row with q1 and q3 of each feature (discrete, never interpolated)."""
    long = _long(df, features)
    if exact:
        q = exact_quantiles(long, "value", [0.25, 0.75], by=["feature"])
    else:
        q = approx_quantiles(long, "value", [0.25, 0.75], by=["feature"], accuracy=accuracy)
    aggs = []
    for f in features:
        for p, name in ((0.25, "q1"), (0.75, "q3")):
            aggs.append(F.max(F.when((F.col("feature") == f) & (F.col("p") == p), F.col("value"))).alias(stat_col(name, f)))
    return q.agg(*aggs)


def moments_wide(df: DataFrame, zscore=ZSCORE_FEATURES) -> DataFrame:
    """One row with min, max and count of the score features and mean/stddev of the ``zscore`` ones.

    Features absent from ``df`` are skipped."""
    aggs = []
    for f in [f for f in SCORE_FEATURES if f in df.columns]:
        x = F.col(f).cast("double")
        aggs += [F.min(x).alias(stat_col("min", f)), F.max(x).alias(stat_col("max", f)), F.count(x).alias(stat_col("count", f))]
    for f in [f for f in zscore if f in df.columns]:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(stat_col("mean", f)), F.stddev_samp(x).alias(stat_col("stddev", f))]
    return df.agg(*aggs)


def fit_risk_statistics(clean: DataFrame, exact_quartiles: bool = True, accuracy: int = 10000) -> DataFrame:
    """Fit min/max (score), q1/q3 (IQR flags), mean/stddev (z-score flag).

    ``clean`` must already be cleaned (NaN and infinity are NULL).  The moments
    are one aggregation pass; exact quartiles add the two-pass bucketed search
    of :func:`exact_quantiles` over the two IQR columns.
    """
    # Both sides are global aggregates: one row each.
    return moments_wide(clean).crossJoin(quartiles_wide(clean, exact=exact_quartiles, accuracy=accuracy))


# Order of the long form: (stat, feature) pairs.
LONG_ORDER = (
    [("min", f) for f in SCORE_FEATURES]
    + [("max", f) for f in SCORE_FEATURES]
    + [(s, f) for f in IQR_FEATURES for s in ("q1", "q3")]
    + [(s, f) for f in ZSCORE_FEATURES for s in ("mean", "stddev")]
    + [("count", f) for f in SCORE_FEATURES]
)


def statistics_long(wide: DataFrame) -> DataFrame:
    """The statistics row as (stat, feature, value) rows, 21 in all."""
    return wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("stat"), F.lit(f).alias("feature"), F.col(stat_col(s, f)).cast("double").alias("value")) for s, f in LONG_ORDER])
        ).alias("_r")
    ).select("_r.stat", "_r.feature", "_r.value")


def statistics_wide(long: DataFrame) -> DataFrame:
    """Inverse of :func:`statistics_long`: one row, one column per statistic."""
    aggs = []
    for s, f in LONG_ORDER:
        v = F.max(F.when((F.col("stat") == s) & (F.col("feature") == f), F.col("value")))
        aggs.append((v.cast("long") if s == "count" else v).alias(stat_col(s, f)))
    return long.agg(*aggs)


def save_statistics(wide: DataFrame, path: str) -> DataFrame:
    """Write the statistics in long form (overwrite) and return them read back."""
    statistics_long(wide).coalesce(1).write.mode("overwrite").parquet(path)
    return wide.sparkSession.read.parquet(path)


def load_statistics(spark, path: str) -> DataFrame:
    """Saved long-form statistics as the one-row wide form used by the operators."""
    return statistics_wide(spark.read.parquet(path))


def with_derived(stats: DataFrame) -> DataFrame:
    """Add values derived from the fitted statistics, computed once on the one-row table:
    each score feature's span and usability, and each IQR feature's fences."""
    from ..policy import IQR_MULTIPLIER

    cols = {}
    for f in SCORE_FEATURES:
        lo, hi = stat_col("min", f), stat_col("max", f)
        if lo in stats.columns and hi in stats.columns:
            cols[stat_col("span", f)] = F.col(hi) - F.col(lo)
            cols[stat_col("usable", f)] = F.coalesce(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) != F.col(hi)), F.lit(False))
    for q1 in [c for c in stats.columns if c.startswith(STAT_PREFIX) and c.endswith("_q1")]:
        f = q1[len(STAT_PREFIX) : -len("_q1")]
        q3 = stat_col("q3", f)
        if q3 in stats.columns:
            iqr = F.col(q3) - F.col(q1)
            cols[stat_col("lower", f)] = F.col(q1) - F.lit(IQR_MULTIPLIER) * iqr
            cols[stat_col("upper", f)] = F.col(q3) + F.lit(IQR_MULTIPLIER) * iqr
    return stats.withColumns(cols) if cols else stats


def attach(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Add the statistics columns to every row (broadcast of a one-row table)."""
    return df.crossJoin(F.broadcast(with_derived(stats)))


def detach(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(STAT_PREFIX)])
