"""Data-quality profiles of an application table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import count_where, is_finite, utc_day
from .cleaning import in_valid_ranges, required_present


# Texts longer than this are compared by their digest, which is longer still: no short text equals one.
SHORT_TEXT = 40


def compact_rows(df: DataFrame) -> DataFrame:
    """The rows with long texts replaced by their SHA-256, equal exactly where the rows are."""
    texts = [f.name for f in df.schema.fields if f.dataType == T.StringType()]
    return df.withColumns({c: F.when(F.length(F.col(f"`{c}`")) > SHORT_TEXT, F.sha2(F.col(f"`{c}`"), 256)).otherwise(F.col(f"`{c}`")) for c in texts})


def profile_counts(df: DataFrame) -> DataFrame:
    """One row with the counts that both profiles need, from one pass over the rows.

    Distinct whole rows are counted by grouping on every column, which treats
    NULL as equal to NULL (a multi-column COUNT(DISTINCT) would skip them).
    Long texts are shuffled as digests.
    """
    per_row = compact_rows(df).groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    nulls = [F.coalesce(F.sum(F.when(F.col(f"`{c}`").isNull(), F.col("_n"))), F.lit(0)).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    return per_row.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"), F.count(F.lit(1)).cast("long").alias("distinct_rows"), *nulls)


def duplicate_profile(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """One row: total_rows, distinct_rows and duplicate_count (rows - distinct rows).

    The rows are not read if their :func:`profile_counts` are given.
    """
    counts = counts if counts is not None else profile_counts(df)
    return counts.select("total_rows", "distinct_rows", (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_count"))


def null_profile(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """One row per column: column_name, ordinal, null_count, null_percent (2 decimals).

    All columns are counted in a single aggregation pass, or taken from the
    :func:`profile_counts` of the rows if given.
    """
    cols = df.columns
    if counts is None:
        counts = df.agg(F.count(F.lit(1)).alias("total_rows"), *[count_where(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("ordinal"), F.col(f"_n{i}").cast("long").alias("null_count")) for i, c in enumerate(cols)])
    return counts.select("total_rows", F.explode(rows).alias("_r")).select(
        "_r.column_name",
        "_r.ordinal",
        "_r.null_count",
        F.when(F.col("total_rows") == 0, F.lit(0.0)).otherwise(F.round(F.lit(100.0) * F.col("_r.null_count") / F.col("total_rows"), 2)).alias("null_percent"),
    )


def daily_quality_metrics(df: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per UTC day of applied_at: rows, duplicates, rows cleaning drops, kept rows with
    NULL DTIRatio, and rows received more than ``late_after_hours`` after applying.

    Rows are first counted per distinct whole row (copies collapse map-side),
    then the distinct rows are summed per day.
    """
    per_row = compact_rows(df).groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    kept = required_present(per_row) & in_valid_ranges(per_row)
    late = F.unix_micros("received_at") - F.unix_micros("applied_at") > F.lit(late_after_hours * 3_600_000_000)
    n = F.col("_n")
    return per_row.groupBy(utc_day(F.col("applied_at")).alias("day")).agg(
        F.sum(n).cast("long").alias("total_rows"),
        (F.sum(n) - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
        F.sum(F.when(~F.coalesce(kept, F.lit(False)), n).otherwise(0)).cast("long").alias("invalid_rows"),
        F.sum(F.when(F.coalesce(kept, F.lit(False)) & ~is_finite(F.col("DTIRatio")), n).otherwise(0)).cast("long").alias("null_dti_rows"),
        F.sum(F.when(late, n).otherwise(0)).cast("long").alias("late_rows"),
    )


def quality_report(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(duplicate profile, null profile) of a table."""
    return duplicate_profile(df), null_profile(df)
