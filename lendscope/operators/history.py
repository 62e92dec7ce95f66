"""Record-history operators: latest revisions, repeat applicants, applicant history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import count_where


def latest_revision(df: DataFrame, key: str = "application_id", version: str = "revision") -> DataFrame:
    """One row per key: the record with the highest version.

    A max over a struct led by the version is an ordinary aggregate with a
    map-side partial step, so redelivered copies and hot keys collapse before
    the shuffle.
    """
    others = [c for c in df.columns if c not in (key, version)]
    best = df.groupBy(key).agg(F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in [version, *others]]).select(*df.columns)


def repeat_applicants(history_unique: DataFrame, min_applications: int = 2) -> DataFrame:
    """Applicants with at least ``min_applications`` applications: span, defaults, brokers used."""
    agg = history_unique.groupBy("applicant_id").agg(
        F.count(F.lit(1)).cast("long").alias("applications"),
        F.min("applied_at").alias("first_applied_at"),
        F.max("applied_at").alias("last_applied_at"),
        count_where(F.col("Default") == 1).cast("long").alias("defaults"),
        F.count_distinct("broker_id").cast("long").alias("brokers"),
    )
    return agg.where(F.col("applications") >= min_applications)


def _prior_level(history: DataFrame, incoming: DataFrame, parent: list[str], order: str) -> DataFrame:
    """Per incoming record: history counts, defaults and latest time strictly earlier in ``order``
    within the same ``parent`` key.  ``history`` is already aggregated to one row per
    (parent, order) with columns _n, _d, _last."""
    hist = history.select(*parent, order, "_n", "_d", "_last", F.lit(None).cast("long").alias("application_id"))
    inc = incoming.select(
        *parent, order, F.lit(0).cast("long").alias("_n"), F.lit(0).cast("long").alias("_d"), F.lit(None).cast("long").alias("_last"), "application_id"
    )
    w = Window.partitionBy(*parent).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    return (
        hist.unionByName(inc)
        .select("application_id", F.sum("_n").over(w).alias("_pn"), F.sum("_d").over(w).alias("_pd"), F.max("_last").over(w).alias("_pl"))
        .where(F.col("application_id").isNotNull())
    )


def applicant_history(incoming: DataFrame, history_unique: DataFrame) -> DataFrame:
    """For each incoming record: the applicant's earlier history applications.

    prior_applications / prior_defaults / last_prior_applied_at count history
    rows of the same applicant with applied_at strictly before the incoming
    record's.  No incoming x history pairs are formed.  The count is split
    over three levels, each a running sum over pre-aggregated history:
    earlier days (one row per applicant and day), earlier minutes of the same
    day (one row per applicant, day and minute) and earlier instants of the
    same minute.  Every window partition is bounded by the calendar (days
    per applicant, minutes per day) except the last, which holds one
    applicant's records of a single minute.
    """
    us_day, us_min = 86_400_000_000, 60_000_000

    def keyed(df: DataFrame) -> DataFrame:
        ts = F.unix_micros("applied_at")
        return df.withColumns({"_ts": ts, "_day": F.floor(ts / F.lit(us_day)), "_min": F.floor(ts / F.lit(us_min))})

    h = keyed(history_unique).select("applicant_id", "_ts", "_day", "_min", F.when(F.col("Default") == 1, 1).otherwise(0).alias("_def"))
    inc = keyed(incoming).select("application_id", "applicant_id", "_ts", "_day", "_min")

    def rollup(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.sum("_def").cast("long").alias("_d"), F.max("_ts").alias("_last"))

    # Only history on the applicant-days (and minutes) that incoming records touch is read at the finer levels.
    days = inc.select("applicant_id", "_day").distinct()
    minutes = inc.select("applicant_id", "_min").distinct()
    by_day = _prior_level(rollup(h, ["applicant_id", "_day"]), inc, ["applicant_id"], "_day")
    same_day = h.join(days, ["applicant_id", "_day"], "left_semi")
    by_min = _prior_level(rollup(same_day, ["applicant_id", "_day", "_min"]), inc, ["applicant_id", "_day"], "_min")
    same_min = h.join(minutes, ["applicant_id", "_min"], "left_semi")
    by_ts = _prior_level(rollup(same_min, ["applicant_id", "_min", "_ts"]), inc, ["applicant_id", "_min"], "_ts")

    parts = []
    for i, part in enumerate((by_day, by_min, by_ts)):
        parts.append(part.select("application_id", F.col("_pn").alias(f"_n{i}"), F.col("_pd").alias(f"_d{i}"), F.col("_pl").alias(f"_l{i}")))
    joined = incoming.select("application_id", "revision", "applicant_id")
    for part in parts:
        joined = joined.join(part, "application_id", "left")
    total_n = sum((F.coalesce(F.col(f"_n{i}"), F.lit(0)) for i in range(3)), F.lit(0))
    total_d = sum((F.coalesce(F.col(f"_d{i}"), F.lit(0)) for i in range(3)), F.lit(0))
    last = F.coalesce(F.col("_l2"), F.col("_l1"), F.col("_l0"))
    return joined.select(
        "application_id",
        "revision",
        "applicant_id",
        total_n.cast("long").alias("prior_applications"),
        total_d.cast("long").alias("prior_defaults"),
        F.timestamp_micros(last).alias("last_prior_applied_at"),
    )
