"""Decision thresholds chosen by the default rates they would have had.

Past rows are counted once per score.  Each score then falls into a class of accepted rates, so any
number of rate pairs takes the same two passes over those counts.  What is gathered grows with the
number of different rates asked for, never with the rows; a few thousand of them are fine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import counted_up_to, running_sums

RATE_PAIRS = tuple((approved, rejected) for approved in (0.01, 0.02, 0.03, 0.05) for rejected in (0.2, 0.3, 0.4, 0.5))


def _counts(rows: DataFrame, score: str, label: str) -> DataFrame:
    bad = F.count_if(F.col(label) == 1)
    return rows.where(F.col(score).isNotNull()).groupBy(F.col(score).alias("value")).agg(F.count("*").alias("n"), bad.alias("bad"))


def _approve_thresholds(rates: DataFrame, accepted: np.ndarray) -> np.ndarray:
    """For each accepted rate, rising, the highest score up to which defaults keep to it; -inf if none."""

    def classes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield pd.DataFrame({"c": np.searchsorted(accepted, f["rate_up_to"], side="left"), "value": f["value"]})

    best = np.full(len(accepted) + 1, -np.inf)
    for row in rates.select("value", "rate_up_to").mapInPandas(classes, "c long, value double").groupBy("c").agg(F.max("value").alias("value")).collect():
        best[row["c"]] = row["value"]
    return np.maximum.accumulate(best)[:-1]


def _reject_thresholds(rates: DataFrame, starts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each wanted rate and start, both rising, the lowest score above the start from which defaults reach the rate; inf if none."""

    def classes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield pd.DataFrame({"r": np.searchsorted(wanted, f["rate_from"], side="right"), "s": np.searchsorted(starts, f["value"], side="left"), "value": f["value"]})

    best = np.full((len(wanted) + 1, len(starts) + 1), np.inf)
    for row in rates.select("value", "rate_from").mapInPandas(classes, "r long, s long, value double").groupBy("r", "s").agg(F.min("value").alias("value")).collect():
        best[row["r"], row["s"]] = row["value"]
    # A score that reaches a rate, or lies above a start, does so for all lower ones.
    for axis in (0, 1):
        best = np.flip(np.minimum.accumulate(np.flip(best, axis), axis), axis)
    return best[1:, 1:]


def tune_thresholds(past: DataFrame, later: DataFrame, rate_pairs: Sequence[tuple[float, float]] = RATE_PAIRS, score: str = "risk_score", label: str = "Default") -> DataFrame:
    """Per pair of (highest default rate among approved, lowest among rejected) the thresholds that decide most.

    ``past`` sets the thresholds and ``later`` shows what they would decide: approved, rejected and
    reviewed rows, and defaults among the first two.  A threshold that no score meets is NULL and
    decides nothing.  Rows without a score are left out.  ``past`` is read several times, so pass a stored table.
    """
    pairs = sorted({(float(a), float(r)) for a, r in rate_pairs})
    accepted, wanted = (np.unique([p[i] for p in pairs]) for i in (0, 1))
    counts = _counts(past, score, label)
    # One row.
    totals = F.broadcast(counts.agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad")))
    rates = running_sums(counts, ["n", "bad"]).crossJoin(totals).select(
        "value", (F.col("up_to_bad") / F.col("up_to_n")).alias("rate_up_to"), F.expr("(all_bad - up_to_bad + bad) / (all_n - up_to_n + n)").alias("rate_from"))
    approve = _approve_thresholds(rates, accepted)
    starts = np.unique(approve)
    reject = _reject_thresholds(rates, starts, wanted)

    rows = []
    for a, r in pairs:
        low = approve[np.searchsorted(accepted, a)]
        high = reject[np.searchsorted(wanted, r), np.searchsorted(starts, low)]
        rows.append((a, r, *(float(x) if np.isfinite(x) else None for x in (low, high, np.nextafter(high, -np.inf) if np.isfinite(high) else high))))
    chosen = past.sparkSession.createDataFrame(rows, "max_approved_rate double, min_rejected_rate double, approve_threshold double, reject_threshold double, below_reject double")

    after = _counts(later, score, label)
    cuts = chosen.select(F.explode(F.array("approve_threshold", "below_reject")).alias("cut")).where("cut is not null").distinct()
    up_to = counted_up_to(after, cuts)
    at = lambda cut, name: F.broadcast(up_to.select(F.col("cut").alias(cut), F.col("n").alias(f"{name}_n"), F.col("bad").alias(f"{name}_bad")))
    seen = F.broadcast(after.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(f"all_{c}") for c in ("n", "bad"))))
    counted = chosen.join(at("approve_threshold", "low"), "approve_threshold", "left").join(at("below_reject", "high"), "below_reject", "left").crossJoin(seen)
    zero = F.lit(0).cast("long")
    approved, approved_bad = (F.coalesce(f"low_{c}", zero) for c in ("n", "bad"))
    rejected, rejected_bad = (F.coalesce(F.col(f"all_{c}") - F.col(f"high_{c}"), zero) for c in ("n", "bad"))
    return counted.select(
        "max_approved_rate", "min_rejected_rate", "approve_threshold", "reject_threshold", approved.alias("approved"), approved_bad.alias("approved_defaults"),
        rejected.alias("rejected"), rejected_bad.alias("rejected_defaults"), (F.col("all_n") - approved - rejected).alias("reviewed"))
