"""Mixing sources to target word counts by entropy balancing.

Each document gets a rate, its expected number of copies.  Rates start at 1 and are tilted
exponentially in the document's size, the least change (in relative entropy, within 0 and
``cap``) that gives each source its target.  The tilt solves the convex dual of that problem by
Newton steps.  Rates are then rounded into whole copies, from the longest documents to the
shortest; what rounding adds or leaves is made up for by the shorter ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.storage import attach, numbered, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Parts in which documents of one source and size are ranked.
STEPS = 256
#: The tilt is solved again once rounding is off by this share of what is left of the target.
DRIFT = 0.01


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """One row per source: its size, weight and target.

    Sources in code-point order, null last, take ``weights`` in turn.  Targets are
    proportional to weight and add up to ``share`` of all sizes, but stop at ``cap`` times
    their source's size; what is left over goes to the others by weight.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = total.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double"))
    by_ratio = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.lit(cap) * F.col("source_size")
    every = Window.partitionBy()
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum(full).over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    # The level is that of the first source that can take its part; those of later ones are lower.
    levels = weighed.withColumn("level", level).withColumn("fits", F.col("level") * F.col("weight") <= full)
    return levels.withColumn("level", F.max(F.when(F.col("fits"), F.col("level"))).over(every)).select(
        "source", "source_size", "weight", F.coalesce(F.least(full, F.col("level") * F.col("weight")), full).alias("target")
    )


def balance(sizes: np.ndarray, counts: np.ndarray, target: float, cap: float) -> float:
    """The tilt at which ``counts`` documents of ``sizes`` words give ``target`` words in all."""
    words = sizes * counts
    if target >= cap * words.sum() * (1 - 1e-12):
        return np.inf
    if target <= 0:
        return -np.inf
    x = sizes / (words.sum() / counts.sum())
    tilt, low, high = 0.0, -np.inf, np.inf
    for _ in range(200):
        rate = cap / (1 + (cap - 1) * np.exp(np.clip(-tilt * x, -700, 700)))
        gap = (words * rate).sum() - target
        if abs(gap) <= 1e-9 * target:
            break
        low, high = (tilt, high) if gap < 0 else (low, tilt)
        slope = (words * x * rate * (1 - rate / cap)).sum()
        step = tilt - gap / slope if slope > 0 else np.nan
        if not low < step < high:  # outside the bracket: halve it, or widen it while it is open
            step = (low + high) / 2 if np.isfinite(low + high) else 2 * tilt + (1 if gap < 0 else -1)
        tilt = step
    return float(tilt)


def rates(sizes: np.ndarray, counts: np.ndarray, target: float, cap: float) -> np.ndarray:
    """Expected copies of a document of each size."""
    x = sizes / ((sizes * counts).sum() / counts.sum())
    return cap / (1 + (cap - 1) * np.exp(np.clip(-balance(sizes, counts, target, cap) * x, -700, 700)))


def whole_copies(sizes: np.ndarray, counts: np.ndarray, draws: np.ndarray, target: float, cap: int) -> np.ndarray:
    """Copies that all documents of each size get together; ``sizes`` fall.

    ``draws`` (0 to 1) decide whether a fraction is rounded up, unless the shorter documents
    could then no longer meet the target.
    """
    words = sizes * counts
    upward = lambda values: np.cumsum(values[::-1])[::-1]
    shorter = cap * np.append(upward(words)[1:], 0)
    rate = rates(sizes, counts, target, cap)
    expected, left, copies = upward(words * rate), target, np.zeros(len(sizes), np.int64)
    for i, size in enumerate(sizes):
        if size <= left and abs(left - expected[i]) > DRIFT * left:
            rate[i:] = rates(sizes[i:], counts[i:], left, cap)
            expected[i:] = upward(words[i:] * rate[i:])
        least, most = np.ceil((left - shorter[i]) / size - 1e-9), np.floor(left / size + 1e-9)
        if least > most:  # no number meets the target: take the nearer one
            least = most = most if left - shorter[i] - most * size <= least * size - left else least
        copies[i] = min(max(np.floor(counts[i] * rate[i] + draws[i]), least, 0), max(most, 0), cap * counts[i])
        left -= copies[i] * size
    return copies


def mix(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0, cap: int = 3,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """Copies of each document so that every source comes near its target of words.

    Returns id, size, source_size, target, rate, copies and taken (``copies * size``).  Null
    and empty texts have size 0 and no copies.  Rows that repeat an id are separate documents.
    The result depends only on the rows, so reruns agree.

    A source's documents are first counted by size, so a source of any length reaches its
    solver as one row per distinct size.  The copies planned for a size are dealt evenly to its
    documents; those with the smallest hashes get what is left over.
    """
    words = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("size")), "sizes")
    unit = lambda number: F.pmod(number, F.lit(1 << 40)) / F.lit(float(1 << 40))
    counts = sized.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("ids"))
    targets = stored(source_targets(sized, weights, share, cap).withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))), "targets")

    def plan(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size", ascending=False)
        size, n, target = group["size"].to_numpy(float), group["n"].to_numpy(), float(group["target"].iloc[0])
        copies = whole_copies(size, n, group["draw"].to_numpy(), target, cap)
        return pd.DataFrame({"place": group["place"], "size": group["size"], "rate": rates(size, n, target, cap), "each": copies // n, "more": copies % n})

    targets = targets.withColumnRenamed("source", "_source")
    same = F.col("source").eqNullSafe(F.col("_source"))
    by_size = counts.join(targets, same).select("place", "size", "n", "target", unit(F.xxhash64("ids", "size")).alias("draw"))
    plans = stored(by_size.groupBy("place").applyInPandas(plan, "place int, size long, rate double, each long, more long"), "plans")
    placed = sized.join(targets, same).select("id", "place", "size", "source_size", "target", F.struct("place", "size").alias("alike"), unit(F.xxhash64("id")).alias("draw"))
    ranked = numbered(placed.withColumn("step", F.floor(F.col("draw") * STEPS)), "alike", "step", ["draw", "id"], "rank")
    return (
        attach(ranked, plans, ["place", "size"], "left")
        .withColumn("copies", F.coalesce(F.col("each") + (F.col("rank") < F.col("more")).cast("long"), F.lit(0)))
        .select(F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("rate", F.lit(0.0)).alias("rate"), "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )
