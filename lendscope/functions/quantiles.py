"""Exact and bounded-error quantiles that scale with the data.

``exact_quantiles`` finds, per group and per probability p, the smallest value
v with at least p of the group's values at or below it (no interpolation).
Instead of gathering every value of a group into one buffer, it works in two
exact, distributed passes:

1. values are mapped to fine ordered buckets (a monotone function of the
   value, so equal values share a bucket and bucket order follows value
   order) and only bucket counts are shuffled.  The running count that finds
   the bucket holding the target rank is itself split in two levels: totals
   of coarse buckets (a few hundred per power of two) give each coarse
   bucket's offset, and a window per coarse bucket runs over its fine
   buckets, so no task sees all buckets of a group;
2. only rows falling in the chosen fine buckets (about a millionth of the
   value range each) are read again, counted per distinct value, and a
   running count inside the bucket picks the value.

Every count is exact, so the result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Fine buckets per power of two of |value| (width about 7e-7 of the value), and
# how many fine buckets make one coarse bucket (256 coarse buckets per power of two).
DEFAULT_RESOLUTION = 1 << 20
COARSE_SHIFT = 12
_POSITIVE_BASE = 3_000_000_000


def value_bucket(v: Column, resolution: int = DEFAULT_RESOLUTION) -> Column:
    """A long that never decreases as the finite double ``v`` increases."""
    mag = F.floor(F.log2(F.abs(v)) * F.lit(float(resolution)))
    return (
        F.when(v > 0, F.lit(_POSITIVE_BASE) + mag)
        .when(v < 0, F.lit(-_POSITIVE_BASE) - mag)
        .otherwise(F.lit(0))
        .cast("long")
    )


def _rank_target(p: float, n: Column) -> Column:
    """ceil(p * n) computed in exact decimal arithmetic, at least 1."""
    dec = F.lit(Decimal(repr(float(p)))).cast("decimal(13,12)")
    return F.greatest(F.ceil(dec * n.cast("decimal(20,0)")).cast("long"), F.lit(1).cast("long"))


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    resolution: int = DEFAULT_RESOLUTION,
) -> DataFrame:
    """Discrete quantiles of a numeric column, per group.

    Returns one row per (group, p) with the group columns, ``p`` (double),
    ``n`` (finite non-NULL values in the group) and ``value`` (double).  Groups
    with no finite value are absent.  NaN and infinite values are ignored.
    """
    by = list(by)
    probs = [float(p) for p in probs]
    v = F.col(value).cast("double")
    base = df.select(*[F.col(k) for k in by], v.alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v") & (F.abs("_v") != F.lit(float("inf")))
    ).withColumn("_b", value_bucket(F.col("_v"), resolution))

    # Pass 1: exact counts per fine bucket; running counts in two levels.
    bucket_counts = base.groupBy(*by, "_b").agg(F.count("*").alias("_c")).withColumn("_cb", F.shiftright("_b", COARSE_SHIFT))
    coarse = bucket_counts.groupBy(*by, "_cb").agg(F.sum("_c").alias("_cc"))
    wg = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    offsets = coarse.select(
        *by,
        "_cb",
        F.coalesce(F.sum("_cc").over(wg.orderBy("_cb").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_cc").over(wg).alias("_n"),
    )
    wf = Window.partitionBy(*by, "_cb").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # ``offsets`` has one row per (group, coarse bucket): at most a few hundred
    # per power of two spanned by the group's values.
    # Every bucket has its offset.  A left join says so: an inner one would add a
    # filter on this side only, and the rows would be counted once for each side.
    run = bucket_counts.join(F.broadcast(offsets), [*by, "_cb"], "left").select(
        *by, "_b", "_c", (F.col("_off") + F.sum("_c").over(wf)).alias("_cum"), "_n"
    )
    targets = run.select(
        *by,
        "_b",
        "_c",
        "_cum",
        "_n",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("i"), F.lit(p).alias("p"), _rank_target(p, F.col("_n")).alias("k")) for i, p in enumerate(probs)])
        ).alias("_t"),
    ).where((F.col("_cum") - F.col("_c") < F.col("_t.k")) & (F.col("_t.k") <= F.col("_cum")))
    targets = targets.select(
        *by,
        "_b",
        F.col("_t.i").alias("_i"),
        F.col("_t.p").alias("p"),
        F.col("_n").alias("n"),
        F.col("_t.k").alias("_k"),
        (F.col("_cum") - F.col("_c")).alias("_before"),
    )

    # Pass 2: the rows of the chosen buckets, counted per distinct value.
    # ``targets`` has at most one row per (group, p), so it is broadcast.
    keys = [*by, "_b"]
    picked = base.join(F.broadcast(targets), keys, "inner")
    per_value = picked.groupBy(*by, "_i", "p", "n", "_k", "_before", "_v").agg(F.count("*").alias("_vc"))
    wv = Window.partitionBy(*by, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_value.withColumn("_le", F.col("_before") + F.sum("_vc").over(wv))
    return (
        ranked.where(F.col("_le") >= F.col("_k"))
        .groupBy(*by, "_i", "p", "n")
        .agg(F.min("_v").alias("value"))
        .select(*by, "p", "n", "value")
    )


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = 10000,
) -> DataFrame:
    """Quantiles with rank error at most n / accuracy, in one aggregation pass.

    Same output shape as :func:`exact_quantiles`; ``n`` is exact.
    """
    by = list(by)
    probs = [float(p) for p in probs]
    v = F.col(value).cast("double")
    base = df.select(*[F.col(k) for k in by], v.alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v") & (F.abs("_v") != F.lit(float("inf")))
    )
    agg = base.groupBy(*by).agg(
        F.count("*").alias("n"), F.percentile_approx("_v", probs, accuracy).alias("_q")
    )
    return agg.select(
        *by,
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("value"))).alias("_z"),
        "n",
    ).select(*by, F.col("_z.p").alias("p"), "n", F.col("_z.value").alias("value"))


def running_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str], step: str, steps: DataFrame) -> DataFrame:
    """Discrete quantiles of all rows up to and including each step, per group.

    ``steps`` holds the steps to report, in a column named ``step``.  Returns the group columns,
    ``step``, ``p`` and ``value``; groups without a finite value so far are absent.  Rows are
    read three times however many steps there are: counts per coarse bucket find the bucket of
    each rank, counts in that bucket its fine bucket, and counts of values there the value.
    The target ranks (one per group, step and probability) pass through the Spark driver.
    """
    by, spark = list(by), df.sparkSession
    v = F.col(value).cast("double")
    rows = df.select(*by, F.col(step).alias("_at"), v.alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v") & (F.abs("_v") != F.lit(float("inf")))
    ).withColumn("_b", value_bucket(F.col("_v"))).withColumn("_cb", F.shiftright("_b", COARSE_SHIFT))
    # One row per step: every count meets the steps from its own on.
    reported = F.broadcast(steps.select(F.col(step)).distinct())
    totals = rows.groupBy(*by, "_at").count().join(reported, F.col("_at") <= F.col(step)).groupBy(*by, step).agg(F.sum("count").alias("_n"))
    ranks = F.explode(F.array(*[F.struct(F.lit(float(p)).alias("p"), _rank_target(p, F.col("_n")).alias("k")) for p in probs]))
    targets = totals.withColumn("_t", ranks).select(*by, step, F.col("_t.p").alias("p"), F.col("_t.k").alias("_k"))
    parent: list[str] = []
    for key in ("_cb", "_b", "_v"):
        targets = spark.createDataFrame(targets.collect(), targets.schema)
        inside = rows.join(F.broadcast(targets.select(*by, *parent).distinct()), [*by, *parent], "left_semi")
        counts = inside.groupBy(*by, *parent, "_at", *({key} - set(parent))).agg(F.count("*").alias("_c"))
        so_far = counts.join(F.broadcast(targets), [*by, *parent]).where(F.col("_at") <= F.col(step)).groupBy(*by, step, "p", "_k", key).agg(F.sum("_c").alias("_c"))
        before = F.sum("_c").over(Window.partitionBy(*by, step, "p").orderBy(key)) - F.col("_c")
        found = so_far.withColumn("_k", F.col("_k") - before).where((F.col("_k") > 0) & (F.col("_k") <= F.col("_c")))
        targets, parent = found.select(*by, step, "p", "_k", key), [key]
    return targets.select(*by, step, "p", F.col("_v").alias("value"))
