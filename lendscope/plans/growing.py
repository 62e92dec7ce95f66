"""Population statistics that grow batch by batch from small saved states.

A batch is reduced to one row per feature: count, bounds, moments and a quantile sketch.  States
merge without their rows, so a new batch reads no earlier one, and a sketch's error doesn't grow
with the number of batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..policy import SCORE_FEATURES
from .incremental import BatchTable

STATE = T.StructType(
    [T.StructField("feature", T.StringType()), T.StructField("n", T.LongType())]
    + [T.StructField(name, T.DoubleType()) for name in ("low", "high", "mean", "squares")]
    + [T.StructField("sketch", T.BinaryType())]
)


def batch_state(clean: DataFrame) -> DataFrame:
    """One row per score feature: what is kept of a batch.  ``squares`` are of deviations from the mean."""
    aggregates = []
    for f in SCORE_FEATURES:
        x = F.col(f).cast("double")
        aggregates.append(F.struct(
            F.lit(f).alias("feature"), F.count(x).alias("n"), F.min(x).alias("low"), F.max(x).alias("high"), F.avg(x).alias("mean"),
            (F.var_pop(x) * F.count(x)).alias("squares"), F.kll_sketch_agg_double(x).alias("sketch")).alias(f))
    return clean.agg(*aggregates).select(F.explode(F.array(*SCORE_FEATURES)).alias("state")).select("state.*")


class GrowingStatistics:
    """Saved states under ``root``, one per month."""

    def __init__(self, spark: SparkSession, root: str):
        self.states = BatchTable(spark, root)

    def add(self, clean: DataFrame, month: dt.date) -> None:
        """Add a month's cleaned rows; adding the month again replaces it."""
        self.states.write(batch_state(clean), month.year * 100 + month.month)

    def read(self) -> DataFrame:
        """After each month: month, feature, value_count, min_value, max_value, mean_value,
        stddev_value (sample), q1 and q3 of all rows so far.

        Quartiles are values of the feature, within about 2 % of the exact rank.  A feature
        without values has a count of 0 and NULLs.
        """
        so_far = Window.partitionBy("feature").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
        n, mean = F.col("value_count"), F.col("mean_value")
        # Deviations are summed around the first batch's mean, which keeps them small.
        near = F.first("mean", ignorenulls=True).over(so_far)
        merged = self.states.read(STATE).withColumn("near", near).withColumn("near", F.first("near", ignorenulls=True).over(so_far)).select(
            F.to_date(F.concat(F.col("batch").cast("string"), F.lit("01")), "yyyyMMdd").alias("month"), "feature", "near",
            F.sum("n").over(so_far).alias("value_count"), F.min("low").over(so_far).alias("min_value"), F.max("high").over(so_far).alias("max_value"),
            F.sum(F.col("n") * (F.col("mean") - F.col("near"))).over(so_far).alias("shift"),
            F.sum(F.col("squares") + F.col("n") * (F.col("mean") - F.col("near")) ** 2).over(so_far).alias("spread"),
            F.kll_merge_agg_double("sketch").over(so_far).alias("sketch"))
        squares = F.greatest(F.col("spread") - F.col("shift") ** 2 / n, F.lit(0.0))
        quartile = lambda p: F.when(n > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p)))
        return merged.withColumn("mean_value", F.when(n > 0, F.col("near") + F.col("shift") / n)).select(
            "month", "feature", "value_count", "min_value", "max_value", "mean_value",
            F.when(n > 1, F.sqrt(squares / (n - 1))).alias("stddev_value"), quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
