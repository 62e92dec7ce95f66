"""Tables kept in the shared folder, joins that check sizes, and numbering without one big sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.workspace import run_folder

#: A side of at most this many rows (a few numbers each) may be sent to every executor.
BROADCAST_ROWS = 1_000_000
#: Spark's setting to delete a query's shuffle files when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that read the table.  The shuffle
    files behind it go at once, so a job of many steps needs disk for one step's shuffles at a time.
    """
    path, conf = run_folder(df.sparkSession, name), df.sparkSession.conf
    unset = conf.get(SHUFFLE_CLEANUP, None) is None
    if unset:
        conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if unset:
            conf.unset(SHUFFLE_CLEANUP)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach(rows: DataFrame, small: DataFrame, on: list[str], how: str = "inner", most: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``small``, a stored table of narrow rows, to wide ``rows``.

    Up to ``most`` rows the small side is broadcast, so wide rows don't move.
    Beyond that the join shuffles both sides, and Spark splits skewed keys.
    """
    few = small.limit(most + 1).count() <= most
    return rows.join(F.broadcast(small) if few else small, on, how)


def numbered(df: DataFrame, group: str, chunk: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps.

    Only the rows that share ``group`` and ``chunk`` are sorted together.  The counts of
    the chunks before give each chunk its first number, so a group may be of any size.
    """
    before = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    first = df.groupBy(group, chunk).count().select(group, chunk, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy(group, chunk).orderBy(*order))
    return df.join(first, [group, chunk]).withColumn(name, F.col("_first") + within - 1).drop("_first")


def small_batches(spark: SparkSession) -> None:
    """Send Python workers 1000 rows at a time, not Spark's 10,000, as whole texts may be long.

    The setting stays on the session, because lazy results run after the operator returns.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def text_bytes(docs: DataFrame, text: str) -> int:
    """UTF-8 bytes of all texts, to size partitions by."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def partitions_of(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
