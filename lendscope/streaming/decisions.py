"""Structured Streaming jobs over the incoming application feed.

The feed is read as a stream of Parquet files.  Every micro-batch is written to a folder of its
own, which a replay overwrites, so a query stopped and restarted with the same checkpoint loses
and repeats nothing.  No record is too late: redelivered copies are found by comparing a batch
with the records already stored, not by forgetting old ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import utc_day
from ..operators.cleaning import clean_loans
from ..plans.incremental import RECORD_KEYS, BatchTable, KeyedDecisionTable, as_double_amounts, decide_with
from ..policy import DEFAULT_POLICY, Policy
from ..schema import DECISION_COLUMNS

KEYS = ["application_id", "revision"]
#: Copies are looked for among records received within this time of the batch's own.
REDELIVERY_WINDOW = "1 day"


def incoming_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files that ``path`` (a folder or a glob pattern) holds or will hold, as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_pattern(path: str) -> str:
    """A pattern for one table stored as a file or as a folder; a stream can't open a plain file."""
    return f"{path[:-1]}[{path[-1]}]"


def new_records(batch: DataFrame, stored: DataFrame, window: str = REDELIVERY_WINDOW) -> DataFrame:
    """The batch's records, each once, without those that ``stored`` has.

    Only stored records received within ``window`` of the batch's own are read.
    """
    span = batch.agg(F.min("received_at").alias("low"), F.max("received_at").alias("high")).first()
    unique = batch.dropDuplicates(KEYS)
    if span["low"] is None:
        return unique
    margin = F.expr(f"INTERVAL {window}")
    near = stored.where(F.col("received_at").between(F.lit(span["low"]) - margin, F.lit(span["high"]) + margin))
    return unique.join(near.select(*KEYS), KEYS, "left_anti")


def decide_stream(stream: DataFrame, stats: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Clean (outcome not required) and decide every record from its own values."""
    clean = clean_loans(as_double_amounts(stream), require_label=False)
    keys = [k for k in RECORD_KEYS if k in stream.columns]
    return decide_with(clean, stats, policy).select(*keys, *DECISION_COLUMNS)


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand every micro-batch of the input available now to ``handle``."""
    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle).trigger(availableNow=True).start()
    query.awaitTermination()


def run_once_each(stream: DataFrame, table: BatchTable, schema: T.StructType, checkpoint: str) -> None:
    """Store every record of the stream once, however late or often it arrives.

    ``schema`` is that of the stored rows, which need the record keys and received_at.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = table.read(schema).where(F.col("batch") < batch_id)
        table.write(new_records(batch, earlier).select(*schema.fieldNames()), batch_id)

    run_batches(stream, handle, checkpoint)


def daily_decision_counts(decisions: DataFrame) -> DataFrame:
    """Records per UTC day of applied_at and decision."""
    return decisions.groupBy(utc_day(F.col("applied_at")).alias("day"), "approval_decision").agg(F.count(F.lit(1)).alias("count"))


COUNTS = T.StructType([T.StructField("day", T.DateType()), T.StructField("approval_decision", T.StringType()), T.StructField("count", T.LongType())])


def run_daily_counts(decisions: DataFrame, seen: BatchTable, counts: BatchTable, checkpoint: str) -> None:
    """Keep one set of daily counts per micro-batch; a record counts on its own day however late it is."""
    schema = decisions.select(*KEYS, "received_at").schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            new = new_records(batch, seen.read(schema).where(F.col("batch") < batch_id))
            counts.write(daily_decision_counts(new), batch_id)
            seen.write(new.select(*schema.fieldNames()), batch_id)
        finally:
            batch.unpersist()

    run_batches(decisions, handle, checkpoint)


def total_counts(counts: BatchTable) -> DataFrame:
    return counts.read(COUNTS).groupBy("day", "approval_decision").agg(F.sum("count").alias("count"))


def run_upsert(records: DataFrame, stats: DataFrame, table: KeyedDecisionTable, checkpoint: str, policy: Policy = DEFAULT_POLICY) -> None:
    """Merge each micro-batch of records into the keyed decisions table; copies change nothing there."""
    run_batches(records, lambda batch, batch_id: table.merge_batch(batch, stats, batch_id, policy), checkpoint)
