"""From raw documents to packed training sequences.

Each stage takes what the one before kept, and is stored before the next begins: toxic documents
go, then exact copies, then near duplicates; the sources are mixed to their weights; what is left
is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm import exact_dedup, jaccard_join, mixing, packing, toxicity
from lendscope.llm.queries import TOXIC, held_out
from lendscope.llm.storage import attach, stored
from lendscope.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that score as toxic."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    scores = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    return _without(docs, scores.where(F.col("score") >= TOXIC).select("doc_id"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of identical texts, one with the largest id.

    An id may repeat, so rows are told apart by id and text.
    """
    on = ["doc_id", "_sha256"]
    groups = exact_dedup.exact_duplicates(docs).withColumnRenamed("text_sha256", "_sha256").groupBy(*on, "kept").agg(F.count("*").alias("n"))
    copies = stored(groups.where("not kept or n > 1").select(*on, "kept"), "copies")
    named = docs.withColumn("_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    once = attach(named, copies, on, "left_anti")
    repeated = attach(named, copies.where("kept"), on, "left_semi").dropDuplicates(on)
    return once.unionByName(repeated).drop("_sha256")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    return _without(docs, jaccard_join.near_duplicates(docs).where("component_id <> doc_id").select("doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    copies = stored(mixing.mix(docs).where("copies > 0").select("doc_id", F.col("copies").alias("_copies")), "copies")
    repeated = attach(docs, copies, ["doc_id"]).withColumn("_copies", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    return repeated.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return packing.pack(packing.token_pieces(docs))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return attach(docs, stored(dropped.distinct(), "dropped"), ["doc_id"], "left_anti")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
