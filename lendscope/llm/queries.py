"""Ready-made jobs over a folder of tables: each reads a whole table and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm import exact_dedup, jaccard_join, mixing, neighbours, packing, repeats, secret_scan, sharding, templates, token_counts, toxicity
from lendscope.sources.tables import read_table

#: Scores from here on count as toxic.
TOXIC = 0.3


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of documents whose labels no model may see."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's token pieces, packed into sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(read_table(spark, tables, "documents")))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words to take of each document so that sources meet their weights."""
    return mixing.mix(read_table(spark, tables, "documents"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates of each document."""
    return jaccard_join.near_duplicates(read_table(spark, tables, "documents"))


def exact_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of byte-identical copies of each document, and which row stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables, "documents"), keep="largest")


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of each document, learned from the labels that aren't held out."""
    docs = read_table(spark, tables, "documents")
    model = toxicity.learn_toxicity(docs, read_table(spark, tables, "labels").where(~held_out()))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "passages")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return templates.page_text(read_table(spark, tables, "pages"))


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in one of 24 shards of nearly equal bytes."""
    placed = sharding.kd_shards(read_table(spark, tables, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def line_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.section_tokens(read_table(spark, tables, "documents"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    vectors = read_table(spark, tables, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of each document when passages of 50 bytes from earlier documents are cut."""
    return repeats.remove_repeats(read_table(spark, tables, "documents")).drop("kept")


def secrets_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document; a document is a repository, and its source the owner."""
    kinds = [name for name, *_ in secret_scan.PATTERNS]
    found = secret_scan.find_secrets(read_table(spark, tables, "documents"))
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    copied = F.size(F.filter("secrets", lambda s: s["copied"])).cast("long")
    return found.select("doc_id", *map(count, kinds), F.sha2(secret_scan.written(base), 256).alias("base_sha256"), secret_scan.written("secrets").alias("spans"), copied.alias("n_copied"))
