"""Sharding by a k-d tree over document metadata, with shards of nearly equal bytes."""

from __future__ import annotations

import heapq
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.storage import attach, numbered, stored

#: Steps of each dimension, and of the text hashes that order documents with equal metadata.
STEPS = 1024
TEXT_STEPS = 65536
#: Copies of one text that weigh more than this share of a shard are placed before all others.
HEAVY = 0.01


def _cut(rows: DataFrame, step: str, start: Column) -> DataFrame:
    """For each node the step in which the wanted weight is reached, the weight before it, its own,
    and whether the cut is nearer with the step than without."""
    upto = F.sum("weight").over(Window.partitionBy("node").orderBy(step))
    steps = rows.groupBy("node", step).agg(F.sum("size").alias("weight"), F.first("wanted").alias("wanted"), F.first(start).alias("start"))
    steps = steps.withColumn("upto", F.col("start") + upto).withColumn("before", F.col("upto") - F.col("weight"))
    return steps.where("upto >= wanted").groupBy("node").agg(F.min(F.struct(step, "before", "weight", (F.col("upto") + F.col("before") <= 2 * F.col("wanted")).alias("nearer"))).alias("cut"))


def place_heavy(weights: list[int], shards: int) -> tuple[list[int], list[int]]:
    """Deal weights, the largest first, each to the shard that holds least: their shards, and what each shard holds."""
    held = [(0, shard) for shard in range(shards)]
    placed = [0] * len(weights)
    for i in sorted(range(len(weights)), key=lambda i: -weights[i]):
        weight, placed[i] = held[0]
        heapq.heapreplace(held, (weight + weights[i], placed[i]))
    return placed, [weight for weight, _ in sorted(held, key=lambda h: h[1])]


def kd_shards(docs: DataFrame, shards: int | None = None, target_bytes: int = 512 << 20, id_col: str = "doc_id", text_col: str = "text", fields: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """Deal documents over shards, so that a shard's documents have similar metadata.

    All documents form a box, which is cut at the weighted median of its widest dimension
    (length, or one of ``fields``) until each box is one shard of about ``target_bytes``; give
    ``shards`` to fix their number instead.  Copies of a text take the metadata of the one with
    the smallest id, and documents with equal metadata are ordered by a hash of their text.  So
    equal texts stay together; only copies that outweigh a whole shard are spread over several.
    Groups of copies that would upset a cut are placed first, and the tree fills what they leave.

    Returns id, size (UTF-8 bytes plus 8), text_crc32, shard and slot, a gapless number within
    the shard.  Null texts are empty; null metadata is a value of its own.  Rows that repeat an id
    are placed one by one.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 8
    crc = F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    rows = docs.select(
        F.col(id_col).alias("id"), size.alias("size"), crc.alias("crc"), F.least(F.floor(F.log2(size.cast("double")) * 32), F.lit(STEPS - 1)).alias("d0"),
        *(F.pmod(F.xxhash64(F.col(c)), F.lit(STEPS)).alias(f"d{i}") for i, c in enumerate(fields, 1)),
    )
    rows = stored(rows.withColumn("chunk", F.spark_partition_id()), "metadata")
    metadata = [f"d{i}" for i in range(1, len(fields) + 1)]
    same = ["crc", "size"]
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, -(-total // target_bytes))
    share = total / shards
    groups = rows.groupBy(*same).agg(F.min(F.struct("id", *metadata)).alias("lead"), F.count("*").alias("n"))
    leads = stored(groups.where((F.col("n") > 1) | (F.col("size") > HEAVY * share)).select(*same, "lead", "n"), "leads")
    heavy = leads.where(F.col("n") * F.col("size") > HEAVY * share).select(*same, F.ceil(F.col("n") * F.col("size") / F.lit(max(share, 1.0))).alias("parts"))
    parts = stored(attach(rows, heavy, same).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).select("id", *same, "part", "chunk"), "heavy")
    # At most 1 / HEAVY groups per shard are heavy, and few of their parts are more.
    weights = parts.groupBy(*same, "part").agg(F.sum("size").alias("weight")).orderBy(*same, "part").collect()
    placed, taken = place_heavy([w["weight"] for w in weights], shards)
    first = parts.join(F.broadcast(rows.sparkSession.createDataFrame([(w["crc"], w["size"], w["part"], shard) for w, shard in zip(weights, placed)], "crc long, size long, part long, shard int")), [*same, "part"])
    rows = attach(rows, leads, same, "left").where(F.col("n").isNull() | (F.col("n") * F.col("size") <= HEAVY * share))
    rows = stored(rows.select("id", "size", "crc", "d0", *(F.coalesce(f"lead.{d}", d).alias(d) for d in metadata), "chunk"), "metadata")
    room = [0.0, *accumulate(max(0.0, share - t) for t in taken)]
    dims = [f"d{i}" for i in range(len(fields) + 1)]
    text_step = F.floor(F.col("crc") / F.lit((1 << 32) // TEXT_STEPS))
    boxes = rows.withColumns({"node": F.lit(0).cast("long"), "leaves": F.lit(shards).cast("long")})
    sizes = [(0, shards)]
    while any(leaves > 1 for _, leaves in sizes):
        width = {d: F.max(d) - F.min(d) for d in dims}
        widest = F.greatest(*(F.struct(w.alias("width"), F.lit(d).alias("name")) for d, w in width.items()))["name"]
        # The left half of a box's shards takes its part of their room.
        halves = [(node, (room[node + leaves // 2] - room[node]) / (room[node + leaves] - room[node] or 1.0)) for node, leaves in sizes if leaves > 1]
        sizes = [half for node, leaves in sizes for half in ([(node, leaves // 2), (node + leaves // 2, leaves - leaves // 2)] if leaves > 1 else [(node, 1)])]
        shares = F.broadcast(rows.sparkSession.createDataFrame(halves, "node long, part double"))
        nodes = boxes.groupBy("node").agg(widest.alias("widest"), F.sum("size").alias("weight")).join(shares, "node")
        # Stored, as are the cuts, so that no later plan holds all the sums that led here.
        nodes = stored(nodes.select("node", "widest", (F.col("weight") * F.col("part")).alias("wanted")), "nodes")
        value = F.coalesce(*(F.when(F.col("widest") == d, F.col(d)) for d in dims))
        split = boxes.where("leaves > 1").join(nodes, "node").withColumns({"value": value, "text_step": text_step})
        by_value = _cut(split, "value", F.lit(0.0))
        same = split.join(by_value, "node").where("value = cut.value").withColumn("start", F.col("cut.before")).drop("cut")
        by_text = _cut(same, "text_step", F.col("start")).select("node", (F.col("cut.text_step") - F.when(F.col("cut.nearer"), 0).otherwise(1)).alias("cut_text"))
        cuts = stored(by_value.select("node", F.col("cut.value").alias("cut_value")).join(by_text, "node").join(nodes.select("node", "widest"), "node"), "cuts")
        left = F.struct(value.alias("value"), text_step.alias("step")) <= F.struct(F.col("cut_value").alias("value"), F.col("cut_text").alias("step"))
        half = F.floor(F.col("leaves") / 2)
        moved = boxes.join(cuts, "node", "left").withColumn("left", F.coalesce(left, F.lit(True)))
        # A box is known by its first shard.
        boxes = stored(moved.select(
            *rows.columns, F.when(F.col("left"), F.col("node")).otherwise(F.col("node") + half).alias("node"),
            F.when(F.col("leaves") == 1, 1).when(F.col("left"), half).otherwise(F.col("leaves") - half).cast("long").alias("leaves"),
        ), "boxes")
    every = boxes.select("id", "size", "crc", F.col("node").cast("int").alias("shard"), "chunk").unionByName(first.select("id", "size", "crc", "shard", "chunk"))
    return numbered(every, "shard", "chunk", ["id"], "slot").select(F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", "slot")
