"""Near-duplicate join on the Jaccard similarity of word shingles, by PartEnum signatures.

Two similar sets differ in few elements.  When the domain of shingle hashes is cut into enough
parts, those differences can't spoil them all: some part has at most one.  Each part is cut into
three again, and the signatures are the pairs of those thirds, so one pair misses the difference
and is equal in both sets.  Sets of one band of sizes use the same cuts; sets just above a band
also use the cuts of the band below.  So any two sets that are similar enough share a signature.

Only sets most of whose shingles also occur elsewhere can have a partner, so the others are left
out before signatures are made.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.components import connected_components
from lendscope.llm.shared_keys import Owned, roughly_shared_keys, shared_keys
from lendscope.llm.storage import attach, small_batches, stored, text_bytes
from lendscope.llm.words import SPACE, Words, mixed, slices, utf8

_ODD = np.random.default_rng(8).integers(1, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
#: Text bytes per bucket of shingles or signatures, about 3 million of them.
BUCKET_BYTES = 16_000_000
#: Sets that are compared with each other in one task.
BLOCK = 1000
#: Sets with one signature up to which each two are a candidate pair; more meet in blocks.
FEW = 20


def _edges(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First text, number of shingles of each text, and their sorted distinct hashes in turn."""
    data, text_edges = utf8(texts)
    for first, last in slices(text_edges):
        words = Words(data[text_edges[first] : text_edges[last]], text_edges[first : last + 1] - text_edges[first], SPACE)
        hashes, n = words.hashes(), np.diff(words.edges)
        edges = _edges(np.where(n >= width, n - width + 1, n > 0))
        of = np.repeat(np.arange(len(n)), n)
        m = max(0, len(hashes) - width + 1)
        full = np.zeros(m, np.uint64)
        for j in range(width):
            full += hashes[j : j + m] * _ODD[j]
        out, short = np.zeros(edges[-1], np.uint64), np.zeros(edges[-1], bool)
        for length in range(1, width):  # the whole of a shorter text
            which = np.flatnonzero(n == length)
            out[edges[which]] = sum(hashes[words.edges[which] + j] * _ODD[j] for j in range(length)) + _ODD[width + length]
            short[edges[which]] = True
        out[~short] = full[of[:m] == of[width - 1 :]] if m else full
        out = mixed(out)
        for a, b in zip(edges.tolist(), edges[1:].tolist()):
            out[a:b].sort()
        fresh = np.ones(len(out), bool)
        fresh[1:] = out[1:] != out[:-1]
        fresh[edges[:-1][np.diff(edges) > 0]] = True
        yield first, np.diff(_edges(fresh)[edges]), out[fresh]


def set_names(counts: np.ndarray, sets: np.ndarray) -> np.ndarray:
    """A 64-bit name of each whole set; equal sets have equal names."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(sets + _ODD[20]), dtype=np.uint64)])
    edges = _edges(counts)
    return mixed(sums[edges[1:]] - sums[edges[:-1]] + counts.astype(np.uint64) * _ODD[21]).view(np.int64)


def signatures(counts: np.ndarray, sets: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of signatures of each set, all signatures in turn, and how many of its own a set
    shares at least with any set that is similar enough."""
    differ = lambda n: np.floor(n * (1 - similarity) / similarity + 1e-9).astype(np.int64)
    level = np.frexp(np.maximum(counts, 1))[1].astype(np.int64)  # sizes from 2 ** (level - 1) up to 2 ** level - 1
    owners, found = [], []
    needed = np.full(len(counts), np.iinfo(np.int64).max)
    of = np.repeat(np.arange(len(counts)), counts)
    for below in (0, 1):
        band = level - below
        here = (counts > 0) & ((below == 0) | (np.ceil(counts * similarity - 1e-9) <= (1 << np.maximum(band, 0)) - 1) & (band > 0))
        if not here.any():
            continue
        parts = np.where(here, differ((1 << np.maximum(band, 0)) - 1) + 2, 0)
        base = _edges(3 * parts)
        mine = here[of]
        elements, element_of = sets[mine], of[mine]
        third = base[element_of] + (((elements >> np.uint64(32)) * (3 * parts[element_of]).astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], third[1:] != third[:-1]]))
        sums, filled = np.zeros(base[-1], np.uint64), np.zeros(base[-1], bool)
        sums[third[starts]], filled[third[starts]] = np.add.reduceat(mixed(elements), starts), True
        sums, filled = sums.reshape(-1, 3), filled.reshape(-1, 3)
        part_of = np.repeat(np.arange(len(counts)), parts)
        place = (np.arange(len(part_of)) - base[part_of] // 3).astype(np.uint64) + (band[part_of].astype(np.uint64) << np.uint64(32))
        solid = np.bincount(part_of, filled.sum(1) >= 2, len(counts)).astype(np.int64)
        for k, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
            some = filled[:, a] | filled[:, b]
            found.append(mixed(sums[some, a] * _ODD[30] + sums[some, b] * _ODD[31] + place[some] * _ODD[32 + k]))
            owners.append(part_of[some])
        # A part's first difference spoils two of its signatures and the second spoils the third.
        # A set with too few solid parts also gives each element.
        most = differ(counts)
        sure = np.where(most <= solid, 3 * solid - 2 * most, 2 * solid - most)
        weak = here & (sure < 1)
        needed[here] = np.minimum(needed, np.maximum(sure, 1))[here]
        single = weak[element_of]
        found.append(mixed(elements[single] + band[element_of[single]].astype(np.uint64) * _ODD[40]))
        owners.append(element_of[single])
    if not owners:
        return np.zeros(len(counts), np.int64), np.zeros(0, np.uint64), needed
    owner, keys = np.concatenate(owners), np.concatenate(found)
    order = np.argsort(owner, kind="stable")
    return np.bincount(owner, minlength=len(counts)), keys[order], needed


def _describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, counts, sets in shingle_sets(batch.column(1), width):
            name = pa.array(set_names(counts, sets), mask=counts == 0)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(counts)), pa.array(counts.astype(np.int64)), name], ["id", "n_shingles", "node"])


def _shingled(batch: pa.RecordBatch, width: int) -> Iterator[Owned]:
    for _, counts, sets in shingle_sets(batch.column(1), width):
        yield set_names(counts, sets)[counts > 0], counts[counts > 0], sets


def _signed(batch: pa.RecordBatch, similarity: float) -> Iterator[Owned]:
    """Signatures of stored sets, worked on in slices."""
    nodes, lists = batch.column(0).to_numpy(), batch.column(2)
    counts, sets = lists.value_lengths().to_numpy().astype(np.int64), lists.flatten().to_numpy().view(np.uint64)
    edges = _edges(counts)
    for a, b in slices(8 * edges):
        n, keys, _ = signatures(counts[a:b], sets[edges[a] : edges[b]], similarity)
        yield nodes[a:b][n > 0], n[n > 0], keys


def _sets(batches: Iterator[pa.RecordBatch], width: int, similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, counts, sets in shingle_sets(batch.column(1), width):
            lists = pa.ListArray.from_arrays(pa.array(_edges(counts).astype(np.int32)), pa.array(sets.view(np.int64)))
            needed = signatures(counts, sets, similarity)[2]
            yield pa.RecordBatch.from_arrays([pa.array(set_names(counts, sets)), pa.array(counts.astype(np.int64)), lists, pa.array(needed)], ["node", "size", "shingles", "needed"])


def _with_enough(signed: DataFrame) -> DataFrame:
    """Rows of nodes that still share as many signatures as similar sets must."""
    enough = signed.groupBy("node").agg(F.count("*").alias("n"), F.first("needed").alias("least")).where("n >= least").select("node")
    return signed.join(enough, "node", "left_semi")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) of nodes whose sets are similar enough, by exact counts."""
    common = F.size(F.array_intersect("left", "right"))
    union: Column = F.size("left") + F.size("right") - common
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").where(100 * common >= percent * union).select("a", "b")


def _block_links(table: pa.Table, percent: int) -> pa.Table:
    """Links between nodes of one group that have different labels, at most one per pair of labels.

    Nodes of side 0 are looked up in an inverted index over the nodes of side 1.
    """
    nodes, labels, sides = (table[c].to_numpy() for c in ("node", "label", "side"))
    lists = table["shingles"].combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    elements, edges = lists.flatten().to_numpy(), _edges(sizes)
    of = np.repeat(np.arange(len(nodes)), sizes)
    indexed = np.flatnonzero(sides[of] == 1)
    order = indexed[np.argsort(elements[indexed])]
    ordered, owners = elements[order], of[order]
    top = {label: label for label in set(labels.tolist())}

    def root(label: int) -> int:
        while top[label] != label:
            top[label] = label = top[top[label]]
        return label

    found = []
    for i in np.flatnonzero(sides == 0).tolist():
        mine = elements[edges[i] : edges[i + 1]]
        begin = np.searchsorted(ordered, mine)
        n = np.searchsorted(ordered, mine, "right") - begin
        at = np.repeat(begin - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        common = np.bincount(owners[at], minlength=len(nodes))
        for j in np.flatnonzero((100 * common >= percent * (sizes[i] + sizes - common)) & (labels != labels[i])).tolist():
            a, b = root(int(labels[i])), root(int(labels[j]))
            if a != b:
                top[max(a, b)] = min(a, b)
                found.append((int(nodes[i]), int(nodes[j])))
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_between(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between differently labelled nodes among those that signatures connect.

    Connected nodes meet in blocks of about ``BLOCK`` nodes: every pair of a group's blocks is one
    task's work, and only links come out.  Small groups share a block.
    """
    hubs = placed.groupBy("signature").agg(F.min("node").alias("a"))
    groups = connected_components(placed.join(hubs, "signature").select("a", F.col("node").alias("b")).distinct())
    sizes = groups.groupBy(F.col("label").alias("group")).count().withColumn("blocks", F.ceil(F.col("count") / BLOCK))
    bins = F.pmod(F.xxhash64("group"), F.greatest(F.lit(1), F.lit(groups.count() // BLOCK)))
    member = groups.withColumnRenamed("label", "group").join(sizes, "group").join(placed.select("node", "label").distinct(), "node")
    member = member.withColumn("bin", F.when(F.col("blocks") == 1, -1 - bins).otherwise(F.col("group"))).withColumn("mine", F.pmod(F.xxhash64("node"), F.col("blocks")))
    # Each block is side 0 against the blocks from itself on, and side 1 against those up to itself.
    as_left = member.withColumn("other", F.explode(F.sequence("mine", F.col("blocks") - 1))).select("node", "label", "bin", F.col("mine").alias("x"), F.col("other").alias("y"), F.lit(0).alias("side"))
    as_right = member.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("mine")))).select("node", "label", "bin", F.col("other").alias("x"), F.col("mine").alias("y"), F.lit(1).alias("side"))
    return as_left.union(as_right).join(sets.select("node", "shingles"), "node").groupBy("bin", "x", "y").applyInArrow(lambda table: _block_links(table, percent), "a long, b long")


def _links_apart(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between differently labelled nodes that share as many signatures as similar sets must.

    Nodes of a rare signature are paired.  Only nodes that share enough frequent signatures meet in
    blocks: rare ones chain unlike nodes into groups that grow with the table, and a set is sent to
    as many tasks as its group has blocks.
    """
    marked = placed.join(placed.groupBy("signature").agg(F.count("*").alias("nodes")), "signature")
    frequent = stored(marked.where(F.col("nodes") > FEW).drop("nodes"), "frequent")
    # Some of the signatures that a pair must share may be frequent ones.
    elsewhere = frequent.groupBy("node").agg(F.count("*").alias("elsewhere"))
    rare = marked.where(F.col("nodes") <= FEW).join(elsewhere, "node", "left").withColumn("due", F.col("needed") - F.coalesce("elsewhere", F.lit(0)))
    side = lambda name: rare.select("signature", F.col("node").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("label", "size", "due")))
    alike = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    met = side("a").join(side("b"), "signature").where((F.col("a") < F.col("b")) & (F.col("label_a") != F.col("label_b")) & alike)
    due = F.greatest(F.first("due_a"), F.first("due_b"))
    pairs = stored(met.groupBy("a", "b").agg(F.count("*").alias("n"), due.alias("due")).where("n >= due").select("a", "b"), "pairs")
    return _linked(pairs, sets, percent).union(_links_between(_with_enough(frequent).select("signature", "node", "label"), sets, percent))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by ``percent`` % similar sets of ``width``-word shingles.

    Returns one row per document: id, n_shingles and component_id, the smallest id reachable by
    links.  Texts with fewer words are one shingle; null texts and texts without words have none
    and link with nothing.  Equal sets are one node, however many documents have it.  Rows
    without an id are left out.

    Candidates are checked in two steps.  First every node is compared with the smallest node
    that has the same signature, which joins most of each group.  Then only nodes that share
    signatures but are still apart are compared, in pairs or in blocks.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body")).where("id is not null")
    buckets = text_bytes(rows, "body") // BUCKET_BYTES + 1
    described = stored(rows.mapInArrow(partial(_describe, width=width), "id long, n_shingles long, node long"), "shingles")
    nodes = stored(described.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.first("n_shingles").alias("size")), "nodes")

    common = roughly_shared_keys(rows, partial(_shingled, width=width), buckets, with_keys=False).withColumnRenamed("owner", "node")
    likely = stored(common.join(nodes, "node").where(100 * F.col("n") >= percent * F.col("size")).select("id"), "likely")
    sets = stored(attach(rows, likely, ["id"]).select("id", "body").mapInArrow(partial(_sets, width=width, similarity=percent / 100), "node long, size long, shingles array<long>, needed long"), "sets")
    shared = shared_keys(sets, partial(_signed, similarity=percent / 100), buckets)
    shared = shared.select(F.col("owner").alias("node"), F.col("key").alias("signature"))
    signed = stored(_with_enough(attach(shared, sets.select("node", "size", "needed"), ["node"])), "signed")

    alike = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    hubs = signed.groupBy("signature").agg(F.min(F.struct("node", "size")).alias("hub"), F.max("node").alias("most")).where("hub.node < most")
    hubs = hubs.select("signature", F.col("hub.node").alias("a"), F.col("hub.size").alias("size_a"))
    near = signed.select("signature", F.col("node").alias("b"), F.col("size").alias("size_b")).join(hubs, "signature").where((F.col("a") < F.col("b")) & alike)
    first = stored(_linked(near.select("a", "b").distinct(), sets, percent), "links")
    labels = connected_components(first)

    placed = signed.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    apart = placed.groupBy("signature").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most").select("signature")
    placed = stored(_with_enough(placed.join(apart, "signature")), "apart")
    second = stored(_links_apart(placed, sets, percent), "links")
    if not second.isEmpty():
        labels = connected_components(first.union(second))
    smallest = labels.join(nodes, "node").groupBy("label").agg(F.min("id").alias("component_id"))
    of_node = nodes.join(labels, "node", "left").join(smallest, "label", "left").select("node", F.coalesce("component_id", "id").alias("component_id"))
    return described.join(of_node, "node", "left").select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
