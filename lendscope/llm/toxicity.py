"""Toxic passages by maximum-scoring segments of word log-odds.

A word's score is the log-odds that it stems from a toxic document, estimated from labelled
rows with Dirichlet priors: the counts of a word's shorter prefixes are the prior of its longer
ones, so unseen inflections lean on their stem and rare words on the background.  Less a constant
drift, ordinary text scores below zero, and a linear scan finds every maximal segment that
scores above it.  Chance segments grow with a document's length as an extreme-value (Gumbel)
distribution, so segments are judged by how far they exceed it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.storage import numbered, small_batches, stored
from lendscope.llm.words import NOT_ALPHANUMERIC, Words, slices, utf8

#: Lengths in bytes of the word prefixes that are counted; None is the whole word.
PREFIXES = (4, 5, 6, 8, None)
BUCKETS = 1 << 19
#: Documents that a prior weighs as much as.
PRIOR = 4.0
DRIFT = 2.5
HIGHEST = 8.0


@dataclass
class ToxicityModel:
    toxic: np.ndarray  # documents with a bucket's prefix, by prefix length and bucket
    clean: np.ndarray
    base: float = 0.1  # share of toxic documents
    scale: float = 1.0  # of the chance distribution: exp(-scale * score)
    size: float = 1.0  # chance segments per word at score 0
    bias: float = 0.0
    slope: float = 1.0

    def word_scores(self, words: Words) -> np.ndarray:
        share = np.full(len(words.starts), self.base, np.float32)
        for level, prefix in enumerate(PREFIXES):
            at = (words.hashes(prefix) % np.uint64(BUCKETS)).astype(np.int64)
            toxic, clean = self.toxic[level][at].astype(np.float32), self.clean[level][at].astype(np.float32)
            share = (toxic + np.float32(PRIOR) * share) / (toxic + clean + np.float32(PRIOR))
        share = np.clip(share, 1e-6, 1 - 1e-6)
        return np.minimum(np.log(share / (1 - share) * ((1 - self.base) / self.base)), HIGHEST) - DRIFT

    def excess(self, score: float, n_words: int) -> float:
        """How far a segment's score lies above what chance gives in so many words, in nats."""
        return self.scale * score - np.log(max(self.size * n_words, 1e-9))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.bias + self.slope * np.log1p(evidence))))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, end, score), disjoint, by a linear-time scan.

    Only words that score above zero can begin or end one, so the others are summed up.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    up = np.flatnonzero(scores > 0)
    # Of each candidate: first, end, sum before, sum after, nearest candidate with a lower sum before.
    stack: list[tuple[int, int, float, float, int]] = []
    for k, before, after in zip(up.tolist(), sums[up].tolist(), sums[up + 1].tolist()):
        first, near = k, len(stack) - 1
        while True:
            while near >= 0 and stack[near][2] >= before:
                near = stack[near][4]
            if near < 0 or stack[near][3] >= after:
                stack.append((first, k + 1, before, after, near))
                break
            first, _, before, _, lower = stack[near]
            del stack[near:]
            near = lower
    return [(first, end, after - before) for first, end, before, after, _ in stack]


def _each(texts: pa.Array) -> Iterator[Words]:
    data, edges = utf8(texts)
    for a, b in slices(edges):
        yield Words(data[edges[a] : edges[b]], edges[a : b + 1] - edges[a], NOT_ALPHANUMERIC)


def _segments(model: ToxicityModel, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, list[tuple[int, int, float]]]]:
    """For each text: where its words start and end, in bytes, and its maximal segments."""
    for words in _each(texts):
        scores = model.word_scores(words)
        for begin, a, b in zip(words.text_edges, words.edges, words.edges[1:]):
            yield words.starts[a:b] - begin, words.ends[a:b] - begin, maximal_segments(scores[a:b])


def _count(texts: pa.Array) -> np.ndarray:
    """Documents that have each prefix, by prefix length and bucket."""
    counts = np.zeros((len(PREFIXES), BUCKETS), np.float32)
    for words in _each(texts):
        of = np.repeat(np.arange(len(words.edges) - 1, dtype=np.uint64), np.diff(words.edges))
        for level, prefix in enumerate(PREFIXES):
            seen = np.unique(of * np.uint64(BUCKETS) + words.hashes(prefix) % np.uint64(BUCKETS)) % np.uint64(BUCKETS)
            counts[level] += np.bincount(seen.astype(np.int64), minlength=BUCKETS)
    return counts


def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of clean and toxic documents in all batches, a row per prefix length with its filled buckets."""
    counts = np.zeros((2, len(PREFIXES), BUCKETS), np.float32)
    for batch in batches:
        for label in (0, 1):
            counts[label] += _count(batch["body"].filter(pc.equal(batch["label"], label)))
    yield _packed(range(len(PREFIXES)), counts)


def _packed(levels: Iterable[int], counts: np.ndarray) -> pa.RecordBatch:
    filled = [np.flatnonzero(counts[:, at].any(0)) for at in range(counts.shape[1])]
    columns = [x.astype(np.int32).tobytes() for x in filled], *([counts[label, at, x].tobytes() for at, x in enumerate(filled)] for label in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(levels, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], ["level", "buckets", "clean", "toxic"])


def _unpacked(table: pa.Table) -> np.ndarray:
    """The sum of the packed rows of one prefix length."""
    counts = np.zeros((2, 1, BUCKETS), np.float32)
    for buckets, *both in zip(*(table[c] for c in ("buckets", "clean", "toxic"))):
        at = np.frombuffer(buckets.as_buffer(), np.int32)
        for label in (0, 1):
            counts[label, 0, at] += np.frombuffer(both[label].as_buffer(), np.float32)
    return counts


def _calibrate(model: ToxicityModel, rows: DataFrame) -> None:
    """Fit what chance gives, and the probabilities, on labelled rows that gave no counts."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, scores = [], []
            for starts, _, segments in _segments(shared.value, batch["body"]):
                words.append(len(starts))
                scores.append([float(s) for *_, s in segments])
            yield pa.RecordBatch.from_arrays([batch["place"], batch["label"], pa.array(words, pa.int64()), pa.array(scores, pa.list_(pa.float64()))], ["place", "label", "words", "scores"])

    found = stored(rows.select("place", "label", "body").mapInArrow(find, "place long, label int, words long, scores array<double>"), "segments")
    table = found.select("place", "label", "words", F.coalesce(F.array_max("scores"), F.lit(0.0)).alias("best")).toArrow().sort_by("place")
    truth, best, sizes = table["label"].to_numpy(), table["best"].to_numpy(), np.maximum(table["words"].to_numpy(), 1).astype(float)
    chance = (truth == 0) & (best > 0)
    if chance.sum() > 1:
        # Of a Gumbel distribution, the spread gives the scale and the mean the size.
        model.scale = float(np.pi / (np.sqrt(6) * max(best[chance].std(), 0.1)))
        model.size = float(np.exp(np.mean(model.scale * best[chance] - 0.5772 - np.log(sizes[chance]))))
    law = ToxicityModel(np.zeros(0), np.zeros(0), scale=model.scale, size=model.size)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = [float(sum(x for s in scores if (x := law.excess(s, n)) > 0)) for n, scores in zip(batch["words"].to_pylist(), batch["scores"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["place"], pa.array(evidence, pa.float64())], ["place", "evidence"])

    x = np.log1p(found.select("place", "words", "scores").mapInArrow(weigh, "place long, evidence double").toArrow().sort_by("place")["evidence"].to_numpy())
    weights = np.zeros(2)
    design = np.column_stack([np.ones(len(x)), x])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        pull = design.T @ (truth - p) - 0.01 * weights
        curve = design.T @ (design * (p * (1 - p))[:, None]) + 0.01 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(curve, pull), -2, 2)
    model.bias, model.slope = float(weights[0]), float(weights[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 16_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit the word scores and their calibration on labelled documents.

    At most ``sample`` labelled rows of each class are used, those with the smallest hash of
    their id: two thirds give the counts, the rest the calibration.  Tasks read them in small
    batches, so texts may be long.  The model has a fixed size.  Rows with a null label are skipped.
    """
    small_batches(docs.sparkSession)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1) and id is not null").dropDuplicates(["id"])
    order = F.xxhash64("id")
    chosen = known.where("label = 0").orderBy(order, "id").limit(sample).union(known.where("label = 1").orderBy(order, "id").limit(sample))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).join(F.broadcast(chosen), "id")
    rows = stored(numbered(rows.withColumn("all", F.lit(1)), "all", "id", ["body"], "place").select("place", "label", "body"), "labelled")
    counting = rows.where("place % 3 <> 2")
    n = {r["label"]: r["count"] for r in counting.groupBy("label").count().collect()}
    if not n:
        return ToxicityModel(*np.zeros((2, len(PREFIXES), BUCKETS), np.float16), bias=-5.0)

    def add(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_packed(table["level"][:1].to_pylist(), _unpacked(table))])

    kind = "level int, buckets binary, clean binary, toxic binary"
    summed = counting.select("label", "body").mapInArrow(count_prefixes, kind).groupBy("level").applyInArrow(add, kind).toArrow().sort_by("level")
    clean, toxic = np.concatenate([_unpacked(summed.slice(level, 1)) for level in range(len(PREFIXES))], axis=1)
    model = ToxicityModel(toxic, clean, (n.get(1, 0) + 1) / (sum(n.values()) + 2))
    _calibrate(model, rows.where("place % 3 = 2"))
    model.toxic, model.clean = toxic.astype(np.float16), clean.astype(np.float16)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts: id, score (0 to 1), and every significant passage.

    Passages are ranges of UTF-8 bytes with their excess over chance.  Empty and null texts
    have none and get the score of a text without evidence.  Every row is scored by itself, so
    repeated rows get equal scores.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            evidence, passages = [], []
            for starts, ends, segments in _segments(model, batch.column(1)):
                strong = [(first, end, x) for first, end, points in segments if (x := model.excess(points, len(starts))) > 0]
                evidence.append(sum(x for *_, x in strong))
                passages.append([{"first_byte": int(starts[first]), "end_byte": int(ends[end - 1]), "excess": float(x)} for first, end, x in strong])
            kind = pa.list_(pa.struct([("first_byte", pa.int64()), ("end_byte", pa.int64()), ("excess", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.probability(np.array(evidence, float)), pa.float64()), pa.array(passages, kind)], [id_col, "score", "passages"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {kind}, score double, passages array<struct<first_byte:long,end_byte:long,excess:double>>")
