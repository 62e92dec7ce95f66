"""Removing passages that repeat an earlier document, by prefix doubling.

Suffix-array construction by prefix doubling ranks all positions by their first h bytes, then
sorts pairs of ranks at distance h to rank them by 2h, until ranks are unique or long enough.
Here a rank is a 64-bit name, equal for equal strings.  The first round names strings of half the
wanted length and sorts, of each window, only the string with the smallest name: equal windows
agree on it.  Positions whose name is unique are settled.  The last round pairs the names at half
the length's distance for the positions left, and sorts those.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.shared_keys import Owned, roughly_shared_keys
from lendscope.llm.storage import attach, small_batches, stored, text_bytes
from lendscope.llm.words import RollingHash, mixed, slices, utf8

_ODD = np.random.default_rng(6).integers(1, 1 << 63, 2, np.uint64) * np.uint64(2) + np.uint64(1)
#: Text whose anchors, and whose windows, one task compares at once.  A window takes 12 bytes.
BUCKET_BYTES, WINDOW_BUCKET_BYTES = 32_000_000, 4_000_000
FLUSH_WINDOWS = 500_000
#: Rows with lists of names or spans that may be sent to every executor.
LISTS = 20_000
#: Digests of repeated texts that may be, so that a large group of copies needn't meet in one task.
DIGESTS = 100_000


def _least(names: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` names in a row."""
    span, least = 1, names
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return np.minimum(least[: len(least) - (width - span)], least[width - span :]) if width > span else least


def windows(texts: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of the texts: the first text, edges in bytes, and of every window its smallest
    name of half the length and its half-length names."""
    data, edges = utf8(texts)
    half = -(-length // 2)
    for a, b in slices(edges):
        names = RollingHash(data[edges[a] : edges[b]]).windows(half)
        n = max(0, edges[b] - edges[a] - length + 1)
        yield a, edges[a : b + 1] - edges[a], _least(names, length - half + 1)[:n] if n else names[:0], names


def _anchors(batch: pa.RecordBatch, length: int) -> Iterator[Owned]:
    ids = batch.column(0).to_numpy()
    for first, edges, least, _ in windows(batch.column(1), length):
        keys = [np.unique(least[a : b - length + 1]) if b - a >= length else least[:0] for a, b in zip(edges, edges[1:])]
        counts = np.array([len(k) for k in keys])
        yield ids[first : first + len(keys)][counts > 0], counts[counts > 0], np.concatenate(keys)


def _begins(*columns: np.ndarray) -> np.ndarray:
    """Where any of the columns differs from the entry before."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], np.logical_or.reduce([c[1:] != c[:-1] for c in columns])]))


def _runs(ids: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows at neighbouring starts as one run of bytes: id, begin and end."""
    begins = _begins(ids, starts - np.arange(len(starts)))
    return ids[begins], starts[begins], starts[np.append(begins[1:], len(starts)) - 1] + length if len(starts) else starts


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in column]) if len(column) else np.zeros(0, kind)


def _later(names: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which entries have a name that also belongs to a smaller id?"""
    order = np.argsort(names)
    names, ids = names[order], ids[order]
    fresh = np.ones(len(names), bool)
    np.not_equal(names[1:], names[:-1], out=fresh[1:])
    begins = np.flatnonzero(fresh)
    del names, fresh
    later = np.empty(len(ids), bool)
    later[order] = ids > np.repeat(np.minimum.reduceat(ids, begins), np.diff(begins, append=len(ids)))
    return later


def _repeated_spans(rows: DataFrame, length: int, buckets: int) -> DataFrame:
    """Bytes of windows that also begin in a document with a smaller id: id and packed (begin, end) pairs.

    ``rows`` has id, body and keys, the packed upper halves of anchors that several documents
    have.  A task settles what repeats among its own documents and sends on only the smallest
    document's windows, so a passage in many documents reaches its bucket once per task.  All that
    a task has for a bucket travels in one row.
    """
    half = -(-length // 2)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            ids, keys = batch.column(0).to_numpy(), batch.column(2)
            for first, edges, least, names in windows(batch.column(1), length):
                for i, (a, b) in enumerate(zip(edges.tolist(), edges[1:].tolist()), first):
                    if b - a < length:
                        continue
                    known = np.sort(np.frombuffer(keys[i].as_buffer(), np.uint32))
                    anchor = least[a : b - length + 1]
                    upper = (anchor >> np.uint64(32)).astype(np.uint32)
                    at = np.flatnonzero(known[np.minimum(np.searchsorted(known, upper), len(known) - 1)] == upper)
                    held.append((ids[i], at, anchor[at], mixed(names[a + at] * _ODD[0] + names[a + at + length - half] * _ODD[1])))
                    size += len(at)
                    if size >= FLUSH_WINDOWS:
                        yield flushed(held)
                        held, size = [], 0
        if size:
            yield flushed(held)

    def flushed(held: list[tuple]) -> pa.RecordBatch:
        ids = np.repeat(np.array([h[0] for h in held], np.int64), [len(h[1]) for h in held])
        starts, anchors, names = (np.concatenate([h[k] for h in held]) for k in (1, 2, 3))
        later = _later(names, ids)
        out = [(int(ids[0]) % buckets, *(x.tobytes() for x in _runs(ids[later], starts[later], length)), None)] if later.any() else []
        asked = np.flatnonzero(~later)
        bucket = (anchors[asked] % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        asked, bucket = asked[order], bucket[order]
        edges = _begins(bucket)
        for b, x, y in zip(bucket[edges].tolist(), edges, np.append(edges[1:], len(bucket))):
            mine = asked[x:y]
            owner = _begins(ids[mine])
            counts = np.diff(np.append(owner, len(mine))).astype(np.int32)
            # Ascending starts as differences, which compress well.
            out.append((b, ids[mine][owner].tobytes(), counts.tobytes(), np.diff(starts[mine], prepend=0).astype(np.int32).tobytes(), names[mine].tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), (pa.int32(), *[pa.binary()] * 4))], ["bucket", "ids", "a", "b", "names"])

    def settle(table: pa.Table) -> pa.Table:
        sent = table["names"].is_valid()
        done = table.filter(pc.invert(sent))
        runs = [tuple(_joined(done[c], np.int64) for c in ("ids", "a", "b"))]
        table = table.filter(sent)
        if len(table):
            ids = np.repeat(_joined(table["ids"], np.int64), _joined(table["a"], np.int32))
            later = np.flatnonzero(_later(_joined(table["names"], np.uint64), ids))
            starts = np.concatenate([np.cumsum(np.frombuffer(x.as_buffer(), np.int32), dtype=np.int64) for x in table["b"]])
            runs.append(_runs(ids[later], starts[later], length))
        ids, begins, ends = (np.concatenate(x) for x in zip(*runs))
        part = ids % buckets
        order = np.argsort(part, kind="stable")
        edges = _begins(part[order])
        rows = [(int(part[order[x]]), *(c[order[x:y]].tobytes() for c in (ids, begins, ends))) for x, y in zip(edges, np.append(edges[1:], len(order)))]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 4, (pa.int32(), *[pa.binary()] * 3))], ["part", "ids", "begins", "ends"])

    def merge(table: pa.Table) -> pa.Table:
        ids, begins, ends = (_joined(table[c], np.int64) for c in ("ids", "begins", "ends"))
        order = np.lexsort((begins, ids))
        ids, begins, ends = ids[order], begins[order], ends[order]
        fresh = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (begins[1:] > ends[:-1])]))
        spans = np.column_stack([begins[fresh], ends[np.append(fresh[1:], len(ids)) - 1]])
        owner = _begins(ids[fresh])
        return pa.table({"id": ids[fresh][owner], "spans": pa.array([spans[x:y].tobytes() for x, y in zip(owner, np.append(owner[1:], len(fresh)))], pa.binary())})

    settled = rows.mapInArrow(send, "bucket int, ids binary, a binary, b binary, names binary").groupBy("bucket").applyInArrow(settle, "part int, ids binary, begins binary, ends binary")
    return settled.groupBy("part").applyInArrow(merge, "id long, spans binary")


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string which also starts in an earlier document.

    Earlier means a smaller id; strings are judged on the input.  Returns one row per document:
    id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256, and kept, the bytes that
    stay (a cut may split a character).  Null texts are empty.  Rows without an id are left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, packed, whole in zip(batch.column(1).cast(pa.binary()), batch.column(2), batch.column(3).to_pylist()):
                text = text.as_py()
                spans = np.frombuffer(packed.as_py() or b"", np.int64).reshape(-1, 2).tolist()
                if whole and len(text) >= length:
                    spans = [[0, len(text)]]
                edges = [0, *(x for span in spans for x in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 5, kinds))], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body")).where("id is not null")
    size = text_bytes(rows, "body")
    # A copy of an earlier text is cut whole, and adds no string that the earlier one hasn't.
    digests = stored(rows.select("id", F.sha2("body", 256).alias("digest")), "digests")
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = stored(attach(digests, stored(firsts, "firsts"), ["digest"], most=DIGESTS).where("id > first").select("id", F.lit(True).alias("whole")), "copies")
    originals = attach(rows, copies.select("id"), ["id"], "left_anti")

    anchors = stored(roughly_shared_keys(originals, lambda batch: _anchors(batch, length), size // BUCKET_BYTES + 1).select(F.col("owner").alias("id"), "keys"), "anchors")
    # Only documents that share anything move to meet their lists.
    sharing = attach(originals, anchors.select("id"), ["id"])
    found = _repeated_spans(attach(sharing, anchors, ["id"], most=LISTS).select("id", "body", "keys"), length, size // WINDOW_BUCKET_BYTES + 1)
    spans = stored(found, "spans")
    marked = attach(attach(rows, spans, ["id"], "left", most=LISTS), copies, ["id"], "left")
    return marked.select("id", "body", "spans", "whole").mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary").withColumnRenamed("id", id_col)
