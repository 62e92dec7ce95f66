"""Best-fit packing of tokenised documents into fixed-size training sequences.

The packing is planned on the histogram of piece lengths, which has at most one entry per
length.  Each planned slot range is then filled by joining the pieces on their length and
their rank within that length, so no task or driver ever holds the pieces themselves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.storage import numbered, small_batches, stored
from lendscope.llm.tokens import share_ranks, text_encoder

SLOTS = "length long, first_rank long, next_rank long, first_sequence long, each long, first_offset long"


def token_pieces(docs: DataFrame, size: int = 2048, end_id: int = 0, ranks: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole documents, append ``end_id``, and cut those longer than ``size``.

    The first piece of a cut document takes the remainder, so all others are full.  A null
    or empty text gives one piece that holds only ``end_id``.  Repeated rows give repeated pieces.
    """
    small_batches(docs.sparkSession)
    shared = share_ranks(docs.sparkSession, ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(*shared.value)
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                edges = [0, *range(len(ids) % size or size, len(ids), size), len(ids)] if len(ids) > size else [0, len(ids)]
                rows += [(doc.as_py(), k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            ids_, piece, start, length, crc = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids_, batch.schema.field(0).type), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                [id_col, "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(cut, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit_plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit-decreasing over counts of lengths.

    Each returned range says: pieces of ``length`` with ranks ``first_rank`` up to
    ``next_rank`` go ``each`` to a sequence, from ``first_sequence`` and ``first_offset`` on.
    Sequences with equal free room are handled as a run, so the work depends on the number of
    lengths, not of pieces.
    """
    free: dict[int, list[tuple[int, int]]] = {}
    opened, plan = 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = min((r for r, runs in free.items() if runs and r >= length), default=None)
            if room is None:
                more = -(-left // (size // length))
                room, free[size] = size, [(opened, more)]
                opened += more
            first, n = free[room].pop()
            each = min(room // length, left)
            used = min(n, left // each)
            plan.append((length, rank, rank + used * each, first, each, size - room))
            if used < n:
                free[room].append((first + used, n - used))
            free.setdefault(room - each * length, []).append((first, used))
            rank, left = rank + used * each, left - used * each
    return plan


def pack(pieces: DataFrame, size: int = 2048, id_col: str = "doc_id") -> DataFrame:
    """Place every piece (of at most ``size`` tokens) in a sequence, without gaps.

    Adds ``sequence_id`` and ``offset`` to the piece columns.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces.withColumn("chunk", F.spark_partition_id()), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(best_fit_plan(counts, size), SLOTS).withColumnRenamed("length", "_length")
    ranked = numbered(pieces, "length", "chunk", [id_col, "piece"], "rank")
    since = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(slots), (F.col("length") == F.col("_length")) & (since >= 0) & (F.col("rank") < F.col("next_rank")))
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(since / F.col("each")))
        .withColumn("offset", F.col("first_offset") + since % F.col("each") * F.col("length"))
        .select(*(c for c in pieces.columns if c != "chunk"), "sequence_id", "offset")
    )
