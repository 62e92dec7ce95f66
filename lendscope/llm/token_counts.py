"""Token counts per section, from one encoding of the whole document.

Encoding sections one by one would cut tokens at their borders.  Here each document is encoded
once; byte-level tokens tile its bytes, so their lengths give their spans, which are joined with
the spans of the sections.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendscope.llm.storage import small_batches
from lendscope.llm.tokens import share_ranks, text_encoder, token_bytes


def attribute(token_edges: np.ndarray, section_edges: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section.  Both kinds of spans tile the same bytes.

    A token across a border goes to the section with its first byte (``start``) or its last
    (``end``), or to each in proportion to its bytes there (``share``).
    """
    if rule == "start":
        return np.diff(np.searchsorted(token_edges[:-1], section_edges)).astype(float)
    if rule == "end":
        return np.diff(np.searchsorted(token_edges[1:], section_edges, "right")).astype(float)
    if rule == "share":
        return np.diff(np.interp(section_edges, token_edges, np.arange(len(token_edges))))
    raise ValueError(f"unknown rule {rule!r}")


def line_edges(text: bytes) -> np.ndarray:
    """Where lines begin and the text ends; a line keeps its newline."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.unique(np.concatenate([[0], breaks, [len(text)]]))


def section_tokens(docs: DataFrame, rule: str = "start", ranks: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every line of every document.

    Returns id, section (from 0), first_byte, n_bytes and n_tokens; a document's n_tokens add
    up to its token count.  Empty and null texts have no section.  Repeated rows repeat their
    sections.
    """
    small_batches(docs.sparkSession)
    shared = share_ranks(docs.sparkSession, ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sizes = text_encoder(*shared.value), token_bytes(*shared.value)
        for batch in batches:
            which, section, first, length, tokens = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                if not (text := text.as_py()):
                    continue
                edges = line_edges(text.encode())
                ids = np.array(encode(text), np.int64)
                which.append(np.full(len(edges) - 1, i))
                section.append(np.arange(len(edges) - 1, dtype=np.int32))
                first.append(edges[:-1])
                length.append(np.diff(edges))
                tokens.append(attribute(np.concatenate([[0], np.cumsum(sizes[ids])]), edges, rule))
            if which:
                columns = [batch.column(0).take(pa.array(np.concatenate(which))), *(pa.array(np.concatenate(x)) for x in (section, first, length, tokens))]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "section", "first_byte", "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(count, f"`{id_col}` {kind}, section int, first_byte long, n_bytes long, n_tokens double")
