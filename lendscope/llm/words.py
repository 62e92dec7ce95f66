"""Words and their hashes for whole Arrow batches of text at once, without a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes, to bound a worker's memory.
SLICE_BYTES = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)

#: Bytes that end a word: ASCII white space.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTES = np.arange(256)
#: Bytes that end a word when punctuation is no part of it: all ASCII but letters and digits.
NOT_ALPHANUMERIC = ~((_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES | 0x20 >= 0x61) & (_BYTES | 0x20 <= 0x7A) & (_BYTES >= 0x41)))
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE), np.full(n, _INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class RollingHash:
    """Hashes of any byte ranges of ``data`` from one pass over it."""

    def __init__(self, data: np.ndarray) -> None:
        up, self._down = _powers(1 << max(20, int(len(data)).bit_length()))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, length: int) -> np.ndarray:
        """Of every range of ``length`` bytes, by its start."""
        n = max(0, len(self._sums) - length)
        return mixed((self._sums[length:] - self._sums[:n]) * self._down[:n])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array, and where each text starts; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
    return data, edges - edges[0]


def slices(edges: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``SLICE_BYTES`` each; a longer text makes its own range."""
    first = 0
    while first < len(edges) - 1:
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + SLICE_BYTES, "right")) - 1)
        yield first, last
        first = last


class Words:
    """The words of some texts.

    ``starts`` and ``ends`` are places in ``data``.  ``text_edges`` says where each text begins
    there, and ``edges`` which is its first word; both have one entry more than there are texts.
    """

    def __init__(self, data: np.ndarray, text_edges: np.ndarray, breaks: np.ndarray) -> None:
        inside = ~breaks[data]
        begins, finishes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        finishes[:-1] &= ~inside[1:]
        firsts = text_edges[:-1][np.diff(text_edges) > 0]
        begins[firsts] |= inside[firsts]
        lasts = text_edges[1:][np.diff(text_edges) > 0] - 1
        finishes[lasts] |= inside[lasts]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        self.text_edges = text_edges
        self.edges = np.searchsorted(self.starts, text_edges)
        self._hash = RollingHash(_LOWER[data])

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """Of each word in ASCII lower case, or of its first ``prefix`` bytes."""
        return self._hash.of(self.starts, self.ends if prefix is None else np.minimum(self.starts + prefix, self.ends))
