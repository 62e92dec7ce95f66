"""Byte-level BPE token ids inside Arrow batches."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: How byte_bpe vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: SPLIT's look-ahead needs stack for each character of a white-space run and fails at a million.
LONG_RUN = 100_000
_WHITE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_RUN = re.compile(rf"(?<!{_WHITE}){_WHITE}{{{LONG_RUN},}}")


def default_ranks() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def added_tokens(path: str) -> tuple[tuple[str, int], ...]:
    """Whole strings with an id of their own, from the vocabulary's JSON beside its rank file, if there is one."""
    described = os.path.splitext(path)[0] + ".json"
    if not os.path.exists(described):
        return ()
    with open(described, encoding="utf-8") as file:
        return tuple((token["content"], token["id"]) for token in json.load(file)["added_tokens"])


def share_ranks(spark: SparkSession, path: str | None) -> Broadcast:
    """Send a rank file (under a few MB) and its added tokens to the executors, which need not see its folder."""
    path = path or default_ranks()
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast((file.read(), added_tokens(path)))


def _table(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def encoder(ranks: bytes, split: str = SPLIT) -> tiktoken.Encoding:
    """The plain encoding, which knows no added tokens."""
    return tiktoken.Encoding("byte_bpe", pat_str=split, mergeable_ranks=_table(ranks), special_tokens={})


@lru_cache(maxsize=2)
def text_encoder(ranks: bytes, added: tuple[tuple[str, int], ...] = ()) -> Callable[[str], list[int]]:
    """A function from any text to its ids, the same that the ``tokenizers`` library gives.

    Added tokens are cut out first, and the texts between them are encoded on their own.
    """
    plain, own = encoder(ranks).encode_ordinary, dict(added)
    cut = re.compile("(" + "|".join(map(re.escape, sorted(own, key=len, reverse=True))) + ")") if own else None

    def between(text: str) -> list[int]:
        if len(text) < LONG_RUN:
            return plain(text)
        ids, at = [], 0
        for run in _LONG_RUN.finditer(text):
            # The last white space before a word belongs to the word.
            end = run.end() - (run.end() < len(text))
            ids += plain(text[at : run.start()]) + encoder(ranks, r"\s+").encode_ordinary(text[run.start() : end])
            at = end
        return ids + plain(text[at:])

    def encode(text: str) -> list[int]:
        if not any(token in text for token in own):
            return between(text)
        return [i for part in cut.split(text) for i in ([own[part]] if part in own else between(part))]

    return encode


@lru_cache(maxsize=2)
def token_bytes(ranks: bytes, added: tuple[tuple[str, int], ...] = ()) -> np.ndarray:
    """Number of bytes of each token id."""
    pairs = [(rank, len(token)) for token, rank in _table(ranks).items()] + [(i, len(token.encode())) for token, i in added]
    sizes = np.zeros(max(r for r, _ in pairs) + 1, np.int64)
    for rank, size in pairs:
        sizes[rank] = size
    return sizes
