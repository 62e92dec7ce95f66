"""Spelling variants: words one edit apart, found through a reduced alphabet.

Letters are hashed to a few symbols, so a word has far fewer possible neighbours than over all
letters.  All reduced words within one edit are generated and joined with the reduced vocabulary.
Each pair found is then verified on the original words.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.storage import small_batches, stored
from lendscope.llm.words import mixed

#: Runs of these are words; only A to Z are lower-cased.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
#: Distinct words that a task gathers before it sends their counts on.
FLUSH_WORDS = 300_000
#: Letters whose neighbours are generated at once, to bound a worker's memory.
SLICE_LETTERS = 50_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def word_counts(docs: DataFrame, least_length: int = 7, least_count: int = 2, text_col: str = "text") -> DataFrame:
    """Words of at least ``least_length`` code points, and how often all texts have them (word, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.update(map(itemgetter(0), WORD.finditer((text or "").translate(_LOWER))))
                if len(held) >= FLUSH_WORDS:
                    yield sent(held)
                    held.clear()
        yield sent(held)

    def sent(held: Counter[str]) -> pa.RecordBatch:
        long = {word: n for word, n in held.items() if len(word) >= least_length}
        return pa.RecordBatch.from_arrays([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())], ["word", "n"])

    small_batches(docs.sparkSession)
    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class ReducedWords:
    """Words over ``symbols`` symbols, known by hashes that an edit changes in one step."""

    def __init__(self, words: list[str], symbols: int) -> None:
        lengths = np.array([len(w) for w in words], np.int64)
        self.edges = np.concatenate([[0], np.cumsum(lengths)])
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self._symbol = (mixed(letters.astype(np.uint64)) % np.uint64(symbols)).astype(np.int64)
        self._codes = mixed(np.arange(1, symbols + 1, dtype=np.uint64))
        self._word = np.repeat(np.arange(len(words)), lengths)
        steps = np.full(max(lengths, default=0) + 1, _BASE, np.uint64)
        steps[0] = 1
        self._weight = np.cumprod(steps, dtype=np.uint64)[np.arange(len(letters)) - self.edges[self._word]]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self._codes[self._symbol] * self._weight, dtype=np.uint64)])
        self.keys = self._sums[self.edges[1:]] - self._sums[self.edges[:-1]]

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of words and keys of their neighbours.

        Two neighbours would find each other twice.  So a word only generates itself, what a
        deletion leaves, and replacements by a higher symbol; its insertions are others' deletions.
        """
        yield np.arange(len(self.keys)), self.keys
        for first in range(0, len(self._symbol), SLICE_LETTERS):
            at = np.arange(first, min(first + SLICE_LETTERS, len(self._symbol)))
            last = at + 1 == self.edges[self._word[at] + 1]
            # Deleting any symbol of a run of equal ones leaves the same word.
            gone = at[last | (self._symbol[at] != self._symbol[np.minimum(at + 1, len(self._symbol) - 1)])]
            word = self._word[gone]
            yield word, self._sums[gone] - self._sums[self.edges[word]] + (self._sums[self.edges[word + 1]] - self._sums[gone + 1]) * _INVERSE
            for symbol in range(1, len(self._codes)):
                lower = at[self._symbol[at] < symbol]
                yield self._word[lower], self.keys[self._word[lower]] + (self._codes[symbol] - self._codes[self._symbol[lower]]) * self._weight[lower]


def near_words(vocabulary: DataFrame, symbols: int = 8) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced code point, both ways.

    ``vocabulary`` has distinct words and their n.  Returns word, n, near, near_n.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = ReducedWords(batch.column(1).to_pylist(), symbols).keys
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64))], ["id", "word", "n", "key"])

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for word, keys in ReducedWords(batch.column(1).to_pylist(), symbols).neighbours():
                yield pa.RecordBatch.from_arrays([pa.array(ids[word]), pa.array(keys.view(np.int64))], ["id", "key"])

    small_batches(vocabulary.sparkSession)
    numbered = stored(vocabulary.select(F.monotonically_increasing_id().alias("id"), "word", "n"), "vocabulary")
    words = stored(numbered.mapInArrow(keyed, "id long, word string, n long, key long"), "reduced-words")
    other = words.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = numbered.select("id", "word").mapInArrow(generate, "id long, key long").join(other, "key")
    pairs = found.withColumnRenamed("key", "near_key").join(words, "id").where(F.levenshtein("word", "near", 1) == 1)
    there, back = F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    # Words that reduce alike have found each other already.
    return pairs.select(F.explode(F.when(F.col("key") == F.col("near_key"), F.array(there)).otherwise(F.array(there, back))).alias("pair")).select("pair.*")


def spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = 7, least_count: int = 2, ratio: int = 10, symbols: int = 8) -> DataFrame:
    """Lead each rare spelling to the frequent word it most likely stands for.

    A word's form is the most frequent word one edit away (ties: first in code-point order), if it
    occurs at least ``ratio`` times as often.  Its root is where the forms lead in the end, or the
    word itself.  Returns one row per word: word, form, root, n, n_near (words one edit away) and
    form_n.  Null and empty texts have no words, and an empty table gives no rows.
    """
    vocabulary = stored(word_counts(docs, least_length, least_count, text_col), "word-counts")
    best = near_words(vocabulary, symbols).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    strong = -F.col("best.less") >= ratio * F.col("n")
    forms = stored(vocabulary.join(best, "word", "left").select(
        "word", F.when(strong, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(strong, -F.col("best.less")).alias("form_n")), "forms")
    # A form is at least ratio times as frequent, so chains are short; each round doubles the way.
    roots = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
