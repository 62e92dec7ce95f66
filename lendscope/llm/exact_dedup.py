"""Exact de-duplication with compressed radix tries.

Texts are inserted byte for byte into Patricia tries, so equality never rests on a hash.  Each
input partition first gathers its own copies in a trie.  One row per distinct text then goes
to the partition of its length and content hash, where a second trie finds the owner among all
partitions.  A group of copies of any size thus reaches a task as one row per input partition.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.storage import partitions_of, small_batches, stored


class Node:
    __slots__ = ("label", "children", "members", "spilled")

    def __init__(self, label: bytes, members: list | None = None) -> None:
        self.label, self.members = label, members
        self.children: dict[int, Node] = {}
        self.spilled: str | None = None


def common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a.startswith(b[low:middle], low):
            low = middle
        else:
            high = middle - 1
    return low


class PatriciaTrie:
    """Groups members by equal byte strings.

    When the labels exceed ``limit`` bytes, the heaviest branch moves to a file of the worker's
    own temporary folder.  Later strings of that branch are appended there.  ``groups`` handles
    each such branch alone in the end, and removes its file.
    """

    def __init__(self, limit: int) -> None:
        self.limit, self.held, self.root = limit, 0, Node(b"")

    def insert(self, text: bytes, members: list) -> None:
        node, at = self.root, 0
        while True:
            if node.spilled:
                with open(node.spilled, "ab") as file:
                    pickle.dump((text[at:], members), file)
                return
            if at == len(text):
                node.members = node.members or []
                node.members += members
                return
            child = node.children.get(text[at])
            if child is None:
                node.children[text[at]] = Node(text[at:], [*members])
                self.held += len(text) - at
                break
            if not text.startswith(child.label, at):
                same = common_prefix(child.label, text[at : at + len(child.label)])
                upper = Node(child.label[:same])
                child.label = child.label[same:]
                upper.children[child.label[0]] = child
                node.children[text[at]] = child = upper
            node, at = child, at + len(child.label)
        if self.held > self.limit:
            self._spill()

    def _strings(self, node: Node, prefix: bytes) -> Iterator[tuple[bytes, list]]:
        stack = [(node, prefix)]
        while stack:
            node, prefix = stack.pop()
            if node.spilled:
                yield from self._reload(node.spilled, prefix)
                continue
            if node.members is not None:
                yield prefix, node.members
            stack += [(child, prefix + child.label) for child in node.children.values()]

    def _weight(self, node: Node) -> int:
        total, stack = 0, [node]
        while stack:
            node = stack.pop()
            total += len(node.label)
            stack += node.children.values()
        return total

    def _spill(self) -> None:
        fork = self.root
        while len(fork.children) == 1 and fork.members is None and not (only := next(iter(fork.children.values()))).spilled and only.children:
            fork = only
        branches = [child for child in fork.children.values() if not child.spilled]
        if not branches:
            return
        heaviest = max(branches, key=self._weight)
        handle, path = tempfile.mkstemp(prefix="trie-")
        with os.fdopen(handle, "wb") as file:
            for text, members in self._strings(heaviest, b""):
                pickle.dump((text, members), file)
        self.held -= self._weight(heaviest) - len(heaviest.label)
        heaviest.children, heaviest.members, heaviest.spilled = {}, None, path

    def _reload(self, path: str, prefix: bytes) -> Iterator[tuple[bytes, list]]:
        branch = PatriciaTrie(self.limit)
        with open(path, "rb") as file:
            while True:
                try:
                    branch.insert(*pickle.load(file))
                except EOFError:
                    break
        os.unlink(path)
        for text, members in branch.groups():
            yield prefix + text, members

    def groups(self) -> Iterator[tuple[bytes, list]]:
        """Every distinct string with its members."""
        return self._strings(self.root, b"")


def exact_duplicates(docs: DataFrame, keep: str = "largest", id_col: str = "doc_id", text_col: str = "text", trie_bytes: int = 256_000_000) -> DataFrame:
    """Group documents whose texts are identical in every byte.

    Returns one row per document: id, keep_id (the largest or smallest id of its group),
    group_size, kept and text_sha256.  A null text equals an empty one.  Rows without an id
    can't be kept or named as owner and are left out.  A repeated id is one more copy, and all
    rows of the kept id are marked kept.
    """
    owner = {"largest": max, "smallest": min}[keep]
    kind = docs.schema[id_col].dataType

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, type_ = PatriciaTrie(trie_bytes), None
        for batch in batches:
            type_ = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                trie.insert(text.as_py() or b"", [doc])
        rows, size = [], 0
        # Ids may repeat in other partitions, so each partition numbers its own texts.
        for part, (text, members) in enumerate(trie.groups(), TaskContext.get().partitionId() << 40):
            first = owner(members)
            rows.append((first, part, len(members), text))
            seen = False
            for doc in members:
                if doc == first and not seen:
                    seen = True
                else:
                    rows.append((doc, part, None, None))
            size += len(text)
            if size > 4_000_000 or len(rows) > 20_000:
                yield batch_of(rows, type_)
                rows, size = [], 0
        if rows:
            yield batch_of(rows, type_)

    def batch_of(rows: list[tuple], type_: pa.DataType) -> pa.RecordBatch:
        id_, part, copies, text = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(id_, type_), pa.array(part, pa.int64()), pa.array(copies, pa.int64()), pa.array(text, pa.binary())], ["id", "part", "copies", "body"])

    def overall(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, type_ = PatriciaTrie(trie_bytes), None
        for batch in batches:
            type_ = batch.schema.field(0).type
            for first, part, copies, text in zip(*(batch.column(i).to_pylist() for i in range(3)), batch.column(3)):
                trie.insert(text.as_py(), [(first, copies, part)])
        out: list[tuple] = []
        for text, members in trie.groups():
            keep_id, total, digest = owner(m[0] for m in members), sum(m[1] for m in members), hashlib.sha256(text).hexdigest()
            out += [(m[2], keep_id, total, digest) for m in members]
        if out:
            part, keep_id, total, digest = zip(*out)
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(keep_id, type_), pa.array(total, pa.int64()), pa.array(digest)], ["part", "keep_id", "group_size", "text_sha256"])

    small_batches(docs.sparkSession)
    name = kind.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).where("id is not null")
    found = stored(rows.mapInArrow(local, f"id {name}, part long, copies long, body binary"), "copies")
    owners = (
        found.where("body is not null")
        .repartition(partitions_of(docs.sparkSession), F.length("body"), F.xxhash64("body"))
        .select("id", "part", "copies", "body")
        .mapInArrow(overall, f"part long, keep_id {name}, group_size long, text_sha256 string")
    )
    return found.select("id", "part").join(owners, "part").select(F.col("id").alias(id_col), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), "text_sha256")
