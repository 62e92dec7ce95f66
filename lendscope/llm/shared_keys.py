"""Which of its 64-bit keys does an owner share with any other owner?

Keys travel as packed arrays, a row per task and bucket, instead of a row per key.  Keys that
several owners of one task share are settled there; only one representative then tells the
other tasks.  So a key that a third of all owners have reaches its bucket once per task.

A rough search sends and returns only the upper half of each key.  It never misses a shared key,
but of 4 million keys in a bucket it takes one in a thousand for shared that isn't.  Its answers
travel packed too, a row per bucket and group of owners, so their number doesn't depend on how
many buckets an owner's keys are dealt over.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Keys that a task gathers before it sends them on.
FLUSH_KEYS = 1_000_000
PACKED = "bucket int, kind int, owners binary, counts binary, keys binary"
ANSWERS = "part int, owners binary, counts binary, keys binary"
ASK, TELL, SETTLED = range(3)

#: Owners, how many keys each has, and all keys in turn, distinct within an owner.
Owned = tuple[np.ndarray, np.ndarray, np.ndarray]


def _row(bucket: int, kind: int, owners: np.ndarray, of: np.ndarray, keys: np.ndarray) -> tuple:
    """``of`` is the place of each key's owner, ascending."""
    begins = np.flatnonzero(np.diff(of, prepend=-1))
    counts = np.diff(begins, append=len(of)).astype(np.int32)
    return bucket, kind, owners[of[begins]].astype(np.int64).tobytes(), counts.tobytes(), keys.tobytes()


def _joined(owned: list[Owned]) -> Owned:
    """Owners, the place of each key's owner, and keys; of an owner that came again, only the first."""
    owners, counts, keys = (np.concatenate(x) for x in zip(*owned))
    of = np.repeat(np.arange(len(owners), dtype=np.int32), counts)
    _, first = np.unique(owners, return_index=True)
    if len(first) < len(owners):
        fresh = np.zeros(len(owners), bool)
        fresh[first] = True
        keys, of = keys[fresh[of]], of[fresh[of]]
    return owners, of, keys


def _sorted_by(bucket: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in order of bucket, and where each bucket begins among them."""
    small = bucket.astype(np.uint16) if buckets < 1 << 16 else bucket
    order = np.argsort(small, kind="stable")
    return order, np.searchsorted(small[order], np.arange(buckets + 1).astype(small.dtype))


def _rows(owned: list[Owned], buckets: int, rough: bool = False) -> list[tuple]:
    owners, of, keys = _joined(owned)
    sent = (keys >> np.uint64(32)).astype(np.uint32) if rough else keys
    order = np.argsort(keys)
    ordered = keys[order]
    begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(begins, len(keys)))
    several = np.zeros(len(keys), bool)
    several[order] = np.repeat(sizes > 1, sizes)
    told = order[begins[sizes > 1]]
    by_bucket, edges = _sorted_by(np.where(several, buckets, (keys % np.uint64(buckets)).astype(np.int64)), buckets)
    tells, tell_edges = _sorted_by((keys[told] % np.uint64(buckets)).astype(np.int64), buckets)
    rows, none = [], np.zeros(0, np.int64)
    for b in range(buckets):
        at = by_bucket[edges[b] : edges[b + 1]]
        if len(at):
            rows.append(_row(b, ASK, owners, of[at], sent[at]))
        if tell_edges[b] < tell_edges[b + 1]:
            rows.append(_row(b, TELL, none, none, sent[told[tells[tell_edges[b] : tell_edges[b + 1]]]]))
    settled = by_bucket[edges[buckets] :]
    if len(settled):  # these need no particular bucket
        rows.append(_row(int(owners[of[settled[0]]]) % buckets, SETTLED, owners, of[settled], sent[settled]))
    return rows


def _settled(table: pa.Table, kept: type) -> Iterator[Owned]:
    """Owners, the place of each key's owner, and the keys of one bucket that have another owner.

    An owner that several tasks sent may count once: what a task didn't ask for was settled there.
    """
    asked: list[Owned] = []
    told = [np.zeros(0, kept)]
    for kind, owners, counts, keys in zip(table["kind"].to_pylist(), *(table[c] for c in ("owners", "counts", "keys"))):
        block = (np.frombuffer(owners.as_buffer(), np.int64), np.frombuffer(counts.as_buffer(), np.int32), np.frombuffer(keys.as_buffer(), kept))
        if kind == ASK:
            asked.append(block)
        elif kind == TELL:
            told.append(block[2])
        else:
            yield _joined([block])
    if asked:
        owners, of, keys = _joined(asked)
        ordered = np.sort(keys)
        shared = np.unique(np.concatenate([ordered[1:][ordered[1:] == ordered[:-1]], *told]))
        if len(shared):
            wanted = shared[np.minimum(np.searchsorted(shared, keys), len(shared) - 1)] == keys
            yield owners, of[wanted], keys[wanted]


def _pairs(table: pa.Table) -> pa.Table:
    found = [(owners[of], keys) for owners, of, keys in _settled(table, np.uint64)]
    owner, key = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
    return pa.table({"owner": owner.astype(np.int64), "key": key.view(np.int64)})


def _by_owner(table: pa.Table, parts: int, with_keys: bool) -> pa.Table:
    """The answers of one bucket, a row for each of ``parts`` groups of owners."""
    rows = []
    for owners, of, keys in _settled(table, np.uint32):
        order, edges = _sorted_by(owners[of] % parts, parts)
        for part, (a, b) in enumerate(zip(edges, edges[1:])):
            if a < b:
                at = order[a:b]
                part, _, *packed = _row(part, SETTLED, owners, of[at], keys[at] if with_keys else keys[:0])
                rows.append((part, *packed))
    part, *packed = zip(*rows) if rows else [()] * 4
    return pa.table([pa.array(part, pa.int32()), *(pa.array(x, pa.binary()) for x in packed)], ["part", "owners", "counts", "keys"])


def _gathered(table: pa.Table) -> pa.Table:
    """All answers to each owner of one group."""
    joined = lambda name, kind: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]])
    owners, counts, keys = joined("owners", np.int64), joined("counts", np.int32), joined("keys", np.uint32)
    owner, place = np.unique(owners, return_inverse=True)
    n = np.bincount(place, counts, len(owner)).astype(np.int64)
    packed = pa.nulls(len(owner), pa.binary())
    if len(keys):
        keys = keys[np.argsort(np.repeat(place, counts), kind="stable")]
        edges = np.concatenate([[0], np.cumsum(4 * n)]).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(edges), pa.py_buffer(keys)])
    return pa.table({"owner": owner, "n": n, "keys": packed})


def _sent(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[Owned]], buckets: int, rough: bool) -> DataFrame:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Owned] = []
        n = 0
        for batch in batches:
            for owned in keys_of(batch):
                held.append(owned)
                n += len(owned[2])
                if n >= FLUSH_KEYS:
                    yield packed(held)
                    held, n = [], 0
        if held:
            yield packed(held)

    def packed(held: list[Owned]) -> pa.RecordBatch:
        columns = list(zip(*_rows(held, buckets, rough))) or [()] * 5
        kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["bucket", "kind", "owners", "counts", "keys"])

    return rows.mapInArrow(send, PACKED)


def shared_keys(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[Owned]], buckets: int) -> DataFrame:
    """Each owner and key that another owner has too; a pair may come more than once.

    Choose ``buckets`` so that one bucket's keys, 8 bytes each, fit a worker several times over.
    """
    return _sent(rows, keys_of, buckets, rough=False).groupBy("bucket").applyInArrow(_pairs, "owner long, key long")


def roughly_shared_keys(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[Owned]], buckets: int, with_keys: bool = True) -> DataFrame:
    """One row per owner that shares keys: their number ``n``, and their upper halves as packed
    uint32 ``keys`` (null unless ``with_keys``).  Keys of an owner in several tasks may count repeatedly.
    """
    answers = _sent(rows, keys_of, buckets, rough=True).groupBy("bucket").applyInArrow(lambda table: _by_owner(table, buckets, with_keys), ANSWERS)
    return answers.groupBy("part").applyInArrow(_gathered, "owner long, n long, keys binary")
