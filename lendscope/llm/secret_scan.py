"""Secrets in text, told apart from copied examples by how many owners have them.

Patterns find values that are assigned to a telling name or have the form of a key.  Long runs
of letters and digits without such a sign are candidates too.  Each value is hashed, and its hash
is counted over the whole corpus by distinct repositories and owners: what several owners have was
copied from an example, what only one has and looks random is a credential of theirs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.storage import attach, small_batches, stored

#: Kind, pattern, the group that holds the value, and its least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
#: The kind of values that only their owner's use of them gives away.
OWNED = "owned"
_BARE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
_CLASSES = str.maketrans({**dict.fromkeys("0123456789", "0"), **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A"), **dict.fromkeys("abcdefghijklmnopqrstuvwxyz", "a")})
_SWITCH = re.compile(r"(?=0[Aa]|A[0a]|a[0A])")
FOUND = "array<struct<start:long,rank:int,end:long,value:long>>"


def looks_random(value: str) -> bool:
    """Do digits, capitals and small letters alternate as in a drawn key, not as in names and dates?"""
    return len(set(value)) >= 10 and 4 * len(_SWITCH.findall(value.translate(_CLASSES))) >= len(value)


def spans(text: str) -> Iterator[tuple[int, int, int, str]]:
    """Start, rank of the kind, end (in code points) and value of every match and bare candidate."""
    taken = []
    for rank, (_, pattern, group, least) in enumerate(PATTERNS):
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                taken.append(match.span())
                yield match.start(), rank, match.end(), match[group]
    taken.sort()
    at = covered = 0
    for match in _BARE.finditer(text):
        while at < len(taken) and taken[at][0] < match.end():
            covered = max(covered, taken[at][1])
            at += 1
        if covered <= match.start() and looks_random(match[0]):
            yield match.start(), len(PATTERNS), match.end(), match[0]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "doc_id", owner_col: str = "source", copied_owners: int = 3) -> DataFrame:
    """Find the secrets of every text.

    Returns one row per row of ``docs``: its id and ``secrets``, an array by start and kind of
    start, end (code points, end exclusive), kind, owners and repositories that have the value, and
    copied.  A value that ``copied_owners`` or more owners have is copied.  Kinds are those of
    ``PATTERNS``, and ``owned`` for random-looking values without a sign, kept unless copied.

    Null and empty texts give an empty array.  A null owner or repository counts as one more.
    Repeated rows come back repeatedly and count once as a repository.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("start", "rank", "end", "value"), (s, rank, e, xxhash.xxh64_intdigest(value) - (1 << 63)))) for s, rank, e, value in spans(text or "")] for text in batch.column(3).to_pylist()]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64()), ("value", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, kind)], ["id", "repo", "owner", "found"])

    small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(repo_col).alias("repo"), F.xxhash64(owner_col).alias("owner"), F.col(text_col).alias("body"))
    kind = docs.schema[id_col].dataType.simpleString()
    found = stored(rows.mapInArrow(search, f"id {kind}, repo long, owner long, found {FOUND}").withColumn("row", F.monotonically_increasing_id()), "candidates")
    each = found.select("row", "id", "repo", "owner", F.explode("found").alias("span")).select("row", "id", "repo", "owner", "span.*")
    # Copies of a value collapse step by step, so one that a third of all documents have moves little.
    owners = each.select("value", "owner", "repo").distinct().groupBy("value", "owner").agg(F.count("*").alias("repos"))
    spread = stored(owners.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repos").alias("repositories")), "spread")
    names = F.array(*(F.lit(name) for name, *_ in PATTERNS), F.lit(OWNED))
    kept = attach(each, spread, ["value"]).withColumn("copied", F.col("owners") >= copied_owners).where(f"rank < {len(PATTERNS)} or not copied")
    secret = F.struct("start", "rank", "end", F.element_at(names, F.col("rank") + 1).alias("kind"), "owners", "repositories", "copied")
    listed = kept.groupBy("row").agg(F.first("id").alias("id"), F.sort_array(F.collect_list(secret)).alias("secrets"))
    without_rank = F.transform("secrets", lambda s: s.dropFields("rank"))
    some = listed.select("row", "id", without_rank.alias("secrets"))
    # Only rows with candidates take part in the join.
    candidates = found.where("size(found) > 0").select("row", "id")
    none = F.coalesce("secrets", F.array().cast(some.schema["secrets"].dataType)).alias("secrets")
    held = candidates.join(some.drop("id"), "row", "left").select("id", none)
    return held.unionByName(found.where("size(found) = 0").select("id", F.array().cast(some.schema["secrets"].dataType).alias("secrets"))).withColumnRenamed("id", id_col)


def written(secrets: Column | str) -> Column:
    """An array of secrets as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
