"""Nearest neighbours with vantage-point trees, one per shard of the vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 64


def distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distances from the differences themselves, in double precision."""
    out = np.empty((len(queries), len(points)))
    step = max(1, 2_000_000 // max(points.size, 1))
    for i in range(0, len(queries), step):
        out[i : i + step] = np.sqrt(np.square(queries[i : i + step, None] - points[None]).sum(-1))
    return out


class VantagePointTree:
    """Halves the points again and again by their distance to one of them.

    Each half is kept with its range of distances.  By the triangle inequality no point of a half
    is nearer to a query than the gap between that range and the query's own distance.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray) -> None:
        self.ids, self.points = ids, points
        self.root = self._build(np.arange(len(ids)))

    def _build(self, members: np.ndarray) -> tuple | np.ndarray:
        if len(members) <= LEAF:
            return members
        vantage = self.points[members[len(members) // 2]]
        far = distances(vantage[None], self.points[members])[0]
        order = np.argsort(far, kind="stable")
        halves = np.array_split(order, 2)
        return vantage, [(far[h].min(), far[h].max(), self._build(members[h])) for h in halves]

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids (-1 where there are too few) and distances of the ``k`` nearest to each query.

        A half is skipped if its gap times ``factor`` exceeds the distance of the k-th best so far.
        """
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)

        def visit(node: tuple | np.ndarray, at: np.ndarray) -> None:
            if not len(at):
                return
            if isinstance(node, np.ndarray):
                d = distances(queries[at], self.points[node])
                ids = np.broadcast_to(self.ids[node], d.shape)
                d = np.where(ids == query_ids[at, None], np.inf, d)
                d, ids = np.hstack([best[at], d]), np.hstack([found[at], np.where(np.isinf(d), np.iinfo(np.int64).max, ids)])
                order = np.lexsort((ids, d), axis=-1)[:, :k]
                best[at], found[at] = np.take_along_axis(d, order, 1), np.take_along_axis(ids, order, 1)
                return
            vantage, halves = node
            d = distances(queries[at], vantage[None])[:, 0]
            gaps = [np.maximum(0, np.maximum(low - d, d - high)) for low, high, _ in halves]
            first = (gaps[1] < gaps[0]).astype(int)
            for turn in (0, 1):
                for half in (0, 1):
                    mine = (first == half) if turn == 0 else (first != half)
                    reach = gaps[half] * factor <= best[at, -1] * (1 + 1e-12) + 1e-12
                    visit(halves[half][2], at[mine & reach])

        visit(self.root, np.arange(len(queries)))
        return np.where(np.isinf(best), -1, found), best


def usable(vector: str) -> Column:
    """A vector that isn't null, empty or all zero, and has only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = 1.0, shard_rows: int = 20_000, query_rows: int = 5_000,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query by Euclidean distance, the query's own id left out.

    Returns query_id, rank (from 1), the neighbour's id and score, the distance; ties go to the
    smaller id.  Unusable vectors take no part, and vectors of another length than the query's
    are no candidates.  With ``factor`` 1 the search is exact; a larger one skips more.

    Vectors are dealt over shards by a hash of their id, queries over blocks; each pair of a shard
    and a block is one task's work.
    """

    def prepared(df: DataFrame) -> DataFrame:
        return df.where(usable(vector_col) & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.size(vector_col).alias("length"))

    points, asked = prepared(vectors), prepared(queries)
    shards = points.count() // shard_rows + 1
    blocks = asked.count() // query_rows + 1
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    points = points.withColumn("shard", own(shards)).withColumn("block", every(blocks))
    asked = asked.withColumn("block", own(blocks)).withColumn("shard", every(shards))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = {"query_id": np.zeros(0, np.int64), "neighbour": np.zeros(0, np.int64), "score": np.zeros(0)}
        if len(left) and len(right):
            matrix = lambda table: table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)
            left = left.sort_by("id")
            tree = VantagePointTree(left["id"].to_numpy(), matrix(left))
            asked_ids = right["id"].to_numpy()
            ids, best = tree.nearest(asked_ids, matrix(right), k, factor)
            real = np.isfinite(best).ravel()
            rows = {"query_id": np.repeat(asked_ids, k)[real], "neighbour": ids.ravel()[real], "score": best.ravel()[real]}
        return pa.table(rows)

    keys = ["length", "shard", "block"]
    found = points.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, neighbour long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "neighbour"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("neighbour").alias(id_col), "score")
