"""The most similar past applications of each new one, by a spatial index over the score features.

A k-d tree fitted on a bounded sample deals past and new applications into boxes of similar
cases.  Each new one is first compared within its own box.  The distance to the last of its nearest
there tells which other boxes could hold nearer ones, and only those are searched too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.nearest import Tree, nearest
from ..policy import SCORE_FEATURES
from ..workspace import run_folder
from .scoring import scaled_expr, usable
from .statistics import attach, detach

#: Rows that the tree is fitted on; they pass through the Spark driver.
SAMPLE_ROWS = 200_000
#: Rows that a box should hold.  Past about a billion rows boxes grow, as the sample doesn't.
BOX_ROWS = 50_000
SAMPLES_PER_BOX = 16


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scaled_features(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """Add ``place``, the score features on the scale of the given bounds; unusable ones are 0."""
    place = F.array(*(F.when(usable(f), scaled_expr(f)).otherwise(F.lit(0.0)) for f in SCORE_FEATURES))
    return detach(attach(rows, stats).withColumn("place", place))


def _points(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(SCORE_FEATURES)) if len(column) else np.zeros((0, len(SCORE_FEATURES)))


def _sampled(rows: DataFrame, total: int) -> np.ndarray:
    """About ``SAMPLE_ROWS`` / 2 places, drawn by a hash of the id."""
    share = max(1, -(-2 * total // SAMPLE_ROWS))
    return _points(rows.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0).select("place").toArrow()["place"])


def similar_cases(cases: DataFrame, past: DataFrame, k: int = 5, slack: float = 1.1, id_col: str = "application_id", outcome: str = "Default", box_rows: int = BOX_ROWS) -> DataFrame:
    """The ``k`` past applications nearest to each case, by Euclidean distance of ``place``.

    Both tables need ``id_col``, one row per id, and ``place`` from :func:`scaled_features`
    without NULLs.  The distance at each position is at most ``slack`` times the true one.
    Returns application_id, position (from 1), past_application_id, distance and past_default.
    Fewer than ``k`` past applications give fewer rows.
    """
    # Of equal applications only k can ever be named, so a hot one can't fill a box.
    alike = F.row_number().over(Window.partitionBy("place").orderBy("id"))
    known = past.select(F.col(id_col).alias("id"), "place", F.col(outcome).cast("int").alias("outcome"))
    known = _stored(known.withColumn("alike", alike).where(F.col("alike") <= k).drop("alike"), "past-cases")
    asked = _stored(cases.groupBy("place").agg(F.min(id_col).alias("id")), "cases")
    n_known, n_asked = known.count(), asked.count()
    sample = _sampled(known, n_known)
    drawn = np.concatenate([sample, _sampled(asked, n_asked)])
    boxes = min((n_known + n_asked) / box_rows, len(drawn) / SAMPLES_PER_BOX)
    tree = Tree(drawn, max(0, int(np.ceil(np.log2(max(1, boxes))))))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.box_of(_points(batch["place"])))], [*batch.schema.names, "box"])

    def search(known: pa.Table, asked: pa.Table) -> pa.Table:
        of, point, distance = nearest(_points(known["place"]), _points(asked["place"]), k, asked["bound"].to_numpy(), slack)
        return pa.table({"id": asked["id"].take(of), "past_application_id": known["id"].take(point), "distance": distance, "past_default": known["outcome"].take(point)})

    def elsewhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, home = _points(batch["place"]), batch["box"].to_numpy()
            bound = batch["bound"].to_numpy(zero_copy_only=False).copy()
            lonely = np.flatnonzero(np.isinf(bound))
            if len(lonely) and len(sample) >= k:  # the sample has k past cases, if their box hasn't
                of, _, distance = nearest(sample, places[lonely], k)
                bound[lonely] = distance.reshape(-1, k)[:, -1]
            of, box = tree.boxes_within(places, np.nextafter(bound / slack, np.inf))
            away = box != home[of]
            of, box = of[away], box[away]
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(of)), batch["place"].take(pa.array(of)), pa.array(bound[of]), pa.array(box)], ["id", "place", "bound", "box"])

    found_type = "id long, past_application_id long, distance double, past_default int"
    asked_type = "id long, place array<double>, bound double, box long"
    known = _stored(known.mapInArrow(placed, "id long, place array<double>, outcome int, box long"), "past-boxes")
    asked = _stored(asked.select("id", "place", F.lit(float("inf")).alias("bound")).mapInArrow(placed, asked_type), "case-boxes")
    by_box = known.groupBy("box")
    near = _stored(by_box.cogroup(asked.groupBy("box")).applyInArrow(search, found_type), "near")
    reached = near.groupBy("id").agg(F.when(F.count("*") == k, F.max("distance")).alias("reached"))
    open_cases = asked.join(reached, "id", "left").select("id", "place", F.coalesce("reached", "bound").alias("bound"), "box")
    far = by_box.cogroup(open_cases.mapInArrow(elsewhere, asked_type).groupBy("box")).applyInArrow(search, found_type)
    nearest_first = F.row_number().over(Window.partitionBy("id").orderBy("distance", "past_application_id"))
    best = near.unionByName(far).withColumn("position", nearest_first).where(F.col("position") <= k)
    # Cases with equal features share one search.
    named = cases.select(F.col(id_col), "place").join(asked.select("id", "place"), "place").select(id_col, "id")
    return named.join(best, "id").select(F.col(id_col).alias("application_id"), "position", "past_application_id", "distance", "past_default")
