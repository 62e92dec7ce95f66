"""Finding intake files that were loaded twice, by the values of their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import APPLICATION_FIELDS
from ..workspace import run_folder

#: Values that more files have are compared by the set of such values, not file by file.
FILES_PER_VALUE = 20


def value_key(df: DataFrame) -> DataFrame:
    """Add ``key``, equal for rows whose application columns are equal as numbers, NULL and NaN too."""
    # Adding 0 makes -0.0 and 0.0 alike.
    texts = [F.coalesce((F.col(c).cast("double") + F.lit(0.0)).cast("string"), F.lit("-")) for c in APPLICATION_FIELDS]
    return df.withColumn("key", F.md5(F.concat_ws("|", *texts)))


def _twins_by_rare_values(counts: DataFrame) -> DataFrame:
    """Rows of each file whose value the other file has too, counted over values of few files."""
    rare = counts.where(F.col("files") <= FILES_PER_VALUE)
    other = rare.select("key", F.col("file_name").alias("other"))
    pairs = rare.join(other, "key").where("file_name <> other")
    return pairs.groupBy("file_name", "other").agg(F.sum("n").alias("rows"))


def _twins(counts: DataFrame) -> DataFrame:
    """For each file the other file that holds values of the most of its rows.

    Values of many files would pair all of them.  So files are grouped by which such values they
    have and how often; only groups that share one are compared, and a group stands for its two
    first files.  Pairs found by rare values add what they share of the frequent ones.
    """
    often = counts.where(F.col("files") > FILES_PER_VALUE)
    held = often.groupBy("file_name").agg(F.sort_array(F.collect_list(F.struct("key", "n"))).alias("often"))
    held = held.withColumn("keys", F.transform("often", lambda v: v["key"]))
    shared = F.aggregate(F.filter("often", lambda v: F.array_contains("other_keys", v["key"])), F.lit(0).cast("long"), lambda total, v: total + v["n"])

    pairs = _twins_by_rare_values(counts).join(held.select("file_name", "often"), "file_name", "left")
    pairs = pairs.join(held.select(F.col("file_name").alias("other"), F.col("keys").alias("other_keys")), "other", "left")
    by_rare = pairs.select("file_name", "other", (F.col("rows") + F.coalesce(shared, F.lit(0))).alias("rows"))

    name = F.row_number().over(Window.partitionBy("keys").orderBy("file_name"))
    firsts = held.withColumn("place", name).where("place <= 2").groupBy("keys").agg(F.sort_array(F.collect_list("file_name")).alias("firsts"))
    wanted = held.select("often", "keys").distinct()
    sets = firsts.select(F.explode("keys").alias("key"), F.col("keys").alias("other_keys"), "firsts")
    compared = wanted.select("often", F.explode("keys").alias("key")).join(sets, "key").select("often", "other_keys", "firsts").distinct()
    # The best two files, as one may be the file itself.
    scored = compared.select("often", shared.alias("rows"), F.explode("firsts").alias("other"))
    place = F.row_number().over(Window.partitionBy("often").orderBy(F.desc("rows"), "other"))
    best = scored.withColumn("place", place).where("place <= 2")
    by_often = held.select("file_name", "often").join(best, "often").where("file_name <> other").select("file_name", "other", "rows")
    return by_rare.unionByName(by_often).groupBy("file_name").agg(F.min(F.struct((-F.col("rows")).alias("less"), "other")).alias("twin"))


def reconcile_files(rows: DataFrame, files: DataFrame, history: DataFrame) -> DataFrame:
    """Per intake file, how many valid rows the history has, and the file that repeats most of them.

    ``rows`` are parsed rows with their ``file_name``, ``files`` names all files, and ``history``
    has the application columns.  Order, spacing, quoting and number format of the lines don't
    matter.  Returns file_name, valid_rows, matched_rows, twin_file and twin_rows; a file loaded
    twice has twin_rows near valid_rows.  Without an equal row elsewhere, twin_file is NULL.
    """
    known = value_key(history).select("key").distinct().withColumn("known", F.lit(True))
    path = run_folder(rows.sparkSession, "file-values")
    value_key(rows).groupBy("file_name", "key").agg(F.count("*").alias("n")).join(known, "key", "left").write.parquet(path)
    values = rows.sparkSession.read.parquet(path)
    spread = values.where("known").groupBy("key").agg(F.count("*").alias("files"))
    twins = _twins(values.where("known").join(spread, "key").select("file_name", "key", "n", "files"))
    totals = values.groupBy("file_name").agg(F.sum("n").alias("valid_rows"), F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("matched_rows"))
    return files.select("file_name").distinct().join(totals, "file_name", "left").join(twins, "file_name", "left").select(
        "file_name", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("valid_rows", "matched_rows")),
        F.col("twin.other").alias("twin_file"), F.coalesce(-F.col("twin.less"), F.lit(0)).cast("long").alias("twin_rows"))
