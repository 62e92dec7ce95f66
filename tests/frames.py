"""The sample tables, and comparing a Spark result with an expected table as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import pandas as pd

TABLES = ("loan_applications", "incoming_applications", "application_csv_lines", "archived_csv_lines", "risk_policies", "brokers")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def started(request, spark, folder: str, jobs) -> dict[str, Future]:
    """Start the jobs that the chosen tests of this module name, a few at a time, as most are short.

    Each test waits for its own; the pool ends with the last of them.
    """
    pool = ThreadPoolExecutor(6)
    names = [item.callspec.params["name"] for item in request.session.items if item.module is request.module]
    found = {name: pool.submit(lambda job: job(spark, folder).toPandas(), getattr(jobs, name)) for name in names}
    pool.shutdown(wait=False)
    return found


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm_value(v) for v in row) for row in pdf.astype(object).itertuples(index=False, name=None)]


def _sort_key(row):
    def key(v):
        if v is None:
            return (0, 0.0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (1, round(float(v), 6), "")
        return (2, 0.0, str(v))

    return tuple(key(v) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, ordered: bool = False) -> None:
    assert list(actual.columns) == list(expected.columns), f"columns differ:\n{list(actual.columns)}\n{list(expected.columns)}"
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    bad = []
    for i, (ra, re) in enumerate(zip(a, e)):
        if not all(_close(x, y, rel) for x, y in zip(ra, re)):
            bad.append((i, ra, re))
    assert not bad, f"{len(bad)} rows differ; first: {bad[:3]}"
