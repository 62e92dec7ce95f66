"""Readers, writers and the intake parser: exact round trips and odd lines."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.plans import jobs
from lendscope.schema import HISTORY_SCHEMA
from lendscope.sources import  intake
from lendscope.workspace import run_folder

UTC = dt.timezone.utc


def odd_history(spark):
    # Made-up applications with awkward text, NULLs, NaN and infinities.
    ts = dt.datetime(2024, 3, 1, 12, 30, 45, 123456, tzinfo=UTC)
    rows = [
        (1, 10, None, ts, ts, "  Home repair, \"urgent\"  ", 30, float("nan"), 1000.0, 700, None, 2, 5.5, 12, float("inf"), 0),
        (2, 11, 7, ts, ts + dt.timedelta(microseconds=1), "Café\nline two", None, -1.0, float("-inf"), None, 3, None, None, None, None, None),
        (2, 11, 7, ts, ts + dt.timedelta(microseconds=1), "Café\nline two", None, -1.0, float("-inf"), None, 3, None, None, None, None, None),
        (3, 12, 8, ts, ts, None, 45, 5e-324, 1.7976931348623157e308, 850, 0, 0, 50.0, 360, 0.1 + 0.2, 1),
        (4, 13, 9, ts, ts, "x" * 4000, 18, 0.0, 0.0, 300, 1, 1, 0.0, 0, 0.0, 0),
    ]
    return spark.createDataFrame(rows, HISTORY_SCHEMA).withColumn("LoanTerm", F.lit(None).cast("int")).select(*HISTORY_SCHEMA.fieldNames())


def as_rows(df):
    out = []
    for r in df.collect():
        out.append(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r))
    return sorted(out, key=repr)


def test_exposure_reads_no_texts(spark):
    tables = run_folder(spark, "t-exposure")
    odd_history(spark).write.parquet(f"{tables}/loan_applications.parquet")
    odd_history(spark).selectExpr("*", "1 as revision").write.parquet(f"{tables}/incoming_applications.parquet")
    exposure = jobs.applicant_exposure(spark, tables)
    assert "loan_purpose" not in exposure._jdf.queryExecution().optimizedPlan().toString().replace("\n", " ").split("Relation", 1)[0]
    assert {r["applicant_id"]: r["total_amount"] for r in exposure.collect()}[10] == 2000.0


# Made-up intake lines covering every fault the intake share delivers.
HEADER = "Age,Income,LoanAmount,CreditScore,MonthsEmployed,NumCreditLines,InterestRate,LoanTerm,DTIRatio,Default"
LINES = [
    (HEADER, "header", None),
    ("35,50000,200000,650,24,3,6.5,30,0.35,0", "valid", (35, 50000.0, 200000.0, 650, 24, 3, 6.5, 30, 0.35, 0)),
    ("35,50000,200000,650,24,3,6.5,30,0.35,0\r", "valid", (35, 50000.0, 200000.0, 650, 24, 3, 6.5, 30, 0.35, 0)),
    (" 35 , 5e4 ,\"200000\",650,,3,NaN,30,Infinity,0", "valid", (35, 50000.0, 200000.0, 650, None, 3, "nan", 30, float("inf"), 0)),
    ("40,nan,-INFINITY,700,1,1,1.,12,.5,1", "valid", (40, "nan", float("-inf"), 700, 1, 1, 1.0, 12, 0.5, 1)),
    ("", "blank", None),
    ("   \r", "blank", None),
    (HEADER + "\r", "header", None),
    ("35,\"58,321\",200000,650,24,3,6.5,30,0.35,0", "invalid", None),
    ("35,12k,200000,650,24,3,6.5,30,0.35,0", "invalid", None),
    ("35,50000,200000,650,24,3,6.5%,30,0.35,0", "invalid", None),
    ("n/a,50000,200000,650,24,3,6.5,30,0.35,0", "invalid", None),
    ("35.0,50000,200000,650,24,3,6.5,30,0.35,0", "invalid", None),
    ("3000000000,50000,200000,650,24,3,6.5,30,0.35,0", "invalid", None),
    ("35,50000,200000,650,24,3,6.5,30,0.35", "invalid", None),
    ("35,50000,200000,650,24,3,6.5,30,0.35,0,9", "invalid", None),
    ("abc", "invalid", None),
]


def test_intake_classification(spark):
    df = spark.createDataFrame([(i, "intake/a.csv", i + 1, line) for i, (line, _, _) in enumerate(LINES)], "line_id BIGINT, file_name STRING, line_number INT, line STRING")
    classified = {r["line_id"]: r for r in intake.classify_lines(df).collect()}
    for i, (_, kind, values) in enumerate(LINES):
        r = classified[i]
        assert r["kind"] == kind, (i, r["kind"], r["reason"])
        if values:
            got = tuple("nan" if isinstance(r[c], float) and math.isnan(r[c]) else r[c] for c in intake.APPLICATION_FIELDS)
            assert got == values
        if kind == "invalid":
            assert r["reason"]
    summary = intake.file_summary(intake.classify_lines(df)).first()
    assert (summary["lines"], summary["header_lines"], summary["blank_lines"], summary["valid_rows"], summary["invalid_rows"]) == (17, 2, 2, 4, 9)
    assert intake.valid_rows(intake.classify_lines(df)).count() == 4
    assert intake.rejected_lines(intake.classify_lines(df)).count() == 9
