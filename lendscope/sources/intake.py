"""Validation of raw intake CSV lines against the fixed application schema.

The intake share delivers CSV files that are stored one physical line per
row (file name, line number, text).  Each line is split with CSV quoting
rules, trimmed, and every field is checked against the column's type with
Spark's own string functions; nothing is inferred.  Valid lines become typed
rows, the others are quarantined with a reason, and per-file counts say how
many lines were headers, blank, valid or rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import APPLICATION_FIELDS, FIELD_TYPES, INTAKE_HEADER

# A comma outside double quotes (an even number of quotes follows it).
_FIELD_SPLIT = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_INT_PATTERN = r"^[+-]?[0-9]+$"
_DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NAN_PATTERN = r"^(?i)[+-]?nan$"
_INF_PATTERN = r"^(?i)[+-]?infinity$"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def _unquote(field: Column) -> Column:
    t = F.trim(field)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = F.regexp_replace(F.substring(t, 2, 1 << 30), '"$', "")
    return F.trim(F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(t))


def _whole_number(text: Column) -> Column:
    """The number in the text of an INT column, which may be out of range; NULL if it isn't one."""
    digits_ok = text.rlike(_INT_PATTERN)
    return F.when(digits_ok & (F.length(F.regexp_replace(text, "^[+-]?0*", "")) <= 10), text.try_cast("decimal(12,0)"))


def _double_value(text: Column) -> Column:
    """The value in the text of a DOUBLE column, NaN and Infinity in any case; NULL if it isn't one."""
    is_nan = text.rlike(_NAN_PATTERN)
    is_inf = text.rlike(_INF_PATTERN)
    numeric = text.rlike(_DOUBLE_PATTERN)
    return (
        F.when(is_nan, F.lit(float("nan")))
        .when(is_inf & text.startswith("-"), F.lit(float("-inf")))
        .when(is_inf, F.lit(float("inf")))
        .when(numeric, text.try_cast("double"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its kind ('header', 'blank', 'valid', 'invalid'), reason and typed fields.

    The work is staged in four projections - split, unquote each field, parse
    each field, check each value - so every expression stays small enough for
    code generation and each field is unquoted and parsed once.
    """
    n = len(APPLICATION_FIELDS)
    text = _strip_cr(F.col("line"))
    # Lines without a double quote are split on plain commas; only quoted
    # lines need the quote-aware pattern.
    fields = F.when(F.instr(text, '"') > 0, F.split(text, _FIELD_SPLIT, -1)).otherwise(F.split(text, ",", -1))
    split = lines.select("line_id", "file_name", "line_number", text.alias("_text"), fields.alias("_f"))
    unquoted = split.select(
        "line_id",
        "file_name",
        "line_number",
        "_text",
        F.size("_f").alias("_nf"),
        *[_unquote(F.try_element_at(F.col("_f"), F.lit(i + 1))).alias(f"_r{i}") for i in range(n)],
    )
    whole = [isinstance(FIELD_TYPES[name], T.IntegerType) for name in APPLICATION_FIELDS]
    parsed = unquoted.select("*", *[(_whole_number if whole[i] else _double_value)(F.col(f"_r{i}")).alias(f"_v{i}") for i in range(n)])
    typed_cols = []
    for i, name in enumerate(APPLICATION_FIELDS):
        raw, value = F.col(f"_r{i}"), F.col(f"_v{i}")
        ok = value.isNotNull() & value.between(INT_MIN, INT_MAX) if whole[i] else value.isNotNull()
        typed_cols += [F.when(ok, value).cast(FIELD_TYPES[name]).alias(name), ((raw == "") | ok).alias(f"_ok{i}")]
    typed = parsed.select("line_id", "file_name", "line_number", "_text", "_nf", *typed_cols)

    is_header = F.col("_text") == F.lit(INTAKE_HEADER)
    is_blank = F.trim(F.col("_text")) == ""
    count_ok = F.col("_nf") == n
    valid_all = F.lit(True)
    first_bad = None
    for i, name in enumerate(APPLICATION_FIELDS):
        ok = F.coalesce(F.col(f"_ok{i}"), F.lit(False))
        valid_all = valid_all & ok
        first_bad = F.when(~ok, F.lit(f"bad_{name}")) if first_bad is None else first_bad.when(~ok, F.lit(f"bad_{name}"))
    kind = F.when(is_header, "header").when(is_blank, "blank").when(count_ok & valid_all, "valid").otherwise("invalid")
    reason = F.when(~count_ok, F.concat(F.lit("field_count_"), F.col("_nf").cast("string"))).otherwise(first_bad)
    return typed.select(
        "line_id",
        "file_name",
        "line_number",
        F.col("_text").alias("line"),
        kind.alias("kind"),
        F.when(kind == "invalid", reason).alias("reason"),
        *[F.when(count_ok, F.col(name)).alias(name) for name in APPLICATION_FIELDS],
    )


def valid_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "valid").select("line_id", "file_name", "line_number", *APPLICATION_FIELDS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "invalid").select("line_id", "file_name", "line_number", "line", "reason")


def file_summary(classified: DataFrame) -> DataFrame:
    """Per file: lines, header_lines, blank_lines, valid_rows, invalid_rows."""
    k = F.col("kind")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(k == "header").cast("long").alias("header_lines"),
        F.count_if(k == "blank").cast("long").alias("blank_lines"),
        F.count_if(k == "valid").cast("long").alias("valid_rows"),
        F.count_if(k == "invalid").cast("long").alias("invalid_rows"),
    )
