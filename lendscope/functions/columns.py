"""Column expressions shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def is_finite(c: Column) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def finite_or_null(c: Column) -> Column:
    """The value itself, or NULL when it is NaN or +/-infinity."""
    return F.when(is_finite(c), c)


def round_half_up(c: Column, digits: int) -> Column:
    """Round halves away from zero (Spark's ``round``)."""
    return F.round(c, digits)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Division that gives NULL instead of failing on a zero denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(count: Column, total: Column, digits: int = 2) -> Column:
    """100 * count / total rounded half up; 0 when the total is 0."""
    return F.when(total == 0, F.lit(0.0)).otherwise(F.round(F.lit(100.0) * count / total, digits))


def band(value: Column, cuts: Sequence[tuple[float, str]], top_label: str, fractional: bool = True) -> Column:
    """Label by exclusive upper cuts; NULL (and, for floating point, NaN) gives NULL."""
    missing = value.isNull() | F.isnan(value) if fractional else value.isNull()
    expr = F.when(missing, F.lit(None).cast("string"))
    for cut, label in cuts:
        expr = expr.when(value < F.lit(cut), F.lit(label))
    return expr.otherwise(F.lit(top_label))


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def count_where(cond: Column) -> Column:
    """Aggregate: number of rows where the condition is true."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def select_like(columns: Iterable[str]) -> list[Column]:
    return [F.col(f"`{c}`") for c in columns]
