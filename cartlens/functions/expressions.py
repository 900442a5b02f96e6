"""Reusable column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_start(ts: str | Column) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    hours = F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_HOUR)).cast("long")
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def is_repeat(reordered: str | Column = "reordered") -> Column:
    """True only where the stored reorder flag is exactly 1 (null is false)."""
    return F.coalesce(col(reordered) == 1, F.lit(False))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; null instead of failing on zero."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def null_safe_differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs, treating two nulls as equal."""
    out = F.lit(False)
    for a, b in zip(left, right):
        out = out | ~a.eqNullSafe(b)
    return out


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """Label of the first check whose condition fails (null when all pass).

    A condition that evaluates to null counts as failed.
    """
    expr = None
    for ok, label in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, F.lit(label)) if expr is None else expr.when(failed, F.lit(label))
    return expr
