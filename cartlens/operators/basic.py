"""Projections, conditional labels, counts and rankings.

These are the small pieces the exercises are made of.  Each takes and returns a
DataFrame and adds nothing to the plan that Spark cannot optimise: rankings end
in ``orderBy(...).limit(k)``, which Spark runs as a per-partition top-k
(``TakeOrderedAndProject``) instead of a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order, and every row."""
    return df.select(*columns)


def label_flag(
    df: DataFrame, column: str, value, yes: str, no: str, name: str
) -> DataFrame:
    """Append ``yes`` where ``column`` equals ``value`` and ``no`` elsewhere, null included."""
    return df.withColumn(name, F.when(F.col(column) == value, F.lit(yes)).otherwise(F.lit(no)))


def range_label(value: Column, bounds: Sequence, labels: Sequence[str]) -> Column:
    """Label of the half-open range ``[low, high)`` holding ``value``.

    ``bounds`` are ascending cut points and ``labels`` has one more entry than
    ``bounds``; a value on a bound belongs to the higher range, and a null falls
    to the last label.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("labels must have one more entry than bounds")
    expr = None
    low = None
    for high, label in zip(bounds, labels):
        cond = value < high if low is None else (value >= low) & (value < high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        low = high
    return expr.otherwise(F.lit(labels[-1]))


def label_ranges(
    df: DataFrame, column: str, bounds: Sequence, labels: Sequence[str], name: str
) -> DataFrame:
    """Append the label of the range that holds ``column`` (see ``range_label``)."""
    return df.withColumn(name, range_label(F.col(column), bounds, labels))


def distinct_count(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row: the exact number of distinct non-null values (0 on empty input)."""
    return df.agg(F.count_distinct(column).alias(name))


def grouped_count(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Non-null values of ``column`` per group; a null key is a group of its own.

    Spark pre-aggregates on the map side, so a hot key costs one partial count
    per task rather than one oversized task.
    """
    return df.groupBy(*keys).agg(F.count(column).alias(name))


def grouped_count_distinct(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    distinct_column: str,
    names: Sequence[str],
) -> DataFrame:
    """A plain count and an exact distinct count in one grouping."""
    return df.groupBy(*keys).agg(
        F.count(column).alias(names[0]),
        F.count_distinct(distinct_column).alias(names[1]),
    )


def top_k(df: DataFrame, metric: str, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """At most ``k`` rows by ``metric`` descending, ties broken by ``tie_break``
    ascending with nulls last, so the cut is deterministic."""
    order = [F.col(metric).desc()] + [F.col(c).asc_nulls_last() for c in tie_break]
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ascending order of ``order_by`` (nulls last) when given."""
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return df.limit(n)
