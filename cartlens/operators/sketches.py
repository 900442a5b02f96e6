"""Bounded-memory summaries: distinct-count sketches and heavy hitters.

Distinct counts use Spark's built-in HyperLogLog sketches (Apache DataSketches
``hll_sketch_agg``), which merge across tasks like any partial aggregate.  In
their low-cardinality modes they keep the hashed values themselves, so small
counts come out exact; large ones have a relative standard error of about
``1.04 / sqrt(2 ** lg_k)``.

Heavy hitters use Spark's frequent-items sketch (``approx_top_k``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(c: str | Column, lg_k: int = 14) -> Column:
    """Sketch-based distinct count of non-null values (exact for small counts)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def heavy_hitters(df: DataFrame, column: str, support: float, tracked: int) -> DataFrame:
    """Values holding at least ``support`` of the non-null values, with estimated counts.

    The sketch tracks ``tracked`` values per task.  An estimate is off by at most
    ``3.5 / tracked`` of all values, so every value that far above the support is
    returned and none that far below it; values within that margin of the support
    are returned too.
    """
    margin = 3.5 / tracked
    least = support - margin
    most_found = math.ceil(1 / (least - margin))
    values = df.select(F.col(column).alias("value")).where("value is not null")
    top = values.agg(F.expr(f"approx_top_k(value, {most_found}, {tracked})").alias("top"), F.count("value").alias("n"))
    found = top.select("n", F.explode("top").alias("top"))
    return found.where(F.col("top.count") >= least * F.col("n")).select(
        F.col("top.item").alias(column), F.col("top.count").alias("est_lines")
    )
