"""Exact similarity join of sets of words.

Two sets whose Jaccard similarity reaches a threshold share a word among the first
few of each, when all words are put in one order.  With the rarest words first, an
index of these few holds little and joins little: a word that many sets have is
hardly ever among the first of a set that has others.  The join drops pairs that
differ too much in size or share too late, and compares the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.runtime import cut_lineage


def _least_shared(size: Column, least: float) -> Column:
    """Words that a set of ``size`` must share with any similar one; a rounding error of ``least`` adds none."""
    return F.ceil(size * F.lit(least) - F.lit(1e-9)).cast("int")


def similar_sets(sets: DataFrame, least: float) -> DataFrame:
    """Pairs (``a``, ``b``, ``similarity``) of different sets in the array column ``words``, at least ``least`` similar.

    Sets must be distinct rows of distinct words in ascending order.  Empty sets are similar to none.
    """
    if not 0 < least <= 1:
        raise ValueError("least must be above 0 and at most 1")
    placed = sets.select("words", F.explode("words").alias("word"))
    counts = placed.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    by_rarity = F.sort_array(F.collect_list(F.struct("n", "word")))["word"]
    ordered = placed.join(counts, "word").groupBy("words").agg(by_rarity.alias("rarest"))
    size = F.size("words")
    first = F.slice("rarest", 1, size - _least_shared(size, least) + 1)
    index = cut_lineage(ordered.select("words", size.alias("size"), F.posexplode(first).alias("at", "word")), "rare-words")
    a, b = index.toDF("a", "size_a", "at_a", "word"), index.toDF("b", "size_b", "at_b", "word")
    # From the first word that two sets share, they share no more than the shorter rest.
    most = F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b"))
    every = F.col("size_a") + F.col("size_b")
    shared = F.size(F.array_intersect("a", "b"))
    pairs = a.join(b, "word").where((F.col("a") < F.col("b")) & (most >= least * (every - most) - 1e-9))
    pairs = pairs.select("a", "b", (shared / (every - shared)).alias("similarity"))
    return pairs.where(F.col("similarity") >= least).distinct()
