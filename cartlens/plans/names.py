"""Products whose names are nearly the same: candidates for double listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.text import name_key
from cartlens.operators.similarity import similar_sets
from cartlens.sources.tables import read_table

LEAST_SIMILARITY = 0.75


def similar_product_names(products: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Pairs of products that share at least ``least`` of the words in either name.

    Case, extra blanks, word order, repeated words and the composition of accents don't
    matter; punctuation belongs to its word.  Names are compared once per set of words,
    however many products have it.
    """
    words = F.array_sort(F.array_distinct(F.split(name_key("product_name"), " ")))
    named = products.select("product_id", words.alias("words")).where("words is not null and words != array('')")
    sets = named.groupBy("words").agg(F.count(F.lit(1)).alias("products"))
    similar = similar_sets(sets.select("words"), least)
    same = sets.where("products > 1").select(F.col("words").alias("a"), F.col("words").alias("b"), F.lit(1.0).alias("similarity"))
    pairs = (
        similar.unionByName(same)
        .join(named.toDF("x", "a"), "a")
        .join(named.toDF("y", "b"), "b")
        # Products of one name meet in both orders.
        .where((F.col("a") != F.col("b")) | (F.col("x") < F.col("y")))
    )
    return pairs.select(F.least("x", "y").alias("product_a"), F.greatest("x", "y").alias("product_b"), "similarity")


def similar_product_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Products of the catalog with nearly the same name."""
    return similar_product_names(read_table(spark, root, "products"))
