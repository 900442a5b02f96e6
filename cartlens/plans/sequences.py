"""Which products customers start buying after which others."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators.itemsets import baskets
from cartlens.plans.customers import customer_orders
from cartlens.runtime import cut_lineage
from cartlens.sources.tables import read_table


def product_starts(orders: DataFrame, prior: DataFrame) -> DataFrame:
    """(user_id, steps): the products each customer started with an order, in the order of the orders.

    Each product is in one step only, that of the first order with it, so a history is never
    longer than the catalog.
    """
    known = customer_orders(orders).select("order_id", "user_id", "order_number")
    started = baskets(prior).join(known, "order_id").groupBy("user_id", "product_id").agg(
        F.min("order_number").alias("order_number")
    )
    steps = started.groupBy("user_id", "order_number").agg(F.sort_array(F.collect_list("product_id")).alias("step"))
    ordered = F.array_sort(F.collect_list(F.struct("order_number", "step")))["step"]
    return steps.groupBy("user_id").agg(ordered.alias("steps"))


def frequent_purchase_sequences(orders: DataFrame, prior: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Every sequence of product sets that at least ``min_share`` of the customers started in that order."""
    starts = cut_lineage(product_starts(orders, prior), "product-starts")
    customers = starts.count()
    if not customers:
        return starts.select("steps", F.lit(0).cast("bigint").alias("customer_count"))
    # Half a customer below the count needed: rounding can't move the limit to another count.
    needed = max(1, math.ceil(round(min_share * customers, 6)))
    # Steps hold different products, so no sequence is longer than the longest history.
    longest = starts.agg(F.max(F.size(F.flatten("steps")))).first()[0]
    miner = PrefixSpan(minSupport=(needed - 0.5) / customers, maxPatternLength=longest, sequenceCol="steps")
    found = miner.findFrequentSequentialPatterns(starts)
    ascending = F.transform("sequence", lambda step: F.array_sort(step))
    return found.select(ascending.alias("steps"), F.col("freq").alias("customer_count"))


def frequent_purchase_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    """Product sequences that at least 5 % of the customers started in the same order."""
    return frequent_purchase_sequences(
        read_table(spark, root, "grocery_orders"), read_table(spark, root, "order_lines_prior")
    )
