"""Baskets and co-occurrence counting.

A basket is the set of distinct products of one order.  Each product of a
basket is sent, in one row, the more frequent ones beside it, and pairs are
only formed where they are counted: a shuffled pair takes one id instead of a
row.  As the rarer product of a pair decides where it is counted, a product
found in most baskets makes no task heavy.  A row holds at most ``block``
partners.

Only the ``COMMON_PRODUCTS`` most frequent products are looked up for this.
The others are each in few baskets, so their ids are enough to order them, and
the items need no shuffle by product.  Listed products in fewer than
``min_orders`` baskets are dropped before any pair is formed (the a-priori
rule: their pairs are in no more baskets than they are).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.runtime import cut_lineage

# Basket items whose pairs one task counts: about a million pairs.
TASK_ITEMS = 200_000
# Lines whose orders one task gathers.
TASK_LINES = 400_000
# Products looked up by their number of baskets: a short list for any catalog and any number of orders.
COMMON_PRODUCTS = 10_000


def baskets(lines: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of lines with a product.

    More lines get more tasks, so that the orders of each fit into its memory.
    """
    return (
        lines.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
        .select("order_id", "product_id")
        # Few lines repeat, and what follows works order by order: this shuffle serves it too.
        .repartition(1 + lines.count() // TASK_LINES, "order_id")
        .distinct()
    )


def by_order(basket_items: DataFrame) -> DataFrame:
    """Stored items dealt out by order; more items get more tasks, so that the orders of each fit into its memory."""
    return basket_items.repartition(1 + basket_items.count() // TASK_LINES, "order_id")


def product_basket_counts(basket_items: DataFrame) -> DataFrame:
    """(product_id, orders): baskets holding each product."""
    return basket_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))


def pair_counts(basket_items: DataFrame, min_orders: int, block: int = 256, counts: DataFrame | None = None) -> DataFrame:
    """(product_a, product_b, pair_orders) for pairs in at least ``min_orders`` baskets.

    The items must lie order by order, as those of :func:`baskets` and :func:`by_order` do; otherwise they are
    shuffled by order here, in tasks that don't follow their number.  ``counts`` (product_id, orders), a stored
    table, saves counting the baskets of each product; it may hold more than there are, but not fewer.
    """
    if counts is None:
        counts = cut_lineage(product_basket_counts(basket_items), "product-baskets")
    # More items get more tasks, so that the pairs of each fit into its memory.
    tasks = 1 + (counts.where(F.col("orders") >= min_orders).agg(F.sum("orders")).first()[0] or 0) // TASK_ITEMS
    common = counts.orderBy(F.desc("orders"), "product_id").limit(COMMON_PRODUCTS)
    held = basket_items.join(F.broadcast(common), "product_id", "left").where(F.col("orders").isNull() | (F.col("orders") >= min_orders))
    # Products that aren't listed are rarer than all that are.
    basket = F.array_sort(F.collect_list(F.struct(F.coalesce("orders", F.lit(0)), "product_id")))["product_id"]
    gathered = held.groupBy("order_id").agg(basket.alias("basket"))
    places = gathered.select("basket", F.posexplode("basket").alias("at", "rarer")).where(F.col("at") < F.size("basket") - 1)
    starts = F.explode(F.sequence(F.col("at") + 2, F.size("basket"), F.lit(block))).alias("start")
    rows = places.select("basket", "rarer", starts).select("rarer", F.slice("basket", F.col("start"), F.lit(block)).alias("others"))
    met = rows.repartition(tasks, "rarer").select("rarer", F.explode("others").alias("other"))
    counted = met.groupBy("rarer", "other").agg(F.count(F.lit(1)).alias("pair_orders")).where(F.col("pair_orders") >= min_orders)
    return counted.select(F.least("rarer", "other").alias("product_a"), F.greatest("rarer", "other").alias("product_b"), "pair_orders")
