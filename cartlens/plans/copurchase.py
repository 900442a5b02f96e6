"""Products bought together: pair counts, association rules, frequent itemsets
and the co-purchase graph (connected clusters and random-walk centrality).

Baskets are the distinct products of each prior order.  Pair counting prunes
infrequent products first and bounds the pairs any one task forms (see
``cartlens.operators.itemsets``); frequent itemsets of any size use Spark
MLlib's parallel FP-growth; graph algorithms iterate joins over edge tables.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators.graph import connected_components, weighted_pagerank
from cartlens.operators.itemsets import TASK_LINES, baskets, by_order, pair_counts, product_basket_counts
from cartlens.runtime import cut_lineage
from cartlens.sources.tables import read_table

MIN_PAIR_ORDERS = 20
MIN_ITEMSET_SUPPORT = 0.01


def product_pair_counts(lines: DataFrame, min_orders: int = MIN_PAIR_ORDERS) -> DataFrame:
    """(product_a < product_b, pair_orders) for pairs in at least ``min_orders`` baskets."""
    # A product has at least as many lines as baskets, and lines are counted without a shuffle by order.
    return pair_counts(baskets(lines), min_orders, counts=cut_lineage(product_basket_counts(lines), "product-lines"))


PRODUCT_PAIR_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines_prior WHERE product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS pair_orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 20
"""


def association_rules(lines: DataFrame, min_orders: int = MIN_PAIR_ORDERS) -> DataFrame:
    """Rules antecedent -> consequent with support, confidence and lift, both directions."""
    # Baskets feed the pair counts, the per-product counts and the total.
    items = cut_lineage(baskets(lines), "baskets")
    per_product = cut_lineage(product_basket_counts(items), "product-baskets")
    pairs = pair_counts(by_order(items), min_orders, counts=per_product)
    baskets_total = items.select("order_id").distinct().count()
    known = pairs
    for product, orders in (("product_a", "orders_a"), ("product_b", "orders_b")):
        known = known.join(per_product.select(F.col("product_id").alias(product), F.col("orders").alias(orders)), product)
    # A pair gives both its rules only once it is counted, so that pairs are counted once.
    ends = [
        F.struct(F.col(f"product_{x}").alias("antecedent"), F.col(f"product_{y}").alias("consequent"), F.col(f"orders_{x}").alias("__na"), F.col(f"orders_{y}").alias("__nc"))
        for x, y in ("ab", "ba")
    ]
    with_counts = known.select("pair_orders", F.explode(F.array(*ends)).alias("ends")).select(
        "pair_orders", "ends.*", F.lit(baskets_total).alias("__n")
    )
    support = F.col("pair_orders") / F.col("__n")
    confidence = F.col("pair_orders") / F.col("__na")
    return with_counts.select(
        "antecedent",
        "consequent",
        "pair_orders",
        support.alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("__nc") / F.col("__n"))).alias("lift"),
    )


ASSOCIATION_RULES_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines_prior WHERE product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
c AS (SELECT product_id, count(*) AS k FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS a, y.product_id AS c, count(*) AS pair_orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id
      GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.a AS antecedent, p.c AS consequent, pair_orders, pair_orders / n.n AS support,
       pair_orders / ca.k AS confidence, (pair_orders / ca.k) / (cc.k / n.n) AS lift
FROM p, n, c ca, c cc WHERE ca.product_id = p.a AND cc.product_id = p.c
"""


def frequent_itemsets(lines: DataFrame, min_support: float = MIN_ITEMSET_SUPPORT) -> DataFrame:
    """Every product set held by at least ceil(min_support x N) baskets (FP-growth).

    A set holding an infrequent product is itself infrequent, so only frequent
    products are gathered into arrays; every basket stays a row (possibly
    empty), which keeps N the number of baskets.
    """
    items = cut_lineage(baskets(lines), "baskets")
    need = math.ceil(min_support * items.select("order_id").distinct().count())
    frequent = product_basket_counts(items).where(F.col("orders") >= need).select("product_id", F.col("product_id").alias("kept"))
    # More baskets are gathered by more tasks; the list leaves out the nulls of infrequent products.
    transactions = (
        items.join(frequent, "product_id", "left")
        .select("order_id", "kept")
        .repartition(1 + items.count() // TASK_LINES, "order_id")
        .groupBy("order_id")
        .agg(F.collect_list("kept").alias("items"))
        .select("items")
    )
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(transactions)
    found = model.freqItemsets
    return found.select(
        F.sort_array("items").alias("items"),
        F.size("items").alias("item_count"),
        F.col("freq").alias("order_count"),
    )


def copurchase_edges(lines: DataFrame, min_orders: int = MIN_PAIR_ORDERS) -> DataFrame:
    """(src, dst, weight) links between products bought together in ``min_orders`` baskets.

    The edge table is written once, since the graph algorithms read it many times.
    """
    return cut_lineage(
        product_pair_counts(lines, min_orders).select(
            F.col("product_a").alias("src"), F.col("product_b").alias("dst"), F.col("pair_orders").alias("weight")
        ),
        "copurchase-edges",
    )


def product_copurchase_components(lines: DataFrame, min_orders: int = MIN_PAIR_ORDERS) -> DataFrame:
    """Each linked product with its cluster's smallest product id and the cluster size."""
    components = connected_components(copurchase_edges(lines, min_orders))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("product_id"), F.col("component").alias("component_id"), "component_size"
    )


def product_rank_copurchase(lines: DataFrame, min_orders: int = MIN_PAIR_ORDERS, damping: float = 0.85) -> DataFrame:
    """Random-walk centrality of each linked product in the weighted co-purchase graph."""
    scores = weighted_pagerank(copurchase_edges(lines, min_orders), damping=damping)
    return scores.select(F.col("node").alias("product_id"), "score")


def product_pair_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """(product_a < product_b, pair_orders) for pairs in at least ``min_orders`` baskets."""
    return product_pair_counts(read_table(spark, root, "order_lines_prior"))


def association_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Rules antecedent -> consequent with support, confidence and lift, both directions."""
    return association_rules(read_table(spark, root, "order_lines_prior"))


def frequent_itemsets_job(spark: SparkSession, root: str) -> DataFrame:
    """Every product set held by at least ceil(min_support x N) baskets (FP-growth)."""
    return frequent_itemsets(read_table(spark, root, "order_lines_prior"))


def product_copurchase_components_job(spark: SparkSession, root: str) -> DataFrame:
    """Each linked product with its cluster's smallest product id and the cluster size."""
    return product_copurchase_components(read_table(spark, root, "order_lines_prior"))


def product_rank_copurchase_job(spark: SparkSession, root: str) -> DataFrame:
    """Random-walk centrality of each linked product in the weighted co-purchase graph."""
    return product_rank_copurchase(read_table(spark, root, "order_lines_prior"))
