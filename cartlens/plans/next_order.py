"""What customers will put in their next order, tested on orders the models have not seen.

* ``reorder_prediction_scores`` scores the products a customer bought before, learned from
  some customers' next orders and comparable with those of others.
* ``product_recommendations_holdout`` recommends products a customer has not bought: those
  that share many baskets with what they bought.  Only the closest partners of each product
  are followed, so no customer is scored against the whole catalog.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.operators.itemsets import baskets, by_order, pair_counts, product_basket_counts
from cartlens.plans.customers import customer_orders
from cartlens.plans.validation import normalised_eval_set
from cartlens.runtime import cut_lineage
from cartlens.sources.tables import read_table

# Purchases whose partners one task scores: a few million at fifty partners each.
TASK_PURCHASES = 50_000


def reorder_candidates(orders: DataFrame, prior: DataFrame, train: DataFrame) -> DataFrame:
    """One row per product bought before by a customer with a train or test order.

    ``bought`` tells whether the train order has the product (null without one); ``split`` is
    'fit', 'holdout' for every fifth customer id, or 'test' where nothing is known yet.
    """
    known = customer_orders(orders).select("order_id", "user_id", "order_number", "eval_set")
    train_lines = train.join(known, "order_id").select("user_id", "product_id")
    tested = known.where(normalised_eval_set(F.col("eval_set")) == "test").select("user_id", F.lit(False).alias("trained"))
    customers = (
        train_lines.select("user_id", F.lit(True).alias("trained"))
        .unionAll(tested)
        .groupBy("user_id")
        .agg(F.max("trained").alias("trained"))
    )
    histories = (
        known.join(prior.select("order_id").distinct(), "order_id", "left_semi")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("customer_orders"), F.max("order_number").alias("last_order"))
    )
    products = (
        baskets(prior)
        .join(known, "order_id")
        .groupBy("user_id", "product_id")
        .agg(F.count(F.lit(1)).alias("product_orders"), F.max("order_number").alias("last_bought"))
    )
    taken = train_lines.where(F.col("product_id").isNotNull()).distinct().withColumn("taken", F.lit(1))
    bought = F.when(F.col("trained"), F.coalesce("taken", F.lit(0)))
    held_out = F.col("user_id") % 5 == 0
    # The products already lie by customer and product, so what was taken joins them first.
    return (
        products.join(taken, ["user_id", "product_id"], "left")
        .join(histories.join(customers, "user_id"), "user_id")
        .select(
            "user_id",
            "product_id",
            "customer_orders",
            "product_orders",
            (F.col("last_order") - F.col("last_bought")).cast("int").alias("orders_since"),
            bought.alias("bought"),
            F.when(~F.col("trained"), "test").when(held_out, "holdout").otherwise("fit").alias("split"),
        )
    )


def reorder_prediction_scores(orders: DataFrame, prior: DataFrame, train: DataFrame) -> DataFrame:
    """The candidates with the probability that the customer's next order has the product.

    A logistic regression on the share of orders with the product, the numbers of orders and the
    orders since; it learns from the 'fit' rows.  Without any, the score is the share itself.
    """
    candidates = cut_lineage(reorder_candidates(orders, prior, train), "reorder-candidates")
    share = F.col("product_orders") / F.col("customer_orders")
    inputs = {
        "share": share,
        "log_product_orders": F.log1p("product_orders"),
        "log_customer_orders": F.log1p("customer_orders"),
        "log_orders_since": F.log1p("orders_since"),
    }
    fit = candidates.where(F.col("split") == "fit")
    if fit.isEmpty():
        return candidates.withColumn("score", share)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(inputs), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(labelCol="bought", maxIter=25, regParam=0.001),
        ]
    ).fit(fit.withColumns(inputs))
    scored = model.transform(candidates.withColumns(inputs))
    return scored.select(*candidates.columns, vector_to_array("probability")[1].alias("score"))


def close_partners(items: DataFrame, partners: int, min_orders: int) -> DataFrame:
    """(product_id, partner, likelihood): the products found most often in baskets with each product,
    and the share of the product's baskets that hold them."""
    # One row gives both directions, so that pairs are counted once.
    ends = [F.struct(F.col(a).alias("product_id"), F.col(b).alias("partner")) for a, b in (("product_a", "product_b"), ("product_b", "product_a"))]
    counts = cut_lineage(product_basket_counts(items), "product-baskets")
    both = pair_counts(by_order(items), min_orders, counts=counts).select(F.explode(F.array(*ends)).alias("ends"), "pair_orders").select("ends.*", "pair_orders")
    closest = Window.partitionBy("product_id").orderBy(F.desc("pair_orders"), "partner")
    return (
        both.withColumn("place", F.row_number().over(closest))
        .where(F.col("place") <= partners)
        .join(counts, "product_id")
        .select("product_id", "partner", (F.col("pair_orders") / F.col("orders")).alias("likelihood"))
    )


def best_partners(taken: DataFrame, partners: DataFrame, k: int) -> DataFrame:
    """(user_id, product_id, score): the ``k`` best products beside those ``taken`` (distinct user_id, product_id).

    A product's score is the sum of its likelihoods as a partner of what the customer took.  Purchases
    meet many times as many partners, so these are never shuffled: customers are dealt to tasks first,
    and each task looks up the partner lists, which are as long as the catalog.
    """
    tasks = 1 + taken.count() // TASK_PURCHASES
    lists = partners.groupBy("product_id").agg(F.collect_list(F.struct(F.col("partner").alias("product_id"), "likelihood")).alias("near"))
    # A taken product comes along without a likelihood, which tells it from the others.
    own = F.array(F.struct("product_id", F.lit(None).cast("double").alias("likelihood")))
    met = taken.repartition(tasks, "user_id").join(F.broadcast(lists), "product_id", "left")
    met = met.select("user_id", F.explode(F.when(F.col("near").isNull(), own).otherwise(F.concat(own, "near"))).alias("one"))
    scores = met.select("user_id", "one.*").groupBy("user_id", "product_id").agg(
        F.sum("likelihood").alias("score"), F.max(F.col("likelihood").isNull()).alias("taken")
    )
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    ranked = scores.where(~F.col("taken")).withColumn("place", F.row_number().over(best))
    return ranked.where(F.col("place") <= k).select("user_id", "product_id", "score")


def popular_unbought(bought: DataFrame, customers: DataFrame, k: int) -> DataFrame:
    """(user_id, product_id, place): the ``k`` products with most customers that each customer hasn't
    bought, the most popular one with the smallest place."""
    counts = customers.join(bought, "user_id", "left").groupBy("user_id").agg(F.count("product_id").alias("n"))
    most = counts.agg(F.max("n")).first()[0] or 0
    # Whoever bought n products finds k others among the n + k most popular ones.
    popular = (
        bought.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("buyers"))
        .orderBy(F.desc("buyers"), "product_id")
        .limit(most + k)
        .select("product_id", F.row_number().over(Window.orderBy(F.desc("buyers"), "product_id")).alias("place"))
    )
    popular = cut_lineage(popular, "popular-products")
    places = (
        customers.join(bought.join(popular, "product_id"), "user_id", "left")
        .groupBy("user_id")
        .agg(F.collect_list("place").alias("taken"))
    )
    free = F.array_except(F.sequence(F.lit(1), F.size("taken") + k), "taken")
    return (
        places.select("user_id", F.explode(F.slice(F.array_sort(free), 1, k)).alias("place"))
        .join(popular, "place")
        .select("user_id", "product_id", "place")
    )


def product_recommendations_holdout(
    orders: DataFrame, prior: DataFrame, train: DataFrame, k: int = 10, partners: int = 50, min_orders: int = 3
) -> DataFrame:
    """Per customer with a train order: ``k`` recommended products, best first, and how many of them and
    of the ``k`` most popular ones are among the products that the train order has for the first time.

    Products found together in fewer than ``min_orders`` orders don't recommend each other.  Where
    partners don't give enough products, popular ones follow.
    """
    known = customer_orders(orders).select("order_id", "user_id")
    items = cut_lineage(baskets(prior).join(known, "order_id"), "purchases")
    bought = cut_lineage(items.select("user_id", "product_id").distinct(), "bought-products")
    train_lines = train.join(known, "order_id").select("user_id", "product_id")
    customers = cut_lineage(train_lines.select("user_id").distinct(), "train-customers")
    new = (
        train_lines.distinct()
        .join(bought, ["user_id", "product_id"], "left_anti")
        .join(bought.select("product_id"), "product_id", "left_semi")
        .withColumn("new", F.lit(1))
    )
    popular = cut_lineage(popular_unbought(bought, customers, k), "popular-unbought")
    partner_lists = close_partners(items.select("order_id", "product_id"), partners, min_orders)
    near = best_partners(bought.join(customers, "user_id"), cut_lineage(partner_lists, "close-partners"), k)
    ranked = (
        near.unionAll(popular.select("user_id", "product_id", (-F.col("place")).cast("double")))
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"))
        .withColumn("place", F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")))
        .where(F.col("place") <= k)
    )
    hits = F.count("new")
    recommended = ranked.join(new, ["user_id", "product_id"], "left").groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "product_id")))["product_id"].alias("product_ids"), hits.alias("hits")
    )
    popular_hits = popular.join(new, ["user_id", "product_id"], "left").groupBy("user_id").agg(hits.alias("popular_hits"))
    return (
        customers.join(recommended, "user_id", "left")
        .join(new.groupBy("user_id").agg(hits.alias("new_products")), "user_id", "left")
        .join(popular_hits, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("product_ids", F.array().cast("array<bigint>")).alias("product_ids"),
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("new_products", "hits", "popular_hits")],
        )
    )


def _read(spark: SparkSession, root: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in ("grocery_orders", "order_lines_prior", "order_lines_train")]


def reorder_prediction_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each product a customer bought before is in their next order, with held-out customers."""
    return reorder_prediction_scores(*_read(spark, root))


def product_recommendations_holdout_job(spark: SparkSession, root: str) -> DataFrame:
    """Ten recommended products per customer, tested on their train order beside the most popular ones."""
    return product_recommendations_holdout(*_read(spark, root))
