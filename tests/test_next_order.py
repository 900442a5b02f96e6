"""Scores and recommendations for the next order, held against brute force and held-out orders."""

import re

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cartlens.plans import next_order
from tests.oracle import assert_same, duck

ORDERS = "order_id long, user_id long, order_number int, eval_set string"
LINES = "order_id long, product_id long, add_to_cart_order int"

CANDIDATES_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, order_number, eval_set FROM grocery_orders WHERE user_id IS NOT NULL),
p AS (SELECT o.*, product_id FROM order_lines_prior JOIN o USING (order_id)),
t AS (SELECT o.user_id, product_id FROM order_lines_train JOIN o USING (order_id)),
u AS (SELECT user_id, count(DISTINCT order_id) AS customer_orders, max(order_number) AS last FROM p GROUP BY user_id),
x AS (SELECT user_id, product_id, count(DISTINCT order_id) AS product_orders, max(order_number) AS last_bought
      FROM p WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT user_id, product_id, customer_orders, product_orders, last - last_bought AS orders_since,
       CASE WHEN user_id IN (SELECT user_id FROM t)
            THEN CAST((user_id, product_id) IN (SELECT (user_id, product_id) FROM t WHERE product_id IS NOT NULL) AS INT)
       END AS bought,
       CASE WHEN user_id NOT IN (SELECT user_id FROM t) THEN 'test' WHEN user_id % 5 = 0 THEN 'holdout' ELSE 'fit' END AS split
FROM x JOIN u USING (user_id)
WHERE user_id IN (SELECT user_id FROM t) OR user_id IN (SELECT user_id FROM o WHERE lower(trim(eval_set)) = 'test')
"""


@pytest.fixture(scope="module")
def scores(spark, odd):
    return next_order.reorder_prediction_scores_job(spark, odd)


def test_candidates_equal_sql(scores, odd):
    assert_same(scores.drop("score"), odd, CANDIDATES_SQL)


def test_candidates_are_dealt_by_customer_and_product_once(spark, odd):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        found = next_order.reorder_candidates(*next_order._read(spark, odd))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    # Once for the products bought before, and once for those of the train orders.
    assert len(re.findall(r"Exchange hashpartitioning\(user_id#\w+, product_id#", plan)) == 2


def test_scores_rank_held_out_customers_better_than_the_share_of_orders(scores):
    held = scores.where("split = 'holdout'").withColumns(
        {"share": F.col("product_orders") / F.col("customer_orders"), "bought": F.col("bought").cast("double")}
    )
    area = lambda c: BinaryClassificationEvaluator(labelCol="bought", rawPredictionCol=c).evaluate(held)
    assert area("score") > max(0.75, area("share") - 0.01)
    assert scores.where("score is null or score < 0 or score > 1").isEmpty()


def test_without_known_orders_the_score_is_the_share(spark):
    orders = spark.createDataFrame([(1, 5, 1, "prior"), (2, 5, 2, "prior"), (3, 5, 3, " Test")], ORDERS)
    prior = spark.createDataFrame([(1, 7, 1), (1, 7, 1), (2, None, 1)], LINES)
    got = next_order.reorder_prediction_scores(orders, prior, spark.createDataFrame([], LINES)).collect()
    assert [tuple(r) for r in got] == [(5, 7, 2, 1, 1, None, "test", 0.5)]


def test_recommendations_against_brute_force(spark, odd):
    rows = {r["user_id"]: r for r in next_order.product_recommendations_holdout_job(spark, odd).collect()}
    con = duck(odd)
    known = "(SELECT DISTINCT order_id, user_id FROM grocery_orders WHERE user_id IS NOT NULL)"
    pairs = lambda table: con.sql(f"SELECT DISTINCT user_id, product_id FROM {table} JOIN {known} USING (order_id)").fetchall()
    bought, buyers = {}, {}
    for user, product in pairs("order_lines_prior"):
        if product is not None:
            bought.setdefault(user, set()).add(product)
            buyers[product] = buyers.get(product, 0) + 1
    wanted = {}
    for user, product in pairs("order_lines_train"):
        wanted.setdefault(user, set()).add(product)
    assert rows.keys() == wanted.keys()
    popular = sorted(buyers, key=lambda p: (-buyers[p], p))
    for user, row in rows.items():
        free = [p for p in popular if p not in bought.get(user, ())]
        new = wanted[user] & set(free)
        ids = row["product_ids"]
        assert len(ids) == len(set(ids)) == min(10, len(free)) and set(ids) <= set(free)
        assert (row["new_products"], row["hits"]) == (len(new), len(new & set(ids)))
        assert row["popular_hits"] == len(new & set(free[:10]))
    assert sum(r["hits"] for r in rows.values()) >= 0.8 * sum(r["popular_hits"] for r in rows.values())


def test_partners_of_bought_products_come_first(spark):
    big = 2**40
    # Products 1 and 2 are always bought together, and so are 3 and 4; 9 is the most popular.
    carts = [(1, 2)] * 4 + [(3, 4)] * 4 + [(9,)] * 6 + [(1,), (3,)]
    orders = [(n, big + n, 1, "prior") for n in range(len(carts))]
    lines = [(n, product, 1) for n, cart in enumerate(carts) for product in cart]
    first, second = len(carts) - 2, len(carts) - 1
    orders += [(100, big + first, 2, "train"), (101, big + second, 2, "train"), (102, big + 99, 1, "train")]
    train = spark.createDataFrame([(100, 2, 1), (101, 9, 1), (102, None, 1)], LINES)
    got = next_order.product_recommendations_holdout(
        spark.createDataFrame(orders, ORDERS), spark.createDataFrame(lines, LINES), train, k=2
    )
    rows = {r["user_id"] - big: tuple(r)[1:] for r in got.collect()}
    assert rows == {first: ([2, 9], 1, 1, 0), second: ([4, 9], 1, 1, 1), 99: ([9, 1], 0, 0, 0)}


def test_best_partners_are_scored_where_purchases_lie(spark):
    # Made-up purchases and partners; product 9 has no partners, and customer 3 took nothing else.
    taken = [(user, product) for user in (1, 2) for product in range(user, 6)] + [(3, 9)]
    near = {(a, b): ((a * b) % 4 + 1) / 4 for a in range(1, 6) for b in range(1, 9) if a != b}
    expected = []
    for user in (1, 2, 3):
        mine = {p for u, p in taken if u == user}
        scores = {b: sum(near.get((a, b), 0.0) for a in mine) for a in mine for b in range(1, 9) if (a, b) in near and b not in mine}
        expected += [(user, b, scores[b]) for b in sorted(scores, key=lambda b: (-scores[b], b))[:2]]
    got = next_order.best_partners(
        spark.createDataFrame(taken, "user_id long, product_id long"),
        spark.createDataFrame([(*pair, x) for pair, x in near.items()], "product_id long, partner long, likelihood double"),
        k=2,
    )
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    # Read from the top, the plan has no shuffle before it comes to the partners of each purchase.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert -1 < plan.index("Generate explode") < plan.index("Exchange")


def test_no_orders_give_no_rows(spark):
    orders, lines = spark.createDataFrame([], ORDERS), spark.createDataFrame([], LINES)
    assert next_order.reorder_prediction_scores(orders, lines, lines).isEmpty()
    assert next_order.product_recommendations_holdout(orders, lines, lines).isEmpty()
