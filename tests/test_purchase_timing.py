"""Demand forecasts, waits until the next purchase, and sequences of first purchases."""

from datetime import datetime, timedelta
from itertools import combinations

from pyspark.sql import functions as F

from cartlens.plans import forecast, replenishment, sequences
from tests.oracle import assert_same, duck, spark_rows

ORDERS = "order_id long, user_id long, order_number int, placed_at timestamp"
LINES = "order_id long, product_id long"


def test_forecast_is_closer_than_repeating_the_last_period(spark, odd):
    rows = forecast.product_demand_forecast_job(spark, odd).collect()
    exact = duck(odd).sql("""
        WITH o AS (SELECT DISTINCT order_id, CAST(timezone('UTC', placed_at) AS DATE) AS date FROM grocery_orders),
        l AS (SELECT product_id, (SELECT max(date) FROM o) - date AS age
              FROM (SELECT * FROM (SELECT DISTINCT * FROM order_lines_prior)
                    UNION ALL SELECT * FROM (SELECT DISTINCT * FROM order_lines_train)) JOIN o USING (order_id))
        SELECT p.product_id, count(*) FILTER (age BETWEEN 28 AND 55), count(*) FILTER (age < 28)
        FROM products p LEFT JOIN l USING (product_id) GROUP BY 1""").fetchall()
    assert sorted((r[0], r[1], r[2]) for r in rows) == sorted(exact)
    assert all(r["forecast_lines"] >= 0 and r["next_lines"] >= 0 for r in rows)
    missed = sum(abs(r["forecast_lines"] - r["actual_lines"]) for r in rows)
    assert missed <= sum(abs(r["previous_lines"] - r["actual_lines"]) for r in rows)


def test_steady_sales_go_on(spark):
    # Product 1 sells twice in every period of a year, product 2 once, product 3 never.
    start = datetime(2025, 1, 1, 12)
    orders = [(n, 1, n, start + timedelta(days=28 * n)) for n in range(13)]
    twice = spark.createDataFrame([(n, 1, c) for n in range(13) for c in (1, 2)], LINES + ", place int")
    once = spark.createDataFrame([(n, 2, 1) for n in range(13)] + [(n, None, 3) for n in range(13)], LINES + ", place int")
    products = spark.createDataFrame([(1,), (2,), (3,)], "product_id long")
    orders = spark.createDataFrame(orders, ORDERS)
    got = spark_rows(forecast.product_demand_forecast(orders, twice.unionAll(twice), once, products))
    assert sorted(got) == [(1, 2, 2, 2.0, 2.0), (2, 1, 1, 1.0, 1.0), (3, 0, 0, 0.0, 0.0)]
    nothing = forecast.product_demand_forecast(orders.limit(0), twice, once, products)
    assert sorted(spark_rows(nothing)) == [(n, 0, 0, 0.0, 0.0) for n in (1, 2, 3)]


def test_waits_equal_sql(spark, odd):
    assert_same(replenishment.replenishment_intervals_job(spark, odd), odd, replenishment.REPLENISHMENT_INTERVALS_SQL)


def test_open_waits_count_until_the_latest_order(spark):
    day = lambda n: datetime(2025, 3, 1, 8) + timedelta(days=n)
    # One customer buys again after 5 days; another hasn't within 9 days, and a third within 2.
    orders = [(1, 1, 1, day(0)), (2, 1, 2, day(5)), (3, 2, 1, day(0)), (4, 2, 2, day(9)), (5, 3, 1, day(0)), (6, 3, 2, day(2))]
    lines = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (3, 7), (5, 7)], LINES)
    got = replenishment.replenishment_intervals(spark.createDataFrame(orders, ORDERS), lines, lines.limit(0))
    assert spark_rows(got) == [(7, 5, 2, 1, 0.5)]


def follows(history, sequence):
    """Whether the steps of ``sequence`` lie in steps of ``history``, in order."""
    place = 0
    for step in sequence:
        while place < len(history) and not set(step) <= set(history[place]):
            place += 1
        if place == len(history):
            return False
        place += 1
    return True


def parts(history):
    """Every sequence that a customer with this history follows."""
    found = {()}
    for step in history:
        subsets = [c for n in range(1, len(step) + 1) for c in combinations(sorted(step), n)]
        found |= {(*head, subset) for head in found for subset in subsets}
    return found - {()}


def test_sequences_equal_brute_force(spark):
    histories = [
        [[1, 2], [3]], [[1], [2], [3]], [[2, 1], [4, 3]], [[3], [1, 2]], [[4]], [[1, 2, 3], [5]], [[5], [4], [2, 3]],
    ]
    orders, lines = [], []
    for user, history in enumerate(histories):
        # Each order repeats the products of the orders before it, which must not count again.
        for number in range(len(history)):
            order = user * 10 + number
            orders.append((order, user, number + 1, None))
            lines += [(order, product) for step in history[: number + 1] for product in step]
    orders += orders[:3] + [(900, None, 1, None)]
    lines += [(900, 1), (901, 1), (0, None)]
    got = sequences.frequent_purchase_sequences(
        spark.createDataFrame(orders, ORDERS), spark.createDataFrame(lines, LINES), min_share=2 / 7
    )
    candidates = {s for h in histories for s in parts(h)}
    counts = {s: sum(follows(h, s) for h in histories) for s in candidates}
    assert sorted(spark_rows(got)) == sorted((s, n) for s, n in counts.items() if n >= 2)


def test_parts_of_a_frequent_sequence_are_frequent(spark, sf0001):
    found = dict(spark_rows(sequences.frequent_purchase_sequences_job(spark, sf0001).where(F.size("steps") <= 3)))
    assert found
    for steps, count in found.items():
        for i in range(len(steps)):
            shorter = steps[:i] + steps[i + 1 :]
            assert not shorter or found[shorter] >= count
