"""Customer histories group and join as few rows in one task as they can."""

import pytest

from cartlens.plans import customers

ORDERS = "order_id long, user_id long, order_number int, eval_set string"
LINES = "order_id long, product_id long, add_to_cart_order int, reordered int"


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up orders; the first is delivered twice, and so is one of its lines.
    orders = [(1, 5, 1, "prior"), (1, 5, 1, "prior"), (2, 5, 2, "prior"), (3, None, 1, "prior"), (4, 6, 2, "prior")]
    lines = [(1, 7, 1, 0), (1, 7, 1, 0), (1, 8, 2, 0), (2, 7, 1, 1), (2, 7, 2, 1), (2, 9, 3, None), (3, 7, 1, 0), (4, None, 1, 0)]
    return spark.createDataFrame(orders, ORDERS), spark.createDataFrame(lines, LINES)


def test_more_lines_are_grouped_in_more_tasks(tables, monkeypatch):
    monkeypatch.setattr(customers, "TASK_LINES", 2, raising=False)
    got = customers.user_product_history(*tables)
    assert "hashpartitioning(user_id" in (plan := got._jdf.queryExecution().executedPlan().toString())
    assert "REPARTITION_BY_NUM" in plan and ", 5), REPARTITION_BY_NUM" in plan
    assert sorted(map(tuple, got.collect())) == [(5, 7, 2, 1, 2), (5, 8, 1, 1, 1), (5, 9, 1, 2, 2)]


def test_lines_are_counted_per_order_before_they_meet_the_orders(tables):
    got = customers.user_reorder_ratio(*tables)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert -1 < plan.index("Join ") < plan.rindex("partial_count")
    assert list(map(tuple, got.collect())) == [(5, 3, 2, 2 / 3)]
