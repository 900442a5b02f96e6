"""Queries over made-up tables with hot keys: one product on a third of all
lines, one order re-sent many times, a customer-less order with many lines and
a basket larger than the pair-counting block size.  Results must equal SQL."""

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartlens.plans import copurchase as cp
from cartlens.plans import customers as cu
from cartlens.plans import exercises as ex
from cartlens.plans import sales as sa
from cartlens.plans import validation as va
from tests.oracle import assert_same

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def skewed_root(tmp_path_factory):
    rng = random.Random(5)
    root = tmp_path_factory.mktemp("skewed")
    departments = pa.table({"department_id": pa.array([1, 2, 3], pa.int32()),
                            "department": ["produce", "dairy", "pantry"]})
    aisles = pa.table({"aisle_id": pa.array([10, 20, 30], pa.int32()), "aisle": ["fruit", "milk", "tins"]})
    products = pa.table({
        "product_id": pa.array(range(1, 401), pa.int64()),
        "product_name": [f"item {i % 50}" for i in range(1, 401)],
        "aisle_id": pa.array([(i % 3 + 1) * 10 for i in range(1, 401)], pa.int32()),
        "department_id": pa.array([i % 3 + 1 for i in range(1, 401)], pa.int32()),
    })
    orders, lines = [], []
    start = dt.datetime(2025, 3, 1, tzinfo=UTC)
    for o in range(1, 601):
        user = None if o % 97 == 0 else o % 40 + 1
        placed = start + dt.timedelta(hours=7 * o)
        row = (o, user, "prior", o // 40 + 1, o % 7, o % 24, float(o % 30), placed, placed + dt.timedelta(minutes=5))
        orders.extend([row] * (25 if o == 7 else 1))
        size = 300 if o == 11 else rng.randint(1, 12)
        for pos in range(1, size + 1):
            product = 24 if rng.random() < 0.34 else rng.randint(1, 400)
            if o == 11:
                product = pos
            lines.append((o, product, pos, rng.choice([0, 1, 1, None])))
    lines.extend([(7, 24, 1, 1)] * 30 + [(9999, 24, 1, 0)])
    cols = ["order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day",
            "days_since_prior_order", "placed_at", "received_at"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.float64(),
             pa.timestamp("us", tz="UTC"), pa.timestamp("us", tz="UTC")]
    grocery = pa.table({c: pa.array([r[i] for r in orders], t) for i, (c, t) in enumerate(zip(cols, types))})
    line_cols = ["order_id", "product_id", "add_to_cart_order", "reordered"]
    line_types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    prior = pa.table({c: pa.array([r[i] for r in lines], t) for i, (c, t) in enumerate(zip(line_cols, line_types))})
    train = prior.slice(0, 50)
    for name, table in [("departments", departments), ("aisles", aisles), ("products", products),
                        ("grocery_orders", grocery), ("order_lines_prior", prior), ("order_lines_train", train)]:
        pq.write_table(table, root / f"{name}.parquet")
    return str(root)


CASES = {
    "top_products": (ex.top_products_job, ex.TOP_PRODUCTS_SQL, True),
    "top_users": (ex.top_users_job, ex.TOP_USERS_SQL, True),
    "top_departments": (ex.top_departments_job, ex.TOP_DEPARTMENTS_SQL, True),
    "basket_sizes": (ex.basket_sizes_job, ex.BASKET_SIZES_SQL, False),
    "aisle_sales": (sa.aisle_sales_job, sa.AISLE_SALES_SQL, False),
    "product_reorder_rate": (sa.product_reorder_rate_job, sa.PRODUCT_REORDER_RATE_SQL, False),
    "department_hour_cube": (sa.department_hour_cube_job, sa.DEPARTMENT_HOUR_CUBE_SQL, False),
    "user_order_stats": (cu.user_order_stats_job, cu.USER_ORDER_STATS_SQL, False),
    "true_repeat_purchases": (cu.true_repeat_purchases_job, cu.TRUE_REPEAT_PURCHASES_SQL, False),
    "order_lines_validated": (va.order_lines_validated_job, va.ORDER_LINES_VALIDATED_SQL, False),
    "product_pair_counts": (cp.product_pair_counts_job, cp.PRODUCT_PAIR_COUNTS_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_hot_keys_give_the_sql_answer(spark, skewed_root, name):
    job, sql, ordered = CASES[name]
    assert_same(job(spark, skewed_root), skewed_root, sql, ordered=ordered)
