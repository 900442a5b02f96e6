"""Approximate answers checked against exact counts computed by DuckDB."""

import math

import pytest

from cartlens.plans import approximate as ap
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quantiles_within_rank_error(spark, request, folder):
    root = request.getfixturevalue(folder)
    sizes = [r[0] for r in duck(root).sql(
        "SELECT count(product_id) FROM order_lines_prior GROUP BY order_id").fetchall()]
    n = len(sizes)
    got = dict(ap.approx_basket_size_quantiles_job(spark, root).collect())
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, v in got.items():
        assert v in sizes
        assert sum(s < v for s in sizes) <= q * n + 0.01 * n
        assert sum(s <= v for s in sizes) >= q * n - 0.01 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_users_per_product_within_bounds(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = dict(duck(root).sql("""
        WITH o AS (SELECT DISTINCT order_id, user_id FROM grocery_orders WHERE user_id IS NOT NULL)
        SELECT l.product_id, count(DISTINCT o.user_id) FROM order_lines_prior l
        JOIN o ON l.order_id = o.order_id WHERE l.product_id IS NOT NULL GROUP BY 1""").fetchall())
    got = dict(ap.approx_users_per_product_job(spark, root).collect())
    assert set(got) == set(exact)
    rel = [abs(got[p] - exact[p]) / exact[p] for p in exact]
    assert max(rel) <= 0.2
    assert sum(r <= 0.05 for r in rel) >= 0.95 * len(rel)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_heavy_hitters_bounds(spark, request, folder):
    root = request.getfixturevalue(folder)
    counts = dict(duck(root).sql(
        "SELECT product_id, count(*) FROM order_lines_prior WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = dict(ap.approx_heavy_hitter_products_job(spark, root).collect())
    must = {p for p, c in counts.items() if c >= 0.01 * total}
    assert must <= set(got)
    assert all(counts[p] >= 0.005 * total for p in got)
    assert all(abs(got[p] - counts[p]) <= 0.001 * total for p in got)


def test_heavy_hitters_on_many_small_partitions(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/order_lines_prior.parquet").repartition(37)
    got = dict(ap.approx_heavy_hitter_products(lines, tracked=1000).collect())
    exact = dict(duck(sf001).sql(
        "SELECT product_id, count(*) FROM order_lines_prior WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    total = sum(exact.values())
    assert {p for p, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(abs(got[p] - exact[p]) <= 0.0035 * total for p in got)


def test_heavy_hitters_among_far_more_products_than_are_tracked(spark):
    # Made-up lines: products 1 to 5 have 4 % each, and 160,000 others one line each.
    lines = spark.range(200_000).selectExpr("if(id % 5 = 0, 1 + (id div 5) % 5, 1000 + id) as product_id").repartition(16)
    got = dict(ap.approx_heavy_hitter_products(lines).collect())
    assert set(got) == {1, 2, 3, 4, 5}
    assert all(abs(n - 8000) <= 200 for n in got.values())
    assert ap.approx_heavy_hitter_products(lines.limit(0)).count() == 0


def _within(got, exact, tol):
    return got == exact if exact < 100 else abs(got - exact) <= tol * exact


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_overview_within_two_percent(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = duck(root).sql("""SELECT
      (SELECT count(DISTINCT user_id) FROM grocery_orders), (SELECT count(DISTINCT order_id) FROM grocery_orders),
      (SELECT count(DISTINCT product_id) FROM products), (SELECT count(DISTINCT aisle_id) FROM aisles),
      (SELECT count(DISTINCT department_id) FROM departments)""").fetchall()[0]
    got = ap.approx_dataset_overview_job(spark, root).collect()[0]
    assert all(_within(g, e, 0.02) for g, e in zip(got, exact)), (got, exact)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_customers_within_five_percent(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = dict(duck(root).sql("""SELECT CAST(timezone('UTC', placed_at) AS DATE), count(DISTINCT user_id)
        FROM grocery_orders GROUP BY 1""").fetchall())
    got = dict(ap.approx_daily_customers_job(spark, root).collect())
    assert set(got) == set(exact)
    assert all(_within(got[d], exact[d], 0.05) for d in exact)
