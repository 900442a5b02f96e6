"""Co-purchase analyses against DuckDB and plain-Python versions."""

import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cartlens.operators import itemsets
from cartlens.operators.itemsets import pair_counts
from cartlens.plans import copurchase as cp
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pair_counts_match_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(cp.product_pair_counts_job(spark, root), root, cp.PRODUCT_PAIR_COUNTS_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_association_rules_match_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(cp.association_rules_job(spark, root), root, cp.ASSOCIATION_RULES_SQL)


def _brute_pairs(baskets, min_orders):
    counts = Counter()
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(a, b)] += 1
    return {k: v for k, v in counts.items() if v >= min_orders}


@pytest.mark.parametrize("large_baskets", [1, 4])
def test_pair_counts_with_large_baskets(spark, large_baskets):
    # Made-up baskets: many small ones plus a few very large ones.
    rows = []
    baskets = defaultdict(set)
    order = 0
    for i in range(40):
        order += 1
        for p in (1, 2, 3, (i % 5) + 4):
            rows.append((order, p))
            baskets[order].add(p)
    for j in range(large_baskets):
        order += 1
        for p in list(range(1, 30)) + [2, 3]:
            rows.append((order, p))
            baskets[order].add(p)
    items = spark.createDataFrame(rows, "order_id bigint, product_id bigint").distinct()
    got = {(r[0], r[1]): r[2] for r in pair_counts(items, min_orders=3, block=5).collect()}
    assert got == _brute_pairs(baskets, 3)


def _baskets(root):
    rows = duck(root).sql(
        "SELECT DISTINCT order_id, product_id FROM order_lines_prior WHERE product_id IS NOT NULL").fetchall()
    baskets = defaultdict(set)
    for o, p in rows:
        baskets[o].add(p)
    return baskets


def test_frequent_itemsets_match_brute_force(spark, sf001):
    baskets = _baskets(sf001)
    need = math.ceil(0.01 * len(baskets))
    want = {}
    alive = {p for b in baskets.values() for p in b}
    size = 1
    while alive:
        counts = Counter()
        for b in baskets.values():
            for combo in itertools.combinations(sorted(b & alive), size):
                counts[combo] += 1
        frequent = {s: c for s, c in counts.items() if c >= need}
        want.update(frequent)
        alive = {p for s in frequent for p in s}
        size += 1
    got = {tuple(r[0]): (r[1], r[2]) for r in cp.frequent_itemsets_job(spark, sf001).collect()}
    assert got == {k: (len(k), v) for k, v in want.items()}


def _graph(root):
    pairs = duck(root).sql(cp.PRODUCT_PAIR_COUNTS_SQL).fetchall()
    return pairs


def test_components_match_union_find(spark, sf001):
    pairs = _graph(sf001)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {n: (min(m), len(m)) for m in members.values() for n in m}
    got = {r[0]: (r[1], r[2]) for r in cp.product_copurchase_components_job(spark, sf001).collect()}
    assert got == want


def test_components_on_a_long_chain(spark):
    from cartlens.operators.graph import connected_components

    # Made-up path graph 1-2-...-40 plus a separate pair 100-101.
    edges = [(i, i + 1) for i in range(1, 40)] + [(101, 100)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r[0]: r[1] for r in connected_components(df).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}


def test_rank_solves_the_linear_system(spark, sf001):
    pairs = _graph(sf001)
    nodes = sorted({a for a, _, _ in pairs} | {b for _, b, _ in pairs})
    index = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, c in pairs:
        w[index[a], index[b]] = w[index[b], index[a]] = c
    p = w / w.sum(axis=0)
    d, n = 0.85, len(nodes)
    exact = np.linalg.solve(np.eye(n) - d * p, np.full(n, (1 - d) / n))
    got = {r[0]: r[1] for r in cp.product_rank_copurchase_job(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[k] - exact[index[k]]) / exact[index[k]] for k in nodes) < 1e-6


def test_itemsets_keep_baskets_emptied_by_pruning(spark):
    # Made-up baskets: 45 orders of product 3 alone, 55 orders of 8 and 9.
    rows = [(o, 3) for o in range(45)] + [(o, p) for o in range(45, 100) for p in (8, 9)]
    lines = spark.createDataFrame(rows, "order_id bigint, product_id bigint")
    got = {tuple(r[0]): r[2] for r in cp.frequent_itemsets(lines, min_support=0.5).collect()}
    assert got == {(8,): 55, (9,): 55, (8, 9): 55}


def test_pairs_are_formed_where_they_are_counted(spark, monkeypatch):
    monkeypatch.setattr("cartlens.operators.itemsets.TASK_ITEMS", 5)
    items = spark.createDataFrame([(o, p) for o in range(4) for p in range(o, 6)], "order_id long, product_id long")
    found = pair_counts(items, min_orders=2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(rarer" in plan and "hashpartitioning(product_a" not in plan
    assert {(r[0], r[1]): r[2] for r in found.collect()} == {(a, b): min(a, 3) + 1 for b in range(6) for a in range(1, b)}


def test_scores_of_a_long_chain_settle_in_few_rounds(spark):
    from cartlens.operators.graph import weighted_pagerank

    n, d = 40, 0.85
    edges = spark.createDataFrame([(i, i + 1, 1 + i % 3) for i in range(n - 1)], "src long, dst long, weight long")
    got = {r["node"]: r["score"] for r in weighted_pagerank(edges, max_rounds=40).collect()}
    weights = {(i, i + 1): 1 + i % 3 for i in range(n - 1)}
    weights |= {(b, a): w for (a, b), w in weights.items()}
    total = [sum(w for (a, _), w in weights.items() if a == i) for i in range(n)]
    for i in range(n):
        given = sum(got[a] * w / total[a] for (a, b), w in weights.items() if b == i)
        assert abs(got[i] - ((1 - d) / n + d * given)) < 1e-6 * got[i]


def test_more_basket_items_are_counted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("cartlens.operators.itemsets.TASK_ITEMS", 5)
    items = spark.createDataFrame([(o, p) for o in range(6) for p in range(5)], "order_id long, product_id long")
    found = pair_counts(items, min_orders=2)
    assert re.search(r"hashpartitioning\(rarer#\d+L?, 7\)", found._jdf.queryExecution().executedPlan().toString())
    assert [r[2] for r in found.collect()] == [6] * 10


def test_more_lines_are_gathered_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "TASK_LINES", 100)
    monkeypatch.setattr(cp, "TASK_LINES", 100)
    # Ids spread over tasks; every order has product 1, and every tenth product 2 as well.
    rows = [(o, p) for o in range(2000) for p in ([1, 2, 2] if o % 10 == 0 else [1, None])]
    lines = spark.createDataFrame(rows, "order_id long, product_id long")
    assert itemsets.baskets(lines).rdd.getNumPartitions() == 1 + len(rows) // 100
    got = {tuple(r[0]): r[2] for r in cp.frequent_itemsets(lines, min_support=0.1).collect()}
    assert got == {(1,): 2000, (2,): 200, (1, 2): 200}


def test_pair_counts_shuffle_the_lines_once(spark, monkeypatch):
    # Only two products are listed as common, and no table is small enough to be broadcast without being asked to.
    for name, value in (("COMMON_PRODUCTS", 2), ("TASK_ITEMS", 50), ("TASK_LINES", 50)):
        monkeypatch.setattr(itemsets, name, value)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Product 9 is in every order; there are repeated lines and lines without a product.
        rows = [(o, p) for o in range(30) for p in (9, o % 3, 3 + o % 5, 3 + o % 5, None, 100 + o)]
        found = cp.product_pair_counts(spark.createDataFrame(rows, "order_id long, product_id long"), min_orders=2)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert re.findall(r"Exchange hashpartitioning\((\w+)#", plan) == ["rarer", "order_id"]
        held = {o: {p for i, p in rows if i == o and p is not None} for o in range(30)}
        assert {(r[0], r[1]): r[2] for r in found.collect()} == _brute_pairs(held, 2)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rules_of_both_directions_come_from_one_count(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "TASK_ITEMS", 5)
    # Product 1 is in every order; there are repeated lines and lines without a product.
    rows = [(o, p) for o in range(12) for p in (1, 2 + o % 2, 2 + o % 2, None)]
    found = cp.association_rules(spark.createDataFrame(rows, "order_id long, product_id long"), min_orders=2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(rarer") == 1
    assert {tuple(r) for r in found.collect()} == {
        (1, 2, 6, 0.5, 0.5, 1.0), (2, 1, 6, 0.5, 1.0, 1.0), (1, 3, 6, 0.5, 0.5, 1.0), (3, 1, 6, 0.5, 1.0, 1.0)
    }
