import pytest

from cartlens.plans import validation as va
from cartlens.sources.tables import read_table
from tests.oracle import assert_same, spark_rows

CASES = {
    "orders_validated": (va.orders_validated_job, va.ORDERS_VALIDATED_SQL),
    "orders_quarantine": (va.orders_quarantine_job, va.ORDERS_QUARANTINE_SQL),
    "order_lines_validated": (va.order_lines_validated_job, va.ORDER_LINES_VALIDATED_SQL),
    "order_lines_quarantine": (va.order_lines_quarantine_job, va.ORDER_LINES_QUARANTINE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_validation_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(job(spark, root), root, sql)


def test_each_order_lands_in_exactly_one_table(spark, odd):
    orders = read_table(spark, odd, "grocery_orders")
    clean = {r[0] for r in va.orders_validated(orders).select("order_id").collect()}
    bad = {r[0] for r in va.orders_quarantine(orders).select("order_id").collect()}
    every = {r[0] for r in orders.select("order_id").distinct().collect()}
    assert clean.isdisjoint(bad) and clean | bad == every


def test_rerun_leaves_tables_unchanged(spark, odd, tmp_path):
    orders = read_table(spark, odd, "grocery_orders")
    out = str(tmp_path / "validated")
    clean, quarantine = va.write_validated_orders(orders, out)
    first = (sorted(spark_rows(spark.read.parquet(clean))), sorted(spark_rows(spark.read.parquet(quarantine))))
    va.write_validated_orders(orders, out)
    second = (sorted(spark_rows(spark.read.parquet(clean))), sorted(spark_rows(spark.read.parquet(quarantine))))
    assert first == second
