"""The stored sales table equals SQL over everything delivered, however it was delivered."""

from pyspark.sql import functions as F

from cartlens.plans import mart
from cartlens.sources.tables import read_table
from tests.oracle import assert_same, spark_rows


def tables(spark, root):
    return [read_table(spark, root, name) for name in ("grocery_orders", "order_lines_prior", "products")]


def test_all_deliveries_give_the_table_of_one_query(spark, odd):
    assert_same(mart.daily_sales_mart_job(spark, odd), odd, mart.DAILY_SALES_SQL)


def test_splits_order_and_repeats_do_not_matter(spark, odd, tmp_path):
    orders, lines, products = tables(spark, odd)
    # Three deliveries cut at odd times, the latest first and one of them applied again.
    part = F.pmod(F.floor(F.unix_micros("received_at") / 40_000_000_000_000), F.lit(3))
    path = str(tmp_path / "mart")
    for number in (2, 0, 1, 0):
        mart.apply_delivery(path, f"part{number}", orders.where(part == number), lines, products)
    assert_same(mart.read_mart(spark, path), odd, mart.DAILY_SALES_SQL)


def test_late_orders_correct_stored_days(spark, tmp_path):
    at = lambda *rows: spark.createDataFrame(rows, "order_id long, placed string, received string").selectExpr(
        "order_id", "timestamp(placed) placed_at", "timestamp(received) received_at"
    )
    first = at((1, "2025-03-01 10:00:00", "2025-03-01 10:01:00"), (1, "2025-03-01 10:00:00", "2025-03-01 10:01:00"))
    late = at((2, "2025-03-01 09:00:00", "2025-04-20 00:00:00"), (3, "2025-04-19 09:00:00", "2025-04-20 00:00:00"))
    lines = spark.createDataFrame([(1, 7), (1, 7), (1, 8), (2, 7), (3, None), (9, 7)], "order_id long, product_id long")
    products = spark.createDataFrame([(7, 4)], "product_id long, department_id int")
    path = str(tmp_path / "mart")
    totals = lambda: {(str(r[0]), r[1]): (r[2], r[3]) for r in spark_rows(mart.read_mart(spark, path))}
    mart.apply_delivery(path, "march", first, lines, products)
    assert totals() == {("2025-03-01", 4): (1, 1), ("2025-03-01", None): (1, 1)}
    mart.apply_delivery(path, "april", late, lines, products)
    assert totals() == {("2025-03-01", 4): (2, 2), ("2025-03-01", None): (1, 1), ("2025-04-19", None): (1, 1)}


def test_each_delivery_gets_its_own_lines_only(spark, sf0001, tmp_path, monkeypatch):
    tables = [read_table(spark, sf0001, name) for name in ("grocery_orders", "order_lines_prior", "products")]
    seen = []
    monkeypatch.setattr(mart, "apply_delivery", lambda path, name, orders, lines, products: seen.append(lines.count()))
    mart.apply_history(str(tmp_path), *tables)
    known = tables[1].join(tables[0].select("order_id").distinct(), "order_id").count()
    assert len(seen) > 1 and sum(seen) == known
