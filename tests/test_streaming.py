"""Streaming jobs: final results equal the batch answer, across restarts."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from cartlens.streaming import jobs
from cartlens.streaming.sinks import read_keyed_updates
from tests.oracle import assert_same, duck, spark_rows

CASES = {
    "orders_stream_load": (jobs.orders_stream_load_job, jobs.ORDERS_STREAM_LOAD_SQL),
    "order_lines_stream_load": (jobs.order_lines_stream_load_job, jobs.ORDER_LINES_STREAM_LOAD_SQL),
    "stream_hourly_order_counts": (jobs.stream_hourly_order_counts_job, jobs.STREAM_HOURLY_ORDER_COUNTS_SQL),
    "stream_daily_active_customers": (jobs.stream_daily_active_customers_job, jobs.STREAM_DAILY_ACTIVE_CUSTOMERS_SQL),
    "stream_product_counts": (jobs.stream_product_counts_job, jobs.STREAM_PRODUCT_COUNTS_SQL),
    "stream_basket_sizes": (jobs.stream_basket_sizes_job, jobs.STREAM_BASKET_SIZES_SQL),
    "stream_lines_with_orders": (jobs.stream_lines_with_orders_job, jobs.STREAM_LINES_WITH_ORDERS_SQL),
    "stream_closed_hourly_counts": (jobs.stream_closed_hourly_counts_job, jobs.STREAM_CLOSED_HOURLY_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_results_match_batch_sql(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)


def _split(src, folder, parts):
    """Write the rows of one Parquet file as ``parts`` files, in stored order."""
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def _land(names, landing):
    os.makedirs(landing, exist_ok=True)
    for n in names:
        shutil.copy(n, os.path.join(landing, os.path.basename(n)))


def test_orders_load_survives_restarts(spark, odd, tmp_path):
    staged = _split(f"{odd}/grocery_orders.parquet", str(tmp_path / "staged"), 6)
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    _land(staged[:2], landing)
    jobs.load_orders(spark, landing, table, ckpt, max_files_per_trigger=1)
    _land(staged[2:5], landing)
    jobs.load_orders(spark, landing, table, ckpt, max_files_per_trigger=2)
    jobs.load_orders(spark, landing, table, ckpt)
    _land(staged[5:], landing)
    jobs.load_orders(spark, landing, table, ckpt, max_files_per_trigger=1)
    assert_same(spark.read.parquet(table), odd, jobs.ORDERS_STREAM_LOAD_SQL)


def test_lines_load_survives_restarts(spark, odd, tmp_path):
    staged = _split(f"{odd}/order_lines_prior.parquet", str(tmp_path / "staged"), 5)
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    _land(staged[:3], landing)
    jobs.load_lines(spark, landing, table, ckpt, max_files_per_trigger=2)
    jobs.load_lines(spark, landing, table, ckpt)
    _land(staged[3:], landing)
    jobs.load_lines(spark, landing, table, ckpt, max_files_per_trigger=1)
    assert_same(spark.read.parquet(table), odd, jobs.ORDER_LINES_STREAM_LOAD_SQL)


def test_running_counts_survive_restarts(spark, odd, tmp_path):
    staged = _split(f"{odd}/order_lines_prior.parquet", str(tmp_path / "staged"), 4)
    landing, updates, ckpt = str(tmp_path / "landing"), str(tmp_path / "updates"), str(tmp_path / "ckpt")
    _land(staged[:1], landing)
    jobs.run_running_aggregate(spark, landing, jobs.basket_size_counts, updates, ckpt, 1)
    _land(staged[1:], landing)
    jobs.run_running_aggregate(spark, landing, jobs.basket_size_counts, updates, ckpt, 1)
    jobs.run_running_aggregate(spark, landing, jobs.basket_size_counts, updates, ckpt, 1)
    got = read_keyed_updates(spark, updates, ["order_id"], ["basket_size"])
    assert_same(got, odd, jobs.STREAM_BASKET_SIZES_SQL)


def test_replayed_batch_replaces_its_own_output(spark, odd, tmp_path):
    from cartlens.streaming.sinks import keyed_update_sink

    sink = keyed_update_sink(str(tmp_path / "updates"))
    # Made-up keyed rows; batch 1 is delivered twice, as after a failed commit.
    batch = spark.createDataFrame([(1, 5), (2, 7)], "k bigint, v bigint")
    sink(batch, 0)
    sink(spark.createDataFrame([(1, 6)], "k bigint, v bigint"), 1)
    sink(spark.createDataFrame([(1, 6)], "k bigint, v bigint"), 1)
    got = sorted(spark_rows(read_keyed_updates(spark, str(tmp_path / "updates"), ["k"], ["v"])))
    assert got == [(1, 6), (2, 7)]


def test_snapshot_then_more_batches_gives_current_values(spark, odd, tmp_path):
    from cartlens.streaming.sinks import compact_keyed_updates

    staged = _split(f"{odd}/order_lines_prior.parquet", str(tmp_path / "staged"), 4)
    landing, updates, ckpt = str(tmp_path / "landing"), str(tmp_path / "updates"), str(tmp_path / "ckpt")
    _land(staged[:2], landing)
    jobs.run_running_aggregate(spark, landing, jobs.product_line_counts, updates, ckpt, 1)
    assert compact_keyed_updates(spark, updates, ["product_id"], ["total_lines"]) >= 0
    _land(staged[2:], landing)
    jobs.run_running_aggregate(spark, landing, jobs.product_line_counts, updates, ckpt, 1)
    got = read_keyed_updates(spark, updates, ["product_id"], ["total_lines"])
    assert_same(got, odd, jobs.STREAM_PRODUCT_COUNTS_SQL)


def test_watermarked_counts_never_exceed_exact(spark, odd):
    exact = dict(duck(odd).sql(jobs.STREAM_HOURLY_ORDER_COUNTS_SQL).fetchall())
    exact = {k.replace(tzinfo=None): v for k, v in exact.items()}
    got = spark_rows(jobs.stream_watermarked_hourly_counts_job(spark, odd))
    assert got
    for start, end, count in got:
        assert (end - start).total_seconds() == 3600
        assert 0 < count <= exact[start]


def test_continuous_run_picks_up_files_as_they_land(spark, odd, tmp_path):
    staged = _split(f"{odd}/order_lines_prior.parquet", str(tmp_path / "staged"), 3)
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    _land(staged[:1], landing)
    query = jobs.load_lines(spark, landing, table, ckpt, every="1 second")
    try:
        query.processAllAvailable()
        _land(staged[1:], landing)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same(spark.read.parquet(table), odd, jobs.ORDER_LINES_STREAM_LOAD_SQL)


def test_lines_and_orders_join_whichever_comes_first(spark, odd, tmp_path):
    lines = _split(f"{odd}/order_lines_prior.parquet", str(tmp_path / "lines"), 4)
    orders = _split(f"{odd}/grocery_orders.parquet", str(tmp_path / "orders"), 4)
    landing = [str(tmp_path / "landing" / kind) for kind in ("lines", "orders")]
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    # The first lines come before their orders, the last ones after; the job stops after every step.
    for some_lines, some_orders in ((lines[:2], orders[3:]), (lines[2:3], orders[1:3]), ([], orders[:1]), (lines[3:], []), ([], [])):
        _land(some_lines, landing[0])
        _land(some_orders, landing[1])
        jobs.load_lines_with_orders(spark, *landing, table, ckpt, max_files_per_trigger=1)
    assert_same(spark.read.parquet(table), odd, jobs.STREAM_LINES_WITH_ORDERS_SQL)


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 1, 0, 2)])
def test_closed_hours_do_not_depend_on_the_order_of_files(spark, odd, tmp_path, order):
    staged = _split(f"{odd}/grocery_orders.parquet", str(tmp_path / "staged"), 4)
    landing, updates, table, ckpt = (str(tmp_path / n) for n in ("landing", "updates", "table", "ckpt"))
    for some in ([staged[k] for k in order[:1]], [staged[k] for k in order[1:]], []):
        _land(some, landing)
        jobs.run_running_aggregate(spark, landing, jobs.on_time_hourly_counts, updates, ckpt, 1)
        jobs.deliver_closed_hours(spark, updates, table)
    assert_same(jobs.read_closed_hours(spark, table), odd, jobs.STREAM_CLOSED_HOURLY_COUNTS_SQL)
    if order == (0, 1, 2, 3):
        delivered = spark.read.parquet(table)
        assert delivered.select("delivery").distinct().count() == 2


def test_joined_lines_are_stored_not_held_and_a_repeated_batch_adds_none(spark, odd, tmp_path):
    lines = _split(f"{odd}/order_lines_prior.parquet", str(tmp_path / "lines"), 2)
    landing = [str(tmp_path / "landing"), f"{odd}/grocery_orders.parquet"]
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    for some in ([lines[0]], [lines[1]]):
        _land(some, landing[0])
        jobs.load_lines_with_orders(spark, *landing, table, ckpt)
    assert not [folder for folder, _, _ in os.walk(ckpt) if os.path.basename(folder) == "state"]
    # As if the job had stopped between storing its last batch and recording that it had.
    commits = os.path.join(ckpt, "arrivals", "commits")
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(commits, name))
    jobs.load_lines_with_orders(spark, *landing, table, ckpt)
    assert_same(spark.read.parquet(table), odd, jobs.STREAM_LINES_WITH_ORDERS_SQL)
