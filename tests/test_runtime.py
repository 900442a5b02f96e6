import os

import pytest

from cartlens.runtime import cut_lineage, fresh_dir, passing_tables, work_root
from cartlens.sources.tables import optional_table
from cartlens.streaming.jobs import exact_pattern


def test_work_files_live_under_the_checkpoint_folder(spark):
    root = work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(10).selectExpr("id", "id * 2 AS twice")
    assert sorted(tuple(r) for r in cut_lineage(df).collect()) == [(i, 2 * i) for i in range(10)]


def test_passing_tables_go_when_their_block_ends(spark):
    paths = lambda df: [f.removeprefix("file://") for f in df.inputFiles()]
    before = cut_lineage(spark.range(3))
    with pytest.raises(ValueError), passing_tables(spark):
        inner = paths(cut_lineage(spark.range(3)))
        assert inner and all(map(os.path.exists, inner))
        raise ValueError
    after = cut_lineage(spark.range(3))
    assert not any(map(os.path.exists, inner))
    assert before.count() == after.count() == 3


def test_exact_pattern_matches_only_the_given_name():
    assert exact_pattern("/data/orders.parquet") == "/data/orders.parque[t]"
    assert exact_pattern("/data/orders.parquet/") == "/data/orders.parque[t]"


def test_optional_table_is_none_when_missing(spark, tmp_path, sf0001):
    assert optional_table(spark, str(tmp_path), "order_lines_train") is None
    assert optional_table(spark, sf0001, "order_lines_train") is not None


def test_cut_lineage_leaves_no_shuffle_files(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    spark._jvm.System.gc()
    known = tracker.shuffleStatuses().size()
    kept = [cut_lineage(spark.range(100).groupBy("id").count()) for _ in range(3)]
    assert tracker.shuffleStatuses().size() <= known
    assert [k.count() for k in kept] == [100] * 3 and spark.conf.get(name) == before
