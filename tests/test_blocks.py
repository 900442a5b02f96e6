import pytest

from cartlens.operators import basic
from cartlens.plans import blocks as bl
from cartlens.plans import exercises as ex
from cartlens.plans import roundtrip as rt
from tests.oracle import assert_same, spark_rows

CASES = {
    "project": (bl.project_job, bl.PROJECT_SQL),
    "label_flag": (bl.label_flag_job, bl.LABEL_FLAG_SQL),
    "label_ranges": (bl.label_ranges_job, bl.LABEL_RANGES_SQL),
    "distinct_count": (bl.distinct_count_job, bl.DISTINCT_COUNT_SQL),
    "grouped_count": (bl.grouped_count_job, bl.GROUPED_COUNT_SQL),
    "grouped_count_distinct": (bl.grouped_count_distinct_job, bl.GROUPED_COUNT_DISTINCT_SQL),
    "product_catalog": (bl.product_catalog_job, bl.PRODUCT_CATALOG_SQL),
    "order_lines": (bl.order_lines_job, bl.ORDER_LINES_SQL),
    "purchased_products": (bl.purchased_products_job, bl.PURCHASED_PRODUCTS_SQL),
    "department_lines": (bl.department_lines_job, bl.DEPARTMENT_LINES_SQL),
    "load_dataset": (bl.load_dataset_job, bl.LOAD_DATASET_SQL),
    "csv_scan_quoted": (rt.csv_scan_quoted_job, rt.CSV_SCAN_QUOTED_SQL),
    "order_lines_enriched": (bl.order_lines_enriched_job, bl.ORDER_LINES_ENRICHED_SQL),
}
RANKED = {
    "top_k": (bl.top_k_job, bl.TOP_K_SQL),
    "preview": (bl.preview_job, ex.REORDER_LABELS_PREVIEW_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_blocks_match_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("name", sorted(RANKED))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ranked_blocks_match_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, sql = RANKED[name]
    assert_same(job(spark, root), root, sql, ordered=True)


def test_range_bounds_go_up_and_null_falls_last(spark):
    # Made-up sizes on and around the bounds, and a null.
    df = spark.createDataFrame([(0,), (4,), (5,), (14,), (15,), (None,)], "n int")
    got = spark_rows(basic.label_ranges(df, "n", (5, 15), ("small", "medium", "large"), "c"))
    assert got == [(0, "small"), (4, "small"), (5, "medium"), (14, "medium"), (15, "large"), (None, "large")]


def test_flag_labels_null_and_other_values_as_no(spark):
    # Made-up flags: 1, 0, an odd 2 and a null.
    df = spark.createDataFrame([(1,), (0,), (2,), (None,)], "r int")
    got = [r[1] for r in spark_rows(basic.label_flag(df, "r", 1, "repeat", "first_time", "t"))]
    assert got == ["repeat", "first_time", "first_time", "first_time"]


def test_top_k_is_a_prefix_of_top_k_plus_one(spark, sf001):
    from cartlens.sources.tables import read_table

    sizes = ex.basket_sizes(read_table(spark, sf001, "order_lines_prior"))
    ten = spark_rows(basic.top_k(sizes, "basket_size", 10, ["order_id"]))
    eleven = spark_rows(basic.top_k(sizes, "basket_size", 11, ["order_id"]))
    assert eleven[:10] == ten


def test_default_escape_scan_reads_doubled_quotes_differently(spark, tmp_path):
    from cartlens.sources.csv import csv_scan, csv_scan_quoted

    # Made-up catalog file with a doubled quote inside a quoted name.
    path = tmp_path / "p.csv"
    path.write_text(
        'product_id,product_name,aisle_id,department_id\n1,Banana,10,1\n4,"Pan 9"", steel",30,3\n7,No Dept,20,\n',
        encoding="utf-8",
    )
    quoted = spark_rows(csv_scan_quoted(spark, str(path)))
    assert quoted == [(1, "Banana", 10, 1), (4, 'Pan 9", steel', 30, 3), (7, "No Dept", 20, None)]
    plain = csv_scan(spark, str(path))
    assert dict(plain.dtypes)["aisle_id"] == "string"


def test_analytics_batch_writes_every_output(spark, sf0001):
    from cartlens.plans.batch import order_analytics_batch

    out = spark_rows(order_analytics_batch(spark, sf0001, str(spark.sparkContext.getCheckpointDir()) + "/batch-test"))
    names = {r[0]: r[2] for r in out}
    assert set(names) >= {"dataset_overview", "top_products", "reorder_labels", "basket_size_levels"}
    assert names["dataset_overview"] == 1 and names["top_products"] == 20
