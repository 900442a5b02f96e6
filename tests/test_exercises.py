import pytest

from cartlens.plans import exercises as ex
from tests.oracle import assert_same

RANKED = {
    "top_aisles": (ex.top_aisles_job, ex.TOP_AISLES_SQL),
    "top_products": (ex.top_products_job, ex.TOP_PRODUCTS_SQL),
    "peak_order_hours": (ex.peak_order_hours_job, ex.PEAK_ORDER_HOURS_SQL),
    "top_users": (ex.top_users_job, ex.TOP_USERS_SQL),
    "top_departments": (ex.top_departments_job, ex.TOP_DEPARTMENTS_SQL),
    "reorder_labels_preview": (ex.reorder_labels_preview_job, ex.REORDER_LABELS_PREVIEW_SQL),
}
UNORDERED = {
    "dataset_overview": (ex.dataset_overview_job, ex.DATASET_OVERVIEW_SQL),
    "avg_orders_per_user": (ex.avg_orders_per_user_job, ex.AVG_ORDERS_PER_USER_SQL),
    "reorder_labels": (ex.reorder_labels_job, ex.REORDER_LABELS_SQL),
    "basket_sizes": (ex.basket_sizes_job, ex.BASKET_SIZES_SQL),
    "basket_size_levels": (ex.basket_size_levels_job, ex.BASKET_SIZE_LEVELS_SQL),
}


@pytest.mark.parametrize("name", sorted(RANKED))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rankings_match_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, sql = RANKED[name]
    assert_same(job(spark, root), root, sql, ordered=True)


@pytest.mark.parametrize("name", sorted(UNORDERED))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_results_match_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, sql = UNORDERED[name]
    assert_same(job(spark, root), root, sql)


def test_basket_sizes_sum_to_lines_with_a_product(spark, sf001):
    from pyspark.sql import functions as F

    from cartlens.sources.tables import read_table

    lines = read_table(spark, sf001, "order_lines_prior")
    total = ex.basket_sizes(lines).agg(F.sum("basket_size")).first()[0]
    assert total == lines.where(F.col("product_id").isNotNull()).count()
    assert ex.reorder_labels(lines).count() == lines.count()
