import pytest

from cartlens.plans import customers as cu
from cartlens.plans import sales as sa
from cartlens.plans import timeline as tl
from tests.oracle import assert_same

CASES = {
    "aisle_sales": (sa.aisle_sales_job, sa.AISLE_SALES_SQL),
    "department_reorder_rate": (sa.department_reorder_rate_job, sa.DEPARTMENT_REORDER_RATE_SQL),
    "product_reorder_rate": (sa.product_reorder_rate_job, sa.PRODUCT_REORDER_RATE_SQL),
    "top_products_per_department": (sa.top_products_per_department_job, sa.TOP_PRODUCTS_PER_DEPARTMENT_SQL),
    "cart_position_reorder_rate": (sa.cart_position_reorder_rate_job, sa.CART_POSITION_REORDER_RATE_SQL),
    "department_aisle_rollup": (sa.department_aisle_rollup_job, sa.DEPARTMENT_AISLE_ROLLUP_SQL),
    "department_hour_cube": (sa.department_hour_cube_job, sa.DEPARTMENT_HOUR_CUBE_SQL),
    "user_department_pivot": (sa.user_department_pivot_job, sa.USER_DEPARTMENT_PIVOT_SQL),
    "basket_size_histogram": (sa.basket_size_histogram_job, sa.BASKET_SIZE_HISTOGRAM_SQL),
    "basket_level_share_by_hour": (sa.basket_level_share_by_hour_job, sa.BASKET_LEVEL_SHARE_BY_HOUR_SQL),
    "order_lines_enriched_counts": (sa.order_lines_enriched_counts_job, sa.ORDER_LINES_ENRICHED_COUNTS_SQL),
    "customer_cohort_retention": (tl.customer_cohort_retention_job, tl.CUSTOMER_COHORT_RETENTION_SQL),
    "user_order_stats": (cu.user_order_stats_job, cu.USER_ORDER_STATS_SQL),
    "customer_order_count_histogram": (cu.customer_order_count_histogram_job, cu.CUSTOMER_ORDER_COUNT_HISTOGRAM_SQL),
    "user_product_history": (cu.user_product_history_job, cu.USER_PRODUCT_HISTORY_SQL),
    "user_reorder_ratio": (cu.user_reorder_ratio_job, cu.USER_REORDER_RATIO_SQL),
    "new_products_in_last_order": (cu.new_products_in_last_order_job, cu.NEW_PRODUCTS_IN_LAST_ORDER_SQL),
    "order_gap_check": (cu.order_gap_check_job, cu.ORDER_GAP_CHECK_SQL),
    "order_sequence_gaps": (cu.order_sequence_gaps_job, cu.ORDER_SEQUENCE_GAPS_SQL),
    "true_repeat_purchases": (cu.true_repeat_purchases_job, cu.TRUE_REPEAT_PURCHASES_SQL),
    "reorder_flag_audit": (cu.reorder_flag_audit_job, cu.REORDER_FLAG_AUDIT_SQL),
    "order_hour_dow_counts": (tl.order_hour_dow_counts_job, tl.ORDER_HOUR_DOW_COUNTS_SQL),
    "days_since_prior_histogram": (tl.days_since_prior_histogram_job, tl.DAYS_SINCE_PRIOR_HISTOGRAM_SQL),
    "daily_order_counts": (tl.daily_order_counts_job, tl.DAILY_ORDER_COUNTS_SQL),
    "rolling_7day_orders": (tl.rolling_7day_orders_job, tl.ROLLING_7DAY_ORDERS_SQL),
    "late_arrivals": (tl.late_arrivals_job, tl.LATE_ARRIVALS_SQL),
}
RANKED = {
    "first_in_cart_products": (sa.first_in_cart_products_job, sa.FIRST_IN_CART_PRODUCTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_analytics_match_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("name", sorted(RANKED))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ranked_analytics_match_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, sql = RANKED[name]
    assert_same(job(spark, root), root, sql, ordered=True)


def test_grand_totals_without_lines(spark, sf0001):
    orders, lines, products = (
        spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("grocery_orders", "order_lines_prior", "products")
    )
    none = lines.limit(0)
    assert [tuple(r) for r in sa.department_aisle_rollup(none, products).collect()] == [("all", None, None, 0)]
    assert [tuple(r) for r in sa.department_hour_cube(orders, none, products).collect()] == [(None, None, True, True, 0)]
