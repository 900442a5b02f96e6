"""The building blocks run on their own over the order tables.

Each runner applies one operator from ``cartlens.operators`` to the tables as
the exercises use it, so every block can be checked and timed by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import basic, joins
from cartlens.plans.exercises import basket_sizes, reorder_labels
from cartlens.plans.profiling import row_counts
from cartlens.sources.tables import ORDER_TABLES, load_dataset, read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def project_job(spark: SparkSession, root: str) -> DataFrame:
    """Order and product of every prior line, duplicates kept."""
    return basic.project(_t(spark, root, "order_lines_prior"), ["order_id", "product_id"])


PROJECT_SQL = "SELECT order_id, product_id FROM order_lines_prior"


def label_flag_job(spark: SparkSession, root: str) -> DataFrame:
    """Each product labelled by whether it sits in department 4."""
    return basic.label_flag(_t(spark, root, "products"), "department_id", 4, "yes", "no", "in_department_4")


LABEL_FLAG_SQL = """
SELECT *, CASE WHEN department_id = 4 THEN 'yes' ELSE 'no' END AS in_department_4 FROM products
"""


def label_ranges_job(spark: SparkSession, root: str) -> DataFrame:
    """Basket sizes classed with bounds 3 and 7."""
    return basic.label_ranges(
        basket_sizes(_t(spark, root, "order_lines_prior")), "basket_size", (3, 7),
        ("small", "medium", "large"), "basket_size_level",
    )


LABEL_RANGES_SQL = """
SELECT order_id, count(product_id) AS basket_size,
       CASE WHEN count(product_id) < 3 THEN 'small' WHEN count(product_id) < 7 THEN 'medium'
            ELSE 'large' END AS basket_size_level
FROM order_lines_prior GROUP BY order_id
"""


def distinct_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers of the orders table."""
    return basic.distinct_count(_t(spark, root, "grocery_orders"), "user_id", "total_users")


DISTINCT_COUNT_SQL = "SELECT count(DISTINCT user_id) AS total_users FROM grocery_orders"


def grouped_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Order rows per hour of day."""
    return basic.grouped_count(_t(spark, root, "grocery_orders"), ["order_hour_of_day"], "order_id", "total_order")


GROUPED_COUNT_SQL = """
SELECT order_hour_of_day, count(order_id) AS total_order FROM grocery_orders GROUP BY order_hour_of_day
"""


def grouped_count_distinct_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines and distinct orders per customer over orders joined to their prior lines."""
    joined = joins.order_lines(_t(spark, root, "grocery_orders"), _t(spark, root, "order_lines_prior"))
    return basic.grouped_count_distinct(
        joined, ["user_id"], "product_id", "order_id", ["total_products", "total_orders"]
    )


GROUPED_COUNT_DISTINCT_SQL = """
SELECT o.user_id, count(l.product_id) AS total_products, count(DISTINCT o.order_id) AS total_orders
FROM grocery_orders o JOIN order_lines_prior l ON o.order_id = l.order_id GROUP BY o.user_id
"""


def top_k_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest baskets, ties broken by order id."""
    return basic.top_k(basket_sizes(_t(spark, root, "order_lines_prior")), "basket_size", 10, ["order_id"])


TOP_K_SQL = """
SELECT order_id, count(product_id) AS basket_size FROM order_lines_prior GROUP BY order_id
ORDER BY basket_size DESC, order_id ASC NULLS LAST LIMIT 10
"""


def preview_job(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen labelled lines, ordered by every column."""
    return basic.preview(
        reorder_labels(_t(spark, root, "order_lines_prior")), 15,
        ["order_id", "product_id", "reordered", "reorder_flag_text"],
    )


def product_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return joins.product_catalog(_t(spark, root, "products"), _t(spark, root, "aisles"), _t(spark, root, "departments"))


PRODUCT_CATALOG_SQL = """
SELECT p.product_id, p.product_name, p.aisle_id, a.aisle, p.department_id, d.department
FROM products p JOIN aisles a ON p.aisle_id = a.aisle_id
JOIN departments d ON p.department_id = d.department_id
"""


def order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return joins.order_lines(_t(spark, root, "grocery_orders"), _t(spark, root, "order_lines_prior"))


ORDER_LINES_SQL = """
SELECT o.order_id, o.user_id, o.eval_set, o.order_number, o.order_dow, o.order_hour_of_day,
       o.days_since_prior_order, o.placed_at, o.received_at, l.product_id, l.add_to_cart_order, l.reordered
FROM grocery_orders o JOIN order_lines_prior l ON o.order_id = l.order_id
"""


def purchased_products_job(spark: SparkSession, root: str) -> DataFrame:
    return joins.purchased_products(
        _t(spark, root, "grocery_orders"), _t(spark, root, "order_lines_prior"), _t(spark, root, "products")
    )


PURCHASED_PRODUCTS_SQL = """
SELECT l.product_id, o.order_id, o.user_id, o.eval_set, o.order_number, o.order_dow, o.order_hour_of_day,
       o.days_since_prior_order, o.placed_at, o.received_at, l.add_to_cart_order, l.reordered,
       p.product_name, p.aisle_id, p.department_id
FROM grocery_orders o JOIN order_lines_prior l ON o.order_id = l.order_id
JOIN products p ON l.product_id = p.product_id
"""


def department_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return joins.department_lines(
        _t(spark, root, "order_lines_prior"), _t(spark, root, "products"), _t(spark, root, "departments")
    )


DEPARTMENT_LINES_SQL = """
SELECT p.department_id, l.product_id, l.order_id, l.add_to_cart_order, l.reordered,
       p.product_name, p.aisle_id, d.department
FROM order_lines_prior l JOIN products p ON l.product_id = p.product_id
JOIN departments d ON p.department_id = d.department_id
"""


def load_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the order tables from one folder (train lines optional); their row counts."""
    return row_counts(load_dataset(spark, root, ORDER_TABLES))


LOAD_DATASET_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in ORDER_TABLES
)


def order_lines_enriched_job(spark: SparkSession, root: str) -> DataFrame:
    """Denormalised prior lines: order, customer, time and catalog fields on every line."""
    return joins.enriched_lines(
        _t(spark, root, "order_lines_prior"),
        _t(spark, root, "grocery_orders"),
        _t(spark, root, "products"),
        _t(spark, root, "aisles"),
        _t(spark, root, "departments"),
    )


ORDER_LINES_ENRICHED_SQL = """
SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, o.user_id, o.order_number, o.order_dow,
       o.order_hour_of_day, o.placed_at, p.product_name, p.aisle_id, a.aisle, p.department_id, d.department
FROM order_lines_prior l
LEFT JOIN (SELECT DISTINCT * FROM grocery_orders) o ON l.order_id = o.order_id
LEFT JOIN products p ON l.product_id = p.product_id
LEFT JOIN (SELECT DISTINCT aisle_id, aisle FROM aisles) a ON p.aisle_id = a.aisle_id
LEFT JOIN (SELECT DISTINCT department_id, department FROM departments) d ON p.department_id = d.department_id
"""
