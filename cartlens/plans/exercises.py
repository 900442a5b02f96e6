"""The ten order-analysis exercises: totals, rankings, labels and basket sizes.

Rankings break ties on their group keys (ascending, nulls last) so that the
rows at the cut are always the same.  Counts over the large line table are
taken *before* joining it to anything: per product for department and product
rankings, per order for customer rankings, so the joins see one row per
product or order instead of one per line, and a product on a tenth of all
lines is a single pre-aggregated row rather than a skewed join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.expressions import ratio
from cartlens.operators.basic import label_flag, preview, range_label, top_k
from cartlens.sources.tables import read_table

# Basket-size classes: below 5 is small, 5 to 14 medium, 15 and more large.
BASKET_BOUNDS = (5, 15)
BASKET_LABELS = ("small", "medium", "large")

OVERVIEW_COLUMNS = (
    "total_users",
    "total_orders",
    "total_products",
    "total_aisles",
    "total_departments",
)


def dataset_overview(
    orders: DataFrame, products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """One row of distinct counts; each table is counted on its own, never joined.

    The five one-row aggregates are stacked and folded into one row with
    conditional aggregation, so there is no cross join and the row exists even
    when every table is empty.
    """
    parts = [
        orders.agg(F.count_distinct("user_id").alias("value")).withColumn("metric", F.lit("total_users")),
        orders.agg(F.count_distinct("order_id").alias("value")).withColumn("metric", F.lit("total_orders")),
        products.agg(F.count_distinct("product_id").alias("value")).withColumn("metric", F.lit("total_products")),
        aisles.agg(F.count_distinct("aisle_id").alias("value")).withColumn("metric", F.lit("total_aisles")),
        departments.agg(F.count_distinct("department_id").alias("value")).withColumn(
            "metric", F.lit("total_departments")
        ),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.agg(
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in OVERVIEW_COLUMNS]
    )


DATASET_OVERVIEW_SQL = """
SELECT
  (SELECT count(DISTINCT user_id) FROM grocery_orders) AS total_users,
  (SELECT count(DISTINCT order_id) FROM grocery_orders) AS total_orders,
  (SELECT count(DISTINCT product_id) FROM products) AS total_products,
  (SELECT count(DISTINCT aisle_id) FROM aisles) AS total_aisles,
  (SELECT count(DISTINCT department_id) FROM departments) AS total_departments
"""


def top_aisles(
    products: DataFrame, aisles: DataFrame, departments: DataFrame, k: int = 20
) -> DataFrame:
    """Aisles with the most listed catalog products, per aisle and department name."""
    joined = (
        products.select("aisle_id", "department_id")
        .join(aisles, "aisle_id", "inner")
        .join(departments, "department_id", "inner")
    )
    counted = joined.groupBy("aisle_id", "aisle", "department").agg(
        F.count(F.lit(1)).alias("total_products")
    )
    return top_k(counted, "total_products", k, ("aisle_id", "aisle", "department"))


TOP_AISLES_SQL = """
SELECT p.aisle_id, a.aisle, d.department, count(*) AS total_products
FROM products p
JOIN aisles a ON p.aisle_id = a.aisle_id
JOIN departments d ON p.department_id = d.department_id
GROUP BY p.aisle_id, a.aisle, d.department
ORDER BY total_products DESC, aisle_id ASC NULLS LAST, aisle ASC NULLS LAST,
         department ASC NULLS LAST
LIMIT 20
"""


def top_products(
    orders: DataFrame, lines: DataFrame, products: DataFrame, k: int = 20
) -> DataFrame:
    """Products on the most prior lines whose order exists.

    A re-sent order row doubles its lines, so each order carries its number of
    stored copies into the line join; lines are then summed per product before
    the product names are attached.
    """
    copies = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_product = (
        lines.where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .join(copies, "order_id", "inner")
        .groupBy("product_id")
        .agg(F.sum("copies").alias("total_purchased"))
    )
    named = per_product.join(products.select("product_id", "product_name"), "product_id", "inner")
    return top_k(
        named.select("product_id", "product_name", "total_purchased"),
        "total_purchased",
        k,
        ("product_id",),
    )


TOP_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, count(*) AS total_purchased
FROM order_lines_prior l
JOIN grocery_orders o ON l.order_id = o.order_id
JOIN products p ON l.product_id = p.product_id
GROUP BY p.product_id, p.product_name
ORDER BY total_purchased DESC, product_id ASC
LIMIT 20
"""


def avg_orders_per_user(orders: DataFrame) -> DataFrame:
    """Distinct orders over distinct customers; null when there are no customers."""
    return orders.agg(
        ratio(F.count_distinct("order_id"), F.count_distinct("user_id")).alias("avg_orders_per_user")
    )


AVG_ORDERS_PER_USER_SQL = """
SELECT CAST(count(DISTINCT order_id) AS DOUBLE) / NULLIF(count(DISTINCT user_id), 0)
       AS avg_orders_per_user
FROM grocery_orders
"""


def peak_order_hours(orders: DataFrame, k: int = 3) -> DataFrame:
    """Hours of day with the most order rows (copies count again)."""
    counted = orders.groupBy("order_hour_of_day").agg(F.count("order_id").alias("total_order"))
    return top_k(counted, "total_order", k, ("order_hour_of_day",))


PEAK_ORDER_HOURS_SQL = """
SELECT order_hour_of_day, count(order_id) AS total_order
FROM grocery_orders
GROUP BY order_hour_of_day
ORDER BY total_order DESC, order_hour_of_day ASC NULLS LAST
LIMIT 3
"""


def top_users(orders: DataFrame, lines: DataFrame, k: int = 20) -> DataFrame:
    """Customers with the most distinct orders that have prior lines.

    Lines are first counted per order, so the order join sees one row per
    basket; every stored copy of an order row still adds its basket again.
    """
    baskets = lines.groupBy("order_id").agg(F.count("product_id").alias("lines"))
    joined = orders.select("order_id", "user_id").join(baskets, "order_id", "inner")
    counted = joined.groupBy("user_id").agg(
        F.sum("lines").alias("total_products"),
        F.count_distinct("order_id").alias("total_orders"),
    )
    return top_k(counted, "total_orders", k, ("user_id",))


TOP_USERS_SQL = """
SELECT o.user_id, count(l.product_id) AS total_products,
       count(DISTINCT o.order_id) AS total_orders
FROM grocery_orders o
JOIN order_lines_prior l ON o.order_id = l.order_id
GROUP BY o.user_id
ORDER BY total_orders DESC, user_id ASC NULLS LAST
LIMIT 20
"""


def top_departments(
    lines: DataFrame, products: DataFrame, departments: DataFrame, k: int = 10
) -> DataFrame:
    """Departments with the most prior lines sold, counted per product first."""
    per_product = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    joined = per_product.join(
        products.select("product_id", "department_id"), "product_id", "inner"
    ).join(departments, "department_id", "inner")
    counted = joined.groupBy("department_id", "department").agg(F.sum("lines").alias("total_sold"))
    return top_k(counted, "total_sold", k, ("department_id",))


TOP_DEPARTMENTS_SQL = """
SELECT d.department_id, d.department, count(*) AS total_sold
FROM order_lines_prior l
JOIN products p ON l.product_id = p.product_id
JOIN departments d ON p.department_id = d.department_id
GROUP BY d.department_id, d.department
ORDER BY total_sold DESC, department_id ASC
LIMIT 10
"""


def reorder_labels(lines: DataFrame) -> DataFrame:
    """Every line with 'repeat' where the stored flag is 1, else 'first_time'."""
    labelled = label_flag(lines, "reordered", 1, "repeat", "first_time", "reorder_flag_text")
    return labelled.select("order_id", "product_id", "reordered", "reorder_flag_text")


REORDER_LABELS_SQL = """
SELECT order_id, product_id, reordered,
       CASE WHEN reordered = 1 THEN 'repeat' ELSE 'first_time' END AS reorder_flag_text
FROM order_lines_prior
"""


def reorder_labels_preview(lines: DataFrame, n: int = 15) -> DataFrame:
    """A deterministic n-row preview of the labelled lines, ordered by every column."""
    return preview(
        reorder_labels(lines), n, ("order_id", "product_id", "reordered", "reorder_flag_text")
    )


REORDER_LABELS_PREVIEW_SQL = """
SELECT order_id, product_id, reordered,
       CASE WHEN reordered = 1 THEN 'repeat' ELSE 'first_time' END AS reorder_flag_text
FROM order_lines_prior
ORDER BY order_id ASC NULLS LAST, product_id ASC NULLS LAST, reordered ASC NULLS LAST,
         reorder_flag_text ASC NULLS LAST
LIMIT 15
"""


def basket_sizes(lines: DataFrame) -> DataFrame:
    """Lines with a product per order that has lines (copies count each time)."""
    return lines.groupBy("order_id").agg(F.count("product_id").alias("basket_size"))


BASKET_SIZES_SQL = """
SELECT order_id, count(product_id) AS basket_size
FROM order_lines_prior
GROUP BY order_id
"""


def basket_size_levels(
    lines: DataFrame,
    bounds: Sequence[int] = BASKET_BOUNDS,
    labels: Sequence[str] = BASKET_LABELS,
) -> DataFrame:
    """Each order's basket size and its class (sizes on a bound go up)."""
    sizes = basket_sizes(lines)
    return sizes.withColumn("basket_size_level", range_label(F.col("basket_size"), bounds, labels))


BASKET_SIZE_LEVELS_SQL = """
SELECT order_id, count(product_id) AS basket_size,
       CASE WHEN count(product_id) < 5 THEN 'small'
            WHEN count(product_id) < 15 THEN 'medium'
            ELSE 'large' END AS basket_size_level
FROM order_lines_prior
GROUP BY order_id
"""


# --- runners: read the tables under ``root`` and return the lazy result ------


def dataset_overview_job(spark: SparkSession, root: str) -> DataFrame:
    """One row of distinct counts; each table is counted on its own, never joined."""
    return dataset_overview(
        read_table(spark, root, "grocery_orders"),
        read_table(spark, root, "products"),
        read_table(spark, root, "aisles"),
        read_table(spark, root, "departments"),
    )


def top_aisles_job(spark: SparkSession, root: str) -> DataFrame:
    """Aisles with the most listed catalog products, per aisle and department name."""
    return top_aisles(
        read_table(spark, root, "products"),
        read_table(spark, root, "aisles"),
        read_table(spark, root, "departments"),
    )


def top_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Products on the most prior lines whose order exists."""
    return top_products(
        read_table(spark, root, "grocery_orders"),
        read_table(spark, root, "order_lines_prior"),
        read_table(spark, root, "products"),
    )


def avg_orders_per_user_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders over distinct customers; null when there are no customers."""
    return avg_orders_per_user(read_table(spark, root, "grocery_orders"))


def peak_order_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Hours of day with the most order rows (copies count again)."""
    return peak_order_hours(read_table(spark, root, "grocery_orders"))


def top_users_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers with the most distinct orders that have prior lines."""
    return top_users(
        read_table(spark, root, "grocery_orders"), read_table(spark, root, "order_lines_prior")
    )


def top_departments_job(spark: SparkSession, root: str) -> DataFrame:
    """Departments with the most prior lines sold, counted per product first."""
    return top_departments(
        read_table(spark, root, "order_lines_prior"),
        read_table(spark, root, "products"),
        read_table(spark, root, "departments"),
    )


def reorder_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """Every line with 'repeat' where the stored flag is 1, else 'first_time'."""
    return reorder_labels(read_table(spark, root, "order_lines_prior"))


def reorder_labels_preview_job(spark: SparkSession, root: str) -> DataFrame:
    """A deterministic n-row preview of the labelled lines, ordered by every column."""
    return reorder_labels_preview(read_table(spark, root, "order_lines_prior"))


def basket_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines with a product per order that has lines (copies count each time)."""
    return basket_sizes(read_table(spark, root, "order_lines_prior"))


def basket_size_levels_job(spark: SparkSession, root: str) -> DataFrame:
    """Each order's basket size and its class (sizes on a bound go up)."""
    return basket_size_levels(read_table(spark, root, "order_lines_prior"))
