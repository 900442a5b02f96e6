"""Sales by catalog level, reorder rates, cart positions, rollups and cubes.

Every analysis here counts lines per product (or per order and department)
*before* joining to the catalog: the line table shrinks to one row per group
on the map side, so the hot product that sits on a tenth of all lines is one
partial count per task, and the joins see catalog-sized inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.functions.expressions import count_if, is_repeat, ratio
from cartlens.plans.exercises import BASKET_BOUNDS, BASKET_LABELS, basket_sizes
from cartlens.operators.basic import range_label, top_k
from cartlens.sources.tables import read_table


def lines_per_product(lines: DataFrame) -> DataFrame:
    """(product_id, lines, repeat_lines) over lines with a product; copies count."""
    return (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines"), count_if(is_repeat()).alias("repeat_lines"))
    )


def aisle_sales(lines: DataFrame, products: DataFrame, aisles: DataFrame) -> DataFrame:
    """Prior lines sold per (aisle_id, aisle), through the catalog."""
    return (
        lines_per_product(lines)
        .join(products.select("product_id", "aisle_id"), "product_id", "inner")
        .join(aisles.distinct(), "aisle_id", "inner")
        .groupBy("aisle_id", "aisle")
        .agg(F.sum("lines").alias("total_sold"))
    )


AISLE_SALES_SQL = """
SELECT p.aisle_id, a.aisle, count(*) AS total_sold
FROM order_lines_prior l
JOIN products p ON l.product_id = p.product_id
JOIN (SELECT DISTINCT * FROM aisles) a ON p.aisle_id = a.aisle_id
GROUP BY p.aisle_id, a.aisle
"""


def department_reorder_rate(lines: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    """Share of repeat lines per department."""
    return (
        lines_per_product(lines)
        .join(products.select("product_id", "department_id"), "product_id", "inner")
        .join(departments, "department_id", "inner")
        .groupBy("department_id", "department")
        .agg(F.sum("lines").alias("total_lines"), F.sum("repeat_lines").alias("repeat_lines"))
        .withColumn("reorder_rate", ratio("repeat_lines", "total_lines"))
    )


DEPARTMENT_REORDER_RATE_SQL = """
SELECT d.department_id, d.department, count(*) AS total_lines,
       count(*) FILTER (WHERE l.reordered = 1) AS repeat_lines,
       (count(*) FILTER (WHERE l.reordered = 1))::DOUBLE / count(*) AS reorder_rate
FROM order_lines_prior l
JOIN products p ON l.product_id = p.product_id
JOIN departments d ON p.department_id = d.department_id
GROUP BY d.department_id, d.department
"""


def product_reorder_rate(lines: DataFrame) -> DataFrame:
    """Lines, repeat lines and their share per product on the lines."""
    return (
        lines_per_product(lines)
        .select(
            "product_id",
            F.col("lines").alias("total_lines"),
            "repeat_lines",
            ratio("repeat_lines", "lines").alias("reorder_rate"),
        )
    )


PRODUCT_REORDER_RATE_SQL = """
SELECT product_id, count(*) AS total_lines,
       count(*) FILTER (WHERE reordered = 1) AS repeat_lines,
       (count(*) FILTER (WHERE reordered = 1))::DOUBLE / count(*) AS reorder_rate
FROM order_lines_prior WHERE product_id IS NOT NULL
GROUP BY product_id
"""


def top_products_per_department(lines: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling products of each department (null is a department).

    The ranking window runs over one row per product, so a department's
    partition is bounded by the catalog, never by the number of lines.
    """
    per_product = lines_per_product(lines).join(
        products.select("product_id", "department_id"), "product_id", "inner"
    )
    ranked = per_product.withColumn(
        "sales_rank",
        F.row_number().over(
            Window.partitionBy("department_id").orderBy(F.col("lines").desc(), F.col("product_id").asc())
        ),
    )
    return ranked.where(F.col("sales_rank") <= k).select(
        "department_id", "sales_rank", "product_id", F.col("lines").alias("total_sold")
    )


TOP_PRODUCTS_PER_DEPARTMENT_SQL = """
SELECT department_id, sales_rank, product_id, total_sold FROM (
  SELECT p.department_id, l.product_id, count(*) AS total_sold,
         CAST(row_number() OVER (PARTITION BY p.department_id
                                 ORDER BY count(*) DESC, l.product_id) AS INTEGER) AS sales_rank
  FROM order_lines_prior l JOIN products p ON l.product_id = p.product_id
  GROUP BY p.department_id, l.product_id)
WHERE sales_rank <= 5
"""


def first_in_cart_products(lines: DataFrame, k: int = 20) -> DataFrame:
    """Products most often put first into the cart, with that share of their lines."""
    counted = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            count_if(F.col("add_to_cart_order") == 1).alias("first_count"),
            F.count(F.lit(1)).alias("total_lines"),
        )
        .withColumn("first_share", ratio("first_count", "total_lines"))
    )
    return top_k(counted, "first_count", k, ("product_id",))


FIRST_IN_CART_PRODUCTS_SQL = """
SELECT product_id, count(*) FILTER (WHERE add_to_cart_order = 1) AS first_count,
       count(*) AS total_lines,
       (count(*) FILTER (WHERE add_to_cart_order = 1))::DOUBLE / count(*) AS first_share
FROM order_lines_prior WHERE product_id IS NOT NULL
GROUP BY product_id
ORDER BY first_count DESC, product_id
LIMIT 20
"""


def cart_position_reorder_rate(lines: DataFrame) -> DataFrame:
    """Share of repeat lines at each cart position."""
    return (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("add_to_cart_order")
        .agg(F.count(F.lit(1)).alias("total_lines"), count_if(is_repeat()).alias("repeat_lines"))
        .withColumn("reorder_rate", ratio("repeat_lines", "total_lines"))
    )


CART_POSITION_REORDER_RATE_SQL = """
SELECT add_to_cart_order, count(*) AS total_lines,
       count(*) FILTER (WHERE reordered = 1) AS repeat_lines,
       (count(*) FILTER (WHERE reordered = 1))::DOUBLE / count(*) AS reorder_rate
FROM order_lines_prior WHERE product_id IS NOT NULL
GROUP BY add_to_cart_order
"""


def _with_zero_row(counts: DataFrame) -> DataFrame:
    """``counts`` and a row of 0 lines without keys, so that its grand total exists even without lines.

    All other groups have lines, so those of 0 lines are to be left out afterwards.
    """
    keys = [F.lit(None).cast(f.dataType).alias(f.name) for f in counts.schema if f.name != "lines"]
    return counts.unionByName(counts.sparkSession.range(1).select(*keys, F.lit(0).cast("bigint").alias("lines")))


def department_aisle_rollup(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines per (department, aisle) with department subtotals and a grand total, 0 without lines."""
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    joined = per_product.join(
        products.select("product_id", "department_id", "aisle_id"), "product_id", "inner"
    )
    counts = _with_zero_row(joined.select("department_id", "aisle_id", "lines"))
    rolled = counts.rollup("department_id", "aisle_id").agg(
        F.sum("lines").alias("total_lines"), F.grouping_id().alias("__g")
    ).where("total_lines > 0 or __g = 3")
    level = (
        F.when(F.col("__g") == 0, F.lit("aisle"))
        .when(F.col("__g") == 1, F.lit("department"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(
        level.alias("grouping_level"), "department_id", "aisle_id", F.col("total_lines").cast("bigint")
    )


DEPARTMENT_AISLE_ROLLUP_SQL = """
SELECT CASE grouping(p.department_id, p.aisle_id) WHEN 0 THEN 'aisle' WHEN 1 THEN 'department'
            ELSE 'all' END AS grouping_level,
       p.department_id, p.aisle_id, count(*) AS total_lines
FROM order_lines_prior l JOIN products p ON l.product_id = p.product_id
GROUP BY ROLLUP (p.department_id, p.aisle_id)
"""


def department_hour_cube(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines by department and hour of day, with every subtotal (the full cube).

    Lines are first reduced to counts per (order, department), so the join to
    the orders sees a few rows per basket instead of one per line.
    """
    per_order_department = (
        lines.join(products.select("product_id", "department_id"), "product_id", "inner")
        .groupBy("order_id", "department_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    order_hours = orders.dropDuplicates(["order_id"]).select("order_id", "order_hour_of_day")
    joined = per_order_department.join(order_hours, "order_id", "inner")
    counts = _with_zero_row(joined.select("department_id", "order_hour_of_day", "lines"))
    cubed = counts.cube("department_id", "order_hour_of_day").agg(
        F.sum("lines").cast("bigint").alias("total_lines"),
        F.grouping("department_id").alias("__gd"),
        F.grouping("order_hour_of_day").alias("__gh"),
    ).where("total_lines > 0 or __gd + __gh = 2")
    return cubed.select(
        "department_id",
        "order_hour_of_day",
        (F.col("__gd") == 1).alias("all_departments"),
        (F.col("__gh") == 1).alias("all_hours"),
        "total_lines",
    )


DEPARTMENT_HOUR_CUBE_SQL = """
SELECT p.department_id, o.order_hour_of_day,
       grouping(p.department_id) = 1 AS all_departments,
       grouping(o.order_hour_of_day) = 1 AS all_hours,
       count(*) AS total_lines
FROM order_lines_prior l
JOIN (SELECT DISTINCT * FROM grocery_orders) o ON l.order_id = o.order_id
JOIN products p ON l.product_id = p.product_id
GROUP BY CUBE (p.department_id, o.order_hour_of_day)
"""


def user_department_pivot(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer, a map from department to lines bought there, and their total.

    The map holds at most one entry per department, so it stays small however
    many lines a customer has; lines are summed per (order, department) before
    the order join.
    """
    per_order_department = (
        lines.join(
            products.select("product_id", "department_id").where(F.col("department_id").isNotNull()),
            "product_id",
            "inner",
        )
        .groupBy("order_id", "department_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    order_users = (
        orders.dropDuplicates(["order_id"]).where(F.col("user_id").isNotNull()).select("order_id", "user_id")
    )
    per_user_department = (
        per_order_department.join(order_users, "order_id", "inner")
        .groupBy("user_id", "department_id")
        .agg(F.sum("lines").alias("lines"))
    )
    return per_user_department.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("department_id", "lines"))).alias("department_lines"),
        F.sum("lines").cast("bigint").alias("total_lines"),
    )


USER_DEPARTMENT_PIVOT_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id FROM grocery_orders WHERE user_id IS NOT NULL),
ud AS (
  SELECT o.user_id, p.department_id, count(*) AS n
  FROM order_lines_prior l JOIN o ON l.order_id = o.order_id
  JOIN products p ON l.product_id = p.product_id
  WHERE p.department_id IS NOT NULL
  GROUP BY o.user_id, p.department_id)
SELECT user_id, map_from_entries(list((department_id, n))) AS department_lines, sum(n)::BIGINT AS total_lines
FROM ud GROUP BY user_id
"""


def order_lines_enriched_counts(
    lines: DataFrame, orders: DataFrame, products: DataFrame, departments: DataFrame
) -> DataFrame:
    """Lines per department and hour of day, with those whose order or product is unknown.

    An unknown or missing department or hour is a group of its own, so no line is lost.
    """
    hours = orders.dropDuplicates(["order_id"]).select("order_id", "order_hour_of_day", F.lit(True).alias("has_order"))
    filed = products.select("product_id", "department_id", F.lit(True).alias("has_product"))
    counts = (
        lines.join(hours, "order_id", "left")
        .join(filed, "product_id", "left")
        .groupBy("department_id", "order_hour_of_day")
        .agg(
            F.count(F.lit(1)).alias("total_lines"),
            count_if(F.col("has_order").isNull()).alias("unknown_order_lines"),
            count_if(F.col("has_product").isNull()).alias("unknown_product_lines"),
        )
    )
    return counts.join(departments.select("department_id", "department").distinct(), "department_id", "left").select(
        "department_id", "department", "order_hour_of_day", "total_lines", "unknown_order_lines", "unknown_product_lines"
    )


ORDER_LINES_ENRICHED_COUNTS_SQL = """
SELECT p.department_id, d.department, o.order_hour_of_day, count(*) AS total_lines,
       count(*) FILTER (WHERE o.order_id IS NULL) AS unknown_order_lines,
       count(*) FILTER (WHERE p.product_id IS NULL) AS unknown_product_lines
FROM order_lines_prior l
LEFT JOIN (SELECT DISTINCT * FROM grocery_orders) o ON l.order_id = o.order_id
LEFT JOIN products p ON l.product_id = p.product_id
LEFT JOIN departments d ON p.department_id = d.department_id
GROUP BY ALL
"""


def order_lines_enriched_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines per department and hour of day, unknown orders and products included."""
    names = ("order_lines_prior", "grocery_orders", "products", "departments")
    return order_lines_enriched_counts(*(read_table(spark, root, name) for name in names))


def basket_size_histogram(lines: DataFrame) -> DataFrame:
    """Number of orders per basket size."""
    return basket_sizes(lines).groupBy("basket_size").agg(F.count(F.lit(1)).alias("order_count"))


BASKET_SIZE_HISTOGRAM_SQL = """
SELECT basket_size, count(*) AS order_count
FROM (SELECT order_id, count(product_id) AS basket_size FROM order_lines_prior GROUP BY order_id)
GROUP BY basket_size
"""


def basket_level_share_by_hour(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """How each hour's orders with prior lines split into basket-size classes."""
    sized = basket_sizes(lines).join(
        orders.dropDuplicates(["order_id"]).select("order_id", "order_hour_of_day"), "order_id", "inner"
    )
    counted = sized.groupBy(
        "order_hour_of_day",
        range_label(F.col("basket_size"), BASKET_BOUNDS, BASKET_LABELS).alias("basket_size_level"),
    ).agg(F.count(F.lit(1)).alias("order_count"))
    # At most three rows per hour value reach this window.
    per_hour = F.sum("order_count").over(Window.partitionBy("order_hour_of_day"))
    return counted.withColumn("share", ratio(F.col("order_count"), per_hour))


BASKET_LEVEL_SHARE_BY_HOUR_SQL = """
WITH b AS (SELECT order_id, count(product_id) AS basket_size FROM order_lines_prior GROUP BY order_id),
o AS (SELECT DISTINCT order_id, order_hour_of_day FROM grocery_orders),
c AS (
  SELECT o.order_hour_of_day,
         CASE WHEN basket_size < 5 THEN 'small' WHEN basket_size < 15 THEN 'medium' ELSE 'large' END
           AS basket_size_level,
         count(*) AS order_count
  FROM b JOIN o ON b.order_id = o.order_id
  GROUP BY 1, 2)
SELECT *, order_count::DOUBLE / sum(order_count) OVER (PARTITION BY order_hour_of_day) AS share FROM c
"""


# --- runners ------------------------------------------------------------------


def aisle_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Prior lines sold per (aisle_id, aisle), through the catalog."""
    return aisle_sales(
        read_table(spark, root, "order_lines_prior"),
        read_table(spark, root, "products"),
        read_table(spark, root, "aisles"),
    )


def department_reorder_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of repeat lines per department."""
    return department_reorder_rate(
        read_table(spark, root, "order_lines_prior"),
        read_table(spark, root, "products"),
        read_table(spark, root, "departments"),
    )


def product_reorder_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines, repeat lines and their share per product on the lines."""
    return product_reorder_rate(read_table(spark, root, "order_lines_prior"))


def top_products_per_department_job(spark: SparkSession, root: str) -> DataFrame:
    """The k best-selling products of each department (null is a department)."""
    return top_products_per_department(
        read_table(spark, root, "order_lines_prior"), read_table(spark, root, "products")
    )


def first_in_cart_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Products most often put first into the cart, with that share of their lines."""
    return first_in_cart_products(read_table(spark, root, "order_lines_prior"))


def cart_position_reorder_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of repeat lines at each cart position."""
    return cart_position_reorder_rate(read_table(spark, root, "order_lines_prior"))


def department_aisle_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines per (department, aisle) with department subtotals and a grand total."""
    return department_aisle_rollup(
        read_table(spark, root, "order_lines_prior"), read_table(spark, root, "products")
    )


def department_hour_cube_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines by department and hour of day, with every subtotal (the full cube)."""
    return department_hour_cube(
        read_table(spark, root, "grocery_orders"),
        read_table(spark, root, "order_lines_prior"),
        read_table(spark, root, "products"),
    )


def user_department_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, a map from department to lines bought there, and their total."""
    return user_department_pivot(
        read_table(spark, root, "grocery_orders"),
        read_table(spark, root, "order_lines_prior"),
        read_table(spark, root, "products"),
    )


def basket_size_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    """Number of orders per basket size."""
    return basket_size_histogram(read_table(spark, root, "order_lines_prior"))


def basket_level_share_by_hour_job(spark: SparkSession, root: str) -> DataFrame:
    """How each hour's orders with prior lines split into basket-size classes."""
    return basket_level_share_by_hour(
        read_table(spark, root, "grocery_orders"), read_table(spark, root, "order_lines_prior")
    )
