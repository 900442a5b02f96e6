"""Joins of the order schema.

All joins are inner equi-joins on one same-named key, so the key appears once.
No side is forced to broadcast: the catalog tables are small and Spark
broadcasts them on its own when their measured size is under
``spark.sql.autoBroadcastJoinThreshold``; anything bigger (orders against
lines) is a sort-merge join that adaptive execution can split when a key is
skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def product_catalog(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Each product with its aisle and department names (star join)."""
    return (
        products.join(aisles, "aisle_id", "inner")
        .join(departments, "department_id", "inner")
        .select(
            "product_id", "product_name", "aisle_id", "aisle", "department_id", "department"
        )
    )


def order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each line with its order (fact-to-fact join on order_id)."""
    return orders.join(lines, "order_id", "inner")


def purchased_products(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each line with its order and its product."""
    return order_lines(orders, lines).join(products, "product_id", "inner")


def department_lines(lines: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    """Each line with its product and the product's department (snowflake join)."""
    return lines.join(products, "product_id", "inner").join(
        departments, "department_id", "inner"
    )


def enriched_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Every line with its order's customer and time fields and its product's
    catalog names; left joins, so no line is lost and unknown keys give nulls.

    Orders are reduced to one row per order_id and aisles and departments to
    distinct rows, so no line is multiplied.
    """
    order_fields = orders.dropDuplicates(["order_id"]).select(
        "order_id", "user_id", "order_number", "order_dow", "order_hour_of_day", "placed_at"
    )
    return (
        lines.join(order_fields, "order_id", "left")
        .join(products.select("product_id", "product_name", "aisle_id", "department_id"), "product_id", "left")
        .join(aisles.select("aisle_id", "aisle").distinct(), "aisle_id", "left")
        .join(departments.select("department_id", "department").distinct(), "department_id", "left")
        .select(
            "order_id", "product_id", "add_to_cart_order", "reordered", "user_id", "order_number",
            "order_dow", "order_hour_of_day", "placed_at", "product_name", "aisle_id", "aisle",
            "department_id", "department",
        )
    )
