"""A stored table of sales per day and department, kept current delivery by delivery.

Exports deliver orders by the time they were received, so an order is part of one
delivery, and a late one belongs to a day that is stored already.  What a delivery
adds to each day and department is stored under the delivery's name, and the months
it touches are then summed up again from all deliveries.  Both writes replace what they
wrote before, so applying a delivery again changes nothing, and applying it after a
failure mends the table.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.expressions import utc_date
from cartlens.plans.customers import unique_orders
from cartlens.runtime import fresh_dir, remove_written
from cartlens.sources.tables import read_table

KEYS = ("order_date", "department_id")


def daily_sales(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, lines and latest receipt per order date and department, for the given orders.

    Lines that were sent again count once.  The department is null where the line's
    product is missing, unknown or without one.
    """
    placed = unique_orders(orders).select("order_id", utc_date("placed_at").alias("order_date"), "received_at")
    filed = products.select("product_id", "department_id")
    baskets = (
        # Few lines repeat, and this shuffle also serves the join and the count per order.
        lines.repartition("order_id")
        .distinct()
        .join(placed, "order_id")
        .join(filed, "product_id", "left")
        .groupBy(*KEYS, "order_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.max("received_at").alias("received_at"))
    )
    return baskets.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("lines").alias("total_lines"),
        F.max("received_at").alias("last_received_at"),
    )


DAILY_SALES_SQL = """
SELECT CAST(timezone('UTC', o.placed_at) AS DATE) AS order_date, p.department_id,
       count(DISTINCT o.order_id) AS total_orders, count(*) AS total_lines, max(o.received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM order_lines_prior) l
JOIN (SELECT DISTINCT * FROM grocery_orders) o ON l.order_id = o.order_id
LEFT JOIN products p ON l.product_id = p.product_id
GROUP BY 1, 2
"""


def _deliveries(path: str) -> str:
    return posixpath.join(path, "deliveries")


def _months(path: str) -> str:
    return posixpath.join(path, "months")


def apply_delivery(path: str, name: str, orders: DataFrame, lines: DataFrame, products: DataFrame) -> None:
    """Bring the stored table at ``path`` up to date with one delivery of orders.

    ``name`` tells deliveries apart; all copies of an order belong to the same one.
    ``lines`` may hold lines of other orders, which are ignored.
    """
    spark = orders.sparkSession
    added = daily_sales(orders, lines, products).withColumn("month", F.date_format("order_date", "yyyy-MM"))
    added.write.mode("overwrite").parquet(posixpath.join(_deliveries(path), f"delivery={name}"))
    every = spark.read.parquet(_deliveries(path))
    # A delivery touches few months, and there are no more than the calendar has.
    touched = [r[0] for r in every.where(F.col("delivery") == name).select("month").distinct().collect()]
    current = every.where(F.col("month").isin(touched)).groupBy("month", *KEYS).agg(
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_lines").alias("total_lines"),
        F.max("last_received_at").alias("last_received_at"),
    )
    replaced = current.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    replaced.partitionBy("month").parquet(_months(path))


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """The stored table: one row per order date and department with sales."""
    return spark.read.parquet(_months(path)).drop("month")


def apply_history(path: str, orders: DataFrame, lines: DataFrame, products: DataFrame, months: int = 6) -> None:
    """Apply orders received over a long time as one delivery per ``months`` months of receipt.

    Lines are dealt to the deliveries once, so that each reads its own only.
    """
    spark = orders.sparkSession
    month = F.year("received_at") * 12 + F.month("received_at") - 1
    period = F.floor(month / months)
    dealt = lines.join(unique_orders(orders).select("order_id", period.alias("period")), "order_id")
    dealt_at = fresh_dir(spark, "delivered-lines")
    dealt.write.partitionBy("period").parquet(dealt_at)
    delivered = spark.read.schema(dealt.schema).parquet(dealt_at)
    for (number,) in orders.select(period).distinct().orderBy(period).collect():
        own = delivered.where(F.col("period") == number).select(lines.columns)
        apply_delivery(path, f"p{number}", orders.where(period == number), own, products)
    remove_written(spark, dealt_at)


def daily_sales_mart_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored table after all orders were delivered, half a year at a time."""
    path = fresh_dir(spark, "daily-sales")
    tables = (read_table(spark, root, name) for name in ("grocery_orders", "order_lines_prior", "products"))
    apply_history(path, *tables)
    return read_mart(spark, path)
