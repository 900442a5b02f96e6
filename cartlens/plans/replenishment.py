"""How long customers wait before they buy a product again.

Most waits are still open when the data ends.  Leaving them out would make every product
look quickly replaced, so they count as waiting up to the customer's latest order, and the
share still waiting after some days is the Kaplan-Meier estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.functions.expressions import count_if, utc_date
from cartlens.plans.customers import customer_orders
from cartlens.sources.tables import read_table


def purchase_waits(orders: DataFrame, prior: DataFrame, train: DataFrame) -> DataFrame:
    """(product_id, days, bought): one wait per customer, product and date of purchase.

    It ends at the customer's next purchase of the product, or open at their latest order.
    """
    dated = customer_orders(orders).select("order_id", "user_id", utc_date("placed_at").alias("date"))
    lines = prior.select("order_id", "product_id").unionAll(train.select("order_id", "product_id"))
    purchases = (
        lines.where(F.col("product_id").isNotNull())
        .join(dated, "order_id")
        .select("user_id", "product_id", "date")
        .distinct()
    )
    again = F.lead("date").over(Window.partitionBy("user_id", "product_id").orderBy("date"))
    latest = dated.groupBy("user_id").agg(F.max("date").alias("latest"))
    return purchases.withColumn("again", again).join(latest, "user_id").select(
        "product_id",
        F.date_diff(F.coalesce("again", "latest"), "date").alias("days"),
        F.col("again").isNotNull().alias("bought"),
    )


def replenishment_intervals(orders: DataFrame, prior: DataFrame, train: DataFrame) -> DataFrame:
    """Per product and length of wait that ended in a purchase: the waits at least that long, those
    that ended then, and the estimated share of customers still waiting afterwards."""
    lengths = purchase_waits(orders, prior, train).groupBy("product_id", "days").agg(
        F.count(F.lit(1)).alias("waits"), count_if(F.col("bought")).cast("bigint").alias("bought")
    )
    # A product has at most one row per day of the calendar here.
    product = Window.partitionBy("product_id")
    to_end = product.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = product.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        lengths.withColumn("at_risk", F.sum("waits").over(to_end))
        .where(F.col("bought") > 0)
        .select(
            "product_id",
            "days",
            "at_risk",
            "bought",
            F.product(1 - F.col("bought") / F.col("at_risk")).over(so_far).alias("still_waiting"),
        )
    )


REPLENISHMENT_INTERVALS_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, user_id, CAST(timezone('UTC', placed_at) AS DATE) AS date
  FROM grocery_orders WHERE user_id IS NOT NULL),
bought AS (
  SELECT DISTINCT user_id, product_id, date
  FROM (SELECT order_id, product_id FROM order_lines_prior UNION ALL SELECT order_id, product_id FROM order_lines_train)
  JOIN o USING (order_id) WHERE product_id IS NOT NULL),
waits AS (
  SELECT product_id, lead(date) OVER (PARTITION BY user_id, product_id ORDER BY date) AS again, date, latest
  FROM bought JOIN (SELECT user_id, max(date) AS latest FROM o GROUP BY user_id) USING (user_id)),
lengths AS (
  SELECT product_id, CAST(coalesce(again, latest) - date AS INT) AS days, count(*) AS waits, count(again) AS bought
  FROM waits GROUP BY ALL),
risks AS (
  SELECT product_id, days, bought,
         CAST(sum(waits) OVER (PARTITION BY product_id ORDER BY days DESC) AS BIGINT) AS at_risk FROM lengths)
SELECT product_id, days, at_risk, bought,
       product(1 - bought / at_risk) OVER (PARTITION BY product_id ORDER BY days) AS still_waiting
FROM risks WHERE bought > 0
"""


def replenishment_intervals_job(spark: SparkSession, root: str) -> DataFrame:
    """How long customers wait before buying each product again, counting those who haven't yet."""
    return replenishment_intervals(
        *(read_table(spark, root, name) for name in ("grocery_orders", "order_lines_prior", "order_lines_train"))
    )
