"""Approximate answers for dashboards over very long histories.

Quantiles use Spark's Greenwald-Khanna ``percentile_approx``; distinct counts
use mergeable HyperLogLog sketches; heavy hitters use a frequent-items sketch.
Each is a partial aggregate whose per-task state is bounded, so a customer,
day or product holding a large share of the rows costs no more memory than
any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.expressions import utc_date
from cartlens.operators.sketches import approx_distinct, heavy_hitters
from cartlens.plans.customers import customer_orders
from cartlens.plans.exercises import OVERVIEW_COLUMNS, basket_sizes
from cartlens.sources.tables import read_table


def approx_basket_size_quantiles(
    lines: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Basket sizes at the given quantiles, with rank error at most 1/accuracy of the orders."""
    qs = [float(q) for q in quantiles]
    agg = basket_sizes(lines).agg(
        F.percentile_approx("basket_size", F.array(*[F.lit(q) for q in qs]), accuracy).alias("v")
    )
    return agg.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias("basket_size"))).alias("z")
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.basket_size").cast("bigint").alias("basket_size")).where(
        F.col("basket_size").isNotNull()
    )


def approx_users_per_product(orders: DataFrame, lines: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct customers per product on prior lines."""
    joined = lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").join(
        customer_orders(orders).select("order_id", "user_id"), "order_id", "inner"
    )
    return joined.groupBy("product_id").agg(approx_distinct("user_id", lg_k).alias("distinct_users"))


def approx_heavy_hitter_products(lines: DataFrame, support: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Products on at least ``support`` of the prior lines, with estimated line counts."""
    return heavy_hitters(lines, "product_id", support, tracked)


def approx_dataset_overview(
    orders: DataFrame, products: DataFrame, aisles: DataFrame, departments: DataFrame, lg_k: int = 16
) -> DataFrame:
    """The dataset totals from sketches (each within 2%, small counts exact)."""
    parts = [
        (orders, "user_id", "total_users"),
        (orders, "order_id", "total_orders"),
        (products, "product_id", "total_products"),
        (aisles, "aisle_id", "total_aisles"),
        (departments, "department_id", "total_departments"),
    ]
    stacked = None
    for df, column, name in parts:
        one = df.agg(approx_distinct(column, lg_k).alias("value")).withColumn("metric", F.lit(name))
        stacked = one if stacked is None else stacked.unionByName(one)
    return stacked.agg(
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in OVERVIEW_COLUMNS]
    )


def approx_daily_customers(orders: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per UTC date of placement."""
    return orders.groupBy(utc_date("placed_at").alias("order_date")).agg(
        approx_distinct("user_id", lg_k).alias("customers")
    )


def approx_basket_size_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Basket sizes at the given quantiles, with rank error at most 1/accuracy of the orders."""
    return approx_basket_size_quantiles(read_table(spark, root, "order_lines_prior"))


def approx_users_per_product_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per product on prior lines."""
    return approx_users_per_product(
        read_table(spark, root, "grocery_orders"), read_table(spark, root, "order_lines_prior")
    )


def approx_heavy_hitter_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Products on at least ``support`` of the prior lines, with estimated line counts."""
    return approx_heavy_hitter_products(read_table(spark, root, "order_lines_prior"))


def approx_dataset_overview_job(spark: SparkSession, root: str) -> DataFrame:
    """The dataset totals from sketches (each within 2%, small counts exact)."""
    return approx_dataset_overview(
        read_table(spark, root, "grocery_orders"),
        read_table(spark, root, "products"),
        read_table(spark, root, "aisles"),
        read_table(spark, root, "departments"),
    )


def approx_daily_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per UTC date of placement."""
    return approx_daily_customers(read_table(spark, root, "grocery_orders"))
