"""Catalog maintenance from the update feeds: merge, version history, as-of lookup.

* ``product_catalog_upsert`` applies the valid feed rows to the stored product table
  in file-date order (updates and inserts in one full outer join).  Each
  product keeps the date and line of the last row applied to it, so applying a
  file again, or an older one, changes nothing.
* ``product_catalog_history`` keeps every version of every product with the
  dates it was valid (a slowly changing dimension of type 2).
* ``lines_with_catalog_as_of`` attaches to each order line the version valid
  on the day its order was placed: an equi-join on product_id with a date-range
  condition.  The history is catalog-sized, so Spark broadcasts it when it is
  small enough and otherwise sort-merges, letting adaptive execution split the
  partition of a hot product.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.functions.expressions import null_safe_differs, utc_date
from cartlens.plans.customers import unique_orders
from cartlens.runtime import fresh_dir
from cartlens.sources.catalog_feed import (
    FEED_COLUMNS,
    catalog_feed_rejects,
    catalog_feed_rows,
    feed_date,
)
from cartlens.sources.tables import read_table

ATTRIBUTES = ("product_name", "aisle_id", "department_id")
CATALOG_COLUMNS = ("product_id",) + ATTRIBUTES + ("last_feed_file",)


def catalog_state(products: DataFrame) -> DataFrame:
    """The product table as a merge target: no feed row applied yet."""
    return products.select(
        *FEED_COLUMNS,
        F.lit(None).cast("string").alias("last_feed_file"),
        F.lit(None).cast("date").alias("last_feed_date"),
        F.lit(None).cast("int").alias("last_line_no"),
    )


def merge_catalog_updates(state: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Apply valid feed rows to a catalog state, in (file date, line) order.

    Only the last row per product matters, and it is applied only when it comes
    after the row the product last took, which makes re-applying any file a no-op.
    """
    ordered = feed_rows.withColumn("__date", feed_date(F.col("feed_file")))
    last = ordered.groupBy("product_id").agg(
        F.max_by(
            F.struct(*ATTRIBUTES, "feed_file", "__date", "line_no"),
            F.struct("__date", "line_no"),
        ).alias("u")
    )
    merged = state.join(last, "product_id", "full_outer")
    newer = F.col("u").isNotNull() & (
        F.col("last_feed_date").isNull()
        | (F.struct(F.col("u.__date"), F.col("u.line_no")) > F.struct("last_feed_date", "last_line_no"))
    )
    return merged.select(
        "product_id",
        *[F.when(newer, F.col(f"u.{c}")).otherwise(F.col(c)).alias(c) for c in ATTRIBUTES],
        F.when(newer, F.col("u.feed_file")).otherwise(F.col("last_feed_file")).alias("last_feed_file"),
        F.when(newer, F.col("u.__date")).otherwise(F.col("last_feed_date")).alias("last_feed_date"),
        F.when(newer, F.col("u.line_no")).otherwise(F.col("last_line_no")).alias("last_line_no"),
    )


def product_catalog_upsert(products: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """The product table after every valid catalog update, with the last file applied."""
    merged = merge_catalog_updates(catalog_state(products), catalog_feed_rows(feed_lines))
    return merged.select(*CATALOG_COLUMNS)


def product_catalog_history(products: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Every version of every product with the dates it was valid.

    The initial catalog row opens a version valid from the beginning (null);
    on each feed date the product's last row that day opens a new version when
    its attributes differ from the version before (nulls equal to nulls).
    Windows run per product over at most one row per feed date.
    """
    initial = products.select(*FEED_COLUMNS, F.lit(None).cast("date").alias("valid_from"))
    dated = catalog_feed_rows(feed_lines).withColumn("valid_from", feed_date(F.col("feed_file")))
    per_day = dated.groupBy("product_id", "valid_from").agg(
        F.max_by(F.struct(*ATTRIBUTES), F.col("line_no")).alias("a")
    ).select("product_id", *[F.col(f"a.{c}").alias(c) for c in ATTRIBUTES], "valid_from")
    candidates = initial.unionByName(per_day)
    by_date = Window.partitionBy("product_id").orderBy(F.col("valid_from").asc_nulls_first())
    changed = null_safe_differs(
        [F.col(c) for c in ATTRIBUTES], [F.lag(c).over(by_date) for c in ATTRIBUTES]
    )
    opened = (
        candidates.withColumn("__first", F.row_number().over(by_date) == 1)
        .withColumn("__changed", changed)
        .where(F.col("__first") | F.col("__changed"))
    )
    versions = opened.withColumn("valid_to", F.lead("valid_from").over(by_date))
    return versions.select(
        *FEED_COLUMNS, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def lines_with_catalog_as_of(
    orders: DataFrame, lines: DataFrame, history: DataFrame
) -> DataFrame:
    """Each line of a known order with the product version valid on its order date."""
    placed = lines.join(
        unique_orders(orders).select("order_id", "placed_at"), "order_id", "inner"
    ).withColumn("__day", utc_date("placed_at"))
    h = history.select(
        F.col("product_id").alias("__pid"),
        *ATTRIBUTES,
        "valid_from",
        F.col("valid_to").alias("__valid_to"),
    )
    cond = (
        (F.col("product_id") == F.col("__pid"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("__day")))
        & (F.col("__valid_to").isNull() | (F.col("__day") < F.col("__valid_to")))
    )
    return placed.join(h, cond, "left").select(
        "order_id", "product_id", "add_to_cart_order", "placed_at", *ATTRIBUTES, "valid_from"
    )


def _store_catalog(state: DataFrame, path: str, version: int) -> None:
    state.write.mode("overwrite").parquet(posixpath.join(path, f"version={version}"))


def create_catalog(products: DataFrame, path: str) -> None:
    """Store the product table at ``path``, before any update."""
    _store_catalog(catalog_state(products), path, 0)


def stored_catalog(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """The latest version of the stored product table, and its number."""
    stored = spark.read.parquet(path)
    version = stored.select(F.max("version")).first()[0]
    return stored.where(F.col("version") == version).drop("version"), version


def update_catalog(feed_lines: DataFrame, path: str) -> None:
    """Merge the valid rows of some update files into the stored product table, as its next version."""
    state, version = stored_catalog(feed_lines.sparkSession, path)
    _store_catalog(merge_catalog_updates(state, catalog_feed_rows(feed_lines)), path, version + 1)


def write_catalog_history(products: DataFrame, feed_lines: DataFrame, path: str) -> str:
    product_catalog_history(products, feed_lines).write.mode("overwrite").parquet(path)
    return path


# --- runners ------------------------------------------------------------------


def catalog_feed_parse_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_feed_rows(read_table(spark, root, "catalog_feed_lines"))


def catalog_feed_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_feed_rejects(read_table(spark, root, "catalog_feed_lines"))


def product_catalog_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored product table after every update file was merged into it."""
    path = posixpath.join(fresh_dir(spark, "catalog"), "products")
    create_catalog(read_table(spark, root, "products"), path)
    update_catalog(read_table(spark, root, "catalog_feed_lines"), path)
    return stored_catalog(spark, path)[0].select(*CATALOG_COLUMNS)


def product_catalog_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every product with the dates it was valid."""
    path = write_catalog_history(
        read_table(spark, root, "products"),
        read_table(spark, root, "catalog_feed_lines"),
        posixpath.join(fresh_dir(spark, "catalog"), "product_history"),
    )
    return spark.read.parquet(path)


def lines_with_catalog_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    """Each line of a known order with the product version valid on its order date."""
    history = product_catalog_history(
        read_table(spark, root, "products"), read_table(spark, root, "catalog_feed_lines")
    )
    return lines_with_catalog_as_of(
        read_table(spark, root, "grocery_orders"), read_table(spark, root, "order_lines_prior"), history
    )
