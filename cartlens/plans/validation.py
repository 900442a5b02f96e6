"""Validation of raw orders and order lines into clean and quarantine tables.

Each check is a column expression; the first failing check names the reason.
Both outputs are written with overwrite semantics from the same deterministic
plan, so re-running on the same input leaves both tables unchanged, and a
failed task or lost executor simply recomputes its partition.  Reference checks
join the lines to the *distinct* order and product keys: the product keys are
catalog-sized (Spark broadcasts them on its own), the order keys are a
sort-merge join on order_id, which carries no hot value.
"""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.expressions import first_failure
from cartlens.runtime import fresh_dir
from cartlens.sources.tables import optional_table, read_table

ORDER_COLUMNS = (
    "order_id",
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
    "placed_at",
    "received_at",
)
# The eval_set values a clean order may carry, after trimming and lower-casing.
EVAL_SETS = ("prior", "train", "test")
LINE_COLUMNS = ("order_id", "product_id", "add_to_cart_order", "reordered")


def normalised_eval_set(c: Column) -> Column:
    return F.lower(F.trim(c))


def order_failure(orders: DataFrame) -> Column:
    return first_failure(
        [
            (F.col("user_id").isNotNull(), "missing_user"),
            (F.col("order_hour_of_day").between(0, 23), "bad_hour"),
            (F.col("order_dow").between(0, 6), "bad_dow"),
            (normalised_eval_set(F.col("eval_set")).isin(*EVAL_SETS), "bad_eval_set"),
        ]
    )


def _checked_orders(orders: DataFrame) -> DataFrame:
    # Rows sharing an order_id are identical re-sent copies, so one per id is exact.
    return orders.dropDuplicates(["order_id"]).withColumn("reason", order_failure(orders))


def _clean_orders(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(
        *[
            normalised_eval_set(F.col(c)).alias(c) if c == "eval_set" else F.col(c)
            for c in ORDER_COLUMNS
        ]
    )


def _quarantined_orders(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(
        "order_id", "user_id", "order_dow", "order_hour_of_day", "eval_set", "reason"
    )


def orders_validated(orders: DataFrame) -> DataFrame:
    """One row per order passing every check, eval_set trimmed and lower-cased."""
    return _clean_orders(_checked_orders(orders))


def orders_quarantine(orders: DataFrame) -> DataFrame:
    """One row per failing order with the first failed check; values as stored."""
    return _quarantined_orders(_checked_orders(orders))


def write_validated_orders(orders: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write ``<out>/orders_clean`` (sorted by order_id) and ``<out>/orders_quarantine``.

    The checked orders are kept (memory, then local disk) for the two writes,
    so the input is read and de-duplicated once; a lost executor's share is
    recomputed from the input.
    """
    clean_path = posixpath.join(out_dir, "orders_clean")
    quarantine_path = posixpath.join(out_dir, "orders_quarantine")
    checked = _checked_orders(orders).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _clean_orders(checked).sortWithinPartitions("order_id").write.mode("overwrite").parquet(clean_path)
        _quarantined_orders(checked).write.mode("overwrite").parquet(quarantine_path)
    finally:
        checked.unpersist()
    return clean_path, quarantine_path


def _line_sets(prior: DataFrame, train: DataFrame | None) -> DataFrame:
    lines = prior.select(F.lit("prior").alias("line_set"), *LINE_COLUMNS)
    if train is not None:
        lines = lines.unionByName(train.select(F.lit("train").alias("line_set"), *LINE_COLUMNS))
    return lines


def _checked_lines(
    prior: DataFrame, train: DataFrame | None, orders: DataFrame, products: DataFrame
) -> DataFrame:
    product_keys = products.select("product_id").distinct().withColumn("__known_product", F.lit(True))
    order_keys = (
        orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
        .withColumn("__known_order", F.lit(True))
    )
    joined = (
        _line_sets(prior, train)
        .join(product_keys, "product_id", "left")
        .join(order_keys, "order_id", "left")
    )
    reason = first_failure(
        [
            (F.col("product_id").isNotNull(), "missing_product"),
            (F.col("__known_product").isNotNull(), "unknown_product"),
            (F.col("__known_order").isNotNull(), "unknown_order"),
        ]
    )
    # Copies within one line set count once; the distinct runs after the order
    # join, whose order_id partitioning it reuses without another shuffle.
    return joined.select("line_set", *LINE_COLUMNS, reason.alias("reason")).distinct()


def _clean_lines(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(
        "line_set",
        "order_id",
        "product_id",
        "add_to_cart_order",
        F.when(F.col("reordered").isin(0, 1), F.col("reordered")).alias("reordered"),
    )


def _quarantined_lines(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull())


def order_lines_validated(
    prior: DataFrame, train: DataFrame | None, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Distinct lines of known orders and products; odd reorder flags become null."""
    return _clean_lines(_checked_lines(prior, train, orders, products))


def order_lines_quarantine(
    prior: DataFrame, train: DataFrame | None, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Distinct failing lines with the first failed check as reason."""
    return _quarantined_lines(_checked_lines(prior, train, orders, products))


def write_validated_lines(
    prior: DataFrame, train: DataFrame | None, orders: DataFrame, products: DataFrame, out_dir: str
) -> tuple[str, str]:
    """Write ``<out>/lines_clean`` and ``<out>/lines_quarantine`` from one pass of checks."""
    clean_path = posixpath.join(out_dir, "lines_clean")
    quarantine_path = posixpath.join(out_dir, "lines_quarantine")
    checked = _checked_lines(prior, train, orders, products).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _clean_lines(checked).write.mode("overwrite").parquet(clean_path)
        _quarantined_lines(checked).write.mode("overwrite").parquet(quarantine_path)
    finally:
        checked.unpersist()
    return clean_path, quarantine_path


ORDERS_CHECKED_SQL = """
WITH o AS (SELECT DISTINCT * FROM grocery_orders),
checked AS (
  SELECT *, CASE
    WHEN user_id IS NULL THEN 'missing_user'
    WHEN order_hour_of_day IS NULL OR order_hour_of_day NOT BETWEEN 0 AND 23 THEN 'bad_hour'
    WHEN order_dow IS NULL OR order_dow NOT BETWEEN 0 AND 6 THEN 'bad_dow'
    WHEN lower(trim(eval_set)) IS NULL OR lower(trim(eval_set)) NOT IN ('prior', 'train', 'test')
      THEN 'bad_eval_set'
  END AS reason
  FROM o)
"""

ORDERS_VALIDATED_SQL = ORDERS_CHECKED_SQL + """
SELECT order_id, user_id, lower(trim(eval_set)) AS eval_set, order_number, order_dow,
       order_hour_of_day, days_since_prior_order, placed_at, received_at
FROM checked WHERE reason IS NULL
"""

ORDERS_QUARANTINE_SQL = ORDERS_CHECKED_SQL + """
SELECT order_id, user_id, order_dow, order_hour_of_day, eval_set, reason
FROM checked WHERE reason IS NOT NULL
"""

LINES_CHECKED_SQL = """
WITH l AS (
  SELECT DISTINCT 'prior' AS line_set, order_id, product_id, add_to_cart_order, reordered
  FROM order_lines_prior
  UNION ALL
  SELECT DISTINCT 'train', order_id, product_id, add_to_cart_order, reordered
  FROM order_lines_train),
checked AS (
  SELECT l.*, CASE
    WHEN product_id IS NULL THEN 'missing_product'
    WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
    WHEN order_id NOT IN (SELECT order_id FROM grocery_orders) THEN 'unknown_order'
  END AS reason
  FROM l)
"""

ORDER_LINES_VALIDATED_SQL = LINES_CHECKED_SQL + """
SELECT line_set, order_id, product_id, add_to_cart_order,
       CASE WHEN reordered IN (0, 1) THEN reordered END AS reordered
FROM checked WHERE reason IS NULL
"""

ORDER_LINES_QUARANTINE_SQL = LINES_CHECKED_SQL + """
SELECT line_set, order_id, product_id, add_to_cart_order, reordered, reason
FROM checked WHERE reason IS NOT NULL
"""


def orders_validated_job(spark: SparkSession, root: str) -> DataFrame:
    """Write both order tables to a fresh folder and return the clean one."""
    clean, _ = write_validated_orders(
        read_table(spark, root, "grocery_orders"), fresh_dir(spark, "orders-validated")
    )
    return spark.read.parquet(clean)


def orders_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Write both order tables to a fresh folder and return the quarantine one."""
    _, quarantine = write_validated_orders(
        read_table(spark, root, "grocery_orders"), fresh_dir(spark, "orders-validated")
    )
    return spark.read.parquet(quarantine)


def order_lines_validated_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lines of known orders and products; odd reorder flags become null."""
    clean, _ = write_validated_lines(
        read_table(spark, root, "order_lines_prior"),
        optional_table(spark, root, "order_lines_train"),
        read_table(spark, root, "grocery_orders"),
        read_table(spark, root, "products"),
        fresh_dir(spark, "lines-validated"),
    )
    return spark.read.parquet(clean)


def order_lines_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct failing lines with the first failed check as reason."""
    _, quarantine = write_validated_lines(
        read_table(spark, root, "order_lines_prior"),
        optional_table(spark, root, "order_lines_train"),
        read_table(spark, root, "grocery_orders"),
        read_table(spark, root, "products"),
        fresh_dir(spark, "lines-validated"),
    )
    return spark.read.parquet(quarantine)
