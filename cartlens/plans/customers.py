"""Customer histories: order statistics, purchase history, repeat purchases.

Orders are reduced to one row per order_id first (re-sent copies are exact
duplicates).  Lines are joined to orders once, on order_id; everything per
customer is then an aggregation with map-side pre-aggregation.  Derived repeat
flags compare each line with the first order number of its (customer, product)
pair, a window over that composite key, so no task has to hold all of one
customer's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.functions.expressions import MICROS_PER_DAY, count_if, is_repeat, ratio
from cartlens.plans.validation import LINE_COLUMNS
from cartlens.sources.tables import optional_table, read_table

# Lines that one task groups by customer and product.
TASK_LINES = 1_000_000


def unique_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id (rows sharing an order_id are identical copies)."""
    return orders.dropDuplicates(["order_id"])


def customer_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id with a known customer."""
    return unique_orders(orders).where(F.col("user_id").isNotNull())


def user_order_stats(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer: orders, prior lines, distinct products, mean basket, mean
    days between orders, and first and last placement time."""
    per_order = customer_orders(orders)
    order_side = per_order.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.avg("days_since_prior_order").alias("avg_days_between"),
        F.min("placed_at").alias("first_placed_at"),
        F.max("placed_at").alias("last_placed_at"),
    )
    line_side = (
        lines.where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .join(per_order.select("order_id", "user_id"), "order_id", "inner")
        .groupBy("user_id", "product_id")
        .agg(F.count(F.lit(1)).alias("__lines"))
        .groupBy("user_id")
        .agg(F.sum("__lines").alias("prior_lines"), F.count(F.lit(1)).alias("distinct_products"))
    )
    filled = lines.where(F.col("product_id").isNotNull()).select("order_id").distinct()
    baskets = per_order.join(filled, "order_id", "left_semi").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders_with_lines")
    )
    joined = order_side.join(line_side, "user_id", "left").join(baskets, "user_id", "left")
    return joined.select(
        "user_id",
        "total_orders",
        F.coalesce("prior_lines", F.lit(0)).alias("prior_lines"),
        F.coalesce("distinct_products", F.lit(0)).alias("distinct_products"),
        ratio("prior_lines", "orders_with_lines").alias("avg_basket"),
        "avg_days_between",
        "first_placed_at",
        "last_placed_at",
    )


USER_ORDER_STATS_SQL = """
WITH o AS (SELECT DISTINCT * FROM grocery_orders WHERE user_id IS NOT NULL),
os AS (SELECT user_id, count(*) AS total_orders, avg(days_since_prior_order) AS avg_days_between,
              min(placed_at) AS first_placed_at, max(placed_at) AS last_placed_at
       FROM o GROUP BY user_id),
ls AS (SELECT o.user_id, count(*) AS prior_lines, count(DISTINCT l.product_id) AS distinct_products,
              count(DISTINCT l.order_id) AS orders_with_lines
       FROM order_lines_prior l JOIN o ON l.order_id = o.order_id
       WHERE l.product_id IS NOT NULL GROUP BY o.user_id)
SELECT os.user_id, total_orders, coalesce(prior_lines, 0) AS prior_lines,
       coalesce(distinct_products, 0) AS distinct_products,
       prior_lines::DOUBLE / orders_with_lines AS avg_basket, avg_days_between,
       first_placed_at, last_placed_at
FROM os LEFT JOIN ls ON os.user_id = ls.user_id
"""


def customer_order_count_histogram(orders: DataFrame) -> DataFrame:
    """Number of customers per number of distinct orders placed."""
    per_user = (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct("order_id").alias("order_count"))
    )
    return per_user.groupBy("order_count").agg(F.count(F.lit(1)).alias("user_count"))


CUSTOMER_ORDER_COUNT_HISTOGRAM_SQL = """
SELECT order_count, count(*) AS user_count FROM (
  SELECT user_id, count(DISTINCT order_id) AS order_count FROM grocery_orders
  WHERE user_id IS NOT NULL GROUP BY user_id)
GROUP BY order_count
"""


def _customer_lines(orders: DataFrame, lines: DataFrame, order_columns: list[str]) -> DataFrame:
    return lines.where(F.col("product_id").isNotNull()).join(
        customer_orders(orders).select("order_id", *order_columns), "order_id", "inner"
    )


def user_product_history(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per (customer, product): orders containing it, first and last order number.

    Hardly any lines fall together before they lie by customer and product, so they are dealt
    as they are, to more tasks the more there are: each groups about as many in its memory.
    """
    return (
        _customer_lines(orders, lines.select("order_id", "product_id"), ["user_id", "order_number"])
        .repartition(1 + lines.count() // TASK_LINES, "user_id", "product_id")
        .groupBy("user_id", "product_id")
        .agg(
            F.count_distinct("order_id").alias("times_bought"),
            F.min("order_number").alias("first_order_number"),
            F.max("order_number").alias("last_order_number"),
        )
    )


USER_PRODUCT_HISTORY_SQL = """
WITH o AS (SELECT DISTINCT * FROM grocery_orders WHERE user_id IS NOT NULL)
SELECT o.user_id, l.product_id, count(DISTINCT l.order_id) AS times_bought,
       min(o.order_number) AS first_order_number, max(o.order_number) AS last_order_number
FROM order_lines_prior l JOIN o ON l.order_id = o.order_id
WHERE l.product_id IS NOT NULL
GROUP BY o.user_id, l.product_id
"""


def user_reorder_ratio(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer, the share of lines after the first order flagged as repeats.

    Lines are counted per order first, so that the join and its sorts hold a row per order.
    """
    per_order = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("lines"), count_if(is_repeat()).alias("repeat_lines"))
    )
    return (
        per_order.join(customer_orders(orders).select("order_id", "user_id", "order_number"), "order_id")
        .where(F.col("order_number") > 1)
        .groupBy("user_id")
        .agg(F.sum("lines").alias("lines"), F.sum("repeat_lines").alias("repeat_lines"))
        .withColumn("reorder_ratio", ratio("repeat_lines", "lines"))
    )


USER_REORDER_RATIO_SQL = """
WITH o AS (SELECT DISTINCT * FROM grocery_orders WHERE user_id IS NOT NULL)
SELECT o.user_id, count(*) AS lines, count(*) FILTER (WHERE l.reordered = 1) AS repeat_lines,
       (count(*) FILTER (WHERE l.reordered = 1))::DOUBLE / count(*) AS reorder_ratio
FROM order_lines_prior l JOIN o ON l.order_id = o.order_id
WHERE l.product_id IS NOT NULL AND o.order_number > 1
GROUP BY o.user_id
"""


def new_products_in_last_order(orders: DataFrame, prior: DataFrame, train: DataFrame) -> DataFrame:
    """For each train order: its products the customer bought before, and new ones."""
    order_users = customer_orders(orders).select("order_id", "user_id")
    train_orders = train.select("order_id").distinct().join(order_users, "order_id", "inner")
    known = (
        prior.where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .join(order_users, "order_id", "inner")
        .select("user_id", "product_id")
        .distinct()
        .withColumn("__known", F.lit(1))
    )
    items = (
        train.where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
        .join(order_users, "order_id", "inner")
        .join(known, ["user_id", "product_id"], "left")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("basket_products"), F.count("__known").alias("known_products"))
    )
    joined = train_orders.join(items, "order_id", "left")
    basket = F.coalesce("basket_products", F.lit(0))
    known_count = F.coalesce("known_products", F.lit(0))
    return joined.select(
        "order_id",
        "user_id",
        basket.alias("basket_products"),
        known_count.alias("known_products"),
        (basket - known_count).alias("new_products"),
    )


NEW_PRODUCTS_IN_LAST_ORDER_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id FROM grocery_orders WHERE user_id IS NOT NULL),
t AS (SELECT DISTINCT t.order_id, o.user_id FROM order_lines_train t JOIN o ON t.order_id = o.order_id),
known AS (SELECT DISTINCT o.user_id, l.product_id FROM order_lines_prior l
          JOIN o ON l.order_id = o.order_id WHERE l.product_id IS NOT NULL),
items AS (SELECT DISTINCT t.order_id, t.user_id, tl.product_id
          FROM order_lines_train tl JOIN t ON tl.order_id = t.order_id
          WHERE tl.product_id IS NOT NULL),
c AS (SELECT i.order_id, count(*) AS basket_products, count(k.product_id) AS known_products
      FROM items i LEFT JOIN known k ON i.user_id = k.user_id AND i.product_id = k.product_id
      GROUP BY i.order_id)
SELECT t.order_id, t.user_id, coalesce(basket_products, 0) AS basket_products,
       coalesce(known_products, 0) AS known_products,
       coalesce(basket_products, 0) - coalesce(known_products, 0) AS new_products
FROM t LEFT JOIN c ON t.order_id = c.order_id
"""


def order_gap_check(orders: DataFrame) -> DataFrame:
    """Compare each order's stored days since the previous order with the
    placement times of the customer's previous order.

    The previous order is found by an equi-join on (user_id, order_number - 1),
    against previous numbers that exactly one order of the customer carries.
    """
    per_order = customer_orders(orders)
    previous = (
        per_order.groupBy("user_id", "order_number")
        .agg(F.count(F.lit(1)).alias("__n"), F.min("placed_at").alias("__prev_placed"))
        .where(F.col("__n") == 1)
        .select("user_id", (F.col("order_number") + 1).alias("order_number"), "__prev_placed")
    )
    joined = per_order.where(F.col("order_number") > 1).join(
        previous, ["user_id", "order_number"], "inner"
    )
    elapsed = F.unix_micros("placed_at") - F.unix_micros("__prev_placed")
    actual = F.least(F.floor(elapsed / F.lit(MICROS_PER_DAY)), F.lit(30)).cast("double")
    return joined.select(
        "order_id",
        "user_id",
        "order_number",
        F.col("days_since_prior_order").alias("stored_days"),
        actual.alias("actual_days"),
    ).withColumn("matches", F.coalesce(F.col("stored_days") == F.col("actual_days"), F.lit(False)))


ORDER_GAP_CHECK_SQL = """
WITH o AS (SELECT DISTINCT * FROM grocery_orders WHERE user_id IS NOT NULL),
prev AS (SELECT user_id, order_number + 1 AS order_number, min(placed_at) AS prev_placed
         FROM o GROUP BY user_id, order_number HAVING count(*) = 1),
j AS (SELECT o.order_id, o.user_id, o.order_number, o.days_since_prior_order AS stored_days,
             least(floor((epoch_us(o.placed_at) - epoch_us(prev.prev_placed)) / 86400000000.0), 30)::DOUBLE
               AS actual_days
      FROM o JOIN prev ON o.user_id = prev.user_id AND o.order_number = prev.order_number
      WHERE o.order_number > 1)
SELECT *, coalesce(stored_days = actual_days, false) AS matches FROM j
"""


def order_sequence_gaps(orders: DataFrame) -> DataFrame:
    """Customers whose order numbers are not exactly 1..n (missing or shared numbers)."""
    per_number = customer_orders(orders).groupBy("user_id", "order_number").agg(
        F.count(F.lit(1)).alias("__n")
    )
    per_user = per_number.groupBy("user_id").agg(
        F.sum("__n").alias("order_count"),
        F.max("order_number").alias("max_order_number"),
        count_if(F.col("order_number") >= 1).alias("__present"),
        count_if(F.col("__n") >= 2).alias("repeated_numbers"),
    )
    missing = F.greatest(F.col("max_order_number").cast("bigint") - F.col("__present"), F.lit(0).cast("bigint"))
    return (
        per_user.select(
            "user_id",
            F.col("order_count").cast("bigint").alias("order_count"),
            "max_order_number",
            missing.alias("missing_numbers"),
            "repeated_numbers",
        )
        .where((F.col("missing_numbers") > 0) | (F.col("repeated_numbers") > 0))
    )


ORDER_SEQUENCE_GAPS_SQL = """
WITH o AS (SELECT DISTINCT * FROM grocery_orders WHERE user_id IS NOT NULL),
n AS (SELECT user_id, order_number, count(*) AS c FROM o GROUP BY user_id, order_number),
u AS (SELECT user_id, sum(c)::BIGINT AS order_count, max(order_number) AS max_order_number,
             greatest(max(order_number) - count(*) FILTER (WHERE order_number >= 1), 0)::BIGINT
               AS missing_numbers,
             count(*) FILTER (WHERE c >= 2) AS repeated_numbers
      FROM n GROUP BY user_id)
SELECT * FROM u WHERE missing_numbers > 0 OR repeated_numbers > 0
"""


def _history_lines(orders: DataFrame, prior: DataFrame, train: DataFrame | None) -> DataFrame:
    sets = prior.select(F.lit("prior").alias("line_set"), *LINE_COLUMNS).distinct()
    if train is not None:
        sets = sets.unionByName(
            train.select(F.lit("train").alias("line_set"), *LINE_COLUMNS).distinct()
        )
    return sets.where(F.col("product_id").isNotNull()).join(
        customer_orders(orders).select("order_id", "user_id", "order_number"), "order_id", "inner"
    )


def true_repeat_purchases(orders: DataFrame, prior: DataFrame, train: DataFrame | None) -> DataFrame:
    """Each line flagged 1 when its customer bought the product in an earlier order.

    The first order comes from a window over one product of one customer, which
    holds a line per order at most, so a single shuffle does.
    """
    pair = Window.partitionBy("user_id", "product_id")
    flagged = _history_lines(orders, prior, train).withColumn("__first", F.min("order_number").over(pair))
    return flagged.select(
        "line_set",
        "order_id",
        "product_id",
        "add_to_cart_order",
        "user_id",
        "order_number",
        F.col("reordered"),
        (F.col("order_number") > F.col("__first")).cast("int").alias("derived_reordered"),
    )


def reorder_flag_audit(orders: DataFrame, prior: DataFrame, train: DataFrame | None) -> DataFrame:
    """Cross-tabulation of the stored flag against the flag derived from history."""
    return (
        true_repeat_purchases(orders, prior, train)
        .groupBy("line_set", F.col("reordered").alias("stored_reordered"), "derived_reordered")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


HISTORY_LINES_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, order_number FROM grocery_orders WHERE user_id IS NOT NULL),
l AS (SELECT DISTINCT 'prior' AS line_set, * FROM order_lines_prior
      UNION ALL SELECT DISTINCT 'train' AS line_set, * FROM order_lines_train),
h AS (SELECT l.line_set, l.order_id, l.product_id, l.add_to_cart_order, l.reordered, o.user_id,
             o.order_number
      FROM l JOIN o ON l.order_id = o.order_id WHERE l.product_id IS NOT NULL),
f AS (SELECT h.*, CAST(order_number > min(order_number) OVER (PARTITION BY user_id, product_id) AS INTEGER)
               AS derived_reordered FROM h)
"""

TRUE_REPEAT_PURCHASES_SQL = HISTORY_LINES_SQL + """
SELECT line_set, order_id, product_id, add_to_cart_order, user_id, order_number, derived_reordered FROM f
"""

REORDER_FLAG_AUDIT_SQL = HISTORY_LINES_SQL + """
SELECT line_set, reordered AS stored_reordered, derived_reordered, count(*) AS line_count
FROM f GROUP BY ALL
"""


# --- runners ------------------------------------------------------------------


def user_order_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: orders, prior lines, distinct products, mean basket, mean days between orders,
    and first and last placement time."""
    return user_order_stats(read_table(spark, root, "grocery_orders"), read_table(spark, root, "order_lines_prior"))


def customer_order_count_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    """Number of customers per number of distinct orders placed."""
    return customer_order_count_histogram(read_table(spark, root, "grocery_orders"))


def user_product_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Per (customer, product): orders containing it, first and last order number."""
    return user_product_history(read_table(spark, root, "grocery_orders"), read_table(spark, root, "order_lines_prior"))


def user_reorder_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, the share of lines after the first order flagged as repeats."""
    return user_reorder_ratio(read_table(spark, root, "grocery_orders"), read_table(spark, root, "order_lines_prior"))


def new_products_in_last_order_job(spark: SparkSession, root: str) -> DataFrame:
    """For each train order: its products the customer bought before, and new ones."""
    return new_products_in_last_order(
        read_table(spark, root, "grocery_orders"),
        read_table(spark, root, "order_lines_prior"),
        read_table(spark, root, "order_lines_train"),
    )


def order_gap_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Compare each order's stored days since the previous order with the placement times of the
    customer's previous order."""
    return order_gap_check(read_table(spark, root, "grocery_orders"))


def order_sequence_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose order numbers are not exactly 1..n (missing or shared numbers)."""
    return order_sequence_gaps(read_table(spark, root, "grocery_orders"))


def true_repeat_purchases_job(spark: SparkSession, root: str) -> DataFrame:
    """Each line flagged 1 when its customer bought the product in an earlier order."""
    return true_repeat_purchases(
        read_table(spark, root, "grocery_orders"), read_table(spark, root, "order_lines_prior"), optional_table(spark, root, "order_lines_train")
    ).drop("reordered")


def reorder_flag_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Cross-tabulation of the stored flag against the flag derived from history."""
    return reorder_flag_audit(
        read_table(spark, root, "grocery_orders"), read_table(spark, root, "order_lines_prior"), optional_table(spark, root, "order_lines_train")
    )
