"""Ordering over time: hour-of-week heat map, daily counts, rolling windows,
days-between-orders histogram and late arrivals.

Dates are UTC calendar dates of ``placed_at`` whatever the session time zone.
The trailing seven-day count needs no ordered window: each day's count is
fanned out to the seven dates it contributes to and summed per date, which
parallelises over dates instead of running one task over the whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.expressions import MICROS_PER_HOUR, count_if, utc_date
from cartlens.plans.customers import customer_orders, unique_orders
from cartlens.sources.tables import read_table


def order_hour_dow_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders per (day of week, hour of day), values as stored."""
    return orders.groupBy("order_dow", "order_hour_of_day").agg(
        F.count_distinct("order_id").alias("order_count")
    )


ORDER_HOUR_DOW_COUNTS_SQL = """
SELECT order_dow, order_hour_of_day, count(DISTINCT order_id) AS order_count
FROM grocery_orders GROUP BY order_dow, order_hour_of_day
"""


def days_since_prior_histogram(orders: DataFrame) -> DataFrame:
    """Distinct orders per days-since-previous-order value (null for first orders)."""
    return orders.groupBy("days_since_prior_order").agg(F.count_distinct("order_id").alias("order_count"))


DAYS_SINCE_PRIOR_HISTOGRAM_SQL = """
SELECT days_since_prior_order, count(DISTINCT order_id) AS order_count
FROM grocery_orders GROUP BY days_since_prior_order
"""


def daily_order_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders and distinct customers per UTC date of placement."""
    return orders.groupBy(utc_date("placed_at").alias("order_date")).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("user_id").alias("customer_count"),
    )


DAILY_ORDER_COUNTS_SQL = """
SELECT CAST(timezone('UTC', placed_at) AS DATE) AS order_date, count(DISTINCT order_id) AS order_count,
       count(DISTINCT user_id) AS customer_count
FROM grocery_orders GROUP BY 1
"""


def rolling_7day_orders(orders: DataFrame, days: int = 7) -> DataFrame:
    """Orders per date and over the trailing ``days`` dates, for every date from
    the first to the last order date (dates without orders included)."""
    daily = orders.groupBy(utc_date("placed_at").alias("order_date")).agg(
        F.count_distinct("order_id").alias("order_count")
    )
    calendar = daily.agg(
        F.explode(F.sequence(F.min("order_date"), F.max("order_date"))).alias("order_date")
    )
    fanned = daily.select(
        F.explode(
            F.sequence(F.col("order_date"), F.date_add(F.col("order_date"), days - 1))
        ).alias("order_date"),
        "order_count",
    ).groupBy("order_date").agg(F.sum("order_count").alias("orders_7d"))
    return (
        calendar.join(daily, "order_date", "left")
        .join(fanned, "order_date", "left")
        .select(
            "order_date",
            F.coalesce("order_count", F.lit(0)).alias("order_count"),
            F.coalesce("orders_7d", F.lit(0)).cast("bigint").alias("orders_7d"),
        )
    )


ROLLING_7DAY_ORDERS_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', placed_at) AS DATE) AS order_date, count(DISTINCT order_id) AS n
           FROM grocery_orders GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE)
          AS order_date FROM d)
SELECT cal.order_date, coalesce(d.n, 0) AS order_count,
       (SELECT coalesce(sum(n), 0) FROM d d2
         WHERE d2.order_date BETWEEN cal.order_date - 6 AND cal.order_date)::BIGINT AS orders_7d
FROM cal LEFT JOIN d ON cal.order_date = d.order_date
"""


def late_arrivals(orders: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per date of placement: orders, those received over an hour late, worst delay."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("placed_at")
    return (
        unique_orders(orders)
        .groupBy(utc_date("placed_at").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            count_if(delay_micros > F.lit(late_after_seconds * 1_000_000)).alias("late_count"),
            F.max(delay_micros / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
        )
    )


LATE_ARRIVALS_SQL = """
SELECT CAST(timezone('UTC', placed_at) AS DATE) AS order_date, count(*) AS order_count,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(placed_at) > 3600000000) AS late_count,
       max((epoch_us(received_at) - epoch_us(placed_at)) / 3600000000.0) AS max_delay_hours
FROM (SELECT DISTINCT * FROM grocery_orders) GROUP BY 1
"""


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of customers' first orders and month since, how many of them ordered.

    Months are UTC calendar months; every month up to the latest order has a row, those
    without active customers too.
    """
    date = utc_date("placed_at")
    months = F.collect_set(F.year(date) * 12 + F.month(date) - 1)
    # One short list per customer: the calendar bounds it.
    customers = customer_orders(orders).groupBy("user_id").agg(months.alias("months"))
    active = customers.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    counts = active.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = counts.where("cohort = month").select("cohort", F.col("active_customers").alias("cohort_size"))
    latest = counts.agg(F.max("month")).first()[0]
    grid = sizes.withColumn("month", F.explode(F.sequence("cohort", F.lit(latest).cast("int"))))
    found = F.coalesce("active_customers", F.lit(0))
    return grid.join(counts, ["cohort", "month"], "left").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("month_offset"),
        "cohort_size",
        found.alias("active_customers"),
        (found / F.col("cohort_size")).alias("retention"),
    )


CUSTOMER_COHORT_RETENTION_SQL = """
WITH months AS (
  SELECT DISTINCT user_id, date_trunc('month', timezone('UTC', placed_at)) AS month FROM grocery_orders WHERE user_id IS NOT NULL),
firsts AS (SELECT user_id, min(month) AS cohort FROM months GROUP BY user_id),
grid AS (
  SELECT cohort, size, unnest(generate_series(cohort, (SELECT max(month) FROM months), INTERVAL 1 MONTH)) AS month
  FROM (SELECT cohort, count(*) AS size FROM firsts GROUP BY cohort))
SELECT CAST(g.cohort AS DATE) AS cohort_month, CAST(date_diff('month', g.cohort, g.month) AS INT) AS month_offset,
       g.size AS cohort_size, count(m.user_id) AS active_customers, count(m.user_id) / g.size AS retention
FROM grid g LEFT JOIN (SELECT * FROM months JOIN firsts USING (user_id)) m ON m.cohort = g.cohort AND m.month = g.month
GROUP BY g.cohort, g.month, g.size
"""


def customer_cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first orders, how many customers kept ordering in the months after."""
    return customer_cohort_retention(read_table(spark, root, "grocery_orders"))


def order_hour_dow_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders per (day of week, hour of day), values as stored."""
    return order_hour_dow_counts(read_table(spark, root, "grocery_orders"))


def days_since_prior_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders per days-since-previous-order value (null for first orders)."""
    return days_since_prior_histogram(read_table(spark, root, "grocery_orders"))


def daily_order_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders and distinct customers per UTC date of placement."""
    return daily_order_counts(read_table(spark, root, "grocery_orders"))


def rolling_7day_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders per date and over the trailing ``days`` dates, for every date from the first to the
    last order date (dates without orders included)."""
    return rolling_7day_orders(read_table(spark, root, "grocery_orders"))


def late_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    """Per date of placement: orders, those received over an hour late, worst delay."""
    return late_arrivals(read_table(spark, root, "grocery_orders"))
