"""How many order lines each product will sell in the next 28 days.

Lines are counted per product and period of 28 days, counted back from the latest order
date.  A product's forecast is its share of recent sales times the expected sales of all
products: sales of earlier periods count less the older they are, and the total follows a
part of its latest growth.  How fast sales are forgotten and how much growth is followed
is chosen by forecasting two earlier periods and comparing with what was sold, so nothing
of the forecast period is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.expressions import utc_date
from cartlens.plans.customers import unique_orders
from cartlens.runtime import cut_lineage
from cartlens.sources.tables import read_table

PERIOD_DAYS = 28
# What is left of a period's weight one period later; 0 repeats the latest period.
MEMORIES = (0.0, 0.5, 0.7, 0.85, 0.95)
# The part of the latest growth of all sales that is expected to go on.
TRENDS = (0.0, 0.5, 1.0)
# Growth from one period to the next is trusted up to this factor, up or down.
MOST_GROWTH = 2.0


def period_sales(orders: DataFrame, prior: DataFrame, train: DataFrame) -> DataFrame:
    """(product_id, period, lines): period 0 ends on the latest order date, 1 lies before it, and so on.

    Re-sent lines count once; lines without a product or of unknown orders don't count.
    """
    dated = unique_orders(orders).select("order_id", utc_date("placed_at").alias("date"))
    latest = F.lit(dated.agg(F.max("date")).first()[0]).cast("date")
    period = F.floor(F.date_diff(latest, "date") / PERIOD_DAYS).cast("int")
    lines = prior.distinct().select("order_id", "product_id").unionAll(train.distinct().select("order_id", "product_id"))
    return (
        lines.where(F.col("product_id").isNotNull())
        .join(dated, "order_id")
        .groupBy("product_id", period.alias("period"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def _level(period: int, memory: int) -> str:
    """Column of a product's sales before ``period``, weighed by the ``memory``-th of MEMORIES."""
    return f"level_{period + 1}_{memory}"


def _forecast(totals: dict[int, int], period: int, memory: int, trend: float) -> Column:
    """A product's forecast for ``period``: its share of the weighed sales times the expected total."""
    last = period + 1
    newest, before = totals.get(last, 0), totals.get(last + 1, 0)
    growth = min(MOST_GROWTH, max(1 / MOST_GROWTH, newest / before)) if newest and before else 1.0
    weighed = sum(n * MEMORIES[memory] ** (p - last) for p, n in totals.items() if p >= last)
    return F.col(_level(period, memory)) * F.lit(newest * growth**trend / weighed if weighed else 0.0)


def _best_method(sales: DataFrame, totals: dict[int, int], periods: tuple[int, ...]) -> tuple[int, float]:
    """The memory and trend whose forecasts of ``periods`` were closest to the sales."""
    methods = [(memory, trend) for memory in range(len(MEMORIES)) for trend in TRENDS]
    errors = [sum(F.abs(_forecast(totals, p, *m) - F.col(f"lines_{p}")) for p in periods) for m in methods]
    found = sales.agg(*[F.sum(e).alias(f"error_{i}") for i, e in enumerate(errors)]).first()
    return min(zip(found, methods), key=lambda pair: pair[0] or 0.0)[1]


def product_demand_forecast(orders: DataFrame, prior: DataFrame, train: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalog product: lines of the last two periods, the forecast of the last one from
    earlier days, and the forecast of the next one from all days."""
    counted = cut_lineage(period_sales(orders, prior, train), "period-sales")
    # One row per period of the calendar.
    totals = {r["period"]: r["n"] for r in counted.groupBy("period").agg(F.sum("lines").alias("n")).collect()}
    period, lines = F.col("period"), F.col("lines")
    levels = [
        F.sum(F.when(period > p, lines * F.pow(F.lit(memory), period - (p + 1))).otherwise(0.0)).alias(_level(p, i))
        for p in (-1, 0, 1, 2)
        for i, memory in enumerate(MEMORIES)
    ]
    sold = [F.sum(F.when(period == p, lines).otherwise(0)).alias(f"lines_{p}") for p in (0, 1, 2)]
    sales = cut_lineage(counted.groupBy("product_id").agg(*levels, *sold), "product-sales")
    tested = _forecast(totals, 0, *_best_method(sales, totals, (1, 2)))
    ahead = _forecast(totals, -1, *_best_method(sales, totals, (0, 1)))
    return products.select("product_id").join(sales, "product_id", "left").select(
        "product_id",
        F.coalesce("lines_1", F.lit(0)).cast("bigint").alias("previous_lines"),
        F.coalesce("lines_0", F.lit(0)).cast("bigint").alias("actual_lines"),
        F.coalesce(tested, F.lit(0.0)).alias("forecast_lines"),
        F.coalesce(ahead, F.lit(0.0)).alias("next_lines"),
    )


def product_demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines each product will sell in the next 28 days, beside a forecast of the last 28 and what was sold."""
    names = ("grocery_orders", "order_lines_prior", "order_lines_train", "products")
    return product_demand_forecast(*(read_table(spark, root, name) for name in names))
