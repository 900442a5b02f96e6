"""Streaming ingestion and running aggregates over order and line files.

Every job reads its source folder with the file stream source, which records
in the checkpoint which files each micro-batch took; with the sinks in
``cartlens.streaming.sinks`` a stopped and restarted job neither loses nor
repeats input.  ``run_stream`` drives a query over everything available now
(``Trigger.AvailableNow``) and returns when the input is consumed, which is
how a scheduled job runs; given ``every`` it starts the same query with a
processing-time trigger and leaves it running.

State is kept by Spark's state store in the checkpoint: de-duplication keeps
the order ids seen, and running counts keep one row per key.  None of it is
collected on the driver.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartlens.functions.expressions import MICROS_PER_HOUR, count_if, utc_date, utc_hour_start
from cartlens.runtime import fresh_dir
from cartlens.sources.tables import table_path
from cartlens.streaming.sinks import keyed_update_sink, read_keyed_updates


def exact_pattern(path: str) -> str:
    """A glob that matches exactly ``path``.

    The file stream source accepts folders and glob patterns but not a single
    file; a one-character class on the last character matches the same name
    whether it is one Parquet file or a folder of part files.
    """
    stripped = path.rstrip("/")
    return f"{stripped[:-1]}[{stripped[-1]}]"


def read_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet files at ``source`` (a file or a folder)."""
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(exact_pattern(source))


def run_stream(writer: DataStreamWriter, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Run a query over all input available now and return when it is consumed;
    with ``every`` (for example ``"1 minute"``), start it continuously with that
    processing-time trigger and return the running query instead."""
    writer = writer.option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return None


# --- ingestion ---------------------------------------------------------------


def orders_ingest(stream: DataFrame) -> DataFrame:
    """Orders written once per order_id, however late a re-sent copy arrives."""
    return stream.dropDuplicates(["order_id"])


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def _check_begun_with(spark: SparkSession, table: str, checkpoint: str) -> None:
    """Refuse to continue a table with another checkpoint than the one that began it.

    The file sink skips batch numbers that the table already has.  A new checkpoint would
    number its batches from 0 again and lose them.
    """
    if _exists(spark, posixpath.join(table, "_spark_metadata")) and not _exists(spark, posixpath.join(checkpoint, "metadata")):
        raise ValueError(f"{table} was begun with another checkpoint than {checkpoint}; use that one or a new table")


def _append_to_table(
    stream: DataFrame, table: str, checkpoint: str, every: str | None
) -> StreamingQuery | None:
    """Append a stream to a table through the file sink, exactly once."""
    _check_begun_with(stream.sparkSession, table, checkpoint)
    return run_stream(
        stream.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint, every
    )


def load_orders(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> StreamingQuery | None:
    """Ingest order files into a table keyed by order_id (file sink, exactly once)."""
    stream = orders_ingest(read_stream(spark, source, max_files_per_trigger))
    return _append_to_table(stream, table, checkpoint, every)


def load_lines(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> StreamingQuery | None:
    """Append every line of the line files to a table exactly once."""
    return _append_to_table(read_stream(spark, source, max_files_per_trigger), table, checkpoint, every)


def _arrivals(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Both streams as one, so that a micro-batch sees lines and orders in one order of arrival."""
    known = F.struct("order_id", "user_id", "order_number", "placed_at")
    line, order = F.struct(*lines.columns), known
    empty = lambda columns, frame: F.lit(None).cast(frame.select(columns.alias("c")).schema["c"].dataType)
    return lines.select(line.alias("line"), empty(order, orders).alias("order")).unionAll(
        orders.select(empty(line, lines), order.alias("order"))
    )


def join_arrivals(batch: DataFrame, batch_id: int, state: str) -> None:
    """Store a micro-batch of :func:`_arrivals` below ``state``: its new orders, and its lines with their orders.

    A line whose order has not come yet is stored as not ``known``.  It is joined in the one
    batch that brings its order, as only orders with new ids are kept.  Everything is a join of
    stored tables, so neither lines nor orders are held in memory.
    """
    spark = batch.sparkSession
    orders_at, lines_at = posixpath.join(state, "orders"), posixpath.join(state, "lines")
    new = batch.where("order is not null").select("order.*").dropDuplicates(["order_id"])
    if batch_id:
        earlier = spark.read.parquet(orders_at).where(F.col("batch_id") < batch_id)
        new = new.join(earlier, "order_id", "left_anti")
    new.write.mode("overwrite").parquet(posixpath.join(orders_at, f"batch_id={batch_id}"))
    orders = spark.read.parquet(orders_at).where(F.col("batch_id") <= batch_id).withColumn("known", F.lit(True))
    lines = batch.where("line is not null").select("line.*")
    columns = [*lines.columns, "user_id", "order_number", "placed_at"]
    joined = lines.join(orders, "order_id", "left").select(*columns, F.coalesce("known", F.lit(False)).alias("known"))
    if batch_id:
        waiting = spark.read.parquet(lines_at).where(~F.col("known") & (F.col("batch_id") < batch_id)).select(lines.columns)
        late = waiting.join(orders.where(F.col("batch_id") == batch_id), "order_id")
        joined = joined.unionByName(late.select(*columns, "known"))
    joined.write.mode("overwrite").parquet(posixpath.join(lines_at, f"batch_id={batch_id}"))


def load_lines_with_orders(
    spark: SparkSession,
    lines_source: str,
    orders_source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> StreamingQuery | None:
    """Append every line with the customer, number and time of its order to a table exactly once.

    Either may come first, by any time; re-sent copies of an order add nothing.  What has
    arrived is stored below ``checkpoint``, and the joined lines go from there to the table.
    """
    lines, orders = (read_stream(spark, s, max_files_per_trigger) for s in (lines_source, orders_source))
    state, delivery = posixpath.join(checkpoint, "arrived"), posixpath.join(checkpoint, "delivery")
    _check_begun_with(spark, table, delivery)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        # A batch repeated after a failure may be on its way to the table: once stored in full, it stays as it is.
        if not _exists(spark, posixpath.join(state, "lines", f"batch_id={batch_id}", "_SUCCESS")):
            join_arrivals(batch, batch_id, state)
        stored_at = posixpath.join(state, "lines")
        stored = spark.readStream.schema(spark.read.parquet(stored_at).schema).parquet(stored_at)
        _append_to_table(stored.where("known").drop("known", "batch_id"), table, delivery, None)

    return run_stream(_arrivals(lines, orders).writeStream.foreachBatch(deliver), posixpath.join(checkpoint, "arrivals"), every)


# --- running aggregates ------------------------------------------------------


def hourly_order_counts(stream: DataFrame) -> DataFrame:
    return orders_ingest(stream).groupBy(utc_hour_start("placed_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("order_count")
    )


def daily_customer_orders(stream: DataFrame) -> DataFrame:
    """Distinct orders per (date, customer); customers per date are its key count."""
    return orders_ingest(stream).groupBy(utc_date("placed_at").alias("order_date"), "user_id").agg(
        F.count(F.lit(1)).alias("orders")
    )


def product_line_counts(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_lines")
    )


def basket_size_counts(stream: DataFrame) -> DataFrame:
    return stream.groupBy("order_id").agg(F.count("product_id").alias("basket_size"))


def run_running_aggregate(
    spark: SparkSession,
    source: str,
    build: Callable[[DataFrame], DataFrame],
    updates: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> StreamingQuery | None:
    """Keep an aggregate current as files land, writing changed rows per batch."""
    aggregated = build(read_stream(spark, source, max_files_per_trigger))
    return run_stream(
        aggregated.writeStream.outputMode("update").foreachBatch(keyed_update_sink(updates)), checkpoint, every
    )


def watermarked_hourly_counts(stream: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hourly counts that close an hour once the watermark passes it.

    Orders arriving more than ``lateness`` behind the latest placement time seen
    are dropped; copies of an order within the allowance count once.
    """
    return (
        stream.withWatermark("placed_at", lateness)
        .dropDuplicatesWithinWatermark(["order_id"])
        .groupBy(F.window("placed_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("order_count"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "order_count")
    )


# --- hours that close --------------------------------------------------------


def _closing(allowance_hours: int) -> Column:
    """When the hour ``window_start`` closes, in microseconds."""
    return F.unix_micros("window_start") + (1 + allowance_hours) * MICROS_PER_HOUR


def on_time_hourly_counts(stream: DataFrame, allowance_hours: int = 24) -> DataFrame:
    """Per hour of placement, the orders received before the hour closed, and the last receipt of any.

    An order's own time of receipt decides, so neither the order of files nor how
    they are batched matters.
    """
    hour = utc_hour_start("placed_at").alias("window_start")
    received = orders_ingest(stream).select(hour, "received_at")
    on_time = F.unix_micros("received_at") <= _closing(allowance_hours)
    return received.groupBy("window_start").agg(
        count_if(on_time).alias("order_count"), F.max("received_at").alias("last_received_at")
    )


def deliver_closed_hours(spark: SparkSession, updates: str, table: str, allowance_hours: int = 24) -> None:
    """Add the hours that have closed since the last delivery to ``table``.

    ``updates`` holds the running counts of :func:`on_time_hourly_counts`.  The latest
    receipt of any order tells the time.  Running again without new input repeats the
    last delivery in place.
    """
    upto = spark.read.parquet(posixpath.join(updates, "updates")).agg(F.max("batch_id")).first()[0]
    if upto is None:
        return
    hours = read_keyed_updates(spark, updates, ["window_start"], ["order_count", "last_received_at"])
    now = hours.agg(F.max(F.unix_micros("last_received_at"))).first()[0]
    closed = hours.where((F.col("order_count") > 0) & (_closing(allowance_hours) <= now)).drop("last_received_at")
    if _exists(spark, table):
        earlier = spark.read.parquet(table).where(F.col("delivery") < upto)
        closed = closed.join(earlier, ["window_start", "order_count"], "left_anti")
    closed.write.mode("overwrite").parquet(posixpath.join(table, f"delivery={upto}"))


def read_closed_hours(spark: SparkSession, table: str) -> DataFrame:
    """(``window_start``, ``order_count``) of every delivered hour.

    An hour is delivered again only if files received before its end were handed over
    after it had closed; the later count is the right one.
    """
    return spark.read.parquet(table).groupBy("window_start").agg(F.max_by("order_count", "delivery").alias("order_count"))


# --- runners over one folder of tables ---------------------------------------


def _paths(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = fresh_dir(spark, purpose)
    return posixpath.join(base, "table"), posixpath.join(base, "checkpoint")


def orders_stream_load_job(spark: SparkSession, root: str) -> DataFrame:
    table, checkpoint = _paths(spark, "orders-stream")
    load_orders(spark, table_path(root, "grocery_orders"), table, checkpoint)
    return spark.read.parquet(table)


def order_lines_stream_load_job(spark: SparkSession, root: str) -> DataFrame:
    table, checkpoint = _paths(spark, "lines-stream")
    load_lines(spark, table_path(root, "order_lines_prior"), table, checkpoint)
    return spark.read.parquet(table)


def stream_hourly_order_counts_job(spark: SparkSession, root: str) -> DataFrame:
    updates, checkpoint = _paths(spark, "hourly-stream")
    run_running_aggregate(spark, table_path(root, "grocery_orders"), hourly_order_counts, updates, checkpoint)
    return read_keyed_updates(spark, updates, ["window_start"], ["order_count"])


def stream_daily_active_customers_job(spark: SparkSession, root: str) -> DataFrame:
    updates, checkpoint = _paths(spark, "daily-stream")
    run_running_aggregate(spark, table_path(root, "grocery_orders"), daily_customer_orders, updates, checkpoint)
    return daily_active_customers(read_keyed_updates(spark, updates, ["order_date", "user_id"], ["orders"]))


def daily_active_customers(per_customer: DataFrame) -> DataFrame:
    return per_customer.groupBy("order_date").agg(
        F.sum("orders").cast("bigint").alias("order_count"), F.count("user_id").alias("customer_count")
    )


def stream_product_counts_job(spark: SparkSession, root: str) -> DataFrame:
    updates, checkpoint = _paths(spark, "product-stream")
    run_running_aggregate(spark, table_path(root, "order_lines_prior"), product_line_counts, updates, checkpoint)
    return read_keyed_updates(spark, updates, ["product_id"], ["total_lines"])


def stream_basket_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    updates, checkpoint = _paths(spark, "basket-stream")
    run_running_aggregate(spark, table_path(root, "order_lines_prior"), basket_size_counts, updates, checkpoint)
    return read_keyed_updates(spark, updates, ["order_id"], ["basket_size"])


def stream_watermarked_hourly_counts_job(spark: SparkSession, root: str) -> DataFrame:
    table, checkpoint = _paths(spark, "watermarked-stream")
    stream = watermarked_hourly_counts(read_stream(spark, table_path(root, "grocery_orders")))
    run_stream(stream.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)
    return spark.read.parquet(table)


def stream_lines_with_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """All prior lines of known orders with their orders' fields, joined as streams."""
    table, checkpoint = _paths(spark, "joined-stream")
    sources = (table_path(root, name) for name in ("order_lines_prior", "grocery_orders"))
    load_lines_with_orders(spark, *sources, table, checkpoint)
    return spark.read.parquet(table)


def stream_closed_hourly_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders per hour of placement, for the hours that closed a day after their end."""
    updates, checkpoint = _paths(spark, "closing-stream")
    run_running_aggregate(spark, table_path(root, "grocery_orders"), on_time_hourly_counts, updates, checkpoint)
    table = fresh_dir(spark, "closed-hours")
    deliver_closed_hours(spark, updates, table)
    return read_closed_hours(spark, table)


# --- the same results as batch SQL over the whole input ---------------------

STREAM_LINES_WITH_ORDERS_SQL = """
SELECT l.*, o.user_id, o.order_number, o.placed_at
FROM order_lines_prior l JOIN (SELECT DISTINCT * FROM grocery_orders) o ON l.order_id = o.order_id
"""

STREAM_CLOSED_HOURLY_COUNTS_SQL = """
WITH placed AS (
  SELECT DISTINCT order_id, epoch_us(received_at) AS received,
         CAST(floor(epoch_us(placed_at) / 3600000000) AS BIGINT) * 3600000000 AS hour
  FROM grocery_orders)
SELECT make_timestamp(hour) AS window_start, count(*) AS order_count
FROM placed
WHERE received <= hour + 25 * 3600000000 AND hour + 25 * 3600000000 <= (SELECT max(received) FROM placed)
GROUP BY hour
"""

ORDERS_STREAM_LOAD_SQL = "SELECT DISTINCT * FROM grocery_orders"

ORDER_LINES_STREAM_LOAD_SQL = "SELECT * FROM order_lines_prior"

STREAM_HOURLY_ORDER_COUNTS_SQL = """
SELECT make_timestamp(CAST(floor(epoch_us(placed_at) / 3600000000) AS BIGINT) * 3600000000) AS window_start,
       count(DISTINCT order_id) AS order_count
FROM grocery_orders GROUP BY 1
"""

STREAM_DAILY_ACTIVE_CUSTOMERS_SQL = """
SELECT CAST(timezone('UTC', placed_at) AS DATE) AS order_date, count(DISTINCT order_id) AS order_count,
       count(DISTINCT user_id) AS customer_count
FROM grocery_orders GROUP BY 1
"""

STREAM_PRODUCT_COUNTS_SQL = """
SELECT product_id, count(*) AS total_lines FROM order_lines_prior
WHERE product_id IS NOT NULL GROUP BY product_id
"""

STREAM_BASKET_SIZES_SQL = """
SELECT order_id, count(product_id) AS basket_size FROM order_lines_prior GROUP BY order_id
"""
