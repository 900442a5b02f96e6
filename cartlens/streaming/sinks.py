"""Exactly-once sinks for streaming results.

* Append-only results use Spark's file sink, whose commit log under the
  output folder makes each micro-batch visible exactly once, whatever stops,
  restarts or task retries happen.
* Aggregates in update mode go through ``keyed_update_sink``: each micro-batch
  writes its changed rows into its own ``updates/batch_id=<n>`` partition with
  dynamic partition overwrite, so a batch replayed after a failure replaces its
  own output instead of adding to it.  ``read_keyed_updates`` returns, for each
  key, the row of the latest batch, which in update mode is its current value.
* ``compact_keyed_updates`` folds everything up to a batch into a snapshot
  (``snapshots/upto=<n>``); readers then start from the newest snapshot and
  read only the batches after it, so reads do not grow with the stream's age.
  Older partitions are left in place for the storage's retention rules.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _updates(path: str) -> str:
    return posixpath.join(path, "updates")


def _snapshots(path: str) -> str:
    return posixpath.join(path, "snapshots")


def keyed_update_sink(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(_updates(path))
        )

    return write


def _latest_snapshot(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    try:
        snapshots = spark.read.parquet(_snapshots(path))
    except AnalysisException:
        return None, -1
    upto = snapshots.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    return snapshots.where(F.col("upto") == upto).drop("upto"), upto


def read_keyed_updates(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Current value per key: the newest snapshot, overridden by later batches."""
    snapshot, upto = _latest_snapshot(spark, path)
    updates = spark.read.parquet(_updates(path)).where(F.col("batch_id") > upto)
    rows = updates.select(*keys, *values, "batch_id")
    if snapshot is not None:
        rows = snapshot.select(*keys, *values, F.lit(upto).cast("long").alias("batch_id")).unionByName(rows)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


def compact_keyed_updates(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> int:
    """Write the current values as a snapshot up to the latest batch; returns that batch id.

    Re-running writes the same snapshot again (overwrite of its own partition).
    """
    upto = spark.read.parquet(_updates(path)).agg(F.max("batch_id")).first()[0]
    if upto is None:
        return -1
    current = read_keyed_updates(spark, path, keys, values)
    (
        current.withColumn("upto", F.lit(upto).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("upto")
        .parquet(_snapshots(path))
    )
    return upto
