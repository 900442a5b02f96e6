"""Where jobs keep the files they write: checkpoints, stream state and tables.

Jobs that write (stream sinks and checkpoints, validated tables, CSV round trips,
lineage cuts) put their files below the folder the cluster names in
``spark.checkpoint.dir``, so every executor sees them and they survive the loss
of an executor.  Only a local-mode session without that setting gets a fresh
private folder; on a cluster the setting is required.
"""

from __future__ import annotations

import posixpath
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Folders handed out by fresh_dir and not removed since.
_made: set[str] = set()
# Folders of the tables to remove at the end of the innermost block of passing_tables; each thread has its own.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)
# Whether Spark removes a query's shuffle files when the query ends.
_TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_tidy_lock = threading.Lock()
# Writes under way, and the session's own setting from before the first of them.
_tidying: dict[str, object] = {"writes": 0, "before": None}


def work_root(spark: SparkSession) -> str:
    """The shared folder for files written by jobs (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartlens-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the work root for one run of one job."""
    path = posixpath.join(work_root(spark), f"{purpose}-{uuid.uuid4().hex}")
    _made.add(path)
    return path


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet table to ``path`` and remove the shuffle files that this took.

    Spark otherwise keeps them until the driver happens to collect garbage, so a job of
    many steps would fill the disks with the shuffles of all its steps.
    """
    conf = df.sparkSession.conf
    with _tidy_lock:
        if not _tidying["writes"]:
            _tidying["before"] = conf.get(_TIDY)
            conf.set(_TIDY, "true")
        _tidying["writes"] += 1
    try:
        df.write.parquet(path)
    finally:
        with _tidy_lock:
            _tidying["writes"] -= 1
            if not _tidying["writes"]:
                conf.set(_TIDY, _tidying["before"])


def cut_lineage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table under the shared work folder and read it back.

    The result's lineage starts at that table, so a lost executor recomputes
    nothing before it, and a result used by several later steps is computed
    once.  Parquet is written in one pass (an RDD checkpoint would compute the
    data twice) and read back with column pruning.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    write_table(df, path)
    return spark.read.parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`cut_lineage` writes within this block when the block ends.

    What is needed after it must be written below :func:`fresh_dir` within the block.
    """
    written: list[str] = []
    outer = _passing.set(written)
    try:
        yield
    finally:
        _passing.reset(outer)
        for path in written:
            remove_written(spark, path)


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a folder that this process got from :func:`fresh_dir`; refuse any other."""
    if path not in _made:
        raise ValueError(f"not a folder made by this run: {path}")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    _made.discard(path)
