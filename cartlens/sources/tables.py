"""The grocery tables and how to read them from one root folder.

Each table is stored as ``<root>/<name>.parquet`` (a file or a folder of part
files).  Reading is lazy: only the columns and rows a query uses are scanned.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Tables of the order dataset, in the order the load and profile reports list them.
ORDER_TABLES = (
    "aisles",
    "departments",
    "order_lines_prior",
    "order_lines_train",
    "grocery_orders",
    "products",
)
# The order dataset plus the raw catalog update lines.
ALL_TABLES = ORDER_TABLES + ("catalog_feed_lines",)
# Tables a dataset may lack without failing the load.
OPTIONAL_TABLES = ("order_lines_train",)


def table_path(root: str, name: str) -> str:
    return posixpath.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read one table; Parquet keeps the stored schema and column order."""
    return spark.read.parquet(table_path(root, name))


def load_dataset(
    spark: SparkSession,
    root: str,
    tables: Iterable[str] = ORDER_TABLES,
    optional: Iterable[str] = OPTIONAL_TABLES,
) -> dict[str, DataFrame]:
    """Read every named table under ``root`` into a name-to-DataFrame mapping.

    A table listed in ``optional`` whose file is missing is left out instead of
    failing the load.  The mapping keeps the order of ``tables``.
    """
    optional = set(optional)
    out: dict[str, DataFrame] = {}
    for name in tables:
        try:
            out[name] = read_table(spark, root, name)
        except AnalysisException as exc:
            if name in optional and "PATH_NOT_FOUND" in str(exc.getCondition() or exc):
                continue
            raise
    return out


def optional_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The table if its file exists under ``root``, else None."""
    return load_dataset(spark, root, (name,), optional=(name,)).get(name)
