"""CSV round trips of the product catalog, as the profiling scripts read it."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.runtime import fresh_dir
from cartlens.sources.csv import csv_scan, csv_scan_quoted, write_csv
from cartlens.sources.tables import read_table

PRODUCT_TYPES = {"product_id": "bigint", "product_name": "string", "aisle_id": "int", "department_id": "int"}


def typed_products(df: DataFrame) -> DataFrame:
    """Cast inferred product columns to the catalog's types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in PRODUCT_TYPES.items()])


def csv_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Products written as CSV with Spark's defaults and read back with inferred types."""
    path = write_csv(
        read_table(spark, root, "products"),
        posixpath.join(fresh_dir(spark, "csv"), "products"),
        doubled_quotes=False,
    )
    return csv_scan(spark, path)


def csv_scan_quoted_job(spark: SparkSession, root: str) -> DataFrame:
    """Products round-tripped through doubled-quote CSV: equal to the table as a multiset."""
    path = write_csv(
        read_table(spark, root, "products"), posixpath.join(fresh_dir(spark, "csv"), "products")
    )
    inferred = csv_scan_quoted(spark, path, multi_line=True).schema
    # Names that all look like numbers must keep their leading zeros.
    columns = ", ".join(f"{f.name} {'string' if f.name == 'product_name' else f.dataType.simpleString()}" for f in inferred)
    return typed_products(csv_scan_quoted(spark, path, columns, multi_line=True))


CSV_SCAN_QUOTED_SQL = "SELECT product_id, product_name, aisle_id, department_id FROM products"
