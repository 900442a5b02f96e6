"""Load, schema, count, null, duplicate and reference profiles of the tables.

Profiles are computed as one aggregate per table, stacked with
``unionByName``; schema reports read only Parquet footers.  Reference checks
anti-join each child column against the distinct parent keys, so a hot child
value costs one probe per row and nothing is broadcast that grows with orders
(the catalog tables are small enough for Spark to broadcast on its own).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from cartlens.functions.expressions import count_if
from cartlens.functions.text import name_key
from cartlens.sources.csv import import_csv_dataset
from cartlens.sources.tables import ALL_TABLES, ORDER_TABLES, load_dataset, read_table

SCHEMA_REPORT_TYPE = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("ordinal", IntegerType(), False),
        StructField("column_name", StringType(), False),
        StructField("data_type", StringType(), False),
        StructField("nullable", BooleanType(), False),
    ]
)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def schema_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every column of every table, in stored order, from schemas alone (no rows read)."""
    spark = next(iter(tables.values())).sparkSession
    rows = [
        (name, i + 1, field.name, field.dataType.simpleString(), bool(field.nullable))
        for name, df in tables.items()
        for i, field in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, SCHEMA_REPORT_TYPE)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) per table, copies and all-null rows included."""
    return _union_all(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name, df in tables.items()
        ]
    )


def dataset_load_profile(spark: SparkSession, root: str) -> DataFrame:
    """Load the order tables from one folder; columns with each table's row count.

    The train lines are optional: a missing file contributes no rows.
    """
    tables = load_dataset(spark, root, ORDER_TABLES)
    schema = schema_report(tables)
    counts = row_counts(tables)
    return schema.join(counts, "table_name", "inner").select(
        "table_name", "ordinal", "column_name", "data_type", "row_count"
    )


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and nulls per table and column; one aggregate scan per table."""
    frames = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
        )
        stacked = agg.select(
            F.lit(name).alias("table_name"),
            F.col("__rows").alias("row_count"),
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
                        for i, c in enumerate(cols)
                    ]
                )
            ).alias("c"),
        )
        frames.append(stacked.select("table_name", "c.column_name", "row_count", "c.null_count"))
    return _union_all(frames)


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Type, rows, nulls and exact distinct values of every column of every table.

    Each column is grouped on its own, so that a task holds the values of one column and not of all.
    """
    frames = []
    for name, df in tables.items():
        for column, kind in df.dtypes:
            values = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("copies"))
            missing = F.when(F.col("value").isNull(), F.col("copies"))
            frames.append(
                values.agg(
                    F.coalesce(F.sum("copies"), F.lit(0)).alias("row_count"),
                    F.coalesce(F.sum(missing), F.lit(0)).alias("null_count"),
                    count_if(F.col("value").isNotNull()).alias("distinct_count"),
                ).select(
                    F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.lit(kind).alias("data_type"),
                    "row_count", "null_count", "distinct_count",
                )
            )
    return _union_all(frames)


def imported_dataset_profile(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Store a folder of CSV files as typed tables under ``root`` and profile what was stored."""
    stored = import_csv_dataset(spark, folder, root)
    return column_profile(load_dataset(spark, root, stored))


def duplicate_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Exact copies and repeated first-column keys per table.

    Rows are grouped by every column (nulls equal), which Spark pre-aggregates
    on the map side, so even a row stored millions of times shuffles once per
    task.  The two one-row aggregates of each table are stacked and folded per
    table name, so no join is needed.
    """
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        rows = groups.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ).select(
            F.lit(name).alias("table_name"), "row_count", "distinct_rows",
            F.lit(None).cast("bigint").alias("repeated_keys"),
        )
        first = df.columns[0]
        keys = (
            df.where(F.col(first).isNotNull())
            .groupBy(first)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(count_if(F.col("n") >= 2).alias("repeated_keys"))
            .select(
                F.lit(name).alias("table_name"),
                F.lit(None).cast("bigint").alias("row_count"),
                F.lit(None).cast("bigint").alias("distinct_rows"),
                "repeated_keys",
            )
        )
        frames.extend([rows, keys])
    folded = _union_all(frames).groupBy("table_name").agg(
        F.max("row_count").alias("row_count"),
        F.max("distinct_rows").alias("distinct_rows"),
        F.max("repeated_keys").alias("repeated_keys"),
    )
    return folded.select(
        "table_name",
        "row_count",
        "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("extra_copies"),
        "repeated_keys",
    )


# (child table, child column, parent table, parent column) of every reference.
REFERENCES = (
    ("products", "aisle_id", "aisles", "aisle_id"),
    ("products", "department_id", "departments", "department_id"),
    ("order_lines_prior", "order_id", "grocery_orders", "order_id"),
    ("order_lines_prior", "product_id", "products", "product_id"),
    ("order_lines_train", "order_id", "grocery_orders", "order_id"),
    ("order_lines_train", "product_id", "products", "product_id"),
)


def orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null and orphan child rows for each reference; always one row per reference.

    Child rows are counted per value before the join, so a value on very many rows is one row there.
    """
    frames = []
    for child, column, parent, key in REFERENCES:
        parent_keys = (
            tables[parent].select(F.col(key).alias("__v")).where(F.col("__v").isNotNull()).distinct()
        ).withColumn("__found", F.lit(True))
        values = tables[child].groupBy(F.col(column).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
        probe = values.join(parent_keys, "__v", "left")
        orphan = F.col("__v").isNotNull() & F.col("__found").isNull()
        frames.append(
            probe.agg(
                F.coalesce(F.sum(F.when(F.col("__v").isNull(), F.col("__n"))), F.lit(0)).alias("null_rows"),
                F.coalesce(F.sum(F.when(orphan, F.col("__n"))), F.lit(0)).alias("orphan_rows"),
                count_if(orphan).alias("orphan_values"),
            ).select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "null_rows",
                "orphan_rows",
                "orphan_values",
            )
        )
    return _union_all(frames)


def unsold_products(products: DataFrame, *line_tables: DataFrame) -> DataFrame:
    """Catalog rows whose product never appears on any line.

    Lines are first reduced to their distinct product ids (at most the catalog
    size), so the anti-join never moves the line table itself.
    """
    sold = _union_all([t.select("product_id") for t in line_tables]).where(
        F.col("product_id").isNotNull()
    ).distinct()
    return products.join(sold, "product_id", "left_anti").select(
        "product_id", "product_name", "aisle_id", "department_id"
    )


def unused_aisles_departments(
    aisles: DataFrame, departments: DataFrame, products: DataFrame
) -> DataFrame:
    """Aisles and departments that no catalog product points to."""
    aisle_rows = (
        aisles.distinct()
        .join(products.select("aisle_id").where(F.col("aisle_id").isNotNull()), "aisle_id", "left_anti")
        .select(F.lit("aisle").alias("node_level"), F.col("aisle_id").alias("node_id"), F.col("aisle").alias("name"))
    )
    department_rows = (
        departments.distinct()
        .join(
            products.select("department_id").where(F.col("department_id").isNotNull()),
            "department_id",
            "left_anti",
        )
        .select(
            F.lit("department").alias("node_level"),
            F.col("department_id").alias("node_id"),
            F.col("department").alias("name"),
        )
    )
    return aisle_rows.unionByName(department_rows)


def product_name_collisions(products: DataFrame) -> DataFrame:
    """Names shared by two or more products once case, blank runs and Unicode
    composition are ignored, with the sorted ids that share each name."""
    keyed = products.where(F.col("product_name").isNotNull()).select(
        name_key("product_name").alias("name_key"), "product_id"
    )
    return (
        keyed.groupBy("name_key")
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            F.sort_array(F.collect_list("product_id")).alias("product_ids"),
        )
        .where(F.col("product_count") >= 2)
    )


def aisle_department_spread(products: DataFrame) -> DataFrame:
    """Aisles whose products sit in two or more departments."""
    return (
        products.where(F.col("aisle_id").isNotNull() & F.col("department_id").isNotNull())
        .groupBy("aisle_id")
        .agg(
            F.count_distinct("department_id").alias("department_count"),
            F.count(F.lit(1)).alias("product_count"),
            F.sort_array(F.collect_set("department_id")).alias("department_ids"),
        )
        .where(F.col("department_count") >= 2)
    )


# --- SQL statements of the same results, over views named after the tables ---

STORED_COLUMNS = {
    "aisles": ("aisle_id", "aisle"),
    "departments": ("department_id", "department"),
    "order_lines_prior": ("order_id", "product_id", "add_to_cart_order", "reordered"),
    "order_lines_train": ("order_id", "product_id", "add_to_cart_order", "reordered"),
    "grocery_orders": (
        "order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day",
        "days_since_prior_order", "placed_at", "received_at",
    ),
    "products": ("product_id", "product_name", "aisle_id", "department_id"),
    "catalog_feed_lines": ("feed_file", "line_no", "line"),
}

ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in ALL_TABLES
)

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
    f"count(*) - count({c}) AS null_count FROM {t}"
    for t in ALL_TABLES
    for c in STORED_COLUMNS[t]
)

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
  (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS extra_copies,
  (SELECT count(*) FROM (SELECT {STORED_COLUMNS[t][0]} FROM {t} WHERE {STORED_COLUMNS[t][0]} IS NOT NULL
     GROUP BY 1 HAVING count(*) >= 2)) AS repeated_keys"""
    for t in ALL_TABLES
)

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table,
  count(*) FILTER (WHERE ch.{col} IS NULL) AS null_rows,
  count(*) FILTER (WHERE ch.{col} IS NOT NULL AND ch.{col} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL)) AS orphan_rows,
  count(DISTINCT ch.{col}) FILTER (WHERE ch.{col} IS NOT NULL AND ch.{col} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL)) AS orphan_values
FROM {c} ch"""
    for c, col, p, k in REFERENCES
)

UNSOLD_PRODUCTS_SQL = """
SELECT product_id, product_name, aisle_id, department_id FROM products
WHERE product_id NOT IN (SELECT product_id FROM order_lines_prior WHERE product_id IS NOT NULL
                         UNION SELECT product_id FROM order_lines_train WHERE product_id IS NOT NULL)
"""

UNUSED_AISLES_DEPARTMENTS_SQL = """
SELECT DISTINCT 'aisle' AS node_level, aisle_id AS node_id, aisle AS name FROM aisles
WHERE aisle_id NOT IN (SELECT aisle_id FROM products WHERE aisle_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'department', department_id, department FROM departments
WHERE department_id NOT IN (SELECT department_id FROM products WHERE department_id IS NOT NULL)
"""

AISLE_DEPARTMENT_SPREAD_SQL = """
SELECT aisle_id, count(DISTINCT department_id) AS department_count, count(*) AS product_count,
       list_sort(list(DISTINCT department_id)) AS department_ids
FROM products WHERE aisle_id IS NOT NULL AND department_id IS NOT NULL
GROUP BY aisle_id HAVING count(DISTINCT department_id) >= 2
"""

SCHEMA_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(ordinal AS INTEGER) AS ordinal, column_name,
  CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                 WHEN 'DOUBLE' THEN 'double' ELSE 'timestamp' END AS data_type, true AS nullable
FROM (SELECT row_number() OVER () AS ordinal, column_name, column_type AS data_type
      FROM (DESCRIBE SELECT * FROM {t}))"""
    for t in ALL_TABLES
)


DATASET_LOAD_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(ordinal AS INTEGER) AS ordinal, column_name,
  CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                 WHEN 'DOUBLE' THEN 'double' ELSE 'timestamp' END AS data_type,
  (SELECT count(*) FROM {t}) AS row_count
FROM (SELECT row_number() OVER () AS ordinal, column_name, column_type AS data_type
      FROM (DESCRIBE SELECT * FROM {t}))"""
    for t in ORDER_TABLES
)


# --- runners ------------------------------------------------------------------


def schema_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Every column of every table, in stored order, from schemas alone (no rows read)."""
    return schema_report(load_dataset(spark, root, ALL_TABLES))


def row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, row_count) per table, copies and all-null rows included."""
    return row_counts(load_dataset(spark, root, ALL_TABLES))


def dataset_load_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the order tables from one folder; columns with each table's row count."""
    return dataset_load_profile(spark, root)


def null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows and nulls per table and column; one aggregate scan per table."""
    return null_profile(load_dataset(spark, root, ALL_TABLES))


def duplicate_rows_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies and repeated first-column keys per table."""
    return duplicate_rows_report(load_dataset(spark, root, ALL_TABLES))


def orphan_references_job(spark: SparkSession, root: str) -> DataFrame:
    """Null and orphan child rows for each reference; always one row per reference.

    Child rows are counted per value before the join, so a value on very many rows is one row there.
    """
    return orphan_references(load_dataset(spark, root, ORDER_TABLES))


def unsold_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows whose product never appears on any line."""
    return unsold_products(
        read_table(spark, root, "products"),
        read_table(spark, root, "order_lines_prior"),
        read_table(spark, root, "order_lines_train"),
    )


def unused_aisles_departments_job(spark: SparkSession, root: str) -> DataFrame:
    """Aisles and departments that no catalog product points to."""
    return unused_aisles_departments(
        read_table(spark, root, "aisles"),
        read_table(spark, root, "departments"),
        read_table(spark, root, "products"),
    )


def product_name_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    """Names shared by two or more products once case, blank runs and Unicode composition are
    ignored, with the sorted ids that share each name."""
    return product_name_collisions(read_table(spark, root, "products"))


def aisle_department_spread_job(spark: SparkSession, root: str) -> DataFrame:
    """Aisles whose products sit in two or more departments."""
    return aisle_department_spread(read_table(spark, root, "products"))
