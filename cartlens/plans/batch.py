"""The whole order-analysis run as one batch job.

Loads the five order tables from one folder, profiles them, computes every
exercise and writes each result as its own Parquet table under an output
folder.  Each output reads only the columns it needs from the source tables;
none is cached, since the large outputs (labelled lines, basket classes) are
as big as their inputs.  The job returns one row per output table with its
path and row count, read back from the written files.
"""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.plans import exercises as ex
from cartlens.plans.profiling import row_counts, schema_report
from cartlens.runtime import fresh_dir
from cartlens.sources.tables import load_dataset

BATCH_TABLES = ("grocery_orders", "products", "aisles", "departments", "order_lines_prior")


def exercise_outputs(spark: SparkSession, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    orders, products = tables["grocery_orders"], tables["products"]
    aisles, departments = tables["aisles"], tables["departments"]
    lines = tables["order_lines_prior"]
    return {
        "schema_report": schema_report(tables),
        "row_counts": row_counts(tables),
        "dataset_overview": ex.dataset_overview(orders, products, aisles, departments),
        "top_aisles": ex.top_aisles(products, aisles, departments),
        "top_products": ex.top_products(orders, lines, products),
        "avg_orders_per_user": ex.avg_orders_per_user(orders),
        "peak_order_hours": ex.peak_order_hours(orders),
        "top_users": ex.top_users(orders, lines),
        "top_departments": ex.top_departments(lines, products, departments),
        "reorder_labels": ex.reorder_labels(lines),
        "basket_sizes": ex.basket_sizes(lines),
        "basket_size_levels": ex.basket_size_levels(lines),
    }


def order_analytics_batch(
    spark: SparkSession, root: str, out_dir: str, parallel_writes: int = 4
) -> DataFrame:
    """Write every exercise result under ``out_dir``; one summary row per output.

    The outputs are independent jobs, so up to ``parallel_writes`` of them are
    submitted at once and share the cluster instead of running one after another.
    """
    tables = load_dataset(spark, root, BATCH_TABLES, optional=())
    outputs = exercise_outputs(spark, tables)
    paths = {name: posixpath.join(out_dir, name) for name in outputs}

    def write(name: str) -> None:
        outputs[name].write.mode("overwrite").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        for done in [pool.submit(write, name) for name in outputs]:
            done.result()
    summaries = [
        spark.read.parquet(path)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("output_table"), F.lit(path).alias("path"), "row_count")
        for name, path in paths.items()
    ]
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def order_analytics_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """Write every exercise result under ``out_dir``; one summary row per output."""
    return order_analytics_batch(spark, root, fresh_dir(spark, "order-analytics"))
