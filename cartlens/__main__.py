"""Run one job over a folder of tables and write its result as Parquet.

    spark-submit --py-files cartlens.zip cartlens/__main__.py \\
        cartlens.plans.exercises:top_products_job <root> <out>

The first argument names a ``module:function`` taking ``(spark, root)``; the
result is written to the output folder (overwritten if it exists).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cartlens")
    parser.add_argument("job", help="module:function taking (spark, root)")
    parser.add_argument("root", help="folder holding <table>.parquet")
    parser.add_argument("out", help="output folder for the result")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(module_name), function_name)
    spark = SparkSession.builder.appName(f"cartlens {function_name}").getOrCreate()
    job(spark, args.root).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
