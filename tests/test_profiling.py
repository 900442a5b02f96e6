from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cartlens.functions.text import name_key_text
from cartlens.plans import profiling as pr
from tests.oracle import assert_same, spark_rows

CASES = {
    "row_counts": (pr.row_counts_job, pr.ROW_COUNTS_SQL),
    "null_profile": (pr.null_profile_job, pr.NULL_PROFILE_SQL),
    "duplicate_rows_report": (pr.duplicate_rows_report_job, pr.DUPLICATE_ROWS_REPORT_SQL),
    "orphan_references": (pr.orphan_references_job, pr.ORPHAN_REFERENCES_SQL),
    "unsold_products": (pr.unsold_products_job, pr.UNSOLD_PRODUCTS_SQL),
    "unused_aisles_departments": (pr.unused_aisles_departments_job, pr.UNUSED_AISLES_DEPARTMENTS_SQL),
    "aisle_department_spread": (pr.aisle_department_spread_job, pr.AISLE_DEPARTMENT_SPREAD_SQL),
    "schema_report": (pr.schema_report_job, pr.SCHEMA_REPORT_SQL),
    "dataset_load_profile": (pr.dataset_load_profile_job, pr.DATASET_LOAD_PROFILE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profiles_match_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(job(spark, root), root, sql)


def test_load_profile_accepts_missing_train(spark, tmp_path, sf0001):
    import shutil

    for t in ("aisles", "departments", "order_lines_prior", "grocery_orders", "products"):
        shutil.copy(f"{sf0001}/{t}.parquet", tmp_path / f"{t}.parquet")
    rows = spark_rows(pr.dataset_load_profile_job(spark, str(tmp_path)))
    assert {r[0] for r in rows} == {"aisles", "departments", "order_lines_prior", "grocery_orders", "products"}
    counts = {r[0]: r[4] for r in rows}
    assert counts["products"] == pq.ParquetFile(f"{sf0001}/products.parquet").metadata.num_rows


def test_name_collisions_match_brute_force(spark, odd):
    got = {r[0]: (r[1], tuple(r[2])) for r in pr.product_name_collisions_job(spark, odd).collect()}
    table = pq.read_table(f"{odd}/products.parquet").to_pylist()
    groups = defaultdict(list)
    for row in table:
        if row["product_name"] is not None:
            groups[name_key_text(row["product_name"])].append(row["product_id"])
    want = {k: (len(v), tuple(sorted(v))) for k, v in groups.items() if len(v) >= 2}
    assert got == want


def test_name_key_ignores_case_blanks_and_composition():
    decomposed = "Cre\u0300me  Brule\u0301e "
    assert name_key_text(decomposed) == name_key_text("crème brulée")
    assert name_key_text("Crème-Brûlée") != name_key_text("Crème Brûlée")


def test_columns_are_profiled_one_by_one(spark):
    # Repeated rows, nulls, both zeros, not-a-number, an empty text, composed and decomposed letters, and an empty table.
    rows = [(1, 0.0, "\u00e9"), (1, -0.0, "e\u0301"), (2, float("nan"), ""), (2, float("nan"), ""), (None, None, None)]
    tables = {
        "known": spark.createDataFrame(rows, "id long, share double, name string"),
        "empty": spark.createDataFrame([], "id int"),
    }
    found = pr.column_profile(tables)
    # An expanded row would hold every column once for each column, and tasks would keep them all.
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in found.collect()} == {
        ("known", "id", "bigint", 5, 1, 2), ("known", "share", "double", 5, 1, 2), ("known", "name", "string", 5, 1, 3),
        ("empty", "id", "int", 0, 0, 0),
    }
