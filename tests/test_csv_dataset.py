"""Loading the order tables from a folder of CSV files."""

import posixpath

import pyarrow.parquet as pq
import pytest

from cartlens.plans import exercises
from cartlens.plans.profiling import imported_dataset_profile
from cartlens.sources.csv import CSV_FILES, csv_scan_quoted, import_csv_dataset, load_csv_dataset, write_csv
from cartlens.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(spark, odd, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("csv"))
    for name, (file, _) in CSV_FILES.items():
        table = read_table(spark, odd, name)
        write_csv(table.select(*reversed(table.columns)), posixpath.join(out, file))
    return out


def test_loaded_tables_equal_their_sources(spark, odd, folder):
    tables = load_csv_dataset(spark, folder)
    assert set(tables) == set(CSV_FILES)
    for name, table in tables.items():
        source = read_table(spark, odd, name)
        assert table.dtypes == source.dtypes
        assert table.exceptAll(source).isEmpty() and source.exceptAll(table).isEmpty(), name


def test_jobs_run_on_an_imported_folder_without_train_lines(spark, odd, tmp_path):
    files, root = tmp_path / "csv", str(tmp_path / "tables")
    for name, (file, _) in CSV_FILES.items():
        if name != "order_lines_train":
            write_csv(read_table(spark, odd, name), str(files / file))
    assert set(import_csv_dataset(spark, str(files), root)) == set(CSV_FILES) - {"order_lines_train"}
    assert exercises.top_products_job(spark, root).collect() == exercises.top_products_job(spark, odd).collect()


def test_profile_of_an_imported_folder(spark, odd, folder, tmp_path):
    found = {(r[0], r[1]): tuple(r[2:]) for r in imported_dataset_profile(spark, folder, str(tmp_path / "tables")).collect()}
    expected = {}
    for name in CSV_FILES:
        table = pq.read_table(f"{odd}/{name}.parquet").to_pydict()
        kinds = dict(read_table(spark, odd, name).dtypes)
        for column, values in table.items():
            known = [v for v in values if v is not None]
            expected[name, column] = (kinds[column], len(values), len(values) - len(known), len(set(known)))
    assert found == expected


def test_missing_columns_are_null_and_a_missing_table_is_an_error(spark, tmp_path):
    (tmp_path / "orders.csv").write_text("user_id,order_id,extra\n7,1,x\n", encoding="utf-8")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load_csv_dataset(spark, str(tmp_path))
    for file, header in (("products.csv", "product_id"), ("aisles.csv", "aisle_id"), ("departments.csv", "department_id"), ("order_products__prior.csv", "order_id")):
        (tmp_path / file).write_text(f"{header}\n1\n", encoding="utf-8")
    row = load_csv_dataset(spark, str(tmp_path))["grocery_orders"].first()
    assert (row["order_id"], row["user_id"], row["placed_at"]) == (1, 7, None)


def test_a_large_file_is_read_by_several_tasks(spark, tmp_path):
    path = tmp_path / "large.csv"
    path.write_text("product_id\n" + "1234567\n" * 2_000_000, encoding="utf-8")
    assert csv_scan_quoted(spark, str(path), "product_id bigint").rdd.getNumPartitions() > 1
