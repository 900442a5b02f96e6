"""CSV reading and writing with both escape conventions (files made up for the test)."""

from pyspark.sql import functions as F

from cartlens.plans.roundtrip import typed_products
from cartlens.sources.csv import csv_scan, csv_scan_quoted, write_csv
from tests.oracle import spark_rows


def test_zero_padded_hours_and_empty_fields(spark, tmp_path):
    path = tmp_path / "orders.csv"
    path.write_text("order_id,user_id,order_hour_of_day\n1,7,08\n2,,00\n", encoding="utf-8")
    df = csv_scan(spark, str(path))
    assert dict(df.dtypes)["order_hour_of_day"] == "int"
    assert spark_rows(df) == [(1, 7, 8), (2, None, 0)]


def test_header_only_file_has_no_rows(spark, tmp_path):
    path = tmp_path / "empty.csv"
    path.write_text("product_id,product_name,aisle_id,department_id\n", encoding="utf-8")
    df = csv_scan_quoted(spark, str(path))
    assert df.count() == 0
    assert {t for _, t in df.dtypes} == {"string"}


def test_explicit_schema_rejects_a_reordered_header(spark, tmp_path):
    import pytest

    path = tmp_path / "p.csv"
    path.write_text("product_name,product_id\nBanana,1\n", encoding="utf-8")
    with pytest.raises(Exception):
        csv_scan(spark, str(path), "product_id bigint, product_name string").collect()


def test_doubled_quote_round_trip_keeps_every_character(spark, tmp_path):
    # Made-up names with quotes, commas, blanks, a line break, a backslash,
    # decomposed accents, CJK text, an empty string and a null.
    names = ['9" Round', "a, b", "  lead and trail  ", "two\nlines", "back\\slash", "Crème",
             "抹茶 김치", "", None, '"quoted"', "x" * 600]
    rows = [(i, n, i % 3 or None, 5) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "product_id bigint, product_name string, aisle_id int, department_id int")
    path = write_csv(df, str(tmp_path / "products"))
    back = typed_products(csv_scan_quoted(spark, path, multi_line=True))
    assert sorted(spark_rows(back), key=repr) == sorted(spark_rows(df), key=repr)
    written = "".join(p.read_text(encoding="utf-8") for p in (tmp_path / "products").glob("part-*"))
    assert '2,"  lead and trail  ",2,5\n' in written and '0,"9"" Round",,5\n' in written
    assert '7,"",1,5\n' in written and "8,,2,5\n" in written and "4,back\\slash,1,5\n" in written
