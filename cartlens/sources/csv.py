"""CSV files with a header row, read and written with Spark's CSV source.

Two escape conventions are in use for the same kind of file:

* ``csv_scan`` reads with Spark's defaults: a backslash escapes a quote inside
  a quoted field.  A doubled quote (``"9"" Round"``) is then not an escape,
  so such a field is split at its comma and later fields shift.
* ``csv_scan_quoted`` reads with the doubled-quote convention (``escape='"'``):
  ``""`` inside a quoted field is one literal quote and a backslash is an
  ordinary character.  Quoted fields may span lines if asked for.

Both infer column types from the data unless a schema is given; with a schema
the header must name the same columns (``enforceSchema=False``), so a file
whose columns are in another order fails instead of binding by position.
"""

from __future__ import annotations

import posixpath
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType, TimestampType

from cartlens.sources.tables import OPTIONAL_TABLES, table_path


def _reader(spark: SparkSession, schema: StructType | str | None):
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    if schema is None:
        return reader.option("inferSchema", True)
    return reader.schema(schema).option("enforceSchema", False)


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV with a header and the default backslash escape."""
    return _reader(spark, schema).csv(path)


# Spark turns any field equal to ``nullValue`` into null, quoted or not; a NUL
# character, which text fields do not hold, keeps a quoted empty field ("")
# an empty string while an empty unquoted field still reads as null.
NULL_MARKER = "\u0000"


def csv_scan_quoted(
    spark: SparkSession, path: str, schema: StructType | str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read CSV with a header where a doubled quote is a literal quote.

    An empty unquoted field is null and ``""`` is an empty string.  Large files
    are read by several tasks; ``multi_line`` accepts line breaks inside quoted
    fields, at the price of one task per file.
    """
    return (
        _reader(spark, schema)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_MARKER)
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# What makes a field need quotes: being empty, an outer blank, or a comma, quote or line break anywhere.
NEEDS_QUOTES = r'^$|^\s|\s$|[,"\r\n]'


def _csv_field(name: str, kind: DataType) -> Column:
    """A value as text that ``csv_scan_quoted`` reads back; a null is nothing at all."""
    text = F.date_format(name, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") if kind == TimestampType() else F.col(name).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), "").when(text.rlike(NEEDS_QUOTES), quoted).otherwise(text)


def write_csv(df: DataFrame, path: str, doubled_quotes: bool = True) -> str:
    """Write ``df`` as CSV files with a header.

    With ``doubled_quotes`` a field that is empty, starts or ends with a blank, or
    holds a comma, quote or line break is quoted with its quotes doubled, and a null
    is an empty unquoted field.  Spark's CSV writer leaves outer blanks unquoted, so
    lines are put together here.  Otherwise Spark's default backslash escape is used.
    """
    if not doubled_quotes:
        df.write.mode("overwrite").option("header", True).csv(path)
        return path
    line = F.concat_ws(",", *[_csv_field(f.name, f.dataType) for f in df.schema])
    # Every task writes one file, whose first row follows the header.
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    header = F.when(row == 0, ",".join(df.columns) + "\n").otherwise("")
    df.select(F.concat(header, line).alias("value")).write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)
    return path


# File name and columns of each table in a folder of CSV files.
LINE_COLUMNS = "order_id bigint, product_id bigint, add_to_cart_order int, reordered int"
CSV_FILES = {
    "grocery_orders": (
        "orders.csv",
        "order_id bigint, user_id bigint, eval_set string, order_number int, order_dow int, order_hour_of_day int, "
        "days_since_prior_order double, placed_at timestamp, received_at timestamp",
    ),
    "products": ("products.csv", "product_id bigint, product_name string, aisle_id int, department_id int"),
    "aisles": ("aisles.csv", "aisle_id int, aisle string"),
    "departments": ("departments.csv", "department_id int, department string"),
    "order_lines_prior": ("order_products__prior.csv", LINE_COLUMNS),
    "order_lines_train": ("order_products__train.csv", LINE_COLUMNS),
}


# Tables with names that may hold line breaks.  Their files are read by one task each; they grow with the
# catalog and not with the orders.
NAMED_TABLES = ("products", "aisles", "departments")


def load_csv_dataset(spark: SparkSession, folder: str, multi_line: Collection[str] = NAMED_TABLES) -> dict[str, DataFrame]:
    """The order tables from a folder of CSV files with headers, typed.

    Quoted fields may hold line breaks in the tables named by ``multi_line``.

    Columns may come in any order; one that a file lacks is null, and further
    ones are left out.  Without the file of train lines that table is missing
    from the result.
    """
    tables = {}
    for name, (file, columns) in CSV_FILES.items():
        path = posixpath.join(folder, file)
        wanted = StructType.fromDDL(columns)
        try:
            header = spark.read.option("header", True).csv(path).columns
        except AnalysisException as missing:
            if name in OPTIONAL_TABLES and missing.getCondition() == "PATH_NOT_FOUND":
                continue
            raise
        types = {field.name: field.dataType for field in wanted}
        stored = StructType([StructField(column, types.get(column, StringType())) for column in header])
        table = csv_scan_quoted(spark, path, stored, name in multi_line)
        tables[name] = table.select(
            *[(F.col(f.name) if f.name in header else F.lit(None).cast(f.dataType)).alias(f.name) for f in wanted]
        )
    return tables


def import_csv_dataset(spark: SparkSession, folder: str, root: str, multi_line: Collection[str] = NAMED_TABLES) -> list[str]:
    """Store the tables of a CSV folder as Parquet under ``root``, where every job reads them; returns their names."""
    tables = load_csv_dataset(spark, folder, multi_line)
    for name, table in tables.items():
        table.write.parquet(table_path(root, name))
    return list(tables)
