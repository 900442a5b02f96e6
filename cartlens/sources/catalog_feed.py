"""Parsing the raw catalog update files delivered as lines of text.

Each ``feed_file`` is one CSV file named ``catalog_update_YYYY-MM-DD.csv``;
its first line is a header naming the columns in that file's own order.  A
file delivered twice is read once (its rows are exact copies).  Every data line
is split with built-in regular expressions, its fields are matched to the
file's header by name, and the line is either a typed catalog row or a
rejected line with the first reason it fails:

``unclosed_quote``  a quoted field doesn't close right before a comma or the line's end;
``field_count``     the line has more or fewer fields than the header;
``bad_id``          product_id, trimmed, is not a run of digits that fits a bigint;
``bad_number``      aisle_id or department_id, trimmed, is neither empty nor digits that fit an int.

Headers are one row per file, so joining them to the data lines is a join to
a small table that Spark broadcasts on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.csvtext import quotes_close, split_fields, strip_one_carriage_return
from cartlens.functions.expressions import first_failure

# Columns a catalog update file carries, in any order.
FEED_COLUMNS = ("product_id", "product_name", "aisle_id", "department_id")
FEED_FILE_DATE = r"catalog_update_(\d{4}-\d{2}-\d{2})\.csv"


def feed_date(feed_file: Column) -> Column:
    """The date a catalog update file is named after (null if the name has none)."""
    return F.try_to_date(F.regexp_extract(feed_file, FEED_FILE_DATE, 1), "yyyy-MM-dd")


def _named(fields: Column, header: Column, name: str) -> Column:
    pos = F.array_position(header, name)
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))


def _fits(c: Column, kind: str) -> Column:
    """True for digits, possibly between blanks, that are a number of the given type."""
    return F.trim(c).rlike("^[0-9]+$") & F.trim(c).try_cast(kind).isNotNull()


def parse_catalog_feed(feed_lines: DataFrame) -> DataFrame:
    """Every distinct data line with its typed fields and a reason (null when valid)."""
    lines = feed_lines.select("feed_file", "line_no", "line").distinct().withColumn(
        "__text", strip_one_carriage_return(F.col("line"))
    )
    headers = lines.where(F.col("line_no") == 1).select(
        "feed_file", F.transform(split_fields(F.col("__text")), F.trim).alias("__header")
    ).dropDuplicates(["feed_file"])
    data = lines.where(F.col("line_no") > 1).join(headers, "feed_file", "left")
    closed = quotes_close(F.col("__text"))
    fields = F.when(closed, split_fields(F.col("__text")))
    data = data.withColumn("__fields", fields)
    values = {c: _named(F.col("__fields"), F.col("__header"), c) for c in FEED_COLUMNS}
    reason = first_failure(
        [
            (closed, "unclosed_quote"),
            (F.size("__fields") == F.size("__header"), "field_count"),
            (_fits(values["product_id"], "bigint"), "bad_id"),
            *[((F.trim(values[c]) == "") | _fits(values[c], "int"), "bad_number") for c in ("aisle_id", "department_id")],
        ]
    )

    def number(c: Column, kind: str) -> Column:
        t = F.trim(c)
        return F.when(t != "", t.try_cast(kind))

    return data.select(
        "feed_file",
        "line_no",
        "line",
        number(values["product_id"], "bigint").alias("product_id"),
        F.when(values["product_name"] != "", values["product_name"]).alias("product_name"),
        number(values["aisle_id"], "int").alias("aisle_id"),
        number(values["department_id"], "int").alias("department_id"),
        reason.alias("reason"),
    )


def catalog_feed_rows(feed_lines: DataFrame) -> DataFrame:
    """Valid catalog update rows, typed, one per (feed_file, line_no)."""
    return parse_catalog_feed(feed_lines).where(F.col("reason").isNull()).select(
        "feed_file", "line_no", *FEED_COLUMNS
    )


def catalog_feed_rejects(feed_lines: DataFrame) -> DataFrame:
    """Lines that cannot be parsed, as stored, with the first reason they fail."""
    return parse_catalog_feed(feed_lines).where(F.col("reason").isNotNull()).select(
        "feed_file", "line_no", "line", "reason"
    )
