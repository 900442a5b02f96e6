"""Splitting raw CSV text lines into fields with built-in regular expressions.

Fields are comma-separated.  A field that starts with a double quote runs to
the next quote that is not doubled, which a comma or the end of the line must
follow, and ``""`` inside it stands for one quote.  A field that does not start with a quote is taken as it is, quotes
and backslashes included.  Everything is a JVM regular expression, so parsing
stays inside generated code and scales with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a closed quoted field (possessive, so a doubled quote never closes
# it), or an unquoted field, or nothing.
FIELD = r'"(?:[^"]|"")*+"|[^,"][^,]*|'
# A line made only of such fields; it fails exactly when a quoted field doesn't close before a comma or the end.
WELL_QUOTED_LINE = rf'^(?:{FIELD})(?:,(?:{FIELD}))*$'
# Each field, found right after the start of the line or a comma.
FIELD_TOKEN = rf'(?<=^|,)({FIELD})'
QUOTED_FIELD = r'(?s)^"(.*)"$'


def strip_one_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return, if it has one."""
    return F.regexp_replace(line, r"\r\z", "")


def quotes_close(line: Column) -> Column:
    """True when every quoted field of the line closes right before a comma or the line's end."""
    return line.rlike(WELL_QUOTED_LINE)


def raw_fields(line: Column) -> Column:
    """The line's fields as written (quotes still on); use on well-quoted lines."""
    return F.regexp_extract_all(line, F.lit(FIELD_TOKEN), 1)


def field_content(raw: Column) -> Column:
    """A field's value: quotes removed and ``""`` turned into ``"`` for quoted fields."""
    inner = F.regexp_replace(F.regexp_extract(raw, QUOTED_FIELD, 1), '""', '"')
    return F.when(raw.startswith('"'), inner).otherwise(raw)


def split_fields(line: Column) -> Column:
    """Array of field values of a well-quoted CSV line."""
    return F.transform(raw_fields(line), field_content)
