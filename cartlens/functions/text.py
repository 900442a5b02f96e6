"""Text normalisation for comparing product names.

Unicode composition (NFC) and Unicode-aware case mapping have no Spark
built-in, so ``name_key`` is a vectorised pandas UDF: Arrow ships whole column
batches to Python and back, one call per batch rather than per row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def name_key_text(name: str | None) -> str | None:
    """NFC form, outer white space removed, inner runs collapsed, lower-cased."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).split()).lower()


@F.pandas_udf(StringType())
def _name_key(names: pd.Series) -> pd.Series:
    return names.map(name_key_text, na_action="ignore")


def name_key(name: str | Column) -> Column:
    """Comparison key under which case, blank runs and composition don't matter."""
    return _name_key(F.col(name) if isinstance(name, str) else name)
