"""Normal forms of names and messages used to group near-identical text."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def squash_lower(col) -> Column:
    """Collapse every run of Unicode white space to one space, trim, and lower-case."""
    collapsed = F.regexp_replace(_c(col), r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


def trim_lower(col) -> Column:
    """Trim surrounding Unicode white space and lower-case; inner spacing is kept."""
    return F.lower(F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", ""))


@F.pandas_udf(T.StringType())
def nfkc(values: pd.Series) -> pd.Series:
    """Unicode NFKC normal form; Spark SQL has no built-in for it."""
    return values.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s))
