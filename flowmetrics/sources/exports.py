"""A folder of exported workflow files as rows."""

from __future__ import annotations

import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.sources.files import list_files, read_files


def read_export_files(spark: SparkSession, folder: str, pattern: str | None = "*.json") -> DataFrame:
    """Files under ``folder`` and its subfolders, one row each: ``path`` relative to it, and ``body``.

    This is the layout that the export operators take. Files whose names match ``pattern`` are read, all
    files without one; empty and hidden ones count too. Bytes that are not UTF-8 become replacement
    characters.
    """
    files = list_files(spark, folder)
    if pattern:
        files = files.where(F.substring_index("path", "/", -1).rlike("^" + fnmatch.translate(pattern)))
    return read_files(files, folder).select("path", F.make_valid_utf8(F.col("content").cast("string")).alias("body"))
