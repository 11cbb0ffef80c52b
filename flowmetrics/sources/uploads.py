"""The upload inbox as a file stream: ``inbox/<submission_id>/<file name>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BINARY_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def stream_uploads(spark: SparkSession, inbox: str, files_per_batch: int | None = None) -> DataFrame:
    """Arriving uploaded files, one row each, in the ``uploaded_files`` layout.

    Each submission's folder should be moved into the inbox whole, so that its files arrive
    in one micro-batch. The file source does not list empty files.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    parts = F.split(F.col("path"), "/")
    return reader.load(inbox).select(
        F.element_at(parts, -2).alias("submission_id"),
        F.element_at(parts, -1).alias("file_name"),
        "modificationTime",
        "length",
        "content",
    )
