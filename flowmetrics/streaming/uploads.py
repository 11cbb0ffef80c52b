"""End-to-end streaming intake of form uploads: validate, land, and record a manifest."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowmetrics.operators.uploads import file_writer, target_paths, validate_uploads
from flowmetrics.plans.tables import overwrite_partitions
from flowmetrics.sources.files import exists, qualified

MANIFEST = (
    "submission_id string, status string, file_count bigint, target_path string, landed boolean, sha256 string"
)


def intake_uploads(
    spark: SparkSession,
    files: DataFrame,
    submissions: DataFrame,
    root: str,
    manifest: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate each arriving submission's files, land accepted ones under ``root``, record them.

    ``files`` is a stream in the ``uploaded_files`` layout in which a submission's files arrive
    together. Each micro-batch's manifest rows are written to their own ``batch`` partition of
    ``manifest``, so a replayed batch overwrites its own rows; landed files are never rewritten.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.DISK_ONLY)  # file bytes are read once
        try:
            record(batch, batch_id)
        finally:
            batch.unpersist()

    def record(batch: DataFrame, batch_id: int) -> None:
        seen = batch.select("submission_id").distinct()
        subs = submissions.join(seen, "submission_id", "inner")
        status = validate_uploads(subs, batch).select("submission_id", "status", "file_count")
        landed = target_paths(subs, batch).drop("file_name").mapInPandas(
            file_writer(qualified(spark, root)), "submission_id string, target_path string, landed boolean, length bigint, sha256 string"
        )
        rows = status.join(landed.drop("length"), "submission_id", "left").select(
            "submission_id", "status", "file_count", "target_path", "landed", "sha256", F.lit(batch_id).alias("batch")
        )
        overwrite_partitions(rows, manifest, "batch")

    writer = files.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def intake_result(spark: SparkSession, submissions: DataFrame, manifest: str) -> DataFrame:
    """One row per submission: its latest recorded outcome, or ``missing_file`` if no file came."""
    base = submissions.select("submission_id")
    if not exists(spark, manifest):
        recorded = spark.createDataFrame([], MANIFEST + ", batch int")
    else:
        recorded = spark.read.parquet(manifest)
    latest = recorded.groupBy("submission_id").agg(
        F.max_by(F.struct("status", "file_count", "target_path", "landed", "sha256"), F.col("batch")).alias("m")
    )
    return (
        base.join(latest, "submission_id", "left")
        .select(
            "submission_id",
            F.coalesce(F.col("m.status"), F.lit("missing_file")).alias("status"),
            F.coalesce(F.col("m.file_count"), F.lit(0)).cast("bigint").alias("file_count"),
            F.col("m.target_path").alias("target_path"),
            F.col("m.landed").alias("landed"),
            F.col("m.sha256").alias("sha256"),
        )
    )
