"""Order files from the inbox to a table of order lines, with a receipt for every submission."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowmetrics.operators.uploads import file_writer, parse_order_lines, target_paths, validate_uploads
from flowmetrics.plans.tables import overwrite_partitions
from flowmetrics.sources.files import exists, qualified

_LANDED = "submission_id string, target_path string, landed boolean, length bigint, sha256 string"
_OUTCOME = ("status", "file_count", "target_path", "landed", "sha256", "order_lines", "malformed_lines")
_RECEIPT = (
    "submission_id string, status string, file_count bigint, target_path string, landed boolean, sha256 string, "
    "order_lines bigint, malformed_lines bigint, batch int"
)


def intake_orders(
    spark: SparkSession, files: DataFrame, submissions: DataFrame, out_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Validate arriving uploads, land accepted files, load their order lines and record receipts.

    ``files`` is a stream in the ``uploaded_files`` layout in which a submission's files arrive together.
    Under ``out_root`` lie ``files``, and the tables ``landed``, ``orders`` and ``receipts``. Each batch has its
    own partition of every table and writes its receipts last; when it is repeated, it leaves landed files
    as they are and writes the same rows again. Malformed lines stay in ``orders`` with their text.
    """

    def process(batch: DataFrame, number: int) -> None:
        batch = batch.persist(StorageLevel.DISK_ONLY)  # file bytes are read once
        try:
            record(batch, number)
        finally:
            batch.unpersist()

    def write(rows: DataFrame, table: str, number: int) -> DataFrame:
        overwrite_partitions(rows.withColumn("batch", F.lit(number)), f"{out_root}/{table}", "batch")
        path = f"{out_root}/{table}"
        return spark.read.schema(rows.schema.add("batch", "integer")).parquet(path).where(F.col("batch") == number)

    def record(batch: DataFrame, number: int) -> None:
        known = submissions.join(batch.select("submission_id").distinct(), "submission_id", "left_semi")
        accepted = target_paths(known, batch)
        written = accepted.drop("file_name").mapInPandas(file_writer(qualified(spark, f"{out_root}/files")), _LANDED)
        landed = write(written, "landed", number)
        readable = batch.join(landed.where("landed").select("submission_id"), "submission_id", "left_semi")
        orders = write(parse_order_lines(readable), "orders", number)
        lines = orders.groupBy("submission_id").agg(
            F.count_if(F.col("corrupt_record").isNull()).alias("order_lines"), F.count("corrupt_record").alias("malformed_lines")
        )

        def counted(name: str):
            return F.when(F.col("landed"), F.coalesce(name, F.lit(0))).cast("bigint").alias(name)

        receipts = (
            validate_uploads(known, batch).select("submission_id", "status", "file_count")
            .join(landed.drop("length", "batch"), "submission_id", "left").join(lines, "submission_id", "left")
            .select("submission_id", *_OUTCOME[:5], counted("order_lines"), counted("malformed_lines"))
        )
        write(receipts, "receipts", number)

    writer = files.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def order_receipts(spark: SparkSession, submissions: DataFrame, out_root: str) -> DataFrame:
    """One row per submission: its receipt, or ``missing_file`` while none of its files has arrived."""
    path = f"{out_root}/receipts"
    receipts = spark.read.schema(_RECEIPT).parquet(path) if exists(spark, path) else spark.createDataFrame([], _RECEIPT)
    return submissions.select("submission_id").join(receipts, "submission_id", "left").select(
        "submission_id", F.coalesce("status", F.lit("missing_file")).alias("status"),
        F.coalesce("file_count", F.lit(0)).cast("bigint").alias("file_count"), *_OUTCOME[2:],
    )
