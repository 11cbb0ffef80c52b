"""Streaming jobs over arriving run extracts.

Both jobs read Parquet extract files as a file stream with the fixed run schema and write
through ``foreachBatch`` with idempotent table writes, so a restart from the checkpoint replays
an unfinished micro-batch without loss or duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowmetrics.functions.columns import instant
from flowmetrics.functions.time import utc_date
from flowmetrics.operators.runs import by_run
from flowmetrics.plans.tables import upsert
from flowmetrics.schemas import TABLES
from flowmetrics.sources.files import exists
from flowmetrics.sources.tables import conform

#: When a row arrived: time and path of its file, and its place there.
ARRIVAL = "_arrival"
RUN_COLUMNS = [f.name for f in TABLES["execution_entity"].fields]


def run_extract_stream(
    spark: SparkSession, source: str, pattern: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Arriving run extract files under ``source`` (optionally matching ``pattern``) as a stream."""
    reader = spark.readStream.schema(TABLES["execution_entity"])
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # read with the rows: a stored batch no longer knows its files
    arrival = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
    return conform(reader.parquet(source).withColumn(ARRIVAL, arrival), "execution_entity", keep=(ARRIVAL,))


def _latest_per_id(batch: DataFrame) -> DataFrame:
    """The last arriving row of each id in one micro-batch."""
    latest = by_run(batch).groupBy("id").agg(F.max_by(F.struct(*RUN_COLUMNS), F.col(ARRIVAL)).alias("r"))
    return latest.select("r.*").withColumn("start_date", utc_date("startedAt"))


def ingest_runs(
    spark: SparkSession,
    stream: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge a run extract stream into a table keyed by ``id``, partitioned by ``start_date``.

    A later arriving row for an id replaces the earlier one, late rows included. Each
    micro-batch is an upsert of whole partitions, which a replay repeats with the same result.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = _latest_per_id(batch).persist()
        try:
            if rows.isEmpty() and exists(spark, table):
                return
            upsert(spark, rows, table, ["id"], "start_date")
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_run_counts(
    spark: SparkSession,
    stream: DataFrame,
    table: str,
    checkpoint: str,
    as_of=None,
    lateness: str = "7 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Runs and failures per tumbling UTC hour of start, kept up to date in ``table``.

    Starts after ``as_of`` are ignored before the watermark so that a clock error cannot drag
    the watermark ahead. Rows up to ``lateness`` behind the latest start are counted; copies of a
    run are dropped with the watermark bounding their state. Each micro-batch upserts the hours
    it changed, by ``window_start``, into the day partitions holding them.
    """
    runs = (
        stream.where(F.col("startedAt") <= instant(as_of))
        .select("id", "finished", "startedAt")
        .withWatermark("startedAt", lateness)
        .dropDuplicates(["id", "startedAt"])
    )
    counts = runs.groupBy(F.window("startedAt", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("finished") == F.lit(False)).alias("failed")
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            F.col("w.start").alias("window_start"), "runs", "failed", utc_date(F.col("w.start")).alias("day")
        ).persist()
        try:
            # a batch that only advances the watermark changes no window
            if rows.isEmpty() and exists(spark, table):
                return
            upsert(spark, rows, table, ["window_start"], "day")
        finally:
            rows.unpersist()

    writer = (
        counts.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
