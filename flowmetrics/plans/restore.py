"""Workflow tables kept from exported files: rebuilt from a folder, or merged batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.operators.export_documents import latest_workflows, read_workflows
from flowmetrics.plans.tables import upsert, write_table
from flowmetrics.schemas import TABLES
from flowmetrics.sources.exports import read_export_files
from flowmetrics.sources.files import exists


def restore_workflows(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Write the workflows in the files below ``folder`` as tables under ``out_root``; return them with their tags.

    ``workflow_entity`` and ``workflows_tags_tag_entity`` have the layout that all reports take; exports do
    not tell when a workflow was made or edited, so those times are NULL. ``quarantine`` lists the
    files that are no workflow document, with a reason.
    """
    documents = read_workflows(read_export_files(spark, folder, pattern=None)).checkpoint()
    reason = F.lit("not a JSON object with a string id")
    write_table(documents.where(F.col("workflow").isNull()).select("path", reason.alias("reason")), f"{out_root}/quarantine")
    found = latest_workflows(documents).checkpoint()
    table = TABLES["workflow_entity"]
    columns = [F.col(f.name) if f.name in found.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in table]
    write_table(found.select(*columns), f"{out_root}/workflow_entity")
    tags = found.select(F.col("id").alias("workflowId"), F.explode("tag_ids").alias("tagId"))
    write_table(tags, f"{out_root}/workflows_tags_tag_entity")
    return found.select("id", "name", "active", "nodes", "connections", "settings", "tag_ids", "source_path")


def merge_latest_exports(spark: SparkSession, latest: DataFrame, table: str) -> None:
    """Merge ``latest``, a batch's newest export of every id, into ``table`` by id.

    A stored row stays if its export is newer by folder date, then path, so batches may come in any order.
    """
    if exists(spark, table):
        stored = spark.read.parquet(table).select("id", F.struct("export_date", "path").alias("stored"))
        newer = F.col("stored").isNull() | (F.struct("export_date", "path") >= F.col("stored"))
        latest = latest.join(stored, "id", "left").where(newer).drop("stored").checkpoint()
    upsert(spark, latest, table, ["id"], "export_date")
