"""Back up stored workflows as files that can be imported again, one for each workflow."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.plans.tables import write_table
from flowmetrics.sources.files import file_system, qualified

_PARTS = ("connections", "nodes", "settings")


def _is_json(texts: pa.Array) -> pa.Array:
    """Whether each text is JSON by the standard, of any length; Spark's own parser also takes single quotes."""

    def refuse(constant):
        raise ValueError(constant)

    def valid(text):
        try:
            json.loads(text, parse_constant=refuse)
        except (TypeError, ValueError, RecursionError):
            return False
        return True

    return pa.array([valid(t) for t in texts.to_pylist()], pa.bool_())


def _writer(root: str, folder: str):
    """A ``mapInArrow`` function that writes each row's ``body`` to its ``path`` below ``root`` and passes the row on."""

    def write(batches):
        filesystem, base = file_system(root)
        filesystem.create_dir(f"{base}/{folder}", recursive=True)
        for batch in batches:
            for path, body in zip(batch.column("path").to_pylist(), batch.column("body").to_pylist()):
                with filesystem.open_output_stream(f"{base}/{path}", compression=None) as file:
                    file.write(body.encode())
            yield batch

    return write


def workflow_files(wf: DataFrame, bridge: DataFrame, tags: DataFrame, date: str) -> DataFrame:
    """Path and text of each workflow's backup file, with its tag ids and the parts left out as invalid JSON.

    Stored JSON goes into the file as it is. A file is named for its workflow's id, or for the id's SHA-256 where
    that could not be a file name, so that a repeated backup of a day meets the same files.
    """
    tag = F.struct(F.col("tagId").alias("id"), "name")
    per = (
        bridge.select("workflowId", "tagId").distinct()
        .join(tags.dropDuplicates(["id"]).select(F.col("id").alias("tagId"), "name"), "tagId")
        .groupBy(F.col("workflowId").alias("id")).agg(F.array_sort(F.collect_list(tag)).alias("tags"))
    )
    valid = F.arrow_udf(_is_json, "boolean")
    checked = wf.select("id", "name", "active", *_PARTS, *[valid(p).alias(f"{p}_valid") for p in _PARTS]).join(per, "id", "left")
    checked = checked.withColumn("tags", F.coalesce("tags", F.array().cast(per.schema["tags"].dataType)))
    head = F.to_json(F.struct("id", "name", "active", "tags"), {"ignoreNullFields": "false"})
    stored = [F.when(F.col(f"{p}_valid"), F.concat(F.lit(f',"{p}":'), F.col(p))).otherwise("") for p in _PARTS]
    invalid = [F.when(F.col(p).isNotNull() & ~F.col(f"{p}_valid"), F.lit(p)) for p in _PARTS]
    name = F.when(F.col("id").rlike("^[A-Za-z0-9_-]{1,100}$"), F.col("id")).otherwise(F.sha2("id", 256))
    return checked.select(
        "id",
        F.concat(F.lit(f"exports/{date}/"), name, F.lit(".json")).alias("path"),
        F.concat(F.regexp_replace(head, r"\}$", ""), *stored, F.lit("}")).alias("body"),
        F.col("tags.id").alias("tag_ids"),
        F.array_compact(F.array(*invalid)).alias("invalid_parts"),
    )


def backup_workflows(wf: DataFrame, bridge: DataFrame, tags: DataFrame, folder: str, out_root: str, date: str) -> DataFrame:
    """Write every workflow as a file below ``folder``; return the list of files, kept under ``out_root``.

    ``out_root`` also gets ``invalid_parts``: the texts that are no JSON, unchanged, by workflow and part. A
    repeated backup of a day writes the same files anew. Tasks that run again do, too.
    """
    spark = wf.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))  # writing small files takes time, not bytes
    files = workflow_files(wf, bridge, tags, date).repartition(parts, "id")
    write_table(files.mapInArrow(_writer(qualified(spark, folder), f"exports/{date}"), files.schema), f"{out_root}/files")
    written = spark.read.parquet(f"{out_root}/files")
    texts = F.explode(F.create_map(*[x for p in _PARTS for x in (F.lit(p), F.col(p))])).alias("part", "text")
    broken = written.where(F.size("invalid_parts") > 0).select("id", "invalid_parts")
    write_table(
        wf.select("id", texts).join(broken, "id").where(F.array_contains("invalid_parts", F.col("part"))).drop("invalid_parts"),
        f"{out_root}/invalid_parts",
    )
    return written
