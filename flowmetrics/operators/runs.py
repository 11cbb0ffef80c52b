"""Preparing run rows: filter first, keep the needed columns, count each run id once.

The run table holds exact copies of some rows. Every report filters on the stored columns
first (so the predicate reaches the Parquet scan), projects only the columns it needs (the
payload is never carried unless asked for), and then drops copies by id. The copy removal is a
shuffle on ``id``, which spreads evenly whatever the skew of workflows; per-workflow
aggregation afterwards is partial on the map side, which absorbs a hot workflow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.columns import duration_seconds


def distinct_runs(ex: DataFrame, columns, where: Column | None = None) -> DataFrame:
    """Runs passing ``where``, one row per id, with ``id`` plus ``columns``.

    ``columns`` may hold names or aliased expressions over the run columns.
    """
    if where is not None:
        ex = ex.where(where)
    cols = [F.col("id")] + [F.col(c) if isinstance(c, str) else c for c in columns]
    return ex.select(*cols).dropDuplicates(["id"])


def by_run(ex: DataFrame, *keys: str) -> DataFrame:
    """``ex`` with the rows of a run brought together, for steps that then keep one of its copies, payload included.

    Without this, Spark looks for copies in each input split first, and sorts all its payloads in memory for that.
    """
    return ex.repartition(*(keys or ("id",)))


def with_duration(df: DataFrame, name: str = "dur") -> DataFrame:
    """Add the whole-second duration of each run (NULL while not stopped)."""
    return df.withColumn(name, duration_seconds())


def workflow_names(wf: DataFrame) -> DataFrame:
    """``id`` and ``name`` of the workflows, renamed for joining to runs."""
    return wf.select(F.col("id").alias("workflowId"), F.col("name").alias("workflow_name"))
