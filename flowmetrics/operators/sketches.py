"""Approximate and bounded-memory run statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.columns import recent
from flowmetrics.functions.time import utc_date
from flowmetrics.operators.runs import distinct_runs


def approx_daily_active_workflows(ex: DataFrame, as_of=None, days: int = 30, rsd: float = 0.01) -> DataFrame:
    """Per UTC start day: exact distinct runs and a HyperLogLog++ estimate of distinct workflows.

    Copies are dropped by id first, so the exact count is a plain count and no distinct
    aggregate needs its rows expanded.
    The sketch merges across partitions, so its memory does not grow with the runs of a day.
    """
    runs = distinct_runs(ex, ["workflowId", utc_date("startedAt").alias("day")], recent(as_of, days))
    return (
        runs.groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.approx_count_distinct("workflowId", rsd).alias("active_workflows"),
        )
        .orderBy("day")
    )


def heavy_hitter_workflows(ex: DataFrame, share: float = 0.01) -> DataFrame:
    """Workflow ids holding at least ``share`` of all stored run rows (copies included).

    Rows are counted per workflow with a map-side partial aggregate: each task keeps one
    counter per workflow it sees and spills to sorted runs when they do not fit, so memory
    per task stays bounded however skewed the workflows are, and the counts are exact (the
    estimate is never below the true count). The total is a scalar subquery in the same plan.
    """
    total = ex.agg(F.count(F.lit(1))).scalar()
    counts = ex.where(F.col("workflowId").isNotNull()).groupBy("workflowId").agg(
        F.count(F.lit(1)).alias("est_runs")
    )
    return counts.where(F.col("est_runs") >= F.lit(share) * total).orderBy(
        F.col("est_runs").desc(), F.col("workflowId").asc()
    )
