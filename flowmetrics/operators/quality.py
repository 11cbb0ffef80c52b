"""Validation of run rows: each run either passes or is set aside with one reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.columns import instant
from flowmetrics.operators.runs import by_run

#: Reasons in the order they are tested; the first that holds is reported.
REASONS = ("missing_workflow", "unknown_workflow", "unknown_status", "future_start", "negative_duration")


def quarantine_invalid_runs(ex: DataFrame, wf: DataFrame, as_of=None) -> DataFrame:
    """Distinct runs that break a rule, one row each: ``id, workflowId, startedAt, reason``.

    Only the narrow rule columns are joined with the workflow ids, never the payload.
    """
    runs = ex.select("id", "workflowId", "finished", "startedAt", "stoppedAt").dropDuplicates(["id"])
    known = wf.select(F.col("id").alias("workflowId"), F.lit(True).alias("_known")).distinct()
    checked = runs.join(known, "workflowId", "left")
    reason = (
        F.when(F.col("workflowId").isNull(), "missing_workflow")
        .when(F.col("_known").isNull(), "unknown_workflow")
        .when(F.col("finished").isNull(), "unknown_status")
        .when(F.col("startedAt") > instant(as_of), "future_start")
        .when(F.col("stoppedAt") < F.col("startedAt"), "negative_duration")
    )
    return checked.select("id", "workflowId", "startedAt", reason.alias("reason")).where(F.col("reason").isNotNull())


def valid_runs(ex: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Full rows of the distinct runs that are not among the ``quarantined`` ones."""
    return by_run(ex).join(quarantined.select("id"), "id", "left_anti").dropDuplicates(["id"])
