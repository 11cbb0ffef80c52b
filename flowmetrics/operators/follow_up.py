"""What became of uploads: the run that followed each submission, and the runs that handled each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions.columns import instant
from flowmetrics.functions.sequences import time_bucket
from flowmetrics.operators.payloads import runs_by_order
from flowmetrics.operators.uploads import validate_uploads


def _next_runs(submissions: DataFrame, ex: DataFrame, as_of) -> DataFrame:
    """``submissions`` with ``run``, the first run of their workflow from then up to ``as_of``, or NULL.

    Runs are ordered within an hour of a workflow; across hours only each hour's first run counts, so that a
    workflow with a large share of all runs is not sorted in one task.
    """
    runs = (
        ex.where(F.col("workflowId").isNotNull() & (F.col("startedAt") <= instant(as_of)))
        .select(F.col("workflowId").alias("workflow"), F.col("startedAt").alias("at"),
                F.struct("startedAt", F.col("id").alias("run_id"), "finished").alias("run"))
        .join(submissions.select(F.col("form_workflow_id").alias("workflow")).distinct(), "workflow", "left_semi")
    )
    asked = submissions.select(F.col("form_workflow_id").alias("workflow"), F.col("submittedAt").alias("at"),
                               F.struct("submission_id", "form_workflow_id", "submittedAt").alias("submission"))
    events = asked.unionByName(runs, allowMissingColumns=True).withColumn("hour", time_bucket("at"))
    from_then_on = Window.partitionBy("workflow", "hour").orderBy(F.desc("at"))  # rows of the same instant included
    later_hours = Window.partitionBy("workflow").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("workflow", "hour").agg(F.min("run").alias("first_run"))
    hours = hours.select("workflow", "hour", F.min("first_run").over(later_hours).alias("later_run"))
    return (
        events.withColumn("run", F.min("run").over(from_then_on))
        .where("submission IS NOT NULL")
        .join(hours, ["workflow", "hour"], "left")
        .select("submission.*", F.coalesce("run", "later_run").alias("run"))
    )


def submission_processing(submissions: DataFrame, files: DataFrame, ex: DataFrame, as_of=None) -> DataFrame:
    """Each submission with its validation status and the run of its workflow that followed it.

    ``sharing`` counts the submissions with that same run: each should start its own, so more than 1 means that
    some were not processed. It is 0, and the run's columns are NULL, where no run followed.
    """
    status = validate_uploads(submissions.dropDuplicates(["submission_id"]), files).select("submission_id", "status")
    found = _next_runs(submissions, ex, as_of).checkpoint()  # read twice: for the rows and for the shared runs
    shared = found.where("run IS NOT NULL").groupBy(F.col("run.run_id").alias("run_id")).agg(F.count(F.lit(1)).alias("n"))
    return (
        found.withColumn("run_id", F.col("run.run_id"))
        .join(status, "submission_id", "left")
        .join(shared, "run_id", "left")
        .select(
            "submission_id", "form_workflow_id", "submittedAt", "status", "run_id", "run.finished",
            (F.unix_seconds("run.startedAt") - F.unix_seconds("submittedAt")).alias("lag_seconds"),
            F.coalesce("n", F.lit(0)).alias("sharing"),
        )
    )


def uploaded_order_trace(orders: DataFrame, submissions: DataFrame, ex: DataFrame, as_of=None) -> DataFrame:
    """Each uploaded order with the runs that handled it, up to ``as_of``, and what the latest one said of it.

    A run handled an order if it started no earlier than the order's first submission and put out an item with that
    ``order_id``. Malformed order lines take no part.
    """
    uploaded = (
        orders.where(F.col("corrupt_record").isNull() & F.col("order_id").isNotNull())
        .select("order_id", "submission_id")
        .distinct()
        .join(submissions.select("submission_id", "submittedAt"), "submission_id")
        .groupBy("order_id")
        .agg(F.countDistinct("submission_id").alias("submissions"), F.min("submittedAt").alias("first_submitted_at"))
        .withColumn("order_text", F.col("order_id").cast("string"))
    )
    handled = runs_by_order(ex.where(F.col("startedAt") <= instant(as_of)))
    since = (uploaded["order_text"] == handled["order_text"]) & (F.col("startedAt") >= F.col("first_submitted_at"))
    return (
        uploaded.join(handled, since, "left")
        .groupBy("order_id", "submissions", "first_submitted_at")
        .agg(
            F.count("run_id").alias("runs"),
            F.max(F.when(F.col("run_id").isNotNull(), F.struct("startedAt", "run_id", "workflowId", "status"))).alias("last"),
        )
        .select(
            "order_id", "submissions", "first_submitted_at", "runs", F.col("last.run_id").alias("last_run_id"),
            F.col("last.workflowId").alias("last_workflow_id"), F.col("last.startedAt").alias("last_seen_at"),
            F.col("last.status").alias("last_status"),
        )
    )
