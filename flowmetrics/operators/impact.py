"""What failures hang on: edits, outside hosts, credentials, and error workflows that should catch them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.columns import failed, pct, recent
from flowmetrics.functions.json import json_string_at, run_error_text
from flowmetrics.functions.time import utc_date
from flowmetrics.operators.documents import workflow_credential_refs, workflow_nodes
from flowmetrics.operators.runs import distinct_runs


def edit_failure_impact(wf: DataFrame, ex: DataFrame, days: int = 7) -> DataFrame:
    """Runs and failure rate of every edited workflow in the ``days`` before and after its last edit.

    Runs meet an edit by workflow and day: those outside its window meet none, and a workflow with most of all
    runs is spread over the days of the window. ``rate_change`` above 0 means that failures grew.
    """
    edits = wf.where(F.col("updatedAt") > F.col("createdAt")).select("id", "name", F.col("updatedAt").alias("edited_at"))
    width = F.expr(f"INTERVAL '{int(days * 24)}' HOUR")
    first, last = F.col("edited_at") - width, F.col("edited_at") + width
    spread = edits.select(
        F.col("id").alias("workflowId"), "edited_at", F.explode(F.sequence(utc_date(first), utc_date(last))).alias("day")
    )
    runs = distinct_runs(ex, ["workflowId", "startedAt", "finished"], F.col("startedAt").isNotNull() & F.col("workflowId").isNotNull())
    near = runs.withColumn("day", utc_date("startedAt")).join(spread, ["workflowId", "day"])
    before = (F.col("startedAt") >= first) & (F.col("startedAt") < F.col("edited_at"))
    after = (F.col("startedAt") >= F.col("edited_at")) & (F.col("startedAt") < last)
    counts = {"runs_before": before, "failed_before": before & failed(), "runs_after": after, "failed_after": after & failed()}
    counted = near.groupBy(F.col("workflowId").alias("id")).agg(*[F.count_if(c).alias(n) for n, c in counts.items()])
    rates = edits.join(counted, "id", "left").select(
        "id", "name", "edited_at", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in counts]
    )
    rates = rates.withColumn("failure_rate_before", pct(F.col("failed_before"), F.col("runs_before"))) \
        .withColumn("failure_rate_after", pct(F.col("failed_after"), F.col("runs_after")))
    return rates.select(
        "id", "name", "edited_at", "runs_before", "failed_before", "failure_rate_before", "runs_after", "failed_after",
        "failure_rate_after", F.round(F.col("failure_rate_after") - F.col("failure_rate_before"), 2).alias("rate_change"),
    )


def url_host(url: Column) -> Column:
    """Host of an http or https URL in lower case, without user and port; NULL if it is none, or an expression."""
    authority = F.regexp_extract(url, r"(?is)^https?://([^/?#]*)", 1)
    host = F.lower(F.regexp_replace(F.regexp_replace(authority, r"(?s)^.*@", ""), r":\d*$", ""))
    return F.when(host.rlike(r"\A[a-z0-9.-]+\z"), host)


def external_host_usage(wf: DataFrame, ex: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Outside hosts that nodes call by a ``url`` parameter, with the workflows and failed runs behind each.

    A failed run counts for a host if the node that its error names calls it.
    """
    nodes = workflow_nodes(wf).where(F.contains("parameters", F.lit("url")))
    calls = nodes.select("workflow_id", "node_name", url_host(json_string_at("parameters", "$.url")).alias("host")) \
        .where(F.col("host").isNotNull())
    active = wf.where("active").select(F.col("id").alias("workflow_id"), F.lit(1).alias("on"))
    per_workflow = calls.groupBy("host", "workflow_id").agg(F.count(F.lit(1)).alias("n")).join(active, "workflow_id", "left")
    used = per_workflow.groupBy("host").agg(
        F.sum("n").alias("nodes"), F.count(F.lit(1)).alias("workflows"), F.count("on").alias("active_workflows")
    )
    failures = distinct_runs(ex, ["workflowId", "startedAt", run_error_text("node").alias("node")], recent(as_of, days) & failed())
    # summed per node before they meet the nodes, so that a host or workflow with most failures is no burden
    failures = failures.where(F.col("node").isNotNull()).groupBy(F.col("workflowId").alias("workflow_id"), F.col("node").alias("node_name")) \
        .agg(F.count(F.lit(1)).alias("n"), F.max("startedAt").alias("last"))
    broken = calls.distinct().join(failures, ["workflow_id", "node_name"]).groupBy("host").agg(
        F.sum("n").alias("failed_runs"), F.max("last").alias("last_failure")
    )
    return used.join(broken, "host", "left").select(
        "host", "nodes", "workflows", "active_workflows", F.coalesce("failed_runs", F.lit(0)).cast("bigint").alias("failed_runs"),
        "last_failure",
    )


def credential_failure_share(cred: DataFrame, wf: DataFrame, ex: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Recent runs and failures of the workflows whose credential slots name each credential.

    A run counts for every credential of its workflow, whichever node failed. Runs are summed per workflow
    before they meet the credentials.
    """
    used = workflow_credential_refs(wf).select(F.col("credential_id").alias("id"), "workflow_id").distinct()
    runs = distinct_runs(ex, ["workflowId", "finished"], recent(as_of, days)).groupBy(F.col("workflowId").alias("workflow_id")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(failed()).alias("bad")
    )
    counts = ("workflows_using", "workflows_failing", "runs", "failed_runs")
    shared = used.where(F.col("id").isNotNull()).join(runs, "workflow_id", "left").groupBy("id").agg(
        F.count(F.lit(1)).alias(counts[0]), F.count_if(F.col("bad") > 0).alias(counts[1]), F.sum("n").alias(counts[2]), F.sum("bad").alias(counts[3])
    )
    found = cred.select("id", "name", "type").join(shared, "id", "left").select(
        "id", "name", "type", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]
    )
    return found.withColumn("failure_rate_percent", pct(F.col("failed_runs"), F.col("runs")))


def unhandled_failures(wf: DataFrame, ex: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Workflows with recent failures that start no error workflow: ``none_set``, or it was ``deleted``."""
    failures = distinct_runs(ex, ["workflowId", "startedAt"], recent(as_of, days) & failed()).groupBy(F.col("workflowId").alias("id")).agg(
        F.count(F.lit(1)).alias("failed_runs"), F.max("startedAt").alias("last_failure")
    )
    target = F.nullif(json_string_at("settings", "$.errorWorkflow"), F.lit(""))
    known = wf.select(F.col("id").alias("error_workflow_id"), F.lit(True).alias("exists"))
    failing = wf.select("id", "name", "active", target.alias("error_workflow_id")).join(failures, "id")
    gap = F.when(F.col("error_workflow_id").isNull(), "none_set").when(F.col("exists").isNull(), "deleted")
    return failing.join(known, "error_workflow_id", "left").withColumn("gap", gap).where(F.col("gap").isNotNull()).select(
        "id", "name", "active", "gap", "error_workflow_id", "failed_runs", "last_failure"
    )
