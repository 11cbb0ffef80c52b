"""Recompute the dashboard reports for one as-of time and publish them together.

Every refresh writes its reports to a folder of its own, then adds one file to the manifest that
names them. Readers take the newest refresh from there (:func:`published_reports`): they see the
previous one or the whole new one, and what they already read stays in place.

Copies of runs are removed once per refresh: the run table, without its payload, is
deduplicated by ``id`` and written bucketed by ``id`` into the refresh folder. Each report's
own copy removal then runs bucket by bucket on that scan with no exchange, so a refresh
shuffles the run table once instead of once per report, and the reports still get column
pruning and filters at the scan. Only the payload report reads the raw table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.functions.columns import to_instant
from flowmetrics.operators import activity as A
from flowmetrics.operators import catalogue as C
from flowmetrics.operators import executions as E
from flowmetrics.operators import structure as S
from flowmetrics.sources.files import remove

_MANIFEST = "report string, path string, rows bigint, as_of timestamp, refresh string"


def _run_table_name(path: str) -> str:
    return "flowmetrics_runs_" + hashlib.sha1(path.encode()).hexdigest()[:16]


def distinct_run_table(spark: SparkSession, ex: DataFrame, path: str, buckets: int | None = None) -> DataFrame:
    """Write the runs of ``ex`` once per id, without the payload, bucketed by id at ``path``.

    The table is registered in the session catalog (an external table at ``path``) so that
    reads know its bucketing. ``buckets`` defaults to the session's shuffle partitions; the
    rows are hash-partitioned into exactly that many tasks first, so each bucket is one file
    and the copy removal reuses that single shuffle.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = _run_table_name(path)
    runs = ex.drop("data").repartition(n, "id").dropDuplicates(["id"])
    runs.write.bucketBy(n, "id").mode("overwrite").option("path", path).saveAsTable(name)
    return spark.table(name)


def dashboard_reports(
    t: dict[str, DataFrame], as_of, runs: DataFrame | None = None
) -> dict[str, Callable[[], DataFrame]]:
    """The dashboard's reports over tables ``t`` (keyed by table name), as lazy builders.

    ``runs`` may hold the run table without its payload (for example the output of
    :func:`distinct_run_table`); every report but the payload report then reads it.
    """
    raw, wf = t["execution_entity"], t["workflow_entity"]
    ex = raw if runs is None else runs
    cred, tags, bridge = t["credentials_entity"], t["tag_entity"], t["workflows_tags_tag_entity"]
    return {
        "execution_overview": lambda: E.execution_overview(ex, as_of),
        "top_workflows": lambda: A.top_workflows(wf, ex, as_of),
        "workflow_failure_rates": lambda: A.workflow_failure_rates(wf, ex, as_of),
        "daily_executions": lambda: E.daily_executions(ex, as_of),
        "hourly_executions": lambda: E.hourly_executions(ex, as_of),
        "slowest_workflows": lambda: A.slowest_workflows(wf, ex, as_of),
        "recent_failures": lambda: E.recent_failures(ex, wf, as_of),
        "active_workflow_status": lambda: A.active_workflow_status(wf, ex),
        "mode_breakdown": lambda: E.mode_breakdown(ex, as_of),
        "waiting_executions": lambda: E.waiting_executions(ex, wf),
        "credential_usage": lambda: C.credential_usage(cred, wf),
        "tag_summary": lambda: C.tag_summary(tags, bridge),
        "payload_size": lambda: A.payload_size(raw, wf, as_of),
        "daily_success_rate": lambda: E.daily_success_rate(ex, as_of),
        "execution_frequency": lambda: A.execution_frequency(wf, ex, as_of),
        "workflow_node_counts": lambda: S.workflow_node_counts(wf),
        "complexity_distribution": lambda: S.complexity_distribution(wf),
        "node_type_usage": lambda: S.node_type_usage(wf),
        "most_connected_workflows": lambda: S.most_connected_workflows(wf),
        "nodes_by_status": lambda: S.nodes_by_status(wf),
        "success_by_complexity": lambda: S.success_by_complexity(wf, ex, as_of),
        "workflows_with_node_types": lambda: S.workflows_with_node_types(wf),
        "workflow_creation_trend": lambda: C.workflow_creation_trend(wf),
        "recently_updated_workflows": lambda: C.recently_updated_workflows(wf, ex, as_of),
        "unused_workflows": lambda: C.unused_workflows(wf, ex),
        "workflow_settings": lambda: S.workflow_settings(wf),
        "duration_by_complexity": lambda: S.duration_by_complexity(wf, ex, as_of),
    }


def dashboard_refresh(
    spark: SparkSession, tables: dict[str, DataFrame], as_of, out_root: str, parallel: int = 4
) -> DataFrame:
    """Write every dashboard report for ``as_of`` under ``out_root``; return what was published.

    Without ``as_of`` all reports take the time at which the refresh starts.
    """
    started = datetime.now(timezone.utc)
    as_of = to_instant(as_of) or started
    refresh = f"{started:%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"
    folder = f"{out_root}/refresh={refresh}"
    runs = distinct_run_table(spark, tables["execution_entity"], f"{folder}/_distinct_runs")

    def publish(item):
        name, build = item
        path = f"{folder}/{name}"
        build().write.parquet(path)
        return name, path, spark.read.parquet(path).count(), as_of, refresh

    # independent reports are submitted side by side so their small stages share the cluster
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        entries = list(pool.map(publish, dashboard_reports(tables, as_of, runs).items()))
    # the run table was made for these reports only
    spark.sql(f"DROP TABLE {_run_table_name(f'{folder}/_distinct_runs')}")
    remove(spark, f"{folder}/_distinct_runs")
    manifest = spark.createDataFrame(entries, _MANIFEST)
    manifest.coalesce(1).write.mode("append").parquet(f"{out_root}/_manifest")
    return published_reports(spark, out_root)


def published_reports(spark: SparkSession, out_root: str) -> DataFrame:
    """Reports of the newest refresh under ``out_root``: ``report, path, rows, as_of``."""
    entries = spark.read.schema(_MANIFEST).parquet(f"{out_root}/_manifest")
    newest = entries.agg(F.max("refresh")).first()[0]
    return entries.where(F.col("refresh") == newest).drop("refresh").orderBy("report")
