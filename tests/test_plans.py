"""Physical plan checks: reports stay in the JVM, prune the payload and avoid theta joins; the refresh shares one copy removal."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from flowmetrics import jobs
from flowmetrics.sources.tables import load_table

#: Jobs whose results need the run payload column.
READS_PAYLOAD = {
    "payload_size",
    "error_message_summary",
    "error_message_trend",
    "failing_nodes",
    "data_retention_candidates",
    "load_run_table",
    "external_host_usage",
    "node_execution_times",
    "uploaded_order_trace",
}

#: Jobs with a Python step on executors: Unicode normalisation, mending ill-shaped payloads or reading files, and finding loops.
USES_PYTHON = {"tag_name_conflicts", "workflow_name_collisions", "node_execution_times", "uploaded_order_trace", "workflow_loops"}

#: Jobs that write tables or run streams before returning; their plans are checked elsewhere.
WRITERS = {
    "ingest_workflow_exports", "latest_workflow_from_exports", "land_uploaded_files", "load_uploaded_orders",
    "uploaded_orders_daily_totals", "upload_intake_stream", "quarantine_invalid_runs", "snapshot_operational_tables",
    "incremental_run_ingest", "streaming_hourly_run_counts", "daily_workflow_rollup", "dashboard_refresh",
    "run_failure_model", "workflow_clusters", "run_output_items", "purge_run_payloads", "backup_workflow_files",
}

REPORTS = sorted(
    n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
    and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__ and n not in WRITERS
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _run_scans(plan: str) -> list[str]:
    """Column lists of the run-table scans in a plan."""
    return re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*execution_entity", plan)


def test_payload_is_read_where_needed(spark, sf001):
    scans = _run_scans(_plan(jobs.payload_size(spark, sf001)))
    assert scans and all(re.search(r"\bdata#", cols) for cols in scans)


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    plan = _plan(df)
    if name not in USES_PYTHON:
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
    assert "CartesianProduct" not in plan
    if name != "credential_usage":
        assert "BroadcastNestedLoopJoin" not in plan
    if name not in READS_PAYLOAD:
        assert not any(re.search(r"\bdata#", cols) for cols in _run_scans(plan)), name


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.top_workflows(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(startedAt", plan)


def test_distinct_run_table_drops_copies_without_an_exchange(spark, sf001, scratch):
    from flowmetrics.operators.runs import distinct_runs
    from flowmetrics.plans import refresh

    raw = load_table(spark, "execution_entity", root=sf001)
    runs = refresh.distinct_run_table(spark, raw, f"{scratch}/runs", buckets=4)
    assert "data" not in runs.columns
    assert runs.count() == raw.select("id").distinct().count() == runs.select("id").distinct().count()
    plan = _plan(distinct_runs(runs, ["workflowId", "finished"], F.col("startedAt") >= F.lit("2024-05-01")))
    assert "Exchange" not in plan and "Bucketed: true" in plan


def test_refresh_publishes_the_reports_as_computed_over_raw_tables(spark, sf001, scratch):
    from flowmetrics.functions.columns import REPORT_AS_OF
    from flowmetrics.plans import refresh
    from flowmetrics.schemas import OPERATIONAL
    from tests.compare import normalised

    tables = {name: load_table(spark, name, root=sf001) for name in OPERATIONAL}
    entries = {r.report: r for r in refresh.dashboard_refresh(spark, tables, REPORT_AS_OF, f"{scratch}/out").collect()}
    direct = refresh.dashboard_reports(tables, REPORT_AS_OF)
    assert set(entries) == set(direct) and len(direct) == 27
    for name, build in direct.items():
        published = spark.read.parquet(entries[name].path).collect()
        assert entries[name].rows == len(published), name
        assert normalised(published) == normalised(build().collect()), name

    # a second refresh for the same time leaves what readers of the first one use
    reading = spark.read.parquet(entries["daily_executions"].path)
    again = {r.report: r for r in refresh.dashboard_refresh(spark, tables, REPORT_AS_OF, f"{scratch}/out").collect()}
    assert set(again) == set(entries) and not {r.path for r in again.values()} & {r.path for r in entries.values()}
    assert reading.count() == entries["daily_executions"].rows == again["daily_executions"].rows
