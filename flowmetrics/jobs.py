"""Entry points: each job reads the tool's tables from a folder and returns its result.

Every function takes ``(spark, root)``, where ``root`` holds one Parquet table per
operational table (``<root>/<table>.parquet``). Reports are pinned to
:data:`~flowmetrics.functions.columns.REPORT_AS_OF` so that re-runs over the same extract
reproduce. Jobs that write tables, land files or keep stream checkpoints do so under the
session's shared checkpoint folder (:func:`flowmetrics.session.work_dir`), in a subfolder per
input folder, and return what they wrote read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.functions.columns import REPORT_AS_OF as AS_OF
from flowmetrics.functions.time import utc_date
from flowmetrics.operators import activity as A
from flowmetrics.operators import catalogue as C
from flowmetrics.operators import documents as D
from flowmetrics.operators import export_documents as H
from flowmetrics.operators import executions as E
from flowmetrics.operators import exports as X
from flowmetrics.operators import follow_up as W
from flowmetrics.operators import graph as G
from flowmetrics.operators import impact as I
from flowmetrics.operators import models as M
from flowmetrics.operators import payloads as P
from flowmetrics.operators import quality as Q
from flowmetrics.operators import sketches as K
from flowmetrics.operators import structure as S
from flowmetrics.operators import uploads as U
from flowmetrics.operators.concurrency import peak_concurrency as daily_peaks
from flowmetrics.plans import refresh, rollup, snapshot
from flowmetrics.plans.backup import backup_workflows
from flowmetrics.plans.restore import merge_latest_exports
from flowmetrics.plans.tables import publish_table, upsert, write_table
from flowmetrics.schemas import OPERATIONAL
from flowmetrics.session import work_dir
from flowmetrics.sources.files import is_folder
from flowmetrics.sources.tables import load_table, table_path
from flowmetrics.streaming import runs as streams
from flowmetrics.streaming import uploads as intake


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return load_table(spark, name, root=root)


def _runs(spark, root):
    return _t(spark, root, "execution_entity")


def _wf(spark, root):
    return _t(spark, root, "workflow_entity")


def _arrivals(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Folder and file name pattern by which table ``name``, one file or a folder of files, is read as a stream."""
    path = table_path(root, name)
    return (path, "*") if is_folder(spark, path) else (root, f"{name}.parquet")


def _area(spark: SparkSession, root: str, job: str) -> str:
    """Output folder of ``job`` for input folder ``root`` under the shared work folder."""
    key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/{job}/{key}"


# --- execution health -------------------------------------------------------------------


def execution_overview(spark, root):
    return E.execution_overview(_runs(spark, root), AS_OF)


def daily_executions(spark, root):
    return E.daily_executions(_runs(spark, root), AS_OF)


def hourly_executions(spark, root):
    return E.hourly_executions(_runs(spark, root), AS_OF)


def recent_failures(spark, root):
    return E.recent_failures(_runs(spark, root), _wf(spark, root), AS_OF)


def mode_breakdown(spark, root):
    return E.mode_breakdown(_runs(spark, root), AS_OF)


def waiting_executions(spark, root):
    return E.waiting_executions(_runs(spark, root), _wf(spark, root))


def daily_success_rate(spark, root):
    return E.daily_success_rate(_runs(spark, root), AS_OF)


def stuck_runs(spark, root):
    return E.stuck_runs(_runs(spark, root), _wf(spark, root), AS_OF)


def overdue_waiting_runs(spark, root):
    return E.overdue_waiting_runs(_runs(spark, root), _wf(spark, root), AS_OF)


def weekday_hour_heatmap(spark, root):
    return E.weekday_hour_heatmap(_runs(spark, root), AS_OF)


def mode_daily_pivot(spark, root):
    return E.mode_daily_pivot(_runs(spark, root), AS_OF)


def rolling_success_rate(spark, root):
    return E.rolling_success_rate(_runs(spark, root), AS_OF)


def error_message_summary(spark, root):
    return E.error_message_summary(_runs(spark, root), AS_OF)


def error_message_trend(spark, root):
    return E.error_message_trend(_runs(spark, root), AS_OF)


def peak_concurrency(spark, root):
    return daily_peaks(_runs(spark, root))


def orphan_runs(spark, root):
    return E.orphan_runs(_runs(spark, root), _wf(spark, root))


# --- per-workflow activity ---------------------------------------------------------------


def top_workflows(spark, root):
    return A.top_workflows(_wf(spark, root), _runs(spark, root), AS_OF)


def workflow_failure_rates(spark, root):
    return A.workflow_failure_rates(_wf(spark, root), _runs(spark, root), AS_OF)


def slowest_workflows(spark, root):
    return A.slowest_workflows(_wf(spark, root), _runs(spark, root), AS_OF)


def active_workflow_status(spark, root):
    return A.active_workflow_status(_wf(spark, root), _runs(spark, root))


def payload_size(spark, root):
    return A.payload_size(_runs(spark, root), _wf(spark, root), AS_OF)


def execution_frequency(spark, root):
    return A.execution_frequency(_wf(spark, root), _runs(spark, root), AS_OF)


def runs_per_tag(spark, root):
    return A.runs_per_tag(
        _t(spark, root, "tag_entity"), _t(spark, root, "workflows_tags_tag_entity"), _runs(spark, root), AS_OF
    )


def workflow_run_gaps(spark, root):
    return A.workflow_run_gaps(_wf(spark, root), _runs(spark, root), AS_OF)


def workflow_run_sessions(spark, root):
    return A.workflow_run_sessions(_runs(spark, root), AS_OF)


def failure_streaks(spark, root):
    return A.failure_streaks(_runs(spark, root), AS_OF)


def retry_recovery(spark, root):
    return A.retry_recovery(_runs(spark, root), AS_OF)


def run_duration_percentiles(spark, root):
    return A.run_duration_percentiles(_runs(spark, root), AS_OF)


def execution_duration_trend(spark, root):
    return A.execution_duration_trend(_runs(spark, root), AS_OF)


def mode_failure_matrix(spark, root):
    return A.mode_failure_matrix(_wf(spark, root), _runs(spark, root), AS_OF)


def duration_anomalies(spark, root):
    return A.duration_anomalies(_runs(spark, root), AS_OF)


def failing_nodes(spark, root):
    return A.failing_nodes(_runs(spark, root), _wf(spark, root), AS_OF)


def node_execution_times(spark, root):
    return P.node_execution_times(_runs(spark, root), AS_OF)


def output_field_profile(spark, root):
    work_dir(spark)  # the profile is kept in the checkpoint folder while it is joined
    return P.output_field_profile(_runs(spark, root), AS_OF)


def run_output_items(spark, root):
    table = f"{_area(spark, root, 'run_output_items')}/items"
    items = P.run_output_items(_runs(spark, root)).withColumn("day", utc_date("startedAt"))
    upsert(spark, items.checkpoint(), table, ["run_id"], "day")  # a run landed again replaces its items
    return spark.read.parquet(table).drop("day")


def edit_failure_impact(spark, root):
    return I.edit_failure_impact(_wf(spark, root), _runs(spark, root))


def external_host_usage(spark, root):
    return I.external_host_usage(_wf(spark, root), _runs(spark, root), AS_OF)


def credential_failure_share(spark, root):
    return I.credential_failure_share(_t(spark, root, "credentials_entity"), _wf(spark, root), _runs(spark, root), AS_OF)


def unhandled_failures(spark, root):
    return I.unhandled_failures(_wf(spark, root), _runs(spark, root), AS_OF)


def data_retention_candidates(spark, root):
    return A.data_retention_candidates(_wf(spark, root), _runs(spark, root))


def purge_run_payloads(spark, root):
    purged = A.purge_run_payloads(_wf(spark, root), _runs(spark, root))
    return publish_table(purged, f"{_area(spark, root, 'purge_run_payloads')}/runs")


def workflow_health_scorecard(spark, root):
    return A.workflow_health_scorecard(
        _wf(spark, root),
        _runs(spark, root),
        _t(spark, root, "workflows_tags_tag_entity"),
        _t(spark, root, "tag_entity"),
        AS_OF,
    )


def workflow_activity_cohorts(spark, root):
    return A.workflow_activity_cohorts(_wf(spark, root), _runs(spark, root), AS_OF)


def approx_daily_active_workflows(spark, root):
    return K.approx_daily_active_workflows(_runs(spark, root), AS_OF)


def heavy_hitter_workflows(spark, root):
    return K.heavy_hitter_workflows(_runs(spark, root))


def run_failure_model(spark, root):
    return M.run_failure_model(_runs(spark, root), _wf(spark, root), AS_OF)


# --- catalogue ---------------------------------------------------------------------------


def credential_usage(spark, root):
    return C.credential_usage(_t(spark, root, "credentials_entity"), _wf(spark, root))


def credential_usage_exact(spark, root):
    return C.credential_usage_exact(_t(spark, root, "credentials_entity"), _wf(spark, root))


def credential_staleness(spark, root):
    return C.credential_staleness(_t(spark, root, "credentials_entity"), _wf(spark, root), AS_OF)


def dangling_credential_refs(spark, root):
    return C.dangling_credential_refs(_wf(spark, root), _t(spark, root, "credentials_entity"))


def credential_type_usage(spark, root):
    return C.credential_type_usage(_t(spark, root, "credentials_entity"), _wf(spark, root))


def tag_summary(spark, root):
    return C.tag_summary(_t(spark, root, "tag_entity"), _t(spark, root, "workflows_tags_tag_entity"))


def workflow_creation_trend(spark, root):
    return C.workflow_creation_trend(_wf(spark, root))


def recently_updated_workflows(spark, root):
    return C.recently_updated_workflows(_wf(spark, root), _runs(spark, root), AS_OF)


def unused_workflows(spark, root):
    return C.unused_workflows(_wf(spark, root), _runs(spark, root))


def tag_name_conflicts(spark, root):
    return C.tag_name_conflicts(_t(spark, root, "tag_entity"))


def workflow_name_collisions(spark, root):
    return C.workflow_name_collisions(_wf(spark, root))


# --- structure ---------------------------------------------------------------------------


def workflow_node_counts(spark, root):
    return S.workflow_node_counts(_wf(spark, root))


def complexity_distribution(spark, root):
    return S.complexity_distribution(_wf(spark, root))


def node_type_usage(spark, root):
    return S.node_type_usage(_wf(spark, root))


def most_connected_workflows(spark, root):
    return S.most_connected_workflows(_wf(spark, root))


def nodes_by_status(spark, root):
    return S.nodes_by_status(_wf(spark, root))


def success_by_complexity(spark, root):
    return S.success_by_complexity(_wf(spark, root), _runs(spark, root), AS_OF)


def workflows_with_node_types(spark, root):
    return S.workflows_with_node_types(_wf(spark, root))


def workflow_settings(spark, root):
    return S.workflow_settings(_wf(spark, root))


def duration_by_complexity(spark, root):
    return S.duration_by_complexity(_wf(spark, root), _runs(spark, root), AS_OF)


def node_type_cooccurrence(spark, root):
    return S.node_type_cooccurrence(_wf(spark, root))


def duplicate_workflow_definitions(spark, root):
    return S.duplicate_workflow_definitions(_wf(spark, root))


def workflow_structure_profile(spark, root):
    return S.workflow_structure_profile(_wf(spark, root))


def node_type_transitions(spark, root):
    return S.node_type_transitions(_wf(spark, root))


def dangling_edges(spark, root):
    return S.dangling_edges(_wf(spark, root))


def workflow_nodes(spark, root):
    return D.workflow_nodes(_wf(spark, root))


def workflow_edges(spark, root):
    return D.workflow_edges(_wf(spark, root))


def workflow_credential_refs(spark, root):
    return D.workflow_credential_refs(_wf(spark, root))


def node_reachability(spark, root):
    return G.node_reachability(_wf(spark, root))


def workflow_depth_summary(spark, root):
    return G.workflow_depth_summary(_wf(spark, root))


def workflow_loops(spark, root):
    return G.workflow_loops(_wf(spark, root))


def workflow_clusters(spark, root):
    work_dir(spark)  # node types are kept in the checkpoint folder while the model learns
    return M.workflow_clusters(_wf(spark, root))


# --- exports -----------------------------------------------------------------------------


def ingest_workflow_exports(spark, root):
    exports = _t(spark, root, "workflow_exports")
    area = _area(spark, root, "ingest_workflow_exports")
    write_table(X.export_quarantine(exports), f"{area}/quarantine")
    write_table(X.ingest_workflow_exports(exports), f"{area}/workflows")
    return spark.read.parquet(f"{area}/workflows")


def latest_workflow_from_exports(spark, root):
    area = _area(spark, root, "latest_workflow_from_exports")
    latest = X.latest_workflow_from_exports(_t(spark, root, "workflow_exports"))
    merge_latest_exports(spark, latest, f"{area}/workflows")
    cols = ["id", "name", "active", "version_id", "export_date", "exports", "distinct_names"]
    return spark.read.parquet(f"{area}/workflows").select(*cols)


def workflow_version_history(spark, root):
    work_dir(spark)  # documents are parsed once, into the checkpoint folder
    return H.workflow_version_history(_t(spark, root, "workflow_exports"))


def backup_workflow_files(spark, root):
    area = _area(spark, root, "backup_workflow_files")
    bridge, tags = _t(spark, root, "workflows_tags_tag_entity"), _t(spark, root, "tag_entity")
    return backup_workflows(_wf(spark, root), bridge, tags, f"{area}/folder", f"{area}/tables", AS_OF[:10])


def export_drift(spark, root):
    return X.export_drift(_t(spark, root, "workflow_exports"), _wf(spark, root))


# --- uploads -----------------------------------------------------------------------------


def _uploads(spark, root):
    return _t(spark, root, "form_submissions"), _t(spark, root, "uploaded_files")


def validate_uploads(spark, root):
    subs, files = _uploads(spark, root)
    return U.validate_uploads(subs, files).drop("submittedAt")


def upload_daily_summary(spark, root):
    return U.upload_daily_summary(*_uploads(spark, root))


def duplicate_uploads(spark, root):
    return U.duplicate_uploads(_t(spark, root, "uploaded_files"))


def _landed(spark, root):
    area = _area(spark, root, "land_uploaded_files")
    subs, files = _uploads(spark, root)
    write_table(U.land_uploaded_files(subs, files, f"{area}/files"), f"{area}/manifest")
    return area, spark.read.parquet(f"{area}/manifest")


def land_uploaded_files(spark, root):
    return _landed(spark, root)[1].drop("file_name")


def load_uploaded_orders(spark, root):
    area, manifest = _landed(spark, root)
    orders = U.load_uploaded_orders(spark, f"{area}/files", manifest)
    write_table(orders, f"{area}/orders")
    return spark.read.parquet(f"{area}/orders")


def uploaded_orders_daily_totals(spark, root):
    return U.uploaded_orders_daily_totals(load_uploaded_orders(spark, root))


def submission_processing(spark, root):
    work_dir(spark)  # each submission's run is kept in the checkpoint folder while it is counted
    return W.submission_processing(*_uploads(spark, root), _runs(spark, root), AS_OF)


def uploaded_order_trace(spark, root):
    orders = load_uploaded_orders(spark, root)
    return W.uploaded_order_trace(orders, _t(spark, root, "form_submissions"), _runs(spark, root), AS_OF)


def upload_intake_stream(spark, root):
    area = _area(spark, root, "upload_intake_stream")
    subs = _t(spark, root, "form_submissions")
    source, pattern = _arrivals(spark, root, "uploaded_files")
    stream = (
        spark.readStream.schema(_t(spark, root, "uploaded_files").schema)
        .option("pathGlobFilter", pattern)
        .parquet(source)
    )
    q = intake.intake_uploads(spark, stream, subs, f"{area}/files", f"{area}/manifest", f"{area}/checkpoint")
    q.awaitTermination()
    return intake.intake_result(spark, subs, f"{area}/manifest")


# --- runs: loading, validation, streams, rollups --------------------------------------------


def load_run_table(spark, root):
    return load_table(spark, "execution_entity", location=table_path(root, "execution_entity"))


def quarantine_invalid_runs(spark, root):
    ex, wf = _runs(spark, root), _wf(spark, root)
    area = _area(spark, root, "quarantine_invalid_runs")
    write_table(Q.quarantine_invalid_runs(ex, wf, AS_OF), f"{area}/quarantine")
    quarantined = spark.read.parquet(f"{area}/quarantine")
    write_table(Q.valid_runs(ex, quarantined), f"{area}/clean_runs")
    return quarantined


def snapshot_operational_tables(spark, root):
    area = _area(spark, root, "snapshot_operational_tables")
    return snapshot.snapshot_operational_tables(snapshot.parquet_reader(spark, root), area)


def incremental_run_ingest(spark, root):
    area = _area(spark, root, "incremental_run_ingest")
    stream = streams.run_extract_stream(spark, *_arrivals(spark, root, "execution_entity"))
    streams.ingest_runs(spark, stream, f"{area}/runs", f"{area}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{area}/runs").select(*streams.RUN_COLUMNS)


def streaming_hourly_run_counts(spark, root):
    area = _area(spark, root, "streaming_hourly_run_counts")
    stream = streams.run_extract_stream(spark, *_arrivals(spark, root, "execution_entity"))
    streams.hourly_run_counts(spark, stream, f"{area}/counts", f"{area}/checkpoint", AS_OF).awaitTermination()
    return spark.read.parquet(f"{area}/counts").select("window_start", "runs", "failed")


def daily_workflow_rollup(spark, root):
    area = _area(spark, root, "daily_workflow_rollup")
    rollup.write_daily_rollup(rollup.daily_workflow_rollup(_runs(spark, root)), f"{area}/rollup")
    cols = ["day", "workflowId", "runs", "successful", "failed", "stopped_runs", "total_duration_seconds"]
    return spark.read.parquet(f"{area}/rollup").select(*cols).withColumn("day", F.col("day").cast("date"))


def dashboard_refresh(spark, root):
    tables = {name: _t(spark, root, name) for name in OPERATIONAL}
    return refresh.dashboard_refresh(spark, tables, AS_OF, _area(spark, root, "dashboard_refresh"))
