"""Per-workflow activity reports: volume, failure, duration, payload, cadence and streaks.

Every report aggregates runs per ``workflowId`` before it joins the workflow table, so the
join sees one row per workflow and a hot workflow is absorbed by partial aggregation. Runs of
workflow ids that name no workflow are dropped by the inner joins, and idle workflows never
appear unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.columns import (
    duration_seconds,
    failed,
    flag_count,
    half_up,
    instant,
    pct,
    recent,
    shifted,
    succeeded,
)
from flowmetrics.functions.json import node_count, run_error_text
from flowmetrics.functions.ranks import nearest_rank
from flowmetrics.functions.sequences import ordered_context, time_bucket
from flowmetrics.functions.time import utc_date, utc_month_start, whole_units_between
from flowmetrics.operators.documents import workflow_nodes
from flowmetrics.operators.runs import by_run, distinct_runs


def _workflows(wf: DataFrame, *cols: str) -> DataFrame:
    return wf.select(F.col("id").alias("workflowId"), *cols)


def top_workflows(wf: DataFrame, ex: DataFrame, as_of=None, days: int = 30, limit: int = 10) -> DataFrame:
    """The most-run workflows of the look-back with their success rate."""
    runs = distinct_runs(ex, ["workflowId", "finished"], recent(as_of, days))
    per = runs.groupBy("workflowId").agg(
        F.count(F.lit(1)).alias("execution_count"), flag_count(succeeded()).alias("successful_runs")
    )
    return (
        per.join(_workflows(wf, "name", "active"), "workflowId", "inner")
        .select(
            F.col("workflowId").alias("id"),
            "name",
            "execution_count",
            "successful_runs",
            pct(F.col("successful_runs"), F.col("execution_count")).alias("success_rate"),
            "active",
        )
        .orderBy(F.col("execution_count").desc(), F.col("id").asc())
        .limit(limit)
    )


def workflow_failure_rates(
    wf: DataFrame, ex: DataFrame, as_of=None, days: int = 7, min_runs: int = 5, limit: int = 10
) -> DataFrame:
    """Highest shares of unfinished runs among workflows run at least ``min_runs`` times."""
    runs = distinct_runs(ex, ["workflowId", "finished"], recent(as_of, days))
    per = (
        runs.groupBy("workflowId")
        .agg(F.count(F.lit(1)).alias("total_executions"), flag_count(failed()).alias("failed_executions"))
        .where(F.col("total_executions") >= min_runs)
    )
    return (
        per.join(_workflows(wf, "name"), "workflowId", "inner")
        .select(
            F.col("workflowId").alias("id"),
            "name",
            "total_executions",
            "failed_executions",
            pct(F.col("failed_executions"), F.col("total_executions")).alias("failure_rate_percent"),
        )
        .orderBy(F.col("failure_rate_percent").desc(), F.col("id").asc())
        .limit(limit)
    )


def slowest_workflows(
    wf: DataFrame, ex: DataFrame, as_of=None, days: int = 30, min_runs: int = 5, limit: int = 10
) -> DataFrame:
    """Longest mean duration of stopped runs, failed ones included; the threshold counts them."""
    cond = recent(as_of, days) & F.col("stoppedAt").isNotNull()
    runs = distinct_runs(ex, ["workflowId", duration_seconds().alias("dur")], cond)
    per = (
        runs.groupBy("workflowId")
        .agg(
            F.count(F.lit(1)).alias("execution_count"),
            F.sum("dur").alias("_sum"),
            F.max("dur").alias("max_duration_seconds"),
            F.min("dur").alias("min_duration_seconds"),
        )
        .where(F.col("execution_count") >= min_runs)
    )
    return (
        per.join(_workflows(wf, "name"), "workflowId", "inner")
        .select(
            F.col("workflowId").alias("id"),
            "name",
            "execution_count",
            half_up(F.col("_sum"), F.col("execution_count")).alias("avg_duration_seconds"),
            "max_duration_seconds",
            "min_duration_seconds",
        )
        .orderBy(F.col("avg_duration_seconds").desc(), F.col("id").asc())
        .limit(limit)
    )


def _all_time(ex: DataFrame) -> DataFrame:
    """Distinct runs and last start per workflow id over all history."""
    runs = distinct_runs(ex, ["workflowId", "startedAt"])
    return runs.groupBy("workflowId").agg(
        F.count(F.lit(1)).alias("execution_count"), F.max("startedAt").alias("last_execution")
    )


def active_workflow_status(wf: DataFrame, ex: DataFrame) -> DataFrame:
    """All-time run count and last start of every active workflow; never run gives 0 and NULL."""
    active = wf.where(F.col("active") == F.lit(True)).select(
        "id", "name", "active", "createdAt", "updatedAt"
    )
    per = _all_time(ex).withColumnRenamed("workflowId", "id")
    return (
        active.join(per, "id", "left")
        .select(
            "id",
            "name",
            "active",
            "createdAt",
            "updatedAt",
            F.coalesce("execution_count", F.lit(0)).cast("bigint").alias("total_executions"),
            "last_execution",
        )
        .orderBy(F.col("last_execution").desc_nulls_last(), F.col("id").asc())
    )


def payload_size(
    ex: DataFrame, wf: DataFrame, as_of=None, days: int = 30, limit: int = 10, unit: str = "chars"
) -> DataFrame:
    """Workflows whose recent runs stored the most payload.

    Size is the payload's length in characters (``unit='bytes'`` measures UTF-8 bytes). NULL
    payloads count as runs but not in the sizes. Only the length leaves the scan.
    """
    size = F.length("data") if unit == "chars" else F.octet_length("data")
    runs = distinct_runs(ex, ["workflowId", size.alias("size")], recent(as_of, days))
    per = runs.groupBy("workflowId").agg(
        F.count(F.lit(1)).alias("execution_count"),
        F.sum("size").alias("_sum"),
        F.count("size").alias("_n"),
    )
    return (
        per.join(_workflows(wf, F.col("name").alias("workflow_name")), "workflowId", "inner")
        .select(
            "workflow_name",
            "execution_count",
            half_up(F.col("_sum"), F.col("_n")).alias("avg_data_size_bytes"),
            half_up(F.col("_sum"), F.lit(1024 * 1024)).alias("total_data_size_mb"),
            "workflowId",
        )
        .orderBy(F.col("total_data_size_mb").desc_nulls_last(), F.col("workflowId").asc())
        .limit(limit)
        .drop("workflowId")
    )


def execution_frequency(wf: DataFrame, ex: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Runs per day (over the whole look-back, whatever the workflow's age) and first/last start."""
    runs = distinct_runs(ex, ["workflowId", "startedAt"], recent(as_of, days))
    per = runs.groupBy("workflowId").agg(
        F.count(F.lit(1)).alias("total_executions"),
        F.min("startedAt").alias("first_execution"),
        F.max("startedAt").alias("last_execution"),
    )
    return (
        per.join(_workflows(wf, "name"), "workflowId", "inner")
        .select(
            "name",
            "total_executions",
            half_up(F.col("total_executions"), F.lit(days)).alias("avg_executions_per_day"),
            "first_execution",
            "last_execution",
            "workflowId",
        )
        .orderBy(F.col("avg_executions_per_day").desc(), F.col("workflowId").asc())
        .drop("workflowId")
    )


def runs_per_tag(
    tags: DataFrame, wf_tags: DataFrame, ex: DataFrame, as_of=None, days: int = 30
) -> DataFrame:
    """Run volume and success per tag, through the workflow-tag bridge.

    A run counts once per tag of its workflow; repeated bridge pairs count once and bridge
    rows naming no tag are dropped. Workflow ids need not exist in the workflow table.
    """
    runs = distinct_runs(ex, ["workflowId", "finished"], recent(as_of, days))
    per = runs.groupBy("workflowId").agg(
        F.count(F.lit(1)).alias("n"), flag_count(succeeded()).alias("ok")
    )
    pairs = wf_tags.select("workflowId", F.col("tagId").alias("tag_id")).distinct()
    named = tags.select(F.col("id").alias("tag_id"), F.col("name").alias("tag_name"))
    return (
        pairs.join(per, "workflowId", "inner")
        .groupBy("tag_id")
        .agg(
            F.count(F.lit(1)).alias("workflows"),
            F.sum("n").alias("runs"),
            F.sum("ok").alias("successful"),
        )
        .join(named, "tag_id", "inner")
        .select("tag_id", "tag_name", "workflows", "runs", "successful")
        .orderBy(F.col("runs").desc(), F.col("tag_id").asc())
    )


def workflow_run_gaps(wf: DataFrame, ex: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Per active workflow with two or more runs, the longest silence between run starts.

    Gaps are whole elapsed seconds between consecutive starts; ``gap_ends_at`` is the later
    start of the longest gap (earliest on ties). The ordering is computed per hour bucket of
    each workflow so that a hot workflow is spread over many tasks.
    """
    cond = recent(as_of, days) & (F.col("startedAt") <= instant(as_of))
    runs = distinct_runs(ex, ["workflowId", "startedAt"], cond & F.col("workflowId").isNotNull())
    ctx = ordered_context(
        runs, "workflowId", ["startedAt", "id"], time_bucket("startedAt"), previous="startedAt"
    )
    gap = whole_units_between(F.col("prev_startedAt"), F.col("startedAt"), 1)
    per = (
        ctx.withColumn("gap", gap)
        .groupBy("workflowId")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.max("gap").alias("longest_gap_seconds"),
            F.max_by(
                F.col("startedAt"),
                F.struct(F.col("gap"), -F.unix_micros("startedAt")),
            ).alias("gap_ends_at"),
            F.max("startedAt").alias("_last"),
        )
        .where(F.col("runs") >= 2)
    )
    active = wf.where(F.col("active") == F.lit(True)).select(F.col("id").alias("workflowId"))
    return (
        per.join(active, "workflowId", "inner")
        .select(
            F.col("workflowId").alias("id"),
            "runs",
            "longest_gap_seconds",
            "gap_ends_at",
            whole_units_between(F.col("_last"), instant(as_of), 1).alias("seconds_since_last"),
        )
    )


def workflow_run_sessions(ex: DataFrame, as_of=None, days: int = 7, gap_minutes: int = 30) -> DataFrame:
    """Bursts of activity: a new session starts when a run starts over ``gap_minutes`` after the last.

    Session numbers are a running count of session starts per workflow, computed per hour
    bucket with a bucket-level offset, so no workflow is ordered in a single task.
    """
    cond = (
        F.col("workflowId").isNotNull()
        & recent(as_of, days)
        & (F.col("startedAt") <= instant(as_of))
    )
    runs = distinct_runs(ex, ["workflowId", "finished", "startedAt"], cond)
    prev = ordered_context(
        runs, "workflowId", ["startedAt", "id"], time_bucket("startedAt"), previous="startedAt"
    )
    gap_us = F.unix_micros("startedAt") - F.unix_micros("prev_startedAt")
    starts = prev.withColumn(
        "new_session",
        F.when(F.col("prev_startedAt").isNull() | (gap_us > F.lit(gap_minutes * 60_000_000)), 1).otherwise(0),
    )
    numbered = ordered_context(
        starts, "workflowId", ["startedAt", "id"], time_bucket("startedAt"), running="new_session"
    )
    return (
        numbered.groupBy("workflowId", "cum_new_session")
        .agg(
            F.min("startedAt").alias("session_start"),
            F.max("startedAt").alias("session_end"),
            F.count(F.lit(1)).alias("runs"),
            flag_count(failed()).alias("failed"),
        )
        .select("workflowId", "session_start", "session_end", "runs", "failed")
    )


def failure_streaks(ex: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Per workflow, the longest and the current run of consecutive failed runs.

    Runs are ordered by start then id. Each failed run is labelled with the number of
    successes before it, so a streak is the group of failures sharing one label: a grouped
    count, with no per-workflow sort in one task.
    """
    cond = (
        F.col("workflowId").isNotNull()
        & F.col("finished").isNotNull()
        & recent(as_of, days)
        & (F.col("startedAt") <= instant(as_of))
    )
    runs = distinct_runs(ex, ["workflowId", "finished", "startedAt"], cond).withColumn(
        "ok", F.col("finished").cast("int")
    )
    labelled = ordered_context(runs, "workflowId", ["startedAt", "id"], time_bucket("startedAt"), running="ok")
    streaks = (
        labelled.where(~F.col("finished"))
        .groupBy("workflowId", F.col("cum_ok").alias("label"))
        .agg(F.count(F.lit(1)).alias("length"))
    )
    per = runs.groupBy("workflowId").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("ok").alias("successes"),
        F.max(F.when(F.col("finished"), F.col("startedAt"))).alias("last_success"),
    )
    joined = per.join(streaks, "workflowId", "left")
    return (
        joined.groupBy("workflowId", "runs", "last_success")
        .agg(
            F.coalesce(F.max("length"), F.lit(0)).cast("bigint").alias("longest_failure_streak"),
            F.coalesce(
                F.max(F.when(F.col("label") == F.col("successes"), F.col("length"))), F.lit(0)
            ).cast("bigint").alias("current_failure_streak"),
        )
        .select("workflowId", "runs", "longest_failure_streak", "current_failure_streak", "last_success")
    )


def retry_recovery(ex: DataFrame, as_of=None, days: int = 30, within_hours: int = 24) -> DataFrame:
    """Per workflow, how its failed runs recover: time from each failure to the next success.

    Runs (distinct ids with a workflow id and a non-null outcome, started in the look-back and
    not after ``as_of``) are ordered by start then id. The next success of a failed run is the
    first later successful run of the same workflow. ``recovered_runs`` counts failures followed
    by a success within ``within_hours``; ``unrecovered_runs`` those with no later success at
    all; the mean and maximum recovery, in whole elapsed seconds, are over failures with a later
    success. Each run carries the running count of successes up to it, so a failure's next
    success is the one whose count is one higher: an equi-join on (workflow, count), which
    spreads evenly and never orders a workflow in one task.
    """
    cond = (
        F.col("workflowId").isNotNull()
        & F.col("finished").isNotNull()
        & recent(as_of, days)
        & (F.col("startedAt") <= instant(as_of))
    )
    runs = distinct_runs(ex, ["workflowId", "finished", "startedAt"], cond).withColumn("ok", F.col("finished").cast("int"))
    labelled = ordered_context(runs, "workflowId", ["startedAt", "id"], time_bucket("startedAt"), running="ok")
    successes = labelled.where(F.col("finished")).select(
        "workflowId", F.col("cum_ok").alias("k"), F.col("startedAt").alias("next_success")
    )
    failures = labelled.where(~F.col("finished")).select(
        "workflowId", "startedAt", (F.col("cum_ok") + F.lit(1)).alias("k")
    )
    wait = whole_units_between(F.col("startedAt"), F.col("next_success"), 1)
    per = (
        failures.join(successes, ["workflowId", "k"], "left")
        .withColumn("wait", wait)
        .groupBy("workflowId")
        .agg(
            F.count(F.lit(1)).alias("failed_runs"),
            F.count_if(F.col("wait") <= F.lit(within_hours * 3600)).alias("recovered_runs"),
            F.count_if(F.col("wait").isNull()).alias("unrecovered_runs"),
            F.sum("wait").alias("_sum"),
            F.count("wait").alias("_n"),
            F.max("wait").alias("max_recovery_seconds"),
        )
    )
    return per.select(
        "workflowId",
        "failed_runs",
        "recovered_runs",
        "unrecovered_runs",
        half_up(F.col("_sum"), F.col("_n")).alias("avg_recovery_seconds"),
        "max_recovery_seconds",
    )


def run_duration_percentiles(ex: DataFrame, as_of=None, days: int = 30, min_runs: int = 5) -> DataFrame:
    """Median and 95th percentile duration of stopped runs per workflow (nearest rank).

    The ranks are exact, computed from a per-workflow histogram of whole-second durations, so
    memory per workflow grows with the distinct durations, not with its runs.
    """
    cond = F.col("stoppedAt").isNotNull() & recent(as_of, days) & F.col("workflowId").isNotNull()
    runs = distinct_runs(ex, ["workflowId", duration_seconds().alias("dur")], cond)
    ranks = nearest_rank(runs, "workflowId", "dur", {"p50_seconds": 0.5, "p95_seconds": 0.95})
    return (
        ranks.where(F.col("n") >= min_runs)
        .select("workflowId", F.col("n").alias("runs"), "p50_seconds", "p95_seconds")
    )


def mode_failure_matrix(wf: DataFrame, ex: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Per workflow and trigger mode: runs, successes, failures and failure rate over the look-back.

    A mode whose runs never succeed (``successful`` 0 with failures, typically ``retry``) marks
    retries that cannot help. A NULL mode is its own group; runs of unknown workflow ids are
    dropped. Counting is partial per (workflow, mode) before the join to the workflow names.
    """
    runs = distinct_runs(ex, ["workflowId", "mode", "finished"], recent(as_of, days))
    per = runs.groupBy("workflowId", "mode").agg(
        F.count(F.lit(1)).alias("runs"),
        flag_count(succeeded()).alias("successful"),
        flag_count(failed()).alias("failed"),
    )
    return per.join(_workflows(wf, F.col("name").alias("workflow_name")), "workflowId", "inner").select(
        "workflowId",
        "workflow_name",
        "mode",
        "runs",
        "successful",
        "failed",
        pct(F.col("failed"), F.col("runs")).alias("failure_rate_percent"),
    )


def execution_duration_trend(ex: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Per UTC day and workflow: stopped runs and nearest-rank median and 95th percentile duration.

    Durations are whole-second differences of stop and start, negatives kept; ranks are exact,
    from a per-(workflow, day) histogram of durations, so a hot workflow costs one row per
    distinct duration and day rather than one per run.
    """
    cond = F.col("stoppedAt").isNotNull() & recent(as_of, days) & F.col("workflowId").isNotNull()
    runs = distinct_runs(ex, ["workflowId", utc_date("startedAt").alias("day"), duration_seconds().alias("dur")], cond)
    keyed = runs.select(F.struct("day", "workflowId").alias("k"), "dur")
    ranks = nearest_rank(keyed, "k", "dur", {"p50_seconds": 0.5, "p95_seconds": 0.95})
    return ranks.select("k.day", "k.workflowId", F.col("n").alias("runs"), "p50_seconds", "p95_seconds")


def duration_anomalies(
    ex: DataFrame,
    as_of=None,
    recent_days: int = 7,
    history_days: int = 30,
    min_history: int = 20,
    percentile: float = 0.99,
) -> DataFrame:
    """Recent stopped runs slower than the nearest-rank 99th percentile of their workflow's history.

    History is the ``history_days`` before the recent window; workflows with fewer than
    ``min_history`` stopped runs there have no threshold.
    """
    base = F.col("stoppedAt").isNotNull() & F.col("workflowId").isNotNull()
    start = shifted(as_of, days=recent_days)
    hist_cond = base & (F.col("startedAt") >= shifted(as_of, days=recent_days + history_days)) & (
        F.col("startedAt") < start
    )
    history = distinct_runs(ex, ["workflowId", duration_seconds().alias("dur")], hist_cond)
    thresholds = (
        nearest_rank(history, "workflowId", "dur", {"threshold_seconds": percentile})
        .where(F.col("n") >= min_history)
        .select("workflowId", "threshold_seconds")
    )
    now_cond = base & (F.col("startedAt") >= start) & (F.col("startedAt") <= instant(as_of))
    current = distinct_runs(
        ex, ["workflowId", "startedAt", duration_seconds().alias("duration_seconds")], now_cond
    )
    return (
        current.join(thresholds, "workflowId", "inner")
        .where(F.col("duration_seconds") > F.col("threshold_seconds"))
        .select("id", "workflowId", "startedAt", "duration_seconds", "threshold_seconds")
    )


def failing_nodes(ex: DataFrame, wf: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Failed runs per workflow and the node named in the payload's error, with that node's type.

    The node type is that of the first node (lowest index) bearing the name in the workflow.
    """
    runs = (
        ex.where(failed() & recent(as_of, days) & F.col("data").isNotNull())
        .select("id", "workflowId", run_error_text("node").alias("node_name"))
        .where(F.col("node_name").isNotNull())
        .dropDuplicates(["id"])
    )
    per = runs.groupBy("workflowId", "node_name").agg(F.count(F.lit(1)).alias("failed_runs"))
    types = (
        workflow_nodes(wf)
        .where(F.col("node_name").isNotNull())
        .groupBy(F.col("workflow_id").alias("workflowId"), "node_name")
        .agg(F.min_by("node_type", "node_index").alias("node_type"))
    )
    return (
        per.join(_workflows(wf, F.col("name").alias("workflow_name")), "workflowId", "inner")
        .join(types, ["workflowId", "node_name"], "left")
        .select("workflowId", "workflow_name", "node_name", "node_type", "failed_runs")
    )


def _retention(wf: DataFrame) -> DataFrame:
    v = F.try_parse_json(F.col("settings"))

    def text(key):
        path = f"$.{key}"
        return F.when(
            F.schema_of_variant(F.try_variant_get(v, path, "variant")) == "STRING",
            F.try_variant_get(v, path, "string"),
        )

    return wf.select(
        F.col("id").alias("workflowId"),
        "name",
        text("saveDataErrorExecution").alias("save_error_data"),
        text("saveDataSuccessExecution").alias("save_success_data"),
    )


def data_retention_candidates(wf: DataFrame, ex: DataFrame) -> DataFrame:
    """Per workflow, stored run payloads that its own settings say need not be kept.

    A successful run is removable when ``saveDataSuccessExecution`` is ``"none"``, a failed
    one when ``saveDataErrorExecution`` is. Runs are summed per workflow and outcome before
    the join, and only payload lengths leave the scan.
    """
    runs = distinct_runs(
        ex,
        ["workflowId", "finished", "startedAt", F.length("data").alias("chars")],
        F.col("data").isNotNull() & F.col("finished").isNotNull(),
    )
    per = runs.groupBy("workflowId", "finished").agg(
        F.count(F.lit(1)).alias("n"), F.sum("chars").alias("chars"), F.min("startedAt").alias("oldest")
    )
    settings = _retention(wf).where(
        (F.col("save_error_data") == "none") | (F.col("save_success_data") == "none")
    )
    removable = (F.col("finished") & (F.col("save_success_data") == "none")) | (
        ~F.col("finished") & (F.col("save_error_data") == "none")
    )
    return (
        per.join(settings, "workflowId", "inner")
        .where(removable)
        .groupBy(F.col("workflowId").alias("id"), "name")
        .agg(
            F.sum("n").alias("removable_runs"),
            F.sum("chars").alias("removable_chars"),
            F.min("oldest").alias("oldest_removable"),
        )
    )


def purge_run_payloads(wf: DataFrame, ex: DataFrame) -> DataFrame:
    """All runs, one row per id, without the payloads that their workflow's settings say need not be kept.

    ``purged`` marks the payloads removed here. A failed run that waits or has not stopped is not over and
    keeps its payload. Payloads go before copies are removed, so that they never travel.
    """
    settings = _retention(wf).groupBy("workflowId").agg(
        F.bool_or(F.col("save_success_data") == "none").alias("_no_successes"),
        F.bool_or(F.col("save_error_data") == "none").alias("_no_failures"),
    ).where("_no_successes OR _no_failures")
    over = F.col("waitTill").isNull() & F.col("stoppedAt").isNotNull()
    unneeded = F.coalesce((succeeded() & F.col("_no_successes")) | (failed() & over & F.col("_no_failures")), F.lit(False))
    kept = [F.when(~unneeded, F.col("data")).alias("data") if c == "data" else F.col(c) for c in ex.columns]
    judged = ex.join(settings.hint("shuffle_hash"), "workflowId", "left")  # no sort of payloads
    judged = judged.select(*kept, (unneeded & F.col("data").isNotNull()).alias("purged"))
    return by_run(judged).dropDuplicates(["id"])


def workflow_health_scorecard(
    wf: DataFrame,
    ex: DataFrame,
    wf_tags: DataFrame,
    tags: DataFrame,
    as_of=None,
    days: int = 30,
) -> DataFrame:
    """One row per workflow: recent volume, failure rate, mean duration, size, tags, last run.

    One pass over the runs computes both the recent and the all-time measures.
    """
    is_recent = recent(as_of, days)
    runs = distinct_runs(ex, ["workflowId", "finished", "startedAt", "stoppedAt"])
    dur = duration_seconds()
    per = runs.groupBy("workflowId").agg(
        F.count_if(is_recent).alias("runs_30d"),
        F.count_if(is_recent & failed()).alias("_failed"),
        F.sum(F.when(is_recent, dur)).alias("_dur_sum"),
        F.count(F.when(is_recent, dur)).alias("_dur_n"),
        F.max("startedAt").alias("last_execution"),
    )
    names = (
        wf_tags.select("workflowId", F.col("tagId").alias("id"))
        .distinct()
        .join(tags.select("id", "name"), "id", "inner")
        .groupBy("workflowId")
        .agg(F.array_sort(F.collect_set("name")).alias("tag_names"))
    )
    base = wf.select(F.col("id").alias("workflowId"), "name", "active", node_count("nodes").alias("node_count"))
    runs_30d = F.coalesce("runs_30d", F.lit(0)).cast("bigint")
    return (
        base.join(per, "workflowId", "left")
        .join(names, "workflowId", "left")
        .select(
            F.col("workflowId").alias("id"),
            "name",
            "active",
            runs_30d.alias("runs_30d"),
            pct(F.col("_failed"), F.col("runs_30d")).alias("failure_rate_percent"),
            half_up(F.col("_dur_sum"), F.col("_dur_n")).alias("avg_duration_seconds"),
            "node_count",
            F.coalesce("tag_names", F.array().cast("array<string>")).alias("tag_names"),
            "last_execution",
        )
    )


def workflow_activity_cohorts(wf: DataFrame, ex: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """For workflows created in each UTC month, how many ran in the look-back and how often."""
    runs = distinct_runs(ex, ["workflowId"], recent(as_of, days))
    per = runs.groupBy("workflowId").agg(F.count(F.lit(1)).alias("n"))
    base = wf.select(F.col("id").alias("workflowId"), utc_month_start("createdAt").alias("cohort_month"))
    return (
        base.join(per, "workflowId", "left")
        .groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).alias("workflows"),
            F.count("n").alias("ran_recently"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("recent_runs"),
        )
        .orderBy("cohort_month")
    )
