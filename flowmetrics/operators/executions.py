"""Execution health and trend reports over the run table.

"Successful" means ``finished`` is true and "failed" means it is false; a NULL flag counts in
neither, except in :func:`execution_overview`, whose failure count also takes every run without
a stop time. Unfinished runs include waiting and still-running ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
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
    not_succeeded,
    succeeded,
)
from flowmetrics.functions.json import run_error_text
from flowmetrics.functions.text import squash_lower
from flowmetrics.functions.time import iso_weekday, utc_date, utc_hour, whole_units_between
from flowmetrics.operators.runs import distinct_runs, workflow_names


#: Trigger modes given their own column by :func:`mode_daily_pivot`.
MODES = ("trigger", "webhook", "manual", "retry", "internal", "error", "cli", "integrated")


def execution_overview(ex: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """One-row summary of run volume, success, failure and mean duration.

    ``failed`` counts runs that are unfinished or have no stop time, so a finished run that
    never stopped counts as both successful and failed. Always one row, even on empty input.
    """
    runs = distinct_runs(ex, ["finished", "startedAt", "stoppedAt"], recent(as_of, days))
    dur = duration_seconds()
    return runs.agg(
        F.count(F.lit(1)).alias("total_executions"),
        flag_count(succeeded()).alias("successful"),
        flag_count(failed() | F.col("stoppedAt").isNull()).alias("failed"),
        F.sum(dur).alias("_dur_sum"),
        F.count(dur).alias("_dur_n"),
    ).select(
        "total_executions",
        "successful",
        "failed",
        pct(F.col("successful"), F.col("total_executions")).alias("success_rate_percent"),
        half_up(F.col("_dur_sum"), F.col("_dur_n")).alias("avg_duration_seconds"),
    )


def daily_executions(ex: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Runs, successes and failures per UTC calendar day of start; empty days are absent."""
    runs = distinct_runs(ex, ["finished", "startedAt"], recent(as_of, days))
    return (
        runs.groupBy(utc_date("startedAt").alias("execution_date"))
        .agg(
            F.count(F.lit(1)).alias("total_executions"),
            flag_count(succeeded()).alias("successful"),
            flag_count(failed()).alias("failed"),
        )
        .orderBy(F.col("execution_date").desc())
    )


def hourly_executions(ex: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Run count and mean duration per UTC hour of day, pooled over the look-back.

    Unstopped runs are counted but take no part in the mean.
    """
    runs = distinct_runs(ex, ["startedAt", "stoppedAt"], recent(as_of, days))
    dur = duration_seconds()
    return (
        runs.groupBy(utc_hour("startedAt").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("execution_count"), F.sum(dur).alias("s"), F.count(dur).alias("n"))
        .select("hour_of_day", "execution_count", half_up(F.col("s"), F.col("n")).alias("avg_duration_seconds"))
        .orderBy("hour_of_day")
    )


def recent_failures(ex: DataFrame, wf: DataFrame, as_of=None, days: int = 7, limit: int = 20) -> DataFrame:
    """Latest unfinished runs with their workflow name; runs of unknown workflows are dropped.

    The payload's error text is not shown; see :func:`error_message_summary` for that.
    """
    runs = distinct_runs(
        ex, ["workflowId", "startedAt", "stoppedAt", "mode", "waitTill"], failed() & recent(as_of, days)
    )
    return (
        runs.join(workflow_names(wf), "workflowId", "inner")
        .select(
            "id",
            "workflow_name",
            "startedAt",
            "stoppedAt",
            "mode",
            "waitTill",
            duration_seconds().alias("duration_seconds"),
        )
        .orderBy(F.col("startedAt").desc(), F.col("id").asc())
        .limit(limit)
    )


def mode_breakdown(ex: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Volume and success rate per trigger mode, compared exactly; NULL is its own group."""
    runs = distinct_runs(ex, ["finished", "mode"], recent(as_of, days))
    return (
        runs.groupBy("mode")
        .agg(F.count(F.lit(1)).alias("execution_count"), flag_count(succeeded()).alias("successful"))
        .withColumn("success_rate_percent", pct(F.col("successful"), F.col("execution_count")))
        .orderBy(F.col("execution_count").desc(), F.col("mode").asc_nulls_first())
    )


def waiting_executions(ex: DataFrame, wf: DataFrame) -> DataFrame:
    """Every unfinished run with a resume time, overdue ones included; no look-back."""
    runs = distinct_runs(
        ex, ["workflowId", "waitTill", "startedAt", "mode"], F.col("waitTill").isNotNull() & failed()
    )
    return (
        runs.join(workflow_names(wf), "workflowId", "inner")
        .select("id", "workflow_name", "waitTill", "startedAt", "mode")
        .orderBy(F.col("waitTill").asc(), F.col("id").asc())
    )


def daily_success_rate(ex: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Success rate per UTC calendar day of start."""
    runs = distinct_runs(ex, ["finished", "startedAt"], recent(as_of, days))
    return (
        runs.groupBy(utc_date("startedAt").alias("date"))
        .agg(F.count(F.lit(1)).alias("total"), flag_count(succeeded()).alias("successful"))
        .withColumn("success_rate", pct(F.col("successful"), F.col("total")))
        .orderBy(F.col("date").desc())
    )


def stuck_runs(ex: DataFrame, wf: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    """Runs started at least ``hours`` ago with no stop time, no resume time and no success."""
    cond = (
        F.col("stoppedAt").isNull()
        & F.col("waitTill").isNull()
        & not_succeeded()
        & (F.col("startedAt") <= shifted(as_of, hours=hours))
    )
    runs = distinct_runs(ex, ["workflowId", "startedAt", "mode"], cond)
    return (
        runs.join(workflow_names(wf), "workflowId", "left")
        .select(
            "id",
            "workflowId",
            "workflow_name",
            "startedAt",
            "mode",
            whole_units_between(F.col("startedAt"), instant(as_of), 3600).alias("age_hours"),
        )
    )


def overdue_waiting_runs(ex: DataFrame, wf: DataFrame, as_of=None) -> DataFrame:
    """Per workflow, paused runs whose resume time has passed without the run succeeding."""
    runs = distinct_runs(ex, ["workflowId", "waitTill"], not_succeeded() & (F.col("waitTill") < instant(as_of)))
    per = runs.groupBy("workflowId").agg(
        F.count(F.lit(1)).alias("overdue_runs"), F.min("waitTill").alias("oldest_wait_till")
    )
    return (
        per.join(workflow_names(wf), "workflowId", "left")
        .select(
            "workflowId",
            "workflow_name",
            "overdue_runs",
            "oldest_wait_till",
            whole_units_between(F.col("oldest_wait_till"), instant(as_of), 3600).alias("max_overdue_hours"),
        )
    )


def weekday_hour_heatmap(ex: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Runs and failures per ISO weekday (1 Monday) and UTC hour of start."""
    runs = distinct_runs(ex, ["finished", "startedAt"], recent(as_of, days))
    return (
        runs.groupBy(iso_weekday("startedAt").alias("weekday"), utc_hour("startedAt").alias("hour"))
        .agg(F.count(F.lit(1)).alias("runs"), flag_count(failed()).alias("failed"))
        .orderBy("weekday", "hour")
    )


def mode_daily_pivot(ex: DataFrame, as_of=None, days: int = 30, modes=MODES) -> DataFrame:
    """Daily run counts with one column per trigger mode, the rest in ``other_modes``."""
    runs = distinct_runs(ex, ["mode", "startedAt"], recent(as_of, days))
    known = F.col("mode").isin(list(modes))
    return (
        runs.groupBy(utc_date("startedAt").alias("day"))
        .agg(
            *[F.count_if(F.col("mode") == F.lit(m)).alias(m) for m in modes],
            F.count_if(~F.coalesce(known, F.lit(False))).alias("other_modes"),
            F.count(F.lit(1)).alias("total"),
        )
        .orderBy("day")
    )


def rolling_success_rate(ex: DataFrame, as_of=None, days: int = 30, window: int = 7) -> DataFrame:
    """Per UTC day of the look-back, runs and success rate over the trailing ``window`` days.

    Each day's counts are spread to the ``window`` days whose trailing span holds it, then
    summed: an aggregate over days, with no window function over runs. Days without runs in
    their span are present with zero runs and a NULL rate.
    """
    cond = recent(as_of, days + window) & (F.col("startedAt") < instant(as_of))
    runs = distinct_runs(ex, ["finished", "startedAt"], cond)
    first_day = utc_date(shifted(as_of, days=days))
    last_day = utc_date(shifted(as_of, micros=1))
    daily = runs.groupBy(utc_date("startedAt").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), flag_count(succeeded()).alias("ok")
    )
    spread = daily.select(
        F.explode(F.sequence(F.col("d"), F.date_add(F.col("d"), window - 1))).alias("day"), "n", "ok"
    ).where(F.col("day").between(first_day, last_day))
    totals = spread.groupBy("day").agg(F.sum("n").alias("runs_7d"), F.sum("ok").alias("successful_7d"))
    calendar = ex.sparkSession.range(1).select(F.explode(F.sequence(first_day, last_day)).alias("day"))
    return (
        calendar.join(totals, "day", "left")
        .select(
            "day",
            F.coalesce("runs_7d", F.lit(0)).cast("bigint").alias("runs_7d"),
            F.coalesce("successful_7d", F.lit(0)).cast("bigint").alias("successful_7d"),
        )
        .withColumn("success_rate_7d", pct(F.col("successful_7d"), F.col("runs_7d")))
        .orderBy("day")
    )


def _failed_with_message(ex: DataFrame, as_of, days: int) -> DataFrame:
    """Failed runs of the look-back whose payload carries a string error message, once per id.

    The payload is parsed before copies are dropped, so only the short message travels
    through the shuffle.
    """
    return (
        ex.where(failed() & recent(as_of, days) & F.col("data").isNotNull())
        .select("id", "workflowId", "startedAt", run_error_text("message").alias("raw"))
        .where(F.col("raw").isNotNull())
        .dropDuplicates(["id"])
    )


def error_message_summary(ex: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Failed runs grouped by their normalised error message.

    The message is the string at ``resultData.error.message`` of the payload; case, surrounding
    and repeated inner white space are ignored.
    """
    runs = _failed_with_message(ex, as_of, days)
    return (
        runs.groupBy(squash_lower("raw").alias("error_message"))
        .agg(
            F.count(F.lit(1)).alias("failed_runs"),
            F.countDistinct("workflowId").alias("workflows"),
            F.max("startedAt").alias("last_seen"),
        )
    )


def error_message_trend(ex: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Failed runs per UTC day and normalised error message, to see which errors are new or growing.

    Messages are read and normalised as in :func:`error_message_summary`. Per (day, message):
    ``failed_runs``, ``workflows`` (distinct non-null workflow ids), ``previous_day_runs`` (the
    message's failed runs on the day before, 0 if none) and ``first_day`` (the first day of the
    look-back on which the message occurs). The ordered step runs over the per-day counts, at
    most one row per message and day, so a message holding most failures stays cheap.
    """
    runs = _failed_with_message(ex, as_of, days)
    daily = runs.groupBy(utc_date("startedAt").alias("day"), squash_lower("raw").alias("error_message")).agg(
        F.count(F.lit(1)).alias("failed_runs"), F.countDistinct("workflowId").alias("workflows")
    )
    by_day = Window.partitionBy("error_message").orderBy("day")
    prev_day = F.lag("day").over(by_day)
    return daily.select(
        "day",
        "error_message",
        "failed_runs",
        "workflows",
        F.when(prev_day == F.date_sub("day", 1), F.lag("failed_runs").over(by_day))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("previous_day_runs"),
        F.min("day").over(Window.partitionBy("error_message")).alias("first_day"),
    )


def orphan_runs(ex: DataFrame, wf: DataFrame) -> DataFrame:
    """Runs whose workflow id is NULL or names no workflow, per id value; all history.

    Runs are summarised per workflow id before the anti join, so the join only sees one row
    per id value rather than every run.
    """
    runs = distinct_runs(ex, ["workflowId", "startedAt"])
    per = runs.groupBy("workflowId").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("startedAt").alias("first_started"),
        F.max("startedAt").alias("last_started"),
    )
    known = wf.select(F.col("id").alias("workflowId"))
    return per.join(known, "workflowId", "left_anti")


__all__ = [
    "execution_overview",
    "daily_executions",
    "hourly_executions",
    "recent_failures",
    "mode_breakdown",
    "waiting_executions",
    "daily_success_rate",
    "stuck_runs",
    "overdue_waiting_runs",
    "weekday_hour_heatmap",
    "mode_daily_pivot",
    "rolling_success_rate",
    "error_message_summary",
    "error_message_trend",
    "orphan_runs",
]
