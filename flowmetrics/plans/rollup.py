"""Daily per-workflow run rollup, stored partitioned by day and rewritten per day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.columns import duration_seconds, failed, flag_count, succeeded
from flowmetrics.functions.time import utc_date
from flowmetrics.operators.runs import distinct_runs
from flowmetrics.plans.tables import empty_partitions, overwrite_partitions


def daily_workflow_rollup(ex: DataFrame, days: list | None = None) -> DataFrame:
    """Per UTC start day and workflow id (NULL its own group): runs, outcomes and durations.

    ``days`` limits the rollup to those UTC dates; the filter is a range on the stored start
    time, so it reaches the Parquet scan.
    """
    where = None
    if days:
        where = F.lit(False)
        for d in sorted(set(days)):
            d = d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d))
            start = _dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc)
            where = where | ((F.col("startedAt") >= F.lit(start)) & (F.col("startedAt") < F.lit(start + _dt.timedelta(days=1))))
    runs = distinct_runs(ex, ["workflowId", "finished", "startedAt", "stoppedAt"], where)
    dur = duration_seconds()
    return runs.groupBy(utc_date("startedAt").alias("day"), "workflowId").agg(
        F.count(F.lit(1)).alias("runs"),
        flag_count(succeeded()).alias("successful"),
        flag_count(failed()).alias("failed"),
        F.count("stoppedAt").alias("stopped_runs"),
        F.coalesce(F.sum(dur), F.lit(0)).cast("bigint").alias("total_duration_seconds"),
    )


def write_daily_rollup(rollup: DataFrame, path: str, days: list | None = None) -> None:
    """Store the rollup partitioned by ``day``, replacing only the days that were recomputed.

    ``days`` are those days, as given to :func:`daily_workflow_rollup`; one without runs any more
    loses its stored rows. Without ``days`` the rollup covers all runs, and stored days that it does not hold
    are emptied likewise.
    """
    # few large files: a day's rows go to a few tasks, however many workflows it has
    spread = F.pmod(F.xxhash64("workflowId"), F.lit(4))
    overwrite_partitions(rollup.repartition("day", spread), path, "day")
    stored = rollup.sparkSession.read.parquet(path).select(F.col("day").cast("date")).distinct()
    held = {r.day for r in rollup.select("day").distinct().collect()}
    wanted = None if days is None else {_dt.date.fromisoformat(str(d)) for d in days}
    gone = [r.day for r in stored.collect() if r.day not in held and (wanted is None or r.day in wanted)]
    empty_partitions(rollup, path, "day", gone)
