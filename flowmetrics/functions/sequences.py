"""Ordered per-key context (previous value, running count) that does not put a key in one task.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so a workflow holding
a third of all runs would be sorted by a single core. Here each key's rows are cut into time
buckets: the window runs per ``(key, bucket)``, and only one summary row per bucket crosses
bucket borders. The border step is a window over bucket summaries, whose number per key is
bounded by the time span divided by the bucket width, not by the number of runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(col: str = "startedAt", seconds: int = 3600) -> Column:
    """Bucket number of an instant: whole ``seconds``-wide slices of epoch time."""
    secs = F.unix_seconds(F.col(col))
    return ((secs - F.pmod(secs, F.lit(seconds))) / F.lit(seconds)).cast("bigint")


def ordered_context(
    df: DataFrame,
    key: str,
    order: list[str],
    bucket: Column,
    previous: str | None = None,
    running: str | list[str] | None = None,
) -> DataFrame:
    """Add ``prev_<previous>`` and/or ``cum_<running>`` in ``order`` within each ``key``.

    ``prev_<previous>`` is the value of ``previous`` on the row before, across buckets (NULL on
    a key's first row). ``cum_<running>`` is the inclusive running sum of the 0/1 column
    ``running`` (a name or a list of names). ``bucket`` must not decrease along ``order`` (a
    time bucket of the first order column does not).
    """
    sums = [running] if isinstance(running, str) else list(running or [])
    df = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy(key, "_bucket").orderBy(*order)
    out = df.withColumn("_pos", F.row_number().over(inside))
    summary_aggs = [F.max("_bucket").alias("_b")]
    if previous is not None:
        out = out.withColumn("_prev_in", F.lag(previous).over(inside))
        summary_aggs.append(F.max_by(F.col(previous), F.struct(*order)).alias("_last"))
    for i, name in enumerate(sums):
        out = out.withColumn(
            f"_cum_in{i}",
            F.sum(name).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
        summary_aggs.append(F.sum(name).alias(f"_total{i}"))
    summary = df.groupBy(key, "_bucket").agg(*summary_aggs)
    across = Window.partitionBy(key).orderBy("_bucket")
    cols = [F.col(key), F.col("_bucket")]
    if previous is not None:
        cols.append(F.lag("_last").over(across).alias("_prev_bucket_last"))
    for i in range(len(sums)):
        cols.append(
            F.coalesce(
                F.sum(f"_total{i}").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).alias(f"_offset{i}")
        )
    summary = summary.select(*cols)
    out = out.join(summary, [key, "_bucket"], "inner")
    if previous is not None:
        out = out.withColumn(
            f"prev_{previous}",
            F.when(F.col("_pos") == 1, F.col("_prev_bucket_last")).otherwise(F.col("_prev_in")),
        ).drop("_prev_in", "_prev_bucket_last")
    for i, name in enumerate(sums):
        out = out.withColumn(f"cum_{name}", F.col(f"_cum_in{i}") + F.col(f"_offset{i}")).drop(
            f"_cum_in{i}", f"_offset{i}"
        )
    return out.drop("_pos", "_bucket")
