"""How many runs are in progress at the same time.

Starts and stops are events that raise and lower a running count. Events of the same instant are summed
first; the count is then carried over time buckets, so that no day or history is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.sequences import ordered_context, time_bucket
from flowmetrics.functions.time import day_start, utc_date
from flowmetrics.operators.runs import distinct_runs


def _events(ex: DataFrame) -> DataFrame:
    """Changes of the number of runs in progress, with how many began, by instant."""
    runs = distinct_runs(ex, ["startedAt", "stoppedAt"], F.col("startedAt") < F.col("stoppedAt"))
    begin = F.struct(F.col("startedAt").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("begun"))
    end = F.struct(F.col("stoppedAt").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("begun"))
    return runs.select(F.explode(F.array(begin, end)).alias("e")).select("e.*")


def peak_concurrency(ex: DataFrame) -> DataFrame:
    """Per UTC day with a run in progress: distinct ``runs``, most at one instant, and when that was first.

    A run is in progress from its start up to, not including, its stop; one that passes midnight
    counts on every day it touches. Runs without both times, or that stop before they start, take no part.
    """
    events = _events(ex)
    # a count at every midnight carries runs into days on which nothing starts or stops
    span = events.agg(F.min(utc_date("at")).alias("first"), F.max(utc_date("at")).alias("last"))
    days = span.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    midnights = days.select(day_start("day").alias("at"), F.lit(0).alias("change"), F.lit(0).alias("begun"))
    instants = events.union(midnights).groupBy("at").agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"))
    counted = ordered_context(
        instants.withColumn("line", F.lit(0)), "line", ["at"], time_bucket("at", 900), running="change"
    )
    day = utc_date("at")
    at_midnight = F.col("at") == day_start(day)
    most = F.max(F.struct(F.col("cum_change").alias("n"), (-F.unix_micros("at")).alias("before"))).alias("most")
    return (
        counted.groupBy(day.alias("day"))
        .agg(F.sum(F.when(at_midnight, F.col("cum_change")).otherwise(F.col("begun"))).alias("runs"), most)
        .where(F.col("runs") > 0)
        .select("day", "runs", F.col("most.n").alias("peak_runs"), F.timestamp_micros(-F.col("most.before")).alias("peak_at"))
        .orderBy("day")
    )
