"""Exact nearest-rank percentiles per group from a value histogram.

Values are first counted per ``(group, value)``, which aggregates partially on the map side,
so a hot group costs one row per distinct value instead of one row per run. The cumulative
count then runs over those histogram rows only.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _rank_target(p: float, n_col: str):
    """``ceil(p * n)`` in exact integer arithmetic."""
    frac = Fraction(str(p)).limit_denominator(1_000_000)
    num, den = frac.numerator, frac.denominator
    n = F.col(n_col).cast("decimal(38,0)")
    total = F.lit(num) * n + F.lit(den - 1)
    return ((total - F.pmod(total, F.lit(den))) / F.lit(den)).cast("bigint")


def nearest_rank(df: DataFrame, key: str, value: str, probs: dict[str, float]) -> DataFrame:
    """Per ``key``: ``n`` (rows) and, for each name in ``probs``, the value of rank ceil(p*n).

    NULL values are ignored. Ranks count rows in ascending value order, ties included.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(key).orderBy(value)
    hist = hist.withColumn(
        "_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("n", F.sum("_c").over(Window.partitionBy(key)))
    aggs = [F.first("n").alias("n")]
    for name, p in probs.items():
        hit = F.col("_cum") >= _rank_target(p, "n")
        aggs.append(F.min(F.when(hit, F.col(value))).alias(name))
    return hist.groupBy(key).agg(*aggs)
