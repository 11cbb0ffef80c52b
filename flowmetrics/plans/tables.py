"""Writing tables: whole, per partition, and keyed upserts into date-partitioned tables.

Upserts rewrite only the partitions a change touches, with dynamic partition overwrite. The
new contents are checkpointed to the shared checkpoint folder first, so a partition is never
overwritten by a plan that is still reading it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmetrics.sources.files import exists


def _gathered(df: DataFrame, partition_by: str) -> DataFrame:
    """``df`` with the rows of a partition brought together, so that it is written in few files.

    Adaptive execution splits a large partition between tasks again.
    """
    return df.hint("rebalance", partition_by)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace the table at ``path`` with ``df``."""
    if partition_by:
        _gathered(df, partition_by).write.mode("overwrite").partitionBy(partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def publish_table(df: DataFrame, root: str) -> DataFrame:
    """Replace the table published under ``root`` with ``df``; until that is written whole, the former one holds.

    Versions take turns in two folders, so ``df`` may read the published table. A version counts once its
    number is in the list of versions, which is added last.
    """
    spark = df.sparkSession
    version = _published_version(spark, root) + 1
    df.write.mode("overwrite").parquet(f"{root}/{version % 2}")
    spark.range(version, version + 1, 1, 1).toDF("version").write.mode("append").parquet(f"{root}/_versions")
    return published_table(spark, root)


def _published_version(spark: SparkSession, root: str) -> int:
    if not exists(spark, f"{root}/_versions"):
        return 0
    return spark.read.schema("version bigint").parquet(f"{root}/_versions").agg(F.max("version")).first()[0] or 0


def published_table(spark: SparkSession, root: str) -> DataFrame:
    """The table that :func:`publish_table` last wrote whole under ``root``."""
    return spark.read.parquet(f"{root}/{_published_version(spark, root) % 2}")


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace only the partitions of ``path`` for which ``df`` has rows."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def empty_partitions(df: DataFrame, path: str, partition_by: str, values) -> None:
    """Overwrite the partitions of ``path`` for ``values`` (dates or NULL) with no rows.

    An overwrite by partition cannot express this: it leaves partitions alone that get no rows.
    """
    for value in values:
        folder = f"{path}/{partition_by}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        if exists(df.sparkSession, folder):
            df.drop(partition_by).limit(0).write.mode("overwrite").parquet(folder)


def _in_range(current: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``current`` whose integer keys lie between the smallest and largest of ``changes``.

    Ids that rise with time are close together in a partition, so Parquet's statistics skip
    all files and row groups outside that range.
    """
    whole = [k for k in key if isinstance(changes.schema[k].dataType, T.IntegralType)]
    if whole:
        ends = changes.agg(*[F.struct(F.min(k).alias("lo"), F.max(k).alias("hi")).alias(k) for k in whole]).first()
        for k in whole:
            current = current.where(F.col(k).between(F.lit(ends[k].lo), F.lit(ends[k].hi)))
    return current


def upsert(spark: SparkSession, changes: DataFrame, path: str, key: list[str], partition_by: str) -> None:
    """Merge ``changes`` into the table at ``path``: its rows replace all that the table has for their keys.

    A changed key's old rows are removed from whatever partition held them, also from one that
    this leaves empty, and only the partitions holding old or new rows are rewritten. A repeated
    merge after a crash finishes what the first one left. The set of touched partitions is
    collected to the driver: it is bounded by the partition values one change set spans.
    """
    if not exists(spark, path):
        write_table(changes, path, partition_by)
        return
    current = spark.read.parquet(path)
    keys = changes.select(*key).distinct()
    old_parts = _in_range(current, changes, key).select(*key, partition_by).join(keys, key, "inner").select(partition_by)
    touched = [r[0] for r in old_parts.union(changes.select(partition_by)).distinct().collect()]
    present = [v for v in touched if v is not None]
    in_touched = F.col(partition_by).isin(present) if present else F.lit(False)
    if any(v is None for v in touched):
        in_touched = in_touched | F.col(partition_by).isNull()
    kept = current.where(in_touched).join(keys, key, "left_anti")
    merged = _gathered(kept.unionByName(changes.select(*current.columns)), partition_by).checkpoint(eager=True)
    overwrite_partitions(merged, path, partition_by)
    left = {r[0] for r in merged.select(partition_by).distinct().collect()}
    empty_partitions(merged, path, partition_by, [v for v in touched if v not in left])
