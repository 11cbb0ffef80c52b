"""Parallel snapshots of the tool's relational tables into Parquet tables.

The tool keeps its state in a relational database. :func:`read_database_table` reads one
table over JDBC in parallel ranges (the caller supplies URL, user and password);
:func:`snapshot_operational_tables` writes all five, with runs partitioned by start date.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmetrics.functions.time import utc_date
from flowmetrics.schemas import OPERATIONAL, TABLES
from flowmetrics.sources.tables import conform, load_table
from flowmetrics.plans.tables import write_table


def range_ends_query(table: str, column: str, parts: int) -> str:
    """SQL for the last value of each of ``parts`` equal ranges of a text column, but for the last range."""
    tiles = f'SELECT "{column}" AS v, NTILE({parts}) OVER (ORDER BY "{column}") AS tile FROM {table} WHERE "{column}" IS NOT NULL'
    return f"SELECT tile, MAX(v) AS range_end FROM ({tiles}) t WHERE tile < {parts} GROUP BY tile"


def range_predicates(column: str, ends: list[str]) -> list[str]:
    """WHERE clauses cutting a table at the rising ``ends`` of a text column; each row meets exactly one.

    The database found the ends and compares them, so its own collation orders both.
    """
    if not ends:
        return ["1 = 1"]
    name, cuts = f'"{column}"', ["'" + e.replace("'", "''") + "'" for e in dict.fromkeys(ends)]
    between = [f"{name} > {lo} AND {name} <= {hi}" for lo, hi in zip(cuts, cuts[1:])]
    return [f"{name} <= {cuts[0]} OR {name} IS NULL", *between, f"{name} > {cuts[-1]}"]


def read_database_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict,
    schema: str | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    bounds: tuple[int, int] | None = None,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read one operational table over JDBC, in parallel, cast to its fixed schema.

    A numeric ``partition_column`` splits the read into ``num_partitions`` ranges between
    ``bounds`` (looked up with one MIN/MAX query when omitted), one of text into ranges with equal
    numbers of rows; ``predicates`` gives one WHERE clause per partition instead.
    """
    table = f"{schema}.{name}" if schema else name
    if partition_column and not predicates and isinstance(TABLES[name][partition_column].dataType, T.StringType):
        q = f"({range_ends_query(table, partition_column, num_partitions)}) e"
        ends = sorted((r["tile"], r["range_end"]) for r in spark.read.jdbc(url, q, properties=properties).collect())
        predicates = range_predicates(partition_column, [end for _, end in ends])
    if predicates:
        df = spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    elif partition_column:
        if bounds is None:
            q = f'(SELECT MIN("{partition_column}") AS lo, MAX("{partition_column}") AS hi FROM {table}) b'
            row = spark.read.jdbc(url, q, properties=properties).first()
            bounds = (int(row["lo"] or 0), int(row["hi"] or 0))
        df = spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=bounds[0],
            upperBound=bounds[1] + 1,
            numPartitions=num_partitions,
            properties=properties,
        )
    else:
        df = spark.read.jdbc(url, table, properties=properties)
    return conform(df, name)


def jdbc_reader(spark: SparkSession, url: str, properties: dict, schema: str | None = None, num_partitions: int = 8):
    """A table reader over JDBC: every table is read in parallel ranges of its first column, an id."""

    def read(name: str) -> DataFrame:
        return read_database_table(spark, url, name, properties, schema, TABLES[name].names[0], num_partitions)

    return read


def parquet_reader(spark: SparkSession, root: str):
    """A table reader over a folder of Parquet tables, for snapshots of an existing extract."""
    return lambda name: load_table(spark, name, root=root)


def snapshot_operational_tables(read: Callable[[str], DataFrame], out_root: str) -> DataFrame:
    """Write the five operational tables under ``out_root`` and return the run snapshot.

    Runs gain ``start_date`` (UTC date of ``startedAt``) and are partitioned by it; credentials
    are read as metadata only. Every stored row is kept, copies included.
    """
    spark = None
    for name in OPERATIONAL:
        df = read(name)
        spark = df.sparkSession
        if name == "execution_entity":
            df = df.withColumn("start_date", utc_date("startedAt"))
            write_table(df, f"{out_root}/{name}", "start_date")
        else:
            write_table(df, f"{out_root}/{name}")
    runs = spark.read.parquet(f"{out_root}/execution_entity")
    cols = [c for c in runs.columns if c != "start_date"] + ["start_date"]
    return runs.select(*cols).withColumn("start_date", F.col("start_date").cast("date"))
