"""Load an operational table by name or location and cast it to its fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.schemas import TABLES


class MissingColumnError(ValueError):
    """A source table lacks a column of the fixed schema."""


def conform(df: DataFrame, name: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select exactly the columns of table ``name``, each cast to its type.

    A missing column raises :class:`MissingColumnError` instead of becoming NULL; extra columns
    are dropped, but for those in ``keep``. ``timestamp_ntz`` columns are read as UTC instants.
    """
    schema = TABLES[name]
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{name} lacks column(s): {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        col = F.col(f"`{field.name}`")
        if present[field.name].typeName() == "timestamp_ntz":
            # wall-clock UTC -> session wall clock -> instant
            col = F.convert_timezone(F.lit("UTC"), F.current_timezone(), col).cast("timestamp")
        cols.append(col.cast(field.dataType).alias(field.name))
    return df.select(*cols, *keep)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of one Parquet file or folder per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(
    spark: SparkSession, name: str, location: str | None = None, root: str | None = None
) -> DataFrame:
    """Read one operational table from the catalog, a Parquet location, or a table folder.

    With neither ``location`` nor ``root`` the table is read from the session catalog.
    """
    if location is None and root is not None:
        location = table_path(root, name)
    df = spark.read.parquet(location) if location is not None else spark.table(name)
    return conform(df, name)


def load_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Load several tables from one folder, in the order given."""
    return [load_table(spark, n, root=root) for n in names]
