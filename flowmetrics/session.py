"""A Spark session configured for the jobs: UTC clock, adaptive execution, no web UI.

Reports never change session settings themselves; applications and tests build their session
here (or bring their own) before calling them.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "flowmetrics", **conf) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins from runtime sizes (a side is broadcast only when its
    measured size is under the threshold, else the join stays sort-merge), splits skewed join
    partitions and coalesces small shuffle partitions.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    settings.update({k.replace("__", "."): str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables, checkpoints and landed files of the jobs.

    This is the cluster's ``spark.checkpoint.dir``. Where it is unset, a folder under the
    warehouse directory is used and registered as the checkpoint directory.
    """
    conf = spark.sparkContext.getConf()
    found = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    chosen = os.path.join(warehouse, "flowmetrics_work")
    spark.sparkContext.setCheckpointDir(os.path.join(chosen, "checkpoints"))
    return chosen
