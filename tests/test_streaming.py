"""Streaming jobs: results after a stop and restart equal one uninterrupted run."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.test_hand_worked import T0, runs

from flowmetrics import jobs
from flowmetrics.functions.columns import REPORT_AS_OF
from flowmetrics.functions.time import hour_start
from flowmetrics.schemas import TABLES
from flowmetrics.sources.tables import load_table
from flowmetrics.streaming import runs as streams
from flowmetrics.streaming import uploads as intake
from flowmetrics.operators import uploads as U


def _split(spark, df, folder, parts, order="id"):
    """Write ``df`` as ``parts`` files in ``order``, one folder per file, to arrive in turns."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i:02d}"))


def _arrive(src, inbox, names):
    """Move each staged part's single Parquet file into the inbox under the part's name."""
    os.makedirs(inbox, exist_ok=True)
    for n in names:
        (data,) = [f for f in os.listdir(os.path.join(src, n)) if f.endswith(".parquet")]
        os.rename(os.path.join(src, n, data), os.path.join(inbox, f"{n}.parquet"))


def test_run_ingest_survives_restart(spark, sf001, scratch):
    ex = load_table(spark, "execution_entity", root=sf001)
    staged, inbox = os.path.join(scratch, "staged"), os.path.join(scratch, "inbox")
    _split(spark, ex, staged, 4, order=F.rand(3))
    table, ckpt = os.path.join(scratch, "runs"), os.path.join(scratch, "ckpt")
    _arrive(staged, inbox, ["part01", "part02"])
    stream = streams.run_extract_stream(spark, inbox, files_per_batch=1)
    streams.ingest_runs(spark, stream, table, ckpt).awaitTermination()
    _arrive(staged, inbox, ["part03", "part04"])
    stream = streams.run_extract_stream(spark, inbox, files_per_batch=1)
    streams.ingest_runs(spark, stream, table, ckpt).awaitTermination()
    got = spark.read.parquet(table).select(*streams.RUN_COLUMNS)
    want = ex.dropDuplicates(["id"])
    assert got.count() == want.count() == ex.select("id").distinct().count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    parts = [p for p in os.listdir(table) if p.startswith("start_date=")]
    assert parts


def test_hourly_counts_survive_restart_and_count_late_rows(spark, sf001, scratch):
    ex = load_table(spark, "execution_entity", root=sf001)
    staged, inbox = os.path.join(scratch, "staged"), os.path.join(scratch, "inbox")
    _split(spark, ex, staged, 3, order="id")
    table, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    for batch in (["part01"], ["part02", "part03"]):
        _arrive(staged, inbox, batch)
        stream = streams.run_extract_stream(spark, inbox, files_per_batch=1)
        streams.hourly_run_counts(spark, stream, table, ckpt, REPORT_AS_OF).awaitTermination()
    got = {r.window_start: (r.runs, r.failed) for r in spark.read.parquet(table).collect()}
    want_df = (
        ex.where(F.col("startedAt") <= F.lit(REPORT_AS_OF).cast("timestamp"))
        .dropDuplicates(["id"])
        .groupBy(hour_start("startedAt").alias("w"))
        .agg(F.count("*").alias("runs"), F.count_if(F.col("finished") == F.lit(False)).alias("failed"))
    )
    want = {r.w: (r.runs, r.failed) for r in want_df.collect()}
    assert got == want


def test_upload_intake_survives_restart(spark, sf001, scratch):
    subs = load_table(spark, "form_submissions", root=sf001)
    files = load_table(spark, "uploaded_files", root=sf001)
    staged, inbox = os.path.join(scratch, "staged"), os.path.join(scratch, "inbox")
    # each submission's files go into the same part so they arrive together
    _split(spark, files, staged, 2, order="submission_id")
    root, manifest, ckpt = (os.path.join(scratch, p) for p in ("landing", "manifest", "ckpt"))
    for batch in (["part01"], ["part02"]):
        _arrive(staged, inbox, batch)
        stream = spark.readStream.schema(files.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
        intake.intake_uploads(spark, stream, subs, root, manifest, ckpt).awaitTermination()
    got = {r.submission_id: (r.status, r.file_count, r.target_path, r.landed, r.sha256)
           for r in intake.intake_result(spark, subs, manifest).collect()}
    checked = {r.submission_id: (r.status, r.file_count) for r in U.validate_uploads(subs, files).collect()}
    landed = {r.submission_id: (r.target_path, r.landed, r.sha256)
              for r in U.target_paths(subs, files).collect()}
    assert set(got) == set(checked)
    for sid, (status, n) in checked.items():
        assert got[sid][:2] == (status, n)
        assert got[sid][2:] == landed.get(sid, (None, None, None))


def _in_files(df, root, name, key):
    """Write ``df`` as table ``name`` under ``root``, a folder of several files; return ``root``."""
    df.repartitionByRange(3, key).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def _thirty_runs(spark, root):
    """Thirty runs, ten an hour, every third one failed, five stored twice, in several files."""
    rows = [(n, "w", n % 3 > 0, T0 + dt.timedelta(hours=n // 10), f"payload {n}") for n in range(30)]
    return _in_files(runs(spark, rows + rows[:5]), root, "execution_entity", "id")


def test_run_ingest_reads_a_table_of_many_files(spark, scratch):
    got = jobs.incremental_run_ingest(spark, _thirty_runs(spark, scratch))
    assert sorted((r.id, r.finished, r.data) for r in got.collect()) == [(n, n % 3 > 0, f"payload {n}") for n in range(30)]


def test_hourly_counts_read_a_table_of_many_files(spark, scratch):
    got = jobs.streaming_hourly_run_counts(spark, _thirty_runs(spark, scratch)).orderBy("window_start")
    assert [(r.runs, r.failed) for r in got.collect()] == [(10, 4), (10, 3), (10, 3)]


def test_upload_intake_reads_a_table_of_many_files(spark, scratch):
    names = {"a": "orders.csv", "b": "notes.txt", "c": "ORDERS.CSV"}  # made-up uploads
    files = [(s, name, T0, 3, bytearray(b"x,y")) for s, name in names.items()]
    _in_files(spark.createDataFrame(files, TABLES["uploaded_files"]), scratch, "uploaded_files", "submission_id")
    subs = spark.createDataFrame([(s, "w", T0) for s in "abcd"], TABLES["form_submissions"])
    got = jobs.upload_intake_stream(spark, _in_files(subs, scratch, "form_submissions", "submission_id"))
    assert {r.submission_id: (r.status, r.landed) for r in got.collect()} == {
        "a": ("accepted", True), "b": ("bad_extension", None), "c": ("accepted", True), "d": ("missing_file", None)}
