"""Reading folders of files, database ranges, and how tables are written."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
from pyspark.sql import functions as F
from flowmetrics.operators import uploads as U
from flowmetrics.plans.snapshot import range_ends_query, range_predicates
from flowmetrics.plans.tables import upsert, write_table
from flowmetrics.sources.uploads import stream_uploads
from flowmetrics.streaming import uploads as intake

T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def _write(folder, files):
    for name, content in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(content)


def test_upload_inbox_is_taken_in(spark, scratch):
    subs = spark.createDataFrame(
        [(s, "wf", T0) for s in ("s1", "s2", "s3", "s4")], "submission_id string, form_workflow_id string, submittedAt timestamp"
    )
    places = [os.path.join(scratch, p) for p in ("landing", "manifest", "checkpoint")]
    inbox = os.path.join(scratch, "inbox")
    for files in ({"s1/my orders.csv": b"h\n1"}, {"s2/a.csv": b"h", "s2/b.csv": b"h", "s3/x.txt": b"h"}):
        _write(inbox, files)
        intake.intake_uploads(spark, stream_uploads(spark, inbox), subs, *places).awaitTermination()
    got = {r.submission_id: (r.status, r.file_count, r.landed) for r in intake.intake_result(spark, subs, places[1]).collect()}
    assert got == {
        "s1": ("accepted", 1, True), "s2": ("multiple_files", 2, None), "s3": ("bad_extension", 1, None), "s4": ("missing_file", 0, None)
    }
    with open(os.path.join(places[0], "csv/s1/my orders.csv"), "rb") as landed:
        assert landed.read() == b"h\n1"


def test_order_lines_that_are_not_utf8_are_kept(spark):
    content = b"order_id,customer_ref,order_date,amount,currency\n1,Caf\xe9,2024-03-01,2.50,EUR\n"
    files = spark.createDataFrame([("s", "o.csv", bytearray(content))], "submission_id string, file_name string, content binary")
    (row,) = U.parse_order_lines(files).collect()
    assert row.customer_ref == "Caf\ufffd" and row.corrupt_record is None


def test_text_ranges_hold_every_row_once():
    ids = [f"k{i % 37:02d}" for i in range(200)] + ["o'neil", "", "\u00e9t\u00e9", "Z", None, None]
    con = duckdb.connect()
    con.execute("CREATE TABLE t (id VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?)", [[i] for i in ids])
    for parts in (1, 2, 8, 300):
        ends = [end for _, end in sorted(con.execute(range_ends_query("t", "id", parts)).fetchall())]
        clauses = range_predicates("id", ends)
        found = [r[0] for c in clauses for r in con.execute(f"SELECT id FROM t WHERE ({c})").fetchall()]
        assert sorted(found, key=str) == sorted(ids, key=str)
        assert len(clauses) > parts / 2 or parts > 37


def test_partitions_are_written_in_few_files(spark, scratch):
    rows = spark.range(0, 4000, 1, 8).select("id", (F.col("id") % 3).cast("int").alias("day"))
    table = os.path.join(scratch, "t")
    write_table(rows, table, "day")
    upsert(spark, rows.where("id < 100").withColumn("day", F.lit(2)), table, ["id"], "day")
    stored = spark.read.parquet(table)
    assert stored.count() == stored.select("id").distinct().count() == 4000
    assert stored.where("id < 100 and day = 2").count() == 100
    for day in range(3):
        assert len([f for f in os.listdir(f"{table}/day={day}") if f.endswith(".parquet")]) == 1
