"""Order files through the inbox stream: odd names, empty files, late arrivals and a stop midway, all made up."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from flowmetrics.sources.inbox import inbox_name, stream_inbox
from flowmetrics.streaming import orders
from tests.test_uploads import GOOD, MIXED, T0

UPLOADS = {
    "s-ok": {"orders.csv": MIXED}, "s-hidden": {"_orders.csv": GOOD}, "s-dot": {".csv": GOOD}, "s-empty": {"a.csv": b""},
    "s-two": {"a.csv": GOOD, "_b": b""}, "s-climb": {"../../x.csv": GOOD}, "s-type": {"a%2Fb é.txt": GOOD}, "s-late": {"L.CSV": GOOD},
    "s-unknown": {"a.csv": GOOD},
}


def arrive(inbox, *names):
    for name in names:
        os.makedirs(f"{inbox}-making/{name}")
        for file, content in UPLOADS[name].items():
            with open(f"{inbox}-making/{name}/{inbox_name(file)}", "wb") as out:
                out.write(content)
        os.makedirs(inbox, exist_ok=True)
        os.rename(f"{inbox}-making/{name}", f"{inbox}/{name}")


def submissions(spark):
    return spark.createDataFrame([(s, "wf", T0) for s in [*UPLOADS, "s-none"] if s != "s-unknown"],
                                 "submission_id string, form_workflow_id string, submittedAt timestamp")


def take_in(spark, area, **options):
    files = stream_inbox(spark, f"{area}/inbox", f"{area}/log", **options)
    orders.intake_orders(spark, files, submissions(spark), f"{area}/out", f"{area}/ckpt").awaitTermination()


def outcome(spark, area):
    receipts = {r.submission_id: tuple(r)[1:] for r in orders.order_receipts(spark, submissions(spark), f"{area}/out").collect()}
    lines = spark.read.parquet(f"{area}/out/orders").drop("batch").collect()
    landed = {os.path.relpath(os.path.join(d, f), f"{area}/out/files") for d, _, fs in os.walk(f"{area}/out/files") for f in fs}
    return receipts, sorted(map(str, lines)), {f for f in landed if not f.endswith(".crc")}


def test_every_file_gets_its_receipt(spark, scratch):
    arrive(f"{scratch}/inbox", *UPLOADS)
    take_in(spark, scratch)
    receipts, lines, landed = outcome(spark, scratch)
    short = {k: (v[0], v[1], v[3], v[5], v[6]) for k, v in receipts.items()}
    assert short == {
        "s-ok": ("accepted", 1, True, 1, 4), "s-hidden": ("accepted", 1, True, 1, 0), "s-dot": ("accepted", 1, True, 1, 0),
        "s-empty": ("accepted", 1, True, 0, 0), "s-two": ("multiple_files", 2, None, None, None),
        "s-climb": ("accepted", 1, False, None, None), "s-type": ("bad_extension", 1, None, None, None),
        "s-late": ("accepted", 1, True, 1, 0), "s-none": ("missing_file", 0, None, None, None),
    }
    assert receipts["s-climb"][2] == "csv/s-climb/../../x.csv" and len(lines) == 8
    assert landed == {f"csv/{s}/{f}" for s, f in [
        ("s-ok", "orders.csv"), ("s-hidden", "_orders.csv"), ("s-dot", ".csv"), ("s-empty", "a.csv"), ("s-late", "L.CSV")]}


def test_arrival_order_and_a_stop_change_nothing(spark, scratch, monkeypatch):
    arrive(f"{scratch}/a/inbox", *UPLOADS)
    take_in(spark, f"{scratch}/a")
    names = list(UPLOADS)
    arrive(f"{scratch}/b/inbox", *names[:5])
    write = orders.overwrite_partitions

    def fail_at_receipts(rows, path, column):
        if path.endswith("receipts"):
            raise RuntimeError("stopped for the test")
        write(rows, path, column)

    monkeypatch.setattr(orders, "overwrite_partitions", fail_at_receipts)
    with pytest.raises(StreamingQueryException):
        take_in(spark, f"{scratch}/b", folders_per_batch=4)
    monkeypatch.undo()
    arrive(f"{scratch}/b/inbox", *names[:4:-1])
    for _ in range(3):  # each run takes what has arrived by then
        take_in(spark, f"{scratch}/b", folders_per_batch=4)
    assert outcome(spark, f"{scratch}/b") == outcome(spark, f"{scratch}/a")
