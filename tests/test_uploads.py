"""Upload validation, landing round trip and CSV parsing on made-up submissions."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import functions as F

from flowmetrics.operators import uploads as U

T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)

# made-up order files for the tests: BOM, CRLF, a quoted comma, an "n/a" amount, short and long lines
GOOD = "﻿order_id,customer_ref,order_date,amount,currency\r\n1,C-1,2024-03-01,10.50, usd\r\n".encode()
MIXED = (
    'order_id,customer_ref,order_date,amount,currency\n2,"C-2, Ltd",2024-03-02,5.25,EUR\n'
    "3,C-3,2024-03-02,n/a,EUR\n4,C-4,2024-03-02\n5,C-5,2024-03-02,1.00,EUR,extra\n\n6,C-6,2024-3-2,1.00,EUR\n"
).encode()


def _inputs(spark):
    subs = spark.createDataFrame(
        [(s, "wf", T0) for s in ("s-none", "s-two", "s-zip", "s-upper", "s-ok", "s-escape")],
        "submission_id string, form_workflow_id string, submittedAt timestamp",
    )
    files = [
        ("s-two", "a.csv", GOOD), ("s-two", "b.csv", GOOD), ("s-zip", "orders.csv.zip", GOOD),
        ("s-upper", "ORDERS.CSV", GOOD), ("s-ok", "orders.csv", MIXED), ("s-escape", "../../x.csv", GOOD),
        ("s-unknown", "o.csv", GOOD),
    ]
    files = spark.createDataFrame(
        [(s, n, T0, len(c), bytearray(c)) for s, n, c in files],
        "submission_id string, file_name string, modificationTime timestamp, length bigint, content binary",
    )
    return subs, files


def test_validation_statuses(spark):
    subs, files = _inputs(spark)
    got = {r.submission_id: (r.status, r.file_count, r.file_name) for r in U.validate_uploads(subs, files).collect()}
    assert got == {
        "s-none": ("missing_file", 0, None),
        "s-two": ("multiple_files", 2, None),
        "s-zip": ("bad_extension", 1, "orders.csv.zip"),
        "s-upper": ("accepted", 1, "ORDERS.CSV"),
        "s-ok": ("accepted", 1, "orders.csv"),
        "s-escape": ("accepted", 1, "../../x.csv"),
    }
    summary = U.upload_daily_summary(subs, files).collect()
    assert summary[0].submissions == 6 and summary[0].accepted == 3


def test_landing_round_trip_is_idempotent(spark, scratch):
    subs, files = _inputs(spark)
    root = os.path.join(scratch, "landing")
    first = {r.submission_id: r for r in U.land_uploaded_files(subs, files, root).collect()}
    assert set(first) == {"s-upper", "s-ok", "s-escape"}
    assert first["s-escape"].landed is False
    assert not os.path.exists(os.path.join(scratch, "x.csv"))
    with open(os.path.join(root, "csv/s-ok/orders.csv"), "rb") as fh:
        data = fh.read()
    assert data == MIXED and first["s-ok"].sha256 == hashlib.sha256(MIXED).hexdigest()
    stamp = os.stat(os.path.join(root, "csv/s-ok/orders.csv")).st_mtime_ns
    again = {r.submission_id: r for r in U.land_uploaded_files(subs, files, root).collect()}
    assert again == first
    assert os.stat(os.path.join(root, "csv/s-ok/orders.csv")).st_mtime_ns == stamp
    assert sorted(os.listdir(os.path.join(root, "csv/s-ok"))) == ["orders.csv"]


def test_orders_parse_and_totals(spark, scratch):
    subs, files = _inputs(spark)
    root = os.path.join(scratch, "landing")
    manifest = U.land_uploaded_files(subs, files, root).persist()
    manifest.count()
    orders = U.load_uploaded_orders(spark, root, manifest).persist()
    rows = {(r.submission_id, r.order_id or r.corrupt_record): r for r in orders.collect()}
    ok = rows[("s-ok", 2)]
    assert ok.customer_ref == "C-2, Ltd" and ok.amount == 5.25 and ok.corrupt_record is None
    corrupt = sorted(r.corrupt_record for r in orders.collect() if r.corrupt_record)
    assert corrupt == ["3,C-3,2024-03-02,n/a,EUR", "4,C-4,2024-03-02", "5,C-5,2024-03-02,1.00,EUR,extra",
                       "6,C-6,2024-3-2,1.00,EUR"]
    upper = rows[("s-upper", 1)]
    assert upper.currency == " usd" and str(upper.order_date) == "2024-03-01"
    totals = {(str(r.order_date), r.currency): (r.orders, r.lines, r.total_amount) for r in U.uploaded_orders_daily_totals(orders).collect()}
    assert totals == {("2024-03-01", "USD"): (1, 1, 10.5), ("2024-03-02", "EUR"): (1, 1, 5.25)}


def test_landed_files_keep_their_bytes_and_every_name_is_read(spark, scratch):
    # made-up order file under a name that file listings take for hidden
    subs, files = _inputs(spark)
    mine = files.where("submission_id = 's-ok'").withColumn("file_name", F.lit("_orders.csv"))
    root = os.path.join(scratch, "landing")
    manifest = U.land_uploaded_files(subs, mine, root).persist()
    assert manifest.count() == 1
    assert {r.order_id for r in U.load_uploaded_orders(spark, root, manifest).collect()} == {None, 2}
    changed = mine.withColumn("content", F.encode(F.lit("other"), "UTF-8"))
    assert [r.landed for r in U.land_uploaded_files(subs, changed, root).collect()] == [False]
    with open(os.path.join(root, "csv/s-ok/_orders.csv"), "rb") as fh:
        assert fh.read() == MIXED


def test_order_lines_with_open_quotes_or_odd_numbers_are_corrupt(spark):
    # deliberately malformed lines, made up for the test
    bad = ['1,"C-1,2024-03-01,1.00,EUR', "2,C-2,2024-03-01,5d,EUR", "3,C-3,2024-03-01,NaN,EUR"]
    good = ['4,"C ""4"", Ltd",2024-03-01,-1.5e2,EUR', '5,C"5,2024-03-01,.5,EUR', "6,,2024-03-01,,"]
    body = "\n".join(["order_id,customer_ref,order_date,amount,currency", *bad, *good]).encode()
    files = spark.createDataFrame([("s", "o.csv", bytearray(body))], "submission_id string, file_name string, content binary")
    rows = U.parse_order_lines(files).collect()
    assert sorted(r.corrupt_record for r in rows if r.corrupt_record) == bad
    kept = {r.order_id: (r.customer_ref, r.amount) for r in rows if not r.corrupt_record}
    assert kept == {4: ('C "4", Ltd', -150.0), 5: ('C"5', 0.5), 6: (None, None)}


def test_duplicate_uploads(spark):
    _, files = _inputs(spark)
    dups = U.duplicate_uploads(files).collect()
    assert len(dups) == 1 and dups[0].copies == 6 and dups[0].submissions == 5
    assert dups[0].sha256 == hashlib.sha256(GOOD).hexdigest()
