"""Trend and matrix reports on small made-up runs, checked by hand-worked expectations."""

from __future__ import annotations

import datetime as dt
import json

from flowmetrics.operators import activity as A
from flowmetrics.operators import catalogue as C
from flowmetrics.operators import executions as E

AS_OF = "2024-06-01 00:00:00"
DAY = dt.timedelta(days=1)
T0 = dt.datetime(2024, 5, 20, 10, 0, tzinfo=dt.timezone.utc)
RUN = (
    "id long, workflowId string, finished boolean, mode string, startedAt timestamp,"
    " stoppedAt timestamp, waitTill timestamp, data string"
)
WF = (
    "id string, name string, active boolean, createdAt timestamp, updatedAt timestamp,"
    " nodes string, connections string, settings string"
)


def _err(message):
    return json.dumps({"resultData": {"error": {"message": message, "node": "n"}}})


def test_error_trend_counts_days_and_the_day_before(spark):
    # made-up failures: one message on days 0, 1 and 3 (spelt two ways), a copy, a non-string
    rows = [
        (1, "w1", False, "trigger", T0, T0, None, _err("Timeout ")),
        (2, "w2", False, "trigger", T0 + dt.timedelta(hours=1), T0, None, _err("timeout")),
        (2, "w2", False, "trigger", T0 + dt.timedelta(hours=1), T0, None, _err("timeout")),
        (3, None, False, "trigger", T0 + DAY, T0, None, _err("TIMEOUT")),
        (4, "w1", False, "trigger", T0 + 3 * DAY, T0, None, _err("time  out")),
        (5, "w1", False, "trigger", T0 + 3 * DAY, T0, None, _err("timeout")),
        (6, "w1", True, "trigger", T0 + 3 * DAY, T0, None, _err("timeout")),
        (7, "w1", False, "trigger", T0 + 3 * DAY, T0, None, json.dumps({"resultData": {"error": {"message": 5}}})),
        (8, "w1", False, "trigger", T0 - 40 * DAY, T0, None, _err("timeout")),
    ]
    ex = spark.createDataFrame(rows, RUN)
    got = {(r.day, r.error_message): tuple(r)[2:] for r in E.error_message_trend(ex, AS_OF).collect()}
    d0 = T0.date()
    assert got == {
        (d0, "timeout"): (2, 2, 0, d0),
        (d0 + DAY, "timeout"): (1, 0, 2, d0),
        (d0 + 3 * DAY, "timeout"): (1, 1, 0, d0),
        (d0 + 3 * DAY, "time out"): (1, 1, 0, d0 + 3 * DAY),
    }


def test_mode_matrix_keeps_null_modes_and_drops_unknown_workflows(spark):
    wf = spark.createDataFrame([("w1", "one", True, T0, T0, None, None, None)], WF)
    rows = [
        (1, "w1", False, "retry", T0, T0, None, None),
        (2, "w1", False, "retry", T0, T0, None, None),
        (2, "w1", False, "retry", T0, T0, None, None),
        (3, "w1", None, "retry", T0, T0, None, None),
        (4, "w1", True, None, T0, T0, None, None),
        (5, "w9", False, "retry", T0, T0, None, None),
    ]
    ex = spark.createDataFrame(rows, RUN)
    got = {r.mode: tuple(r)[3:] for r in A.mode_failure_matrix(wf, ex, AS_OF).collect()}
    assert got == {"retry": (3, 0, 2, 66.67), None: (1, 1, 0, 0.0)}


def test_duration_trend_takes_nearest_ranks_per_day(spark):
    durations = [5, 1, 4, 2, 3, 100]
    rows = [
        (i, "w1", True, "trigger", T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i, seconds=d), None, None)
        for i, d in enumerate(durations)
    ]
    rows.append((50, "w1", True, "trigger", T0 + DAY, T0 + DAY - dt.timedelta(seconds=7), None, None))
    rows.append((51, "w1", False, "trigger", T0 + DAY, None, None, None))
    ex = spark.createDataFrame(rows, RUN)
    got = {r.day: tuple(r)[2:] for r in A.execution_duration_trend(ex, AS_OF).collect()}
    # six durations sorted 1 2 3 4 5 100: rank 3 is the median, rank 6 the 95th percentile
    assert got == {T0.date(): (6, 3, 100), (T0 + DAY).date(): (1, -7, -7)}


def test_stale_credentials_count_distinct_and_active_workflows(spark):
    old = dt.datetime(2023, 1, 1, 12, tzinfo=dt.timezone.utc)
    cred = spark.createDataFrame(
        [("c1", "old", "smtp", old, old), ("c2", "fresh", "smtp", old, T0), ("c3", "unused", "ftp", old, old)],
        "id string, name string, type string, createdAt timestamp, updatedAt timestamp",
    )

    def nodes(*ids):
        return json.dumps([{"name": f"n{i}", "credentials": {"smtp": {"id": c, "name": "x"}}} for i, c in enumerate(ids)])

    wf = spark.createDataFrame(
        [
            ("w1", "a", True, old, old, nodes("c1", "c1", "c2"), None, None),
            ("w2", "b", False, old, old, nodes("c1", "gone"), None, None),
            ("w3", "c", True, old, old, "[not json", None, None),
        ],
        WF,
    )
    got = {r.id: (r.days_since_update, r.workflows, r.active_workflows) for r in C.credential_staleness(cred, wf, AS_OF).collect()}
    age = (dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc) - old).days
    assert got == {"c1": (age, 2, 1), "c3": (age, 0, 0)}


def test_retry_recovery_matches_brute_force(spark):
    import random

    rnd = random.Random(11)
    base = dt.datetime(2024, 5, 10, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(600):
        # made-up runs: one hot workflow, tied start times, copies and unknown outcomes
        w = "hot" if rnd.random() < 0.5 else rnd.choice(["a", "b", "c", None])
        start = base + dt.timedelta(minutes=rnd.randrange(0, 20 * 24 * 60, 7))
        outcome = rnd.choice([True, False, False, None])
        rows.append((i, w, outcome, "trigger", start, None, None, None))
        if rnd.random() < 0.05:
            rows.append(rows[-1])
    ex = spark.createDataFrame(rows, RUN)
    got = {r.workflowId: tuple(r)[1:] for r in A.retry_recovery(ex, AS_OF, within_hours=6).collect()}

    runs = {r[0]: r for r in rows if r[1] is not None and r[2] is not None}
    want = {}
    for w in {r[1] for r in runs.values()}:
        seq = sorted((r[4], r[0], r[2]) for r in runs.values() if r[1] == w)
        waits = []
        for j, (start, _, ok) in enumerate(seq):
            if ok:
                continue
            nxt = next((s for s, _, o in seq[j + 1:] if o), None)
            waits.append(None if nxt is None else int((nxt - start).total_seconds()))
        if not waits:
            continue
        done = [x for x in waits if x is not None]
        mean = None if not done else float(int(sum(done) * 200 // len(done) + 1) // 2) / 100
        want[w] = (
            len(waits),
            sum(1 for x in done if x <= 6 * 3600),
            len(waits) - len(done),
            mean,
            max(done) if done else None,
        )
    assert got == want
