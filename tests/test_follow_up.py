"""Uploads followed into runs, items put out by nodes, purged payloads and loops, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

from tests.test_hand_worked import AS_OF, T0, runs, workflows

from flowmetrics import jobs
from flowmetrics.operators.activity import purge_run_payloads
from flowmetrics.operators.follow_up import submission_processing, uploaded_order_trace
from flowmetrics.operators.graph import find_loops, workflow_loops
from flowmetrics.plans.tables import publish_table, published_table
from flowmetrics.sources.tables import load_table

MINUTE = dt.timedelta(minutes=1)


def naive(at):
    return at.replace(tzinfo=None)


def payload(**nodes):
    """A made-up run payload: for each node, its executions as lists of ports."""
    return json.dumps({"resultData": {"runData": {n: [{"data": {"main": ports}} for ports in e] for n, e in nodes.items()}}})


def test_next_run_of_every_submission_equals_a_search(spark):
    rng = random.Random(3)
    some = [(i, rng.choice(["a", "b", None]), rng.choice([True, False, None]), T0 + rng.randrange(600) * MINUTE, None) for i in range(80)]
    some += some[:9] + [(900, "a", True, T0 + dt.timedelta(days=90), None)]  # copies, and a run after the as-of time
    asked = [(f"s{i}", rng.choice(["a", "b", "c"]), T0 + rng.randrange(700) * MINUTE) for i in range(60)]
    subs = spark.createDataFrame(asked, "submission_id string, form_workflow_id string, submittedAt timestamp")
    files = spark.createDataFrame([("s1", "x.csv"), ("s2", "x.txt")], "submission_id string, file_name string")
    got = {r.submission_id: r for r in submission_processing(subs, files, runs(spark, some), AS_OF).collect()}
    want = {}
    for sid, workflow, at in asked:
        after = sorted({(r[3], r[0]) for r in some if r[1] == workflow and r[3] >= at and r[0] != 900})
        want[sid] = after[0] if after else None
    shared = Counter(run for run in want.values() if run)
    assert len(got) == len(asked) and got["s1"].status == "accepted" and got["s2"].status == "bad_extension"
    for sid, _, at in asked:
        run = want[sid]
        expected = (run[1], (run[0] - at).total_seconds(), shared[run]) if run else (None, None, 0)
        assert (got[sid].run_id, got[sid].lag_seconds, got[sid].sharing) == expected


def test_landing_items_again_changes_nothing(spark, sf001):
    wanted = 0
    for text in {r.id: r["data"] for r in load_table(spark, "execution_entity", root=sf001).collect()}.values():
        try:
            nodes = json.loads(text)["resultData"]["runData"]
        except (TypeError, ValueError, KeyError):
            continue
        for executions in nodes.values():
            ports = [p for e in executions for p in (e.get("data") or {}).get("main") or []]
            wanted += sum(isinstance(item.get("json"), dict) for p in ports for item in p or [])
    assert wanted > 0
    assert [jobs.run_output_items(spark, sf001).count() for _ in range(2)] == [wanted, wanted]


def test_order_is_followed_to_its_latest_run(spark):
    def says(*items):
        return payload(N=[[[{"json": i} for i in items]]])

    rows = [
        (1, "w", True, T0 - MINUTE, says({"order_id": 5, "status": "early"})),  # before the upload
        (2, "w", True, T0, says({"order_id": 5, "status": "new"})),
        (3, "v", True, T0 + MINUTE, says({"order_id": "5", "status": "a"}, {"order_id": 5, "status": "b"}, {"order_id": 6, "status": 1})),
        (4, "w", True, T0 + 2 * MINUTE, says({"order_id": 5.0}, {"order_id": "05"}, {"x": {"order_id": 5}}, {"order_id": None})),
    ]
    subs = spark.createDataFrame([("s1", "w", T0), ("s2", "w", T0 + MINUTE)], "submission_id string, form_workflow_id string, submittedAt timestamp")
    orders = spark.createDataFrame(
        [("s1", 5, None), ("s1", 5, None), ("s2", 5, None), ("s2", 6, None), ("s1", 7, None), ("s1", None, "bad line")],
        "submission_id string, order_id bigint, corrupt_record string")
    got = {r.order_id: tuple(r)[1:] for r in uploaded_order_trace(orders, subs, runs(spark, rows + rows), AS_OF).collect()}
    first, second = naive(T0), naive(T0 + MINUTE)
    assert got == {5: (2, first, 2, 3, "v", second, "b"), 6: (1, second, 1, 3, "v", second, None),
                   7: (1, first, 0, None, None, None, None)}


def test_purge_keeps_unfinished_runs_and_the_former_table(spark, scratch):
    settings = {"a": '{"saveDataSuccessExecution":"none"}', "b": '{"saveDataErrorExecution":"none"}', "c": "{", "d": '["none"]'}
    wf = workflows(spark, [(i, True, "[]") for i in settings]).drop("settings")
    wf = wf.join(spark.createDataFrame(list(settings.items()), "id string, settings string"), "id")
    rows = [(10 * i + n, w, ok, T0, "{}") for i, w in enumerate("abcdx") for n, ok in enumerate([True, False, None])]
    ex = runs(spark, [*rows, *rows, (99, "b", False, T0, None)])
    waiting = runs(spark, [(98, "b", False, T0, "{}")]).selectExpr(
        "id", "workflowId", "finished", "mode", "startedAt", "CAST(NULL AS timestamp) stoppedAt", "waitTill", "data")
    ex = ex.unionByName(waiting)
    table = publish_table(purge_run_payloads(wf, ex), f"{scratch}/runs")
    assert table.count() == len(rows) + 2
    assert {r.id for r in table.where("purged").collect()} == {0, 11}
    assert {r.id for r in table.where("data IS NULL").collect()} == {0, 11, 99}
    try:  # a rewrite that fails midway
        publish_table(table.selectExpr("raise_error('stopped') AS id"), f"{scratch}/runs")
        raise AssertionError("the rewrite did not fail")
    except Exception as error:
        assert "stopped" in str(error)
    again = publish_table(purge_run_payloads(wf, published_table(spark, f"{scratch}/runs").drop("purged")), f"{scratch}/runs")
    assert again.count() == len(rows) + 2 and again.where("purged").isEmpty()


def test_loops_equal_mutual_reachability(spark):
    rng = random.Random(5)
    for _ in range(200):
        names = [chr(97 + i) for i in range(rng.randrange(1, 8))]
        edges = [(rng.choice(names + ["?"]), rng.choice(names)) for _ in range(rng.randrange(12))]
        reach = {(s, t) for s, t in edges if s != "?"}
        for k in names:
            reach |= {(s, t) for s in names for t in names if (s, k) in reach and (k, t) in reach}
        want = {tuple(t for t in names if (s, t) in reach and (t, s) in reach) for s in names} - {()}
        found = find_loops(names, edges)
        assert {tuple(f["node_names"]) for f in found} == want and len(found) == len(want)
        for f in found:
            assert f["exits"] == len({t for s, t in edges if s in f["node_names"]} - set(f["node_names"]))
    chain = [str(i) for i in range(50_000)]  # a long loop needs no deep recursion
    assert find_loops(chain, list(zip(chain, chain[1:] + chain[:1])))[0]["node_names"] == sorted(chain)


def test_loops_of_workflows(spark):
    def to(*names):
        return {"main": [[{"node": n, "type": "main", "index": 0} for n in names]]}

    nodes = json.dumps([{"name": n} for n in ["b", "a", "c", "d", "a", None]])
    links = json.dumps({"a": to("b", "b"), "b": to("a", "c", "gone"), "c": to("d"), "d": to("d")})
    wf = workflows(spark, [("w", True, nodes), ("v", False, None)]).drop("connections")
    wf = wf.join(spark.createDataFrame([("w", links), ("v", links)], "id string, connections string"), "id")
    got = sorted(tuple(r) for r in workflow_loops(wf).collect())
    assert got == [("w", "a", ["a", "b"], 1, True), ("w", "d", ["d"], 0, True)]


def test_payloads_are_sorted_only_after_the_shuffle_by_run(spark):
    ex = runs(spark, [(n % 3, "a", True, T0, "{}") for n in range(9)])
    purged = purge_run_payloads(workflows(spark, [("a", True, "[]")]), ex)
    after, before = purged._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(id", 1)
    assert "Sort" in after and "Sort" not in before
    assert purged.count() == 3
