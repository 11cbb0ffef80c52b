"""Small made-up rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

from flowmetrics.operators import activity as A
from flowmetrics.operators import catalogue as C
from flowmetrics.operators import documents as D
from flowmetrics.operators import executions as E
from flowmetrics.operators import models as M
from flowmetrics.operators import structure as S
from flowmetrics.plans.rollup import daily_workflow_rollup, write_daily_rollup
from flowmetrics.plans.tables import upsert
from flowmetrics.schemas import TABLES
from flowmetrics.streaming import runs as streams

T0 = dt.datetime(2024, 5, 20, 10, tzinfo=dt.timezone.utc)
AS_OF = "2024-06-01 00:00:00"


def workflows(spark, rows):
    """Workflows from (id, active, nodes)."""
    table = TABLES["workflow_entity"]
    full = [(i, f"name {i}", active, T0, T0, nodes, None, None) for i, active, nodes in rows]
    return spark.createDataFrame(full, "id string, name string, active boolean, createdAt timestamp, updatedAt timestamp, "
                                 "nodes string, connections string, settings string").select(*table.fieldNames())


def runs(spark, rows):
    """Runs from (id, workflow, finished, start, data); each takes a minute."""
    full = [(i, w, ok, "webhook", at, at + dt.timedelta(minutes=1), None, data) for i, w, ok, at, data in rows]
    return spark.createDataFrame(full, TABLES["execution_entity"])


def credentials(spark, ids):
    rows = [(i, f"name {i}", "smtp", T0, T0) for i in ids]
    return spark.createDataFrame(rows, "id string, name string, type string, createdAt timestamp, updatedAt timestamp")


def test_active_workflow_status(spark):
    wf = workflows(spark, [("a", True, "[]"), ("b", True, "[]"), ("c", False, "[]")])
    day = dt.timedelta(days=1)
    ex = runs(spark, [(1, "a", True, T0, None), (1, "a", True, T0, None), (2, "a", False, T0 + day, None), (3, "c", True, T0, None)])
    got = {r["name"]: r.asDict() for r in A.active_workflow_status(wf, ex).collect()}
    assert set(got) == {"name a", "name b"}
    assert 2 in got["name a"].values() and 0 in got["name b"].values()
    assert (T0 + day).replace(tzinfo=None) in got["name a"].values()


def test_credential_usage_takes_ids_literally_but_for_wildcards(spark):
    wf = workflows(spark, [("a", True, '{"x":"ab1 -+- \\\\d"}'), ("b", True, '["ab1","a_1"]'), ("c", True, "-"), ("d", True, None)])
    ids = ["ab1", "b", "a_1", "-+-", "\\d", "_", "%", "_" * 5, "+_-", "zz", *(chr(0x2500 + i) for i in range(40))]
    got = {r["name"][5:]: r.workflows_using for r in C.credential_usage(credentials(spark, ids), wf).collect()}
    want = {"ab1": 2, "b": 2, "a_1": 2, "-+-": 1, "\\d": 1, "_": 3, "%": 3, "_____": 2, "+_-": 0, "zz": 0}
    assert {i: got[i] for i in want} == want and len(got) == len(ids)


def test_many_credentials_of_symbols_alone(spark):
    ids = [chr(0x4E00 + i) for i in range(10_500)]
    got = C.credential_usage(credentials(spark, ids), workflows(spark, [("a", True, ids[3] + " " + ids[10_400])]))
    assert {r["name"][5:] for r in got.where("workflows_using = 1").collect()} == {ids[3], ids[10_400]}


def test_errors_of_very_large_payloads(spark):
    big = '{"items":"' + "x" * 25_000_000 + '","resultData":{"error":{"message":"Boom","node":"N"}}}'
    ex = runs(spark, [(1, "a", False, T0, big)])
    assert [r.error_message for r in E.error_message_summary(ex, AS_OF).collect()] == ["boom"]
    assert [r.node_name for r in A.failing_nodes(ex, workflows(spark, [("a", True, "[]")]), AS_OF).collect()] == ["N"]


def test_clusters_tell_rare_node_types_apart(spark):
    # far more node types than any fixed vocabulary would hold
    nodes = [f'[{{"type":"t{i}"}}]' for i in range(250)]
    wf = workflows(spark, [(str(i), True, n) for i, n in enumerate(nodes)])
    families = {r.family for r in M.workflow_clusters(wf, k=2).collect()}
    assert families and all(f.startswith("t") for f in families)


def test_a_moved_row_leaves_its_old_partition_empty(spark, scratch):
    path, schema = f"{scratch}/t", "id long, v string, day string"
    upsert(spark, spark.createDataFrame([(1, "a", "2024-01-01"), (2, "b", "2024-01-02"), (3, "c", None)], schema), path, ["id"], "day")
    moved = spark.createDataFrame([(1, "A", "2024-01-03"), (3, "C", "2024-01-03")], schema)
    for _ in range(2):  # a repeated merge changes nothing
        upsert(spark, moved, path, ["id"], "day")
        got = sorted((r.id, r.v, str(r.day)) for r in spark.read.parquet(path).collect())
        assert got == [(1, "A", "2024-01-03"), (2, "b", "2024-01-02"), (3, "C", "2024-01-03")]


def test_a_recomputed_day_without_runs_loses_its_rows(spark, scratch):
    day = dt.timedelta(days=1)
    first = runs(spark, [(i, "a", True, T0 + i * day, None) for i in range(3)])
    write_daily_rollup(daily_workflow_rollup(first), f"{scratch}/r")
    days = ["2024-05-20", "2024-05-21"]
    write_daily_rollup(daily_workflow_rollup(first.where("id = 0"), days), f"{scratch}/r", days)
    assert sorted(str(r.day) for r in spark.read.parquet(f"{scratch}/r").collect()) == ["2024-05-20", "2024-05-22"]


def test_the_later_of_two_files_in_a_batch_wins(spark, scratch):
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    for n, (name, count) in enumerate([("b", 1), ("a", 500)]):  # the newer file is larger and first by name
        runs(spark, [(i, name, True, T0, None) for i in range(count)]).coalesce(1).write.parquet(f"{scratch}/{name}")
        (part,) = [f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".parquet")]
        os.rename(f"{scratch}/{name}/{part}", f"{inbox}/{name}.parquet")
        os.utime(f"{inbox}/{name}.parquet", (1_700_000_000 + n, 1_700_000_000 + n))
    stream = streams.run_extract_stream(spark, inbox)
    streams.ingest_runs(spark, stream, f"{scratch}/runs", f"{scratch}/ckpt").awaitTermination()
    assert {r.workflowId for r in spark.read.parquet(f"{scratch}/runs").collect()} == {"a"}


def test_recent_failures_and_waiting_runs(spark):
    day = dt.timedelta(days=1)
    late = T0 + 9 * day  # two days before the report's time
    ex = runs(spark, [
        (1, "a", False, late, None), (1, "a", False, late, None), (2, "a", True, late, None), (3, "b", False, late + day, None),
        (4, "gone", False, late, None), (5, "a", None, late, None), (6, "a", False, T0 - day, None), (7, "a", False, late, None),
    ])
    wf = workflows(spark, [("a", True, "[]"), ("b", True, "[]")])
    got = E.recent_failures(ex, wf, AS_OF).collect()
    assert [(r.id, r.workflow_name, r.duration_seconds) for r in got] == [(3, "name b", 60), (1, "name a", 60), (7, "name a", 60)]
    assert [r.id for r in E.recent_failures(ex, wf, AS_OF, limit=1).collect()] == [3]
    until = {1: late + 5 * day, 3: T0, 6: late, 4: T0, 2: T0, 5: T0}
    paused = ex.drop("waitTill").join(spark.createDataFrame(list(until.items()), "id long, waitTill timestamp"), "id", "left")
    assert [(r.id, r.workflow_name) for r in E.waiting_executions(paused, wf).collect()] == [(3, "name b"), (6, "name a"), (1, "name a")]


def test_most_connected_workflows(spark):
    # connections made up for the test: absent, no document, another shape, none, and two sources with three targets
    texts = [None, "{", "[]", "{}", '{"A":{"main":[[{"node":"B"},{"node":"C"}],null]},"B":{"main":[[{"node":"C"}]]}}',
             '{"A":{"main":[[{"node":"B"},{"node":"C"},{"node":"D"},{"node":"E"}]]}}', '{"A":5}']
    rows = [(str(i), True, '[{"type":"t"}]') for i in range(len(texts))]
    links = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, connections string")
    wf = workflows(spark, rows).drop("connections").join(links, "id")
    sources = [(r.id, r.connection_count, r.node_count) for r in S.most_connected_workflows(wf).collect()]
    assert sources[:3] == [("4", 2, 1), ("5", 1, 1), ("3", 0, 1)]
    assert {i for i, n, _ in sources if n is None} >= {"0", "1", "2"}
    edges = [(r.id, r.connection_count) for r in S.most_connected_workflows(wf, limit=3, count="edges").collect()]
    assert edges == [("5", 4), ("4", 3), ("3", 0)]


def test_workflow_name_collisions(spark):
    names = ["Daily  Sync", " daily sync", "ＤＡＩＬＹ\u00a0sync", "daily-sync", "other", "Other\n"]
    rows = [(str(i), i != 1, None) for i in range(len(names))]
    named = spark.createDataFrame([(str(i), n) for i, n in enumerate(names)], "id string, name string")
    got = C.workflow_name_collisions(workflows(spark, rows).drop("name").join(named, "id")).collect()
    assert {(r.normalized_name, r.workflow_count, r.active_count, tuple(r.workflow_ids)) for r in got} == {
        ("daily sync", 3, 2, ("0", "1", "2")), ("other", 2, 2, ("4", "5"))}
