"""Workflows from a folder of export files, and their versions, on made-up documents."""

from __future__ import annotations

import datetime as dt
import json
import os

from flowmetrics.operators.export_documents import workflow_version_history
from flowmetrics.operators.structure import most_connected_workflows, workflow_node_counts
from flowmetrics.plans.restore import restore_workflows
from flowmetrics.sources.files import list_files
from flowmetrics.sources.tables import load_table

DAY = dt.date(2024, 5, 1)


def document(id_, nodes=1, **more):
    return json.dumps({"id": id_, "name": f"name {id_}", "active": True, "connections": {"a": {"main": [[{"node": "b"}]]}},
                       "nodes": [{"type": "t", "v": 1.50}] * nodes, "tags": [{"id": "t2"}, {"id": "t1"}, {"id": "t2"}, 5], **more})


def test_every_file_of_a_tree_is_read(spark, scratch):
    files = {
        "exports/2024-05-01/a.json": document("1"), "exports/2024-05-02/_b.json": document("1", 3),
        "2023-01-01/2024-05-02/deep/.c": document("1", 2), "top": document("1", 9), "exports/2024-05-03/empty.json": "",
        "exports/2024-05-03/cut.json": document("1")[:-1], "exports/2024-05-03/list.json": "[]",
        "exports/2024-05-03/number.json": document(5), "x/é ü%20.txt": document("é", settings="text", active="yes", tags=None),
    }
    for path, text in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{path}"), exist_ok=True)
        with open(f"{scratch}/in/{path}", "w", encoding="utf-8") as file:
            file.write(text)
    os.makedirs(f"{scratch}/in/no/files/here")
    assert {r.path: r.length for r in list_files(spark, f"{scratch}/in").collect()} == {p: len(t.encode()) for p, t in files.items()}
    got = {r.id: r for r in restore_workflows(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert set(got) == {"1", "é"}
    one, other = got["1"], got["é"]
    assert one.source_path == "exports/2024-05-02/_b.json" and one.tag_ids == ["t1", "t2"] and one.active is True
    assert json.loads(one.nodes) == json.loads(files[one.source_path])["nodes"] and one.settings is None
    assert (other.active, json.loads(other.settings), other.tag_ids) == (None, "text", [])
    bad = {r.path for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert bad == {f"exports/2024-05-03/{n}.json" for n in ("empty", "cut", "list", "number")}
    # the structure reports take the restored table
    restored = load_table(spark, "workflow_entity", location=f"{scratch}/out/workflow_entity")
    assert {r.id: r.node_count for r in workflow_node_counts(restored).collect()} == {"1": 3, "é": 1}
    assert {r.connection_count for r in most_connected_workflows(restored).collect()} == {1}
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/out/workflows_tags_tag_entity").collect())) == [("1", "t1"), ("1", "t2")]


def test_versions_begin_where_values_change(spark):
    base = {"id": "w", "name": "n", "nodes": [1, {"a": 1, "b": "é"}], "settings": None}
    texts = [
        (None, base), (1, {**base, "nodes": [1.0, {"b": "é", "a": 10e-1}], "versionId": "other"}),
        (2, {**base, "nodes": [{"a": 1, "b": "é"}, 1], "active": False}), (3, base), (3, {**base, "nodes": [1, {"a": "1", "b": "é"}]}),
        (4, {**base, "name": "m", "nodes": [1, {"a": "1", "b": "é"}], "settings": {}}),
    ]
    rows = [(f"exports/{DAY.replace(day=d)}/{i}.json" if d else "x.json", json.dumps(t, indent=i, ensure_ascii=i % 2 == 0))
            for i, (d, t) in enumerate(texts)]
    rows += [("exports/2024-05-09/bad.json", "{"), ("exports/2024-05-09/v.json", json.dumps({"id": "v"}))]
    got = workflow_version_history(spark.createDataFrame(rows, "path string, body string")).orderBy("id", "version").collect()

    def day(d):
        return DAY.replace(day=d)

    assert [tuple(r) for r in got] == [
        ("v", 1, day(9), None, None, 1, []),
        ("w", 1, None, day(2), "n", 2, []),
        ("w", 2, day(2), day(3), "n", 1, ["active", "nodes"]),
        ("w", 3, day(3), day(3), "n", 1, ["active", "nodes"]),
        ("w", 4, day(3), day(4), "n", 1, ["nodes"]),
        ("w", 5, day(4), None, "m", 1, ["name", "settings"]),
    ]
