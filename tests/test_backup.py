"""Backups of workflows are restored to the same values."""

from __future__ import annotations

import json

from flowmetrics.plans.backup import backup_workflows
from flowmetrics.plans.restore import restore_workflows
from flowmetrics.sources.tables import load_table


PARTS = ("connections", "nodes", "settings")


def parsed(text):
    """The value of a JSON text; None for what is no JSON by the standard, as NaN."""
    try:
        return json.loads(text, parse_constant=lambda name: int(name))
    except (TypeError, ValueError):
        return None


def test_backup_restores_every_workflow(spark, sf01, scratch):
    wf = load_table(spark, "workflow_entity", root=sf01)
    bridge = load_table(spark, "workflows_tags_tag_entity", root=sf01)
    tags = load_table(spark, "tag_entity", root=sf01)
    odd = wf.limit(1).selectExpr(  # made-up texts that only a lenient parser takes, and an id that is no file name
        "'../up \"1\"' AS id", "'quote \" and } é' AS name", "active", "createdAt", "updatedAt", "\"{'a':1}\" AS nodes",
        "'[NaN]' AS connections", "'{\"a\": 1.10}' AS settings")
    stored = {r.id: r for r in wf.unionByName(odd).collect()}
    names = {r.id for r in tags.collect()}
    for _ in range(2):  # a second backup of the day leaves one file each
        files = backup_workflows(wf.unionByName(odd), bridge, tags, f"{scratch}/root", f"{scratch}/tables", "2024-06-01")
    files = {r.id: r for r in files.collect()}
    restored = {r.id: r for r in restore_workflows(spark, f"{scratch}/root", f"{scratch}/restored").collect()}
    assert set(files) == set(restored) == set(stored)
    wanted_tags = {i: set() for i in stored}
    for r in bridge.collect():
        if r.tagId in names and r.workflowId in wanted_tags:
            wanted_tags[r.workflowId].add(r.tagId)
    for i, row in stored.items():
        assert (restored[i]["name"], restored[i].active) == (row["name"], row.active)
        assert files[i].tag_ids == sorted(wanted_tags[i]) == sorted(restored[i].tag_ids)
        assert restored[i].source_path.endswith(files[i].path)
        invalid = [p for p in PARTS if row[p] is not None and row[p].strip() != "null" and parsed(row[p]) is None]
        assert files[i].invalid_parts == invalid
        assert [parsed(restored[i][p]) for p in PARTS] == [parsed(row[p]) for p in PARTS]
    kept = {(r.id, r.part): r.text for r in spark.read.parquet(f"{scratch}/tables/invalid_parts").collect()}
    assert kept == {(i, p): stored[i][p] for i, f in files.items() for p in f.invalid_parts}
    assert len(kept) > 2
