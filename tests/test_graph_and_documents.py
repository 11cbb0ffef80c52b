"""Flattening and reachability, checked by brute force in Python on small made-up documents."""

from __future__ import annotations

import datetime as dt
import json
from collections import deque

from flowmetrics.operators import documents as D
from flowmetrics.operators import graph as G
from flowmetrics.operators import structure as S
from flowmetrics.sources.tables import load_table

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _wf(spark, docs):
    rows = [(i, f"w{i}", True, T0, T0, n, c, None) for i, (n, c) in docs.items()]
    schema = "id string, name string, active boolean, createdAt timestamp, updatedAt timestamp, nodes string, connections string, settings string"
    return spark.createDataFrame(rows, schema)


def _nodes(*names):
    return json.dumps([{"name": n, "type": f"t.{n[0]}"} for n in names])


def _conn(pairs):
    out = {}
    for s, t in pairs:
        out.setdefault(s, {"main": [[]]})["main"][0].append({"node": t, "type": "main", "index": 0})
    return json.dumps(out)


def brute_depths(names, edges):
    verts = list(dict.fromkeys(n for n in names if n is not None))
    inc = {v: [s for s, t in edges if t == v and s in verts] for v in verts}
    entries = [v for v in verts if not any(s != v for s in inc[v])]
    depth = {v: None for v in verts}
    q = deque()
    for v in entries:
        depth[v] = 0
        q.append(v)
    while q:
        u = q.popleft()
        for s, t in edges:
            if s == u and t in depth and depth[t] is None:
                depth[t] = depth[u] + 1
                q.append(t)
    return depth


def brute_cycle(names, edges):
    verts = set(n for n in names if n is not None)
    adj = {v: [t for s, t in edges if s == v and t in verts] for v in verts}
    state = {}

    def visit(u):
        state[u] = 1
        for w in adj[u]:
            if state.get(w) == 1 or (w not in state and visit(w)):
                return True
        state[u] = 2
        return False

    return any(v not in state and visit(v) for v in verts)


CASES = {
    "chain": (("A", "B", "C"), [("A", "B"), ("B", "C")]),
    "cycle_no_entry": (("A", "B"), [("A", "B"), ("B", "A")]),
    "self_loop": (("A", "B"), [("A", "A"), ("A", "B")]),
    "dangling": (("A", "B"), [("A", "B"), ("B", "Z"), ("Y", "A")]),
    "repeated_names": (("A", "A", "B"), [("A", "B")]),
    "diamond_back": (("S", "A", "B", "C"), [("S", "A"), ("S", "B"), ("A", "C"), ("B", "C"), ("C", "A")]),
    "isolated": (("A", "B", "C"), [("A", "B")]),
}


def test_reachability_matches_breadth_first_search(spark):
    wf = _wf(spark, {k: (_nodes(*n), _conn(e)) for k, (n, e) in CASES.items()})
    got = {(r.workflow_id, r.node_name): r.depth for r in G.node_reachability(wf).collect()}
    summary = {r.workflow_id: r for r in G.workflow_depth_summary(wf).collect()}
    for key, (names, edges) in CASES.items():
        want = brute_depths(names, edges)
        assert {n: got[(key, n)] for n in want} == want, key
        s = summary[key]
        assert s.vertices == len(want)
        assert s.unreachable_nodes == sum(d is None for d in want.values())
        assert s.entry_nodes == sum(d == 0 for d in want.values())
        assert s.has_cycle == brute_cycle(names, edges), key


def test_reachability_on_stored_workflows_matches_brute_force(spark, sf001):
    wf = load_table(spark, "workflow_entity", root=sf001)
    names = {}
    for r in D.workflow_nodes(wf).collect():
        names.setdefault(r.workflow_id, []).append((r.node_index, r.node_name))
    edges = {}
    for r in D.workflow_edges(wf).collect():
        edges.setdefault(r.workflow_id, []).append((r.source_node, r.target_node))
    got = {(r.workflow_id, r.node_name): r.depth for r in G.node_reachability(wf).collect()}
    cycles = {r.workflow_id: r.has_cycle for r in G.workflow_depth_summary(wf).collect()}
    for w, ns in names.items():
        ordered = [n for _, n in sorted(ns)]
        want = brute_depths(ordered, edges.get(w, []))
        for n, d in want.items():
            assert got[(w, n)] == d
        if want:
            assert cycles[w] == brute_cycle(ordered, edges.get(w, []))


def test_node_rows_equal_node_counts(spark, sf001):
    wf = load_table(spark, "workflow_entity", root=sf001)
    counts = {r.id: r.node_count for r in S.workflow_node_counts(wf).collect()}
    rows = D.workflow_nodes(wf).groupBy("workflow_id").count().collect()
    per = {r.workflow_id: r["count"] for r in rows}
    for wid, n in counts.items():
        assert per.get(wid, 0) == (n or 0)


def test_documents_edge_cases(spark):
    # made-up documents: a bare object, truncated text, an empty array and NULL
    bare = json.dumps({"name": "Solo", "type": "t.s", "position": [1, 2], "credentials": {"api": {"id": "c1", "name": "x"}}})
    wf = _wf(spark, {"bare": (bare, None), "cut": ('[{"id":', "{}"), "empty": ("[]", "{}"), "null": (None, None)})
    nodes = D.workflow_nodes(wf).collect()
    assert [(r.workflow_id, r.node_index, r.node_name, r.x, r.y) for r in nodes] == [("bare", 0, "Solo", 1.0, 2.0)]
    counts = {r.id: r.node_count for r in S.workflow_node_counts(wf).collect()}
    assert counts == {"bare": 1, "cut": None, "empty": 0, "null": None}
    refs = D.workflow_credential_refs(wf).collect()
    assert [(r.workflow_id, r.credential_type, r.credential_id) for r in refs] == [("bare", "api", "c1")]
    prof = {r.id: r for r in S.workflow_structure_profile(wf).collect()}
    assert prof["cut"].nodes_valid is False and prof["null"].nodes_valid is False
    assert prof["empty"].nodes_valid is True and prof["bare"].node_count == 1


def test_edges_keep_every_target_entry(spark):
    conn = {"A": {"main": [[{"node": "B", "type": "main", "index": 0}, {"node": "B", "type": "main", "index": 0}],
                           [{"node": "C", "type": "main", "index": 1}]]}}
    wf = _wf(spark, {"w": (_nodes("A", "B"), json.dumps(conn)), "bad": (_nodes("A"), '{"A": 3}')})
    edges = D.workflow_edges(wf).orderBy("output_index", "target_node").collect()
    assert [(e.source_node, e.output_index, e.target_node, e.input_index) for e in edges] == [
        ("A", 0, "B", 0), ("A", 0, "B", 0), ("A", 1, "C", 1)]
    dangling = S.dangling_edges(wf).collect()
    assert [(d.target_node, d.missing) for d in dangling] == [("C", "target")]
