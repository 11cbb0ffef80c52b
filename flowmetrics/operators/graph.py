"""Reachability and loops in each workflow's node graph, computed inside the workflow's row.

A workflow's vertices (distinct node names) and edges live in one document, so shortest
depths and cycle detection need no join or shuffle: they are fixed-point iterations over
arrays with Spark's higher-order functions, at most ``|V|`` rounds of relaxing every edge
(O(|V| * |E|) per workflow, bounded by the size of one document).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.json import edge_array, parse_connections, parse_nodes

# Vertices: distinct non-NULL node names. Edges: (source, target) positions of connection
# entries whose both ends name vertices.
_GRAPH_SQL = {
    "v": "array_distinct(filter(transform(n, x -> x.name), x -> x is not null))",
    "e": (
        "transform(filter(coalesce(edges, array()), x -> array_contains(v, x.source_node)"
        " and array_contains(v, x.target_node)), x -> named_struct("
        "'s', cast(array_position(v, x.source_node) - 1 as int),"
        " 't', cast(array_position(v, x.target_node) - 1 as int)))"
    ),
}

# Sources of each vertex's incoming edges, grouped once so that a round costs O(|E|). The edge
# list is read twice (the edgeless short cut and the grouping), so the optimizer keeps it one
# column per row instead of inlining its derivation into the per-vertex lambda.
_INCOMING_SQL = (
    "if(size(e) = 0, transform(v, x -> cast(array() as array<int>)),"
    " transform(v, (x, i) -> transform(filter(e, y -> y.t = i), y -> y.s)))"
)

# Entries (no incoming edge from another vertex) get depth 0; each round lowers a vertex to
# one more than its best source. A round that changes nothing marks the state settled, and
# later rounds return it unchanged, so a workflow costs (longest depth + 2) relaxations.
_DEPTH_SQL = (
    "aggregate(sequence(1, greatest(size(v), 1)),"
    " named_struct('d', transform(inc, (src, i) -> if(exists(src, s -> s != i), cast(null as int), 0)),"
    " 'settled', false),"
    " (acc, k) -> if(acc.settled, acc, transform(array(transform(acc.d, (dv, i) ->"
    " least(dv, array_min(transform(inc[i], s -> acc.d[s] + 1))))),"
    " nd -> named_struct('d', nd, 'settled', nd <=> acc.d))[0]),"
    " acc -> acc.d)"
)

# Peel vertices whose every incoming edge comes from a peeled vertex; what is left lies on
# or behind a cycle. Peeling stops early once a round peels nothing.
_CYCLE_SQL = (
    "exists(aggregate(sequence(1, greatest(size(v), 1)),"
    " named_struct('r', transform(v, x -> false), 'settled', false),"
    " (acc, k) -> if(acc.settled, acc, transform(array(transform(acc.r, (rv, i) ->"
    " rv or not exists(inc[i], s -> not acc.r[s]))),"
    " nr -> named_struct('r', nr, 'settled', nr <=> acc.r))[0]),"
    " acc -> acc.r),"
    " x -> not x)"
)


def _vertices(wf: DataFrame, *kept: str) -> DataFrame:
    """Distinct node names ``v`` and all connection entries ``edges`` of each workflow."""
    parsed = wf.select(
        F.col("id").alias("workflow_id"),
        *kept,
        parse_nodes("nodes", ("name",)).alias("n"),
        parse_connections("connections").alias("conn"),
    ).select("workflow_id", *kept, "n", edge_array("conn").alias("edges"))
    return parsed.select("workflow_id", *kept, "edges", F.expr(_GRAPH_SQL["v"]).alias("v"))


def _graphs(wf: DataFrame) -> DataFrame:
    graph = _vertices(wf).select("workflow_id", "v", F.expr(_GRAPH_SQL["e"]).alias("e"))
    graph = graph.select("workflow_id", "v", F.expr(_INCOMING_SQL).alias("inc"))
    return graph.select("workflow_id", "v", "inc", F.expr(_DEPTH_SQL).alias("depth"))


def node_reachability(wf: DataFrame) -> DataFrame:
    """For every node name, its fewest edges from an entry node; NULL when none reaches it.

    Entry nodes have no incoming edge from another node. Edges naming unknown nodes are
    ignored and self-loops are allowed.
    """
    return (
        _graphs(wf)
        .select("workflow_id", F.posexplode("v").alias("i", "node_name"), "depth")
        .select("workflow_id", "node_name", F.col("depth")[F.col("i")].alias("depth"))
    )


def workflow_depth_summary(wf: DataFrame) -> DataFrame:
    """Per workflow: vertices, entries, deepest reachable depth, unreachable nodes, cycles."""
    return (
        _graphs(wf)
        .where(F.size("v") > 0)
        .select(
            "workflow_id",
            F.size("v").cast("bigint").alias("vertices"),
            F.size(F.filter("depth", lambda d: d == 0)).cast("bigint").alias("entry_nodes"),
            F.array_max(F.filter("depth", lambda d: d.isNotNull())).alias("max_depth"),
            F.size(F.filter("depth", lambda d: d.isNull())).cast("bigint").alias("unreachable_nodes"),
            F.expr(_CYCLE_SQL).alias("has_cycle"),
        )
    )


def find_loops(names: list[str], edges: list[tuple[str, str]]) -> list[dict]:
    """Largest groups of ``names`` that all reach each other, with the number of names outside that they lead to.

    Depth-first once along the edges and once against them, without recursion, in time linear in the
    graph. A single name is a loop only with an edge to itself; edges of other names are ignored.
    """
    after: dict[str, list[str]] = {name: [] for name in names}
    before: dict[str, list[str]] = {name: [] for name in names}
    for source, target in edges:
        if source in after and target in after:
            after[source].append(target)
            before[target].append(source)
    finished, seen = [], set()
    for root in names:
        path = [] if root in seen else [(root, iter(after[root]))]
        seen.add(root)
        while path:
            name, targets = path[-1]
            step = next((t for t in targets if t not in seen), None)
            if step is None:
                finished.append(name)
                path.pop()
            else:
                seen.add(step)
                path.append((step, iter(after[step])))
    loops, taken = [], set()
    for root in reversed(finished):
        if root in taken:
            continue
        group, open_names = {root}, [root]
        while open_names:
            new = set(before[open_names.pop()]) - taken - group
            group |= new
            open_names.extend(new)
        taken |= group
        if len(group) > 1 or root in after[root]:
            exits = {t for name in group for t in after[name]} - group
            loops.append({"node_names": sorted(group), "exits": len(exits)})
    return loops


def _loops(names: pa.Array, edges: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("node_names", pa.list_(pa.string())), ("exits", pa.int64())]))
    pairs = ([(e["source_node"], e["target_node"]) for e in row] for row in edges.to_pylist())
    return pa.array([find_loops(v, e) for v, e in zip(names.to_pylist(), pairs)], kind)


def workflow_loops(wf: DataFrame) -> DataFrame:
    """Loops in each workflow's node graph, with the number of nodes outside to which each leads.

    A loop without exits never ends by itself. Only workflows with both nodes and connections reach the
    Python helper, each as one row.
    """
    ends = F.transform("edges", lambda e: F.struct(e["source_node"].alias("source_node"), e["target_node"].alias("target_node")))
    loops = F.arrow_udf(_loops, "array<struct<node_names:array<string>,exits:bigint>>")("v", "ends")
    return (
        _vertices(wf, "active")
        .where((F.size("v") > 0) & (F.size("edges") > 0))
        .select("workflow_id", "active", "v", ends.alias("ends"))
        .select("workflow_id", "active", F.explode(loops).alias("loop"))
        .select("workflow_id", F.col("loop.node_names")[0].alias("first_node"), "loop.node_names", "loop.exits", "active")
    )
