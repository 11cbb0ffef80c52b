"""Workflow structure reports: size bands, node types, connections, settings.

Counts over one workflow are computed inside its row with higher-order functions; only
reports that combine workflows (usage per type, bands) aggregate, and those aggregate partially.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.columns import duration_seconds, flag_count, half_up, pct, recent, succeeded
from flowmetrics.functions.json import edge_array, node_count, parse_connections, parse_nodes
from flowmetrics.operators.runs import distinct_runs

#: Node types counted by :func:`workflows_with_node_types`: HTTP request, webhook and code.
WATCHED_TYPES = ("nodes-base.httpRequest", "nodes-base.webhook", "nodes-base.code")


def band5(n: Column, strict: bool = False) -> Column:
    """Five size bands; NULL falls in the last band unless ``strict`` adds ``unknown``."""
    out = (
        F.when(n == 0, "0 nodes (empty)")
        .when(n.between(1, 5), "1-5 nodes (simple)")
        .when(n.between(6, 10), "6-10 nodes (moderate)")
        .when(n.between(11, 20), "11-20 nodes (complex)")
    )
    if strict:
        out = out.when(n.isNull(), "unknown")
    return out.otherwise("20+ nodes (very complex)")


def band4(n: Column, strict: bool = False) -> Column:
    """Four size bands; 0 and NULL fall in ``20+ nodes`` unless ``strict`` separates them."""
    out = F.when(n.between(1, 5), "1-5 nodes").when(n.between(6, 10), "6-10 nodes").when(
        n.between(11, 20), "11-20 nodes"
    )
    if strict:
        out = out.when(n == 0, "0 nodes").when(n.isNull(), "unknown")
    return out.otherwise("20+ nodes")


def workflow_node_counts(wf: DataFrame) -> DataFrame:
    """Number of nodes of every workflow; NULL for NULL or invalid documents."""
    return wf.select(
        "id", "name", "active", node_count("nodes").alias("node_count"), "createdAt", "updatedAt"
    ).orderBy(F.col("node_count").desc_nulls_last(), F.col("id").asc())


def complexity_distribution(wf: DataFrame, strict: bool = False) -> DataFrame:
    """Workflows and mean node count in five size bands."""
    sized = wf.select(node_count("nodes").alias("nc"))
    return (
        sized.groupBy(band5(F.col("nc"), strict).alias("complexity_level"))
        .agg(F.count(F.lit(1)).alias("workflow_count"), F.sum("nc").alias("_s"), F.count("nc").alias("_n"))
        .select("complexity_level", "workflow_count", half_up(F.col("_s"), F.col("_n")).alias("avg_nodes_in_range"))
        .orderBy(F.col("avg_nodes_in_range").asc_nulls_last(), F.col("complexity_level").asc())
    )


def node_type_usage(wf: DataFrame, limit: int = 20) -> DataFrame:
    """The most used node types, with occurrences and distinct workflows."""
    nodes = wf.select("id", F.explode(parse_nodes("nodes", ("type",))).alias("n")).select(
        "id", F.col("n.type").alias("node_type")
    )
    return (
        nodes.where(F.col("node_type").isNotNull())
        .groupBy("node_type")
        .agg(F.count(F.lit(1)).alias("usage_count"), F.countDistinct("id").alias("workflows_using"))
        .orderBy(F.col("usage_count").desc(), F.col("node_type").asc())
        .limit(limit)
    )


def most_connected_workflows(wf: DataFrame, limit: int = 20, count: str = "sources") -> DataFrame:
    """Workflows with the most connection sources (``count='edges'`` counts targets instead).

    NULL when the connection document is missing or not of the expected shape.
    """
    base = wf.select(
        "id",
        "name",
        "active",
        "updatedAt",
        node_count("nodes").alias("node_count"),
        parse_connections("connections").alias("conn"),
    )
    if count == "sources":
        measure = F.array_size(F.map_keys("conn"))
    else:
        measure = F.when(F.col("conn").isNotNull(), F.array_size(edge_array("conn")))
    return (
        base.select("id", "name", "active", measure.cast("int").alias("connection_count"), "node_count", "updatedAt")
        .orderBy(F.col("connection_count").desc_nulls_last(), F.col("id").asc())
        .limit(limit)
    )


def nodes_by_status(wf: DataFrame) -> DataFrame:
    """Node-count statistics for active and for inactive workflows."""
    sized = wf.select("active", node_count("nodes").alias("nc"))
    return (
        sized.groupBy("active")
        .agg(
            F.count(F.lit(1)).alias("workflow_count"),
            F.sum("nc").alias("_s"),
            F.count("nc").alias("_n"),
            F.min("nc").alias("min_nodes"),
            F.max("nc").alias("max_nodes"),
        )
        .select(
            "active",
            "workflow_count",
            half_up(F.col("_s"), F.col("_n")).alias("avg_node_count"),
            "min_nodes",
            "max_nodes",
        )
        .orderBy("active")
    )


def _sized(wf: DataFrame) -> DataFrame:
    return wf.select(F.col("id").alias("workflowId"), node_count("nodes").alias("nc"))


def success_by_complexity(
    wf: DataFrame, ex: DataFrame, as_of=None, days: int = 30, strict: bool = False
) -> DataFrame:
    """Run-weighted success rate in four size bands; only workflows that ran take part."""
    runs = distinct_runs(ex, ["workflowId", "finished"], recent(as_of, days))
    per = runs.groupBy("workflowId").agg(F.count(F.lit(1)).alias("n"), flag_count(succeeded()).alias("ok"))
    return (
        per.join(_sized(wf), "workflowId", "inner")
        .groupBy(band4(F.col("nc"), strict).alias("complexity_level"))
        .agg(
            F.count(F.lit(1)).alias("workflow_count"),
            F.sum("n").alias("total_executions"),
            F.sum("ok").alias("successful_executions"),
        )
        .withColumn("success_rate_percent", pct(F.col("successful_executions"), F.col("total_executions")))
        .orderBy(F.col("workflow_count").desc(), F.col("complexity_level").asc())
    )


def duration_by_complexity(
    wf: DataFrame, ex: DataFrame, as_of=None, days: int = 30, strict: bool = False
) -> DataFrame:
    """Run-weighted duration statistics of stopped runs in four size bands.

    The mean is total duration over total runs of the band, never a mean of workflow means.
    """
    cond = recent(as_of, days) & F.col("stoppedAt").isNotNull()
    runs = distinct_runs(ex, ["workflowId", duration_seconds().alias("dur")], cond)
    per = runs.groupBy("workflowId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("dur").alias("s"), F.min("dur").alias("lo"), F.max("dur").alias("hi")
    )
    return (
        per.join(_sized(wf), "workflowId", "inner")
        .groupBy(band4(F.col("nc"), strict).alias("complexity_level"))
        .agg(
            F.sum("n").alias("execution_count"),
            F.sum("s").alias("_s"),
            F.min("lo").alias("min_duration_seconds"),
            F.max("hi").alias("max_duration_seconds"),
        )
        .select(
            "complexity_level",
            "execution_count",
            half_up(F.col("_s"), F.col("execution_count")).alias("avg_duration_seconds"),
            "min_duration_seconds",
            "max_duration_seconds",
        )
        .orderBy(F.col("avg_duration_seconds").desc(), F.col("complexity_level").asc())
    )


def workflows_with_node_types(wf: DataFrame, types=WATCHED_TYPES) -> DataFrame:
    """Per workflow, how many nodes it has of each watched type (types that occur at least once).

    The counts are taken inside each workflow's row, so this report never shuffles.
    """

    def of_type(kind):
        return lambda t: t == F.lit(kind)

    pairs = F.array(
        *[F.struct(F.lit(t).alias("node_type"), F.size(F.filter("types", of_type(t))).alias("c")) for t in types]
    )
    return (
        wf.where(F.col("nodes").isNotNull())
        .select("id", "name", "active", _types().alias("types"))
        .select("id", "name", "active", F.explode(pairs).alias("p"))
        .where(F.col("p.c") > 0)
        .select("id", "name", "active", "p.node_type", F.col("p.c").cast("bigint").alias("node_type_count"))
        .where(F.col("node_type_count") > 0)
        .orderBy("name", "node_type", "id")
    )


def workflow_settings(wf: DataFrame, limit: int = 50) -> DataFrame:
    """Three data-retention settings of the first ``limit`` workflows by id that have settings.

    String settings must be JSON strings and the manual flag a JSON boolean; any other value,
    or invalid JSON, gives NULL while the row stays. The limit is applied before parsing.
    """
    first = wf.where(F.col("settings").isNotNull()).orderBy("id").limit(limit)
    v = F.try_parse_json(F.col("settings"))

    def typed(key, kind, label):
        path = f"$.{key}"
        return F.when(
            F.schema_of_variant(F.try_variant_get(v, path, "variant")) == F.lit(label),
            F.try_variant_get(v, path, kind),
        )

    return first.select(
        "id",
        "name",
        "active",
        typed("saveDataErrorExecution", "string", "STRING").alias("save_error_data"),
        typed("saveDataSuccessExecution", "string", "STRING").alias("save_success_data"),
        typed("saveManualExecutions", "boolean", "BOOLEAN").alias("save_manual_executions"),
    ).orderBy("id")


def _types() -> Column:
    return F.transform(parse_nodes("nodes", ("type",)), lambda n: n["type"])


def node_type_cooccurrence(wf: DataFrame) -> DataFrame:
    """Pairs of distinct node types used together, with the number of workflows holding both.

    Pairs are formed inside each workflow's row from its sorted distinct types, so their number
    per workflow is bounded by the size of one document.
    """
    typed = wf.select(
        "id",
        F.array_sort(F.array_distinct(F.filter(_types(), lambda t: t.isNotNull()))).alias("t"),
    ).where(F.size("t") >= 2)
    pairs = F.expr(
        "flatten(transform(sequence(0, size(t) - 2), i -> "
        "transform(sequence(i + 1, size(t) - 1), j -> named_struct('type_a', t[i], 'type_b', t[j]))))"
    )
    return (
        typed.select("id", F.explode(pairs).alias("p"))
        .groupBy("p.type_a", "p.type_b")
        .agg(F.count(F.lit(1)).alias("workflows"))
        .orderBy(F.col("workflows").desc(), "type_a", "type_b")
    )


def duplicate_workflow_definitions(wf: DataFrame) -> DataFrame:
    """Groups of workflows with the same sorted list of node types (NULL type as '')."""
    sig = F.array_sort(F.transform(_types(), lambda t: F.coalesce(t, F.lit(""))))
    return (
        wf.select("id", "active", sig.alias("signature"))
        .where(F.size("signature") > 0)
        .groupBy("signature")
        .agg(
            F.count(F.lit(1)).alias("workflow_count"),
            F.array_sort(F.collect_list("id")).alias("workflow_ids"),
            F.count_if(F.col("active") == F.lit(True)).alias("active_count"),
        )
        .where(F.col("workflow_count") >= 2)
    )


def workflow_structure_profile(wf: DataFrame) -> DataFrame:
    """One structural profile per workflow, computed inside its row."""
    parsed = wf.select(
        "id",
        "nodes",
        parse_nodes("nodes", ("type", "credentials", "webhookId")).alias("n"),
        parse_connections("connections").alias("conn"),
    )
    nodes = F.coalesce(F.col("n"), F.array())

    def is_trigger(x):
        kind = x["type"]
        return kind.endswith("Trigger") | kind.endswith("trigger") | (kind == "nodes-base.webhook")

    return parsed.select(
        "id",
        F.size(nodes).cast("bigint").alias("node_count"),
        F.size(F.coalesce(edge_array("conn"), F.array())).cast("bigint").alias("edge_count"),
        F.size(F.array_distinct(F.filter(F.transform(nodes, lambda x: x["type"]), lambda t: t.isNotNull())))
        .cast("bigint")
        .alias("distinct_types"),
        F.size(F.filter(nodes, lambda x: F.coalesce(is_trigger(x), F.lit(False)))).cast("bigint").alias("trigger_nodes"),
        F.aggregate(
            nodes, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(F.size(x["credentials"]), F.lit(0)).cast("bigint")
        ).alias("credential_slots"),
        F.size(F.filter(nodes, lambda x: x["webhookId"].isNotNull())).cast("bigint").alias("webhook_nodes"),
        F.col("n").isNotNull().alias("nodes_valid"),
    )


def _edges_with_names(wf: DataFrame) -> DataFrame:
    """Edges of each workflow next to the node names and types of the same row."""
    return wf.select(
        F.col("id").alias("workflow_id"),
        parse_nodes("nodes", ("name", "type")).alias("n"),
        parse_connections("connections").alias("conn"),
    ).select(
        "workflow_id",
        F.transform("n", lambda x: x["name"]).alias("names"),
        F.transform("n", lambda x: x["type"]).alias("types"),
        F.explode(edge_array("conn")).alias("e"),
    )


def node_type_transitions(wf: DataFrame) -> DataFrame:
    """How often a node of one type feeds a node of another type, across workflows.

    Each end resolves to the first node of its workflow with that exact name; edges with an
    unresolved or untyped end are skipped. Resolution happens inside the workflow's row.
    """
    edges = _edges_with_names(wf)
    si = F.array_position(F.col("names"), F.col("e.source_node"))
    ti = F.array_position(F.col("names"), F.col("e.target_node"))
    resolved = edges.select(
        "workflow_id",
        F.when(si > 0, F.element_at("types", si.cast("int"))).alias("source_type"),
        F.when(ti > 0, F.element_at("types", ti.cast("int"))).alias("target_type"),
    ).where(F.col("source_type").isNotNull() & F.col("target_type").isNotNull())
    return (
        resolved.groupBy("source_type", "target_type")
        .agg(F.count(F.lit(1)).alias("edges"), F.countDistinct("workflow_id").alias("workflows"))
        .orderBy(F.col("edges").desc(), "source_type", "target_type")
    )


def dangling_edges(wf: DataFrame) -> DataFrame:
    """Connections whose source or target names no node of the same workflow (exact names)."""
    edges = _edges_with_names(wf)

    def has(name):
        return F.coalesce(F.array_contains(F.col("names"), name), F.lit(False))

    src_ok, tgt_ok = has(F.col("e.source_node")), has(F.col("e.target_node"))
    missing = F.when(~src_ok & ~tgt_ok, "both").when(~src_ok, "source").when(~tgt_ok, "target")
    return (
        edges.select(
            "workflow_id",
            F.col("e.source_node").alias("source_node"),
            F.col("e.output_index").cast("int").alias("output_index"),
            F.col("e.target_node").alias("target_node"),
            missing.alias("missing"),
        )
        .where(F.col("missing").isNotNull())
    )
