"""Flatten workflow documents into node, connection and credential-slot tables.

Each is a narrow, row-local transformation: a workflow's graph lives in one row, so parsing
and unnesting never shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.json import edge_array, parse_connections, parse_nodes


def workflow_nodes(wf: DataFrame) -> DataFrame:
    """One row per node, ``node_index`` 0-based; NULL or invalid text gives no row.

    A bare JSON object counts as one node at index 0. ``parameters`` stays JSON text.
    """
    nodes = wf.select(F.col("id").alias("workflow_id"), F.posexplode(parse_nodes("nodes")).alias("node_index", "n"))
    return nodes.select(
        "workflow_id",
        F.col("node_index").cast("int").alias("node_index"),
        F.col("n.id").alias("node_id"),
        F.col("n.name").alias("node_name"),
        F.col("n.type").alias("node_type"),
        F.col("n.typeVersion").alias("type_version"),
        F.try_element_at(F.col("n.position"), F.lit(1)).alias("x"),
        F.try_element_at(F.col("n.position"), F.lit(2)).alias("y"),
        F.col("n.webhookId").alias("webhook_id"),
        F.col("n.parameters").alias("parameters"),
    )


def workflow_edges(wf: DataFrame) -> DataFrame:
    """One row per connection target entry; repeated entries each give a row.

    Names are kept exactly; a target need not name an existing node.
    """
    conn = wf.select(F.col("id").alias("workflow_id"), parse_connections("connections").alias("conn"))
    return conn.select("workflow_id", F.explode(edge_array("conn")).alias("e")).select(
        "workflow_id",
        "e.source_node",
        "e.channel",
        F.col("e.output_index").cast("int").alias("output_index"),
        "e.target_node",
        "e.target_type",
        "e.input_index",
    )


def credential_slots(wf: DataFrame) -> DataFrame:
    """One row per node credential slot, with the node's position and name."""
    nodes = wf.select(F.col("id").alias("workflow_id"), F.posexplode(parse_nodes("nodes")).alias("node_index", "n"))
    return nodes.select(
        "workflow_id",
        F.col("node_index").cast("int").alias("node_index"),
        F.col("n.id").alias("node_id"),
        F.col("n.name").alias("node_name"),
        F.explode(F.col("n.credentials")).alias("credential_type", "ref"),
    ).select(
        "workflow_id",
        "node_index",
        "node_id",
        "node_name",
        "credential_type",
        F.col("ref.id").alias("credential_id"),
        F.col("ref.name").alias("credential_name"),
    )


def workflow_credential_refs(wf: DataFrame) -> DataFrame:
    """One row per key of a node's credentials object: the credential each node uses."""
    return credential_slots(wf).select(
        "workflow_id", "node_id", "credential_type", "credential_id", "credential_name"
    )
