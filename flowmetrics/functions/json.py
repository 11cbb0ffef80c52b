"""Schemas of the JSON documents held in text columns, and row-local parsers over them.

Documents are parsed schema-on-read with ``from_json``; malformed or missing text parses to
NULL, text after the document's end included. Lists of nodes are split into the texts of their
elements first, so that an element of another shape does not spoil the rest.
Everything here is a per-row expression: flattening a workflow document never shuffles.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CREDENTIAL_REF = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("name", T.StringType())]
)

NODE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("typeVersion", T.DoubleType()),
        T.StructField("position", T.ArrayType(T.DoubleType())),
        T.StructField("parameters", T.StringType()),
        T.StructField("credentials", T.MapType(T.StringType(), T.StringType())),
        T.StructField("webhookId", T.StringType()),
    ]
)

_TEXTS = T.ArrayType(T.StringType())

TARGET = T.StructType(
    [
        T.StructField("node", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("index", T.IntegerType()),
    ]
)

#: ``workflow_entity.connections``: source node name -> channel -> output ports -> targets.
CONNECTIONS = T.MapType(
    T.StringType(), T.MapType(T.StringType(), T.ArrayType(T.ArrayType(TARGET)))
)

def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def json_document(text) -> Column:
    """The text of the one JSON document that ``text`` holds; NULL if it is anything else."""
    found = F.from_json(F.concat(F.lit("["), _c(text), F.lit("]")), _TEXTS)
    return F.when(F.size(found) == 1, found[0])


def node_texts(col="nodes") -> Column:
    """JSON text of every element of a nodes document; a bare object is its only element."""
    document = json_document(col)
    return F.when(F.startswith(document, F.lit("{")), F.array(document)).otherwise(F.from_json(document, _TEXTS))


def _nodes_one_by_one(col) -> Column:
    """Nodes whose elements and slots are each parsed apart, for documents in which some are ill-shaped."""
    nodes = F.transform(node_texts(col), lambda text: F.from_json(text, NODE))

    def slots(node: Column) -> Column:
        return F.transform_values(node["credentials"], lambda _, ref: F.from_json(ref, CREDENTIAL_REF))

    return F.transform(nodes, lambda node: node.withField("credentials", slots(node)))


def parse_nodes(col="nodes", fields: tuple[str, ...] = tuple(NODE.names)) -> Column:
    """``array<node>`` of a nodes document, each with ``fields``; NULL for NULL or invalid text.

    An element that is not an object is a NULL node. ``credentials`` maps every slot to its
    ``id`` and ``name``, to NULL where the slot holds no object. The text is parsed once; only where
    that meets something ill-shaped, node by node.
    """
    refs = T.MapType(T.StringType(), CREDENTIAL_REF)
    node = T.StructType([T.StructField(f, refs if f == "credentials" else NODE[f].dataType) for f in fields])
    kind = T.StructType([T.StructField("nodes", T.ArrayType(node)), T.StructField("_corrupt_record", T.StringType())])
    # the option keeps the whole schema, also where a report uses a part of it, and so every error
    whole = F.from_json(F.concat(F.lit('{"nodes":'), _c(col), F.lit("}")), kind, {"mode": "PERMISSIVE"})

    def chosen(found: Column) -> Column:
        apart = F.transform(_nodes_one_by_one(col), lambda n: F.when(n.isNotNull(), F.struct(*[n[f].alias(f) for f in fields])))
        return F.when(found["_corrupt_record"].isNull(), found["nodes"]).otherwise(apart)

    return F.transform(F.array(whole), chosen)[0]  # a lambda's argument is computed once


def node_count(col="nodes") -> Column:
    """Number of nodes; NULL when the text is NULL or invalid, 1 for a bare object."""
    return F.array_size(parse_nodes(col, ("id",)))


def parse_connections(col="connections") -> Column:
    """Connection map of a workflow; NULL when absent or not of the expected shape."""
    return F.from_json(_c(col), CONNECTIONS)


_EDGE_SQL = """
flatten(transform(coalesce(map_entries({conn}), array()), s ->
  flatten(transform(coalesce(map_entries(s.value), array()), c ->
    flatten(transform(coalesce(c.value, array()), (port, i) ->
      transform(filter(coalesce(port, array()), t -> t is not null), t ->
        named_struct('source_node', s.key, 'channel', c.key, 'output_index', i,
                     'target_node', t.node, 'target_type', t.type,
                     'input_index', t.index))))))))
"""


def edge_array(conn_col: str = "conn") -> Column:
    """All connection entries of a parsed connection map, in document order, as an array.

    ``conn_col`` names a column holding the output of :func:`parse_connections`.
    """
    return F.expr(_EDGE_SQL.format(conn=conn_col))


def run_error_text(field: str) -> Column:
    """String at ``resultData.error.<field>`` of a run's ``data``, NULL if it is anything else.

    Only the error is parsed into a variant, whose size is limited; payloads can be larger.
    """
    return json_string_at(F.get_json_object("data", "$.resultData.error"), f"$.{field}")


def _repaired(texts: pa.Array) -> pa.Array:
    """Documents with a run's payload in ``run``, with null in place of whatever has not the expected shape."""

    def part(value, kind):
        return value if isinstance(value, kind) else None

    def item(value):
        return {"json": value["json"]} if isinstance(part(value, dict) and value.get("json"), dict) else None

    def port(value):
        return [item(x) for x in value] if isinstance(value, list) else None

    def execution(value):
        if not isinstance(value, dict):
            return None
        time, out = value.get("executionTime"), part(value.get("data"), dict) or {}
        whole = type(time) is int and -(2**63) <= time < 2**63
        ports = [port(x) for x in out["main"]] if isinstance(out.get("main"), list) else None
        return {"executionTime": time if whole else None, "data": {"main": ports}}

    def repaired(text):
        try:
            document = json.loads(text)["run"]
        except (ValueError, RecursionError):
            return None  # malformed, which is most often a payload that was cut
        nodes = part((part(part(document, dict) and document.get("resultData"), dict) or {}).get("runData"), dict) or {}
        kept = {name: [execution(x) for x in value] for name, value in nodes.items() if isinstance(value, list)}
        return json.dumps({"run": {"resultData": {"runData": kept}}})

    return pa.array([None if t is None else repaired(t) for t in texts.to_pylist()], pa.string())


def node_executions(runs: DataFrame, fields: str, col: str = "data") -> DataFrame:
    """``runs`` with one row for each node in a run's payload ``col``: ``node_name`` and ``executions``, a list.

    ``fields`` names the parts read of every execution: ``executionTime bigint``, or ``data`` down to an
    item's ``json``. Ill-shaped parts are NULL and hide no other. Only payloads that hold such parts
    go through Python; the others are parsed once, whatever their length. The payload itself is dropped.
    """
    kind = f"struct<run:struct<resultData:struct<runData:map<string,array<struct<{fields}>>>>>,_corrupt_record:string>"

    def parse(text: Column) -> Column:
        # without an option, the parts that are not asked for would be left out, and their errors with them
        return F.from_json(text, kind, {"mode": "PERMISSIVE"})

    # inside another document, text after the payload's end is an error
    first = parse(F.concat(F.lit('{"run":'), F.col(col), F.lit("}"))).alias("_first")
    kept = [c for c in runs.columns if c != col]
    parsed = runs.select(*kept, first)
    second = parse(F.arrow_udf(_repaired, "string")("_first._corrupt_record")).alias("_second")
    both = parsed.select(*kept, "_first", second)
    run = F.when(F.col("_first._corrupt_record").isNull(), F.col("_first.run")).otherwise(F.col("_second.run"))
    return both.select(*kept, F.explode(run["resultData"]["runData"]).alias("node_name", "executions"))


def json_string_at(text, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL (numbers are not strings)."""
    v = F.try_parse_json(_c(text))
    got = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(got) == F.lit("STRING"), F.try_variant_get(v, path, "string"))


def json_boolean_at(text, path: str) -> Column:
    """The value at ``path`` when it is a JSON boolean, else NULL (the string "true" is not)."""
    v = F.try_parse_json(_c(text))
    got = F.try_variant_get(v, path, "variant")
    return F.when(
        F.schema_of_variant(got) == F.lit("BOOLEAN"), F.try_variant_get(v, path, "boolean")
    )


def is_json_object(text) -> Column:
    """True when the text is one JSON object and nothing else."""
    return F.coalesce(F.startswith(json_document(text), F.lit("{")), F.lit(False))
