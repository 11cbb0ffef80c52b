"""Exported workflow documents read as JSON values: the workflows they restore, and their history.

SQL's JSON functions give a text and a number the same form and numbers no common one, so documents are
parsed in Python, batch by batch. Numbers keep their digits as written.
"""

from __future__ import annotations

import json
from decimal import Decimal
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions.sequences import ordered_context

#: What a workflow consists of; exports hold other keys too.
PARTS = ("active", "connections", "name", "nodes", "settings")


class _Number(str):
    """A JSON number by its digits as written."""


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def read_document(text: str | None) -> dict | None:
    """The JSON object with a string id that ``text`` is; None if it is anything else."""
    try:
        found = json.loads(text or "", parse_int=_Number, parse_float=_Number, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) and _text(found.get("id")) is not None else None


def _text(value) -> str | None:
    """A JSON string; None for other values. Half of a surrogate pair becomes a question mark."""
    return value.encode("utf-8", "replace").decode() if isinstance(value, str) and not isinstance(value, _Number) else None


def _by_value(number: str) -> str:
    """One form for all ways to write a number."""
    sign, digits, exponent = Decimal(number).as_tuple()
    held = "".join(map(str, digits)).lstrip("0")
    short = held.rstrip("0")
    return f"{'-' * sign}{short}e{exponent + len(held) - len(short)}" if short else "0"


def write_json(value, number=str, ordered: bool = False) -> str:
    """JSON text of a value that :func:`read_document` gave, with ``number`` applied to its numbers."""
    if isinstance(value, _Number):
        return number(value)
    if isinstance(value, dict):
        items = sorted(value.items()) if ordered else value.items()
        return "{" + ",".join(f"{json.dumps(k)}:{write_json(v, number, ordered)}" for k, v in items) + "}"
    if isinstance(value, list):
        return "[" + ",".join(write_json(v, number, ordered) for v in value) + "]"
    return json.dumps(value)


def _workflow(body: Column) -> Column:
    """The workflow that an export holds; NULL if it holds none."""
    kind = pa.struct([
        ("id", pa.string()), ("name", pa.string()), ("active", pa.bool_()), ("nodes", pa.string()),
        ("connections", pa.string()), ("settings", pa.string()), ("tag_ids", pa.list_(pa.string())),
    ])

    def row(text):
        found = read_document(text)
        if found is None:
            return None
        tags = found.get("tags") if isinstance(found.get("tags"), list) else []
        ids = {_text(tag.get("id")) for tag in tags if isinstance(tag, dict)} - {None}
        texts = {k: None if found.get(k) is None else write_json(found[k]) for k in ("nodes", "connections", "settings")}
        active = found.get("active")
        return {"id": _text(found["id"]), "name": _text(found.get("name")), "active": active if isinstance(active, bool) else None,
                "tag_ids": sorted(ids), **texts}

    def read(bodies: pa.Array) -> pa.Array:
        return pa.array([row(b.as_py()) for b in bodies], kind)

    schema = "id string, name string, active boolean, nodes string, connections string, settings string, tag_ids array<string>"
    return F.arrow_udf(read, schema)(body)


def _content(body: Column) -> Column:
    """Id, name and a digest of every part of an exported workflow, equal for equal values; NULL if it is none."""
    kind = pa.struct([("id", pa.string()), ("name", pa.string()), ("parts", pa.list_(pa.binary()))])

    def digest(value):
        return None if value is None else blake2b(write_json(value, _by_value, True).encode("utf-8", "surrogatepass"), digest_size=16).digest()

    def read(bodies: pa.Array) -> pa.Array:
        rows = (read_document(b.as_py()) for b in bodies)
        return pa.array([
            r and {"id": _text(r["id"]), "name": _text(r.get("name")), "parts": [digest(r.get(p)) for p in PARTS]} for r in rows
        ], kind)

    return F.arrow_udf(read, "id string, name string, parts array<binary>")(body)


def export_date(path: Column) -> Column:
    """Date of the innermost folder of ``path`` named YYYY-MM-DD; NULL without one."""
    return F.try_to_date(F.regexp_extract(path, r"(?s)^(?:.*/)?(\d{4}-\d{2}-\d{2})/", 1), "yyyy-MM-dd")


def read_workflows(exports: DataFrame) -> DataFrame:
    """``exports`` (path, body) with the ``workflow`` of each, NULL where the file is no workflow document."""
    return exports.select("path", _workflow(F.col("body")).alias("workflow"))


def latest_workflows(documents: DataFrame) -> DataFrame:
    """One row per workflow id: its document of the latest folder date, then of the greatest path.

    ``documents`` come from :func:`read_workflows`. Any date beats none.
    """
    rank = F.struct(export_date(F.col("path")).alias("date"), F.col("path"))
    found = documents.where(F.col("workflow").isNotNull()).groupBy("workflow.id").agg(
        F.max_by(F.struct("workflow", "path"), rank).alias("d")
    )
    return found.select("d.workflow.*", F.col("d.path").alias("source_path"))


def workflow_version_history(exports: DataFrame) -> DataFrame:
    """Versions of every exported workflow, each valid until the next begins.

    The documents of an id are taken by folder date (none first), then path. A version begins where
    the content, compared as JSON values, differs from that of the document before; ``changed`` names the
    parts that differ and ``exports`` counts the version's documents.
    """
    docs = exports.select("path", export_date(F.col("path")).alias("date"), _content(F.col("body")).alias("c"))
    docs = docs.where(F.col("c").isNotNull()).select("c.id", "c.name", "c.parts", "date", "path").checkpoint()
    # a day is a bucket, so that a workflow exported very often is not sorted in one task
    day = F.coalesce(F.unix_date("date"), F.lit(-(2**31))).cast("bigint")
    order = ["date", "path"]
    docs = ordered_context(docs, "id", order, day, previous="parts")
    differ = F.filter(
        F.transform(F.array(*map(F.lit, PARTS)), lambda p, i: F.when(
            ~F.get("parts", i).eqNullSafe(F.get("prev_parts", i)), p)),
        lambda p: p.isNotNull(),
    )
    first = F.col("prev_parts").isNull()
    docs = docs.select(
        "id", "name", "date", "path", F.when(first, F.array().cast("array<string>")).otherwise(differ).alias("changed"),
        (first | (F.size(differ) > 0)).cast("int").alias("starts"),
    )
    versions = (
        ordered_context(docs, "id", order, day, running="starts")
        .groupBy("id", F.col("cum_starts").cast("int").alias("version"))
        .agg(F.max(F.when(F.col("starts") == 1, F.struct("date", "name", "changed"))).alias("v"), F.count(F.lit(1)).alias("exports"))
    )
    following = F.lead("v.date").over(Window.partitionBy("id").orderBy("version"))
    return versions.select(
        "id", "version", F.col("v.date").alias("valid_from"), following.alias("valid_to"), F.col("v.name").alias("name"),
        "exports", F.col("v.changed").alias("changed"),
    )
