"""Merkle manifest of a table of documents: one digest for all of it, and a proof for every row.

The rows of a source are the leaves of its tree, in the order of their ids: every three
consecutive nodes become their common digest, until one is left. The digests of the sources are the
leaves of a last tree, whose root stands for the whole table. A row's proof lists what lies
beside it and its ancestors, so that one row can be checked without reading another.

Proofs are found by pointer jumping: every inner node knows the next one above it and the siblings on
the way there; joining the nodes with themselves doubles that distance in every round, until all
reach the root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WIDTH = 3
_TOP = -1  # number of the tree above all sources
_PATH = "array<struct<before:binary,after:binary>>"


def _written(value: Column) -> Column:
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length in UTF-8 before it, null as a dash."""
    return F.sha2(F.concat(*map(_written, values)), 256)


def _hex(value: Column) -> Column:
    return F.lower(F.hex(value))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from the leaf's level to the root's, each level from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(_hex(s["before"]), _hex(s["after"]))), ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """Root that a leaf's digest leads to with the siblings in ``proof``."""
    return F.aggregate(
        proof, leaf, lambda at, s: F.sha2(F.concat(_hex(s["before"]), at, _hex(s["after"])), 256)
    )


def _numbered(rows: DataFrame, order: list[str], tree: str | None = None) -> DataFrame:
    """``rows`` with ``position`` from 0 in the order of ``order``, and ``members``, their number.

    With ``tree``, both are counted within each value of that column, and ``tree`` becomes a number
    that rises with it. Rows are sorted by ranges; only one row for each range and value
    is looked at together, so that a value held by most rows is no burden.
    """
    keys = ([tree] if tree else []) + order
    sorted_ = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = sorted_.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("part", F.shiftright("place", 33)).withColumn("of", F.col(tree) if tree else F.lit(0))
    parts = placed.groupBy("of", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("of")
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    starts = parts.select(
        F.col("of").alias("_of"), F.col("part").alias("_part"), (before - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("members"), F.min("first").over(whole).alias("_tree"),
    )
    same = F.col("of").eqNullSafe(F.col("_of")) & (F.col("part") == F.col("_part"))
    found = placed.join(starts, same).withColumn("position", F.col("place") + F.col("shift"))
    found = found.withColumn(tree, F.col("_tree")) if tree else found
    return found.select(*rows.columns, "position", "members")


def _grow(nodes: DataFrame) -> tuple[DataFrame | None, DataFrame, int]:
    """Build the trees over ``nodes`` (tree, position, members, node, digest, row), level by level.

    Gives the links of all nodes but the tops (node, row, up, path), the tops, and the greatest height.
    """
    links, tops, height = [], [], 0
    most = nodes.agg(F.max("members")).first()[0] or 0
    while most > 1:
        height += 1
        tops.append(nodes.where("members = 1"))
        runs = (
            nodes.where("members > 1")
            .groupBy("tree", F.expr(f"position div {WIDTH}").alias("run"))
            .agg(
                F.expr(f"(first(members) + {WIDTH - 1}) div {WIDTH}").alias("members"),
                F.array_sort(F.collect_list(F.struct("position", "digest", "node", "row"))).alias("held"),
            )
            .select("tree", F.col("run").alias("position"), "members", "held",
                    F.struct("tree", F.lit(height).alias("level"), F.col("run").alias("position")).alias("node"))
            .checkpoint()
        )
        digests = F.col("held.digest")

        def joined(some: Column) -> Column:
            return F.aggregate(some, F.lit(b""), lambda a, b: F.concat(a, b))

        beside = F.array(F.struct(
            joined(F.slice(digests, F.lit(1), F.col("i"))).alias("before"),
            joined(F.slice(digests, F.col("i") + 2, F.lit(WIDTH))).alias("after"),
        ))
        each = runs.select(F.col("node").alias("up"), "held", F.posexplode("held").alias("i", "own"))
        links.append(each.select("own.node", "own.row", "up", beside.alias("path")))
        nodes = runs.select(
            "tree", "position", "members", "node", F.unhex(F.sha2(_hex(joined(digests)), 256)).alias("digest"),
            F.lit(None).cast(nodes.schema["row"].dataType).alias("row"),
        )
        most = -(-most // WIDTH)
    tops.append(nodes)
    return (reduce(DataFrame.union, links) if links else None), reduce(DataFrame.union, tops), height


def _paths_to_root(links: DataFrame, height: int) -> DataFrame:
    """All siblings between each inner node and the root: ``node`` and ``path``."""
    reach = links.where("row IS NULL").select("node", "up", "path").checkpoint()
    distance = 1
    while distance < height:
        # what lies this far above an inner node of a source has at least this level
        ahead = reach.where((F.col("node.tree") == _TOP) | (F.col("node.level") > distance)).select(
            F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("more")
        )
        reach = reach.join(ahead, "up", "left").select(
            "node", F.coalesce("next", "up").alias("up"),
            F.concat("path", F.coalesce("more", F.array().cast(_PATH))).alias("path"),
        ).checkpoint()
        distance *= 2
    return reach.select("node", "path")


def build_manifest(
    docs: DataFrame, fields: tuple[str, ...] = FIELDS, group: str = "source", order: str = "doc_id",
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """For every row of ``docs``: its columns ``keep``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``leaf`` is the digest of ``fields``, ``subroot`` that of the row's ``group``, ``root`` that of the
    table; all are lower-case hex. Groups are in order, null first. Rows that share ``order`` are
    ordered by leaf; equal rows are leaves of their own. Other columns play no part, whatever their
    names. An empty table has no rows and no root.
    """
    leaves = docs.select(
        F.col(group).alias("tree"), F.col(order).alias("by"), F.struct(*keep).alias("kept"),
        F.unhex(leaf_digest(*map(F.col, fields))).alias("digest"),
    )
    leaves = leaves.withColumn("row", F.struct("kept", F.col("digest").alias("leaf")))
    leaves = _numbered(leaves, ["by", "digest"], "tree")
    node = F.struct("tree", F.lit(0).alias("level"), "position").alias("node")
    columns = ["tree", "position", "members", "node", "digest", "row"]
    below, tops, height = _grow(leaves.select("*", node).select(*columns))
    # a source's digest stays the node that it is and gets a place in the last tree
    tops = tops.select("tree", "node", "digest", "row").checkpoint()
    ranked = _numbered(tops.select("tree", "node", "digest", "row"), ["tree"])
    above, root, more = _grow(ranked.withColumn("tree", F.lit(_TOP).cast("long")).select(*columns))
    alone = root.where("row IS NOT NULL").select("row", "node", "digest", F.array().cast(_PATH).alias("path"))
    found = alone.select("row", "node", "path")
    links = [part for part in (below, above) if part is not None]
    if links:
        both = reduce(DataFrame.union, links)
        paths = _paths_to_root(both, height + more).select(F.col("node").alias("up"), F.col("path").alias("more"))
        rest = both.where("row IS NOT NULL").join(paths, "up", "left")
        found = found.union(rest.select("row", "node", F.concat("path", F.coalesce("more", F.array().cast(_PATH)))))
    top = root.select("digest").first()
    subroots = tops.select(F.col("tree").alias("_tree"), _hex(F.col("digest")).alias("subroot"))
    return found.join(subroots, F.col("node.tree") == F.col("_tree")).select(
        "row.kept.*", _hex(F.col("row.leaf")).alias("leaf"), "subroot", F.lit(top.digest.hex() if top else None).cast("string").alias("root"), F.col("path").alias("proof")
    )
