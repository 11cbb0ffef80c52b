"""Manifests compared with trees built by hand, and proofs against altered rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from flowmetrics.llm.manifest import FIELDS, build_manifest, folded_root, leaf_digest, proof_digest
from tests.llm.rows import odd_texts, prose

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(leaves: list[str]) -> tuple[str, list[str]]:
    """Root over ``leaves``, and for each all digests beside its way up, joined."""
    level, at, beside = leaves, list(range(len(leaves))), [""] * len(leaves)
    while len(level) > 1:
        beside = [b + "".join(h for j, h in enumerate(level) if j // 3 == i // 3 and j != i) for b, i in zip(beside, at)]
        at = [i // 3 for i in at]
        level = [sha("".join(level[i : i + 3])) for i in range(0, len(level), 3)]
    return level[0], beside


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: sorted(((r[0] is not None, r[0]), leaf_of(r)) for r in rows if r[1] == s) for s in sources}
    trees = {s: tree([leaf for _, leaf in leaves[s]]) for s in sources}
    root, above = tree([trees[s][0] for s in sources])
    return sorted(
        (str(key[1]), leaf, trees[s][0], root, sha(beside + more))
        for s, more in zip(sources, above)
        for (key, leaf), beside in zip(leaves[s], trees[s][1])
    )


def found(made):
    rows = made.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("p")).collect()
    return sorted((str(r.doc_id), *r[1:]) for r in rows)


def test_trees_of_many_sizes(spark):
    # sources of 1 to 30 rows, an unnamed one, an empty name and one beyond ASCII
    rows = [(100 * s + i, name, "en", i, prose(i, 5), "old") for s, (name, n) in enumerate(
        [("a", 1), ("b", 3), ("c", 4), ("é", 10), (None, 2), ("", 30), ("z", 9)]) for i in range(n)]
    assert found(build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5))) == expected(rows)


def test_odd_rows_and_single_ones(spark):
    odd = [(i, None, None, None, text, None) for i, text in odd_texts() if i is not None]
    assert found(build_manifest(spark.createDataFrame(odd, SCHEMA))) == expected(odd)
    assert found(build_manifest(spark.createDataFrame(odd[:1], SCHEMA))) == expected(odd[:1])
    assert build_manifest(spark.createDataFrame([], SCHEMA)).collect() == []


def test_only_unaltered_rows_lead_to_the_root(spark):
    rows = [(i, f"s{i % 4}", "en", 5, prose(i, 5) + "\n", None) for i in range(50)]
    docs = spark.createDataFrame(rows, SCHEMA)
    copy = leaf_digest(*[F.when(F.col("doc_id") % 7 == 0, "").otherwise(F.col(c)) if c == "text" else F.col(c) for c in FIELDS])
    made = build_manifest(docs.withColumn("copy", copy), keep=("doc_id", "copy"))
    fits = {r.doc_id: r.fits for r in made.select("doc_id", (folded_root(F.col("copy"), F.col("proof")) == F.col("root")).alias("fits")).collect()}
    assert fits == {i: i % 7 != 0 for i in range(50)}
