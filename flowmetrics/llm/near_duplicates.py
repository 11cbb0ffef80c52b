"""Near-duplicate documents: MinHash signatures joined through an index of their coordinates.

Each distinct set of word shingles is posted under coordinate-value pairs of its signature. Two
sets count as candidates if they agree in at least ``AGREE`` of ``COORDINATES`` places; then they
share a pair within any prefix of ``COORDINATES - AGREE + 1`` places, so only these are posted.
Lists are worked through in blocks, a long one in many tasks, and a pair only in the first list
that it shares. Candidates are compared on their full sets, and of the links within a block a
spanning forest is kept, which joins the same documents as all of them would.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.llm.components import connected_components
from flowmetrics.llm.worker_memory import returns_memory

WORDS = 5
SIMILARITY = 75  # per cent
#: At similarity 0.75, fewer than 9 of 24 coordinates agree for about 2 pairs in 100,000.
COORDINATES, AGREE = 24, 9
PREFIX = COORDINATES - AGREE + 1
BLOCK = 1024
_REMEMBERED = 250_000
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_ODD = (np.random.default_rng(5).integers(1, 2**63, (2, COORDINATES), np.uint64) << np.uint64(1)) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    """Hashes of the words met in a task; kept any longer, they would take memory from later stages."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: str | None, hashes: _Hashes) -> np.ndarray:
    """Sorted hashes of the distinct runs of five words; a shorter text is one run."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    of_words = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    runs = np.full(len(words) - size + 1, np.uint64(size))
    for i in range(size):
        runs = (runs ^ of_words[i : i + len(runs)]) * _MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def signature(found: np.ndarray) -> np.ndarray:
    """MinHash coordinates of a set, 32 bits each."""
    return np.array([((found * a + b) >> np.uint64(32)).min() for a, b in _ODD.T], np.uint32)


@returns_memory
def _summarise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    hashes = _Hashes()
    for texts in batches:
        sizes, prints, coordinates = [], [], []
        for text in texts:
            found = shingles(text.as_py(), hashes)
            sizes.append(len(found))
            prints.append(blake2b(found.tobytes(), digest_size=16).digest())
            coordinates.append(signature(found).tobytes() if len(found) else None)
        yield pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(coordinates, pa.binary())],
            ["n_shingles", "print", "signature"],
        )


def _post(signatures: pa.Array) -> pa.Array:
    """Posting keys: the place of a coordinate above its 32 bits."""
    found = np.frombuffer(b"".join(signatures.to_pylist()), np.uint32).reshape(-1, COORDINATES)[:, :PREFIX]
    keys = found.astype(np.int64) + (np.arange(PREFIX) << 32)
    return pa.ListArray.from_arrays(np.arange(0, keys.size + 1, PREFIX, dtype=np.int32), keys.ravel())


def _groups(batches):
    """Record batches of sorted rows, cut so that no group is split."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(0).to_numpy()
        first = int(np.searchsorted(ids, ids[-1]))
        if first or (held and held[-1].column(0)[0].as_py() != ids[-1]):
            head = [*held, batch.slice(0, first)]
            yield pa.Table.from_batches(head).combine_chunks()
            held = []
        held.append(batch.slice(first))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _pairs(ids: np.ndarray):
    """Places of all pairs within each group of ``ids``, in vectors of bounded size."""
    step = 1
    here = np.arange(len(ids) - 1)
    while len(here):
        here = here[here + step < len(ids)]
        here = here[ids[here] == ids[here + step]]
        if len(here):
            yield here, here + step
        step += 1


@returns_memory
def _agreeing(batches):
    """Members of each group with a candidate partner there whose first shared list this is."""
    for table in _groups(batches):
        ids, place, size, own, other = (
            table.column(n).to_numpy() for n in ("group", "place", "n_shingles", "own", "other")
        )
        found = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint32).reshape(-1, COORDINATES)
        wanted = np.zeros(len(ids), bool)
        for a, b in _pairs(ids):
            fits = 100 * np.minimum(size[a], size[b]) >= SIMILARITY * np.maximum(size[a], size[b])
            fits &= (own[a] != own[b]) | (own[a] == other[a])  # pairs within a block have their own group
            a, b = a[fits], b[fits]
            same = found[a] == found[b]
            good = (same.sum(axis=1) >= AGREE) & (same.argmax(axis=1) == place[a])
            wanted[a[good]] = wanted[b[good]] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[wanted]), pa.array(table.column("node").to_numpy()[wanted])], ["group", "node"]
        )


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """Which of ``sets`` are similar enough, from exact sizes of all intersections."""
    sizes = np.array([len(s) for s in sets])
    _, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = times > 1
    column = np.cumsum(shared) - 1
    use = shared[number]
    owner, number = owner[use], column[number[use]]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        lo, hi = np.searchsorted(number, (start, start + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[lo:hi], number[lo:hi] - start] = 1
        common += part @ part.T
    return 100 * common >= SIMILARITY * (sizes[:, None] + sizes[None, :] - common)


@returns_memory
def _confirmed(batches):
    """A spanning forest of the links in each group of texts."""

    def rows():
        for batch in batches:
            yield from zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2))

    out, hashes = [], _Hashes()
    for _, members in groupby(rows(), key=lambda r: r[0]):
        nodes, sets = [], []
        for _, node, text in members:
            nodes.append(node)
            sets.append(shingles(text.as_py(), hashes))
        if len(nodes) < 2:
            continue
        links, waiting = linked(sets), np.ones(len(nodes), bool)
        for root in range(len(nodes)):
            edge = [root] if waiting[root] else []
            waiting[root] = False
            while edge:
                at = edge.pop()
                near = np.flatnonzero(links[at] & waiting)
                waiting[near] = False
                edge += near.tolist()
                out += [(nodes[at], nodes[i]) for i in near]
        if len(out) > 10_000:
            yield _edges(out)
            out = []
    yield _edges(out)


def _edges(pairs) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])


def posting_lists(postings: DataFrame) -> DataFrame:
    """``postings`` whose ``key`` occurs more than once, with that number in ``members``.

    Keys are counted apart and joined back, so that the rows of a frequent one need not meet in one task.
    """
    sizes = postings.groupBy("key").agg(F.count("*").alias("members")).where("members > 1").checkpoint()
    return postings.join(sizes, "key")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of five-word shingles have a similarity of 0.75 or more;
    a component is all that links connect, named by its smallest id, whose document is kept.
    Texts without words, null ones included, link with nothing. Rows without an id stay for
    themselves and are kept. Repeated ids are one document that has several texts.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    summary = F.arrow_udf(_summarise, "n_shingles long, print binary, signature binary")
    rows = texts.select("doc_id", summary("text").alias("s")).select("doc_id", "s.*").checkpoint()
    known = rows.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())

    # equal sets need no comparison: the smallest id stands for them
    nodes = known.groupBy("print").agg(
        F.min("doc_id").alias("node"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")
    )
    nodes = nodes.checkpoint()
    named = known.join(nodes.select("print", "node"), "print").select("doc_id", "node").checkpoint()
    ids = named.groupBy("doc_id").agg(F.min("node").alias("node"), F.max("node").alias("last"))
    # only an id with several texts ties sets together; copies take no part in the search below
    several = ids.where("node < last").select("doc_id", F.col("node").alias("b"))
    tied = named.join(several, "doc_id").select(F.col("node").alias("a"), "b")

    post = F.arrow_udf(_post, "array<bigint>")
    postings = nodes.select("node", "print", F.explode(post("signature")).alias("key"))
    lists = posting_lists(postings)
    # a long list is cut into blocks, and every pair of blocks is a group
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("print"), blocks).cast("int")
    grouped = (
        lists.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group"),
            F.shiftright("key", 32).cast("int").alias("place"), "print", "own", "other",
        )
    )
    candidates = (
        grouped.join(nodes, "print")
        .select("group", "place", "own", "other", "node", "n_shingles", "signature")
        .repartition("group").sortWithinPartitions("group")
        .mapInArrow(_agreeing, "group long, node long").checkpoint()
    )
    # a row that is stored many times is compared once
    compared = texts.join(candidates.select(F.col("node").alias("doc_id")).distinct(), "doc_id")
    compared = compared.groupBy("doc_id", F.xxhash64("text").alias("copy")).agg(F.first("text").alias("text"))
    links = (
        candidates.join(compared, F.col("node") == F.col("doc_id"))
        .select("group", "node", "text")
        .repartition("group").sortWithinPartitions("group")
        .mapInArrow(_confirmed, "a long, b long")
    )
    components = connected_components(links.union(tied))
    found = ids.join(components, "node", "left").select("doc_id", F.coalesce("component", "node").alias("component"))
    own_name = F.coalesce("component", "doc_id")
    return rows.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", own_name.alias("component_id"),
        F.coalesce(F.col("doc_id") == own_name, F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, rows without an id all kept.

    The row of the smallest id stays. Texts that share an id are compared like those of different ids.
    """
    named = docs.where(F.col("doc_id").isNotNull()).select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("key")
    )
    groups = near_duplicates(named.select(F.col("key").alias("doc_id"), "row.text"))
    groups = groups.select(F.col("doc_id").alias("key"), "component_id").distinct()
    least = F.min(F.struct("doc_id", "key")).alias("least")
    kept = named.select("doc_id", "key").join(groups, "key").groupBy("component_id").agg(least).select("least.*")
    first = F.row_number().over(Window.partitionBy("doc_id", "key").orderBy("key"))
    one = named.join(kept, ["doc_id", "key"], "left_semi").withColumn("copy", first).where("copy = 1").select("row.*")
    return one.union(docs.where(F.col("doc_id").isNull()))
