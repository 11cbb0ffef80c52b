"""Benchmark passages in training documents, found with an FM-index of each shard.

A shard is a bounded run of documents within a task. Only stretches of words that also occur in
the benchmark can hold a passage, so the index covers these and puts one separator for whatever
lies between. All phrases are searched together, and the word spans they occupy are merged.

A large benchmark is searched in slices of a fixed number of words, one written pass over the
documents for each, so that memory does not depend on its size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from flowmetrics.llm.fm_index import FMIndex

SHARD_WORDS = 2_000_000
#: Words of the benchmark that a task holds at a time, at up to 20 bytes each.
SLICE_WORDS = 8_000_000
REMEMBERED = 300_000
_AT_ONCE = 500_000
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    """Words of ``text`` in UTF-8, A-Z in lower case; null has none."""
    return (text or "").encode("utf-8", "replace").translate(_TO_WORDS).split()


def _runs(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each of ``begins`` on, as many as its size, one run after the other."""
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class _Numbers:
    """Numbers of words by their hashes; the words met first, frequent ones among them, are remembered."""

    def __init__(self, known: np.ndarray):
        self._known, self._met = known, {}

    def of(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, 0 where no item has it."""
        found = np.fromiter(map(self._met.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(found < 0)
        if len(new):
            names = [words[i] for i in new.tolist()]
            codes = np.fromiter(map(xxh3_64_intdigest, names), np.uint64, len(names))
            at = np.minimum(np.searchsorted(self._known, codes), len(self._known) - 1)
            found[new] = np.where(self._known[at] == codes, at + 1, 0)
            if (room := REMEMBERED - len(self._met)) > 0:
                self._met.update((w, n) for w, n in zip(names[:room], found[new].tolist()) if len(w) <= 64)
        return found


class Phrases:
    """Windows of benchmark texts, kept as one flat run of word numbers."""

    def __init__(self, items: pa.Array, lengths: np.ndarray, hashes: np.ndarray, window: int):
        known, numbers = np.unique(hashes, return_inverse=True)
        self.items, self.lengths, self.ends = items, lengths, np.cumsum(lengths)
        self.words, self.numbers = (numbers + 1).astype(np.int32), _Numbers(known)
        self.window = window
        self.shortest = min(window, int(lengths[lengths > 0].min(initial=window))) if len(hashes) else 0

    def windows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Bounded groups of windows of one length: the places of their items, and their words."""
        for at in range(0, len(self.words), _AT_ONCE):
            starts = np.arange(at, min(at + _AT_ONCE, len(self.words)))
            owners = np.searchsorted(self.ends, starts, side="right")
            sizes = np.minimum(self.lengths[owners], self.window)
            sizes[starts + sizes > self.ends[owners]] = 0
            for size in np.unique(sizes[sizes > 0]).tolist():
                here = sizes == size
                yield owners[here], self.words[starts[here][:, None] + np.arange(size)]


class Shard:
    """Word numbers of a run of documents, until their total calls for a search."""

    def __init__(self, phrases: Phrases):
        self.phrases = phrases
        self.counts: list[int] = []
        self._parts: list[np.ndarray] = []
        self._places: list[np.ndarray] = []
        self._docs: list[np.ndarray] = []
        self.size = 0

    def add(self, text: str | None) -> None:
        words = words_of(text)
        doc = len(self.counts)
        self.counts.append(len(words))
        if not self.phrases.shortest:
            return
        numbers = self.phrases.numbers.of(words)
        edges = np.flatnonzero(np.diff(np.concatenate(([0], numbers != 0, [0]))))
        begins, ends = edges[::2], edges[1::2]
        long_enough = ends - begins >= self.phrases.shortest
        begins, ends = begins[long_enough], ends[long_enough]
        if not len(begins):
            return
        sizes = ends - begins + 1  # with the separator
        places = _runs(begins, sizes)
        part = numbers[np.minimum(places, len(numbers) - 1)]
        part[np.cumsum(sizes) - 1] = 0
        self._parts.append(part)
        self._places.append(places)
        self._docs.append(np.full(len(part), doc))
        self.size += len(part)

    def hits(self) -> tuple[list[list[tuple[int, int]]], list[set]]:
        """Merged word spans and the items found, for each document added."""
        spans: list[list] = [[] for _ in self.counts]
        items: list[set] = [set() for _ in self.counts]
        if not self._parts:
            return spans, items
        index = FMIndex(np.concatenate(self._parts))
        places, docs = np.concatenate(self._places), np.concatenate(self._docs)
        depth = np.zeros(len(docs) + 1, np.int64)  # by how much more phrases begin than end at each place
        for owners, rows in self.phrases.windows():
            lo, hi = index.search(rows)
            found = np.flatnonzero(hi > lo)
            # equal phrases have one range of suffixes, which is located once
            _, first, phrase = np.unique(lo[found], return_index=True, return_inverse=True)
            lo, times = lo[found][first], (hi - lo)[found][first]
            at = index.locate(_runs(lo, times))
            depth += np.bincount(at, minlength=len(depth)) - np.bincount(at + rows.shape[1], minlength=len(depth))
            order = np.argsort(phrase, kind="stable")
            holders, sizes = owners[found][order], np.bincount(phrase, minlength=len(first))
            pairs = np.unique(np.repeat(np.arange(len(first)), times) * len(items) + docs[at])
            which, doc = pairs // len(items), pairs % len(items)
            item = holders[_runs((np.cumsum(sizes) - sizes)[which], sizes[which])]
            met = np.unique(np.repeat(doc, sizes[which]) * len(self.phrases.items) + item)
            names = self.phrases.items.take(pa.array(met % len(self.phrases.items))).to_pylist()
            for d, name in zip((met // len(self.phrases.items)).tolist(), names):
                items[d].add(name)
        edges = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(depth) > 0, [0]))))
        # separators keep the spans of different stretches apart
        for begin, end in edges.reshape(-1, 2).tolist():
            spans[docs[begin]].append((int(places[begin]), int(places[begin]) + end - begin))
        return spans, items


_HIT = "struct<start:long,end:long>"
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def _hits(phrases, shard_words: int):
    """Function from whole texts to their word counts, merged spans and items."""
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string()))])

    def run(texts: pa.Array) -> pa.Array:
        out, shard = [], Shard(phrases.value)

        def search(shard: Shard) -> None:
            for n, spans, items in zip(shard.counts, *shard.hits()):
                out.append({"n_words": n, "spans": [{"start": a, "end": b} for a, b in spans], "items": sorted(items)})

        for text in texts:
            shard.add(text.as_py())
            if shard.size >= shard_words:
                search(shard)
                shard = Shard(phrases.value)
        search(shard)
        return pa.array(out, kind)

    found = F.arrow_udf(run, f"n_words long, spans array<{_HIT}>, items array<string>")
    return found.asNondeterministic()  # else a filter on the result would have every text searched twice


def _hashed(window: int, part_words: int):
    """Rows of (item_id, text) to word hashes, long texts in parts that share ``window`` - 1 words."""

    def run(batches):
        for batch in batches:
            for item, text in zip(*map(pa.Array.to_pylist, batch.columns)):
                words = words_of(text)
                hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)
                for at in range(0, max(1, len(words) - window + 1), part_words) if words else ():
                    part = hashes[at : at + part_words + window - 1]
                    yield pa.RecordBatch.from_pydict({"item_id": [item], "words": pa.array([part], pa.list_(pa.int64()))})

    return run


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slice_words: int = SLICE_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """``docs`` with ``n_words``, ``benchmark_spans`` and ``benchmark_items``.

    A phrase is any ``window`` consecutive words of an item of ``benchmark`` (item_id, text), or a
    shorter item as a whole. Spans are the merged places, in words, of all phrases in a document;
    items, as sorted strings, are those with a phrase there. Items without words or id are
    ignored; null and empty documents have no words. Existing columns of these names are replaced.

    A benchmark of over ``slice_words`` words is searched in slices of about that size. Each but
    the first has a pass of its own, of which only the texts with hits are stored, by their hash.
    """
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()) \
        .select(F.col("item_id").cast("string").alias("item_id"), "text").distinct() \
        .mapInArrow(_hashed(window, max(1, slice_words // 8)), "item_id string, words array<long>").checkpoint()
    slices = max(1, -(-(items.agg(F.sum(F.size("words"))).first()[0] or 0) // slice_words))

    def searched(rows: DataFrame, i: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(slices)) == i).toArrow().combine_chunks()
        lists = part["words"].combine_chunks()
        hashes = lists.flatten().to_numpy().view(np.uint64)
        phrases = Phrases(part["item_id"].combine_chunks(), lists.value_lengths().to_numpy().astype(np.int64), hashes, window)
        shared = docs.sparkSession.sparkContext.broadcast(phrases)
        return rows.withColumn("hit", _hits(shared, shard_words)("row.text"))

    new = ("n_words", "benchmark_spans", "benchmark_items")
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns if c.lower() not in new]).alias("row"))
    spans, names = F.col("hit.spans"), F.col("hit.items")
    key = F.sha2("row.text", 256).alias("key")
    others = [
        searched(rows, i).where(F.size("hit.spans") > 0).select(key, "hit.spans", "hit.items")
        .dropDuplicates(["key"]).checkpoint()
        for i in range(1, slices)
    ]
    found = searched(rows, 0)
    if others:
        more = others[0]
        for other in others[1:]:
            more = more.union(other)
        more = more.groupBy("key").agg(
            F.flatten(F.collect_list("spans")).alias("more_spans"), F.flatten(F.collect_list("items")).alias("more_items"))
        found = found.withColumn("key", key).join(more, "key", "left")
        spans = F.when(F.col("key").isNull() | F.col("more_spans").isNull(), spans) \
            .otherwise(merge_spans(F.concat(spans, "more_spans")))
        names = F.when(F.col("more_items").isNull(), names) \
            .otherwise(F.array_sort(F.array_distinct(F.concat(names, "more_items"))))
    return found.select("row.*", F.col("hit.n_words").alias(new[0]), spans.alias(new[1]), names.alias(new[2]))


def merge_spans(spans: Column) -> Column:
    """Spans in order, with those that touch or overlap joined; null stays null."""

    def merge(rows: pa.Array) -> pa.Array:
        out = []
        for row in rows.to_pylist():
            joined: list[dict] = []
            for span in sorted(row or (), key=lambda s: s["start"]):
                if joined and span["start"] <= joined[-1]["end"]:
                    joined[-1]["end"] = max(joined[-1]["end"], span["end"])
                else:
                    joined.append(span)
            out.append(None if row is None else joined)
        return pa.array(out, pa.list_(_SPAN))

    return F.arrow_udf(merge, f"array<{_HIT}>")(spans)


def _without(text: str, spans: list[dict]) -> str:
    """``text`` without the words of sorted ``spans`` and what stands between them."""
    kept, at, left = [], 0, iter(spans)
    span = next(left)
    for i, word in enumerate(_WORD.finditer(text)):
        if i == span["start"]:
            kept.append(text[at : word.start()])
        if i == span["end"] - 1:
            at, span = word.end(), next(left, None)
            if span is None:
                break
    return "".join(kept) + text[at:]


def cut_words(text: Column, spans: Column) -> Column:
    """Whole texts without the words of ``spans`` and what stands between them."""

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([t and _without(t, s) for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    hit = F.size(spans) > 0
    return F.when(hit, F.arrow_udf(cut, "string")(F.when(hit, text), spans)).otherwise(text)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages and whose passages these are."""
    found = find_benchmark(docs, benchmark)
    hit = F.aggregate("benchmark_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("benchmark_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark_items", ","), 256).alias("items_sha256"),
        (F.size("benchmark_spans") > 0).alias("contaminated"),
    )
