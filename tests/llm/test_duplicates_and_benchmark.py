import gc
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from flowmetrics.llm import near_duplicates as near
from flowmetrics.llm.components import connected_components
from flowmetrics.llm.decontamination import contamination_report, cut_words, find_benchmark, merge_spans
from flowmetrics.llm.fm_index import FMIndex
from flowmetrics.llm.near_duplicates import drop_near_duplicates, near_duplicates, posting_lists
from tests.llm.rows import documents, odd_texts, prose


def test_index_finds_every_occurrence():
    draw = np.random.default_rng(1)
    for n in (0, 1, 2, 60, 400):
        text = draw.integers(0, 4, n)
        index = FMIndex(text)
        for size in (1, 2, 5):
            phrases = draw.integers(1, 6, (30, size))
            for phrase, lo, hi in zip(phrases, *index.search(phrases)):
                want = [i for i in range(n - size + 1) if (text[i : i + size] == phrase).all()]
                assert sorted(index.locate(np.arange(lo, hi)).tolist()) == want


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    """Hit words and items by comparing every window with every place."""
    found, hit, names = words(text), set(), set()
    for item, other in items:
        other = words(other)
        size = min(10, len(other))
        for i in range(len(other) - size + 1 if other else 0):
            for j in range(len(found) - size + 1):
                if found[j : j + size] == other[i : i + size]:
                    hit.update(range(j, j + size))
                    names.add(str(item))
    return len(found), len(hit), sorted(names)


def test_benchmark_passages_equal_a_full_comparison(spark):
    items = [(i, prose(1000 + i, 8 + 5 * i)) for i in range(9)] + [(20, "ka lo"), (21, ""), (22, None), (9, prose(1003, 23))]
    rows = [(i, prose(i, 60)) for i in range(20)]
    for i, (_, text) in enumerate(items[:9]):
        parts = text.split()
        rows.append((30 + i, prose(i, 20) + " " + ", ".join(parts[: 6 + 3 * i]).upper() + " " + prose(i, 9) + " " + text))
    rows += [(50, items[4][1]), (50, items[4][1]), *((i, t) for i, t in odd_texts() if i != 8)]
    docs = documents(spark, rows).selectExpr("*", "'x' as hit0", "1 as n_words")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for options in ({}, {"slice_words": 60, "shard_words": 50}):
        found = find_benchmark(docs, benchmark, **options).collect()
        assert len(found) == len(rows)
        for r in found:
            n, hit, names = expected(r.text, items)
            assert (r.n_words, sum(s.end - s.start for s in r.benchmark_spans), r.benchmark_items) == (n, hit, names)
    for r in contamination_report(docs.where("doc_id >= 30"), benchmark).collect():
        _, hit, names = expected(dict(rows)[r.doc_id], items)
        assert (r.n_hit, r.n_items, r.contaminated) == (hit, len(names), hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
    assert not any(r.benchmark_items for r in find_benchmark(docs, benchmark.limit(0)).collect())


def test_cut_words_removes_the_spans(spark):
    rows = spark.sql(
        "select 'One, two; THREE four. Five' as text, array(named_struct('start', 1L, 'end', 3L)) as s union all select null, array()"
    )
    assert {r[0] for r in rows.select(cut_words(rows.text, rows.s)).collect()} == {"One,  four. Five", None}


def shingle_set(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(5, len(found))
    return {tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set()


def components_by_comparison(rows):
    """Smallest reachable id of every id, from all pairs of texts."""
    sets = [(i, shingle_set(t)) for i, t in rows if i is not None]
    low = {i: i for i, _ in sets}

    def top(i):
        while low[i] != i:
            i = low[i]
        return i

    for a, (i, x) in enumerate(sets):
        for j, y in sets[:a]:
            if x and 100 * len(x & y) >= 75 * len(x | y) and top(i) != top(j):
                low[max(top(i), top(j))] = min(top(i), top(j))
    return {i: top(i) for i in low}


def edited(text, seed, edits):
    parts, draw = text.split(), random.Random(seed)
    for _ in range(edits):
        parts[draw.randrange(len(parts))] = "new" + str(draw.randrange(10**6))
    return " ".join(parts)


def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    base = prose(1, 150)
    rows = [(i, edited(base, i, i % 7)) for i in range(10, 150)]  # a large group, not all of it linked
    rows += [(200 + i, edited(prose(2 + i // 4, 60 + i), i, i % 3)) for i in range(80)]
    rows += [(300 + i, base) for i in range(30)] + [(i, t) for i, t in odd_texts() if i != 8] + [(400, "Same three words"), (401, "same THREE\nwords")]
    docs = documents(spark, rows).selectExpr("*", "1 as node").repartition(5)
    want = components_by_comparison(rows)
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows) and len(set(want.values())) > 20
    for r in found:
        assert r.component_id == want.get(r.doc_id) and r.kept == (r.doc_id == r.component_id or r.doc_id is None)
    sizes = {i: len(shingle_set(t)) for i, t in rows}
    assert all(r.n_shingles == sizes[r.doc_id] for r in found)
    assert near_duplicates(documents(spark, [])).count() == 0


def test_long_lists_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("flowmetrics.llm.near_duplicates.BLOCK", 8)
    base = prose(3, 100)
    rows = [(i, edited(base, i, i % 6)) for i in range(90)]
    want = components_by_comparison(rows)
    assert {r.doc_id: r.component_id for r in near_duplicates(documents(spark, rows)).collect()} == want


def test_a_row_stored_many_times_is_compared_once(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(DataFrame, "mapInArrow", lambda self, *a, f=DataFrame.mapInArrow, **b: sizes.append(self) or f(self, *a, **b))
    text = prose(1, 300)
    docs = documents(spark, [(2, text + " more"), (5, prose(5, 300))]).union(
        spark.range(20_000).select(F.lit(1).cast("long"), F.lit(text)))
    found = near_duplicates(docs).groupBy("doc_id", "component_id").count().collect()
    assert {tuple(r) for r in found} == {(1, 1, 20_000), (2, 1, 1), (5, 5, 1)}
    assert sizes[-1].count() < 100  # the texts that are compared, once for each list


def test_unrelated_texts_of_one_id_are_all_kept(spark):
    a, b, c, d = (prose(600 + i, 80) for i in range(4))
    rows = [(1, a), (1, b), (2, edited(a, 1, 1)), (3, edited(b, 2, 1)), (4, c), (4, c), (5, d), (5, edited(d, 3, 1)), (None, a)]
    left = drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left if r.doc_id != 5) == sorted([(0, a), (1, a), (1, b), (4, c)])
    assert sum(r.doc_id == 5 for r in left) == 1


def test_frequent_keys_are_counted_without_gathering_their_rows(spark):
    lists = posting_lists(spark.range(100).selectExpr("id as node", "if(id < 60, 0, id div 2) as key"))
    assert "Window" not in lists._jdf.queryExecution().executedPlan().toString()
    assert {(r.key, r.members) for r in lists.collect()} == {(0, 60), *((k, 2) for k in range(30, 50))}
    assert lists.count() == 100


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (300, 200)]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    want = {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)} | {200: 200, 300: 200}
    assert {r.node: r.component for r in found} == want and len(found) == len(want)


def test_merged_spans(spark):
    rows = spark.sql("select array(named_struct('start',0L,'end',3L),named_struct('start',2L,'end',5L),named_struct('start',9L,'end',10L)) as s")
    assert [tuple(s) for s in rows.select(merge_spans(rows.s)).first()[0]] == [(0, 5), (9, 10)]


def test_summaries_of_texts_leave_no_words_in_memory():
    texts = pa.array([prose(3, 50), None, prose(4, 50)])
    assert [len(part) for part in near._summarise(iter([texts, texts]))] == [3, 3]
    assert not any(isinstance(o, near._Hashes) for o in gc.get_objects())
