"""Shards: whole tables in them, even sizes, and copies that lie together."""

from __future__ import annotations

from collections import Counter, defaultdict

from flowmetrics.llm.sharding import write_shards
from tests.llm.rows import documents, odd_texts, prose


def sizes(rows) -> Counter:
    found = Counter()
    for r in rows:
        found[r.shard] += len((r.text or "").encode()) + 1
    return found


def check_places(rows):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_even_shards_keep_copies_together(spark, scratch):
    # one text of every seven has copies
    texts = [(i, prose(i % 2500 if i % 7 == 0 else i, 1 + i % 60)) for i in range(5000)]
    rows = write_shards(documents(spark, texts).repartition(6), f"{scratch}/s", 4).collect()
    assert sorted((r.doc_id, r.text) for r in rows) == texts
    check_places(rows)
    found = sizes(rows)
    assert max(found.values()) < 1.005 * min(found.values())
    homes = defaultdict(set)
    for r in rows:
        homes[r.text].add(r.shard)
    assert all(len(h) == 1 for h in homes.values())


def test_copies_that_outweigh_a_shard_are_divided(spark, scratch):
    texts = [(i, "the same text" if i % 2 else prose(i, 3)) for i in range(4000)]
    rows = write_shards(documents(spark, texts), f"{scratch}/s", 5).collect()
    found = sizes(rows)
    assert len(rows) == 4000 and max(found.values()) < 1.01 * min(found.values())


def test_odd_rows_and_an_empty_table(spark, scratch):
    odd = spark.createDataFrame([(i, t, 9, "x") for i, t in odd_texts()], "doc_id long, text string, Shard int, extra string")
    rows = write_shards(odd, f"{scratch}/s", 3)
    assert rows.columns == ["doc_id", "text", "extra", "shard", "slot"]
    assert sorted((str(r.doc_id), str(r.text)) for r in rows.collect()) == sorted((str(i), str(t)) for i, t in odd_texts())
    check_places(rows.collect())
    assert write_shards(documents(spark, []), f"{scratch}/e").collect() == []
