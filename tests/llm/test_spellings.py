"""Spelling variants compared with every pair of words."""

from __future__ import annotations

import random
from collections import Counter

from flowmetrics.llm.spellings import group_spellings, words_of
from tests.llm.rows import documents, odd_texts


def near(a: str, b: str) -> bool:
    """One edit apart, by trying every edit of the shorter word."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 7 and n >= 2}
    around = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in around.items() if vs}
    form = {w: f for w, f in form.items() if counts[f] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(around[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_equals_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    stems = ["".join(draw.choices("abeé", k=draw.randint(6, 9))) for _ in range(150)]
    chain = ["overture"] * 2400 + ["overtura"] * 240 + ["overtuza"] * 24 + ["ovartuza"] * 2
    words = chain + [w for w in stems for _ in range(draw.choice((1, 2, 3, 40)))] + ["short"] * 9
    got = {r.word: tuple(r)[1:] for r in group_spellings(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == expected(words)
    assert got["ovartuza"][:2] == ("overtuza", "overture")


def test_words_of_odd_texts(spark):
    docs = documents(spark, [*odd_texts(), (20, "Überflüssig ÜBERFLUSS straßenbahn's 日本語 abcdefg1hijklmno")])
    found = words_of(docs)
    assert [r.word for r in found.where("doc_id = 20").collect()] == [
        "Überflüssig", "Überfluss", "straßenbahn", "abcdefg", "hijklmno"]
    assert found.where("doc_id = 9").count() == 1
    assert group_spellings(found.where("doc_id < 0")).collect() == []
