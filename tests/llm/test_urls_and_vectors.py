import random

from pyspark.sql import functions as F

from flowmetrics.llm.top_scores import scaled, top_scores
from flowmetrics.llm.url_rules import judge_urls

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/a", "block"),
    ("b.example.net", "/", "allow"), ("org", "", "block"), (None, "/", "block"),
]


def expected(url):
    """Straight search through all rules."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        for mark in "?#":
            rest = rest.split(mark, 1)[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
    fits = [
        (len(h), len(p), h + p, a) for h, p, a in RULES
        if h and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_urls_equal_a_search_through_all_rules(spark):
    draw = random.Random(6)
    hosts = ["net", "example.net", "b.example.net", "x.b.Example.net", "badexample.net", "a.org", "org", "com", ""]
    paths = ["", "/", "/en/", "/en/ab?x=/fr/", "/e", "/en/b#://c", "?q"]
    urls = [draw.choice(["http", "https", ""]) + "://" + draw.choice(hosts) + draw.choice(paths) for _ in range(300)]
    # one host holds more than a third of all pages
    urls += ["http://www.hot.net/en/1"] * 200 + [None, "", "no scheme", "a://b://c.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 as rule", "'k' as key")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    rows = judge_urls(pages, rules, ranges=7).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == expected(r.url), r.url
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_top_scores_equal_a_full_search(spark):
    draw = random.Random(7)
    rows = [(i, [draw.gauss(0, 1) for _ in range(5)]) for i in range(300)]
    rows += [(300 + i, [0.5] * 5) for i in range(150)]  # equal vectors tie
    rows += [(500, None), (501, [1.0, None, 0.0, 0.0, 0.0]), (502, [float("nan")] * 5), (503, [float("inf")] * 5), (504, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    vectors = table.select("vec_id", scaled(F.col("embedding"), 64).alias("vector"))
    whole = {r.vec_id: r.vector for r in vectors.collect() if r.vector and len(r.vector) == 5}
    assert len(whole) == 450
    found = {}
    for r in top_scores(vectors.where("vec_id % 20 = 0"), vectors, 20, query_block=8, candidate_block=50).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(found) == {i for i in whole if i % 20 == 0}
    for q, got in found.items():
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:20]
        assert sorted(got) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]


def test_few_or_no_candidates(spark):
    vectors = spark.createDataFrame([(1, [2, 3]), (2, [1, 1]), (3, [0, 9])], "vec_id long, vector array<bigint>")
    rows = top_scores(vectors.where("vec_id = 1"), vectors, 20).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(rows, key=lambda r: r["rank"])] == [(1, 3, 27), (2, 2, 5)]
    assert top_scores(vectors.limit(0), vectors, 5).count() == 0
    assert top_scores(vectors, vectors.limit(0), 5).count() == 0
