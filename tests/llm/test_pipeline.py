import os

import pytest

import corpus_pipeline
from tests.llm.rows import prose
from tests.llm.test_language_and_toxicity import sentences

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_remove_what_they_should_and_keep_the_rest(spark, scratch):
    passage = prose(500, 30)
    clean = [(i, sentences(i, lang, 80), lang) for i, lang in enumerate(["en", "de", "fr"] * 15)]
    # The password is made up for the test.
    odd = [
        (100, clean[0][1], "en"), (100, clean[0][1], "en"), (101, None, None), (102, "12 34", "en"),
        (103, sentences(103, "de", 40) + " " + passage + " " + sentences(104, "de", 40), "de"),
        (104, sentences(105, "fr", 60) + " password=abcdefgh123 " + sentences(106, "fr", 20), "fr"),
    ]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in clean + odd], SCHEMA)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, left, scratch).write.parquet(f"{scratch}/{name}")
        left = spark.read.parquet(f"{scratch}/{name}")
        assert left.columns == docs.columns
    texts = {r.doc_id: r.text for r in left.collect()}
    assert left.count() == len(texts) and set(texts) == {*range(45), 103, 104}
    assert all(texts[i] == t for i, t, _ in clean)
    assert passage not in texts[103] and texts[103].startswith(sentences(103, "de", 40))
    assert "abcdefgh123" not in texts[104] and "[SECRET]" in texts[104]
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == set(texts)


def test_stages_take_an_empty_table(spark, scratch):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([], SCHEMA)
    assert [stage(spark, docs, scratch).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5


def test_documents_without_any_label_stay(spark, scratch):
    rows = [(i, sentences(i, "en", 30), None, i) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, other long")
    spark.createDataFrame([(1, sentences(2, "en", 30))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch).checkpoint()
    assert {r.doc_id for r in docs.collect()} == {0, 1, 3, 4}
