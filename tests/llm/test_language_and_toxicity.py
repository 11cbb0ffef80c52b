import random

from flowmetrics.llm.language import identify_language, learn_languages
from flowmetrics.llm.toxicity import FEATURES, learn_toxicity, measure, score_toxicity
from tests.llm.rows import documents, odd_texts, prose

# Made-up sentences from common words of three languages.
COMMON = {
    "en": "the of and to in that was with for this from they have which would there their about".split(),
    "de": "der die und das nicht mit eine auch werden nach über zwischen können wieder schon keine".split(),
    "fr": "les des que dans une pour qui avec être cette même après toujours encore était nous".split(),
}


def sentences(seed, lang, n):
    draw = random.Random(seed)
    return " ".join(draw.choices(COMMON[lang], k=n))


def test_languages_are_told_apart_on_unseen_texts(spark):
    rows = [(i, sentences(i, lang, 30 + i % 50), lang) for i, lang in enumerate(sorted(COMMON) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    content = learn_languages(docs.where("doc_id < 90"))
    found = identify_language(docs.where("doc_id >= 90"), content).collect()
    assert sum(r.lang == r.lang_pred and r.accepted for r in found) >= 0.97 * len(found)


def test_language_of_odd_texts(spark):
    content = {lang: " ".join(words * 20).encode() for lang, words in COMMON.items()}
    mixed = sentences(1, "de", 300) + " " + sentences(2, "fr", 300)
    docs = documents(spark, [*odd_texts(), (20, "12 34 !!"), (21, mixed)]).selectExpr("*", "'x' as Score")
    found = identify_language(docs, content).collect()
    assert len(found) == len(odd_texts()) + 2
    for row in found:
        assert 0 <= row.score <= 1
        if row.doc_id in (1, 2, 3, 20):
            assert (row.lang_pred, row.accepted) == ("und", False)
        else:
            assert row.lang_pred in COMMON
    nothing = identify_language(documents(spark, odd_texts()), {}).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_learning_without_labelled_rows(spark):
    assert learn_languages(spark.createDataFrame([], "text string, lang string")) == {}
    model = learn_toxicity(spark.createDataFrame([], "text string, label int"))
    assert {r.score for r in score_toxicity(documents(spark, odd_texts()), model).collect()} == {0.0}


def test_toxic_texts_are_found_among_unseen_ones(spark):
    # Made-up insults, so that no list of real ones is needed.
    insults = ["blorgface", "snotwit", "grubhead"]
    draw = random.Random(4)
    rows = []
    for i in range(600):
        words = prose(i, draw.randint(20, 120)).split()
        if i % 4 == 0:
            for _ in range(draw.randint(1, 4)):
                words.insert(draw.randrange(len(words)), draw.choice(insults))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = learn_toxicity(docs.where("doc_id < 400"))
    assert set(insults) <= set(model.lexicon)
    found = score_toxicity(docs.where("doc_id >= 400"), model).collect()
    assert sum(r.predicted == r.label for r in found) >= 0.97 * len(found)
    odd = score_toxicity(documents(spark, odd_texts()).selectExpr("*", "'x' as margin", "1 as words"), model).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= r.score <= 1 and r.margin == "x" for r in odd)


def test_insults_count_next_to_any_mark_and_in_disguise():
    # Made-up insults, as above.
    lexicon = frozenset(["blorgface", "snotwit"])

    def found(text):
        return dict(zip(FEATURES, measure(text, lexicon)))

    for text in ("SNOTWIT!!", "¡snotwit", "“snotwit”", "snotwit…", "@snotwit", "snotwit2", "$snotwit$", "oh_snotwit"):
        assert (found(text)["hits"], found(text)["hidden"]) == (1, 0), text
    for text in ("$notwit", "SN0TW17", "$n0twit!!", "so:5notwit,", "¡bl0rgf@ce!", "you!$notwit!you"):
        assert (found(text)["hits"], found(text)["hidden"]) == (0, 1), text
        assert found(text)["obfuscated"] > 0
    for text in ("great!! 2nd", "xsn0twit", "sn0twits", "50 $ 100!!!"):
        assert found(text)["hits"] == found(text)["hidden"] == 0, text
    both = found("you SNOTWIT!! BLORGFACE!! SNOTWIT!!")
    assert (both["hits"], both["kinds"], both["density"], both["near_you"]) == (3, 2, 0.75, 0.75)


def test_shouted_insults_are_found_by_the_model(spark):
    # Made-up insults; unseen texts join every one of them to exclamation marks.
    draw = random.Random(5)
    rows = []
    for i in range(600):
        words = prose(i, draw.randint(20, 60)).split()
        if i % 4 == 0:
            for _ in range(3):
                words.insert(draw.randrange(len(words)), draw.choice(["snotwit", "grubhead"]) + "!!" * (i >= 400))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    found = score_toxicity(docs.where("doc_id >= 400"), learn_toxicity(docs.where("doc_id < 400"))).collect()
    assert sum(r.predicted == r.label for r in found) >= 0.97 * len(found)
