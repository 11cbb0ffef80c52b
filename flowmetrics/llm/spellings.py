"""Spelling variants: words one edit away from a far more frequent one.

One inserted, deleted or replaced letter changes a word's letter counts by a squared distance of at
most two, and its length by at most one. Words are therefore put into blocks of equal length, which are
split further by how many letters of each class they have; an edit leads to one of a few blocks nearby.
Two blocks are compared by a matrix product of their letter counts, which gives all squared
distances at once, and the pairs at most two apart are checked letter by letter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLASSES = 5
BLOCK = 2048
_COLUMNS = 64  # letters may share one: that only brings words closer
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(docs: DataFrame, letters: str = r"A-Za-z\x{C0}-\x{FF}", shortest: int = 7) -> DataFrame:
    """Every run of at least ``shortest`` letters in the whole texts of ``docs``: ``doc_id`` and ``word``.

    A-Z become lower case. Null texts have no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{shortest},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", _UPPER, _LOWER))


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, a row each."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    at = codes % _COLUMNS + np.arange(len(codes), dtype=np.int64)[:, None] * _COLUMNS
    return np.bincount(at.ravel(), minlength=len(codes) * _COLUMNS).reshape(len(codes), _COLUMNS).astype(np.float32)


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether rows of code points differ by one replaced letter or, if ``long`` has one more, by that letter."""
    size = short.shape[1]
    differs = short != long[:, :size]
    if long.shape[1] == size:
        return differs.sum(axis=1) == 1
    first = np.where(differs.any(axis=1), differs.argmax(axis=1), size)
    shifted = short != long[:, 1:]
    last = np.where(shifted.any(axis=1), size - 1 - shifted[:, ::-1].argmax(axis=1), -1)
    return last < first


def near_pairs(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs one edit apart between two blocks of code points, the longer words second."""
    a, b = _letter_counts(short), _letter_counts(long)
    distances = a @ (-2 * b.T)
    distances += (a * a).sum(axis=1)[:, None]
    distances += (b * b).sum(axis=1)
    i, j = np.nonzero(distances <= 2)
    good = np.zeros(len(i), bool)
    for k in range(0, len(i), 100_000):
        part = slice(k, k + 100_000)
        good[part] = one_edit_apart(short[i[part]], long[j[part]])
    return i[good], j[good]


def _pack(batches):
    """Sorted words in blocks of one profile, each of at most :data:`BLOCK` words."""
    at, words, times, number = None, [], [], 0

    def block():
        return pa.RecordBatch.from_pylist(
            [{"profile": at, "block": number, "words": words, "times": times}],
            pa.schema([("profile", pa.string()), ("block", pa.int32()), ("words", pa.list_(pa.string())), ("times", pa.list_(pa.int64()))]),
        )

    for batch in batches:
        for profile, word, n in zip(*(c.to_pylist() for c in batch.columns)):
            if words and (profile != at or len(words) == BLOCK):
                yield block()
                number = number + 1 if profile == at else 0
                words, times = [], []
            at = profile
            words.append(word)
            times.append(n)
    if words:
        yield block()


def _profile(word: Column) -> Column:
    """Letters of each class in ``word``, as comma-separated counts."""
    codes = F.transform(F.split(word, ""), lambda c: F.ascii(c) % CLASSES)
    return F.array_join(F.array(*[F.size(F.filter(codes, lambda c: c == i)) for i in range(CLASSES)]), ",")


def _neighbours(profiles: pa.Array) -> pa.Array:
    """Profiles that one edit can lead to: each pair of profiles is listed at one of the two."""
    out = []
    for profile in profiles.to_pylist():
        counts = list(map(int, profile.split(",")))
        near = [profile]
        for i in range(CLASSES):
            counts[i] += 1
            near.append(",".join(map(str, counts)))  # one letter more
            for j in range(i + 1, CLASSES):
                if counts[j]:
                    counts[j] -= 1
                    near.append(",".join(map(str, counts)))  # a letter of a later class replaced
                    counts[j] += 1
            counts[i] -= 1
        out.append(near)
    return pa.array(out, pa.list_(pa.string()))


def _compare(batches):
    """For words of two blocks, how many words of the other are near and the most frequent of them.

    The words of a block are in order of frequency, then by code point, so the best is the first.
    """
    kinds = (pa.string(), pa.int64(), pa.string(), pa.int64())
    found: tuple[list, ...] = ([], [], [], [])

    def out() -> pa.RecordBatch:
        made = pa.RecordBatch.from_arrays(list(map(pa.array, found, kinds)), ["word", "n_near", "form", "form_n"])
        for column in found:
            column.clear()
        return made

    def add(words, own, others, times, other) -> None:
        first = np.full(len(words), len(others))
        np.minimum.at(first, own, other)
        number = np.bincount(own, minlength=len(words))
        for k in np.flatnonzero(number).tolist():
            best = first[k]
            for column, value in zip(found, (words[k], int(number[k]), others[best], times[best])):
                column.append(value)

    for batch in batches:
        for words, times, others, other_times in zip(*batch.columns):
            words, others = words.as_py(), others.as_py()
            i, j = near_pairs(_codes(words), _codes(others))
            if len(i):
                add(words, i, others, other_times.as_py(), j)
                if words != others:
                    add(others, j, words, times.as_py(), i)
            if len(found[0]) > 10_000:
                yield out()
    yield out()


def near_words(counted: DataFrame) -> DataFrame:
    """Words of ``counted`` (word, n) with a word one edit away: ``n_near``, and the most frequent as ``form``, ``form_n``."""
    blocks = (
        counted.select(_profile(F.col("word")).alias("profile"), "word", "n")
        .repartition("profile").sortWithinPartitions("profile", F.desc("n"), "word")
        .mapInArrow(_pack, "profile string, block int, words array<string>, times array<bigint>").checkpoint()
    )
    others = blocks.select(
        F.col("profile").alias("other"), F.col("block").alias("other_block"), F.col("words").alias("others"),
        F.col("times").alias("other_times"),
    )
    spread = blocks.withColumn("other", F.explode(F.arrow_udf(_neighbours, "array<string>")("profile")))
    met = spread.join(others, "other").where((F.col("profile") != F.col("other")) | (F.col("block") <= F.col("other_block")))
    found = met.select("words", "times", "others", "other_times").mapInArrow(
        _compare, "word string, n_near long, form string, form_n long"
    )
    best = F.min(F.struct((-F.col("form_n")).alias("less"), F.col("form").alias("form")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", "b.form", (-F.col("b.less")).alias("form_n")
    )


def _follow(forms: DataFrame, ratio: int) -> DataFrame:
    """Last word that each of ``forms`` (word, form, form_n) leads to: ``word`` and ``root``."""
    reach = forms.select("word", F.col("form").alias("root")).checkpoint()
    most = forms.agg(F.max("form_n")).first()[0] or 1
    distance = 1
    while ratio**distance <= most:  # every step multiplies the count by the ratio
        ahead = reach.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reach = reach.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
        distance *= 2
    return reach


def group_spellings(words: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of ``words`` (a row for each occurrence) with the usual spelling it may be a variant of.

    Words have at least ``shortest`` code points and ``least`` occurrences ``n``; others and nulls are
    left out. ``n_near`` counts the words one edit away. The most frequent of them, of equals the
    first by code point, is the ``form`` if it occurs at least ``ratio`` times as often, ``form_n``
    times; ``root`` is where following the forms ends, the word itself if it has none.
    """
    counted = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    counted = counted.where(F.col("n") >= least).checkpoint()
    usual = F.col("form_n") >= ratio * F.col("n")
    found = counted.join(near_words(counted), "word", "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("form_n")).alias("form_n"),
    ).checkpoint()
    roots = _follow(found.where("form IS NOT NULL"), ratio)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
