"""Small made-up documents for the tests, odd ones among them."""

from __future__ import annotations

import random

SYLLABLES = "ka lo mi ter an sho ve ru pin dal ost ek".split()


def prose(seed: int, words: int) -> str:
    """Made-up words; equal seeds give equal texts."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(words))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null, empty, blank, one-word, repeated and very long texts; a null and a repeated id."""
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, prose(5, 40)), (5, prose(5, 40)), (6, prose(5, 40)),
        (None, "no id here"), (7, "héllo Wörld 日本語 \U0001f600 " * 3), (8, prose(8, 30_000)), (9, "a" * 40_000),
    ]


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")
