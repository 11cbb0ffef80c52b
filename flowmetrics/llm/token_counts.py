"""Token counts of whole texts, huge ones in overlapping chunks.

A huge text is encoded chunk by chunk, each chunk reaching into the next. The two encodings of an
overlap are spliced where the text encoded at once is sure to have a border as well:

* For byte pairs merged by rank, before a token that both encodings have. A run of tokens is the
  encoding of its text if that is true of every two neighbours, and here each two are neighbours in
  one of the encodings. This needs no spaces in the text.
* For other vocabularies, at a word start where neither has a token across it: a single space
  between two non-space characters, which no token crosses.

Where an overlap has no such place, it is widened, in the end to the whole rest of the text, so the
count always equals that of the text encoded at once.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.tokens import Encoder, encoder

_WORD_START = re.compile(r"(?<=\S) (?=\S)")


def _shared_token(lo: int, hi: int, left, right) -> int | None:
    """Start of the last token between ``lo`` and ``hi`` that both encodings have."""

    def tokens(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        # parts of one character all have its place, so they can't be told apart
        apart = np.concatenate(([True], ends[:-1] <= starts[1:], [True]))
        return starts[apart[1:] & apart[:-1] & (starts >= lo) & (ends <= hi)]

    ends = [dict(zip(x[0].tolist(), x[1].tolist())) for x in (left, right)]
    both = np.intersect1d(tokens(*left), tokens(*right), assume_unique=True)
    return next((p for p in reversed(both.tolist()) if ends[0][p] == ends[1][p]), None)


def _word_start(text: str, lo: int, hi: int, left, right) -> int | None:
    """Last word start in ``text[lo:hi]`` that no token of either encoding crosses."""
    places = np.asarray([m.start() for m in _WORD_START.finditer(text, lo, hi)], dtype=np.int64)
    for starts, ends in (left, right):
        # the last token that starts before a place must also end there or before
        before = np.searchsorted(starts, places, side="left")
        reach = np.concatenate(([0], np.maximum.accumulate(ends)))[before]
        places = places[reach <= places]
    return int(places[-1]) if len(places) else None


def count_in_chunks(model: Encoder, text: str, chunk: int, overlap: int) -> int:
    """Number of tokens of ``text``, encoding about ``chunk`` characters at a time."""
    total = counted = 0  # tokens so far, and the code point they reach
    low, end = 0, min(len(text), chunk)
    here = model.spans(text[:end])
    while end < len(text):
        wide, cut = overlap, None
        while cut is None:
            begin = max(low, end - wide)
            if len(here[0]):  # at a token's start, so that repetitive texts are cut alike
                begin = int(here[0][max(0, np.searchsorted(here[0], begin, side="right") - 1)])
            stop = min(len(text), begin + max(chunk, 2 * wide))
            after = tuple(x + begin for x in model.spans(text[begin:stop]))
            # what a chunk was cut from may change the tokens at its very edges
            inner = max(begin, counted) + 1, end - 1
            cut = _shared_token(*inner, here, after) if model.merges else _word_start(text, *inner, here, after)
            if cut is None and begin <= low:
                break
            wide *= 2
        if cut is not None:
            total += int(np.searchsorted(here[0], cut) - np.searchsorted(here[0], counted))
            counted = cut
        low, end, here = begin, stop, after
    return total + len(here[0]) - int(np.searchsorted(here[0], counted))


def token_count(text: Column, tokenizer_path: str, chunk: int = 65_536, overlap: int = 512) -> Column:
    """Tokens of each whole text; texts of over ``chunk`` characters are counted in chunks.

    A null text counts as empty. Added tokens inside a text count as the one token each that the
    library makes of them.
    """

    def count(texts: pa.Array) -> pa.Array:
        model = encoder(tokenizer_path)
        out = []
        for value in texts:
            value = value.as_py() or ""
            parts = [value]
            if len(value) > chunk and model.added:
                parts = [x for x in model.added.split(value) if x]
            out.append(sum(
                count_in_chunks(model, x, chunk, overlap) if len(x) > chunk else len(model.ids(x)) // 4
                for x in parts
            ))
        return pa.array(out, pa.int64())

    return F.arrow_udf(count, "long")(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """``docs`` with its texts' sizes: ``n_bytes`` in UTF-8, ``n_tokens`` and ``over_limit``.

    Columns of these names that ``docs`` already has are replaced. Null texts have no bytes or
    tokens; repeated rows are counted one by one.
    """
    return docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")) \
        .withColumn("n_tokens", token_count(F.col("text"), tokenizer_path)) \
        .withColumn("over_limit", F.col("n_tokens") > limit)
