"""Language identification by compression.

A text compresses best with a dictionary of its own language. For every language a raw-content
zstandard dictionary is filled with snippets of labelled documents; a text is compressed with each
in blocks, so that a long text leans on the dictionary throughout and not on its own start, and
the language of the smallest total wins. A narrow margin over the second is a rejection. Case,
digits and punctuation say little about a language and are left out on both sides.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
_KEEP_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def _letters(text: str) -> bytes:
    """Lower-case letters of ``text`` as UTF-8, other runs as one space."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_KEEP_LETTERS).split())


def learn_languages(labelled: DataFrame, snippets: int = 256, snippet_chars: int = 400) -> dict[str, bytes]:
    """Dictionary content by language from ``labelled`` (text, lang), the most frequent first.

    The sample is bounded: per language at most ``snippets`` texts, chosen by hash, and
    ``snippet_chars`` characters of each. Rows without text or language teach nothing.
    """
    sample = (
        labelled.where(F.col("lang").isNotNull() & (F.length(F.trim("text")) > 0))
        .select("lang", F.xxhash64("text").alias("h"), F.substring("text", 1, snippet_chars).alias("s"))
        .groupBy("lang", F.pmod("h", F.lit(snippets)).alias("slot"))
        .agg(F.min_by("s", "h").alias("s"), F.count("*").alias("n"))
        .orderBy("lang", "slot")
        .collect()
    )
    found: dict[str, list[str]] = {}
    rows: Counter[str] = Counter()
    for row in sample:
        found.setdefault(row.lang, []).append(row.s)
        rows[row.lang] += row.n
    return {lang: _letters("\n".join(found[lang])) for lang, _ in rows.most_common()}


class Compressors:
    """One zstandard compressor per language, each primed with that language's dictionary."""

    def __init__(self, content: dict[str, bytes], block: int, level: int):
        import zstandard as zstd

        self.block, self.langs = block, list(content)
        self._squeeze = []
        options = zstd.ZstdCompressionParameters.from_level(
            level, write_checksum=False, write_content_size=False, write_dict_id=False
        )
        for lang in self.langs:
            words = zstd.ZstdCompressionDict(content[lang], dict_type=zstd.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=options)
            self._squeeze.append(zstd.ZstdCompressor(dict_data=words, compression_params=options).compress)

    def sizes(self, text: str) -> list[int]:
        """Compressed bytes of ``text`` for each language."""
        data = _letters(text)
        blocks = [data[i : i + self.block] for i in range(0, len(data), self.block)]
        return [sum(len(squeeze(b)) for b in blocks) for squeeze in self._squeeze]


def language(
    text: Column, content: dict[str, bytes], margin: float = 0.01, block: int = 8192, level: int = 6
) -> Column:
    """Struct of ``lang_pred``, ``score`` and ``accepted`` for each whole text.

    ``score`` is how much smaller the best encoding is than the second, as a share of it; a text is
    accepted from ``margin`` on. A null text, one without a letter, and any text when nothing was
    learned are ``und``, score 0, not accepted. Ties go to the language with more labelled
    texts.
    """
    made: list[Compressors] = []

    def classify(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(Compressors(content, block, level))
        model, out = made[0], []
        for value in texts:
            value = value.as_py()
            if not model.langs or value is None or not any(map(str.isalpha, value)):
                out.append((UNKNOWN, 0.0, False))
                continue
            sizes = model.sizes(value)
            best = min(range(len(sizes)), key=sizes.__getitem__)
            second = min((s for i, s in enumerate(sizes) if i != best), default=2 * sizes[best])
            score = 1 - sizes[best] / max(second, 1)
            out.append((model.langs[best], score, score >= margin))
        names = ("lang_pred", "score", "accepted")
        kinds = (pa.string(), pa.float64(), pa.bool_())
        return pa.StructArray.from_arrays(
            [pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)], list(names)
        )

    found = F.arrow_udf(classify, "lang_pred string, score double, accepted boolean")
    # else a filter on the result would have every text compressed twice
    return found.asNondeterministic()(text)


def identify_language(docs: DataFrame, content: dict[str, bytes], **options) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``; columns of these names are replaced."""
    own = [f"`{c}`" for c in docs.columns if c.lower() not in ("lang_pred", "score", "accepted")]
    found = docs.select(*own, language(F.col("text"), content, **options).alias("_language"))
    return found.select(*own, "_language.*")
