"""Toxicity scores from gradient-boosted trees over a few dense features.

Abusive words are learned as a lexicon: words that labelled toxic documents use far more often
than the others. The features are how densely a text uses the lexicon, also behind obfuscation
(``1d10t``) and close to words that address the reader, with rates of capitals, punctuation
and obfuscated words. An isotonic regression turns the trees' margin into a probability.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("hits", "density", "kinds", "hidden", "near_you", "capitals", "punctuation", "obfuscated", "words")
YOU = frozenset("you your yours u ur du dich dir dein deine tu te toi ton ta tes vous votre tú ti usted ustedes tus".split())
_PLAIN = str.maketrans("013457@$!", "oieastasi")
_MIXED = re.compile(r"[^\W\d_][0-9@$!]+[^\W\d_]")


class _Separators(dict):
    """Translation table that keeps letters and ``others`` and makes a space of the rest."""

    def __init__(self, others: str = ""):
        super().__init__({ord(c): c for c in others})

    def __missing__(self, code: int) -> str:
        char = self[code] = chr(code) if chr(code).isalpha() else " "
        return char


_LETTERS, _DISGUISED = _Separators(), _Separators("0123456789@$!")


def learn_lexicon(labelled: DataFrame, least: int = 5, ratio: float = 8.0, most: int = 500) -> list[str]:
    """Words at least ``ratio`` times as frequent in toxic as in other labelled documents.

    A word counts once a document and must be in ``least`` toxic ones; the ``most`` telling
    words are kept.
    """
    words = labelled.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    sizes = {r.label: r.n for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    share = (sizes.get(0, 0) + 1) / (sizes.get(1, 0) + 1)
    found = (
        words.where(F.length("word") > 2).groupBy("word")
        .agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good"))
        .where(F.col("bad") >= least)
        .withColumn("ratio", F.col("bad") * share / (F.col("good") + 1))
        .where(F.col("ratio") >= ratio).orderBy(F.desc("ratio"), "word").limit(most)
    )
    return [r.word for r in found.collect()]


def hidden_words(run: str, lexicon: frozenset[str], longest: int) -> int:
    """How many words of ``lexicon`` a run of letters and substitutes holds in disguise.

    Like a plain word, a disguised one has no letter right before or after it, so a substitute next
    to it may be part of it (``$tupid``) or not (``1d10t!!``).
    """
    letter = [c.isalpha() for c in run]
    plain = run.translate(_PLAIN)
    found = at = 0
    while at < len(run):
        if not at or not letter[at - 1]:
            for end in range(min(len(run), at + longest), at, -1):
                if (end == len(run) or not letter[end]) and plain[at:end] in lexicon and 0 < sum(letter[at:end]) < end - at:
                    found += 1
                    at = end - 1
                    break
        at += 1
    return found


def measure(text: str, lexicon: frozenset[str]) -> tuple[float, ...]:
    """The :data:`FEATURES` of one whole text."""
    lower = text.lower()
    words = lower.translate(_LETTERS).split()  # as learn_lexicon splits them
    n = len(words) or 1
    at = [i for i, w in enumerate(words) if w in lexicon]
    hidden = near = mixed = 0
    longest = max(map(len, lexicon), default=0)
    for run in lower.translate(_DISGUISED).split():
        if not run.isalpha() and not run.isdecimal():
            disguised = hidden_words(run, lexicon, longest)
            hidden += disguised
            mixed += bool(disguised or _MIXED.search(run))
    for i in at:
        near += any(w in YOU for w in words[max(0, i - 4) : i + 5])
    letters = len(text) or 1
    capitals = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = text.count("!") + text.count("?") + text.count("*")
    return (
        float(len(at)), len(at) / n, float(len({words[i] for i in at})), float(hidden), near / n,
        capitals / letters, marks / letters, mixed / n, float(n),
    )


def features(text: Column, lexicon: list[str]) -> Column:
    """Struct of the :data:`FEATURES` of each text; a null text counts as empty."""
    known = frozenset(lexicon)

    def run(texts: pa.Array) -> pa.Array:
        rows = [measure(t.as_py() or "", known) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in rows], pa.float64()) for i in range(len(FEATURES))], list(FEATURES)
        )

    return F.arrow_udf(run, ", ".join(f"{f} double" for f in FEATURES))(text)


@dataclass
class ToxicityModel:
    """Lexicon, trees and their calibration; without trees every text scores ``base``."""

    lexicon: list[str]
    trees: object = None
    calibration: object = None
    base: float = 0.0


def _margins(measured: DataFrame, trees) -> DataFrame:
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(measured)
    return trees.transform(rows).withColumn("margin", vector_to_array("rawPrediction")[1])


def learn_toxicity(labelled: DataFrame, most: int = 20_000, rounds: int = 20, depth: int = 4) -> ToxicityModel:
    """Fit on ``labelled`` (text, label 0 or 1), at most about ``most`` rows chosen by hash.

    Three quarters of the sample train the trees; the rest calibrates them. Rows without a label are
    ignored. With one label or none there is nothing to tell apart, and its share is the score.
    """
    labelled = labelled.where(F.col("label").isin(0, 1)).select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
    rows = labelled.count()
    draw = F.pmod(F.xxhash64("text", F.lit("draw")), F.lit(1_000_000))
    sample = labelled.where(draw < int(1_000_000 * min(1.0, most / max(rows, 1)))).checkpoint()
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return ToxicityModel([], base=float(share))
    lexicon = learn_lexicon(sample)
    measured = sample.select("label", F.pmod(F.xxhash64("text"), F.lit(4)).alias("part"),
                             features(F.col("text"), lexicon).alias("f")).select("label", "part", "f.*").checkpoint()
    trees = GBTClassifier(labelCol="label", maxIter=rounds, maxDepth=depth, seed=7, stepSize=0.2).fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(measured.where("part > 0")))
    rest = _margins(measured.where("part = 0"), trees)
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="score").fit(
        rest if not rest.isEmpty() else _margins(measured, trees))
    return ToxicityModel(lexicon, trees, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic, and ``predicted`` (from 0.5).

    Null and empty texts are scored like any text without words. Existing columns of these
    names are replaced; repeated rows get equal scores.
    """
    own = [f"`{c}`" for c in docs.columns if c.lower() not in ("score", "predicted")]
    row = docs.select(F.struct(*own).alias("row"))
    if model.trees is None:
        scored = row.withColumn("score", F.lit(model.base))
    else:
        measured = row.select("row", features(F.col("row.text"), model.lexicon).alias("f")).select("row", "f.*")
        scored = model.calibration.transform(_margins(measured, model.trees))
    return scored.select("row.*", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
