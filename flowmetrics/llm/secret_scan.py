"""Credentials in whole texts, found through a trigram inverted index.

Every rule is a regular expression. The trigrams that it cannot match without form a Boolean
query; the index lists, for each of those trigrams, the texts that contain it. Intersecting the
lists gives a rule's candidates, and only these are searched with the expression. A rule without a
mandatory trigram searches every text. Everything is built from SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.trigrams import trigram_query

_VALUE = r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
# A private key runs to its END line. Where that is missing, it runs on over header fields, long pieces
# of base64 and lines of nothing else; line ends may be escaped, as in JSON, and lines quoted or indented.
_TO_END = r"(?:[^-]++|-(?!----(?:BEGIN|END)\x20))*+-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
_GAP = r"(?:[\s\"'>,+]|\\[nr])*+"
_LONG = _GAP + r"(?:(?:Proc-Type|DEK-Info):[^\r\n\\]*+|[A-Za-z0-9+/=]{20,}+)"
_END_OF_LINE = r"[\x20\t\"',]*+(?:(?:\\r)?\\n[\x20\t\"',+]*+(?:\r?\n)?|\r?\n)"
_LINE = _END_OF_LINE + r"[\x20\t\"'>]*+[A-Za-z0-9+/=]++(?=[\x20\t]*+(?:[\r\n\\\"']|$))"
_KEY_BODY = f"(?:{_TO_END}|(?:{_LONG}|{_LINE})*+)"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the least length that the given group must have."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"(?i)(password|passwd|secret|token|api_?key)" + _VALUE, 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----" + _KEY_BODY),
)
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _in_blocks(items: Column) -> Column:
    """A long array cut into about as many blocks as each has items."""
    size = F.greatest(F.ceil(F.sqrt(F.size(items))).cast("int"), F.lit(1))
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), size)
    return F.transform(starts, lambda at: F.slice(items, at, size))


def _scan(items: Column, start: Column, move, give, kind: str) -> Column:
    """``give(state, item)`` for every item, where ``move(state, item)`` is the state at the next one; nulls are dropped.

    A fold that collects its results copies them at every item. Here it does so in blocks, each of
    which begins with the state that the others before it lead to.
    """

    def collect(held: Column) -> Column:
        def within(block: Column, i: Column) -> Column:
            begin = F.struct(F.get(held["states"], i).alias("at"), F.array().cast(kind).alias("out"))
            return F.aggregate(block, begin, lambda acc, x: F.struct(
                move(acc["at"], x).alias("at"), F.concat(acc["out"], F.array(give(acc["at"], x))).alias("out")))["out"]

        return F.filter(F.flatten(F.transform(held["blocks"], within)), lambda x: x.isNotNull())

    def states(blocks: Column) -> Column:
        ends = F.aggregate(blocks, F.array(start), lambda acc, block: F.concat(
            acc, F.array(F.aggregate(block, F.element_at(acc, -1), move))))
        return F.struct(blocks.alias("blocks"), ends.alias("states"))

    # a lambda's argument is computed once, however often it is used
    return F.transform(F.transform(F.array(_in_blocks(items)), states), collect)[0]


def find_spans(text: Column, rule: Rule, number: int) -> Column:
    """Leftmost non-overlapping matches of ``rule``, in code points, end exclusive."""
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    # the texts between matches place them: match i starts after gap 0, match 0, ..., gap i
    gaps = F.split(text, rule.pattern, -1)
    pieces = F.transform(F.arrays_zip(gaps.alias("gap"), whole.alias("match"), part.alias("part")), lambda x: F.struct(
        F.length(x["gap"]).alias("gap"), F.coalesce(F.length(x["match"]), F.lit(0)).alias("match"), F.length(x["part"]).alias("part")))

    def after(at: Column, x: Column) -> Column:
        return at + x["gap"] + x["match"]

    def span(at: Column, x: Column) -> Column:
        found = F.struct((at + x["gap"]).alias("start"), F.lit(number).alias("kind"), after(at, x).alias("end"))
        return F.when(x["part"] >= rule.least, found)

    return F.transform(F.array(pieces), lambda p: _scan(p, F.lit(0), after, span, _SPANS))[0]


def trigram_postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Inverted index of ``texts`` (key, text): one row for each of ``trigrams`` and text that has it."""
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("lower"), t))
    return texts.withColumn("lower", F.lower("text")).select("key", F.explode(held).alias("trigram"))


def candidates(texts: DataFrame, queries: dict[int, list]) -> DataFrame:
    """Texts that satisfy trigram queries: ``key`` and ``rules``, the numbers of those queries."""
    terms = [
        (number, c, a, trigram, len(choice), len(clauses))
        for number, clauses in queries.items()
        for c, clause in enumerate(clauses)
        for a, choice in enumerate(clause)
        for trigram in choice
    ]
    wanted = texts.sparkSession.createDataFrame(
        terms, "rule int, clause int, choice int, trigram string, trigrams int, clauses int"
    )
    postings = trigram_postings(texts, sorted({t[3] for t in terms}))
    return (
        postings.join(F.broadcast(wanted), "trigram")  # no larger than the rules themselves
        .groupBy("key", "rule", "clause", "choice", "trigrams", "clauses")
        .agg(F.size(F.collect_set("trigram")).alias("n"))
        .where(F.col("n") == F.col("trigrams"))
        .groupBy("key", "rule", "clauses")
        .agg(F.size(F.collect_set("clause")).alias("n"))
        .where(F.col("n") == F.col("clauses"))
        .groupBy("key")
        .agg(F.collect_set("rule").alias("rules"))
    )


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secret_spans``: start, kind (its number in ``rules``) and end of each match.

    Spans are sorted by start, then kind; null and empty texts have none. Repeated rows stay, and
    an existing column of that name is replaced.
    """
    queries = {n: trigram_query(r.pattern) for n, r in enumerate(rules)}
    indexed = {n: query for n, query in queries.items() if query}
    own = docs.drop("secret_spans")
    # copies of a text differ in their id, so that no key is frequent
    keyed = own.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"), "text")
    searched = keyed.withColumn("rules", F.array().cast("array<int>"))
    if indexed:
        found = candidates(keyed.select("key", "text").where(F.length("text") > 0), indexed)
        searched = keyed.join(found, "key", "left")
    text = F.col("row.text")
    none = F.array().cast(_SPANS)
    spans = [
        F.when(F.array_contains("rules", n) if n in indexed else text.rlike(r.pattern), find_spans(text, r, n)).otherwise(none)
        for n, r in enumerate(rules)
    ]
    return searched.select("row.*", F.array_sort(F.concat(*spans)).alias("secret_spans"))


def spans_text(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ","
    )


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mark``."""
    stretch = "array<struct<start:int,end:int>>"

    def before(at: Column, s: Column) -> Column:
        return F.when(s["start"] >= at, F.struct(at.alias("start"), s["start"].alias("end")))

    def texts(block: Column) -> Column:
        # a place in a text is found by counting from its start, so each block gets its own short text
        start, end = block[0]["start"], F.element_at(block, -1)["end"]
        own = F.array(F.substr(text, start + 1, end - start))
        return F.transform(own, lambda t: F.transform(
            block, lambda s: F.substr(t, s["start"] - start + 1, s["end"] - s["start"])))[0]

    kept = _scan(spans, F.lit(0), lambda at, s: F.greatest(at, s["end"]), before, stretch)
    last = F.struct(F.array_max(spans["end"]).alias("start"), F.length(text).alias("end"))
    masked = F.transform(F.array(F.concat(kept, F.array(last))), lambda all_: F.array_join(
        F.flatten(F.transform(_in_blocks(all_), texts)), mark))[0]
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document, how many secrets of the first three kinds it has and where all kinds are."""
    found = scan_secrets(docs)
    base = F.filter("secret_spans", lambda s: s["kind"] < 3)

    def count(kind: int) -> Column:
        return F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("secret_spans")).alias("spans"),
    )
