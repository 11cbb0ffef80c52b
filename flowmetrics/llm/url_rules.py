"""Allow and block rules on URLs, matched by a sort-merge range join.

Written backwards, ``www.example.org`` is ``org.example.www.``, so a host and all its subdomains
are one interval of sorted keys. Pages and rules are sorted together by that key; one sweep keeps
the rules whose interval is open on a stack, each nested in the one below, and a page looks only
at that stack. Pages are dealt out by key ranges of about equal size, a frequent host over
several, and a rule goes to every range that its interval touches.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_AFTER = "\U0010ffff"  # sorts after every continuation of a key


def host_of(url: Column) -> Column:
    """Host between the first ``://`` and the path, in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path up to the query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels of ``host`` from the top-level domain down, each closed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _borders(keys: DataFrame, ranges: int, per_range: int = 40) -> list[str]:
    """Keys that cut ``keys`` into about equal ranges, from a bounded sample chosen by hash."""
    share = max(1, keys.count() // (ranges * per_range))
    sample = keys.where(F.pmod(F.xxhash64("key", "salt"), F.lit(share)) == 0).select("key")
    found = sorted(r.key for r in sample.collect())
    return [found[len(found) * i // ranges] for i in range(1, ranges)] if found else []


class ActiveRules:
    """Stack of the rules whose host interval is open, each level by path."""

    def __init__(self):
        self._stack: list[tuple[str, dict, list[int]]] = []

    def move_to(self, key: str) -> None:
        while self._stack and not key.startswith(self._stack[-1][0]):
            self._stack.pop()

    def add(self, key: str, path: str, rule: tuple[str, str]) -> None:
        if not self._stack or self._stack[-1][0] != key:
            self._stack.append((key, {}, []))
        _, paths, lengths = self._stack[-1]
        paths[path] = min(rule, paths.get(path, rule))
        if len(path) not in lengths:
            lengths.append(len(path))
            lengths.sort(reverse=True)

    def match(self, path: str) -> tuple[str | None, str | None]:
        """Rule of the longest host and then the longest path that fits."""
        for _, paths, lengths in reversed(self._stack):
            for n in lengths:
                if n <= len(path) and (rule := paths.get(path[:n])):
                    return rule
        return None, None


def _sweep(batches):
    active, at = ActiveRules(), None
    for batch in batches:
        names, found = batch.schema.names, []
        for part, key, is_page, path, rule, action in zip(
            *(batch.column(names.index(n)).to_pylist() for n in ("part", "key", "is_page", "path", "rule", "action"))
        ):
            if part != at:
                active, at = ActiveRules(), part
            active.move_to(key)
            if is_page:
                found.append(active.match(path))
            else:
                active.add(key, path, (rule, action))
                found.append((None, None))
        out = {n: batch.column(i) for i, n in enumerate(names)}
        out["rule"] = pa.array([r for r, _ in found], pa.string())
        out["action"] = pa.array([a for _, a in found], pa.string())
        yield pa.RecordBatch.from_arrays(list(out.values()), names).filter(out["is_page"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", ranges: int | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``action``. A rule fits its host and every subdomain where
    the URL's path starts with its own; the longest host wins, then the longest path. Of rules
    repeated with other actions the first by name counts. Pages that none fits, those without a
    URL among them, have a null rule and the ``default`` verdict. Columns of ``pages`` named
    like the new ones are replaced; repeated pages are judged one by one.
    """
    spark = pages.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    keyed = pages.select(
        host_key(host_of(F.col("url"))).alias("key"), path_of(F.col("url")).alias("path"),
        F.xxhash64(*[F.col(f"`{c}`") for c in own]).alias("salt"), F.struct(*[f"`{c}`" for c in own]).alias("page"),
        host_of(F.col("url")).alias("host"),
    )
    borders = _borders(keyed.select("key", "salt"), ranges)

    def touched(firsts: pa.Array, lasts: pa.Array) -> pa.Array:
        return pa.array(
            [(bisect_left(borders, a), bisect_right(borders, b)) for a, b in zip(firsts.to_pylist(), lasts.to_pylist())],
            pa.struct([("lo", pa.int32()), ("hi", pa.int32())]),
        ) if len(firsts) else pa.array([], pa.struct([("lo", pa.int32()), ("hi", pa.int32())]))

    span = F.arrow_udf(touched, "lo int, hi int")
    sided = keyed.withColumn("in", span("key", "key")).select(
        # a host with more pages than a range holds has several equal borders
        (F.col("in.lo") + F.pmod("salt", F.col("in.hi") - F.col("in.lo") + 1)).cast("int").alias("part"),
        "key", F.lit(True).alias("is_page"), "path", F.lit(None).cast("string").alias("rule"),
        F.lit(None).cast("string").alias("action"), "host", "page",
    )
    rule_key = host_key(F.translate("host", _UPPER, _LOWER))
    spread = (
        rules.where(F.col("host").isNotNull())
        .select(rule_key.alias("key"), F.coalesce("path", F.lit("")).alias("path"), "host", "action")
        .withColumn("in", span("key", F.concat("key", F.lit(_AFTER))))
        .select(
            F.explode(F.sequence("in.lo", "in.hi")).alias("part"), "key", F.lit(False).alias("is_page"), "path",
            F.concat("host", "path").alias("rule"), "action", "host",
            F.lit(None).cast(sided.schema["page"].dataType).alias("page"),
        )
    )
    judged = (
        sided.unionByName(spread)
        .repartition(ranges, "part")
        .sortWithinPartitions("part", "key", "is_page")
    )
    judged = judged.mapInArrow(_sweep, judged.schema)
    return judged.select("page.*", "host", "path", "rule", F.coalesce("action", F.lit(default)).alias("verdict"))
