"""Documents in shards of equal size, cut at sampled splitters.

Every document has a key: a hash of its text, then of its id. Shards are ranges of keys, so each is a
fair mixture of the table and copies of a text lie together. The ranges are found from a sample in
which a document's chance is its size: its quantiles cut the keys into ranges of about equal
bytes, whose true bytes are then summed. A range that holds the border of a shard and is too large to put
that border at one of its ends is sampled and cut again. Borders fall between different
texts, unless the copies of one text alone are too large.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLE = 4096
CUTS = 256
_COPY_BITS = 24


def size_of(text: Column) -> Column:
    """Bytes of a text in UTF-8, and one for the document itself."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_key(doc_id: Column, text: Column) -> Column:
    """64 bits, of which the upper 40 depend on the text only and the others on the id."""
    of_text = F.shiftleft(F.shiftright(F.xxhash64(text), _COPY_BITS), _COPY_BITS)
    return of_text.bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit((1 << _COPY_BITS) - 1)))


def _range_of(borders: list[int]) -> Column:
    """Number of the range, from 0, that holds ``key``; a border is the first key of its range."""
    held = np.asarray(borders, np.int64)

    def find(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(held, keys.to_numpy(zero_copy_only=False), side="right"), pa.int32())

    return F.arrow_udf(find, "int")("key")


def _sampled_cuts(keys: DataFrame, borders: list[int], sizes: dict[int, int], crowded: list[int], turn: int) -> set[int]:
    """New borders inside the ranges ``crowded``: quantiles of about ``SAMPLE`` keys from each, drawn by size."""
    rates = F.create_map(*[F.lit(x) for r in crowded for x in (r, SAMPLE / sizes[r])])
    chance = F.pmod(F.xxhash64("key", F.lit(turn)), F.lit(1 << 53)) / float(1 << 53)
    drawn = keys.withColumn("range", _range_of(borders)).where(F.col("range").isin(crowded)) \
        .where(chance < F.col("size") * F.element_at(rates, F.col("range"))).select("range", "key").distinct()
    found: dict[int, list[int]] = {}
    for row in drawn.collect():
        found.setdefault(row.range, []).append(row.key)
    cuts: set[int] = set()
    for number, sample in found.items():
        sample.sort()
        chosen = {sample[len(sample) * i // CUTS] for i in range(CUTS)}
        start = borders[number - 1] if number else None
        between_texts = {k >> _COPY_BITS << _COPY_BITS for k in chosen} | {(k >> _COPY_BITS) + 1 << _COPY_BITS for k in chosen}
        end = borders[number] if number < len(borders) else 1 << 63
        inside = {k for k in between_texts if (start is None or k > start) and k < min(end, (1 << 63) - 1)}
        cuts |= inside or {k for k in chosen if start is None or k > start}
    return cuts


def shard_borders(keys: DataFrame, shards: int, slack: float = 0.001) -> list[int]:
    """First keys of all shards but the first, from ``keys`` (key, size).

    A shard's bytes differ from an equal share by at most ``slack`` of it at either end, or by documents
    that share one key.
    """
    borders: list[int] = []
    turn = 0
    while True:
        rows = keys.groupBy(_range_of(borders).alias("range")).agg(F.sum("size").alias("size")).collect()
        sizes = {r.range: r.size for r in rows}
        ends = np.cumsum([sizes.get(i, 0) for i in range(len(borders) + 1)]).tolist()
        total = ends[-1]
        wanted = [total * i / shards for i in range(1, shards)]
        most = slack * total / shards
        holding = {bisect_left(ends, w) for w in wanted}
        crowded = sorted(i for i in holding if sizes.get(i, 0) > most)
        more = _sampled_cuts(keys, borders, sizes, crowded, turn) - set(borders) if crowded else set()
        if not more:
            break
        borders, turn = sorted({*borders, *more}), turn + 1
    if not borders:
        return []
    return [borders[min(range(len(borders)), key=lambda i: abs(ends[i] - w))] for w in wanted]


def write_shards(docs: DataFrame, folder: str, shards: int = 8) -> DataFrame:
    """Write ``docs`` (doc_id, text and any others) below ``folder``, a subfolder for each shard, and read them back.

    ``shard`` counts from 0 and ``slot``, the place in its shard, from 0 without gaps; columns of these
    names are replaced. Null and empty texts weigh one byte. Rows that are equal in id and text stay
    in one shard. A table with fewer documents than shards leaves some empty.
    """
    spark = docs.sparkSession
    own = [f"`{c}`" for c in docs.columns if c.lower() not in ("shard", "slot")]
    key = shard_key(F.col("doc_id"), F.col("text"))
    keys = docs.select(key.alias("key"), size_of(F.col("text")).alias("size")).checkpoint()
    borders = shard_borders(keys, shards)
    shard = sum(((key >= b).cast("int") for b in borders), F.lit(0))
    placed = docs.select(*own, shard.alias("shard"))
    # adaptive execution cuts a shard into files of even size
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)

    schema = T.StructType([f for f in placed.schema if f.name != "shard"]).add("shard", T.IntegerType())
    stored = spark.read.schema(schema).parquet(folder).select("*", "_metadata.file_name", "_metadata.row_index")
    files = stored.groupBy("shard", "file_name").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("shard", "file_name", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    # one small row for each file written, next to the texts
    return stored.join(F.broadcast(starts), ["shard", "file_name"]).select(*own, "shard", (F.col("start") + F.col("row_index")).alias("slot"))
