"""Exact top-k inner products by distributed histogram selection.

Vectors are packed into blocks, and every block of queries meets every block of candidates. No
pair is stored: each pass scores all pairs again by one matrix product per pair of blocks and
adds up, per query, a histogram of the scores in the bins still in question. The bin that holds
the k-th highest score is refined until it is one score wide. Then only scores at or above that
value leave the blocks, at most k of each, and ties are broken by id.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS = 512
#: Query blocks that meet the same copy of the candidates; a task holds a histogram of 2 MB for each.
COLUMN_BLOCKS = 64
_EXACT = 2**53  # products of doubles are exact integers below this


def scaled(vector, scale: int):
    """Integer components floor(scale * x) of an array column; null where one is null or not finite."""
    xs = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(xs, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable & (F.size(xs) > 0), F.transform(xs, lambda x: F.floor(x * scale)))


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Rows of (id, vector) packed into blocks of about ``rows``, each of one vector length."""

    def pack(batches):
        ids, parts, waiting = {}, {}, {}

        def out(dim):
            i, v = np.concatenate(ids.pop(dim)), np.concatenate(parts.pop(dim))
            waiting.pop(dim)
            limit = int(np.abs(v).astype(np.float64).sum(axis=1).max())
            return pa.RecordBatch.from_arrays(
                [pa.array([dim], pa.int32()), pa.array([i.tobytes()], pa.binary()),
                 pa.array([v.tobytes()], pa.binary()), pa.array([limit], pa.int64()),
                 pa.array([int(np.abs(v).max())], pa.int64())],
                ["dim", f"{name}_ids", f"{name}_rows", f"{name}_sum", f"{name}_max"],
            )

        for batch in batches:
            column = batch.column(1)
            lengths = np.diff(column.offsets.to_numpy())
            all_ids, flat = batch.column(0).to_numpy(), column.flatten().to_numpy()
            ends = np.cumsum(lengths)
            for dim in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == dim)
                matrix = flat[(ends[at] - dim)[:, None] + np.arange(dim)]
                for a in range(0, len(at), rows):
                    ids.setdefault(dim, []).append(all_ids[at[a : a + rows]])
                    parts.setdefault(dim, []).append(matrix[a : a + rows])
                    waiting[dim] = waiting.get(dim, 0) + len(at[a : a + rows])
                    if waiting[dim] >= rows:
                        yield out(dim)
        for dim in list(ids):
            yield out(dim)

    schema = f"dim int, {name}_ids binary, {name}_rows binary, {name}_sum long, {name}_max long"
    return vectors.mapInArrow(pack, schema)


def _numbers(value: bytes) -> np.ndarray:
    return np.frombuffer(value, np.int64)


def _scores(row: dict) -> np.ndarray:
    """Integer inner products of a block of queries with one of candidates; own rows score lowest."""
    q, c = (_numbers(row[f"{n}_rows"]).reshape(-1, row["dim"]) for n in "qc")
    if min(row["q_sum"] * row["c_max"], row["c_sum"] * row["q_max"]) < _EXACT:
        scores = (q.astype(np.float64) @ c.T.astype(np.float64)).astype(np.int64)
    else:
        scores = q @ c.T
    scores[_numbers(row["q_ids"])[:, None] == _numbers(row["c_ids"])[None, :]] = np.iinfo(np.int64).min // 4
    return scores


def _histograms(shift: int):
    """Counts of each query's scores in the :data:`BINS` bins of width 2**shift from its ``lo`` up."""

    def count(batches):
        found = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                bins = (_scores(row) - _numbers(row["lo"])[:, None]) >> shift
                inside = (bins >= 0) & (bins < BINS)
                bins += np.arange(len(bins))[:, None] * BINS
                counts = np.bincount(bins[inside], minlength=len(bins) * BINS)
                if row["block"] in found:
                    found[row["block"]][2] += counts
                else:
                    found[row["block"]] = [row["lo"], row["left"], counts]
                if len(found) > COLUMN_BLOCKS:
                    yield _state({k: found.pop(k) for k in list(found)})
        yield _state(found)

    return count


def _state(found: dict) -> pa.RecordBatch:
    rows = [(k, lo, left, np.asarray(c, np.int64).tobytes()) for k, (lo, left, c) in found.items()]
    kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["block", "lo", "left", "counts"]
    )


def _refine(shift: int):
    """Move each query's ``lo`` to the bin that holds its k-th score; rows come sorted by block."""

    def choose(at, lo, left, counts):
        lo, left = _numbers(lo), _numbers(left)
        from_top = counts.reshape(-1, BINS)[:, ::-1].cumsum(axis=1)
        back = (from_top < left[:, None]).sum(axis=1)  # bins wholly above the k-th score
        enough = back < BINS
        above = np.where(back > 0, from_top[np.arange(len(lo)), np.minimum(back, BINS) - 1], 0)
        lo = np.where(enough, lo + ((BINS - 1 - back) << shift), lo)
        return {at: [lo.tobytes(), np.where(enough, left - above, left).tobytes(), np.zeros(0)]}

    def add(batches):
        at, held = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] != at:
                    if held:
                        yield _state(choose(at, *held))
                    at, held = row["block"], [row["lo"], row["left"], _numbers(row["counts"]).copy()]
                else:
                    held[2] += _numbers(row["counts"])
        if held:
            yield _state(choose(at, *held))

    return add


def _winners(k: int):
    """Of each pair of blocks, at most ``k`` scores per query that reach its k-th highest one."""

    def pick(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                scores, q_ids, c_ids = _scores(row), _numbers(row["q_ids"]), _numbers(row["c_ids"])
                at, col = np.nonzero(scores >= _numbers(row["lo"])[:, None])
                order = np.lexsort((c_ids[col], -scores[at, col], at))
                at, col = at[order], col[order]
                at_most = np.arange(len(at)) - np.searchsorted(at, at) < k
                at, col = at[at_most], col[at_most]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), row["block"])), pa.array(at), pa.array(q_ids[at]),
                     pa.array(c_ids[col]), pa.array(scores[at, col])],
                    ["block", "place", "query_id", "vec_id", "score"],
                )

    return pick


def top_scores(
    queries: DataFrame, candidates: DataFrame, k: int = 20, query_block: int = 512, candidate_block: int = 4096
) -> DataFrame:
    """The ``k`` candidates of highest inner product for every query: query_id, rank, vec_id, score.

    Both sides have ``vec_id`` and ``vector``, an array of integers; rows with a null in either
    take no part. Ties go to the smaller id; a query with fewer candidates gets all. Candidates with
    the query's id are its own row and left out; vectors of other lengths are not comparable. A
    repeated candidate counts as often as it occurs, a repeated query is answered each time.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    sides = {}
    for name, side, rows in (("q", queries, query_block), ("c", candidates, candidate_block)):
        vectors = side.where(usable).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>"))
        sides[name] = _blocks(vectors, rows, name).withColumn("block", F.monotonically_increasing_id()).checkpoint()
    size = {
        n: side.agg(F.count("*").alias("n"), F.max(f"{n}_sum").alias("sum"), F.max(f"{n}_max").alias("max")).first()
        for n, side in sides.items()
    }
    highest = min((size["q"]["sum"] or 0) * (size["c"]["max"] or 0), (size["c"]["sum"] or 0) * (size["q"]["max"] or 0))
    lowest = -highest - 1
    step = BINS.bit_length() - 1
    passes = max(1, -(-(highest - lowest).bit_length() // step))

    # A grid of cells, so that neither side has to be whole anywhere. Candidates are copied once for each
    # column and queries once for each row, so both numbers stay near the square root of the tasks.
    tasks, blocks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")), size["q"]["n"] or 1
    wide = min(blocks, max(isqrt(tasks), -(-blocks // COLUMN_BLOCKS)))
    deep = max(1, tasks // wide)
    cells = sides["c"].drop("block").withColumn("across", F.explode(F.sequence(F.lit(0), F.lit(wide - 1)))) \
        .withColumn("down", F.pmod(F.xxhash64("c_ids"), F.lit(deep)).cast("int"))
    # only the numbers of the blocks meet in one task, never their rows
    rank = ((F.row_number().over(Window.orderBy("block")) - 1) % wide).cast("int")
    numbered = sides["q"].join(sides["q"].select("block", rank.alias("across")), "block")

    def meet(state: DataFrame | None) -> DataFrame:
        rows = numbered.join(state.select("block", "lo", "left"), "block") if state is not None else start
        # candidates stream past the queries of their cell, which are the side that a join keeps in memory
        return cells.join(
            rows.withColumn("down", F.explode(F.sequence(F.lit(0), F.lit(deep - 1)))), ["dim", "across", "down"])

    def fill(value: int):
        def same(ids: pa.Array) -> pa.Array:
            return pa.array([np.full(len(_numbers(x)), value, np.int64).tobytes() for x in ids.to_pylist()], pa.binary())

        return F.arrow_udf(same, "binary")("q_ids")

    start = numbered.withColumn("lo", fill(lowest)).withColumn("left", fill(k))
    state = None
    for shift in range(step * (passes - 1), -1, -step):
        counted = meet(state).mapInArrow(_histograms(shift), "block long, lo binary, left binary, counts binary")
        state = counted.repartition("block").sortWithinPartitions("block").mapInArrow(_refine(shift), counted.schema)
    found = meet(state).mapInArrow(_winners(k), "block long, place long, query_id long, vec_id long, score long")
    best = Window.partitionBy("block", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
