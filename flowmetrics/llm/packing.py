"""Packing of documents into training sequences of a fixed number of tokens.

Each document fills whole windows first; its rest goes by the sum-of-squares rule: of all fill
levels that have room, take the one that leaves the sum of squared counts of partly filled
windows smallest. The counts are one array indexed by level, so placing a document costs one
pass over that array, and few windows stay open. Every task packs its own partition; no shuffle.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from flowmetrics.llm.tokens import Encoder
from flowmetrics.llm.worker_memory import returns_memory

SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_WIDTH = 4  # bytes of an id
_FLUSH = 8_000_000


class LevelArray:
    """Open windows by fill level, with the count of each level."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, dtype=np.int64)
        self.open: dict[int, list] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Level, 0 for a new window, whose windows should take ``size`` more tokens."""
        levels = np.flatnonzero(self.counts[1 : self.window - size + 1]) + 1
        if not len(levels):
            return 0
        # growth of the sum of squares when one window moves up; a full one leaves the array
        growth = 2 * (self.counts[levels + size] - self.counts[levels]) + 2
        growth -= levels + size == self.window
        best = len(levels) - 1 - int(np.argmin(growth[::-1]))
        return int(levels[best]) if growth[best] <= 2 * self.counts[size] + 1 else 0

    def place(self, piece, size: int) -> list | None:
        """Put ``piece`` into a window; return the window's pieces once it is full."""
        level = self.best_level(size)
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.counts[level] -= 1
        pieces.append(piece)
        if level + size == self.window:
            return pieces
        self.open[level + size].append(pieces)
        self.counts[level + size] += 1
        return None

    def rest(self):
        """Pieces of the windows still open, fullest first."""
        for level in sorted(self.open, reverse=True):
            for pieces in self.open[level]:
                yield from pieces


def _cuts(total: int, window: int) -> list[int]:
    """Lengths of sequences for ``total`` tokens: whole windows, then powers of two."""
    rest = total % window
    return [window] * (total // window) + [1 << b for b in range(rest.bit_length())[::-1] if rest >> b & 1]


def _regroup(pieces, window: int):
    """Deal the pieces left at the end of a partition into sequences that need no padding."""
    pieces = list(pieces)
    sizes = iter(_cuts(sum(len(p[2]) for p in pieces) // _WIDTH, window))
    room, out = 0, []
    for doc, start, ids, total in pieces:
        while ids:
            if not room:
                if out:
                    yield out
                room, out = next(sizes), []
            take = min(room, len(ids) // _WIDTH)
            out.append((doc, start, ids[: take * _WIDTH], total))
            start, ids, room = start + take, ids[take * _WIDTH :], room - take
    if out:
        yield out


def pack_documents(
    docs: DataFrame, tokenizer_path: str, window: int = 1024, end_id: int = 0
) -> DataFrame:
    """Pieces of every document with their places in sequences of at most ``window`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of its document before it), ``length``,
    ``ids`` (little-endian uint32), ``doc_tokens`` (with the closing ``end_id``), ``sequence_id``
    and ``offset`` in that sequence. Sequences are full but for a few at the end of each
    partition, whose lengths are powers of two, for which training batches need no padding.
    A null or empty text is just its ``end_id``; repeated rows are packed one by one.
    """
    last = np.asarray([end_id], dtype="<u4").tobytes()
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {SCHEMA}"

    @returns_memory
    def pack(batches):
        # of this task alone: worker processes live on, and later stages need the memory
        model, levels = Encoder(tokenizer_path), LevelArray(window)
        rows: list[tuple] = []
        held = 0
        number = TaskContext.get().partitionId() << 40
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

        def add(pieces):
            nonlocal number, held
            offset = 0
            for doc, start, ids, total in pieces:
                size = len(ids) // _WIDTH
                rows.append((doc, start, size, ids, total, number, offset))
                offset += size
            held += offset * _WIDTH
            number += 1

        def batch():
            nonlocal held
            columns = zip(*rows) if rows else [[]] * len(names)
            kinds = [doc_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            out = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
            rows.clear()
            held = 0
            return out

        doc_type = pa.int64()
        for b in batches:
            doc_type = b.schema.field(0).type
            for doc, text in zip(b.column(0).to_pylist(), b.column(1)):
                ids = model.ids(text.as_py() or "") + last
                total = len(ids) // _WIDTH
                whole = total - total % window
                for start in range(0, whole, window):
                    add([(doc, start, ids[start * _WIDTH : (start + window) * _WIDTH], total)])
                if whole < total:
                    full = levels.place((doc, whole, ids[whole * _WIDTH :], total), total - whole)
                    if full:
                        add(full)
                if held >= _FLUSH:
                    yield batch()
        model.forget()
        for pieces in _regroup(levels.rest(), window):
            add(pieces)
        if rows:
            yield batch()

    return docs.select("doc_id", "text").mapInArrow(pack, schema)
