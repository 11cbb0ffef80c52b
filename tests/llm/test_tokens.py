import gc
import os
import random
import zlib
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer

from flowmetrics.llm import packing
from flowmetrics.llm.packing import LevelArray, pack_documents
from flowmetrics.llm.token_counts import count_in_chunks, count_tokens
from flowmetrics.llm.tokens import Encoder, encoder, tokenizer_file
from flowmetrics.llm.worker_memory import returns_memory
from tests.llm.rows import documents, odd_texts, prose

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")

# Made up to hold every kind of space, a special token's string and cut-off forms of it.
TRICKY = [
    "", " ", "  ", "a  b", "a \n b", "x\n\ny ", "it's  1 2", "<|endoftext|>", "a  <|endoftext|> b<|endoftext|>",
    " <|endof", "日本 語\u3000x", "\x1c \x85 z", "tab\t tab",
]


def library_ids(text, name="byte_bpe_50k.json"):
    return Tokenizer.from_file(tokenizer_file(name)).encode(text, add_special_tokens=False).ids


def test_remembered_pieces_give_the_library_s_ids():
    model = encoder(tokenizer_file("byte_bpe_50k.json"))
    for text in [*TRICKY, prose(1, 300)]:
        assert np.frombuffer(model.ids(text), "<u4").tolist() == library_ids(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_chunks_count_like_the_whole_text(name):
    model = encoder(tokenizer_file(name))
    for text in [prose(2, 900), "a" * 3000, "x  y" * 500, "日本語" * 500, "ab\n" * 900, "é " * 700]:
        assert count_in_chunks(model, text, 200, 10) == len(model.ids(text)) // 4


def test_texts_without_spaces_are_encoded_less_than_twice(monkeypatch):
    model, draw, sizes = encoder(tokenizer_file("byte_bpe_50k.json")), random.Random(4), []
    spans = model.spans
    monkeypatch.setattr(model, "spans", lambda text: sizes.append(len(text)) or spans(text))
    signs = [chr(c) for c in range(0x4E00, 0x5200)]
    for text in [
        "".join(draw.choices(signs, k=60_000)), "".join(draw.choices("acgt", k=60_000)), "ab" * 30_000, "a" * 60_000,
        "".join(draw.choices("0123456789abcdef", k=60_000)), "".join(draw.choices("ab'sr \n\t!é", k=60_000)), "\n" * 60_000,
    ]:
        sizes.clear()
        assert count_in_chunks(model, text, 4000, 200) == len(library_ids(text))
        assert sum(sizes) < 2 * len(text)


def test_counts_of_odd_documents(spark):
    docs = documents(spark, odd_texts()).selectExpr("*", "'old' as n_tokens", "1 as extra")
    rows = count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    assert len(rows) == len(odd_texts())
    for row in rows:
        n = len(library_ids(row.text or ""))
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (n, len((row.text or "").encode()), n > 512)


def check_packing(rows, texts, window):
    """Every id in one piece, sequences gapless and full but for those of a power of two."""
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length and 0 < r.length <= window
        pieces[r.doc_id, zlib.crc32(b"") if r.doc_id else 0].append((r.start, bytes(r.ids), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for members in sequences.values():
        at = 0
        for offset, length in sorted(members):
            assert offset == at
            at += length
        assert at == window or at & (at - 1) == 0
    found = sorted(b"".join(p for _, p, _ in sorted(group)) for group in pieces.values())
    assert found == sorted(np.asarray([*library_ids(t or ""), 0], "<u4").tobytes() for t in texts)


def test_packing_keeps_every_token_once(spark):
    texts = [None, "", *TRICKY[1:], *(prose(i, 5 + 37 * i % 400) for i in range(60)), prose(99, 3000)]
    docs = documents(spark, list(enumerate(texts))).repartition(3)
    check_packing(pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), window=128).collect(), texts, 128)


def test_packing_of_odd_rows(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    assert pack_documents(documents(spark, []), path).count() == 0
    rows = pack_documents(documents(spark, odd_texts()), path).collect()
    assert sum(r.length for r in rows) == sum(len(library_ids(t or "")) + 1 for _, t in odd_texts())


def test_level_choice_equals_a_search_over_all_levels():
    draw = np.random.default_rng(3)
    levels = LevelArray(16)
    for size in draw.integers(1, 16, 400).tolist():

        def squares(level):
            counts = levels.counts.copy()
            counts[level] -= level > 0
            counts[level + size] += level + size < 16
            return int((counts**2).sum())

        options = [0] + [h for h in range(1, 17 - size) if levels.counts[h]]
        assert squares(levels.best_level(size)) == min(map(squares, options))
        levels.place("piece", size)


def test_remembered_pieces_are_short_and_can_be_freed():
    model = Encoder(tokenizer_file("byte_bpe_50k.json"))
    text = "short " + "unbroken" * 1000 + " end"
    for _ in range(2):
        assert np.frombuffer(model.ids(text), "<u4").tolist() == library_ids(text)
        assert {*model._first, *model._next} == {"short", "end"}
        model.forget()
        assert not model._first and not model._next


def test_a_packing_task_leaves_no_encoder_in_its_process(monkeypatch):
    docs = Mock(schema=StructType().add("doc_id", LongType()))
    pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    pack = docs.select().mapInArrow.call_args.args[0]
    monkeypatch.setattr(packing, "TaskContext", Mock(**{"get.return_value.partitionId.return_value": 0}))
    encoder.cache_clear()
    gc.collect()
    before = sum(isinstance(o, Encoder) for o in gc.get_objects())
    rows = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["some words", None]})
    assert sum(b.num_rows for b in pack([rows])) == 2
    assert sum(isinstance(o, Encoder) for o in gc.get_objects()) == before


def test_free_memory_goes_back_after_the_last_batch():
    def resident():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6

    @returns_memory
    def run(batches):
        for batch in batches:
            held = [np.ones(12_000) for _ in range(2000)]  # 190 MB in blocks too small for mappings of their own
            pin.append(np.ones(12_000))  # keeps the blocks below it from being returned by themselves
            yield batch, len(held)

    pin, before = [], resident()
    assert list(run([1])) == [(1, 2000)]
    assert resident() < before + 60
