"""Token ids of whole texts from a public tokenizer file.

Byte-level BPE splits a text before every space that a non-space follows, whatever stands
around it, so the pieces between those spaces encode independently. The ids of short pieces are
remembered per worker process, up to :data:`REMEMBERED` of them. New ones go to a rank table made from
the same vocabulary, which is faster on short strings. Added tokens such as an end-of-text mark cut a
text first, as the tokenizer library does itself.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np

REMEMBERED = 250_000
#: Code points of the longest piece that is remembered: longer ones seldom recur, and nothing bounds their size.
SHORT = 24
_IRREGULAR = re.compile(r" \s")
_PIECE_START = re.compile(r" (?=\S)")
#: How byte-level BPE splits a text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """Bytes by the letters that stand for them in a byte-level vocabulary: printable ones by
    themselves, the others in order from U+0100."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _rank_table(spec: dict):
    """Encoder by ranks, if the vocabulary numbers its tokens in the order of their merges."""
    from tiktoken import Encoding

    vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
    made = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
    if made != sorted(made) or (made and made[0] < 256) or spec["pre_tokenizer"].get("use_regex") is False:
        return None
    letters, added = _byte_letters(), {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, t)): i for t, i in vocab.items() if t not in added}
    return Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class _Pieces(dict):
    """Ids of pieces as little-endian uint32 bytes, encoded when first asked for."""

    def __init__(self, encode, lead: str):
        super().__init__()
        self._encode, self._lead = encode, lead

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode(self._lead + piece)
        if len(piece) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


class Encoder:
    """Ids of texts as the library of the file gives them, without begin, end or padding."""

    def __init__(self, path: str):
        self.added = None
        self.merges = False  # whether tokens are byte pairs merged by rank alone
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            self._model = SentencePieceProcessor(model_file=path)
            self._by_piece = False
            self._first, self._next = {}, {}
            return
        from tokenizers import Tokenizer
        from tokenizers.processors import ByteLevel

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = Tokenizer.from_file(path)
        self._model.no_truncation()
        self._model.no_padding()
        spec = json.loads(self._model.to_str())
        self._by_piece = (
            (spec["pre_tokenizer"] or {}).get("type") == "ByteLevel"
            and not spec["pre_tokenizer"].get("add_prefix_space")
            and not spec["normalizer"]
        )
        self.merges = self._by_piece and spec["model"]["type"] == "BPE" and not spec["model"].get("ignore_merges")
        if self._by_piece:
            self._model.post_processor = ByteLevel(trim_offsets=False)  # spaces belong to their tokens' places
        if words := [t["content"] for t in spec["added_tokens"]]:
            self.added = re.compile("(" + "|".join(map(re.escape, words)) + ")")
        ranks = _rank_table(spec) if self._by_piece else None
        new = (lambda piece: array("I", ranks(piece)).tobytes()) if ranks else self._library
        self._first, self._next = _Pieces(new, ""), _Pieces(new, " ")

    def _library(self, text: str) -> bytes:
        if hasattr(self._model, "encode_batch"):
            ids = self._model.encode(text, add_special_tokens=False).ids
        else:
            ids = self._model.encode(text)
        return np.asarray(ids, dtype="<u4").tobytes()

    def ids(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian uint32 bytes."""
        if not self._by_piece:
            return self._library(text)
        if self.added and self.added.search(text):
            parts = self.added.split(text)  # every second one is an added token
            return b"".join((self._library if i % 2 else self._plain)(x) for i, x in enumerate(parts) if x)
        return self._plain(text)

    def forget(self) -> None:
        """Free the remembered pieces; a worker process lives on, and other work needs the memory."""
        self._first.clear()
        self._next.clear()

    def _plain(self, text: str) -> bytes:
        parts = _PIECE_START.split(text) if _IRREGULAR.search(text) else text.split(" ")
        return self._first[parts[0]] + b"".join(map(self._next.__getitem__, parts[1:]))

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Code points at which each token of ``text`` begins and ends."""
        if hasattr(self._model, "encode_batch"):
            spans = self._model.encode(text, add_special_tokens=False).offsets
            spans = np.asarray(spans, dtype=np.int64).reshape(-1, 2)
        else:
            # this library gives places in UTF-8
            found = self._model.encode(text, return_type="proto").pieces
            spans = np.asarray([(p.begin, p.end) for p in found], dtype=np.int64).reshape(-1, 2)
            begins = np.frombuffer(text.encode("utf-8", "replace"), np.uint8) & 0xC0 != 0x80
            spans = np.concatenate(([0], np.cumsum(begins)))[spans]
        return spans[:, 0], spans[:, 1]


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """The encoder of ``path``, loaded once per worker process."""
    return Encoder(path)
