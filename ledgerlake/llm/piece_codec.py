"""SentencePiece BPE encoding and decoding by a table of last tokens.

The BPE encoding of every prefix of a text ends in exactly one token: the piece
that ends there and that merges would keep apart from the last token of what
lies before it. An Aho-Corasick automaton finds all pieces ending at each
position, a test on pairs of neighbouring pieces picks the one that holds, and
walking the table backwards from the end gives the ids. This takes time linear
in the text, however long a run without spaces is.

Nulls and empty texts encode to no piece (only the end id where one is asked
for) and decode to an empty text.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
# Entries that a worker keeps of segments and of tested pairs before it starts afresh.
CACHED_SEGMENTS = 500_000
CACHED_PAIRS = 1_000_000

codecs.register_error("replace_each_byte", lambda e: ("�", e.start + 1))


class _Cache(dict):
    """A bounded dict that computes what it lacks."""

    def __init__(self, compute, limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class PieceCodec:
    """Encodes and decodes with the pieces and scores of one BPE model with byte fallback."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        self.normalize = library.normalize
        self.end_id = library.eos_id()
        size = library.get_piece_size()
        special = [library.is_control(i) or library.is_byte(i) or library.is_unknown(i) for i in range(size)]
        self.pieces = [library.id_to_piece(i) for i in range(size)]
        self.control = {i for i in range(size) if library.is_control(i)}
        self.scores = {self.pieces[i]: library.get_score(i) for i in range(size) if not special[i]}
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(size) if library.is_byte(i)}
        if len(self.byte_ids) != 256:
            raise ValueError("the model needs byte fallback pieces")
        if special[0] is False or size > 1 << 20:
            raise ValueError("the model needs a special piece of id 0 and at most 2**20 pieces")
        self.raw = [
            bytes([int(piece[3:5], 16)]) if library.is_byte(i)
            else b"" if library.is_control(i)
            else " ⁇ ".encode() if library.is_unknown(i)
            else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(self.pieces)
        ]
        self.neighbours = {piece[k : k + 2] for piece in self.scores for k in range(len(piece) - 1)}
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            if not special[i] and self._merge(piece) == [piece]:
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        # Pieces hold the space mark only at their start, so no merge crosses from other characters to a mark.
        joined = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.scores)
        self.segments = re.compile("(?s).+" if joined else f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self.apart = _Cache(self._stay_apart, CACHED_PAIRS)
        self.known = _Cache(lambda s: array("i", self.encode_segment(s)).tobytes(), CACHED_SEGMENTS)

    def _merge(self, text: str) -> list[str]:
        """Plain merging, best score first and leftmost among equals; used on single pieces and pairs only."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, pair: int) -> bool:
        """Whether merging the two pieces' text gives back just these pieces."""
        left, right = self.pieces[pair >> 20], self.pieces[pair & 0xFFFFF]
        if left[-1] + right[0] not in self.neighbours:
            return True
        return left + right not in self.scores and self._merge(left + right) == [left, right]

    def encode_segment(self, segment: str) -> list[int]:
        # The last token of each prefix by its last character; zero, also in the spare place for the start, is none.
        last = [0] * (len(segment) + 1)
        apart = self.apart
        for end, (token, size) in self.automaton.iter(segment):
            if not last[end]:
                before = last[end - size]
                # Nothing merges with a character outside the vocabulary, so any piece may follow it.
                if not before or apart[before << 20 | token]:
                    last[end] = token
        ids, at = [], len(segment) - 1
        while at >= 0:
            if last[at]:
                ids.append(last[at])
                at -= len(self.pieces[last[at]])
            else:
                ids += [self.byte_ids[b] for b in reversed(segment[at].encode())]
                at -= 1
        return ids[::-1]

    def encode(self, text: str | None, end: bool = False) -> bytes:
        """The ids of a text as 32-bit integers."""
        ids = b"".join(map(self.known.__getitem__, self.segments(self.normalize(text or ""))))
        return ids + np.int32(self.end_id).tobytes() if end else ids

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; control ids give nothing but end a run of byte pieces."""
        runs = [ids]
        if not self.control.isdisjoint(ids):
            runs = [list(run) for control, run in groupby(ids, self.control.__contains__) if not control]
        text = "".join(b"".join(map(self.raw.__getitem__, run)).decode("utf-8", "replace_each_byte") for run in runs)
        return text[1:] if runs and runs[0] and self.pieces[runs[0][0]].startswith(SPACE) else text


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _id_lists(rows: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *(len(row) // 4 for row in rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))


def encode(text: Column, model: bytes, end: bool = False) -> Column:
    """The piece ids of each text as an array; ``model`` holds the bytes of the model file."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _id_lists([codec(model).encode(text.as_py(), end) for text in batch])

    return ids(text)


def encode_and_decode(text: Column, model: bytes, end: bool = False) -> Column:
    """A struct of each text's piece ids and the text that these decode to, in one pass."""

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids = [codec(model).encode(text.as_py(), end) for text in batch]
            texts = [codec(model).decode(array("i", row)) for row in ids]
            yield pa.StructArray.from_arrays([_id_lists(ids), pa.array(texts, pa.string())], ["ids", "text"])

    return both(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of each array of piece ids; null arrays give an empty text."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([codec(model).decode(row.as_py() or []) for row in batch], pa.string())

    return text(ids)
