"""Passages of benchmark items inside training documents, found with an FM-index.

Each shard of documents is indexed once: a suffix array of its words gives the
Burrows-Wheeler transform, kept as a wavelet tree that counts words up to any
row, and every eighth text position is sampled. All windows of the benchmark
are then searched backwards at the same time, their rows are followed to
sampled positions, and what they cover is merged into spans. Words that no item
has can be in no passage, so the index holds only runs of words that items have
which are long enough for the shortest window.

The benchmark is a query set of any size: blocks of bounded size are sent to
the tasks one after another. Nulls and texts without words contain nothing,
and items without words are never found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storing import stored
from ledgerlake.llm.words import covered, text_slices

WINDOW = 10
SAMPLED = 8
# Text of benchmark items that tasks hold at a time.
BLOCK_BYTES = 16_000_000
# Text of documents that is indexed at a time.
SHARD_BYTES = 4_000_000
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Lower-cases A-Z and turns whatever separates words into spaces.
PLAIN = bytes(b if WORD.fullmatch(bytes([b])) else 32 for b in bytes(range(256)).lower())
FOUND = pa.struct({
    "n_words": pa.int64(), "starts": pa.list_(pa.int64()), "ends": pa.list_(pa.int64()), "items": pa.list_(pa.string()), "rest": pa.string(),
})
FOUND_TYPE = "struct<n_words: long, starts: array<long>, ends: array<long>, items: array<string>, rest: string>"


def split_plain(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(PLAIN).split()


class Passages:
    """The distinct windows of some items: a row of word numbers each, the last word first, filled up with zeros."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int = WINDOW):
        self.words: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.words.setdefault(word, len(self.words) + 1) for word in split_plain(text)]
            for at in range(max(1, len(words) - size + 1) if words else 0):
                windows.setdefault(tuple(words[at : at + size]), set()).update([] if item is None else [item])
        self.items = list(windows.values())
        self.lengths = np.array([len(window) for window in windows], np.int64)
        self.reversed = np.zeros((len(windows), size), np.int64)
        for row, window in enumerate(windows):
            self.reversed[row, : len(window)] = window[::-1]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by doubling the length that is compared."""
    rank, reach = text.astype(np.int64), 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-reach] = rank[reach:] + 1
        keys = rank * (int(rank.max()) + 2) + after
        order = np.argsort(keys, kind="stable")
        new = np.concatenate([np.zeros(1, np.int64), np.cumsum(np.diff(keys[order]) != 0)])
        rank[order] = new
        reach *= 2
        if new[-1] == len(text) - 1 or reach >= len(text):
            return order


class ShardIndex:
    """FM-index of a text of small numbers."""

    def __init__(self, text: np.ndarray):
        # A last symbol below all others makes every suffix lead to the one before it.
        text = np.append(text + 1, 0)
        order = suffix_array(text)
        last = text[order - 1]
        self.begin = np.searchsorted(text[order], np.arange(int(text.max()) + 2))
        self.levels = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (last >> bit) & 1
            before = np.concatenate([np.zeros(1, np.int32), np.cumsum(ones, dtype=np.int32)])
            self.levels.append((bit, before, len(text) - int(before[-1])))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        kept = order % SAMPLED == 0
        self.sampled, self.sample_rank, self.samples = kept, np.cumsum(kept) - 1, order[kept]

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol ends the rows before the given one."""
        start = np.zeros(len(rows), np.int64)
        for bit, before, zeros in self.levels:
            one = ((symbols >> bit) & 1).astype(bool)
            rows = np.where(one, zeros + before[rows], rows - before[rows])
            start = np.where(one, zeros + before[start], start - before[start])
        return rows - start

    def previous(self, rows: np.ndarray) -> np.ndarray:
        """The row of the suffix that starts one word earlier."""
        at, symbols = rows, np.zeros(len(rows), np.int64)
        for bit, before, zeros in self.levels:
            one = before[at + 1] > before[at]
            symbols |= one.astype(np.int64) << bit
            at = np.where(one, zeros + before[at], at - before[at])
        return self.begin[symbols] + self.rank(symbols, rows)

    def search(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """First row and the row after the last one of the suffixes that start with each window."""
        low = np.zeros(len(passages.lengths), np.int64)
        high = np.full(len(low), len(self.sampled))
        for step in range(passages.reversed.shape[1]):
            symbols = passages.reversed[:, step] + 1
            go = np.flatnonzero((symbols > 1) & (low < high))
            known = symbols[go] < len(self.begin) - 1
            high[go[~known]] = low[go[~known]]
            go = go[known]
            first = self.begin[symbols[go]]
            low[go], high[go] = first + self.rank(symbols[go], low[go]), first + self.rank(symbols[go], high[go])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in these rows."""
        found, steps = np.zeros(len(rows), np.int64), 0
        open_ = np.arange(len(rows))
        while len(open_):
            done = self.sampled[rows]
            found[open_[done]] = self.samples[self.sample_rank[rows[done]]] + steps
            open_, rows = open_[~done], rows[~done]
            rows = self.previous(rows)
            steps += 1
        return found


def search_shard(texts: list[list[bytes]], passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first word and window of every occurrence in a shard."""
    nothing = np.zeros(0, np.int64)
    if not len(passages.lengths):
        return nothing, nothing, nothing
    number = passages.words.get
    # A zero after each document keeps passages from running into the next one.
    words = np.concatenate([np.array([*(number(word, 0) for word in text), 0], np.int64) for text in texts])
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
    gaps = np.flatnonzero(words == 0)
    runs = np.diff(gaps, prepend=-1)
    long = runs > passages.lengths.min()
    keep = np.repeat(long, runs)
    where = np.flatnonzero(keep)
    if not len(where):
        return nothing, nothing, nothing
    index = ShardIndex(words[where])
    low, high = index.search(passages)
    counts = high - low
    window = np.repeat(np.arange(len(low)), counts)
    rows = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts) + low[window]
    at = where[index.locate(rows)]
    doc = np.searchsorted(begins, at, side="right") - 1
    return doc, at - begins[doc], window


def without_spans(text: str | None, starts: np.ndarray, ends: np.ndarray) -> str | None:
    """The text without these spans of words; what stands around them stays as it is."""
    if not text or not len(starts):
        return text
    raw, parts, at = text.encode(), [], 0
    places = [match.span() for match in WORD.finditer(raw.lower())]
    for start, end in zip(starts, ends):
        parts.append(raw[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*parts, raw[at:]]).decode()


def find_passages(text: Column, passages: Passages, earlier: Column, cut: bool = False) -> Column:
    """A struct of the word count, the merged spans of words that windows cover, and the items they are from.

    ``earlier`` holds such structs from other items, or nulls, and is merged in.
    With ``cut``, ``rest`` is the text without the spans.
    """

    def find_in(batch: pa.Array, before: pa.Array) -> pa.Array:
        texts = [split_plain(text.as_py()) for text in batch]
        doc, start, window = search_shard(texts, passages)
        order = np.argsort(doc, kind="stable")
        doc, start, window = doc[order], start[order], window[order]
        bounds = np.searchsorted(doc, np.arange(len(texts) + 1))
        rows = []
        for k, words in enumerate(texts):
            own = slice(bounds[k], bounds[k + 1])
            starts, ends = start[own], start[own] + passages.lengths[window[own]]
            items = set().union(*(passages.items[w] for w in np.unique(window[own])))
            if before[k].is_valid:
                old = before[k].as_py()
                starts, ends = np.append(starts, old["starts"]).astype(int), np.append(ends, old["ends"]).astype(int)
                items |= set(old["items"])
            edges = np.diff(covered(len(words), starts, ends).astype(np.int8), prepend=0, append=0) if len(starts) else np.zeros(0)
            starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
            rest = without_spans(batch[k].as_py(), starts, ends) if cut else None
            rows.append({"n_words": len(words), "starts": starts, "ends": ends, "items": sorted(items), "rest": rest})
        return pa.array(rows, FOUND)

    @F.arrow_udf(FOUND_TYPE)
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch, before in batches:
            yield pa.concat_arrays([pa.array([], FOUND), *(find_in(batch[own], before[own]) for own in text_slices(batch, SHARD_BYTES))])

    return find(text, earlier)


def contaminated(docs: DataFrame, items: DataFrame, size: int = WINDOW, cut: bool = False) -> DataFrame:
    """``docs`` (with ``text``) and a column ``found`` of the passages of ``items`` (``id, text``) in it.

    With ``cut``, ``found.rest`` is the text without them. A column ``found`` of ``docs`` is replaced.
    """
    items = items.select(F.col("id").cast("string"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    docs = docs.withColumn("found", F.lit(None).cast(FOUND_TYPE))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        last = block + 1 == blocks
        passages = Passages([tuple(row) for row in rows], size)
        docs = docs.withColumn("found", find_passages(F.col("text"), passages, F.col("found"), cut and last))
        if not last:
            docs = stored(docs, "contaminated")
    return docs
