"""Passages that repeat between documents, found by doubling the length of repeated windows.

A passage of ``size`` words is repeated only if every half of it is. So half
windows are compared first, and of these only anchors: the ones whose hash is
smallest in some whole window, which are the same wherever the window occurs.
Anchors that occur once are done with. Around the others the text is extended
by the anchor's length on both sides: where an earlier document has all of that,
every window in it is repeated; only anchors in differing surroundings have
their single windows compared. Hot passages cost one row per document, and
minima are combined before each shuffle.

Windows never span documents. Documents with null ids or fewer words than a
window keep all their words; nulls and empty texts have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storing import stored
from ledgerlake.llm.words import covered, span_hashes, split_words, window_hashes, word_hashes

WINDOW = 50


def _sliding(values: np.ndarray, size: int, choose: np.ufunc) -> np.ndarray:
    """The chosen value of each ``size`` neighbours, by doubling the reach."""
    reach = 1
    while 2 * reach <= size:
        values = choose(values[:-reach], values[reach:])
        reach *= 2
    rest = size - reach
    return choose(values[:-rest], values[rest:]) if rest else values


def anchors(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions, the hash of each anchor and of its surroundings, and the least anchor hash of every window."""
    half = size // 2
    hashes = window_hashes(words, half)
    span = size - half + 1
    least = _sliding(hashes, span, np.minimum)
    padded = np.concatenate([np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)])
    at = np.flatnonzero(_sliding(padded, span, np.maximum) == hashes)
    around = span_hashes(words, np.maximum(at - (size - half), 0), np.minimum(at + size, len(words)))
    return at, hashes[at], around, least


def without_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` (``id, text`` and any other columns) with ``n_words, n_removed, kept``.

    A word is removed if a window of ``size`` words that covers it also starts
    in a document with a smaller id; ``kept`` joins the rest by single spaces.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(np.zeros(0, np.int64), np.zeros((0, 2), np.int64))]
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                words = split_words(text.as_py())
                if len(words) >= size:
                    _, anchor, around, _ = anchors(word_hashes(words), size)
                    pairs = np.unique(np.stack([anchor, around], 1).view(np.int64), axis=0)
                    rows.append((np.full(len(pairs), doc), pairs))
            ids, pairs = (np.concatenate(part) for part in zip(*rows))
            yield pa.RecordBatch.from_pydict({"id": ids, "anchor": pairs[:, 0], "around": pairs[:, 1]})

    found = stored(docs.where("id is not null").select("id", "text").mapInArrow(find, "id long, anchor long, around long"), "anchors")
    # The first document of each surrounding, and the anchors that have several of them.
    places = stored(found.groupBy("anchor", "around").agg(F.min("id").alias("first"), F.count("*").alias("n")), "surroundings")
    open_anchors = places.groupBy("anchor").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a < b").select("anchor")
    inside = found.join(places.where("n > 1").select("anchor", "around", "first"), ["anchor", "around"]).where("id > first")
    inside = inside.groupBy("id").agg(F.collect_set("around").alias("inside"))
    split = places.join(open_anchors, "anchor").groupBy(F.col("first").alias("id")).agg(F.collect_set("anchor").alias("split"))
    marks = stored(inside.join(split, "id", "full_outer"), "marks")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(np.zeros(0, np.int64), np.zeros((0, 2), np.int64))]
            for doc, text, split in zip(batch["id"].to_pylist(), batch["text"], batch["split"]):
                words = split_words(text.as_py())
                if len(words) >= size:
                    windows = _windows(words, split, size)[1]
                    windows = np.unique(windows, axis=0)
                    rows.append((np.full(len(windows), doc), windows))
            ids, windows = (np.concatenate(part) for part in zip(*rows))
            yield pa.RecordBatch.from_pydict({"id": ids, "a": windows[:, 0], "b": windows[:, 1]})

    texts = docs.select("id", "text").join(marks.where("split is not null").select("id", "split"), "id")
    windows = stored(texts.mapInArrow(extend, "id long, a long, b long"), "windows")
    first = windows.groupBy("a", "b").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    repeated = windows.join(first, ["a", "b"]).where("id > first").groupBy("id").agg(F.collect_set("a").alias("windows"))
    marks = marks.join(repeated, "id", "left").select("id", F.struct("inside", "split", "windows").alias("_marks"))

    @F.arrow_udf("struct<n_words: long, n_removed: long, kept: string>")
    def remove(texts: pa.Array, marks: pa.Array) -> pa.Array:
        rows = []
        for text, mark in zip(texts, marks):
            words = split_words(text.as_py())
            gone = np.zeros(len(words), bool)
            if mark.is_valid and len(words) >= size:
                gone = _repeated(words, mark, size)
            kept = [word for word, g in zip(words, gone.tolist()) if not g] if gone.any() else words
            rows.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept).decode()})
        return pa.array(rows, pa.struct({"n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.string()}))

    judged = docs.join(marks, "id", "left").withColumn("_marks", remove("text", "_marks"))
    return judged.select(*(docs[c] for c in docs.columns), "_marks.*")


def _windows(words: list[bytes], split: pa.Scalar, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and 128-bit hashes of the windows whose anchor is in ``split``."""
    hashes = word_hashes(words)
    least = anchors(hashes, size)[3]
    starts = np.flatnonzero(np.isin(least, split.values.to_numpy().view(np.uint64)))
    ends = starts + size
    both = [span_hashes(hashes, starts, ends), span_hashes(word_hashes(words, 1), starts, ends)]
    return starts, np.stack(both, 1).view(np.int64)


def _repeated(words: list[bytes], mark: pa.Scalar, size: int) -> np.ndarray:
    """Which words lie in a window that an earlier document has."""
    starts, ends = [], []
    if mark["inside"].is_valid:
        at, _, around, _ = anchors(word_hashes(words), size)
        at = at[np.isin(around, mark["inside"].values.to_numpy().view(np.uint64))]
        starts.append(np.maximum(at - (size - size // 2), 0))
        ends.append(np.minimum(at + size, len(words)))
    if mark["windows"].is_valid:
        begin, windows = _windows(words, mark["split"], size)
        begin = begin[np.isin(windows[:, 0], mark["windows"].values.to_numpy())]
        starts.append(begin)
        ends.append(begin + size)
    return covered(len(words), np.concatenate(starts), np.concatenate(ends)) if starts else np.zeros(len(words), bool)
