"""Log probabilities of texts from word counts and a context-mixing model of the words' bits.

A text is a sequence of words and one end. The mixing model predicts a word bit
by bit, each from several contexts of preceding bytes whose counts lie in
hashed tables of fixed size. Logistic mixing combines them, with one set of
weights for each level of evidence, learnt from all training words as they would
look had they not been counted. The word's own frequency in the training texts is
mixed in next. A last mix adds how often the word follows the one before it in
the training texts, and how often the text itself has had it so far. Its weights
are gated by the evidence for the word before, and each text refines them as it
goes. Counts and tables cover all training texts.

Documents are turned into word numbers shard by shard. A shard's distinct words
are dealt out by hash to parts, each of which adds up and prices its words once
for all shards; its distinct word pairs go the same way. There are as many parts
as keep each at a fixed size, however large the corpus is. Counts and costs come
back in the order in which they were sent, so they need no keys. Words are any
bytes but ASCII white space, with A-Z in lower case. Nulls and empty texts are
just an end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from ledgerlake.llm.storing import stored
from ledgerlake.llm.words import text_slices

ORDERS = (1, 2, 3, 5)
BITS = 18
GATES = 6
SPACE = 32
# Weight of each order before any is learnt, and the shares of words' own frequency to choose from.
FIRST_WEIGHTS = (0.1, 0.35, 0.35, 0.25)
SHARES = np.linspace(0.05, 0.95, 19)
BLOCKS = 16
# Text in a shard.
SHARD_BYTES = 6_000_000
# How many shards' worth of words or pairs a part adds up.
SHARDS_IN_PART = 4
# Words whose bits are counted at once, and fewer where they are predicted, which is fastest within the processor's cache.
WORDS_AT_ONCE, WORDS_IN_CACHE = 20_000, 2_000
WORDS_IN_BLOCK = 200_000
# Most that a text's own earlier words count for, and after how many words they count for half of it.
TEXT_SHARE, TEXT_WARM_UP = 0.2, 10
# How often a word must have been seen for the words after it to count for half of a prediction.
PAIR_PRIOR = 300
# How many words' worth of evidence a text needs to move the weights.
TRUST = 3


def packed(numbers: np.ndarray, kind: type = np.int64) -> bytes:
    """Numbers as bytes, the lowest byte of each first, then the next ones: small numbers then compress well."""
    return np.ascontiguousarray(numbers, kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes()


def unpacked(value: pa.Scalar, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(value.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class _Numbers(dict):
    """Numbers words in the order in which they are first seen."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def bit_slots(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every bit of the words and the spaces after them: its value, its place in each context's table, and its word."""
    raw = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.uint64)
    lengths = np.fromiter((len(word) + 1 for word in words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(raw)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    contexts, context = [], np.zeros(len(raw), np.uint64)
    for back in range(1, max(ORDERS) + 1):
        before = np.where(place >= back, np.roll(raw, back), np.uint64(SPACE))
        context = (context << np.uint64(8)) | before
        if back in ORDERS:
            contexts.append((context + np.uint64(back)) * np.uint64(0x9E3779B97F4A7C15))
    values = np.empty((len(raw), 8), np.uint8)
    slots = np.empty((len(ORDERS), len(raw), 8), np.int32)
    for bit in range(8):
        values[:, bit] = (raw >> np.uint64(7 - bit)) & np.uint64(1)
        node = (np.uint64(1) << np.uint64(bit)) | (raw >> np.uint64(8 - bit))
        for k, context in enumerate(contexts):
            slots[k, :, bit] = ((context ^ (node * np.uint64(0xD6E8FEB86659FD93))) * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(64 - BITS)
    return values.ravel(), slots.reshape(len(ORDERS), -1), np.repeat(owner, 8)


def _stretch(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + 0.05) / (zeros + 0.05)).astype(np.float32)


def _gate(evidence: np.ndarray) -> np.ndarray:
    """Level of evidence by how often the longest context was seen."""
    return np.minimum(np.log2(evidence + 1) / 2, GATES - 1).astype(np.int8)


@dataclass(frozen=True)
class MixingModel:
    """Stretched predictions and gates by table place, mixing weights by gate, and the share of the word's own frequency."""

    predictions: np.ndarray
    gates: np.ndarray
    weights: np.ndarray
    own_share: float
    tokens: int

    def spelled(self, words: pa.Array) -> np.ndarray:
        """Natural log probability of each word from its bits alone."""
        sums = []
        for at in range(0, len(words), WORDS_IN_CACHE):
            values, slots, owner = bit_slots(words[at : at + WORDS_IN_CACHE].to_pylist())
            gates = self.gates.take(slots[-1])
            mixed = sum(self.weights[k].take(gates) * self.predictions[k].take(slots[k]) for k in range(len(ORDERS)))
            costs = np.log1p(np.exp(np.where(values == 1, -mixed, mixed)))
            sums.append(-np.bincount(owner, costs))
        return np.concatenate(sums) if sums else np.zeros(0)

    def log10(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        own = np.log(np.maximum(self.own_share * counts / max(1, self.tokens), 1e-300))
        return np.logaddexp(own, np.log1p(-self.own_share) + self.spelled(words)) / np.log(10)


def earlier_sums(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For each column, the sums over the columns before it in the same group."""
    order = np.argsort(groups, kind="stable")
    sums = np.cumsum(values[:, order], axis=1) - values[:, order]
    first = np.diff(groups[order], prepend=-1) != 0
    found = np.empty_like(values)
    found[:, order] = sums - sums[:, np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    return found


def mixed(costs: np.ndarray, pairs: np.ndarray, followed: np.ndarray, numbers: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Log10 probability of each word of consecutive texts, given the words before it in the same text.

    Three predictions are mixed: the word by itself (``costs``), the ``pairs`` it forms among the times that the word
    before was ``followed`` by any, and its share of the text so far. Their weights start from the evidence that each has.
    Within a text they are refined by how much each prediction has earned so far, apart for every level of evidence.
    """
    text = np.repeat(np.arange(len(lengths)), lengths)
    before = np.arange(len(numbers)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    seen = earlier_sums(np.ones((1, len(numbers))), text * (int(numbers.max()) + 1) + numbers)[0]
    of_text, of_pair = TEXT_SHARE * before / (before + TEXT_WARM_UP), followed / (followed + PAIR_PRIOR)
    weights = np.stack([(1 - of_text) * (1 - of_pair), (1 - of_text) * of_pair, of_text])
    with np.errstate(divide="ignore"):
        logs = np.stack([costs * np.log(10), np.log(pairs / np.maximum(followed, 1)), np.log(seen / np.maximum(before, 1))])
    # Relative to the likeliest, as long words are less likely than the smallest double.
    best = logs.max(axis=0)
    predictions = np.exp(logs - best)
    earned = weights * predictions
    earned /= earned.sum(axis=0)
    gates = np.minimum(np.log2(followed + 1) / 3, GATES - 1).astype(np.int64)
    past = earlier_sums(np.concatenate([earned, weights]), text * GATES + gates)
    weights *= (past[:3] + TRUST) / (past[3:] + TRUST)
    return (best + np.log((weights * predictions).sum(axis=0) / weights.sum(axis=0))) / np.log(10)


def pair_codes(numbers: np.ndarray, lengths: np.ndarray, words: int) -> np.ndarray:
    """One number for each word of consecutive texts and the word before it; before a text stands an end."""
    before = np.roll(numbers, 1)
    before[np.cumsum(lengths) - lengths] = numbers[-1]
    return before.astype(np.int64) * words + numbers


def dealt(part: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that occurs, in order, and the places that have it."""
    order = np.argsort(part, kind="stable")
    starts = np.searchsorted(part[order], np.arange(parts + 1))
    for own in np.flatnonzero(np.diff(starts)):
        yield int(own), order[starts[own] : starts[own + 1]]


def dealt_pairs(codes: np.ndarray, hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of a shard ordered by part and key, with both."""
    pairs = np.unique(codes)
    wide = hashes.astype(np.uint64)
    keys = (wide[pairs // len(hashes)] * np.uint64(0x9E3779B97F4A7C15)) ^ (wide[pairs % len(hashes)] * np.uint64(0xD6E8FEB86659FD93))
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    part, keys = (keys & np.uint64(0xFFFFFFFF)) % np.uint64(parts), keys >> np.uint64(32)
    order = np.argsort((part << np.uint64(32)) | keys, kind="stable")
    return pairs[order], part[order].astype(np.int64), keys[order].astype(np.int64)


def pair_counts(shards: DataFrame, parts: int) -> DataFrame:
    """``shard, part, n``: how often all training texts have each of the shard's distinct pairs."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                numbers, hashes = unpacked(batch["numbers"][row], np.int32), unpacked(batch["hashes"][row], np.uint32)
                lengths = batch["lengths"][row].values.to_numpy()
                codes = pair_codes(numbers, lengths, len(hashes))
                pairs, part, keys = dealt_pairs(codes, hashes, parts)
                used, n = np.unique(codes[np.repeat(batch["train"][row].values.to_numpy(zero_copy_only=False), lengths)], return_counts=True)
                counts, order = np.zeros(len(pairs), np.int64), np.argsort(pairs)
                counts[order[np.searchsorted(pairs, used, sorter=order)]] = n
                for own, places in dealt(part, parts):
                    yield pa.RecordBatch.from_pydict({
                        "shard": [batch["shard"][row].as_py()], "part": pa.array([own], pa.int32()),
                        "steps": pa.array([packed(np.diff(keys[places], prepend=0))], pa.binary()), "n": pa.array([packed(counts[places])], pa.binary()),
                    })

    def add(rows: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpacked(steps)) for steps in rows["steps"]]
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(place, np.concatenate([unpacked(n) for n in rows["n"]]))[place]
        split = np.split(totals, np.cumsum([len(own) for own in keys])[:-1])
        return pa.table({"shard": rows["shard"], "part": rows["part"], "n": pa.array([packed(own) for own in split], pa.binary())})

    sent = shards.select("shard", "lengths", "train", "numbers", "hashes").mapInArrow(deal, "shard long, part int, steps binary, n binary")
    return sent.groupBy("part").applyInArrow(add, "shard long, part int, n binary")


def word_counts(shards: DataFrame, parts: int) -> DataFrame:
    """By part: its distinct words, how often the training texts have each, and which of them each shard has."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words, counts = batch["words"][row].values, unpacked(batch["counts"][row])
                for own, places in dealt(unpacked(batch["hashes"][row], np.uint32) % parts, parts):
                    yield pa.RecordBatch.from_arrays([
                        pa.array([batch["shard"][row].as_py()]), pa.array([own], pa.int32()),
                        pa.ListArray.from_arrays([0, len(places)], words.take(pa.array(places))), pa.array([packed(counts[places])], pa.binary()),
                    ], ["shard", "part", "words", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        words = pa.concat_arrays([own.values for own in rows["words"]]).dictionary_encode()
        places = words.indices.to_numpy()
        totals = np.bincount(places, np.concatenate([unpacked(n) for n in rows["counts"]]), len(words.dictionary)).astype(np.int64)
        split = np.split(places, np.cumsum([len(own) for own in rows["words"]])[:-1])
        return pa.table({
            "part": rows["part"][:1], "words": pa.ListArray.from_arrays([0, len(totals)], words.dictionary),
            "n": pa.array([totals], pa.list_(pa.int64())), "shards": pa.array([rows["shard"].to_pylist()], pa.list_(pa.int64())),
            "places": pa.array([[packed(own, np.int32) for own in split]], pa.list_(pa.binary())),
        })

    sent = shards.select("shard", "words", "hashes", "counts").mapInArrow(deal, "shard long, part int, words array<binary>, counts binary")
    return sent.groupBy("part").applyInArrow(add, "part int, words array<binary>, n array<long>, shards array<long>, places array<binary>")


def numbered(docs: DataFrame) -> DataFrame:
    """Shards of ``id, text, train`` rows: word numbers of their documents, the words, and their counts in training texts."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(own.start, own.stop - own.start) for batch in batches for own in text_slices(batch["text"], SHARD_BYTES)):
            numbers, ids = _Numbers(), []
            for text in batch["text"]:
                words = (text.as_py() or "").encode().lower().split()
                ids.append(np.fromiter(map(numbers.__getitem__, [*words, b""]), np.int32, len(words) + 1))
            train = [own for own, used in zip(ids, batch["train"].to_pylist()) if used]
            counts = np.bincount(np.concatenate(train), minlength=len(numbers)) if train else np.zeros(len(numbers), np.int64)
            every, lengths = np.concatenate(ids), np.fromiter(map(len, ids), np.int32, len(ids))
            sizes = np.fromiter((len(word) + 1 for word in numbers), np.int64, len(numbers))
            yield pa.RecordBatch.from_pydict({
                "shard": [uuid4().int >> 65],
                "ids": pa.array([batch["id"].to_pylist()], pa.list_(pa.int64())),
                "lengths": pa.array([lengths], pa.list_(pa.int32())),
                "sizes": pa.array([np.add.reduceat(sizes[every], np.cumsum(lengths) - lengths)], pa.list_(pa.int64())),
                "train": pa.array([[bool(used) for used in batch["train"].to_pylist()]], pa.list_(pa.bool_())),
                "numbers": pa.array([packed(every, np.int32)], pa.binary()),
                "words": pa.array([list(numbers)], pa.list_(pa.binary())),
                "hashes": pa.array([packed(np.fromiter(map(xxh32_intdigest, numbers), np.uint32, len(numbers)), np.uint32)], pa.binary()),
                "counts": pa.array([packed(counts)], pa.binary()),
            })

    return docs.select("id", "text", "train").mapInArrow(
        number, "shard long, ids array<long>, lengths array<int>, sizes array<long>, train array<boolean>, numbers binary, words array<binary>, "
        "hashes binary, counts binary"
    )


def fit(vocabulary: DataFrame) -> MixingModel:
    """Train on the distinct words of every part and how often the training texts have them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = np.zeros((len(ORDERS), 2 << BITS))
        for batch in batches:
            words, n = batch["words"].flatten(), batch["n"].flatten().to_numpy()
            for at in range(0, len(words), WORDS_AT_ONCE):
                values, slots, owner = bit_slots(words[at : at + WORDS_AT_ONCE].to_pylist())
                for k in range(len(ORDERS)):
                    tables[k] += np.bincount(slots[k] * 2 + values, n[at : at + WORDS_AT_ONCE][owner], 2 << BITS)
        parts = tables.reshape(BLOCKS, -1)
        yield pa.RecordBatch.from_pydict({
            "block": np.arange(BLOCKS, dtype=np.int32), "sums": pa.array([packed(part) for part in parts], pa.binary())
        })

    def add(rows: pa.Table) -> pa.Table:
        return pa.table({"block": rows["block"][:1], "sums": pa.array([packed(sum(map(unpacked, rows["sums"])))], pa.binary())})

    # Tables are added in two steps, so that no task holds those of all the others.
    spread = isqrt(int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))) + 1
    tables = vocabulary.select("words", "n").mapInArrow(count, "block int, sums binary").withColumn("part", F.pmod(F.spark_partition_id(), F.lit(spread)))
    tables = tables.groupBy("block", "part").applyInArrow(add, "block int, sums binary").groupBy("block").applyInArrow(add, "block int, sums binary")
    blocks = {row.block: unpacked(pa.scalar(bytes(row.sums))).astype(float) for row in tables.collect()}
    tokens = vocabulary.agg(F.sum(F.aggregate("n", F.lit(0).cast("long"), lambda total, n: total + n))).first()[0] or 0
    if not tokens:
        nothing = np.zeros((len(ORDERS), 1 << BITS), np.float32)
        return MixingModel(nothing, nothing[0].astype(np.int8), np.full((len(ORDERS), GATES), 0.3, np.float32), 0.0, 0)
    tables = np.concatenate([blocks[k] for k in range(BLOCKS)]).reshape(len(ORDERS), -1, 2)
    weights, share = _mix(vocabulary, tables, tokens)
    return MixingModel(_stretch(tables[..., 0], tables[..., 1]), _gate(tables[-1].sum(axis=1)), weights, share, tokens)


def lessons(words: list[bytes], counts: np.ndarray, inputs: np.ndarray, gates: np.ndarray, tokens: int) -> np.ndarray:
    """What words teach about the weights and the share of their own frequency, as sums that add up over all words.

    For each gate, they are the slope and the curvature of the log probability of
    the words' bits; then comes the log probability of the words under each of
    ``SHARES``. ``inputs`` and ``gates`` are by table place and bit.
    """
    values, slots, owner = bit_slots(words)
    slots = slots * 2 + values
    given, gate = np.stack([inputs[k].take(slots[k]) for k in range(len(ORDERS))]), gates.take(slots[-1])
    sign = values.astype(np.float32) * 2 - 1
    odds = np.exp(np.clip(-sign * (np.array(FIRST_WEIGHTS, np.float32) @ given), -30, 30))
    missed = odds / (1 + odds)
    evidence = np.log1p(counts).astype(np.float32)[owner] * missed
    slope, curve = evidence * sign, evidence * (1 - missed)
    sums = []
    for level in range(GATES):
        own = np.flatnonzero(gate == level)
        of_gate = given.take(own, axis=1)
        sums += [of_gate @ slope[own], ((of_gate * curve[own]) @ of_gate.T).ravel()]
    spelled = np.exp(-np.bincount(owner, np.log1p(odds)))
    frequency = np.maximum(counts - 1, 0) / max(1, tokens - 1)
    return np.concatenate([*sums, [np.sum(counts * np.log(share * frequency + (1 - share) * spelled + 1e-300)) for share in SHARES]])


def all_lessons(vocabulary: DataFrame, inputs: np.ndarray, gates: np.ndarray, tokens: int) -> np.ndarray:
    """The sums of ``lessons`` over every word that the training texts have."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(GATES * len(ORDERS) * (1 + len(ORDERS)) + len(SHARES))
        for batch in batches:
            words, n = batch["words"].flatten(), batch["n"].flatten().to_numpy()
            known = np.flatnonzero(n)
            for at in range(0, len(known), WORDS_IN_CACHE):
                own = known[at : at + WORDS_IN_CACHE]
                sums += lessons(words.take(pa.array(own)).to_pylist(), n[own].astype(float), inputs, gates, tokens)
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(sums)), "value": sums})

    learnt = vocabulary.select("words", "n").mapInArrow(learn, "place long, value double")
    return np.array([row.value for row in learnt.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()])


def _mix(vocabulary: DataFrame, tables: np.ndarray, tokens: int) -> tuple[np.ndarray, float]:
    """Learn the weights by a Newton step over all training words, and the share of words' own frequency."""
    # Each bit is predicted from the counts less one occurrence of itself.
    others = [np.maximum(tables - gone, 0) for gone in np.eye(2)]
    inputs = np.stack([_stretch(left[..., 0], left[..., 1]) for left in others], axis=-1).reshape(len(ORDERS), -1)
    gates = np.stack([_gate(left[-1].sum(axis=1)) for left in others], axis=-1).ravel()
    sums = all_lessons(vocabulary, inputs, gates, tokens)
    steps = sums[: -len(SHARES)].reshape(GATES, 1 + len(ORDERS), len(ORDERS))
    # The small term keeps the weights of a gate that few words reach near where they start. Curvature holds only near there too.
    moves = np.clip([np.linalg.solve(step[1:] + np.eye(len(ORDERS)), step[0]) for step in steps], -0.5, 0.5)
    return (np.array(FIRST_WEIGHTS) + moves).T.astype(np.float32), float(SHARES[int(np.argmax(sums[-len(SHARES) :]))])


def scores(docs: DataFrame) -> DataFrame:
    """``id, n_tokens, n_known, train_tokens, base_score, score`` of every ``id, text, train`` row.

    ``base_score`` is the log10 probability from smoothed word counts alone;
    ``score`` is the model's, and ``bits_per_byte`` the same per byte of the words and the gaps after them.
    """
    shards = stored(numbered(docs), "shards", "zstd")
    parts = shards.count() // SHARDS_IN_PART + 1
    vocabulary = stored(word_counts(shards, parts), "vocabulary", "zstd")
    distinct = vocabulary.agg(F.sum(F.size(F.filter("n", lambda n: n > 0)))).first()[0] or 0
    model = fit(vocabulary)
    tokens = model.tokens

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                n = batch["n"][row].values.to_numpy()
                costs = model.log10(batch["words"][row].values, n)
                for shard, places in zip(batch["shards"][row], batch["places"][row]):
                    own = unpacked(places, np.int32)
                    yield pa.RecordBatch.from_pydict({
                        "shard": [shard.as_py()], "part": pa.array([batch["part"][row].as_py()], pa.int32()),
                        "n": pa.array([packed(n[own])], pa.binary()), "costs": pa.array([packed(costs[own], np.float32)], pa.binary()),
                    })

    def total(counted: pa.Table, shard: pa.Table) -> pa.Table:
        counted = counted.sort_by("part")
        of_words, of_pairs = counted.filter(pc.is_valid(counted["costs"])), counted.filter(pc.is_null(counted["costs"]))
        hashes, numbers = unpacked(shard["hashes"][0], np.uint32), unpacked(shard["numbers"][0], np.int32)
        order = np.argsort(hashes % parts, kind="stable")
        n, costs = np.empty(len(hashes), np.int64), np.empty(len(hashes))
        n[order] = np.concatenate([unpacked(own) for own in of_words["n"]])
        costs[order] = np.concatenate([unpacked(own, np.float32) for own in of_words["costs"]])
        base = np.log10((n + 0.5) / (tokens + 0.5 * (distinct + 1)))
        lengths = shard["lengths"][0].values.to_numpy()
        ends = np.cumsum(lengths)
        codes = pair_codes(numbers, lengths, len(hashes))
        pairs, _, _ = dealt_pairs(codes, hashes, parts)
        order = np.argsort(pairs)
        pairs = pairs[order]
        followed = np.concatenate([unpacked(own) for own in of_pairs["n"]])[order]
        # Texts are summed up in blocks, as each of their words takes far more memory than in the shard.
        firsts = np.flatnonzero(np.diff((ends - 1) // WORDS_IN_BLOCK, prepend=-1))
        sums = []
        for texts in np.split(np.arange(len(lengths)), firsts[1:]):
            block, of_block = slice(ends[texts[0]] - lengths[texts[0]], ends[texts[-1]]), lengths[texts]
            own = numbers[block]
            score = mixed(costs[own], followed[np.searchsorted(pairs, codes[block])], n[codes[block] // len(hashes)], own, of_block)
            of_texts = ((n > 0)[own].astype(float), base[own], score)
            sums.append([np.add.reduceat(each, np.cumsum(of_block) - of_block) for each in of_texts])
        known, base_score, score = (np.concatenate(each) for each in zip(*sums))
        return pa.table({
            "id": shard["ids"][0].values, "n_tokens": lengths.astype(np.int64), "n_known": known.astype(np.int64),
            "train_tokens": np.full(len(lengths), tokens), "base_score": base_score, "score": score,
            "bits_per_byte": -score / np.log10(2) / shard["sizes"][0].values.to_numpy(),
        })

    priced = vocabulary.mapInArrow(price, "shard long, part int, n binary, costs binary")
    counted = priced.unionByName(pair_counts(shards, parts), allowMissingColumns=True)
    texts = shards.select("shard", "ids", "lengths", "sizes", "numbers", "hashes")
    return counted.groupBy("shard").cogroup(texts.groupBy("shard")).applyInArrow(
        total, "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    )
