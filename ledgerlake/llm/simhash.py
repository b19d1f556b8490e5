"""Near-duplicate groups by SimHash fingerprints that differ in few bits.

Two fingerprints within the radius have a value between them that differs from
each in at most half as many bits. So every fingerprint stands for all its
variants within half the radius, variants are brought together by value, and
whoever shares one is linked. A shuffled row holds a fingerprint and the bits
flipped among those that pick the partition; the task that gets it spells out
the flips of the other bits, so all variants meet but few are moved. Equal
fingerprints are one row there, and a task gives one link per fingerprint.

Nulls and empty texts have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.storing import stored

HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Fingerprints per partition of the variants, and variants that a task spells out at a time.
PARTITION_FINGERPRINTS = 2000
VARIANTS_AT_ONCE = 4_000_000


def fingerprint_of(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """Bit by bit the majority of the hashes of all shingles, repeats included, as a signed integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    size = min(size, len(words))
    starts = [0, *ends[: len(words) - size]]
    counts, total = np.zeros(64, np.int64), len(starts)
    for at in range(0, total, 1 << 16):
        block = zip(starts[at : at + (1 << 16)], ends[size - 1 + at :])
        hashes = np.array([xxh64_intdigest(joined[a : b - 1], HASH_SEED) for a, b in block], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, size: int = SHINGLE_WORDS) -> Column:
    @F.arrow_udf("long")
    def values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint_of(text.as_py(), size) for text in batch], pa.int64())

    return values(text)


def _flips(bits: list[int], most: int) -> list[list[int]]:
    """For each count of flipped bits up to ``most``, the masks that flip so many of ``bits``."""
    return [[sum(1 << b for b in chosen) for chosen in combinations(bits, k)] for k in range(most + 1)]


def _join(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of each pair; a group is named by its first member."""
    while len(a):
        low = np.minimum(groups[a], groups[b])
        new = groups.copy()
        for side in (a, b, groups[a], groups[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == groups).all():
            break
        groups = new
    return groups


def linked(prints: np.ndarray, left: np.ndarray, bits: list[int], odd: bool = False) -> np.ndarray:
    """Group of each fingerprint when those sharing a variant are linked.

    ``left`` says how many of ``bits`` each may flip. For an ``odd`` distance two
    that both flip all they may are one bit too far apart, so one must have a flip to spare. Where the variants are too
    many for the memory, they are dealt with in two halves by one bit's value.
    """
    groups = np.arange(len(prints))
    todo = [(groups, prints.astype(np.uint64), left, bits)]
    while todo:
        rows, values, left, bits = todo.pop()
        if len(rows) < 2:
            continue
        masks = [np.array(m, np.uint64) for m in _flips(bits, int(left.max()))]
        if sum(int((left >= k).sum()) * len(m) for k, m in enumerate(masks)) > VARIANTS_AT_ONCE and bits:
            ones = [int(((values >> np.uint64(b)) & np.uint64(1)).sum()) for b in bits]
            bit = min(range(len(bits)), key=lambda k: abs(2 * ones[k] - len(rows)))
            mask, rest = np.uint64(1 << bits[bit]), bits[:bit] + bits[bit + 1 :]
            is_set = (values & mask) != 0
            for side in (is_set, ~is_set):
                over = ~side & (left > 0)
                todo.append((
                    np.concatenate([rows[side], rows[over]]), np.concatenate([values[side], values[over] ^ mask]),
                    np.concatenate([left[side], left[over] - 1]), rest,
                ))
            continue
        able = [np.flatnonzero(left >= k) for k in range(len(masks))]
        variants = np.concatenate([(values[who][:, None] ^ m[None, :]).ravel() for who, m in zip(able, masks)])
        ordered = np.sort(variants)
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(shared):
            place = np.minimum(np.searchsorted(shared, variants), len(shared) - 1)
            hit = np.flatnonzero(shared[place] == variants)
            owner = np.concatenate([np.repeat(rows[who], len(m)) for who, m in zip(able, masks)])[hit]
            first, near = np.full(len(shared), len(prints)), np.ones(len(hit), bool)
            if odd:
                near = np.concatenate([np.repeat(left[who] > k, len(m)) for k, (who, m) in enumerate(zip(able, masks))])[hit]
            np.minimum.at(first, place[hit][near], owner[near])
            partner = first[place[hit]]
            close = partner < len(prints)
            pairs = np.unique(partner[close] * len(prints) + owner[close])
            groups = _join(groups, pairs // len(prints), pairs % len(prints))
    return groups


def links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that join all ``fingerprint, id`` rows differing in at most ``distance`` bits.

    Fingerprints are distinct. Only enough pairs to connect each group are given.
    """
    half = (distance + 1) // 2
    ones = prints.agg(F.count("*"), *(F.sum(F.shiftrightunsigned("fingerprint", b).bitwiseAND(F.lit(1))) for b in range(64))).first()
    count = ones[0]
    width = min(40, max(0, ceil(log2(max(1, count) / PARTITION_FINGERPRINTS))))
    # The bits that split the fingerprints most evenly pick the partition.
    bits = sorted(range(64), key=lambda b: abs(2 * (ones[b + 1] or 0) - count))
    dealt, rest = bits[:width], bits[width:]
    signed = lambda value: value - (1 << 64) if value >> 63 else value
    masks = F.array(*(
        F.struct(F.lit(signed(mask)).cast("long").alias("mask"), F.lit(half - k).alias("left"))
        for k, masks in enumerate(_flips(dealt, min(half, width))) for mask in masks
    ))
    sent = prints.select("id", "fingerprint", F.inline(masks)).select(
        F.col("fingerprint").bitwiseXOR(F.col("mask")).bitwiseAND(F.lit(signed(sum(1 << b for b in dealt)))).alias("part"),
        "id", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("fingerprint"), "left",
    )

    def meet(rows: pa.Table) -> pa.Table:
        ids = rows["id"].to_numpy()
        groups = linked(rows["fingerprint"].to_numpy().view(np.uint64), rows["left"].to_numpy(), rest, odd=distance % 2 == 1)
        other = np.flatnonzero(groups != np.arange(len(ids)))
        return pa.table({"a": ids[other], "b": ids[groups[other]]})

    return sent.groupBy("part").applyInArrow(meet, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``id, fingerprint, component`` for every ``id, text`` row.

    ``component`` is the smallest id that can be reached over links, itself
    included. Rows with a null id link nothing but get the component of their fingerprint.
    """
    prints = stored(docs.select("id", fingerprint(F.col("text"), size).alias("fingerprint")), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    groups = connected_components(links(first.where("id is not null"), distance), "a", "b").withColumnRenamed("node", "id")
    named = first.join(groups, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component"))
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component")
