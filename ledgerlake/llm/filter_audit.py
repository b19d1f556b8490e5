"""What each of several text filters removes, alone and after the others, in every order of applying them.

Each filter keeps, per part of the corpus and per range of row numbers, a sorted
list of the rows that fail it. One merge walks all lists of a range at once and
gallops over runs that only one list has. It gives the number of rows that each
set of filters fails together; unions, differences and every order's figures are
sums of these, so no order is run over the documents.

Rows are counted one by one: a repeated or null id makes no difference, except
that only rows with greater ids fail for having the same text. Null texts are
empty ones, null parts are the part named by an empty string, and ids without
labels count in no label. An empty table has no parts and gives no rows.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import permutations
from string import ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storing import stored
from ledgerlake.llm.words import split_words

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SYMBOLS = b"#$%&*|"
# Filters in the order of their letters A to E.
FILTERS = ("short", "repetitive", "shouting", "symbols", "copy")
# Rows whose failures are merged at a time.
RANGE_ROWS = 1 << 16


def text_faults(text: str | None) -> tuple[bool, bool, bool, bool]:
    """Whether a text is too short, repeats its words too much, has too many capitals, or has symbols of markup."""
    raw, words = (text or "").encode(), split_words(text)
    return (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * (len(raw) - len(raw.translate(None, ascii_uppercase.encode()))) > MAX_CAPITALS_PERCENT * len(text or ""),
        len(raw) > len(raw.translate(None, SYMBOLS)),
    )


def _read(text: Column) -> Column:
    """The text's own faults, and a digest by which equal texts are found."""

    @F.arrow_udf("struct<faults: array<boolean>, digest: binary>")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = (text.as_py() for text in batch)
            rows = [{"faults": text_faults(text), "digest": sha256((text or "").encode()).digest()} for text in texts]
            yield pa.array(rows, pa.struct({"faults": pa.list_(pa.bool_()), "digest": pa.binary()}))

    return read(text)


def failures(docs: DataFrame) -> DataFrame:
    """``id, part`` of every ``id, part, text`` row, and whether it fails each of ``FILTERS``."""
    read = docs.select("id", F.coalesce("part", F.lit("")).alias("part"), _read(F.col("text")).alias("read"))
    read = stored(read.select("id", "part", "read.*"), "text-faults")
    first = read.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    own = [F.col("faults")[k].alias(name) for k, name in enumerate(FILTERS[:4])]
    return read.join(first, "digest", "left").select("id", "part", *own, F.coalesce(F.col("id") > F.col("first"), F.lit(False)).alias(FILTERS[4]))


def _gallop(ids: Sequence[int], start: int, bound: int) -> int:
    """The first place from ``start`` on whose id is not below ``bound``."""
    step = 1
    while start + step < len(ids) and ids[start + step] < bound:
        step *= 2
    return bisect_left(ids, bound, start + step // 2, min(start + step, len(ids)))


def merged_sizes(lists: Sequence[Sequence[int]]) -> list[int]:
    """How many ids are in exactly which of the sorted lists; place ``m`` counts those in the lists of ``m``'s bits."""
    sizes, at = [0] * (1 << len(lists)), [0] * len(lists)
    heads = [(ids[0], k) for k, ids in enumerate(lists) if ids]
    heapify(heads)
    while heads:
        least, holders = heads[0][0], []
        while heads and heads[0][0] == least:
            holders.append(heappop(heads)[1])
        run = 1
        if len(holders) == 1:
            own = lists[holders[0]]
            run = (_gallop(own, at[holders[0]], heads[0][0]) if heads else len(own)) - at[holders[0]]
        sizes[sum(1 << k for k in holders)] += run
        for k in holders:
            at[k] += run
            if at[k] < len(lists[k]):
                heappush(heads, (lists[k][at[k]], k))
    return sizes


def _sizes(lists: Column) -> Column:
    @F.arrow_udf("array<long>")
    def sizes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array((merged_sizes(row.as_py()) for row in batch), pa.list_(pa.int64()))

    return sizes(lists)


def common_failures(rows: DataFrame, marks: Sequence[str]) -> DataFrame:
    """``part, mask, n``: the rows of each part for which exactly the ``marks`` of the mask's bits are true.

    Every part has a row for the mask 0, be it with no rows.
    """
    rows = stored(rows.select("part", *marks), "failures").withColumn("row", F.monotonically_increasing_id())
    ranges = rows.groupBy("part", F.expr(f"row div {RANGE_ROWS}")).agg(
        F.count("*").alias("all"), F.array(*(F.sort_array(F.collect_list(F.when(F.col(m), F.col("row")))) for m in marks)).alias("lists")
    )
    sizes = ranges.select("part", "all", _sizes(F.col("lists")).alias("sizes"))
    # No list has the rows that pass everything.
    passed = F.col("all") - F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size)
    counted = sizes.select("part", F.posexplode(F.concat(F.array(passed), F.slice("sizes", 2, (1 << len(marks)) - 1))).alias("mask", "n"))
    return counted.groupBy("part", "mask").agg(F.sum("n").alias("n")).where("n > 0 or mask = 0")


def interactions(rows: DataFrame, filters: Sequence[str] = FILTERS, labels: Sequence[str] = ()) -> DataFrame:
    """Figures of every filter at its place in every order, for each part.

    ``rows`` has ``part`` and boolean columns named by ``filters`` (true: the row
    fails) and ``labels``. Filters are lettered from A in the given order. Gives
    ``part, filter_order, step, kept, removed, redundant, unique_fails, shapley``
    and ``<label>_lost`` for each label. ``shapley`` is what the filter removes in all orders together.
    """
    letters = ascii_uppercase[: len(filters)]
    steps = [
        (  # order, step, own bit, and the bits of the filters before it
            "".join(letters[k] for k in order), place + 1, 1 << own, sum(1 << k for k in order[:place])
        )
        for order in permutations(range(len(filters))) for place, own in enumerate(order)
    ]
    steps = F.array(*(F.struct(F.lit(a).alias("filter_order"), F.lit(b).alias("step"), F.lit(c).alias("own"), F.lit(d).alias("before")) for a, b, c, d in steps))
    everything = (1 << len(filters)) - 1
    parts = common_failures(rows, [*filters, *labels]).groupBy("part").agg(F.collect_list(F.struct("mask", "n")).alias("groups"))

    def total(test) -> Column:
        counted = F.filter("groups", lambda group: test(group["mask"]))
        return F.aggregate(counted, F.lit(0).cast("long"), lambda n, group: n + group["n"])

    own, before = F.col("own"), F.col("before")
    fails = lambda mask, bits: mask.bitwiseAND(bits) != 0
    removed = lambda mask: fails(mask, own) & ~fails(mask, before)
    # A row that k filters fail is removed by each of them in one k-th of all orders.
    share = lambda mask: F.lit(len(list(permutations(filters)))) / F.bit_count(mask.bitwiseAND(F.lit(everything)))
    shapley = F.aggregate(
        F.filter("groups", lambda group: fails(group["mask"], own)), F.lit(0.0), lambda n, group: n + group["n"] * share(group["mask"])
    )
    return parts.select("part", "groups", F.inline(steps)).select(
        "part", "filter_order", "step",
        total(lambda mask: ~fails(mask, own.bitwiseOR(before))).alias("kept"),
        total(removed).alias("removed"),
        total(lambda mask: fails(mask, own) & fails(mask, before)).alias("redundant"),
        total(lambda mask: mask.bitwiseAND(F.lit(everything)) == own).alias("unique_fails"),
        *(total(lambda mask, k=k: removed(mask) & fails(mask, F.lit(1 << (len(filters) + k)))).alias(f"{label}_lost") for k, label in enumerate(labels)),
        F.round(shapley).cast("long").alias("shapley"),
    )
