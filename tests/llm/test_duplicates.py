"""Repeated passages, near copies and benchmark passages against brute force, on rows made up here."""

import random
import re

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlake.llm import contamination, repeats, simhash
from ledgerlake.llm.components import connected_components

ROWS = "id long, text string"


def made_up_texts():
    random.seed(5)
    passages = [[random.choice("abcdefghijklmnop") for _ in range(60)] for _ in range(6)]
    rows = []
    for number in range(120):
        words = []
        for _ in range(random.randint(0, 4)):
            start = random.randint(0, 50)
            words += random.choice(passages)[start : start + random.randint(3, 60)]
            words += [str(random.randint(0, 9)) for _ in range(random.randint(0, 5))]
        rows.append((number if random.random() > 0.03 else None, " ".join(words) or random.choice([None, ""])))
    return [*rows, *rows[:5], (500, "a " * 300), (501, "A\ta " * 100)]


def test_repeated_passages(spark):
    rows, size = made_up_texts(), 11
    first = {}
    for doc, text in rows:
        words = (text or "").split()
        for at in range(len(words) - size + 1 if doc is not None else 0):
            key = tuple(words[at : at + size])
            first[key] = min(first.get(key, doc), doc)
    expected = []
    for doc, text in rows:
        words = (text or "").split()
        gone = {
            k for at in range(len(words) - size + 1 if doc is not None else 0)
            if first[tuple(words[at : at + size])] < doc for k in range(at, at + size)
        }
        expected.append((doc, "x", len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    docs = spark.createDataFrame(rows, ROWS).withColumn("anchor", F.lit("x"))
    got = repeats.without_repeats(docs, size).drop("text").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert repeats.without_repeats(docs.limit(0), size).count() == 0


def test_near_copies(spark):
    random.seed(2)
    prints = sorted({random.getrandbits(64) & 0xFFFFFFFF0F0F0000 for _ in range(40)})
    for _ in range(400):
        value = random.choice(prints)
        for bit in random.sample(range(64), random.randint(1, 5)):
            value ^= 1 << bit
        prints.append(value)
    prints = np.array(sorted(set(prints)), np.uint64)
    pairs = np.argwhere(np.triu(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4, 1))
    expected = simhash._join(np.arange(len(prints)), pairs[:, 0], pairs[:, 1])
    rows = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints.view(np.int64))], "id long, fingerprint long")
    for at_once, held in ((simhash.VARIANTS_AT_ONCE, 2000), (50_000, 20)):
        simhash.VARIANTS_AT_ONCE, simhash.PARTITION_FINGERPRINTS = at_once, held
        found = {r.node: r.component for r in connected_components(simhash.links(rows), "a", "b").collect()}
        assert [found.get(i, i) for i in range(len(prints))] == expected.tolist()
    simhash.VARIANTS_AT_ONCE, simhash.PARTITION_FINGERPRINTS = 4_000_000, 2000


def test_near_copies_at_odd_distances():
    rng, bits = np.random.default_rng(4), list(range(64))
    prints = rng.integers(0, 1 << 63, 40, np.uint64)
    for _ in range(5):
        prints = np.unique(np.concatenate([prints, rng.choice(prints, 60) ^ (np.uint64(1) << rng.integers(0, 64, 60, np.uint64))]))
    prints = prints[rng.random(len(prints)) < 0.5]
    apart = np.bitwise_count(prints[:, None] ^ prints[None, :])
    found = {}
    for distance in (1, 2, 3, 4):
        pairs = np.argwhere(np.triu(apart <= distance, 1))
        left = np.full(len(prints), (distance + 1) // 2)
        found[distance] = simhash.linked(prints, left, bits, odd=distance % 2 == 1).tolist()
        assert found[distance] == simhash._join(np.arange(len(prints)), pairs[:, 0], pairs[:, 1]).tolist()
    assert len({str(groups) for groups in found.values()}) == 4


def test_fingerprints_and_odd_rows(spark):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        hashes = [xxh64_intdigest(" ".join(words[k : k + 4]), 42) for k in range(max(1, len(words) - 3))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for text in ("one", "one  Two\tthree", "a b c d", "a b c d e f g h " * 9):
        assert simhash.fingerprint_of(text) % (1 << 64) == plain(text)
    rows = [(3, None), (1, ""), (None, " "), (7, "x y"), (7, "x y"), (9, "X\ny"), (8, "other words " * 30)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, ROWS)).collect()
    assert sorted((str(r.id), r.component) for r in got) == [("1", 1), ("3", 1), ("7", 7), ("7", 7), ("8", 8), ("9", 7), ("None", 1)]


def test_components_of_a_chain_and_a_hub(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(200, 200), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}


def test_benchmark_passages(spark, monkeypatch):
    items = [(1, "The quick, brown fox!"), (2, "a b c d e f g h i j k l"), (2, "a b c d e f g h i j k l"), (3, None), (4, "..."), (None, "no name here")]
    docs = [(1, "see THE quick-brown fox run"), (2, "x a b c d e f g h i j k y"), (3, None), (4, ""), (5, "quick brown"), (6, "no name  here, the end"),
            (7, "brown fox the quick"), (8, "a b c d e f g h i j " * 2)]
    items, docs = spark.createDataFrame(items, ROWS), spark.createDataFrame(docs, ROWS)
    expected = {1: ([1], [5], ["1"]), 2: ([1], [12], ["2"]), 6: ([0], [3], []), 8: ([0], [20], ["2"])}
    for block_bytes in (contamination.BLOCK_BYTES, 20):
        monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
        monkeypatch.setattr(contamination, "SHARD_BYTES", block_bytes)
        found = contamination.contaminated(docs, items, cut=True)
        got = {r.id: (r.found.starts, r.found.ends, r.found["items"]) for r in found.collect()}
        assert got == {k: expected.get(k, ([], [], [])) for k in range(1, 9)}
    left = {r.id: r.text for r in found.select("id", F.col("found.rest").alias("text")).collect()}
    assert (left[1], left[3], left[5], left[6]) == ("see  run", None, "quick brown", ", the end")
