"""Groups of similar texts against comparing all pairs, on texts made up here."""

import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import minhash
from ledgerlake.llm.components import connected_components


def made_up_texts():
    random.seed(13)
    rows = [(900, None), (901, ""), (902, " \t"), (903, "One two"), (904, "one  TWO"), (905, "two one"), (None, "one two"), (None, "")]
    number = 0
    for _ in range(25):
        words = [f"w{random.randrange(400)}" for _ in range(random.choice([30, 80, 200]))]
        for _ in range(random.choice([1, 2, 3, 30])):
            copy = list(words)
            for _ in range(random.choice([0, 1, 2, 3, 5])):
                copy[random.randrange(len(copy))] = "changed"
            words = random.choice([words, copy])
            rows.append((number, " ".join(copy)))
            number += 1
    return rows + rows[8:12]


def compare_all(rows):
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[at : at + 4]) for at in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if own == old else own for own in group]
    for k, (number, _) in enumerate(rows):
        ids = [other for own, (other, _) in zip(group, rows) if own == group[k] and other is not None]
        yield number, len(sets[k]), min(ids, default=None)


@pytest.mark.parametrize("reach", [minhash.REACH, 3])
def test_groups_match_comparing_all_pairs(spark, monkeypatch, reach):
    monkeypatch.setattr(minhash, "REACH", reach)
    monkeypatch.setattr(minhash, "PARTNER_REACH", min(reach, minhash.PARTNER_REACH))
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "id long, text string").selectExpr("*", "'x' as node")
    got = minhash.near_duplicates(docs).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, compare_all(rows)))


def test_crowded_regions_are_compared_in_full(spark, monkeypatch):
    monkeypatch.setattr(minhash, "REACH", 3)
    monkeypatch.setattr(minhash, "LEVELS", ((4, 2), (8, 2)))
    # Made-up signatures: all alike, so that every order has one region of all nodes.
    names = [bytes([k]) for k in range(40)]
    nodes = spark.createDataFrame([(name, name, 9, bytes(minhash.FINE_HASHES)) for name in names], "node binary, component binary, n_shingles long, signature binary")
    got = {frozenset(map(bytes, pair)) for pair in minhash._unlinked_pairs(nodes).collect()}
    assert got == {frozenset((a, b)) for a in names for b in names if a < b}


def test_one_walk_joins_a_large_group(spark):
    # Made-up signatures of near copies: each differs from the others in a few bytes of its own.
    random.seed(5)
    rows = []
    for k in range(300):
        own = bytearray(range(minhash.HASHES))
        for at in random.sample(range(minhash.HASHES), 6):
            own[at] = random.randrange(256)
        name = random.randbytes(16)
        rows.append((name, name, 9, bytes(own)))
    nodes = spark.createDataFrame(rows, "node binary, component binary, n_shingles long, signature binary")
    near = minhash.candidates(nodes, *minhash.LEVELS[0], minhash.PARTNER_REACH, best=True)
    groups = connected_components(minhash.partners(near), "a", "b")
    assert groups.select("component").distinct().count() == 1
    assert groups.count() == len(rows)


def test_signatures_are_dealt_out_by_short_keys(spark, capsys):
    # Made-up signatures, all alike: whole signatures as keys would give all of them to one task.
    names = [k.to_bytes(2) for k in range(2000)]
    nodes = spark.createDataFrame([(name, name, 9, bytes(minhash.FINE_HASHES)) for name in names], "node binary, component binary, n_shingles long, signature binary")
    near = minhash.candidates(nodes, 4, 1, 5)
    assert near.where("edge = 1").select(F.spark_partition_id()).distinct().count() > 1
    # Spark samples the keys for the driver.
    near.explain()
    keys = re.search(r"rangepartitioning\(.*", capsys.readouterr().out).group()
    assert "substring(signature" in keys and not re.search(r"signature#\d+ ASC", keys)


def test_no_texts(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "id long, text string")).count() == 0
