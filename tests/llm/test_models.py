"""Toxicity, language model and neighbours on rows made up here, and held-out accuracy on labelled documents."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import jobs, language_model, neighbours, toxicity


def test_toxicity_on_held_out_documents(spark, data_root):
    base = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = jobs.toxic_documents(spark, base).where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    hit = Counter((r.toxic, r.predicted) for r in rows)
    assert hit[1, 1] > 0.75 * (hit[1, 1] + hit[1, 0])
    assert hit[0, 1] < 0.02 * (hit[0, 1] + hit[0, 0])


def test_toxicity_without_training_rows(spark):
    model = toxicity.fit(spark.createDataFrame([], "text string, label int"))
    texts = spark.createDataFrame([(None,), ("",), ("words",)], "text string")
    assert [r[0] for r in texts.select(toxicity.toxicity(F.col("text"), model)).collect()] == [0.5] * 3


@pytest.mark.parametrize("block", [language_model.WORDS_IN_BLOCK, 50])
def test_language_model(spark, monkeypatch, block):
    monkeypatch.setattr(language_model, "WORDS_IN_BLOCK", block)
    random.seed(3)
    rows = [(k, " ".join(random.choices(["to", "be", "Or", "not", "that"], k=30)), k % 4 > 0) for k in range(80)] + [(90, None, True), (91, "zzzz", False)]
    got = {r.id: r for r in language_model.scores(spark.createDataFrame(rows, "id long, text string, train boolean")).collect()}
    words = {k: [*(text or "").lower().split(), ""] for k, text, _ in rows}
    counts = Counter(w for k, _, train in rows if train for w in words[k])
    total = sum(counts.values())
    for k, own in words.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        row = got[k]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert row.score < 0
    assert got[91].bits_per_byte > got[0].bits_per_byte


def test_spelled_words_are_a_distribution():
    tables = np.random.default_rng(0).normal(size=(len(language_model.ORDERS), 1 << language_model.BITS)).astype(np.float32)
    weights = np.full((len(language_model.ORDERS), language_model.GATES), 0.4, np.float32)
    model = language_model.MixingModel(tables, np.zeros(1 << language_model.BITS, np.int8), weights, 0.0, 0)
    # Every first byte but the closing space, each taken for the whole word, is at most as likely as the byte itself.
    one = np.exp(model.spelled(pa.array([bytes([b]) for b in range(256) if b != 32]))).sum() + np.exp(model.spelled(pa.array([b""])))[0]
    assert one <= 1 + 1e-6


def test_all_training_words_teach_the_mixing_weights(spark):
    words = [str(k * 7919).encode() for k in range(60_000)]
    counts = [k % 5 for k in range(len(words))]
    parts = [(words[at : at + 9_000], counts[at : at + 9_000]) for at in range(0, len(words), 9_000)]
    draw = np.random.default_rng(1)
    inputs = draw.normal(size=(len(language_model.ORDERS), 2 << language_model.BITS)).astype(np.float32)
    gates = draw.integers(0, language_model.GATES, 2 << language_model.BITS).astype(np.int8)
    got = language_model.all_lessons(spark.createDataFrame(parts, "words array<binary>, n array<long>"), inputs, gates, 1_000_000)
    known = [(word, n) for word, n in zip(words, counts) if n]
    chunks = [known[at : at + 1_000] for at in range(0, len(known), 1_000)]
    expected = sum(language_model.lessons([word for word, _ in some], np.array([n for _, n in some], float), inputs, gates, 1_000_000) for some in chunks)
    assert np.allclose(got, expected, rtol=1e-3, atol=1)


def test_words_are_predicted_from_the_word_before(spark):
    # Made-up texts: colours and animals come in fixed pairs, so only the order tells the last two texts apart.
    random.seed(5)
    known = ["red fox", "blue whale", "black cat", "white dove"]
    rows = [(k, " ".join(random.choices(known, k=20)), True) for k in range(400)]
    rows += [(900, "red fox blue whale black cat white dove", False), (901, "red whale blue cat black dove white fox", False)]
    docs = spark.createDataFrame(rows, "id long, text string, train boolean").repartition(3)
    got = {r.id: r for r in language_model.scores(docs).where("id >= 900").collect()}
    assert math.isclose(got[900].base_score, got[901].base_score)
    assert got[900].score > got[901].score + 4


def test_pairs_are_counted_over_all_shards(spark):
    rows = [(1, "a b a b", True), (2, "b a", True), (3, "a b c", False), (4, None, True)]
    shards = language_model.numbered(spark.createDataFrame(rows, "id long, text string, train boolean").repartition(3, "id")).cache()
    counts = {(r.shard, r.part): language_model.unpacked(pa.scalar(bytes(r.n))) for r in language_model.pair_counts(shards, 5).collect()}
    got = {}
    for row in shards.collect():
        numbers, hashes = (language_model.unpacked(pa.scalar(bytes(own)), kind) for own, kind in ((row.numbers, np.int32), (row.hashes, np.uint32)))
        codes = language_model.pair_codes(numbers, np.array(row.lengths), len(row.words))
        pairs, _, _ = language_model.dealt_pairs(codes, hashes, 5)
        totals = np.concatenate([counts[key] for key in sorted(counts) if key[0] == row.shard])
        for pair, total in zip(pairs, totals, strict=True):
            words = tuple(bytes(row.words[k]).decode() for k in divmod(pair, len(row.words)))
            assert got.setdefault(words, total) == total
    assert got == {("", "a"): 1, ("a", "b"): 2, ("b", "a"): 2, ("b", ""): 1, ("", "b"): 1, ("a", ""): 1, ("b", "c"): 0, ("c", ""): 0, ("", ""): 1}


def test_mixed_predictions_equal_a_walk_from_word_to_word():
    rng = np.random.default_rng(1)
    lengths = np.array([1, 40, 7, 120])
    numbers = rng.integers(0, 9, lengths.sum())
    costs, followed = rng.uniform(-5, -1, len(numbers)), rng.choice([0, 1, 30, 5000], len(numbers))
    pairs = rng.integers(0, followed + 1)
    costs[50] = -250  # a very long word
    got, at = language_model.mixed(costs, pairs, followed, numbers, lengths), 0
    for length in lengths:
        words, earned, expected = Counter(), Counter(), Counter()
        for before in range(length):
            share = language_model.TEXT_SHARE * before / (before + language_model.TEXT_WARM_UP)
            pair = followed[at] / (followed[at] + language_model.PAIR_PRIOR)
            start = [(1 - share) * (1 - pair), (1 - share) * pair, share]
            found = [10 ** costs[at], pairs[at] / max(1, followed[at]), words[numbers[at]] / max(1, before)]
            gate = min(int(math.log2(followed[at] + 1) / 3), language_model.GATES - 1)
            weights = [w * (earned[gate, k] + language_model.TRUST) / (expected[gate, k] + language_model.TRUST) for k, w in enumerate(start)]
            assert math.isclose(got[at], math.log10(sum(w * p for w, p in zip(weights, found)) / sum(weights)), rel_tol=1e-9)
            total = sum(w * p for w, p in zip(start, found))
            for k in range(3):
                earned[gate, k] += start[k] * found[k] / total
                expected[gate, k] += start[k]
            words[numbers[at]] += 1
            at += 1


def test_neighbours(spark):
    x = np.random.default_rng(1).normal(size=(600, 8)).astype(np.float32)
    x[100:140] = x[7]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    vectors = spark.createDataFrame(rows, "id long, vector array<float>")
    got = neighbours.nearest(vectors, vectors.where("id % 100 = 0")).collect()
    hits = 0
    for query in range(0, 600, 100):
        d = np.sqrt(((x.astype(float) - x[query]) ** 2).sum(axis=1))
        expected = [k for k in np.lexsort((np.arange(600), d)) if k != query][:10]
        own = sorted((r.rank, r.id, r.distance) for r in got if r.query == query)
        assert [r[0] for r in own] == list(range(1, 11))
        hits += len({r[1] for r in own} & set(expected))
    assert hits >= 54 and {r.query for r in got} == set(range(0, 600, 100))


def test_walks_go_on_until_they_arrive(spark):
    # Nodes on a line, each linked only to the next one. The start counts as nearest, as queries start at their own node.
    nodes = spark.createDataFrame([(k, [float(k)]) for k in range(17)], "id long, vector array<float>")
    edges = spark.createDataFrame([(k, k + 1, 1.0) for k in range(16)], neighbours.EDGES)
    queries = spark.createDataFrame([(7, 0, [16.0])], "query long, start long, target array<float>")
    assert {r.node for r in neighbours.walk(queries, nodes, edges, width=3).collect()} == {0, 15, 16}


def test_language_model_without_training_texts(spark):
    rows = spark.createDataFrame([(1, "one two", False), (2, None, False)], "id long, text string, train boolean")
    got = {r.id: r for r in language_model.scores(rows).collect()}
    assert {k: (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for k, r in got.items()} == {1: (3, 0, 0, 0.0), 2: (1, 0, 0, 0.0)}
    assert all(r.score < 0 for r in got.values())
    assert language_model.scores(rows.limit(0)).count() == 0


def test_language_model_adds_up_many_shards(spark, monkeypatch):
    # The same texts cut into one shard or into many give the same scores.
    random.seed(8)
    rows = [(k, " ".join(random.choices("one two three four five six".split(), k=40)), k % 5 > 0) for k in range(60)]
    docs = spark.createDataFrame(rows, "id long, text string, train boolean").coalesce(1)
    whole = {r.id: r for r in language_model.scores(docs).collect()}
    monkeypatch.setattr(language_model, "SHARD_BYTES", 500)
    monkeypatch.setattr(language_model, "SHARDS_IN_PART", 2)
    for row in language_model.scores(docs).collect():
        assert math.isclose(row.base_score, whole[row.id].base_score, rel_tol=1e-9)
        assert math.isclose(row.score, whole[row.id].score, rel_tol=1e-4)


def test_words_less_likely_than_the_smallest_double():
    got = language_model.mixed(np.array([-900.0, -1.0]), np.zeros(2), np.zeros(2), np.array([0, 1]), np.array([2]))
    assert math.isclose(got[0], -900)
