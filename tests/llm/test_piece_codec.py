"""Encoding and decoding against the tokenizer library, on texts made up here."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlake.llm import jobs, piece_codec

PARTS = ["a", "b", "aa", "the", "ing", " ", "  ", "▁", "\n", "\t", "é", "漢", "🎉", "\x00", "1", "...", "İ", "<s>", "</s>", "<0x0A>", "tion", " t"]


@pytest.fixture(scope="module")
def model():
    return jobs.piece_model()


def test_same_ids_and_text_as_the_library(model):
    library, codec = SentencePieceProcessor(model_proto=model), piece_codec.PieceCodec(model)
    random.seed(1)
    texts = ["", "x" * 5000, *("".join(random.choices(PARTS, k=random.randint(1, 14))) for _ in range(3000))]
    for text in texts:
        ids = np.frombuffer(codec.encode(text, end=True), np.int32).tolist()
        assert ids == library.encode(text, add_eos=True), text
        assert codec.decode(ids) == library.decode(ids), text
    for _ in range(1000):
        ids = [random.randrange(600) for _ in range(random.randint(0, 8))]
        assert codec.decode(ids) == library.decode(ids), ids


def test_columns_handle_nulls_and_no_rows(spark, model):
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "to be"), (3, "to be")], "ids long, text string")
    coded = texts.select("ids", piece_codec.encode(F.col("text"), model, end=True).alias("coded"))
    rows = coded.select("ids", "coded", piece_codec.decode(F.col("coded"), model).alias("text")).collect()
    assert sorted((r.ids, r.text) for r in rows) == [(1, ""), (2, ""), (3, "to be"), (3, "to be")]
    assert [r.coded for r in rows if r.ids < 3] == [[2], [2]]
    assert texts.limit(0).select(piece_codec.encode_and_decode(F.col("text"), model)).collect() == []
