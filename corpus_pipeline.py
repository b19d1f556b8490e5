"""Cleans documents for training: drops toxic ones and near copies, cuts repeated and benchmark passages, encodes the rest.

Each stage takes ``(spark, docs, base_dir)``, where ``docs`` has the columns of
the documents table and perhaps more, and returns what the next one works on.
All but the last keep those columns. Rows with a null ``doc_id`` are never near
copies of others and keep repeated passages; null texts stay null until they are
encoded as empty ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import contamination, jobs, piece_codec, repeats, simhash, toxicity
from ledgerlake.llm.storing import stored
from ledgerlake.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """Id and text, with the whole row beside them, so that no column can clash with an operator's own."""
    return docs.select(F.col("doc_id").alias("id"), "text", F.struct("*").alias("row"))


def _with_text(docs: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The packed rows with another text, and its length where they have one."""
    changed = {"text": text}
    if "n_chars" in columns:
        changed["n_chars"] = F.coalesce(F.length(text).cast("long"), F.col("row")["n_chars"])
    return docs.select(*(changed.get(name, F.col("row")[name]).alias(name) for name in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the classifier finds likelier clean than toxic."""
    return docs.where(toxicity.toxicity(F.col("text"), jobs.toxicity_model(spark, base_dir)) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies."""
    groups = simhash.near_duplicates(docs.select(F.col("doc_id").alias("id"), "text"))
    return docs.join(groups.where("component <> id").select(F.col("id").alias("doc_id")), "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; untouched texts keep their white space."""
    cut = repeats.without_repeats(_packed(docs))
    return _with_text(cut, docs.columns, F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text")))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages that benchmark items have."""
    items = read_table(spark, base_dir, "benchmark").select(F.col("item_id").alias("id"), "text")
    found = contamination.contaminated(_packed(docs), items, cut=True)
    return _with_text(found, docs.columns, F.col("found.rest"))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The piece ids of every document, ended by the end id."""
    ids = docs.select("doc_id", piece_codec.encode(F.col("text"), jobs.piece_model(), end=True).alias("ids"))
    return ids.select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the stored result of the one before."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
