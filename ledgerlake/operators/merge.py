"""Candidate facts from documents and the insert-only merge into the raw store.

Candidates are the framed facts in one unit (USD) of catalogue tags, labelled
with the tag's concept and every ticker that maps to the document's cik. The
merge key is (ticker, tag, accn): a key already stored adds nothing, so a
stored value is never updated and a replay adds nothing. For a new key, every
row from the earliest document holding it (fetched_at, then doc_id) is added,
repeats included, as loading the documents one after another would.

A stream takes documents as they land. Where a document comes in after a later one
that the same stream has loaded a filing from, the filing's rows are replaced, so
that the order of landing makes no difference.

Plan shape: stored keys are removed before the earliest-document window, since a
new document repeats its company's whole history and most of it is stored
already. The stored side contributes only its key columns, pre-filtered by a broadcast semi-join to the tickers the
batch can carry (its labels, a checked dimension).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.catalogue import catalogue_tags
from ledgerlake.operators.joins import Dimension, broadcast_if_bounded
from ledgerlake.schemas import FACT_FIELDS, RAW_FACT_COLUMNS
from ledgerlake.sources.documents import US_GAAP, explode_tags, framed_unit_facts, valid_taxonomy
from ledgerlake.sources.store import MERGE_KEY


def document_facts(docs: DataFrame, labels: Dimension, concept_tags: DataFrame, unit: str = "USD") -> DataFrame:
    """Framed ``unit`` facts of catalogue tags in valid documents, one row per (label, fact).

    ``labels`` maps cik to ticker; a document matching no label yields nothing,
    one matching several yields rows for each. Columns: doc_id, fetched_at and
    the raw fact columns.
    """
    wanted = docs.join(labels.side("cik", distinct=True), "cik", "left_semi")
    labelled = valid_taxonomy(wanted, US_GAAP).join(labels.side("cik", "ticker"), "cik")
    catalogue = broadcast_if_bounded(catalogue_tags(concept_tags, "clean").select("tag", "concept"),
                                     bound_by=concept_tags)
    tag_rows = explode_tags(labelled, ["doc_id", "fetched_at", "ticker"]).join(catalogue, "tag")
    facts = tag_rows.select(
        "doc_id", "fetched_at", "concept", "ticker", "tag",
        F.explode(framed_unit_facts(F.col("units"), unit)).alias("f"),
    )
    return facts.select(
        "doc_id", "fetched_at", "concept", "ticker", "tag", *[F.col(f"f.{c}").alias(c) for c in FACT_FIELDS]
    )


def first_document_rows(candidates: DataFrame) -> DataFrame:
    """Rows of each merge key that come from the earliest document holding the key."""
    first = F.min(F.struct("fetched_at", "doc_id")).over(Window.partitionBy(*MERGE_KEY))
    marked = candidates.withColumn("_first", first)
    return marked.where(
        (F.col("fetched_at") == F.col("_first.fetched_at")) & (F.col("doc_id") == F.col("_first.doc_id"))
    ).drop("_first")


def stored_keys(existing: DataFrame, tickers: DataFrame) -> DataFrame:
    """Distinct stored merge keys of ``tickers`` (the labels a batch can carry)."""
    return existing.select(*MERGE_KEY).join(tickers, "ticker", "left_semi").distinct()


def new_facts(batch: DataFrame, existing: DataFrame, tickers: DataFrame) -> DataFrame:
    """Batch rows whose merge key is not stored; keys compare null-safe so replays stay idempotent."""
    keys = stored_keys(existing, tickers).select(*[F.col(k).alias(f"_s_{k}") for k in MERGE_KEY])
    cond = [batch[k].eqNullSafe(keys[f"_s_{k}"]) for k in MERGE_KEY]
    return batch.join(keys, cond, "left_anti")


def merge_candidates(candidates: DataFrame, existing: DataFrame, labels: Dimension) -> DataFrame:
    """Rows the insert-only merge adds: those of the earliest document per new key, with that document."""
    tickers = labels.side("ticker", distinct=True)
    rows = first_document_rows(new_facts(candidates, existing, tickers))
    return rows.select(*RAW_FACT_COLUMNS, "fetched_at", "doc_id", F.lit(None).cast("string").alias("replaces"))


def merge_streamed(candidates: DataFrame, existing: DataFrame, labels: Dimension, stream: str) -> DataFrame:
    """Like ``merge_candidates``, and filings that the stream itself has from a later document are replaced.

    ``existing`` says which load and document each stored row came from, and
    loads of the stream have ids that start with ``stream``.
    """
    tickers = labels.side("ticker", distinct=True)
    own = F.col("load").startswith(stream)
    source = F.struct(F.when(own, F.col("load")).alias("load"), "fetched_at", "doc_id")
    # A row that another load added sorts first and keeps its filing as it is.
    state = existing.join(tickers, "ticker", "left_semi").groupBy(*[F.col(k).alias(f"_s_{k}") for k in MERGE_KEY]).agg(F.min(source).alias("_state"))
    known = candidates.join(state, [candidates[k].eqNullSafe(state[f"_s_{k}"]) for k in MERGE_KEY], "left")
    earlier = F.struct("fetched_at", "doc_id") < F.struct("_state.fetched_at", "_state.doc_id")
    known = known.where(F.col("_state").isNull() | (F.col("_state.load").isNotNull() & earlier))
    return first_document_rows(known).select(*RAW_FACT_COLUMNS, "fetched_at", "doc_id", F.col("_state.load").alias("replaces"))


def dropped_facts(candidates: DataFrame, existing: DataFrame, labels: Dimension) -> DataFrame:
    """Candidates the merge will never store: key already stored, but no stored row has its frame and value."""
    tickers = labels.side("ticker", distinct=True)
    keys = stored_keys(existing, tickers)
    under_stored = candidates.join(keys, list(MERGE_KEY), "left_semi")
    stored_periods = (
        existing.select(*MERGE_KEY, "frame", F.col("val").cast("decimal(38,4)").alias("_v"))
        .join(tickers, "ticker", "left_semi")
        .distinct()
    )
    probe = under_stored.withColumn("_v", F.col("val").cast("decimal(38,4)"))
    lost = probe.join(stored_periods, [*MERGE_KEY, "frame", "_v"], "left_anti")
    return lost.select("doc_id", "ticker", "tag", "accn", "frame", "val").distinct()
