"""Loading jobs: landed documents into the raw fact store.

``ingest_company_facts`` loads the watchlist companies; ``merge_raw_facts``
loads every document under each ticker mapping to its cik. Both stage and
append only rows whose merge key is not stored yet, quarantine documents that
are not valid JSON, and record unresolved watchlist tickers.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import merge
from ledgerlake.operators.joins import bounded_dimension, broadcast_if_bounded
from ledgerlake.operators.partitioning import stored_evenly
from ledgerlake.plans.documents import VALID_DOCS_SQL
from ledgerlake.plans.lists import READ_TICKER_MAP_SQL, RESOLVE_WATCHLIST_SQL
from ledgerlake.schemas import RAW_FACT_COLUMNS
from ledgerlake.sources import documents, lists, store
from ledgerlake.sources.tables import read_table


@dataclass
class LoadResult:
    load_id: str
    added: DataFrame
    quarantine_path: str
    unresolved_path: str | None


def quarantine(docs: DataFrame, store_path: str, load_id: str) -> str:
    """Record (doc_id, cik, fetched_at) of documents that are not valid JSON; returns the folder."""
    bad = docs.where(~documents.is_valid_json("body")).select("doc_id", "cik", "fetched_at")
    path = f"{store_path.rstrip('/')}/_loads/{load_id}/quarantine-{uuid.uuid4().hex[:12]}"
    bad.write.mode("errorifexists").parquet(path)
    return path


def load_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame, concept_tags: DataFrame,
                   store_path: str, load_id: str | None = None,
                   labels_bound: DataFrame | None = None, stream: str | None = None) -> tuple[str, DataFrame, str]:
    """Merge the documents' candidate facts into the store; returns (load id, added rows, quarantine folder).

    ``labels`` maps cik to ticker; ``labels_bound`` is the stored list they come
    from (watchlist or ticker map), whose row count bounds theirs. Loads of a
    ``stream`` replace what it has from later documents.
    """
    load_id = load_id or store.new_load_id()
    docs = stored_evenly(docs, "documents")
    q = quarantine(docs, store_path, load_id)
    dim = bounded_dimension(labels, bound_by=labels_bound)
    candidates = merge.document_facts(docs, dim, concept_tags)
    # A few numbers at most: the parts of the store that hold the documents' companies.
    parts = docs.select("cik").distinct().join(dim.side("cik", "ticker"), "cik").select(store.part_of("ticker")).distinct().collect()
    existing = store.read_sources(spark, store_path, [row[0] for row in parts])
    added = merge.merge_streamed(candidates, existing, dim, stream) if stream else merge.merge_candidates(candidates, existing, dim)
    staged = store.add_load(added, store_path, load_id)
    return load_id, staged.select(*RAW_FACT_COLUMNS), q


def ingest_company_facts(spark: SparkSession, docs: DataFrame, watchlist: DataFrame, ticker_map: DataFrame,
                         concept_tags: DataFrame, store_path: str) -> LoadResult:
    """Load framed USD catalogue facts of the watchlist companies, inserting only unseen filings."""
    load_id = store.new_load_id()
    resolved = lists.resolve_tickers(lists.watchlist_tickers(watchlist), lists.read_ticker_map(ticker_map))
    unresolved_path = f"{store_path.rstrip('/')}/_loads/{load_id}/unresolved"
    resolved.where(~F.col("resolved")).select("ticker").write.mode("errorifexists").parquet(unresolved_path)
    lists.log_unresolved(resolved)
    labels = resolved.where(F.col("resolved")).select("cik", "ticker")
    load_id, added, q = load_documents(spark, docs, labels, concept_tags, store_path, load_id, watchlist)
    return LoadResult(load_id, added, q, unresolved_path)


def merge_raw_facts(spark: SparkSession, docs: DataFrame, ticker_map: DataFrame, concept_tags: DataFrame,
                    store_path: str) -> LoadResult:
    """Merge every landed document under each ticker whose current cik is the document's."""
    labels = lists.read_ticker_map(ticker_map).select("cik", "ticker")
    load_id, added, q = load_documents(spark, docs, labels, concept_tags, store_path, labels_bound=ticker_map)
    return LoadResult(load_id, added, q, None)


def find_dropped_facts(docs: DataFrame, watchlist: DataFrame, ticker_map: DataFrame, concept_tags: DataFrame,
                       raw: DataFrame) -> DataFrame:
    """Watchlist facts whose filing key is stored but whose period or value no stored row holds."""
    resolved = lists.resolve_tickers(lists.watchlist_tickers(watchlist), lists.read_ticker_map(ticker_map))
    labels = bounded_dimension(resolved.where(F.col("resolved")).select("cik", "ticker"), bound_by=watchlist)
    return merge.dropped_facts(merge.document_facts(docs, labels, concept_tags), raw, labels)


def watchlist_load_status(watchlist: DataFrame, ticker_map: DataFrame, docs: DataFrame, raw: DataFrame) -> DataFrame:
    """Per watchlist ticker: cik, landed documents, and what the raw store holds for it."""
    resolved = lists.resolve_tickers(lists.watchlist_tickers(watchlist), lists.read_ticker_map(ticker_map))
    per_cik = docs.groupBy("cik").agg(
        F.count(F.lit(1)).alias("n_documents"), F.max("fetched_at").alias("latest_fetched_at")
    )
    listed = broadcast_if_bounded(lists.watchlist_tickers(watchlist), bound_by=watchlist)
    per_ticker = raw.join(listed, "ticker", "left_semi").groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_raw_rows"), F.max("filed").alias("latest_filed"),
        F.size(F.collect_set("concept")).cast("bigint").alias("n_concepts"),
    )
    out = resolved.join(per_cik, "cik", "left").join(per_ticker, "ticker", "left")
    return out.select(
        "ticker", "cik",
        F.coalesce(F.col("n_documents"), F.lit(0)).alias("n_documents"), "latest_fetched_at",
        F.coalesce(F.col("n_raw_rows"), F.lit(0)).alias("n_raw_rows"), "latest_filed",
        F.coalesce(F.col("n_concepts"), F.lit(0)).cast("bigint").alias("n_concepts"),
    )


def merge_dropped_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit of what the insert-only merge discards for the watchlist companies."""
    return find_dropped_facts(*[read_table(spark, base_dir, n)
                                for n in ("fact_docs", "watchlist", "ticker_map", "concept_tags", "raw_facts")])


def load_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per watchlist ticker: resolution, landed documents and stored raw rows."""
    return watchlist_load_status(*[read_table(spark, base_dir, n)
                                   for n in ("watchlist", "ticker_map", "fact_docs", "raw_facts")])


# Expected-result SQL: candidate facts of valid documents under resolved labels.
_CANDIDATES_SQL = """
WITH labels AS ({labels}),
cat AS (SELECT DISTINCT tag, concept FROM concept_tags WHERE catalogue = 'clean')
SELECT d.doc_id, d.fetched_at, cat.concept, l.ticker, t.key AS tag,
       (f.value->>'start')::DATE AS start, (f.value->>'end')::DATE AS "end",
       (f.value->>'val')::DECIMAL(28,4) AS val, f.value->>'accn' AS accn, (f.value->>'fy')::INTEGER AS fy,
       f.value->>'fp' AS fp, f.value->>'form' AS form, (f.value->>'filed')::DATE AS filed,
       f.value->>'frame' AS frame
FROM ({valid}) d JOIN labels l ON d.cik = l.cik,
     json_each(d.body, '$.facts."us-gaap"') t, json_each(t.value, '$.units.USD') f, cat
WHERE cat.tag = t.key AND f.value->>'frame' IS NOT NULL
"""
WATCHLIST_LABELS_SQL = f"SELECT cik, ticker FROM ({RESOLVE_WATCHLIST_SQL}) WHERE resolved"
ALL_LABELS_SQL = f"SELECT cik, ticker FROM ({READ_TICKER_MAP_SQL})"

_ADDED_SQL = """
WITH cand AS ({candidates}), firsts AS (
  SELECT *, min({{'f': fetched_at, 'd': doc_id}}) OVER (PARTITION BY ticker, tag, accn) AS fd FROM cand
)
SELECT concept, ticker, tag, start, "end", val, accn, fy, fp, form, filed, frame
FROM firsts c
WHERE c.fetched_at = c.fd.f AND c.doc_id = c.fd.d
  AND NOT EXISTS (SELECT 1 FROM raw_facts r WHERE r.ticker IS NOT DISTINCT FROM c.ticker
                  AND r.tag IS NOT DISTINCT FROM c.tag AND r.accn IS NOT DISTINCT FROM c.accn)
"""
INGEST_COMPANY_FACTS_SQL = _ADDED_SQL.format(
    candidates=_CANDIDATES_SQL.format(labels=WATCHLIST_LABELS_SQL, valid=VALID_DOCS_SQL))
MERGE_RAW_FACTS_SQL = _ADDED_SQL.format(
    candidates=_CANDIDATES_SQL.format(labels=ALL_LABELS_SQL, valid=VALID_DOCS_SQL))
MERGE_DROPPED_FACTS_SQL = f"""
WITH c AS ({_CANDIDATES_SQL.format(labels=WATCHLIST_LABELS_SQL, valid=VALID_DOCS_SQL)})
SELECT DISTINCT doc_id, ticker, tag, accn, frame, val FROM c
WHERE EXISTS (SELECT 1 FROM raw_facts r WHERE r.ticker = c.ticker AND r.tag = c.tag AND r.accn = c.accn)
  AND NOT EXISTS (SELECT 1 FROM raw_facts r WHERE r.ticker = c.ticker AND r.tag = c.tag AND r.accn = c.accn
                  AND r.frame = c.frame AND r.val::DECIMAL(38,4) = c.val::DECIMAL(38,4))
"""
LOAD_STATUS_SQL = f"""
WITH w AS ({RESOLVE_WATCHLIST_SQL}),
d AS (SELECT cik, count(*) AS n_documents, max(fetched_at) AS latest_fetched_at FROM fact_docs GROUP BY cik),
r AS (SELECT ticker, count(*) AS n_raw_rows, max(filed) AS latest_filed, count(DISTINCT concept) AS n_concepts
      FROM raw_facts GROUP BY ticker)
SELECT w.ticker, w.cik, COALESCE(d.n_documents, 0) AS n_documents, d.latest_fetched_at,
       COALESCE(r.n_raw_rows, 0) AS n_raw_rows, r.latest_filed, COALESCE(r.n_concepts, 0) AS n_concepts
FROM w LEFT JOIN d ON w.cik = d.cik LEFT JOIN r ON w.ticker = r.ticker
"""
