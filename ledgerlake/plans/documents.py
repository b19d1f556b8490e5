"""Jobs over the landed company-facts documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans.lists import TICKER_LINES_SQL
from ledgerlake.sources import documents, lists
from ledgerlake.sources.tables import read_table


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fact_docs")


def parse_company_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status, entity name and us-gaap counts of every landed document."""
    return documents.parse_company_facts(_docs(spark, base_dir))


def flatten_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every us-gaap fact of every valid document, one row each."""
    return documents.flatten_facts(_docs(spark, base_dir))


def document_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each fetched document adds to or drops from the company's previous one."""
    return documents.document_changes(read_table(spark, base_dir, "fact_docs"))


def tag_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags worth adding to a concept's list, with what each would fill and how often it agrees."""
    return documents.tag_candidates(_docs(spark, base_dir), read_table(spark, base_dir, "concept_tags"))


def latest_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each company's most recent valid document."""
    return documents.latest_documents(_docs(spark, base_dir))


def list_company_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """us-gaap tags of each company's latest document with units and facts per tag."""
    return documents.list_company_tags(_docs(spark, base_dir))


def tag_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies, facts and framed facts per us-gaap tag and unit, and catalogue membership."""
    return documents.tag_usage(_docs(spark, base_dir), read_table(spark, base_dir, "concept_tags"))


def well_formed_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shape test of every framed USD series of the latest documents."""
    return documents.well_formed_series(_docs(spark, base_dir))


def search_unframed_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unframed quarterly USD facts under tags containing 'Cost', to find tags worth cataloguing."""
    return documents.search_unframed_facts(_docs(spark, base_dir), contains="Cost", form="10-Q")


def summarize_unframed_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tag search summarised per company and tag."""
    matches = documents.search_unframed_facts(_docs(spark, base_dir), contains="Cost", form="10-Q")
    return documents.summarize_unframed_tags(matches)


def orphan_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed documents no ticker-map line points to."""
    lines = lists.normalized_ticker_lines(read_table(spark, base_dir, "ticker_map"))
    return documents.orphan_documents(_docs(spark, base_dir), lines)


# Expected-result SQL over fact_docs with DuckDB's JSON functions.
VALID_DOCS_SQL = "SELECT * FROM fact_docs WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END"
LATEST_DOCUMENTS_SQL = """
SELECT cik, arg_max(doc_id, (fetched_at, doc_id)) FILTER (WHERE ok) AS doc_id,
       max(fetched_at) FILTER (WHERE ok) AS fetched_at,
       count(*) FILTER (WHERE ok) AS n_documents, count(*) FILTER (WHERE NOT ok) AS n_corrupt
FROM (SELECT *, (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) AS ok FROM fact_docs)
GROUP BY cik HAVING count(*) FILTER (WHERE ok) > 0
"""
LATEST_BODIES_SQL = f"SELECT d.* FROM fact_docs d JOIN ({LATEST_DOCUMENTS_SQL}) l ON d.doc_id = l.doc_id"
_TAGS = "json_each(d.body, '$.facts.\"us-gaap\"') t"
_FACT_COLUMNS = """
(f.value->>'start')::DATE AS start, (f.value->>'end')::DATE AS "end", (f.value->>'val')::DECIMAL(28,4) AS val,
f.value->>'accn' AS accn, (f.value->>'fy')::INTEGER AS fy, f.value->>'fp' AS fp, f.value->>'form' AS form,
(f.value->>'filed')::DATE AS filed, f.value->>'frame' AS frame
"""
FLATTEN_FACTS_SQL = f"""
SELECT d.doc_id, d.cik, t.key AS tag, t.value->>'description' AS description, u.key AS unit, {_FACT_COLUMNS}
FROM ({VALID_DOCS_SQL}) d, {_TAGS}, json_each(t.value, '$.units') u, json_each(u.value) f
"""
PARSE_COMPANY_FACTS_SQL = f"""
WITH s AS (
  SELECT doc_id, cik, body,
         CASE WHEN NOT (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) THEN 'corrupt'
              WHEN json_type(body, '$.facts') IS DISTINCT FROM 'OBJECT'
                   OR json_array_length(json_keys(body, '$.facts')) = 0 THEN 'empty'
              WHEN json_extract(body, '$.facts."us-gaap"') IS NULL THEN 'no_us_gaap'
              ELSE 'ok' END AS status
  FROM fact_docs
), counts AS (
  SELECT d.doc_id, count(*) AS n_facts,
         count(*) FILTER (WHERE u.key = 'USD' AND f.value->>'frame' IS NOT NULL) AS n_usd_framed
  FROM s d, {_TAGS}, json_each(t.value, '$.units') u, json_each(u.value) f
  WHERE d.status = 'ok' GROUP BY d.doc_id
)
SELECT s.doc_id, s.cik, s.status,
       CASE WHEN s.status <> 'corrupt' THEN s.body->>'entityName' END AS entity_name,
       CASE WHEN s.status = 'ok' THEN COALESCE(json_array_length(json_keys(s.body, '$.facts."us-gaap"')), 0)
            ELSE 0 END::INTEGER AS n_tags,
       COALESCE(c.n_facts, 0) AS n_facts, COALESCE(c.n_usd_framed, 0) AS n_usd_framed
FROM s LEFT JOIN counts c ON s.doc_id = c.doc_id
"""
LIST_COMPANY_TAGS_SQL = f"""
SELECT d.cik, t.key AS tag,
       COALESCE(json_array_length(json_keys(t.value, '$.units')), 0)::INTEGER AS n_units,
       (SELECT COALESCE(sum(json_array_length(u.value)), 0) FROM json_each(t.value, '$.units') u)::BIGINT AS n_facts
FROM ({LATEST_BODIES_SQL}) d, {_TAGS}
"""
TAG_USAGE_SQL = f"""
WITH f AS (
  SELECT d.cik, t.key AS tag, u.key AS unit, f.value->>'frame' AS frame
  FROM ({LATEST_BODIES_SQL}) d, {_TAGS}, json_each(t.value, '$.units') u, json_each(u.value) f
)
SELECT tag, unit, count(DISTINCT cik) AS n_companies, count(*) AS n_facts,
       count(*) FILTER (WHERE frame IS NOT NULL) AS n_framed,
       tag IN (SELECT tag FROM concept_tags) AS in_catalogue
FROM f GROUP BY tag, unit
"""
WELL_FORMED_SERIES_SQL = f"""
WITH f AS (
  SELECT d.cik, t.key AS tag, {_FACT_COLUMNS}
  FROM ({LATEST_BODIES_SQL}) d, {_TAGS}, json_each(t.value, '$.units') u, json_each(u.value) f
  WHERE u.key = 'USD' AND f.value->>'frame' IS NOT NULL
), s AS (
  SELECT cik, tag, count(*) AS n_facts,
         concat_ws(',', CASE WHEN count(start) = 0 THEN 'start' END, CASE WHEN count("end") = 0 THEN 'end' END,
                   CASE WHEN count(val) = 0 THEN 'val' END, CASE WHEN count(accn) = 0 THEN 'accn' END,
                   CASE WHEN count(fy) = 0 THEN 'fy' END, CASE WHEN count(fp) = 0 THEN 'fp' END,
                   CASE WHEN count(form) = 0 THEN 'form' END, CASE WHEN count(filed) = 0 THEN 'filed' END,
                   CASE WHEN count(frame) = 0 THEN 'frame' END) AS missing
  FROM f GROUP BY cik, tag
)
SELECT cik, tag, n_facts, missing, missing = '' AS well_formed FROM s
"""
SEARCH_UNFRAMED_FACTS_SQL = f"""
SELECT d.cik, t.key AS tag, t.value->>'description' AS description,
       (f.value->>'fy')::INTEGER AS fy, f.value->>'fp' AS fp, (f.value->>'end')::DATE AS "end",
       (f.value->>'val')::DECIMAL(28,4) AS val
FROM ({LATEST_BODIES_SQL}) d, {_TAGS}, json_each(t.value, '$.units') u, json_each(u.value) f
WHERE contains(t.key, 'Cost') AND u.key = 'USD' AND f.value->>'form' = '10-Q' AND f.value->>'frame' IS NULL
"""
SUMMARIZE_UNFRAMED_TAGS_SQL = f"""
SELECT cik, tag, max(description) AS description, count(*) AS n_facts,
       string_agg(concat_ws('|', COALESCE(fy::VARCHAR, ''), COALESCE(fp, ''), COALESCE("end"::VARCHAR, ''),
                  COALESCE(CASE WHEN val = trunc(val) THEN trunc(val)::BIGINT::VARCHAR
                                ELSE rtrim(val::VARCHAR, '0') END, '')),
                  ';' ORDER BY fy NULLS LAST, fp NULLS LAST, "end" NULLS LAST, val NULLS LAST) AS facts
FROM ({SEARCH_UNFRAMED_FACTS_SQL}) GROUP BY cik, tag
"""
ORPHAN_DOCUMENTS_SQL = f"""
SELECT doc_id, cik, fetched_at,
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
            THEN TRY_CAST(body->>'cik' AS BIGINT) END AS body_cik
FROM fact_docs WHERE cik NOT IN (SELECT cik FROM ({TICKER_LINES_SQL}))
"""
