"""Audit jobs over the raw fact table and the reconciliation's choices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import audit
from ledgerlake.operators.ordering import with_position
from ledgerlake.sources.tables import read_table

# Reading order of stored revenue facts: the notebook's (ticker, fy, form, end),
# then every other column so the order is total.
SORT_FACTS_ORDER = ("ticker", "fy", "form", "end", "tag", "frame", "accn", "filed", "val", "start", "fp")


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_facts")


def _tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "concept_tags")


def incomplete_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why a year has no derived Q4: which of Q1, Q2, Q3 and FY are missing."""
    return audit.incomplete_years(_raw(spark, base_dir), _tags(spark, base_dir))


def negative_derived_quarters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative derived Q4 values of revenue, cost of revenue and operating expense."""
    return audit.negative_derived_quarters(_raw(spark, base_dir), _tags(spark, base_dir))


def reported_vs_derived_q4(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported fourth quarters against those derived from annual totals."""
    return audit.reported_vs_derived_q4(_raw(spark, base_dir), _tags(spark, base_dir))


def winning_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which tag the reconciliation kept per company, concept and frame, and from how many."""
    return audit.winning_tags(_raw(spark, base_dir), _tags(spark, base_dir))


def restated_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods restated with different values, first and latest value."""
    return audit.restated_frames(_raw(spark, base_dir))


def duplicate_raw_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows stored more than once."""
    return audit.duplicate_raw_rows(_raw(spark, base_dir))


def filing_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each filing (ticker, accn) holds in the raw table."""
    return audit.filing_summary(_raw(spark, base_dir))


def concept_coverage_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated companies reporting each concept per frame year."""
    return audit.concept_coverage_approx(_raw(spark, base_dir))


def sort_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored revenue facts numbered in reading order (ticker, fy, form, end, then the rest)."""
    rows = _raw(spark, base_dir).where(F.col("concept") == "revenue").select(*SORT_FACTS_ORDER)
    ranked = with_position(rows, [F.col(c).asc_nulls_last() for c in SORT_FACTS_ORDER])
    return ranked.select("position", *SORT_FACTS_ORDER)


RESTATED_FRAMES_SQL = """
SELECT concept, ticker, tag, frame, count(DISTINCT accn) AS n_filings, count(DISTINCT val) AS n_values,
       arg_min(val, (filed, accn, val)) AS first_val, min(filed) AS first_filed,
       arg_max(val, (filed, accn, val)) AS last_val, max(filed) AS last_filed,
       arg_max(val, (filed, accn, val)) - arg_min(val, (filed, accn, val)) AS change
FROM raw_facts GROUP BY concept, ticker, tag, frame HAVING count(DISTINCT val) > 1
"""

DUPLICATE_RAW_ROWS_SQL = """
SELECT concept, ticker, tag, start, "end", val, accn, fy, fp, form, filed, frame, count(*) AS n_copies
FROM raw_facts GROUP BY ALL HAVING count(*) > 1
"""

FILING_SUMMARY_SQL = """
SELECT ticker, accn, string_agg(DISTINCT form, ',' ORDER BY form) AS forms, min(filed) AS first_filed,
       max(filed) AS last_filed, count(*) AS n_rows, count(DISTINCT frame) AS n_frames,
       count(DISTINCT tag) AS n_tags, count(DISTINCT concept) AS n_concepts, max("end") AS latest_end
FROM raw_facts GROUP BY ticker, accn
"""

# Exact distinct counts; the estimate is compared within a tolerance, not by this SQL.
CONCEPT_COVERAGE_EXACT_SQL = """
SELECT concept, TRY_CAST(NULLIF(regexp_extract(frame, '^CY([0-9]+)', 1), '') AS INTEGER) AS frame_year,
       count(DISTINCT ticker)::DOUBLE AS tickers, count(*) AS rows
FROM raw_facts WHERE frame_year IS NOT NULL GROUP BY ALL
"""

SORT_FACTS_SQL = """
SELECT row_number() OVER (ORDER BY ticker ASC NULLS LAST, fy ASC NULLS LAST, form ASC NULLS LAST,
         "end" ASC NULLS LAST, tag ASC NULLS LAST, frame ASC NULLS LAST, accn ASC NULLS LAST,
         filed ASC NULLS LAST, val ASC NULLS LAST, start ASC NULLS LAST, fp ASC NULLS LAST) AS position,
       ticker, fy, form, "end", tag, frame, accn, filed, val, start, fp
FROM raw_facts WHERE concept = 'revenue'
"""
