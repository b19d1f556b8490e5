"""Revenue timeline jobs: from listed companies' latest documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import reconcile, timeline
from ledgerlake.plans.documents import LATEST_BODIES_SQL
from ledgerlake.plans.lists import COMPANY_UNIVERSE_SQL
from ledgerlake.sources import lists
from ledgerlake.sources.tables import read_table

SAMPLE_SIZE = 5
SAMPLE_SEED = 42


def _companies(spark: SparkSession, base_dir: str) -> DataFrame:
    companies = lists.read_company_list(read_table(spark, base_dir, "company_list"))
    current = lists.read_ticker_map(read_table(spark, base_dir, "ticker_map"))
    return lists.company_universe(companies, current)


def _timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeline.revenue_timeline(
        read_table(spark, base_dir, "fact_docs"), _companies(spark, base_dir),
        read_table(spark, base_dir, "concept_tags"), bound_by=read_table(spark, base_dir, "company_list"),
    )


def revenue_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly and annual revenue per listed company, with periods and durations."""
    return _timeline(spark, base_dir)


def revenue_wide_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timeline revenue per company and year, one column per period."""
    return timeline.revenue_wide_by_year(
        read_table(spark, base_dir, "fact_docs"), _companies(spark, base_dir),
        read_table(spark, base_dir, "concept_tags"), bound_by=read_table(spark, base_dir, "company_list"),
    )


def timeline_revenue_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The timeline chart: mean quarterly revenue by company and quarter end."""
    return timeline.revenue_series(_timeline(spark, base_dir))


def sample_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to five tickers drawn for charting, weighted by their number of timeline rows."""
    return timeline.sample_tickers(_timeline(spark, base_dir), SAMPLE_SIZE, SAMPLE_SEED)


def quarter_duration_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timeline quarters shorter than 80 or longer than 100 days."""
    return timeline.duration_outliers(_timeline(spark, base_dir))


def revenue_reconciliation_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the stored clean revenue and the document timeline disagree, quarter by quarter."""
    raw = read_table(spark, base_dir, "raw_facts")
    tags = read_table(spark, base_dir, "concept_tags")
    clean = reconcile.clean_concept(raw, tags, "revenue")
    return timeline.reconciliation_diff(clean, _timeline(spark, base_dir))


# Expected-result SQL of the timeline over DuckDB's JSON functions.
TIMELINE_PIVOT_SQL = f"""
WITH companies AS ({COMPANY_UNIVERSE_SQL}),
tickers AS (SELECT DISTINCT ticker, cik FROM companies),
tl AS (SELECT tag, min(tag_rank) AS tag_rank FROM concept_tags WHERE catalogue = 'timeline' GROUP BY tag),
facts AS (
  SELECT k.ticker, t.key AS tag, tl.tag_rank,
         (f.value->>'start')::DATE AS start, (f.value->>'end')::DATE AS "end",
         (f.value->>'val')::DECIMAL(28,4) AS val, f.value->>'accn' AS accn, (f.value->>'fy')::INTEGER AS fy,
         f.value->>'fp' AS fp, f.value->>'form' AS form, (f.value->>'filed')::DATE AS filed,
         f.value->>'frame' AS frame
  FROM ({LATEST_BODIES_SQL}) d JOIN tickers k ON d.cik = k.cik,
       json_each(d.body, '$.facts."us-gaap"') t, json_each(t.value, '$.units.USD') f, tl
  WHERE tl.tag = t.key AND f.value->>'frame' IS NOT NULL
), series AS (
  SELECT ticker, tag FROM facts GROUP BY ticker, tag
  HAVING count(start) > 0 AND count("end") > 0 AND count(val) > 0 AND count(accn) > 0 AND count(fy) > 0
     AND count(fp) > 0 AND count(form) > 0 AND count(filed) > 0 AND count(frame) > 0
), ranked AS (
  SELECT f.*, row_number() OVER (PARTITION BY f.ticker, f.frame ORDER BY f.tag_rank, f.form NULLS LAST,
           f.filed DESC NULLS LAST, f.accn DESC NULLS LAST, f.val DESC NULLS LAST) AS rn
  FROM facts f JOIN series s ON f.ticker = s.ticker AND f.tag = s.tag
), frames AS (
  SELECT ticker, frame,
         TRY_CAST(NULLIF(regexp_extract(frame, '^CY([0-9]+)', 1), '') AS INTEGER) AS frame_year,
         COALESCE(NULLIF(regexp_extract(frame, '^CY[0-9]+(Q[0-9])', 1), ''), 'FY') AS frame_quarter,
         arg_min(val, rn) FILTER (WHERE val IS NOT NULL) AS val,
         arg_min(start, rn) FILTER (WHERE start IS NOT NULL) AS start,
         arg_min("end", rn) FILTER (WHERE "end" IS NOT NULL) AS "end"
  FROM ranked GROUP BY ticker, frame
), years AS (
  SELECT ticker, frame_year,
         max({{'frame': frame, 'val': val, 'start': start, 'end': "end"}}) FILTER (WHERE frame_quarter = 'FY') AS fy,
         max({{'frame': frame, 'val': val, 'start': start, 'end': "end"}}) FILTER (WHERE frame_quarter = 'Q1') AS q1,
         max({{'frame': frame, 'val': val, 'start': start, 'end': "end"}}) FILTER (WHERE frame_quarter = 'Q2') AS q2,
         max({{'frame': frame, 'val': val, 'start': start, 'end': "end"}}) FILTER (WHERE frame_quarter = 'Q3') AS q3
  FROM frames WHERE frame_year IS NOT NULL GROUP BY ticker, frame_year
)
SELECT ticker, frame_year, fy.val AS fy, q1.val AS q1, q2.val AS q2, q3.val AS q3,
       CAST(fy.val - (q1.val + q2.val + q3.val) AS DECIMAL(28,4)) AS q4,
       fy.start AS fy_start, q1.start AS q1_start, q2.start AS q2_start, q3.start AS q3_start,
       (q3."end" + INTERVAL 1 DAY)::DATE AS q4_start,
       fy."end" AS fy_end, q1."end" AS q1_end, q2."end" AS q2_end, q3."end" AS q3_end, fy."end" AS q4_end
FROM years
"""

REVENUE_WIDE_BY_YEAR_SQL = f"""
SELECT ticker, frame_year, fy, q1, q2, q3, q4 FROM ({TIMELINE_PIVOT_SQL})
WHERE fy IS NOT NULL OR q1 IS NOT NULL OR q2 IS NOT NULL OR q3 IS NOT NULL
"""

REVENUE_TIMELINE_SQL = f"""
WITH p AS ({TIMELINE_PIVOT_SQL}), long AS (
  SELECT ticker, frame_year, 'FY' AS frame_quarter, fy AS estimated_revenue, fy_start AS start, fy_end AS "end" FROM p
  UNION ALL SELECT ticker, frame_year, 'Q1', q1, q1_start, q1_end FROM p
  UNION ALL SELECT ticker, frame_year, 'Q2', q2, q2_start, q2_end FROM p
  UNION ALL SELECT ticker, frame_year, 'Q3', q3, q3_start, q3_end FROM p
  UNION ALL SELECT ticker, frame_year, 'Q4', q4, q4_start, q4_end FROM p
)
SELECT c.company, l.ticker, l.frame_year, l.frame_quarter, l.estimated_revenue, l.start, l."end",
       CAST(l."end" - l.start AS INTEGER) AS duration
FROM long l JOIN ({COMPANY_UNIVERSE_SQL}) c ON l.ticker = c.ticker
WHERE l.estimated_revenue IS NOT NULL AND l.start IS NOT NULL AND l."end" IS NOT NULL
"""

TIMELINE_REVENUE_SERIES_SQL = f"""
SELECT company, "end", avg(estimated_revenue)::DOUBLE AS revenue, count(*) AS n_points
FROM ({REVENUE_TIMELINE_SQL}) WHERE frame_quarter <> 'FY' GROUP BY company, "end"
"""

QUARTER_DURATION_OUTLIERS_SQL = f"""
SELECT * FROM ({REVENUE_TIMELINE_SQL})
WHERE frame_quarter IN ('Q1', 'Q2', 'Q3', 'Q4') AND (duration < 80 OR duration > 100)
"""
