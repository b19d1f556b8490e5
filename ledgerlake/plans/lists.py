"""Jobs over the ticker map, company list and watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources import lists
from ledgerlake.sources.tables import read_table


def _current_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return lists.read_ticker_map(read_table(spark, base_dir, "ticker_map"))


def read_ticker_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current zero-padded cik per normalised ticker."""
    return _current_map(spark, base_dir)


def read_company_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticker and company name per non-empty company-list line."""
    return lists.read_company_list(read_table(spark, base_dir, "company_list"))


def resolve_watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cik of each watchlist ticker; unresolved tickers are logged and reported with a null cik."""
    tickers = lists.watchlist_tickers(read_table(spark, base_dir, "watchlist"))
    resolved = lists.resolve_tickers(tickers, _current_map(spark, base_dir))
    lists.log_unresolved(resolved)
    return resolved


def company_universe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company-list companies with their cik, limited to tickers the map knows."""
    companies = lists.read_company_list(read_table(spark, base_dir, "company_list"))
    return lists.company_universe(companies, _current_map(spark, base_dir))


def company_facts_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The company-facts request address of every resolved watchlist ticker."""
    tickers = lists.watchlist_tickers(read_table(spark, base_dir, "watchlist"))
    return lists.company_facts_urls(lists.resolve_tickers(tickers, _current_map(spark, base_dir)))


def ticker_map_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickers with several ciks and ciks with several tickers in the ticker map."""
    return lists.ticker_map_conflicts(read_table(spark, base_dir, "ticker_map"))


# Expected-result SQL. Blanks are spaces, tabs, carriage returns and line feeds.
_TRIM = "trim({c}, ' ' || chr(9) || chr(13) || chr(10))"
_PAD = "CASE WHEN length({t}) >= 10 THEN {t} ELSE lpad({t}, 10, '0') END"
TICKER_LINES_SQL = (
    f"SELECT line_no, upper({_TRIM.format(c='ticker')}) AS ticker, "
    f"{_PAD.format(t=_TRIM.format(c='cik'))} AS cik FROM ticker_map"
)
READ_TICKER_MAP_SQL = f"SELECT ticker, arg_max(cik, line_no) AS cik FROM ({TICKER_LINES_SQL}) GROUP BY ticker"
READ_COMPANY_LIST_SQL = f"""
SELECT line_no, upper(regexp_extract(l, '^(\\S+)', 1)) AS ticker,
       NULLIF({_TRIM.format(c="regexp_extract(l, '^\\S+\\s+(.*)$', 1)")}, '') AS company
FROM (SELECT line_no, {_TRIM.format(c='line')} AS l FROM company_list) WHERE l <> ''
"""
WATCHLIST_SQL = f"SELECT DISTINCT upper({_TRIM.format(c='ticker')}) AS ticker FROM watchlist"
RESOLVE_WATCHLIST_SQL = f"""
SELECT w.ticker, m.cik, m.cik IS NOT NULL AS resolved
FROM ({WATCHLIST_SQL}) w LEFT JOIN ({READ_TICKER_MAP_SQL}) m ON w.ticker = m.ticker
"""
COMPANY_UNIVERSE_SQL = f"""
SELECT c.line_no, c.ticker, c.company, m.cik
FROM ({READ_COMPANY_LIST_SQL}) c JOIN ({READ_TICKER_MAP_SQL}) m ON c.ticker = m.ticker
"""
COMPANY_FACTS_URLS_SQL = f"""
SELECT ticker, cik, 'https://data.sec.gov/api/xbrl/companyfacts/CIK' || cik || '.json' AS url
FROM ({RESOLVE_WATCHLIST_SQL}) WHERE resolved
"""
TICKER_MAP_CONFLICTS_SQL = f"""
WITH l AS ({TICKER_LINES_SQL})
SELECT 'ticker' AS kind, ticker AS value, count(DISTINCT cik)::INTEGER AS n_members,
       string_agg(DISTINCT cik, ',' ORDER BY cik) AS members, arg_max(cik, line_no) AS current
FROM l GROUP BY ticker HAVING count(DISTINCT cik) > 1
UNION ALL
SELECT 'cik', cik, count(DISTINCT ticker)::INTEGER, string_agg(DISTINCT ticker, ',' ORDER BY ticker), NULL
FROM l GROUP BY cik HAVING count(DISTINCT ticker) > 1
"""
