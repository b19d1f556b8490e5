"""Presentation jobs: income statement, balance series and the dashboard's tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.catalogue import ALL_CONCEPTS, BALANCE_CONCEPTS, FLOW_CONCEPTS
from ledgerlake.operators import fiscal, reconcile, statements
from ledgerlake.plans.layers import publish_dataset
from ledgerlake.sources.tables import read_table

# The company charted by the history report: the one with the most filings.
HISTORY_TICKER = "VRQX"


def _income(spark: SparkSession, base_dir: str, concepts: Sequence[str] = FLOW_CONCEPTS, watched: bool = False) -> DataFrame:
    """The income table of some concepts, for all companies or those on the watchlist; both are filtered before any shuffle."""
    raw = read_table(spark, base_dir, "raw_facts")
    tags = read_table(spark, base_dir, "concept_tags")
    if watched:
        raw = statements.filter_tickers(raw, read_table(spark, base_dir, "watchlist"))
    return statements.income_statement(reconcile.reconcile_quarterly(raw, tags, concepts), concepts)


def income_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide income table: six flow concepts per company and quarter end date,
    published as ``presentation.income_statement``."""
    return publish_dataset(spark, _income(spark, base_dir), "presentation", "income_statement")


def balance_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """The balance series: four balances per company and balance date,
    published as ``presentation.balance_sheet``."""
    return publish_dataset(spark, _balances(spark, base_dir), "presentation", "balance_sheet")


def fill_gross_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Income rows with gross profit filled from revenue minus cost of revenue."""
    return statements.fill_gross_profit(_income(spark, base_dir))


def income_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's data: filled income rows of the watchlist tickers."""
    return statements.fill_gross_profit(_income(spark, base_dir, watched=True))


def annual_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual totals beside the balances at the year's end, published as ``presentation.annual_report``."""
    raw = read_table(spark, base_dir, "raw_facts")
    kept = reconcile.kept_frames(raw, read_table(spark, base_dir, "concept_tags"), ALL_CONCEPTS)
    return publish_dataset(spark, statements.annual_report(kept), "presentation", "annual_report")


def fiscal_quarters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarters of flow concepts by their own dates, for every fiscal calendar."""
    return fiscal.fiscal_quarters(read_table(spark, base_dir, "raw_facts"), read_table(spark, base_dir, "concept_tags"))


def company_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing-year results and latest balances per company, published as ``presentation.health``."""
    health = fiscal.company_health(read_table(spark, base_dir, "raw_facts"), read_table(spark, base_dir, "concept_tags"))
    return publish_dataset(spark, health, "presentation", "health")


def annual_income_10k(spark: SparkSession, base_dir: str) -> DataFrame:
    """Income rows sourced exactly from an annual report (derived Q4s, not annual totals)."""
    return statements.filter_form(_income(spark, base_dir), "10-K")


def ticker_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history of the most-filed company, positioned by end date."""
    return statements.ticker_history(_income(spark, base_dir), HISTORY_TICKER)


def distinct_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickers offered by the dashboard with their period counts and date ranges."""
    return statements.distinct_tickers(_income(spark, base_dir))


def net_income_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard chart: net income by ticker and end date for watchlist tickers."""
    return statements.metric_series(_income(spark, base_dir, ["net_income"], watched=True), "ticker", "end_date", "net_income")


def gross_profit_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exploration chart: reported gross profit of annual-form rows by ticker and end date."""
    income = statements.filter_form(_income(spark, base_dir), "10-K")
    return statements.metric_series(income, "ticker", "end_date", "gross_profit")


def _balances(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_table(spark, base_dir, "raw_facts")
    tags = read_table(spark, base_dir, "concept_tags")
    return statements.balance_sheet(reconcile.clean_balances(raw, tags, BALANCE_CONCEPTS))


def balance_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Liabilities to assets, debt to assets and cash to liabilities per company and balance date."""
    return statements.balance_ratios(_balances(spark, base_dir))


def gross_margin_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross margin per company and quarter end from the filled income rows."""
    income = _income(spark, base_dir, ["revenue", "cost_of_revenue", "gross_profit"])
    return statements.gross_margin_series(statements.fill_gross_profit(income))


def cash_runway(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarters of operating expense that each reported cash balance covers."""
    return statements.cash_runway(_balances(spark, base_dir), _income(spark, base_dir))


def revenue_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean revenue per company and quarter against the same quarter a year earlier."""
    raw = read_table(spark, base_dir, "raw_facts")
    tags = read_table(spark, base_dir, "concept_tags")
    return statements.year_over_year(reconcile.clean_concept(raw, tags, "revenue"))
