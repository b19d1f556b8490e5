"""Readers of the published ticker list, the company list and the watchlist.

All three are small text lists with dirty keys; joins between them are left to
Spark's size-based join choice, as neither side is large. Tickers are trimmed and
upper-cased everywhere, ciks trimmed and zero-padded to 10 characters, so
lookups never depend on the case or blanks of either side.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.keys import company_facts_url, normalize_ticker, pad_cik, strip_space
from ledgerlake.operators.ordering import with_position
from ledgerlake.session import checkpoint_root

log = logging.getLogger(__name__)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no`` and ``line`` of a text file; only line feeds end lines, and splits of a large file are read in parallel."""
    checkpoint_root(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("read"),
    )
    return with_position(lines, [F.col("file"), F.col("block"), F.col("read")], "line_no").select("line_no", "line")


def import_ticker_list(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, ticker, cik`` of a published ticker list: a ticker, a tab and a cik per line.

    Lines without a tab have no cik. Only white space around the values goes.
    """
    tab = F.instr("line", "\t")
    return read_lines(spark, path).select(
        "line_no", _trimmed(F.substring_index("line", "\t", 1)).alias("ticker"),
        F.when(tab > 0, _trimmed(F.substring("line", tab + 1, F.length("line")))).alias("cik"),
    )


def import_company_list(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line`` of a published company list, without white space around the lines."""
    return read_lines(spark, path).select("line_no", _trimmed(F.col("line")).alias("line"))


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\r"))


def normalized_ticker_lines(ticker_map: DataFrame) -> DataFrame:
    """Every ticker-map line as (line_no, ticker, cik), normalised."""
    return ticker_map.select(
        "line_no", normalize_ticker("ticker").alias("ticker"), pad_cik("cik").alias("cik")
    )


def read_ticker_map(ticker_map: DataFrame) -> DataFrame:
    """One current cik per ticker: the cik of the ticker's last line."""
    lines = normalized_ticker_lines(ticker_map)
    return lines.groupBy("ticker").agg(F.max_by("cik", "line_no").alias("cik"))


def read_company_list(company_list: DataFrame) -> DataFrame:
    """Ticker (first word, upper-cased) and company name (the rest, trimmed) per non-empty line."""
    line = strip_space("line")
    name = F.trim(F.regexp_extract(line, r"^\S+\s+(.*)$", 1))
    return (
        company_list.where(line != "")
        .select(
            "line_no",
            F.upper(F.regexp_extract(line, r"^(\S+)", 1)).alias("ticker"),
            F.when(strip_space(name) != "", strip_space(name)).alias("company"),
        )
    )


def watchlist_tickers(watchlist: DataFrame) -> DataFrame:
    """Distinct normalised watchlist tickers; repeated entries count once."""
    return watchlist.select(normalize_ticker("ticker").alias("ticker")).distinct()


def resolve_tickers(tickers: DataFrame, current_map: DataFrame) -> DataFrame:
    """(ticker, cik, resolved) per ticker; cik is null for tickers the map lacks."""
    resolved = tickers.join(current_map, "ticker", "left")
    return resolved.select("ticker", "cik", F.col("cik").isNotNull().alias("resolved"))


def log_unresolved(resolved: DataFrame) -> int:
    """Log every ticker that did not resolve, and return how many there are.

    Rows come to the driver partition by partition, so it never holds them all.
    """
    n = 0
    for row in resolved.where(~F.col("resolved")).select("ticker").orderBy("ticker").toLocalIterator():
        log.warning("watchlist ticker %s has no cik in the ticker map and is skipped", row.ticker)
        n += 1
    return n


def company_universe(companies: DataFrame, current_map: DataFrame) -> DataFrame:
    """Company-list lines whose ticker is in the map, with the cik attached."""
    return companies.join(current_map, "ticker", "inner").select(
        "line_no", "ticker", "company", "cik"
    )


def company_facts_urls(resolved: DataFrame) -> DataFrame:
    """Request address per resolved ticker; tickers sharing a cik share the address."""
    return resolved.where(F.col("resolved")).select("ticker", "cik", company_facts_url("cik").alias("url"))


def ticker_map_conflicts(ticker_map: DataFrame) -> DataFrame:
    """Tickers whose lines point at several ciks, and ciks listed under several tickers."""
    lines = normalized_ticker_lines(ticker_map)

    def conflicts(kind: str, key: str, member: str, current) -> DataFrame:
        g = lines.groupBy(key).agg(
            F.array_sort(F.collect_set(member)).alias("members"),
            current.alias("current"),
        )
        return g.where(F.size("members") > 1).select(
            F.lit(kind).alias("kind"), F.col(key).alias("value"),
            F.size("members").alias("n_members"), F.array_join("members", ",").alias("members"),
            "current",
        )

    by_ticker = conflicts("ticker", "ticker", "cik", F.max_by("cik", "line_no"))
    by_cik = conflicts("cik", "cik", "ticker", F.lit(None).cast("string"))
    return by_ticker.unionByName(by_cik)
