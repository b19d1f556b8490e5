"""Normalisation of the keys shared between tables: tickers and ciks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around tickers and ciks: blanks, tabs, carriage returns
# and line feeds, as published ticker lists carry all of them.
_EDGE_SPACE = r"^[\s]+|[\s]+$"

# Address of one company's company-facts document; the cik is zero-padded to 10.
COMPANY_FACTS_URL = "https://data.sec.gov/api/xbrl/companyfacts/CIK{cik}.json"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, carriage returns included."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_ticker(c: Column | str) -> Column:
    """Trimmed, upper-cased ticker; the join key between every table."""
    return F.upper(strip_space(c))


def pad_cik(c: Column | str) -> Column:
    """Trimmed cik, left-padded with zeros to 10 characters and never truncated.

    Plain ``lpad`` cuts longer values, so the target width grows with the value.
    """
    s = strip_space(c)
    return F.lpad(s, F.greatest(F.length(s), F.lit(10)), "0")


def company_facts_url(padded_cik: Column | str) -> Column:
    """Request address of the company-facts document of a padded cik."""
    prefix, suffix = COMPANY_FACTS_URL.split("{cik}")
    return F.concat(F.lit(prefix), _col(padded_cik), F.lit(suffix))
