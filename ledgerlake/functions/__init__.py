"""Column-level helpers: ticker and cik keys, frame parsing, period arithmetic."""

from ledgerlake.functions.keys import company_facts_url, normalize_ticker, pad_cik
from ledgerlake.functions.periods import (
    frame_quarter,
    frame_year,
    period_duration,
    tag_rank,
)

__all__ = [
    "company_facts_url",
    "frame_quarter",
    "frame_year",
    "normalize_ticker",
    "pad_cik",
    "period_duration",
    "tag_rank",
]
