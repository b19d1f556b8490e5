"""Calendar frames and periods of reported facts.

A frame is the calendar period assigned to a fact: ``CY2022`` (a year),
``CY2022Q1`` (a quarter) or ``CY2022Q1I`` (an instant at the quarter's end).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quarter labels of the reconciled tables, in calendar order.
QUARTERS = ("Q1", "Q2", "Q3", "Q4")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def frame_year(frame: Column | str) -> Column:
    """Integer after ``CY``; null for frames not starting with ``CY`` and digits."""
    digits = F.regexp_extract(_col(frame), r"^CY([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def frame_quarter(frame: Column | str) -> Column:
    """``Q`` and the digit after the year, otherwise ``FY``; a trailing ``I`` is ignored.

    Null for frames that have no ``CY`` year, so they never pass as a year.
    """
    f = _col(frame)
    q = F.regexp_extract(f, r"^CY[0-9]+(Q[0-9])", 1)
    return F.when(frame_year(f).isNotNull(), F.when(q != "", q).otherwise(F.lit("FY")))


def period_duration(start: Column | str, end: Column | str) -> Column:
    """Days from start to end, without counting the first day (Jan 1 to Mar 31 is 89)."""
    return F.datediff(_col(end), _col(start))


def tag_rank(tag: Column | str, tags: Sequence[str]) -> Column:
    """1-based position of ``tag`` in an ordered tag list, null when unlisted."""
    pos = F.array_position(F.array(*[F.lit(t) for t in tags]), _col(tag))
    return F.when(pos > 0, pos.cast("int"))
