"""Small cases with planted faults, on rows built here. All names and numbers are made up."""

import datetime as dt
import json

from pyspark.sql import functions as F

from ledgerlake.catalogue import default_catalogue
from ledgerlake.functions import pad_cik
from ledgerlake.operators import reconcile
from ledgerlake.operators.ordering import with_position
from ledgerlake.schemas import FACT_DOCS
from ledgerlake.sources import documents, lists

D = dt.date


def test_balances_keep_reported_q4(spark):
    raw = spark.createDataFrame(
        [("total_assets", "A", "Assets", None, D(2022, 9, 30), 8, "x1", 2022, "Q3", "10-Q", D(2022, 11, 1), "CY2022Q3I"),
         ("total_assets", "A", "Assets", None, D(2022, 12, 31), 9, "x2", 2022, "FY", "10-K", D(2023, 2, 1), "CY2022Q4I"),
         ("total_assets", "A", "Assets", None, D(2022, 12, 31), 9, "x2", 2022, "FY", "10-K", D(2023, 2, 1), "FY2022")],
        "concept string, ticker string, tag string, start date, end date, val bigint, accn string, fy int, "
        "fp string, form string, filed date, frame string")
    rows = reconcile.clean_balances(raw, default_catalogue(spark)).collect()
    assert sorted((r.frame_quarter, r.val) for r in rows) == [("Q3", 8), ("Q4", 9)]


def test_resolve_watchlist_normalises_both_sides(spark):
    wl = spark.createDataFrame([(1, "aaa"), (2, " AAA "), (3, "ZZZ")], "entry_id long, ticker string")
    tm = spark.createDataFrame([(1, "AAA", "7"), (2, "aaa\r", "42 "), (3, "big", "12345678901")],
                               "line_no long, ticker string, cik string")
    current = lists.read_ticker_map(tm)
    got = {r.ticker: (r.cik, r.resolved) for r in lists.resolve_tickers(lists.watchlist_tickers(wl), current).collect()}
    assert got == {"AAA": ("0000000042", True), "ZZZ": (None, False)}
    assert {r.ticker: r.cik for r in current.collect()}["BIG"] == "12345678901"


def test_pad_cik_never_truncates(spark):
    df = spark.createDataFrame([(" 42\r",), ("0000000042",), ("123456789012",)], "c string")
    assert [r.p for r in df.select(pad_cik("c").alias("p")).collect()] == ["0000000042", "0000000042", "123456789012"]


def test_company_list_splits_on_first_blank_run(spark):
    cl = spark.createDataFrame(
        [(1, "abc  Alpha, Beta Inc. "), (2, "def\tDélta Corp"), (3, "   "), (4, "ghi"), (5, "jkl \t  x  y ")],
        "line_no long, line string")
    got = {r.line_no: (r.ticker, r.company) for r in lists.read_company_list(cl).collect()}
    assert got == {1: ("ABC", "Alpha, Beta Inc."), 2: ("DEF", "Délta Corp"), 4: ("GHI", None), 5: ("JKL", "x  y")}


def test_well_formed_series_drops_series_missing_a_field_everywhere(spark):
    def fact(**kw):
        base = {"start": "2022-01-01", "end": "2022-03-31", "val": 1, "accn": "a", "fy": 2022, "fp": "Q1",
                "form": "10-Q", "filed": "2022-05-01", "frame": "CY2022Q1"}
        base.update(kw)
        return {k: v for k, v in base.items() if v is not None}

    gaap = {
        "NoStart": {"units": {"USD": [fact(start=None), fact(start=None, frame="CY2022Q2")]}},
        "OneMissing": {"units": {"USD": [fact(start=None), fact(frame="CY2022Q2")]}},
    }
    docs = spark.createDataFrame([(1, "0000000001", dt.datetime(2024, 1, 1), json.dumps({"facts": {"us-gaap": gaap}}))],
                                 FACT_DOCS)
    got = {r.tag: (r.n_facts, r.missing, r.well_formed) for r in documents.well_formed_series(docs).collect()}
    assert got == {"NoStart": (2, "start", False), "OneMissing": (2, "", True)}


def test_global_position_is_gap_free_with_repeats_and_nulls(spark):
    rows = [("b", 2), ("a", None), ("a", 1), ("b", 2), (None, 5), ("a", 1)] * 50
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    out = with_position(df, [F.col("k").asc_nulls_last(), F.col("v").asc_nulls_last()], num_partitions=5).collect()
    positions = sorted(r.position for r in out)
    assert positions == list(range(1, len(rows) + 1))
    ordered = [(r.k, r.v) for r in sorted(out, key=lambda r: r.position)]
    key = lambda t: (t[0] is None, t[0] or "", t[1] is None, t[1] or 0)
    assert ordered == sorted(ordered, key=key)
