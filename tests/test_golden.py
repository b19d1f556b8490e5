"""Hand-worked reconciliation cases on small rows built here.

Tickers, filing ids and values are made up. ``Contract`` stands for the
contract-revenue tag and ``Other`` for a tag missing from the catalogue.
"""

import datetime as dt
import json
from collections import defaultdict

import pytest

from ledgerlake.catalogue import default_catalogue
from ledgerlake.operators import audit, reconcile, timeline
from ledgerlake.schemas import FACT_DOCS
from ledgerlake.sources import lists

CONTRACT = "RevenueFromContractWithCustomerExcludingAssessedTax"
ROWS = """\
AAA,Contract,CY2022Q1,2022-01-01,2022-03-31,100,a1,10-Q,2022-05-01
AAA,Revenues,CY2022Q1,2022-01-01,2022-03-31,105,a2,10-Q,2022-08-01
AAA,Contract,CY2022Q2,2022-04-01,2022-06-30,110,a2,10-Q,2022-08-01
AAA,Contract,CY2022Q2,2022-04-01,2022-06-30,112,a3,10-Q/A,2022-09-01
AAA,Contract,CY2022Q3,2022-07-01,2022-09-30,120,a4,10-Q,2022-11-01
AAA,Contract,CY2022Q4,2022-10-01,2022-12-31,999,a5,10-K,2023-02-15
AAA,Contract,CY2022,2022-01-01,2022-12-31,500,a5,10-K,2023-02-15
BBB,Revenues,CY2022Q1,2022-01-01,2022-03-31,10,b1,10-Q,2022-05-01
BBB,Revenues,CY2022Q3,2022-07-01,2022-09-30,30,b2,10-Q,2022-11-01
BBB,Revenues,CY2022Q4,2022-10-01,2022-12-31,40,b3,10-K,2023-02-15
BBB,Revenues,CY2022,2022-01-01,2022-12-31,100,b3,10-K,2023-02-15
CCC,Revenues,CY2022Q1,2022-01-01,2022-03-31,50,c1,10-Q,2022-05-01
CCC,Revenues,CY2022Q2,2022-04-01,2022-06-30,0,c2,10-K,2022-08-15
CCC,Revenues,CY2022Q3,2022-07-01,2022-09-30,70,c3,10-Q,2022-11-01
CCC,Revenues,CY2022,2021-07-01,2022-06-30,100,c2,10-K,2022-08-15
DDD,Other,CY2022Q1,2022-01-01,2022-03-31,1,d2,10-Q,2022-08-01
DDD,Revenues,CY2022Q1,2022-01-01,2022-03-31,2,d1,10-Q,2022-05-01
DDD,Other,CY2022Q2,2022-04-01,2022-06-30,3,d2,10-Q,2022-08-01
"""
RAW_SCHEMA = (
    "concept string, ticker string, tag string, start date, end date, val bigint, accn string, "
    "fy int, fp string, form string, filed date, frame string"
)


def parsed_rows():
    out = []
    for line in ROWS.splitlines():
        ticker, tag, frame, start, end, val, accn, form, filed = line.split(",")
        tag = CONTRACT if tag == "Contract" else tag
        fp = frame[6:8] if len(frame) > 6 else "FY"
        out.append((ticker, tag, frame, dt.date.fromisoformat(start), dt.date.fromisoformat(end), int(val),
                    accn, form, dt.date.fromisoformat(filed), fp))
    return out


@pytest.fixture(scope="module")
def raw(spark):
    rows = [("revenue", t, tag, s, e, v, a, 2022, fp, form, filed, frame)
            for t, tag, frame, s, e, v, a, form, filed, fp in parsed_rows()]
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.fixture(scope="module")
def catalogue(spark):
    return default_catalogue(spark)


def by_quarter(rows, value="val"):
    out = defaultdict(dict)
    for r in rows:
        out[r.ticker][r.frame_quarter] = int(getattr(r, value))
    return dict(out)


def test_clean_revenue_golden(raw, catalogue):
    rows = reconcile.clean_concept(raw, catalogue, "revenue").collect()
    assert by_quarter(rows) == {
        "AAA": {"Q1": 100, "Q2": 112, "Q3": 120, "Q4": 168},
        "BBB": {"Q1": 10, "Q3": 30},
        "CCC": {"Q1": 50, "Q2": 0, "Q3": 70, "Q4": -20},
        "DDD": {"Q1": 2, "Q2": 3},
    }
    q4 = [r for r in rows if r.ticker == "AAA" and r.frame_quarter == "Q4"][0]
    assert (q4.end, q4.filed, q4.form) == (dt.date(2022, 12, 31), dt.date(2023, 2, 15), "10-K")


def test_repeated_rows_change_nothing(raw, catalogue):
    once = sorted(reconcile.reconcile_quarterly(raw, catalogue).collect())
    twice = sorted(reconcile.reconcile_quarterly(raw.unionByName(raw), catalogue).collect())
    assert once == twice


def documents_for(spark):
    """One made-up company-facts document per ticker, with cik 1-4."""
    facts = defaultdict(lambda: defaultdict(list))
    for t, tag, frame, s, e, v, a, form, filed, fp in parsed_rows():
        facts[t][tag].append({"start": s.isoformat(), "end": e.isoformat(), "val": v, "accn": a, "fy": 2022,
                              "fp": fp, "form": form, "filed": filed.isoformat(), "frame": frame})
    docs = []
    for i, t in enumerate(sorted(facts), start=1):
        gaap = {tag: {"description": f"{tag} note", "units": {"USD": fs}} for tag, fs in facts[t].items()}
        body = json.dumps({"cik": i, "entityName": f"{t} Made Up Inc.", "facts": {"us-gaap": gaap}})
        docs.append((i, f"{i:010d}", dt.datetime(2024, 1, 1), body))
    companies = spark.createDataFrame(
        [(i, f"{t.lower()}  {t} Made Up Inc.") for i, t in enumerate(sorted(facts), start=1)],
        "line_no long, line string")
    ticker_map = spark.createDataFrame([(i, t.lower(), str(i)) for i, t in enumerate(sorted(facts), start=1)],
                                       "line_no long, ticker string, cik string")
    universe = lists.company_universe(lists.read_company_list(companies), lists.read_ticker_map(ticker_map))
    return spark.createDataFrame(docs, FACT_DOCS), universe


def test_revenue_timeline_golden(spark, catalogue):
    docs, universe = documents_for(spark)
    rows = timeline.revenue_timeline(docs, universe, catalogue).collect()
    assert by_quarter(rows, "estimated_revenue") == {
        "AAA": {"Q1": 105, "Q2": 110, "Q3": 120, "Q4": 165, "FY": 500},
        "BBB": {"Q1": 10, "Q3": 30, "FY": 100},
        "CCC": {"Q1": 50, "Q2": 0, "Q3": 70, "Q4": -20, "FY": 100},
        "DDD": {"Q1": 2},
    }
    aaa = {r.frame_quarter: r.duration for r in rows if r.ticker == "AAA"}
    assert aaa == {"Q1": 89, "Q2": 90, "Q3": 91, "Q4": 91, "FY": 364}
    ccc_q4 = [r for r in rows if r.ticker == "CCC" and r.frame_quarter == "Q4"][0]
    assert (ccc_q4.start, ccc_q4.end, ccc_q4.duration) == (dt.date(2022, 10, 1), dt.date(2022, 6, 30), -93)
    assert {r.company for r in rows if r.ticker == "AAA"} == {"AAA Made Up Inc."}


def test_winning_tags_golden(raw, catalogue):
    rows = {(r.ticker, r.frame): r for r in audit.winning_tags(raw, catalogue).collect()}
    q1, q2, other = rows["AAA", "CY2022Q1"], rows["AAA", "CY2022Q2"], rows["DDD", "CY2022Q2"]
    assert (q1.tag, q1.n_candidates, q1.n_tags, q1.fallback) == (CONTRACT, 2, 2, False)
    assert (q2.n_candidates, q2.n_tags) == (2, 1)
    assert (other.tag, other.tag_rank, other.fallback) == ("Other", None, True)


def test_restated_frames_golden(raw):
    (row,) = audit.restated_frames(raw).collect()
    assert (row.ticker, row.frame, row.n_filings, row.first_val, row.last_val, row.change) == ("AAA", "CY2022Q2", 2, 110, 112, 2)


def test_incomplete_and_negative_years_golden(raw, catalogue):
    missing = {r.ticker: (r.missing, r.has_reported_q4) for r in audit.incomplete_years(raw, catalogue).collect()}
    assert missing == {"BBB": ("Q2", True), "DDD": ("Q3,FY", False)}
    (row,) = audit.negative_derived_quarters(raw, catalogue).collect()
    assert (row.ticker, row.val, row.fy_val, row.q1_val, row.q2_val, row.q3_val) == ("CCC", -20, 100, 50, 0, 70)


def test_reported_vs_derived_q4_golden(raw, catalogue):
    (row,) = audit.reported_vs_derived_q4(raw, catalogue).collect()
    assert (row.ticker, row.reported_val, row.derived_val, row.diff) == ("AAA", 999, 168, -831)


def test_reconciled_periods_golden(raw, catalogue):
    rows = reconcile.reconciled_periods(raw.unionByName(raw), catalogue).collect()
    assert by_quarter(rows) == {
        "AAA": {"Q1": 100, "Q2": 112, "Q3": 120, "Q4": 168, "FY": 500},
        "BBB": {"Q1": 10, "Q3": 30, "FY": 100},
        "CCC": {"Q1": 50, "Q2": 0, "Q3": 70, "Q4": -20, "FY": 100},
        "DDD": {"Q1": 2, "Q2": 3},
    }
    assert [r.frame_quarter for r in rows if r.derived] == ["Q4", "Q4"]
    (q4,) = [r for r in rows if r.derived and r.ticker == "AAA"]
    assert (q4.start, q4.end, q4.duration, q4.form) == (dt.date(2022, 10, 1), dt.date(2022, 12, 31), 91, None)
