"""Insert-only merge of documents into the raw store, on small documents built here.

All companies, tickers, filings and values below are made up for the tests.
"""

import json

import pytest

from ledgerlake.catalogue import default_catalogue
from ledgerlake.plans import ingest
from ledgerlake.schemas import FACT_DOCS
from ledgerlake.sources import store

import datetime as dt


def doc(doc_id, cik, facts, fetched="2024-01-01 00:00:00", body=None):
    if body is None:
        body = json.dumps({"cik": int(cik), "entityName": "Made Up Corp", "facts": facts})
    return (doc_id, cik, dt.datetime.fromisoformat(fetched), body)


def revenue_facts(*rows):
    """us-gaap Revenues facts in USD: rows of (accn, frame, val)."""
    facts = [{"start": "2022-01-01", "end": "2022-12-31", "val": v, "accn": a, "fy": 2022, "fp": "FY",
              "form": "10-K", "filed": "2023-02-01", "frame": f} for a, f, v in rows]
    return {"us-gaap": {"Revenues": {"label": "Revenues", "description": "d", "units": {"USD": facts}}}}


@pytest.fixture()
def inputs(spark):
    ticker_map = spark.createDataFrame([(1, "aaa ", "42\r")], "line_no long, ticker string, cik string")
    watchlist = spark.createDataFrame([(1, "AAA"), (2, " aaa"), (3, "ZZZ")], "entry_id long, ticker string")
    return ticker_map, watchlist, default_catalogue(spark)


def load(spark, inputs, store_path, docs):
    ticker_map, watchlist, tags = inputs
    df = spark.createDataFrame(docs, FACT_DOCS)
    return ingest.ingest_company_facts(spark, df, watchlist, ticker_map, tags, store_path)


def stored(spark, path):
    return sorted((r.accn, r.frame, int(r.val)) for r in store.read_store(spark, path).collect())


def test_merge_sequence_is_insert_only(spark, inputs, tmp_path):
    path = str(tmp_path / "raw")
    first = [doc(1, "0000000042", revenue_facts(("x1", "CY2021", 5), ("x1", "CY2022", 6)))]
    assert load(spark, inputs, path, first).added.count() == 2
    assert load(spark, inputs, path, first).added.count() == 0
    load(spark, inputs, path, [doc(2, "0000000042", revenue_facts(("x1", "CY2022", 7)))])
    load(spark, inputs, path, [doc(3, "0000000042", revenue_facts(("x1", "CY2020", 4)))])
    assert stored(spark, path) == [("x1", "CY2021", 5), ("x1", "CY2022", 6)]
    load(spark, inputs, path, [doc(4, "0000000042", revenue_facts(("x2", "CY2022", 7)))])
    assert stored(spark, path) == [("x1", "CY2021", 5), ("x1", "CY2022", 6), ("x2", "CY2022", 7)]


def test_earliest_document_wins_within_a_batch(spark, inputs, tmp_path):
    path = str(tmp_path / "raw")
    docs = [
        doc(7, "0000000042", revenue_facts(("x1", "CY2022", 9)), fetched="2024-03-01 00:00:00"),
        doc(8, "0000000042", revenue_facts(("x1", "CY2022", 6), ("x1", "CY2022", 6)), fetched="2024-02-01 00:00:00"),
    ]
    rows = load(spark, inputs, path, docs).added.collect()
    assert sorted(int(r.val) for r in rows) == [6, 6]
    assert all(r.concept == "revenue" and r.ticker == "AAA" for r in rows)


def test_unusable_documents_load_nothing(spark, inputs, tmp_path):
    path = str(tmp_path / "raw")
    eur = {"us-gaap": {"Revenues": {"units": {"EUR": [{"end": "2022-12-31", "val": 1, "accn": "e", "frame": "CY2022"}]}}}}
    unframed = revenue_facts(("u", None, 3))
    docs = [
        doc(1, "0000000042", None, body="{}"),
        doc(2, "0000000042", {"dei": {}}),
        doc(3, "0000000042", eur),
        doc(4, "0000000042", {"us-gaap": {"Revenues": {"units": {"USD": []}}}}),
        doc(5, "0000000042", unframed),
        # Deliberately truncated JSON, made up for the test.
        doc(6, "0000000042", None, body='{"cik": 42, "facts": {"us-gaap": {"Reven'),
    ]
    result = load(spark, inputs, path, docs)
    assert result.added.count() == 0
    assert [r.doc_id for r in spark.read.parquet(result.quarantine_path).collect()] == [6]
    assert [r.ticker for r in spark.read.parquet(result.unresolved_path).collect()] == ["ZZZ"]


def test_two_revenue_tags_load_two_rows(spark, inputs, tmp_path):
    facts = {"us-gaap": {
        tag: {"units": {"USD": [{"start": "2022-01-01", "end": "2022-12-31", "val": v, "accn": "x9", "fy": 2022,
                                 "fp": "FY", "form": "10-K", "filed": "2023-02-01", "frame": "CY2022"}]}}
        for tag, v in (("Revenues", 10), ("SalesRevenueNet", 11))
    } | {"Goodwill": {"units": {"USD": [{"end": "2022-12-31", "val": 1, "accn": "x9", "frame": "CY2022Q4I"}]}}}}
    rows = load(spark, inputs, str(tmp_path / "raw"), [doc(1, "0000000042", facts)]).added.collect()
    assert sorted((r.ticker, r.concept, r.tag) for r in rows) == [
        ("AAA", "revenue", "Revenues"), ("AAA", "revenue", "SalesRevenueNet")]


def test_documents_of_one_file_are_checked_by_several_tasks(spark, tmp_path):
    # Deliberately truncated JSON, made up for the test.
    docs = [doc(k, "0000000042", None, body='{"cik": 42, "facts": {') for k in range(64)]
    landed = str(tmp_path / "landed")
    spark.createDataFrame(docs, FACT_DOCS).coalesce(1).write.parquet(landed)
    labels = spark.createDataFrame([("0000000042", "AAA")], "cik string, ticker string")
    _, _, folder = ingest.load_documents(spark, spark.read.parquet(landed), labels, default_catalogue(spark), str(tmp_path / "raw"))
    bad = spark.read.parquet(folder)
    assert bad.count() == 64
    assert len(bad.inputFiles()) > 1
