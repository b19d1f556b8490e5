"""Hand-worked cases of the report and search operators. All tickers, filings and numbers are made up."""

import datetime as dt
import json

from ledgerlake.catalogue import default_catalogue
from ledgerlake.plans import statements as reports
from ledgerlake.schemas import FACT_DOCS
from ledgerlake.sources import documents

Q1, Q2, Q3 = dt.date(2022, 3, 31), dt.date(2022, 6, 30), dt.date(2022, 9, 30)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def income(spark):
    data = [("AAA", Q2, "10-Q", 20), ("AAA", Q1, "10-K", 10), ("AAA", Q3, "10-K/A", None), ("BBB", Q1, "10-K", 7), ("BBB", Q2, None, 8)]
    return spark.createDataFrame(data, "ticker string, end_date date, form string, revenue long")


def test_search_of_unframed_facts(spark):
    def fact(**changed):
        base = {"end": "2022-03-31", "val": 5, "accn": "a", "fy": 2022, "fp": "Q1", "form": "10-Q", "filed": "2022-05-01"}
        return base | changed

    tags = {
        "CostOfGoods": {"description": "made up", "units": {"USD": [
            fact(fp="Q2", end="2022-06-30", val=6), fact(), fact(form="10-K", val=1), fact(frame="CY2022Q1", val=2),
        ], "EUR": [fact(val=3)]}},
        "OtherCost": {"description": "made up too"},
        "Revenues": {"units": {"USD": [fact(val=4)]}},
    }
    body = json.dumps({"facts": {"us-gaap": tags}})
    docs = spark.createDataFrame([(1, "0000000001", dt.datetime(2024, 1, 1), body)], FACT_DOCS)
    found = documents.search_unframed_facts(docs)
    assert sorted((r.tag, r.fp, r.end, int(r.val)) for r in found.collect()) == [("CostOfGoods", "Q1", Q1, 5), ("CostOfGoods", "Q2", Q2, 6)]
    summary = documents.summarize_unframed_tags(found)
    assert rows(summary) == [("0000000001", "CostOfGoods", "made up", 2, "2022|Q1|2022-03-31|5;2022|Q2|2022-06-30|6")]


def test_dashboard_fills_gross_profit_of_watched_companies(spark, tmp_path):
    def raw(ticker, concept, tag, val):
        return concept, ticker, tag, dt.date(2022, 1, 1), Q1, val, "a1", 2022, "Q1", "10-Q", dt.date(2022, 5, 1), "CY2022Q1"

    facts = [raw(t, *f) for t in ("AAA", "BBB") for f in (("revenue", "Revenues", 100), ("cost_of_revenue", "CostOfRevenue", 30))]
    spark.createDataFrame(
        facts, "concept string, ticker string, tag string, start date, end date, val long, accn string, fy int, fp string, "
        "form string, filed date, frame string"
    ).write.parquet(str(tmp_path / "raw_facts.parquet"))
    default_catalogue(spark).write.parquet(str(tmp_path / "concept_tags.parquet"))
    spark.createDataFrame([(1, " aaa"), (2, "AAA")], "entry_id long, ticker string").write.parquet(str(tmp_path / "watchlist.parquet"))
    got = [(r.ticker, r.end_date, r.revenue, r.cost_of_revenue, r.gross_profit) for r in reports.income_dashboard(spark, str(tmp_path)).collect()]
    assert got == [("AAA", Q1, 100, 30, 70)]
