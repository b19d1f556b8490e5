"""Fiscal quarters, company health and tag candidates against plain Python versions over stored tables, and hand-worked cases made up here."""

import datetime as dt
import json
from collections import defaultdict

from ledgerlake.catalogue import BALANCE_CONCEPTS, FLOW_CONCEPTS, default_catalogue
from ledgerlake.operators import fiscal
from ledgerlake.plans import statements
from ledgerlake.schemas import FACT_DOCS
from ledgerlake.sources import documents

DAY = dt.timedelta(1)


def quarters_of(rows, ranks):
    best = {}
    for r in rows:
        if r.concept not in FLOW_CONCEPTS or r.start is None or not r.frame.startswith("CY") or not r.frame[2:3].isdigit():
            continue
        annual = "Q" not in r.frame
        if not annual and not 80 <= (r.end - r.start).days <= 100:
            continue
        order = (-ranks.get((r.concept, r.tag), 10**9), r.filed, r.accn, r.val, r.form)
        key = (r.concept, r.ticker, r.start, r.end, annual)
        best[key] = max(best.get(key, (order, r)), (order, r), key=lambda pair: pair[0])
    periods = defaultdict(lambda: ({}, {}))
    for (concept, ticker, start, end, annual), (_, r) in best.items():
        periods[concept, ticker][annual][start, end] = r
    found = {}
    for company, (quarters, years) in periods.items():
        ends = {end for _, end in years}
        quarters = {key: r for key, r in quarters.items() if key[1] not in ends}
        found |= {(*company, *key): (r.val, r.filed, r.form, False) for key, r in quarters.items()}
        for (start, end), year in years.items():
            own = sorted(key for key in quarters if start <= key[0] and key[1] <= end)
            if len(own) == 3 and own[0][0] == start and own[1][0] == own[0][1] + DAY and own[2][0] == own[1][1] + DAY and 80 <= (end - own[2][1] - DAY).days <= 100:
                found[*company, own[2][1] + DAY, end] = (year.val - sum(quarters[key].val for key in own), year.filed, None, True)
    return found


def health_of(rows, ranks):
    by_end = defaultdict(dict)
    for (concept, ticker, start, end), (val, *_) in quarters_of(rows, ranks).items():
        by_end[ticker, concept][end] = max(by_end[ticker, concept].get(end, (start, val)), (start, val))
    for ticker in {r.ticker for r in rows}:
        as_of = max((end for c in FLOW_CONCEPTS for end in by_end[ticker, c]), default=None)
        sums = {}
        for concept in FLOW_CONCEPTS:
            at, vals = as_of, []
            while at in by_end[ticker, concept] and len(vals) < 8:
                start, val = by_end[ticker, concept][at]
                vals.append(val)
                at = start - DAY
            sums[concept] = (sum(vals[:4]) if len(vals) >= 4 else None, sum(vals[4:]) if len(vals) == 8 else None)
        held = [r for r in rows if r.ticker == ticker and r.concept in BALANCE_CONCEPTS]
        date = max((r.end for r in held), default=None)
        balances = {c: max(((-ranks.get((c, r.tag), 10**9), r.filed, r.accn, r.val) for r in held if r.concept == c and r.end == date), default=[None])[-1] for c in BALANCE_CONCEPTS}
        yield {"ticker": ticker, "as_of": as_of, **{c: s[0] for c, s in sums.items()}, "revenue_before": sums["revenue"][1],
               "net_income_before": sums["net_income"][1], "balance_date": date, **balances}


def test_quarters_and_health_match_plain_versions(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/raw_facts.parquet").collect()
    tags = spark.read.parquet(f"{sf0001}/concept_tags.parquet").where("catalogue = 'clean'").collect()
    ranks = {(r.concept, r.tag): r.tag_rank for r in tags}
    got = statements.fiscal_quarters(spark, sf0001).collect()
    found = {(r.concept, r.ticker, r.start, r.end): (r.val, r.filed, r.form, r.derived) for r in got}
    assert len(got) == len(found) and found == quarters_of(rows, ranks) and any(row[3] for row in found.values())
    health = [r.asDict() for r in statements.company_health(spark, sf0001).collect()]
    key = lambda row: row["ticker"]
    assert sorted(health, key=key) == sorted(health_of(rows, ranks), key=key)


def test_year_ending_in_june(spark):
    periods = [("CY2021Q3", "2021-07-01", "2021-09-30", 10), ("CY2021Q4", "2021-10-01", "2021-12-31", 20), ("CY2022Q1", "2022-01-01", "2022-03-31", 30),
               ("CY2022Q2", "2022-04-01", "2022-06-30", 999), ("CY2021", "2021-07-01", "2022-06-30", 100), ("CY2022Q3", "2022-07-01", "2022-12-31", 5)]
    raw = spark.createDataFrame([("revenue", "A", "Revenues", *map(dt.date.fromisoformat, (start, end)), val, "a", 2022, "FY", "10-K", dt.date(2022, 8, 1), frame)
                                 for frame, start, end, val in periods], "concept string, ticker string, tag string, start date, end date, val long, "
                                "accn string, fy int, fp string, form string, filed date, frame string")
    rows = fiscal.fiscal_quarters(raw, default_catalogue(spark)).collect()
    assert sorted((str(r.end), r.val, r.derived) for r in rows) == [("2021-09-30", 10, False), ("2021-12-31", 20, False), ("2022-03-31", 30, False), ("2022-06-30", 40, True)]
    row = fiscal.company_health(raw, default_catalogue(spark)).first()
    assert (row.revenue, row.revenue_before, row.cash, str(row.as_of)) == (100, None, None, "2022-06-30")


def test_tag_candidates_and_tags_without_units(spark):
    def body(**tags):
        facts = {tag: {"units": {"USD": [{"end": "2022-12-31", "val": val, "accn": accn, "filed": "2023-02-01", "frame": frame} for frame, val, accn in rows]}} for tag, rows in tags.items()}
        return json.dumps({"facts": {"us-gaap": facts | {"NoUnits": {"label": "none"}}}})

    docs = spark.createDataFrame([
        (1, "1", dt.datetime(2024, 1, 1), body(Revenues=[("CY2020", 1, "a")])),
        (2, "1", dt.datetime(2024, 2, 1), body(Revenues=[("CY2021", 5, "a"), ("CY2022", 6, "a")], Sales=[("CY2021", 4, "a"), ("CY2021", 5, "b"), ("CY2022", 7, "a"), ("CY2023", 8, "a")])),
        (3, "2", dt.datetime(2024, 1, 1), body(Sales=[("CY2021", 5, "a")], Other=[("CY2021", 5, "a")])),
        (4, "3", dt.datetime(2024, 1, 1), body(Revenues=[("CY2021", 3, "a")], Sales=[("CY2021", 3, "a")])),
    ], FACT_DOCS)
    rows = documents.tag_candidates(docs, default_catalogue(spark)).collect()
    assert [tuple(r) for r in rows] == [("revenue", "Sales", 3, 2, 2, 2)]
    assert {r.doc_id: r.n_facts for r in documents.parse_company_facts(docs).collect()} == {1: 1, 2: 6, 3: 2, 4: 2}
    assert {r.tag: r.n_facts for r in documents.list_company_tags(docs.where("doc_id = 3")).collect()} == {"Sales": 1, "Other": 1, "NoUnits": 0}
    assert documents.document_changes(docs).count() == 7
