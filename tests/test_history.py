"""Annual reports, figures as known, changes between documents, list files and full reloads. Names and numbers in small rows are made up."""

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.catalogue import default_catalogue
from ledgerlake.operators import audit, history, reconcile
from ledgerlake.plans import refresh
from ledgerlake.schemas import FACT_FIELDS, RAW_FACT_COLUMNS, RAW_FACTS_LOADED
from ledgerlake.sources import documents, lists

D = dt.date


def fact(concept, tag, end, val, filed, frame, form="10-K", accn="a1"):
    return (concept, "A", tag, None, end, Decimal(val), accn, 2022, "FY", form, filed, frame)


def test_figures_change_with_restatements(spark):
    raw = spark.createDataFrame([
        fact("revenue", "Revenues", D(2022, 3, 31), 10, D(2022, 5, 1), "CY2022Q1"),
        fact("revenue", "Revenues", D(2022, 3, 31), 10, D(2022, 6, 1), "CY2022Q1"),
        fact("revenue", "Revenues", D(2022, 3, 31), 12, D(2022, 7, 1), "CY2022Q1"),
        fact("revenue", "Revenues", D(2022, 3, 31), 10, D(2023, 6, 1), "CY2022Q1"),
        fact("revenue", "Revenues", D(2022, 6, 30), 20, D(2022, 8, 1), "CY2022Q2"),
        fact("revenue", "Revenues", D(2022, 9, 30), 30, D(2022, 11, 1), "CY2022Q3"),
        fact("revenue", "Revenues", D(2022, 12, 31), 100, D(2023, 2, 1), "CY2022"),
    ], RAW_FACTS_LOADED)
    rows = history.figures_as_known(raw, default_catalogue(spark)).collect()
    assert sorted((r.frame_quarter, r.known_from, r.known_to or D.max, int(r.val)) for r in rows) == [
        ("Q1", D(2022, 5, 1), D(2022, 7, 1), 10), ("Q1", D(2022, 7, 1), D(2023, 6, 1), 12), ("Q1", D(2023, 6, 1), D.max, 10),
        ("Q2", D(2022, 8, 1), D.max, 20), ("Q3", D(2022, 11, 1), D.max, 30),
        ("Q4", D(2023, 2, 1), D(2023, 6, 1), 38), ("Q4", D(2023, 6, 1), D.max, 40),
    ]


def test_figures_known_on_a_day_are_those_reconciled_from_what_was_filed(spark, sf0001):
    raw, tags = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("raw_facts", "concept_tags"))
    known = history.figures_as_known(raw, tags).cache()
    key = ["concept", "ticker", "frame_year", "frame_quarter"]
    for day in (D(2012, 5, 10), D(2019, 2, 28), D(2030, 1, 1)):
        expected = reconcile.reconcile_quarterly(raw.where(F.col("filed") <= day), tags).groupBy(*key).agg(F.max("val").alias("val"))
        got = known.where((F.col("known_from") <= day) & (F.col("known_to").isNull() | (F.col("known_to") > day))).select(*key, "val")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_figures_as_known_sort_a_company_year_once(spark, sf0001):
    raw, tags = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("raw_facts", "concept_tags"))
    plan = history.figures_as_known(raw, tags)._jdf.queryExecution().executedPlan().toString()
    after_last_shuffle = plan[:plan.index("Exchange hashpartitioning")]
    assert after_last_shuffle.count("Window") > 1 and after_last_shuffle.count("Sort [") == 1


def test_equal_rows_meet_before_they_are_combined(spark, sf0001):
    raw, docs, ticker_map, tags = (
        spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("raw_facts", "fact_docs", "ticker_map", "concept_tags")
    )
    for rows in (audit.duplicate_raw_rows(raw), refresh.all_distinct_facts(raw, docs, ticker_map, tags)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        above, below = plan.split("Exchange hashpartitioning", 1)
        of_rows = r"HashAggregate\(keys=\[[^]]*accn#"
        assert re.search(of_rows, above) and not re.search(of_rows, below)


def test_document_changes_against_sets_of_facts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/fact_docs.parquet")
    versions = defaultdict(list)
    for row in sorted(docs.collect(), key=lambda r: (r.fetched_at, r.doc_id)):
        try:
            tags = json.loads(row.body)["facts"]["us-gaap"]
        except (ValueError, KeyError):
            continue
        held = {(tag, unit, *(str(f.get(name)) if name != "val" else Decimal(str(f["val"])) for name in FACT_FIELDS))
                for tag, entry in tags.items() for unit, facts in entry["units"].items() for f in facts}
        if held:
            versions[row.cik].append((row.doc_id, held))
    expected = set()
    for of_company in versions.values():
        for (before, old), (after, new) in zip(of_company, of_company[1:]):
            expected |= {(after, before, "added", *f) for f in new - old} | {(after, before, "removed", *f) for f in old - new}
    rows = documents.document_changes(docs).drop("cik").collect()
    got = {(*r[:5], *(str(v) if name != "val" else v for name, v in zip(FACT_FIELDS, r[5:]))) for r in rows}
    assert expected and got == expected and len(rows) == len(got)


def test_list_files_keep_their_lines_in_order(spark, tmp_path):
    tickers = [f"t{k}\t{k:04d}" for k in range(3000)]
    tickers[5:9] = ["", " up \t 07\t1 \r", "no tab", "\t9"]
    (tmp_path / "tickers.txt").write_bytes("".join(f"{line}\n" for line in tickers).encode())
    (tmp_path / "companies.txt").write_bytes("abc  Älpha, Inc. \r\n\nabc  Älpha, Inc.  x\n".encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000b")
    try:
        rows = lists.import_ticker_list(spark, str(tmp_path / "tickers.txt")).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [r.line_no for r in rows] == list(range(1, 3001))
    assert [tuple(r)[1:] for r in rows[4:10]] == [("t4", "0004"), ("", None), ("up", "07\t1"), ("no tab", None), ("", "9"), ("t9", "0009")]
    assert rows[-1].ticker == "t2999"
    lines = lists.import_company_list(spark, str(tmp_path / "companies.txt")).orderBy("line_no").collect()
    assert [r.line for r in lines] == ["abc  Älpha, Inc.", "", "abc  Älpha, Inc.  x"]


def test_rebuilt_facts_hold_all_stored_ones_and_stay_the_same(spark, sf0001):
    raw, docs, ticker_map, tags = (
        spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("raw_facts", "fact_docs", "ticker_map", "concept_tags")
    )
    first = refresh.rebuild_raw_facts(spark, sf0001)
    assert raw.select(*RAW_FACT_COLUMNS).exceptAll(raw.distinct()).count() > 0
    assert raw.select(*RAW_FACT_COLUMNS).subtract(first).isEmpty()
    again = refresh.all_distinct_facts(first, docs, ticker_map, tags)
    assert first.count() == again.count() and again.subtract(first).isEmpty()
