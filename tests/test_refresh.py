"""Refreshing the clean layer in part against building it in full; companies and filings are made up."""

import datetime as dt
import json

from ledgerlake.catalogue import default_catalogue
from ledgerlake.operators import reconcile
from ledgerlake.plans import refresh
from ledgerlake.schemas import FACT_DOCS
from ledgerlake.sources import store


def body(cik, *rows):
    facts = [{"start": "2022-01-01", "end": "2022-12-31", "val": v, "accn": a, "fy": 2022, "fp": "FY", "form": "10-K", "filed": f"2023-02-{10 + k}", "frame": f}
             for k, (a, f, v) in enumerate(rows)]
    return json.dumps({"cik": cik, "facts": {"us-gaap": {"Revenues": {"units": {"USD": facts}}}}})


def test_refresh_reconciles_changed_years_only(spark, tmp_path, monkeypatch):
    tm = spark.createDataFrame([(1, "aaa", "1"), (2, "bbb", "2")], "line_no long, ticker string, cik string")
    wl = spark.createDataFrame([(1, "AAA"), (2, "BBB")], "entry_id long, ticker string")
    tags, raw, target = default_catalogue(spark), str(tmp_path / "raw"), str(tmp_path / "builds")
    first = [(1, "0000000001", dt.datetime(2024, 1, 1), body(1, *(("x", f"CY2021Q{q}", q) for q in (1, 2)), ("x", "CY2020Q1", 7))),
             (2, "0000000002", dt.datetime(2024, 1, 1), body(2, ("y", "CY2021Q1", 5)))]
    second = [(3, "0000000001", dt.datetime(2024, 2, 1), body(1, ("z", "CY2021Q1", 9), ("z", "CY2021Q3", 3), ("z", "CY2021", 40)))]
    reconciled = []
    whole = reconcile.clean_layer
    monkeypatch.setattr(reconcile, "clean_layer", lambda facts, tags: reconciled.append(facts) or whole(facts, tags))

    def run(docs, previous):
        return refresh.refreshed_build(spark, spark.createDataFrame(docs, FACT_DOCS), wl, tm, tags, raw, target, previous)

    build = run(first, None)
    for docs, years in ((second, {("AAA", "CY2021")}), (second, set())):
        build = run(docs, build.path)
        assert {(r.ticker, r.frame[:6]) for r in reconciled[-1].collect()} == years
        full = whole(store.read_store(spark, raw), tags)
        assert sorted(map(str, build.clean.collect())) == sorted(map(str, full.collect()))
    assert build.clean.where("frame_quarter = 'Q4'").first().val == 40 - 9 - 2 - 3
