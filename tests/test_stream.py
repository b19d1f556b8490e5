"""The streaming load against small landed documents; companies and filings are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from ledgerlake.sources import store


def body(*rows):
    facts = [{"start": "2022-01-01", "end": "2022-12-31", "val": v, "accn": a, "fy": 2022, "fp": "FY",
              "form": "10-K", "filed": "2023-02-01", "frame": f} for a, f, v in rows]
    return json.dumps({"cik": 42, "facts": {"us-gaap": {"Revenues": {"units": {"USD": facts}}}}})


def test_only_a_stopped_load_is_compared_with_the_store(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([("revenue", "AAA", "Revenues", 5, f"x{k}", dt.datetime(2024, 1, 1), k) for k in range(4)],
                                 "concept string, ticker string, tag string, val long, accn string, fetched_at timestamp, doc_id long")
    rows = rows.selectExpr("*", "cast(null as date) start", "cast(null as date) end", "1 fy", "'' fp", "'' form", "cast(null as date) filed", "'' frame", "cast(null as string) replaces")
    raw, compared = str(tmp_path / "raw"), []
    stored_by = store.stored_by
    monkeypatch.setattr(store, "stored_by", lambda *a: compared.append(a) or stored_by(*a))
    for _ in range(2):
        assert store.add_load(rows, raw, "one").count() == 4
        store.add_load(rows.where("accn = 'x1'").withColumn("accn", F.lit("y")), raw, "two")
    assert not compared and store.read_store(spark, raw).count() == 5
