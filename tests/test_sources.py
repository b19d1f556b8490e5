"""Reading landed document files and publishing by name; bodies are made up for the tests."""

import json

import pytest
from pyspark.sql.utils import AnalysisException

from ledgerlake.schemas import FACT_DOCS
from ledgerlake.sources import documents, lists, store


def test_read_document_files_round_trips_flatten(spark, tmp_path):
    body = {"cik": 42, "entityName": "Made Up Corp", "facts": {"us-gaap": {"Revenues": {"description": "d", "units": {
        "USD": [{"start": "2022-01-01", "end": "2022-03-31", "val": 12.5, "accn": "x", "fy": 2022, "fp": "Q1",
                 "form": "10-Q", "filed": "2022-05-01", "frame": "CY2022Q1"}]}}}}}
    (tmp_path / "CIK0000000042.json").write_text(json.dumps(body))
    (tmp_path / "other.json").write_text(json.dumps({"cik": 7, "facts": {}}))
    docs = documents.read_document_files(spark, str(tmp_path / "*.json"))
    got = {r.cik: r for r in docs.collect()}
    assert set(got) == {"0000000042", "0000000007"}
    facts = documents.filter_framed(documents.filter_unit(documents.flatten_facts(docs))).collect()
    assert [(f.cik, f.tag, f.unit, str(f.val), f.frame) for f in facts] == [
        ("0000000042", "Revenues", "USD", "12.5000", "CY2022Q1")]


def test_json_validity_is_strict(spark):
    # Deliberately malformed bodies, made up for the test.
    bodies = ['{"a":1} junk', '{"a":1}}', "{'a':1}", '{"a":NaN}', '{"a":', "", None, "[]", "{}", '{"a": "x"}']
    rows = spark.createDataFrame([(i, "1", None, b) for i, b in enumerate(bodies)], FACT_DOCS)
    got = {r.doc_id: r.status for r in documents.parse_company_facts(rows).collect()}
    assert [got[i] for i in range(len(bodies))] == ["corrupt"] * 7 + ["empty"] * 3


def test_documents_are_decoded_once(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/fact_docs.parquet")
    plan = documents.flatten_facts(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField") == 1, plan


def test_every_unresolved_ticker_is_logged(spark, caplog):
    tickers = spark.range(1500).selectExpr("'T' || id AS ticker", "false AS resolved")
    assert lists.log_unresolved(tickers) == 1500
    assert len(caplog.records) == 1500


def test_store_refuses_what_it_would_change(spark, tmp_path):
    path = str(tmp_path / "raw")
    columns = ("'revenue' concept, 'A' ticker, 'T' tag, date'2022-01-01' start, date'2022-03-31' `end`, {val} val, '{accn}' accn, "
               "2022 fy, 'Q1' fp, '10-Q' form, date'2022-05-01' filed, 'CY2022Q1' frame")
    store.write_store(spark.range(1).selectExpr(*columns.format(val="12L", accn="a").split(", ")), path)
    fraction = spark.range(1).selectExpr(*columns.format(val="12.75BD", accn="b").split(", "))
    with pytest.raises(ValueError, match="nothing was appended"):
        store.append(fraction, path)
    assert store.read_store(spark, path).count() == 1
    lacking = str(tmp_path / "lacking")
    fraction.drop("fp").write.parquet(lacking)
    with pytest.raises(AnalysisException):
        store.read_store(spark, lacking)


def test_every_part_of_the_store_is_written_by_a_task_of_its_own(spark, tmp_path):
    path = str(tmp_path / "raw")
    rows = spark.range(400).selectExpr(
        "'revenue' concept", "'T' || id ticker", "'T' tag", "date'2022-01-01' start", "date'2022-03-31' `end`", "12L val", "'a' accn",
        "2022 fy", "'Q1' fp", "'10-Q' form", "date'2022-05-01' filed", "'CY2022Q1' frame")
    store.write_store(rows, path)
    files = [file.name for file in (tmp_path / "raw").glob("concept=*/part=*/part-*.parquet")]
    assert len(files) == store.PARTS == len({name.split("-")[1] for name in files})
    assert store.read_store(spark, path).count() == 400
