"""The stored status of landed documents, extended as documents land."""

from ledgerlake.sources import documents


def test_index_is_extended_and_chooses_without_bodies(spark, sf0001, tmp_path, monkeypatch):
    docs, path = spark.read.parquet(f"{sf0001}/fact_docs.parquet"), str(tmp_path / "index")
    decoded = []
    parse = documents.parse_company_facts
    monkeypatch.setattr(documents, "parse_company_facts", lambda docs, keep=(): decoded.append(docs.count()) or parse(docs, keep))
    first, total = docs.where("doc_id % 3 > 0"), docs.count()
    documents.index_documents(first, path)
    for _ in range(2):
        index = documents.index_documents(docs, path)
    assert decoded == [first.count(), total - first.count(), 0]
    assert sorted(map(str, index.drop("fetched_at").collect())) == sorted(map(str, parse(docs).collect()))
    latest = documents.latest_indexed(index)
    assert "body" not in latest._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(str, latest.collect())) == sorted(map(str, documents.latest_documents(docs).collect()))
    chosen = documents.latest_taxonomy(docs, index=index).select("doc_id")
    assert sorted(chosen.collect()) == sorted(latest.select("doc_id").collect())
