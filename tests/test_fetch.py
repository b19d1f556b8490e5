"""Fetching with injected transports; no network is used. Addresses and bodies are made up."""

import json

from pyspark.sql import functions as F

from ledgerlake.sources import fetch


# A made-up agent string and addresses on reserved example domains; nothing is sent anywhere.
AGENT = "made-up-agent test@example.invalid"


class FlakyTransport:
    """Fails the first call per address, then returns a small document."""

    def __init__(self, fail_ciks=()):
        self.fail_ciks = set(fail_ciks)

    def __call__(self, url, headers, timeout):
        assert headers["User-Agent"] == AGENT
        cik = url.split("CIK")[1][:10]
        if cik in self.fail_ciks:
            raise TimeoutError("made-up timeout")
        return json.dumps({"cik": int(cik), "facts": {}}).encode()


def requests_df(spark):
    rows = [("AAA", "0000000042", "https://data.sec.gov/api/xbrl/companyfacts/CIK0000000042.json"),
            ("AAAW", "0000000042", "https://data.sec.gov/api/xbrl/companyfacts/CIK0000000042.json"),
            ("BBB", "0000000007", "https://data.sec.gov/api/xbrl/companyfacts/CIK0000000007.json")]
    return spark.createDataFrame(rows, "ticker string, cik string, url string")


def test_fetch_lands_documents_and_reports_failures(spark, tmp_path):
    landing = str(tmp_path / "landing")
    out = fetch.fetch_company_facts(
        spark, requests_df(spark), landing, AGENT,
        transport=FlakyTransport(fail_ciks={"0000000007"}), partitions=2, requests_per_second=1000,
        retries=2, retry_wait=0.0,
    )
    rows = {r.ticker: r for r in out.collect()}
    assert rows["AAA"].outcome == "landed" and rows["AAAW"].doc_id == rows["AAA"].doc_id
    assert rows["BBB"].outcome == "failed" and rows["BBB"].attempts == 3 and "TimeoutError" in rows["BBB"].error
    run = [p for p in (tmp_path / "landing").iterdir()][0]
    docs = spark.read.parquet(str(run / "outcome=landed")).collect()
    assert [(d.cik, json.loads(d.body)["cik"]) for d in docs] == [("0000000042", 42)]


def test_a_run_goes_on_with_what_has_not_landed(spark, tmp_path):
    landing, requests = str(tmp_path / "landing"), requests_df(spark)
    options = dict(partitions=1, requests_per_second=None, retries=0, run="nightly", batch_size=1)
    first = fetch.fetch_company_facts(spark, requests, landing, AGENT, transport=FlakyTransport({"0000000007"}), **options)
    before = {r.ticker: (r.outcome, r.doc_id) for r in first.collect()}
    assert {t: o for t, (o, _) in before.items()} == {"AAA": "landed", "AAAW": "landed", "BBB": "failed"}
    # What has landed would fail now, but isn't requested again.
    again = fetch.fetch_company_facts(spark, requests, landing, AGENT, transport=FlakyTransport({"0000000042"}), **options)
    after = {r.ticker: (r.outcome, r.doc_id) for r in again.collect()}
    assert after["AAA"] == before["AAA"] and after["BBB"][0] == "landed"
    assert spark.read.parquet(f"{landing}/run-nightly/outcome=landed").count() == 2
    done = fetch.fetch_company_facts(spark, requests, landing, AGENT, transport=FlakyTransport({"0000000042", "0000000007"}), **options)
    assert {r.ticker: (r.outcome, r.doc_id) for r in done.collect()} == after
    assert fetch.fetch_company_facts(spark, requests.limit(0), landing, AGENT, transport=FlakyTransport()).count() == 0


def test_requests_are_listed_once_for_all_batches(spark, tmp_path):
    listed = spark.sparkContext.accumulator(0)

    def cik(number):
        listed.add(1)
        return f"{number:010d}"

    requests = spark.range(6).select(F.col("id").cast("string").alias("ticker"), F.udf(cik)("id").alias("cik"), F.lit("https://example.invalid/CIK0000000001.json").alias("url"))
    fetch.fetch_company_facts(spark, requests, str(tmp_path / "landing"), AGENT, transport=FlakyTransport(), requests_per_second=None,
                              retries=0, batch_size=1)
    assert listed.value == 6


def test_mirror_transport_reads_folder_layout(tmp_path):
    folder = tmp_path / "cik=0000000042"
    folder.mkdir()
    (folder / "part-00000.txt").write_text('{"cik": 42}')
    t = fetch.MirrorTransport(str(tmp_path), layout="cik={cik}")
    assert json.loads(t("https://data.sec.gov/api/xbrl/companyfacts/CIK0000000042.json", {}, 1.0)) == {"cik": 42}


def test_not_found_is_not_retried(spark, tmp_path):
    out = fetch.fetch_company_facts(
        spark, requests_df(spark), str(tmp_path / "landing"), AGENT,
        transport=fetch.MirrorTransport(str(tmp_path / "empty-mirror")), partitions=2, requests_per_second=None,
        retries=3, retry_wait=0.0,
    )
    assert {(r.outcome, r.attempts) for r in out.collect()} == {("failed", 1)}


class RecordingTransport:
    """Returns a fixed made-up body and records every request."""

    body = b'{"cik": 4242424, "entityName": "Made Up Pharmaceuticals", "facts": {}}'

    def __init__(self):
        self.calls = []

    def __call__(self, url, headers, timeout):
        self.calls.append((url, headers["User-Agent"]))
        return self.body


def test_one_request_per_company_and_body_unchanged(spark, tmp_path):
    from ledgerlake.sources import lists

    watchlist = spark.createDataFrame([(1, "ZZQA")], "entry_id long, ticker string")
    ticker_map = spark.createDataFrame([(1, "zzqa", "4242424")], "line_no long, ticker string, cik string")
    requests = lists.company_facts_urls(
        lists.resolve_tickers(lists.watchlist_tickers(watchlist), lists.read_ticker_map(ticker_map)))
    landing = str(tmp_path / "landing")
    # A transport object runs inside the task here (local mode), so its record is not visible afterwards;
    # the landed file is the evidence that counts.
    out = fetch.fetch_company_facts(spark, requests, landing, AGENT, transport=RecordingTransport(),
                                    partitions=1, requests_per_second=None)
    row = out.collect()[0]
    assert row.url == "https://data.sec.gov/api/xbrl/companyfacts/CIK0004242424.json"
    assert (row.outcome, row.attempts) == ("landed", 1)
    run = [p for p in (tmp_path / "landing").iterdir()][0]
    landed = spark.read.parquet(str(run / "outcome=landed")).collect()
    assert [d.body.encode() for d in landed] == [RecordingTransport.body]


class FailingTransport:
    """Raises one made-up failure kind for every request."""

    def __init__(self, kind):
        self.kind = kind

    def __call__(self, url, headers, timeout):
        import urllib.error

        if self.kind == "http":
            raise urllib.error.HTTPError(url, 500, "made-up server error", {}, None)
        if self.kind == "timeout":
            raise TimeoutError("made-up timeout")
        return fetch.HttpTransport()("not a valid address", headers, timeout)


def test_invalid_address_http_error_and_timeout_fail_after_retries(spark, tmp_path):
    for kind in ("invalid", "http", "timeout"):
        out = fetch.fetch_company_facts(
            spark, requests_df(spark).where("ticker = 'BBB'"), str(tmp_path / kind), AGENT,
            transport=FailingTransport(kind), partitions=1, requests_per_second=None, retries=2, retry_wait=0.0)
        row = out.collect()[0]
        assert (row.outcome, row.attempts) == ("failed", 3), kind


def test_strict_fetch_raises_after_retries(spark, tmp_path):
    import pytest

    with pytest.raises(RuntimeError, match="failed after retries"):
        fetch.fetch_company_facts(
            spark, requests_df(spark).where("ticker = 'BBB'"), str(tmp_path / "strict"), AGENT,
            transport=FailingTransport("timeout"), partitions=1, requests_per_second=None, retries=1,
            retry_wait=0.0, strict=True)
