"""Fetching company-facts documents on executors and landing them as files.

One request per distinct cik (tickers sharing a cik share the document). The
requests are spread over ``partitions`` tasks with ``mapInArrow``; the total
request budget is split evenly across them, so the whole job stays under
``requests_per_second`` however many run at once. Each request carries an
identifying User-Agent, a timeout, and is retried ``retries`` times.

Responses are landed once, in the same write as the fetch, as Parquet under
``<landing>/run-<name>/outcome=landed`` with the landed-documents schema (doc_id,
cik, fetched_at, body), which the streaming load reads directly. Failures land
under ``outcome=failed`` with their error. Nothing downstream re-runs the fetch:
it reads the landed files.

A run lands its documents batch by batch. Started again under the same name
after a stop, it requests only what has not landed yet, so a stop costs one
batch at most.

The transport is injectable: ``HttpTransport`` for the live service,
``MirrorTransport`` for a mirrored copy of the documents (such as the unpacked
bulk archive) on a shared file system.
"""

from __future__ import annotations

import math
import os
import re
import time
import uuid
import urllib.error
import urllib.request
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import work_dir

FETCH_RESULT_SCHEMA = (
    "doc_id long, cik string, fetched_at timestamp, body string, url string, "
    "attempts int, n_bytes long, error string, outcome string"
)
FETCH_RESULT_ARROW = pa.schema({
    "doc_id": pa.int64(), "cik": pa.string(), "fetched_at": pa.timestamp("us", "UTC"), "body": pa.string(), "url": pa.string(),
    "attempts": pa.int32(), "n_bytes": pa.int64(), "error": pa.string(), "outcome": pa.string(),
})


class NotFound(Exception):
    """The service has no document for this address; retrying cannot help."""


class HttpTransport:
    """GET over HTTPS with urllib; raises on HTTP errors, bad addresses and timeouts.

    A 404 answer raises ``NotFound``, which is not retried.
    """

    def __call__(self, url: str, headers: dict[str, str], timeout: float) -> bytes:
        request = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.read()
        except urllib.error.HTTPError as exc:
            if exc.code == 404:
                raise NotFound(url) from exc
            raise


class MirrorTransport:
    """Serves documents from a mirror folder, one entry per cik.

    ``layout`` names an entry from the padded cik: a file such as
    ``CIK{cik}.json``, or a folder whose first data file holds the body.
    """

    def __init__(self, root: str, layout: str = "CIK{cik}.json"):
        self.root = root[len("file:"):] if root.startswith("file:") else root
        self.layout = layout

    def __call__(self, url: str, headers: dict[str, str], timeout: float) -> bytes:
        m = re.search(r"CIK([0-9]+)\.json", url)
        if not m:
            raise ValueError(f"not a company-facts address: {url}")
        path = os.path.join(self.root, self.layout.format(cik=m.group(1)))
        if os.path.isdir(path):
            parts = sorted(p for p in os.listdir(path) if not p.startswith(("_", ".")))
            path = os.path.join(path, parts[0]) if parts else path
        if not os.path.isfile(path):
            raise NotFound(url)
        with open(path, "rb") as f:
            return f.read()


def _fetch_rows(transport, user_agent: str, timeout: float, retries: int, retry_wait: float,
                min_interval: float):
    """The per-partition fetch loop, as a mapInArrow function.

    Requests of one task are spaced at least ``min_interval`` seconds apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        headers = {"User-Agent": user_agent, "Accept-Encoding": "identity"}
        last = 0.0
        for batch in batches:
            for cik, url in zip(batch["cik"].to_pylist(), batch["url"].to_pylist()):
                attempts, answer, body, error = 0, b"", None, None
                while attempts <= retries:
                    wait = min_interval - (time.monotonic() - last)
                    if wait > 0:
                        time.sleep(wait)
                    last = time.monotonic()
                    attempts += 1
                    try:
                        answer = transport(url, headers, timeout)
                        body = answer.decode("utf-8")
                        error = None
                        break
                    except NotFound as exc:
                        error = f"NotFound: {exc}"
                        break
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                        if attempts <= retries:
                            time.sleep(retry_wait)
                # One document at a time, so a task never holds more than one body.
                yield pa.RecordBatch.from_pylist([{
                    "doc_id": uuid.uuid4().int >> 65,
                    "cik": cik,
                    "fetched_at": datetime.now(timezone.utc),
                    "body": body,
                    "url": url,
                    "attempts": attempts,
                    "n_bytes": len(answer) if body is not None else 0,
                    "error": error,
                    "outcome": "landed" if body is not None else "failed",
                }], FETCH_RESULT_ARROW)

    return run


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(FETCH_RESULT_SCHEMA).parquet(folder)


def _in_batches(work: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """``work`` in parts of about ``batch_size`` rows, each stored by itself, so that a batch reads no other rows."""
    spark = work.sparkSession
    listed, dealt = work_dir(spark, "requests"), work_dir(spark, "request-batches")
    work.write.parquet(listed)
    rows = spark.read.schema(work.schema).parquet(listed)
    batches = math.ceil(rows.count() / batch_size)
    if not batches:
        return
    numbered = rows.withColumn("batch", F.pmod(F.xxhash64("cik"), F.lit(batches)))
    numbered.repartition("batch").write.partitionBy("batch").parquet(dealt)
    for row in numbered.select("batch").distinct().collect():
        yield spark.read.schema(work.schema).parquet(f"{dealt}/batch={row.batch}")


def fetch_company_facts(spark: SparkSession, requests: DataFrame, landing: str, user_agent: str,
                        transport=None, partitions: int = 8, requests_per_second: float | None = 6.0,
                        timeout: float = 30.0, retries: int = 3, retry_wait: float = 5.0,
                        strict: bool = False, run: str | None = None, batch_size: int = 2000) -> DataFrame:
    """Fetch each distinct cik of ``requests`` (ticker, cik, url) and land the documents.

    Returns one row per requested ticker: ticker, cik, url, outcome, doc_id,
    fetched_at, attempts, n_bytes and error, read back from the landed files.
    ``requests_per_second`` of None sets no budget (for mirrors on a file system).
    With ``strict``, the job fails after landing when any request failed once
    its retries were used up (the landed documents stay in place).

    ``run`` names the run, by default a new one. About ``batch_size`` documents
    land at a time; a run that was stopped, or had failures, goes on under its
    name with those that are missing.
    """
    transport = transport or HttpTransport()
    folder = f"{landing.rstrip('/')}/run-{run or uuid.uuid4().hex[:12]}"
    min_interval = partitions / requests_per_second if requests_per_second else 0.0
    # Writing no rows makes the folder of a new run and leaves that of an earlier one as it is.
    spark.createDataFrame([], FETCH_RESULT_SCHEMA).write.mode("append").partitionBy("outcome").parquet(folder)
    before = _landed(spark, folder).where(F.col("outcome") == "landed").select("cik")
    work = requests.select("cik", "url").distinct().join(before, "cik", "left_anti")
    for due in _in_batches(work, batch_size):
        due.repartition(partitions, "cik").mapInArrow(
            _fetch_rows(transport, user_agent, timeout, retries, retry_wait, min_interval), FETCH_RESULT_SCHEMA
        ).write.mode("append").partitionBy("outcome").parquet(folder)
    # A document that landed counts before earlier and later failures to get it.
    last = F.struct(F.col("outcome") == "landed", "fetched_at", "doc_id")
    kept = [c for c in _landed(spark, folder).columns if c not in ("cik", "body")]
    landed = _landed(spark, folder).groupBy("cik").agg(F.max_by(F.struct(*kept), last).alias("last")).select("cik", "last.*")
    if strict:
        failed = landed.where(F.col("outcome") == "failed")
        n, example = failed.agg(F.count("*"), F.first(F.concat_ws(": ", "url", "error"))).first()
        if n:
            raise RuntimeError(f"{n} company-facts requests failed after retries, listed in {folder}/outcome=failed, such as {example}")
    return requests.select("ticker", "cik").join(landed.drop("url"), "cik", "left").join(
        requests.select("ticker", "url"), "ticker"
    ).select(
        "ticker", "cik", "url", F.coalesce("outcome", F.lit("failed")).alias("outcome"), "doc_id",
        "fetched_at", "attempts", "n_bytes", "error",
    )
