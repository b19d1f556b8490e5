"""Web archives (WARC 1.1) that store each payload once.

Pages whose payload an earlier page already has are written as revisit records
that refer to it. Only digests and ids are compared to find them. Archives are
written and read through Spark, so any storage it reaches will do, and failed
tasks leave nothing behind. Null payloads are stored as empty ones; rows with a
null id are left out, since no record can name them.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
RECORD_ID = "urn:page:"
# Smaller payloads cost less than a record that refers to them.
MIN_REVISIT_BYTES = 100
# Archives are read whole, so they hold a bounded number of records.
MAX_RECORDS_PER_FILE = 2000
RECORD_SCHEMA = pa.schema({
    "id": pa.int64(), "type": pa.string(), "url": pa.string(), "digest": pa.string(), "payload": pa.binary(), "original": pa.int64(),
})


def with_originals(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``id, url, payload, bytes, digest, original`` from ``id, url, payload`` rows.

    ``original`` is the smallest id with the same payload where that is another
    page and the payload has at least ``min_bytes``, else null.
    """
    full = pages.where("id is not null").select("id", "url", F.coalesce("payload", F.lit("")).alias("payload"))
    full = full.select("*", F.octet_length("payload").cast("long").alias("bytes"), F.sha2("payload", 256).alias("digest"))
    first = full.where(F.col("bytes") >= min_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    repeats = full.select("id", "digest").join(first.where("n > 1"), "digest").where("id > first")
    # A page stored twice under one id is one revisit.
    repeats = repeats.groupBy("id", "digest").agg(F.min("first").alias("original"))
    return full.join(repeats, ["id", "digest"], "left").select("id", "url", "payload", "bytes", "digest", "original")


def write_archives(pages: DataFrame, path: str, date: str) -> None:
    """Write a response or revisit record per page to compressed archives in the new folder ``path``.

    ``date`` is the time of the records, such as ``2024-01-01T00:00:00Z``.
    """
    revisit = F.col("original").isNotNull()
    # Characters that would end or break a header line have no place in an address.
    url = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]+", ""), F.lit(""))
    http = F.concat(F.lit(HTTP_HEADER), F.col("bytes"), F.lit("\r\n\r\n"))
    content = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <{RECORD_ID}"), F.col("id"), F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(revisit, F.concat(
            F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: <{RECORD_ID}"), F.col("original"), F.lit(">")
        )).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(content), F.lit("\r\n\r\n"), content,
    )
    writer = pages.select(record.alias("record")).write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    writer.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, with names in lower case, and content of each record of an uncompressed archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record starts at byte {at}")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start, size = end + 4, int(fields["content-length"])
        yield fields, data[start : start + size]
        at = start + size + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``id, type, url, digest, payload, original`` of every record in the folder ``path``.

    Revisit records have no payload of their own. A stored payload that doesn't
    match its digest raises an error.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["content"]:
                rows = []
                for fields, content in parse_records(gzip.decompress(data.as_buffer())):
                    digest = fields["warc-payload-digest"].removeprefix("sha256:")
                    payload, original = content[content.index(b"\r\n\r\n") + 4 :], None
                    if fields["warc-type"] == "revisit":
                        payload, original = None, int(fields["warc-refers-to"][1:-1].removeprefix(RECORD_ID))
                    elif sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload in record {fields['warc-record-id']}")
                    rows.append((
                        int(fields["warc-record-id"][1:-1].removeprefix(RECORD_ID)), fields["warc-type"],
                        fields["warc-target-uri"], digest, payload, original,
                    ))
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), RECORD_SCHEMA.types)), schema=RECORD_SCHEMA)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInArrow(parse, "id long, type string, url string, digest string, payload binary, original long")
