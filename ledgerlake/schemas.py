"""Fixed schemas of the stored tables and of the company-facts document.

Documents are decoded against a fixed schema rather than an inferred one:
inference would create a struct field for every tag. Open keys (taxonomies,
tags, units) are maps. ``val`` is a decimal, because a fractional value in any
unit would otherwise null out and flag the whole document as corrupt.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the stored raw fact table, in stored order.
RAW_FACT_COLUMNS: tuple[str, ...] = (
    "concept", "ticker", "tag", "start", "end", "val", "accn",
    "fy", "fp", "form", "filed", "frame",
)

# One reported fact inside a company-facts document.
FACT = T.StructType([
    T.StructField("start", T.DateType()),
    T.StructField("end", T.DateType()),
    T.StructField("val", T.DecimalType(28, 4)),
    T.StructField("accn", T.StringType()),
    T.StructField("fy", T.IntegerType()),
    T.StructField("fp", T.StringType()),
    T.StructField("form", T.StringType()),
    T.StructField("filed", T.DateType()),
    T.StructField("frame", T.StringType()),
])

# Fields a well-formed fact series must carry somewhere, in reporting order.
FACT_FIELDS: tuple[str, ...] = tuple(f.name for f in FACT.fields)

TAG_ENTRY = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("units", T.MapType(T.StringType(), T.ArrayType(FACT))),
])

CORRUPT_COLUMN = "_corrupt_record"

# The company-facts document: taxonomy -> tag -> units -> unit -> facts.
DOCUMENT = T.StructType([
    T.StructField("cik", T.LongType()),
    T.StructField("entityName", T.StringType()),
    T.StructField("facts", T.MapType(T.StringType(), T.MapType(T.StringType(), TAG_ENTRY))),
    T.StructField(CORRUPT_COLUMN, T.StringType()),
])

# Landed documents: one row per fetch.
FACT_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("cik", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Stored raw facts as loaded from documents (values keep their decimals).
RAW_FACTS_LOADED = T.StructType([
    T.StructField("concept", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("start", T.DateType()),
    T.StructField("end", T.DateType()),
    T.StructField("val", T.DecimalType(28, 4)),
    T.StructField("accn", T.StringType()),
    T.StructField("fy", T.IntegerType()),
    T.StructField("fp", T.StringType()),
    T.StructField("form", T.StringType()),
    T.StructField("filed", T.DateType()),
    T.StructField("frame", T.StringType()),
])
