"""Landed company-facts documents: validation, decoding and flattening.

A document is one JSON body per fetch: taxonomy -> tag -> units -> unit ->
list of facts. Bodies are decoded against the fixed schema of
``ledgerlake.schemas.DOCUMENT``; nested levels are maps and arrays, handled by
Spark's higher-order functions inside the row, so per-document work (counting
facts, checking series shape, filtering tags) needs no shuffle.

Validity is strict JSON syntax: one value and nothing after it, double quotes,
no NaN. A value that does not fit the typed schema (which the typed decoder
nulls) never makes a body invalid.

Each needed document is decoded once, after joins have picked it: validity is
tested inside the projection and maps are exploded with the outer form, as Spark
would push filters made from either down to the scan and decode there again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.catalogue import catalogue_tags
from ledgerlake.operators.joins import broadcast_if_bounded
from ledgerlake.operators.partitioning import spread_if_narrow
from ledgerlake.schemas import CORRUPT_COLUMN, DOCUMENT, FACT_FIELDS
from ledgerlake.session import checkpoint_root
from ledgerlake.sources.store import read_if_stored

US_GAAP = "us-gaap"

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}


def is_valid_json(body: Column | str) -> Column:
    """True when the body is one strictly valid JSON value.

    The body is read as the first of two array elements: anything missing or
    left over in it keeps the second from being found in its place.
    """
    b = F.col(body) if isinstance(body, str) else body
    pair = F.from_json(F.concat(F.lit("["), b, F.lit(',"_end"]')), "array<string>", _STRICT)
    return F.coalesce((F.size(pair) == 2) & (F.get(pair, F.lit(1)) == "_end"), F.lit(False))


def decode(body: Column | str) -> Column:
    """The typed document struct of a body; fields that do not fit the schema are null."""
    b = F.col(body) if isinstance(body, str) else body
    return F.from_json(b, DOCUMENT, _JSON_OPTIONS)


def _size0(arr: Column) -> Column:
    """Array or map size, 0 for null whatever the session's null-size setting."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def count_unit_facts(units: Column) -> Column:
    """Fact entries over every unit of a tag; none for a tag without units."""
    return F.coalesce(F.aggregate(F.map_values(units), F.lit(0).cast("bigint"), lambda total, facts: total + _size0(facts)), F.lit(0).cast("bigint"))


def count_facts(taxonomy: Column) -> Column:
    """Fact entries over every tag and unit of a taxonomy map, framed or not."""
    return F.aggregate(
        F.map_values(taxonomy), F.lit(0).cast("bigint"),
        lambda acc, tag: acc + count_unit_facts(tag["units"]),
    )


def count_unit_framed(taxonomy: Column, unit: str = "USD") -> Column:
    """Fact entries in ``unit`` that carry a frame, over every tag of a taxonomy map."""
    return F.aggregate(
        F.map_values(taxonomy), F.lit(0).cast("bigint"),
        lambda acc, tag: acc + _size0(F.filter(tag["units"][unit], lambda f: f["frame"].isNotNull())),
    )


def parse_company_facts(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Classify each landed document and count its us-gaap tags and facts.

    status: ``corrupt`` (not valid JSON), ``empty`` (no or empty facts object),
    ``no_us_gaap`` (facts without the us-gaap taxonomy) or ``ok``. Counts are 0
    unless the status is ``ok``. Columns to ``keep`` come last.
    """
    d = spread_if_narrow(docs).select("doc_id", "cik", *keep, is_valid_json("body").alias("valid"), decode("body").alias("doc"))
    facts = F.col("doc.facts")
    gaap = facts[US_GAAP]
    status = (
        F.when(~F.col("valid"), F.lit("corrupt"))
        .when(facts.isNull() | (F.size(facts) == 0), F.lit("empty"))
        .when(~F.map_contains_key(facts, US_GAAP), F.lit("no_us_gaap"))
        .otherwise(F.lit("ok"))
    )
    ok = status == "ok"
    return d.select(
        "doc_id", "cik", status.alias("status"),
        F.when(F.col("valid"), F.col("doc.entityName")).alias("entity_name"),
        F.when(ok, _size0(gaap)).otherwise(0).cast("int").alias("n_tags"),
        F.when(ok, count_facts(gaap)).otherwise(0).cast("bigint").alias("n_facts"),
        F.when(ok, count_unit_framed(gaap)).otherwise(0).cast("bigint").alias("n_usd_framed"),
        *keep,
    )


def index_documents(docs: DataFrame, path: str) -> DataFrame:
    """The status of every landed document, stored at ``path`` and extended by those that it lacks.

    Each body is decoded once, when its document is first seen. Later jobs choose
    documents from the index, which holds no bodies.
    """
    spark, unseen = docs.sparkSession, docs
    index = read_if_stored(spark, path)
    if index is not None:
        ids = docs.select("doc_id").join(index.select("doc_id"), "doc_id", "left_anti")
        unseen = docs.join(broadcast_if_bounded(ids, materialize=True), "doc_id", "left_semi")
    parse_company_facts(unseen, ("fetched_at",)).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def latest_indexed(index: DataFrame) -> DataFrame:
    """``latest_documents`` from the stored index, without reading a body."""
    return _latest(index.select("cik", "doc_id", "fetched_at", (F.col("status") != "corrupt").alias("valid")))


def _latest_index(docs: DataFrame) -> DataFrame:
    return _latest(docs.select("cik", "doc_id", "fetched_at", is_valid_json("body").alias("valid")))


def _latest(flagged: DataFrame) -> DataFrame:
    g = flagged.groupBy("cik").agg(
        F.max(F.when(F.col("valid"), F.struct("fetched_at", "doc_id"))).alias("latest"),
        F.count_if(F.col("valid")).alias("n_documents"),
        F.count_if(~F.col("valid")).alias("n_corrupt"),
    )
    return g.where(F.col("n_documents") > 0).select(
        "cik", F.col("latest.doc_id").alias("doc_id"), F.col("latest.fetched_at").alias("fetched_at"),
        "n_documents", "n_corrupt",
    )


def latest_documents(docs: DataFrame) -> DataFrame:
    """Each cik's most recent valid document, with its valid and corrupt document counts.

    Only (cik, doc_id, fetched_at, validity) leave the scan stage; bodies are
    never shuffled by the grouping. Ciks whose every document is corrupt give no row.
    """
    return _latest_index(spread_if_narrow(docs))


def latest_taxonomy(docs: DataFrame, taxonomy: str = US_GAAP, index: DataFrame | None = None) -> DataFrame:
    """(doc_id, cik, fetched_at, taxonomy map) of each cik's latest valid document, chosen from the stored ``index`` if given.

    The per-cik index is small (one row per company); it is materialised once
    and broadcast behind a size check, so only the chosen documents are decoded.
    """
    docs = spread_if_narrow(docs)
    latest = _latest_index(docs) if index is None else latest_indexed(index)
    latest = broadcast_if_bounded(latest.select("doc_id"), materialize=True)
    chosen = docs.join(latest, "doc_id", "left_semi")
    return chosen.select("doc_id", "cik", "fetched_at", decode("body")["facts"][taxonomy].alias("tags"))


def valid_taxonomy(docs: DataFrame, taxonomy: str = US_GAAP) -> DataFrame:
    """(doc_id, cik, fetched_at, taxonomy map) of every document; the map is null when the body is not valid."""
    tags = F.when(is_valid_json("body"), decode("body")["facts"][taxonomy])
    return spread_if_narrow(docs).select("doc_id", "cik", "fetched_at", tags.alias("tags"))


def explode_tags(tags_df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per tag of the taxonomy map: ``tag``, ``description``, ``units`` plus ``keep`` columns."""
    keep = keep if keep is not None else [c for c in tags_df.columns if c != "tags"]
    entries = tags_df.select(*keep, F.explode_outer("tags").alias("tag", "entry")).where("tag is not null")
    return entries.select(
        *keep, "tag", F.col("entry.description").alias("description"), F.col("entry.units").alias("units")
    )


def explode_facts(tag_rows: DataFrame) -> DataFrame:
    """One row per fact of every unit: adds ``unit`` and the nine fact fields."""
    keep = [c for c in tag_rows.columns if c != "units"]
    by_unit = tag_rows.select(*keep, F.explode("units").alias("unit", "facts"))
    return by_unit.select(*keep, "unit", F.explode("facts").alias("fact")).select(
        *keep, "unit", *[F.col(f"fact.{f}").alias(f) for f in FACT_FIELDS]
    )


def flatten_facts(docs: DataFrame, taxonomy: str = US_GAAP) -> DataFrame:
    """One row per fact of every valid document's taxonomy, labelled with document, tag and unit.

    A document, tag or unit lacking a level gives no rows and no error.
    """
    tags = explode_tags(valid_taxonomy(docs, taxonomy), ["doc_id", "cik"])
    return explode_facts(tags)


def document_changes(docs: DataFrame) -> DataFrame:
    """Facts that each document adds to or drops from the company's previous one.

    Documents without a us-gaap fact are passed over, and a company's first one
    has nothing to differ from. Every fact goes to two comparisons, with the
    document before and the one after, and stays where only one side has it.
    """
    docs = spread_if_narrow(docs)
    tags = F.when(is_valid_json("body"), decode("body")["facts"][US_GAAP])
    usable = docs.where(count_facts(tags) > 0).select("cik", "doc_id", "fetched_at").distinct()
    fetches = Window.partitionBy("cik").orderBy("fetched_at", "doc_id")
    index = usable.select(
        "cik", "doc_id", F.lag("doc_id").over(fetches).alias("before"), F.lead("doc_id").over(fetches).alias("after")
    )
    own = F.struct(F.col("doc_id").alias("doc_id"), F.col("before").alias("previous_doc_id"), F.lit("added").alias("change"))
    next_ = F.struct(F.col("after").alias("doc_id"), F.col("doc_id").alias("previous_doc_id"), F.lit("removed").alias("change"))
    index = index.where("before is not null or after is not null").select("cik", "doc_id", F.array(
        F.when(F.col("before").isNotNull(), own), F.when(F.col("after").isNotNull(), next_)
    ).alias("sides"))
    compared = docs.join(broadcast_if_bounded(index, materialize=True), ["cik", "doc_id"])
    compared = compared.select("cik", "sides", decode("body")["facts"][US_GAAP].alias("tags"))
    facts = explode_facts(explode_tags(compared, ["cik", "sides"])).withColumn("side", F.explode("sides")).where("side is not null")
    key = ["tag", "unit", *FACT_FIELDS]
    found = facts.select("cik", "side.*", *key).groupBy("cik", "doc_id", "previous_doc_id", *key).agg(
        F.min("change").alias("change"), F.max("change").alias("other")
    )
    return found.where("change = other").select("cik", "doc_id", "previous_doc_id", "change", *key)


def list_company_tags(docs: DataFrame) -> DataFrame:
    """Tags of each cik's latest document, with units and fact entries per tag."""
    tags = explode_tags(latest_taxonomy(docs), ["cik"])
    return tags.select(
        "cik", "tag",
        _size0(F.col("units")).cast("int").alias("n_units"),
        count_unit_facts(F.col("units")).alias("n_facts"),
    )


def tag_usage(docs: DataFrame, concept_tags: DataFrame) -> DataFrame:
    """Per (tag, unit) of the latest documents: companies, facts, framed facts, catalogue membership."""
    tags = explode_tags(latest_taxonomy(docs), ["cik"])
    units = tags.select("cik", "tag", F.explode("units").alias("unit", "facts")).where(_size0(F.col("facts")) > 0)
    per_company = units.groupBy("tag", "unit", "cik").agg(
        F.sum(_size0(F.col("facts"))).cast("bigint").alias("n"),
        F.sum(_size0(F.filter("facts", lambda f: f["frame"].isNotNull()))).cast("bigint").alias("framed"),
    )
    usage = per_company.groupBy("tag", "unit").agg(
        F.count(F.lit(1)).alias("n_companies"),
        F.sum("n").alias("n_facts"),
        F.sum("framed").alias("n_framed"),
    )
    listed = concept_tags.select("tag").distinct().withColumn("in_catalogue", F.lit(True))
    return usage.join(listed, "tag", "left").select(
        "tag", "unit", "n_companies", "n_facts", "n_framed",
        F.coalesce(F.col("in_catalogue"), F.lit(False)).alias("in_catalogue"),
    )


def tag_candidates(docs: DataFrame, concept_tags: DataFrame, unit: str = "USD") -> DataFrame:
    """Unlisted tags beside each concept: how often both are reported, agree, and what the tag would fill.

    Counts are of companies' frames in their latest documents. A concept's value
    is that of its best reported tag, and a tag's that of its latest filed fact.
    Frames filled are those of the tag less those that the concept has too, so no
    list of missing periods is ever built.
    """
    tags = explode_tags(latest_taxonomy(docs), ["cik"])
    facts = tags.select("cik", "tag", F.explode(framed_unit_facts(F.col("units"), unit)).alias("f"))
    newest = F.max(F.struct("f.filed", "f.accn", "f.val"))
    values = facts.groupBy("cik", "tag", F.col("f.frame").alias("frame")).agg(newest["val"].alias("val"))
    listed = catalogue_tags(concept_tags, "clean").select("concept", "tag", "tag_rank")
    listed = broadcast_if_bounded(listed, bound_by=concept_tags)
    checkpoint_root(docs.sparkSession)
    values = values.checkpoint()
    concepts = values.join(listed, "tag").groupBy("cik", "frame", "concept").agg(F.min(F.struct("tag_rank", "tag", "val"))["val"].alias("concept_val"))
    both = values.join(concepts, ["cik", "frame"]).join(listed.drop("tag_rank"), ["concept", "tag"], "left_anti")
    both = both.groupBy("concept", "tag", "cik").agg(F.count("*").alias("n"), F.count_if(F.col("val") == F.col("concept_val")).alias("n_equal"))
    whole = values.groupBy("tag", "cik").agg(F.count("*").alias("n_frames"))
    both = both.join(whole, ["tag", "cik"]).groupBy("concept", "tag").agg(
        F.sum("n").alias("n_both"), F.sum("n_equal").alias("n_equal"), F.count_if(F.col("n") == F.col("n_frames")).alias("n_full")
    )
    whole = whole.groupBy("tag").agg(F.sum("n_frames").alias("n_frames"), F.count("*").alias("n_companies"))
    return both.join(whole, "tag").select(
        "concept", "tag", "n_both", "n_equal", (F.col("n_frames") - F.col("n_both")).alias("n_filled"),
        (F.col("n_companies") - F.col("n_full")).alias("n_companies"),
    )


def framed_unit_facts(units: Column, unit: str = "USD") -> Column:
    """The facts of one unit that carry a frame."""
    return F.filter(units[unit], lambda f: f["frame"].isNotNull())


def _has_field(name: str):
    return lambda f: f[name].isNotNull()


def missing_fields(facts: Column) -> Column:
    """Fields absent in every fact of a series, in reporting order, joined with ','."""
    return F.concat_ws(
        ",", *[F.when(~F.exists(facts, _has_field(name)), F.lit(name)) for name in FACT_FIELDS]
    )


def well_formed_series(docs: DataFrame, unit: str = "USD") -> DataFrame:
    """Each (cik, tag) series of framed facts in ``unit`` of the latest documents, with its shape test."""
    tags = explode_tags(latest_taxonomy(docs), ["cik"])
    series = tags.select("cik", "tag", framed_unit_facts(F.col("units"), unit).alias("facts"))
    series = series.where(_size0(F.col("facts")) > 0)
    missing = missing_fields(F.col("facts"))
    return series.select(
        "cik", "tag", F.size("facts").cast("bigint").alias("n_facts"),
        missing.alias("missing"), (missing == "").alias("well_formed"),
    )


def search_unframed_facts(docs: DataFrame, contains: str = "Cost", form: str = "10-Q", unit: str = "USD") -> DataFrame:
    """Facts of the latest documents without a frame, under tags containing ``contains``, of one form.

    Tags are filtered inside the map before anything is exploded.
    """
    latest = latest_taxonomy(docs)
    matching = latest.select("cik", F.map_filter("tags", lambda k, v: k.contains(contains)).alias("tags"))
    tags = explode_tags(matching, ["cik"])
    facts = tags.select(
        "cik", "tag", "description",
        F.explode(F.filter(F.col("units")[unit], lambda f: (f["form"] == form) & f["frame"].isNull())).alias("f"),
    )
    return facts.select("cik", "tag", "description", "f.fy", "f.fp", "f.end", "f.val")


def _plain_decimal(c: Column) -> Column:
    """Decimal as text: integral values without a point, others without trailing zeros."""
    s = F.col(c) if isinstance(c, str) else c
    text = s.cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(text.contains("."), trimmed).otherwise(text)


def summarize_unframed_tags(matches: DataFrame) -> DataFrame:
    """Per (cik, tag) of the search: description, match count, and the matches as sorted text.

    Each match reads ``fy|fp|end|val``; nulls are empty text and sort last.
    """
    item = F.struct(
        F.col("fy").isNull().alias("n1"), F.col("fy").alias("fy"),
        F.col("fp").isNull().alias("n2"), F.col("fp").alias("fp"),
        F.col("end").isNull().alias("n3"), F.col("end").alias("end"),
        F.col("val").isNull().alias("n4"), F.col("val").alias("val"),
        F.concat_ws(
            "|", F.coalesce(F.col("fy").cast("string"), F.lit("")), F.coalesce(F.col("fp"), F.lit("")),
            F.coalesce(F.col("end").cast("string"), F.lit("")), F.coalesce(_plain_decimal("val"), F.lit("")),
        ).alias("text"),
    )
    g = matches.groupBy("cik", "tag").agg(
        F.max("description").alias("description"),
        F.count(F.lit(1)).alias("n_facts"),
        F.array_sort(F.collect_list(item)).alias("items"),
    )
    return g.select(
        "cik", "tag", "description", "n_facts",
        F.array_join(F.transform("items", lambda i: i["text"]), ";").alias("facts"),
    )


def orphan_documents(docs: DataFrame, ticker_lines: DataFrame) -> DataFrame:
    """Documents whose cik no ticker-map line points to, with the cik written inside the body."""
    known = broadcast_if_bounded(ticker_lines.select("cik").distinct())
    orphans = docs.join(known, "cik", "left_anti")
    body_cik = F.get_json_object("body", "$.cik").try_cast("bigint")
    return orphans.select(
        "doc_id", "cik", "fetched_at", F.when(is_valid_json("body"), body_cik).alias("body_cik")
    )


def read_document_files(spark, path: str) -> DataFrame:
    """Landed document files (one JSON body per file, e.g. ``CIK##########.json``) as document rows.

    Each file is read whole; cik comes from a ``CIK<digits>`` file name, padded
    to 10, otherwise from the body; fetched_at is the file's modification time
    and doc_id a hash of the file path. Files are not splittable, so
    parallelism comes from the number of files.
    """
    files = spark.read.option("wholetext", True).text(path).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
    )
    from_name = F.regexp_extract("_path", r"CIK([0-9]+)[^/]*$", 1)
    from_body = F.get_json_object("body", "$.cik")
    cik = F.when(from_name != "", from_name).otherwise(from_body)
    return files.select(
        F.abs(F.xxhash64("_path")).alias("doc_id"),
        F.lpad(cik, F.greatest(F.length(cik), F.lit(10)), "0").alias("cik"),
        "fetched_at", "body",
    )


def filter_unit(facts: DataFrame, unit: str = "USD") -> DataFrame:
    """Flattened facts of one unit; no currency conversion."""
    return facts.where(F.col("unit") == unit)


def filter_framed(facts: DataFrame, framed: bool = True) -> DataFrame:
    """Flattened facts that carry a frame (or, with ``framed=False``, that lack one)."""
    return facts.where(F.col("frame").isNotNull() if framed else F.col("frame").isNull())


def concat_facts(*batches: DataFrame) -> DataFrame:
    """Bag union of fact batches from different sources, aligned by column name."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out
