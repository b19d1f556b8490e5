"""Jobs over the stored tables: each takes ``(spark, base_dir)`` and returns one row per input row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import contamination, filter_audit, html_text, language_model, minhash, neighbours, piece_codec, repeats, simhash, toxicity, url_rules, warc
from ledgerlake.session import work_dir
from ledgerlake.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
MAX_TRAINING_ROWS = 20_000
# Host, start of the path, and verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
ARCHIVE_DATE = "2024-01-01T00:00:00Z"


def fold(doc_id: Column) -> Column:
    """One of five folds, from the id's text."""
    return F.crc32(doc_id.cast("string")) % 5


def piece_model(folder: str | None = None) -> bytes:
    """The tokenizer's model file from ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    texts = read_table(spark, base_dir, "documents").select(
        "doc_id", piece_codec.encode_and_decode(F.col("text"), piece_model(), end=True).alias("coded")
    )
    return texts.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"),
    )


def toxicity_model(spark: SparkSession, base_dir: str, max_rows: int = MAX_TRAINING_ROWS) -> toxicity.ToxicityModel:
    """A classifier trained on the labelled documents outside fold 0, at most ``max_rows`` of them."""
    texts = read_table(spark, base_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = read_table(spark, base_dir, "labels").where(fold(F.col("doc_id")) != 0)
    labels = labels.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label")).distinct()
    return toxicity.fit(toxicity.training_rows(texts, labels, max_rows))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; fold 0 is held out of the training."""
    model = toxicity_model(spark, base_dir)
    scored = read_table(spark, base_dir, "documents").select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"),
        toxicity.toxicity(F.col("text"), model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visible text of every page."""
    return read_table(spark, base_dir, "pages").select("page_id", html_text.visible_text(F.col("html")).alias("text"))


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    rules = spark.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(verdict).alias("verdict")) for host, path, verdict in URL_RULES
    ))))
    judged = url_rules.judged_urls(pages, url_rules.page_links(pages), rules)
    return pages.select("page_id", "url").join(judged, "url", "left").select(
        "page_id", url_rules.url_host(F.col("url")).alias("host"), url_rules.url_path(F.col("url")).alias("path"),
        "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"),
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page to web archives, then list the records read back from them."""
    pages = read_table(spark, base_dir, "pages").select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload"))
    path = work_dir(spark, "archives")
    warc.write_archives(warc.with_originals(pages), path, ARCHIVE_DATE)
    records = warc.read_archives(spark, path).select("id", "type", "digest", F.octet_length("payload").cast("long").alias("bytes"), "original")
    sizes = records.where("type = 'response'").select(F.col("id").alias("original"), F.col("bytes").alias("original_bytes")).distinct()
    return records.join(sizes, "original", "left").select(
        F.col("id").alias("page_id"),
        F.coalesce("bytes", "original_bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.col("original").alias("refers_to"),
    )


def deduplicated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    docs = read_table(spark, base_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return repeats.without_repeats(docs).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    docs = read_table(spark, base_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return simhash.near_duplicates(docs).select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is passages of benchmark items, and of which items."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    items = read_table(spark, base_dir, "benchmark").select(F.col("item_id").alias("id"), "text")
    found = contamination.contaminated(docs, items)
    n_hit = F.aggregate(F.arrays_zip("found.starts", "found.ends"), F.lit(0).cast("long"), lambda n, s: n + s["ends"] - s["starts"])
    return found.select("doc_id", "found", n_hit.alias("n_hit")).select(
        "doc_id", "found.n_words", "n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document under models of those outside fold 1."""
    held_out = F.coalesce(fold(F.col("doc_id")) == 1, F.lit(False))
    docs = read_table(spark, base_dir, "documents").select(F.col("doc_id").alias("id"), "text", (~held_out).alias("train"))
    return language_model.scores(docs).withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, base_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = neighbours.nearest(vectors, vectors.where(F.col("id") % 100 == 0))
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order of applying them."""
    docs = read_table(spark, base_dir, "documents").select(F.col("doc_id").alias("id"), F.col("lang").alias("part"), "text")
    labels = read_table(spark, base_dir, "labels").groupBy(F.col("doc_id").alias("id")).agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")
    )
    rows = filter_audit.failures(docs).join(labels, "id", "left")
    return filter_audit.interactions(rows, labels=("good", "toxic"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles; the first of each is kept."""
    docs = read_table(spark, base_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return minhash.near_duplicates(docs).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept")
    )
