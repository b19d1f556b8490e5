"""Recurring and repairing jobs over the whole raw layer: the scheduled refresh and the full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import merge, reconcile
from ledgerlake.operators.joins import bounded_dimension
from ledgerlake.operators.partitioning import gather_equal_rows
from ledgerlake.plans import ingest, layers
from ledgerlake.schemas import RAW_FACT_COLUMNS, RAW_FACTS_LOADED
from ledgerlake.session import checkpoint_root, published_dir
from ledgerlake.sources import lists, store
from ledgerlake.sources.tables import read_table


def refreshed_build(spark: SparkSession, docs: DataFrame, watchlist: DataFrame, ticker_map: DataFrame,
                    concept_tags: DataFrame, store_path: str, target: str, previous: str | None = None) -> layers.CleanBuild:
    """Load the watchlist's unseen filings into the store, then build, publish and check the clean layer.

    Every build notes the loads that it holds. With the folder of a ``previous``
    build over the same store and catalogue, only company-years with facts of
    other loads are reconciled again. Safe to run again after a stop: filings
    already stored add nothing, and each build has a folder of its own.
    """
    ingest.ingest_company_facts(spark, docs, watchlist, ticker_map, concept_tags, store_path)
    # Noted before the facts are read: a load that ends in between counts as new next time.
    loads = store.completed_loads(spark, store_path).select("load").distinct()
    checkpoint_root(spark)
    loads = loads.checkpoint()
    raw, clean = store.read_store(spark, store_path), None
    if previous:
        changed = store.changed_since(spark, store_path, spark.read.parquet(f"{previous}/loads"))
        clean = reconcile.updated_clean_layer(spark.read.parquet(f"{previous}/clean"), raw, changed, concept_tags)
    build = layers.build_clean_layer(spark, raw, concept_tags, target, clean=clean)
    loads.write.mode("errorifexists").parquet(f"{build.path}/loads")
    return build


def refresh_clean_layer(spark: SparkSession, docs: DataFrame, watchlist: DataFrame, ticker_map: DataFrame,
                        concept_tags: DataFrame, store_path: str, target: str, previous: str | None = None) -> DataFrame:
    """The clean rows of ``refreshed_build``."""
    build = refreshed_build(spark, docs, watchlist, ticker_map, concept_tags, store_path, target, previous)
    return build.clean.withColumn("val", F.col("val").cast("decimal(28,4)"))


def all_distinct_facts(raw: DataFrame, docs: DataFrame, ticker_map: DataFrame, concept_tags: DataFrame) -> DataFrame:
    """Every distinct fact of the stored rows and of all landed documents, under each ticker of a document's cik."""
    labels = bounded_dimension(lists.read_ticker_map(ticker_map).select("cik", "ticker"), bound_by=ticker_map)
    landed = merge.document_facts(docs, labels, concept_tags).select(*RAW_FACT_COLUMNS)
    kept = raw.select(*(F.col(field.name).cast(field.dataType).alias(field.name) for field in RAW_FACTS_LOADED))
    return gather_equal_rows(kept.unionByName(landed)).distinct()


def rebuild_raw_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair the raw layer: write every distinct fact to a new store, then publish that as ``raw.raw_facts``.

    This brings back facts that the insert-only load passed over and drops exact
    repeats. Readers keep the old layer until the new one is complete. Documents
    that can't be parsed are listed in the new store's load folder.
    """
    raw, docs, ticker_map, tags = (read_table(spark, base_dir, n) for n in ("raw_facts", "fact_docs", "ticker_map", "concept_tags"))
    path = published_dir(spark, "raw-facts")
    store.write_store(all_distinct_facts(raw, docs, ticker_map, tags), path, "errorifexists")
    ingest.quarantine(docs, path, store.new_load_id("rebuild"))
    layers.create_namespaces(spark, ["raw"])
    layers.publish_view(spark, "raw", "raw_facts", path, RAW_FACT_COLUMNS)
    return layers.read_layer(spark, "raw", "raw_facts")
