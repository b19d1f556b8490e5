"""Audits of the raw fact table and of the reconciliation's choices.

These reports explain what reconciliation did: which tag won a frame, which
years lack a quarter, where a derived Q4 is implausible or differs from the
reported one, and which periods were restated or stored twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.catalogue import FLOW_CONCEPTS
from ledgerlake.functions.periods import frame_year
from ledgerlake.operators.partitioning import gather_equal_rows
from ledgerlake.operators.reconcile import (
    UNLISTED_RANK,
    derived_q4,
    kept_frames,
    rank_tags,
    year_pivot,
)
from ledgerlake.schemas import RAW_FACT_COLUMNS

# Concepts whose values cannot be negative, so a negative derived Q4 signals a
# restated or misaligned quarter.
NON_NEGATIVE_CONCEPTS = ("revenue", "cost_of_revenue", "operating_expense")


def flow_years(raw: DataFrame, concept_tags: DataFrame, concepts: Sequence[str] = FLOW_CONCEPTS) -> DataFrame:
    """The per-year pivot of kept flow frames, with the derived Q4 as ``derived``."""
    return year_pivot(kept_frames(raw, concept_tags, concepts)).withColumn("derived", derived_q4())


def incomplete_years(raw: DataFrame, concept_tags: DataFrame) -> DataFrame:
    """Company-years with some but not all of Q1, Q2, Q3 and FY, listing the missing ones."""
    years = flow_years(raw, concept_tags)
    parts = ["q1", "q2", "q3", "fy"]
    present = [F.col(p).isNotNull() for p in parts]
    some = present[0] | present[1] | present[2] | present[3]
    every = present[0] & present[1] & present[2] & present[3]
    missing = F.concat_ws(",", *[F.when(F.col(p).isNull(), F.lit(p.upper())) for p in parts])
    return years.where(some & ~every).select(
        "concept", "ticker", "frame_year", missing.alias("missing"),
        F.coalesce(F.col("has_reported_q4"), F.lit(False)).alias("has_reported_q4"),
    )


def negative_derived_quarters(raw: DataFrame, concept_tags: DataFrame,
                              concepts: Sequence[str] = NON_NEGATIVE_CONCEPTS) -> DataFrame:
    """Derived Q4 values below zero for concepts that cannot be negative, with their inputs."""
    years = flow_years(raw, concept_tags, concepts)
    return years.where(F.col("derived") < 0).select(
        "concept", "ticker", "frame_year", F.col("derived").alias("val"),
        F.col("fy").alias("fy_val"), F.col("q1").alias("q1_val"), F.col("q2").alias("q2_val"),
        F.col("q3").alias("q3_val"), F.col("fy_end").alias("end"),
    )


def reported_vs_derived_q4(raw: DataFrame, concept_tags: DataFrame) -> DataFrame:
    """Directly reported Q4 next to the Q4 derived from the annual total, where both exist."""
    years = flow_years(raw, concept_tags)
    return years.where(F.col("derived").isNotNull() & F.col("reported_q4").isNotNull()).select(
        "concept", "ticker", "frame_year",
        F.col("reported_q4").alias("reported_val"), F.col("derived").alias("derived_val"),
        (F.col("derived") - F.col("reported_q4")).alias("diff"),
    )


def winning_tags(raw: DataFrame, concept_tags: DataFrame) -> DataFrame:
    """Per (concept, ticker, frame): the kept tag and rank, competing rows and tags, and fallback.

    Rows are first aggregated per tag (row count and the tag's best filing by
    filed, accn, val), which pre-aggregates map-side; the per-frame step then
    picks the best tag by rank and that filing, and counts tags as per-tag rows,
    so no distinct count is needed.
    """
    per_tag = raw.groupBy("concept", "ticker", "frame", "tag").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("filed", "accn", "val")).alias("best")
    )
    ranked = rank_tags(per_tag, concept_tags)
    order = F.struct((-F.coalesce(F.col("tag_rank"), F.lit(UNLISTED_RANK))).alias("neg_rank"), "best")
    g = ranked.groupBy("concept", "ticker", "frame").agg(
        F.max_by(F.struct("tag", "tag_rank"), order).alias("kept"),
        F.sum("n").alias("n_candidates"),
        F.count(F.lit(1)).alias("n_tags"),
    )
    rank = F.col("kept.tag_rank")
    return g.select(
        "concept", "ticker", "frame", F.col("kept.tag").alias("tag"), rank.alias("tag_rank"),
        "n_candidates", "n_tags", F.coalesce(rank > 1, F.lit(True)).alias("fallback"),
    )


def restated_frames(raw: DataFrame) -> DataFrame:
    """Periods reported under one tag with several values, with the first and latest value.

    Rows are first combined per (period, filing, value), keeping the earliest
    and latest filing date; this map-side pre-aggregation collapses repeated
    rows and repeated comparatives before anything is counted. The exact
    distinct counts then run on the combined rows.
    """
    keys = ["concept", "ticker", "tag", "frame"]
    per_value = raw.groupBy(*keys, "accn", "val").agg(
        F.min("filed").alias("first_filed"), F.max("filed").alias("last_filed")
    )
    g = per_value.groupBy(*keys).agg(
        F.countDistinct("accn").alias("n_filings"),
        F.countDistinct("val").alias("n_values"),
        F.min_by(F.struct("val", F.col("first_filed").alias("filed")),
                 F.struct("first_filed", "accn", "val")).alias("first"),
        F.max_by(F.struct("val", F.col("last_filed").alias("filed")),
                 F.struct("last_filed", "accn", "val")).alias("last"),
    )
    return g.where(F.col("n_values") > 1).select(
        *keys, "n_filings", "n_values",
        F.col("first.val").alias("first_val"), F.col("first.filed").alias("first_filed"),
        F.col("last.val").alias("last_val"), F.col("last.filed").alias("last_filed"),
        (F.col("last.val") - F.col("first.val")).alias("change"),
    )


def duplicate_raw_rows(raw: DataFrame) -> DataFrame:
    """Rows stored more than once, comparing all columns with null equal to null."""
    cols = list(RAW_FACT_COLUMNS)
    return gather_equal_rows(raw.select(*cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") > 1)


def filing_summary(raw: DataFrame) -> DataFrame:
    """Per merge key (ticker, accn): forms, filing dates, and counts of rows, frames, tags, concepts.

    The sets are per filing, so they stay as small as one filing's facts.
    """
    return raw.groupBy("ticker", "accn").agg(
        F.array_join(F.array_sort(F.collect_set("form")), ",").alias("forms"),
        F.min("filed").alias("first_filed"),
        F.max("filed").alias("last_filed"),
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set("frame")).cast("bigint").alias("n_frames"),
        F.size(F.collect_set("tag")).cast("bigint").alias("n_tags"),
        F.size(F.collect_set("concept")).cast("bigint").alias("n_concepts"),
        F.max("end").alias("latest_end"),
    )


def concept_coverage_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tickers and exact rows per (concept, frame_year).

    A HyperLogLog++ sketch per group merges map-side, so the estimate costs one
    small shuffle whatever the number of tickers; ``rsd`` = 0.01 keeps estimates
    well within 5% of the exact count.
    """
    framed = raw.select("concept", "ticker", frame_year("frame").alias("frame_year")).where(
        F.col("frame_year").isNotNull()
    )
    return framed.groupBy("concept", "frame_year").agg(
        F.approx_count_distinct("ticker", rsd).cast("double").alias("tickers_est"),
        F.count(F.lit(1)).alias("rows"),
    )
