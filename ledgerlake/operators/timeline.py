"""Revenue timeline: quarterly and annual revenue per listed company from documents.

The timeline reconciles differently from the clean layer, on purpose: it reads
each company's latest document rather than the stored raw table, uses its own
tag order (``Revenues`` first), breaks ties by form (10-K before 10-K/A before
10-Q), and coalesces each column separately, so the value, start and end of one
period can come from different facts. It keeps annual rows and reports start,
end and duration.

Plan shape: per-document work (tag filter, series shape test) runs inside the
row with higher-order functions; the facts are then shuffled once on
(ticker, frame_year), which serves both the per-frame coalescing window and the
per-year pivot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.catalogue import catalogue_tags
from ledgerlake.functions.periods import frame_quarter, frame_year, period_duration
from ledgerlake.operators.joins import Dimension, bounded_dimension, broadcast_if_bounded
from ledgerlake.sources.documents import explode_tags, framed_unit_facts, latest_taxonomy, missing_fields
from ledgerlake.schemas import FACT_FIELDS

PERIODS = ("FY", "Q1", "Q2", "Q3")
TIMELINE_COLUMNS = (
    "company", "ticker", "frame_year", "frame_quarter", "estimated_revenue", "start", "end", "duration",
)
MONEY = "decimal(28,4)"


def timeline_facts(docs: DataFrame, companies: Dimension, concept_tags: DataFrame, unit: str = "USD") -> DataFrame:
    """Framed facts in ``unit`` of timeline tags from each listed company's latest document.

    ``companies`` maps ticker to cik. A (ticker, tag) series is kept only when
    each of the nine fact fields occurs in some fact of it.
    """
    ranks = broadcast_if_bounded(catalogue_tags(concept_tags, "timeline").select("tag", "tag_rank"),
                                 bound_by=concept_tags)
    listed = docs.join(companies.side("cik", distinct=True), "cik", "left_semi")
    latest = latest_taxonomy(listed).join(companies.side("ticker", "cik", distinct=True), "cik")
    tags = explode_tags(latest, ["ticker"]).join(ranks, "tag")
    series = tags.select("ticker", "tag", "tag_rank", framed_unit_facts(F.col("units"), unit).alias("facts"))
    good = series.where((F.size("facts") > 0) & (missing_fields(F.col("facts")) == ""))
    facts = good.select("ticker", "tag", "tag_rank", F.explode("facts").alias("f"))
    return facts.select("ticker", "tag", "tag_rank", *[F.col(f"f.{c}").alias(c) for c in FACT_FIELDS])


def coalesce_by_priority(facts: DataFrame, columns=("val", "start", "end")) -> DataFrame:
    """Per (ticker, frame): each column's first non-null value in priority order.

    Priority: timeline tag rank, form ascending, then latest filed, greatest
    accn and val. Fields of one output row can come from different facts.
    """
    framed = facts.withColumn("frame_year", frame_year("frame")).where(F.col("frame_year").isNotNull())
    framed = framed.repartition("ticker", "frame_year")
    order = Window.partitionBy("ticker", "frame_year", "frame").orderBy(
        F.col("tag_rank").asc_nulls_last(), F.col("form").asc_nulls_last(), F.col("filed").desc_nulls_last(),
        F.col("accn").desc_nulls_last(), F.col("val").desc_nulls_last(),
    )
    ranked = framed.withColumn("_rn", F.row_number().over(order))
    firsts = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_rn"))).alias(c) for c in columns]
    return (
        ranked.groupBy("ticker", "frame_year", "frame")
        .agg(*firsts)
        .withColumn("frame_quarter", frame_quarter("frame"))
    )


def pivot_periods(frames: DataFrame) -> DataFrame:
    """Per (ticker, frame_year): value, start and end of FY, Q1, Q2, Q3, and the derived Q4.

    Q4 = FY - (Q1 + Q2 + Q3) only when all four values exist; a reported Q4 frame
    is ignored. Q4 ends at FY's end and starts the day after Q3's end.
    """
    fq = F.col("frame_quarter")
    year = frames.groupBy("ticker", "frame_year").agg(*[
        F.max(F.when(fq == p, F.struct("frame", "val", "start", "end"))).alias(p.lower()) for p in PERIODS
    ])
    vals = {p: F.col(f"{p.lower()}.val") for p in PERIODS}
    complete = vals["FY"].isNotNull() & vals["Q1"].isNotNull() & vals["Q2"].isNotNull() & vals["Q3"].isNotNull()
    q4 = F.when(complete, (vals["FY"] - (vals["Q1"] + vals["Q2"] + vals["Q3"])).cast(MONEY))
    return year.select(
        "ticker", "frame_year",
        *[vals[p].cast(MONEY).alias(p.lower()) for p in PERIODS],
        q4.alias("q4"),
        *[F.col(f"{p.lower()}.start").alias(f"{p.lower()}_start") for p in PERIODS],
        *[F.col(f"{p.lower()}.end").alias(f"{p.lower()}_end") for p in PERIODS],
        F.col("fy.end").alias("q4_end"),
        F.date_add(F.col("q3.end"), 1).alias("q4_start"),
    )


def wide_by_year(pivot: DataFrame) -> DataFrame:
    """One row per (ticker, frame_year) with any of FY, Q1, Q2, Q3."""
    anyv = F.col("fy").isNotNull() | F.col("q1").isNotNull() | F.col("q2").isNotNull() | F.col("q3").isNotNull()
    return pivot.where(anyv).select("ticker", "frame_year", "fy", "q1", "q2", "q3", "q4")


def unpivot_periods(pivot: DataFrame) -> DataFrame:
    """Period columns back to rows (frame_quarter, estimated_revenue, start, end); nulls kept."""
    rows = F.array(*[
        F.struct(
            F.lit(p).alias("frame_quarter"), F.col(p.lower()).alias("estimated_revenue"),
            F.col(f"{p.lower()}_start").alias("start"), F.col(f"{p.lower()}_end").alias("end"),
        )
        for p in ("FY", "Q1", "Q2", "Q3", "Q4")
    ])
    return pivot.select("ticker", "frame_year", F.inline(rows))


def revenue_timeline(docs: DataFrame, companies: DataFrame, concept_tags: DataFrame,
                     bound_by: DataFrame | None = None) -> DataFrame:
    """Quarterly and annual revenue with start, end, duration and company name.

    ``companies`` holds (ticker, company, cik) of the listed companies;
    ``bound_by`` is the stored list they come from, whose row count bounds
    theirs. Rows lacking a value, start or end are dropped.
    """
    universe = bounded_dimension(companies, bound_by=bound_by)
    frames = coalesce_by_priority(timeline_facts(docs, universe, concept_tags))
    long = unpivot_periods(pivot_periods(frames))
    complete = long.where(
        F.col("estimated_revenue").isNotNull() & F.col("start").isNotNull() & F.col("end").isNotNull()
    ).withColumn("duration", period_duration("start", "end"))
    return complete.join(universe.side("ticker", "company"), "ticker").select(*TIMELINE_COLUMNS)


def revenue_wide_by_year(docs: DataFrame, companies: DataFrame, concept_tags: DataFrame,
                         bound_by: DataFrame | None = None) -> DataFrame:
    """Revenue per listed company and calendar year in wide form, Q4 derived."""
    universe = bounded_dimension(companies, bound_by=bound_by)
    return wide_by_year(pivot_periods(coalesce_by_priority(timeline_facts(docs, universe, concept_tags))))


def revenue_series(timeline: DataFrame) -> DataFrame:
    """The chart series: mean quarterly revenue per (company, end), annual rows excluded."""
    quarters = timeline.where(F.col("frame_quarter") != "FY")
    return quarters.groupBy("company", "end").agg(
        F.avg("estimated_revenue").cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("n_points"),
    )


def sample_tickers(timeline: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """Distinct tickers of ``n`` timeline rows drawn without replacement.

    Every row has the same chance, so companies with more rows are likelier to
    be drawn. The draw is a seeded hash order, a distributed top-n: the same
    seed and input give the same tickers.
    """
    key = F.xxhash64(F.lit(seed), "company", "ticker", "frame_year", "frame_quarter")
    drawn = timeline.orderBy(key, "ticker", "frame_year", "frame_quarter", "company").limit(n)
    return drawn.select("ticker").distinct()


def duration_outliers(timeline: DataFrame, expected: int = 90, tolerance: int = 10) -> DataFrame:
    """Quarters whose duration lies outside ``expected`` +/- ``tolerance`` days; FY rows are not tested."""
    quarters = timeline.where(F.col("frame_quarter").isin("Q1", "Q2", "Q3", "Q4"))
    return quarters.where(
        (F.col("duration") < expected - tolerance) | (F.col("duration") > expected + tolerance)
    )


def reconciliation_diff(clean_revenue: DataFrame, timeline: DataFrame) -> DataFrame:
    """Quarters where the clean revenue and the timeline disagree or only one has a value."""
    key = ["ticker", "frame_year", "frame_quarter"]
    left = clean_revenue.select(*key, F.col("val").alias("clean_val"))
    right = (
        timeline.where(F.col("frame_quarter").isin("Q1", "Q2", "Q3", "Q4"))
        .select(*key, F.col("estimated_revenue").alias("timeline_val"))
        .distinct()
    )
    both = left.join(right, key, "full_outer")
    status = (
        F.when(F.col("clean_val").isNotNull() & F.col("timeline_val").isNotNull(), F.lit("both"))
        .when(F.col("clean_val").isNotNull(), F.lit("clean_only"))
        .otherwise(F.lit("timeline_only"))
    )
    differs = (F.col("clean_val").isNull() | F.col("timeline_val").isNull()) | (
        F.col("clean_val").cast("decimal(38,4)") != F.col("timeline_val")
    )
    return both.where(differs).select(
        *key, "clean_val", "timeline_val",
        (F.col("timeline_val") - F.col("clean_val")).cast(MONEY).alias("diff"),
        status.alias("status"),
    )
