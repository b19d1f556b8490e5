"""Reconciliation of raw facts into one value per company and calendar quarter.

Raw facts hold several tags per concept and amended re-filings of the same
frame. Per (concept, ticker, frame) the best fact is kept: the best catalogue
tag rank (unlisted tags last), then the latest filing date, then the greatest
filing id and value. Tag priority beats recency. Years and quarters come from
the calendar frame, not from the fiscal year.

Flow concepts (amounts over a period) keep the reported Q1-Q3 and derive Q4 as
FY - (Q1 + Q2 + Q3) when all four kept values exist; a directly reported Q4 is
never used. Balances (instants) keep every reported Q1-Q4 and derive nothing.

Plan shape: the pick-best step is a top-1 per (concept, ticker, frame) that
Spark limits map-side before the shuffle, so repeated amendments of one hot
company collapse before they move. The per-year step then shuffles only kept
frames and emits the kept quarters and the derived Q4 of a year in one pass
with ``inline``, so the kept rows are never scanned twice or self-joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.catalogue import ALL_CONCEPTS, BALANCE_CONCEPTS, FLOW_CONCEPTS, catalogue_tags
from ledgerlake.functions.periods import frame_quarter, frame_year, period_duration
from ledgerlake.operators.joins import broadcast_if_bounded
from ledgerlake.operators.partitioning import spread_if_narrow

# Rank given to tags missing from the catalogue: after every listed tag.
UNLISTED_RANK = 2**31 - 1

CLEAN_COLUMNS = ("concept", "ticker", "frame_year", "frame_quarter", "val", "end", "filed", "form")


def rank_tags(raw: DataFrame, concept_tags: DataFrame, catalogue: str = "clean") -> DataFrame:
    """Add ``tag_rank``: the tag's position in its concept's list, null when unlisted.

    A left join, so unlisted tags survive and rank last instead of vanishing.
    """
    ranks = broadcast_if_bounded(
        catalogue_tags(concept_tags, catalogue).select("concept", "tag", "tag_rank"), bound_by=concept_tags
    )
    return raw.join(ranks, ["concept", "tag"], "left")


def best_fact_window(keys: Sequence[str]) -> Window:
    """Window over ``keys`` ordering facts best first.

    Lowest tag rank (null last), then latest filed, greatest accn, greatest val;
    nulls in filed, accn and val sort after any value.
    """
    return Window.partitionBy(*keys).orderBy(
        F.col("tag_rank").asc_nulls_last(), F.col("filed").desc_nulls_last(),
        F.col("accn").desc_nulls_last(), F.col("val").desc_nulls_last(),
    )


def pick_best_fact(ranked: DataFrame, keys: Sequence[str] = ("concept", "ticker", "frame")) -> DataFrame:
    """One whole row per ``keys``: the first fact of ``best_fact_window``.

    A top-1 filter on ``row_number``: Spark plans it as a group limit applied
    before the shuffle and again after it, so hundreds of amendments of one
    frame reduce to one row per map task before they move.
    """
    rn = F.row_number().over(best_fact_window(keys))
    return ranked.withColumn("_rn", rn).where(F.col("_rn") == 1).drop("_rn")


def kept_frames(raw: DataFrame, concept_tags: DataFrame, concepts: Sequence[str]) -> DataFrame:
    """Best fact per (concept, ticker, frame) of ``concepts``, with frame_year and frame_quarter.

    Frames are parsed after the pick, on one row per frame; frames without a
    ``CY`` year are then ignored (each frame is its own group, so dropping them
    late changes nothing). A scan narrower than the cluster (one large file) is
    spread first so the map-side group limit runs on every core.
    """
    facts = raw.where(F.col("concept").isin(list(concepts))).select(
        "concept", "ticker", "tag", "frame", "val", "end", "filed", "form", "accn"
    )
    best = pick_best_fact(rank_tags(spread_if_narrow(facts), concept_tags))
    return (
        best.withColumn("frame_year", frame_year("frame"))
        .where(F.col("frame_year").isNotNull())
        .withColumn("frame_quarter", frame_quarter("frame"))
    )


def _quarter_row(quarter: Column, val: Column, end: Column, filed: Column, form: Column) -> Column:
    return F.struct(
        quarter.alias("frame_quarter"), val.alias("val"), end.alias("end"),
        filed.alias("filed"), form.alias("form"),
    )


def year_pivot(kept: DataFrame, flow_concepts: Sequence[str] = FLOW_CONCEPTS) -> DataFrame:
    """Per (concept, ticker, frame_year): the rows to output as they were kept, the
    Q1, Q2, Q3 and FY values, the FY row's end, filed and form, and the reported
    Q4 frame's value.

    Output rows are Q1-Q3 for flow concepts and Q1-Q4 for other (balance)
    concepts. The list holds at most one entry per kept frame of one company-year.
    """
    fq = F.col("frame_quarter")
    as_reported = fq.isin("Q1", "Q2", "Q3") | ((fq == "Q4") & ~F.col("concept").isin(list(flow_concepts)))

    def at(q: str, c: str) -> Column:
        return F.max(F.when(fq == q, F.col(c)))

    reported_q4_frame = F.concat(F.lit("CY"), F.col("frame_year").cast("string"), F.lit("Q4"))
    return kept.groupBy("concept", "ticker", "frame_year").agg(
        F.collect_list(
            F.when(as_reported, _quarter_row(fq, F.col("val"), F.col("end"), F.col("filed"), F.col("form")))
        ).alias("reported"),
        at("Q1", "val").alias("q1"),
        at("Q2", "val").alias("q2"),
        at("Q3", "val").alias("q3"),
        at("FY", "val").alias("fy"),
        at("FY", "end").alias("fy_end"),
        at("FY", "filed").alias("fy_filed"),
        at("FY", "form").alias("fy_form"),
        F.max(F.when(F.col("frame") == reported_q4_frame, F.col("val"))).alias("reported_q4"),
        F.max(fq == "Q4").alias("has_reported_q4"),
    )


def derived_q4() -> Column:
    """FY - (Q1 + Q2 + Q3) of a ``year_pivot`` row, null unless all four values exist."""
    complete = F.col("q1").isNotNull() & F.col("q2").isNotNull() & F.col("q3").isNotNull() & F.col("fy").isNotNull()
    return F.when(complete, F.col("fy") - (F.col("q1") + F.col("q2") + F.col("q3")))


def derive_quarters(kept: DataFrame, flow_concepts: Sequence[str] = FLOW_CONCEPTS) -> DataFrame:
    """Kept Q1-Q3 rows plus Q4 = FY - (Q1 + Q2 + Q3) per (concept, ticker, frame_year) of flow concepts.

    Q4 exists only when kept Q1, Q2, Q3 and FY values all exist (zero counts) and
    carries the FY row's end, filed and form. It can be negative. Kept Q4 and FY
    rows of flow concepts are not output. Other (balance) concepts output their
    kept Q1-Q4 rows and derive nothing.
    """
    year = year_pivot(kept, flow_concepts)
    q4_val = derived_q4()
    q4 = F.when(
        q4_val.isNotNull() & F.col("concept").isin(list(flow_concepts)),
        _quarter_row(F.lit("Q4"), q4_val, F.col("fy_end"), F.col("fy_filed"), F.col("fy_form")),
    )
    rows = F.filter(F.concat(F.col("reported"), F.array(q4)), lambda r: r.isNotNull())
    return year.select("concept", "ticker", "frame_year", F.inline(rows)).select(*CLEAN_COLUMNS)


def reconcile_quarterly(raw: DataFrame, concept_tags: DataFrame, concepts: Sequence[str] = FLOW_CONCEPTS) -> DataFrame:
    """Quarterly values of flow concepts, each concept reconciled independently."""
    return derive_quarters(kept_frames(raw, concept_tags, concepts))


def filter_periods(clean: DataFrame, exclude=("FY",)) -> DataFrame:
    """Rows whose frame_quarter is not in ``exclude`` (the chart drops FY; the clean path also Q4)."""
    return clean.where(~F.col("frame_quarter").isin(list(exclude)))


def clean_balances(raw: DataFrame, concept_tags: DataFrame, concepts: Sequence[str] = BALANCE_CONCEPTS) -> DataFrame:
    """Reported Q1-Q4 balances per (concept, ticker, frame); nothing derived or summed."""
    kept = kept_frames(raw, concept_tags, concepts)
    return kept.where(F.col("frame_quarter").isin("Q1", "Q2", "Q3", "Q4")).select(*CLEAN_COLUMNS)


def clean_layer(raw: DataFrame, concept_tags: DataFrame) -> DataFrame:
    """Every flow and balance concept reconciled, as one long table, in one pass.

    One pick-best over all ten concepts feeds one per-year step, which keeps
    balances as reported and derives Q4 for flows.
    """
    return derive_quarters(kept_frames(raw, concept_tags, ALL_CONCEPTS), FLOW_CONCEPTS)


def updated_clean_layer(clean: DataFrame, raw: DataFrame, changed: DataFrame, concept_tags: DataFrame) -> DataFrame:
    """The clean layer of ``raw``, from an earlier one and the ``changed`` facts that it lacks or that are gone since.

    Nothing crosses a (concept, ticker, frame_year), so only those of changed
    facts are reconciled again. The rest is taken over as it is.
    """
    year = ("concept", "ticker", "frame_year")
    stale = changed.select("concept", "ticker", frame_year("frame").alias("frame_year")).where("frame_year is not null").distinct()
    stale = stale.select(*(F.col(c).alias(f"_{c}") for c in year))
    facts = raw.withColumn("frame_year", frame_year("frame"))
    match = lambda rows: [rows[c].eqNullSafe(stale[f"_{c}"]) for c in year]
    fresh = clean_layer(facts.join(stale, match(facts), "left_semi").drop("frame_year"), concept_tags)
    return clean.join(stale, match(clean), "left_anti").select(*CLEAN_COLUMNS).unionByName(fresh)


def clean_concept(raw: DataFrame, concept_tags: DataFrame, concept: str) -> DataFrame:
    """The clean rows of one concept, without the concept column."""
    if concept in FLOW_CONCEPTS:
        rows = reconcile_quarterly(raw, concept_tags, [concept])
    else:
        rows = clean_balances(raw, concept_tags, [concept])
    return rows.drop("concept")


def reconciled_periods(raw: DataFrame, concept_tags: DataFrame, concepts: Sequence[str] = FLOW_CONCEPTS) -> DataFrame:
    """Quarters and annual totals of flow concepts with start and duration.

    Fourth quarters are always derived from complete years, marked as such and
    without a form, since no filing reports them. They begin the day after the
    third quarter. Where several frames name one period each is kept, and the
    derived quarter takes the greatest value of each column.
    """
    facts = rank_tags(raw.where(F.col("concept").isin(list(concepts))), concept_tags)
    facts = facts.withColumns({"frame_year": frame_year("frame"), "frame_quarter": frame_quarter("frame")})
    best = Window.partitionBy("concept", "ticker", "frame").orderBy(
        F.col("tag_rank").asc_nulls_last(), *[F.col(c).desc_nulls_last() for c in ("filed", "accn", "val", "end", "start")]
    )
    kept = facts.where("frame_year is not null").withColumn("_n", F.row_number().over(best)).where("_n = 1")
    kept = kept.where(F.col("frame_quarter").isin("Q1", "Q2", "Q3", "FY"))

    def of(quarter: str, column: str) -> Column:
        return F.max(F.when(F.col("frame_quarter") == quarter, F.col(column)))

    columns = ("frame_quarter", "val", "start", "end", "filed", "form", "derived")
    years = kept.withColumn("derived", F.lit(False)).groupBy("concept", "ticker", "frame_year").agg(
        F.collect_list(F.struct(*columns)).alias("periods"),
        of("FY", "val").alias("fy"), *[of(q, "val").alias(q.lower()) for q in ("Q1", "Q2", "Q3")],
        F.date_add(of("Q3", "end"), 1).alias("start"), of("FY", "end").alias("end"), of("FY", "filed").alias("filed"),
    )
    years = years.withColumns({
        "frame_quarter": F.lit("Q4"), "val": derived_q4(), "form": F.lit(None).cast("string"), "derived": F.lit(True),
    })
    fourth = F.filter(F.array(F.struct(*columns)), lambda period: period["val"].isNotNull())
    rows = years.select("concept", "ticker", "frame_year", F.inline(F.concat("periods", fourth)))
    return rows.select(
        "concept", "ticker", "frame_year", "frame_quarter", "val", "start", "end",
        period_duration("start", "end").alias("duration"), "filed", "form", "derived",
    )
