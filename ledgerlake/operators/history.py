"""Reconciled figures as they were known at any time, so that later restatements don't leak into past assessments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.catalogue import FLOW_CONCEPTS
from ledgerlake.functions.periods import frame_quarter, frame_year
from ledgerlake.operators.reconcile import UNLISTED_RANK, derived_q4, rank_tags

YEAR_KEY = ("concept", "ticker", "frame_year")


def figures_as_known(raw: DataFrame, concept_tags: DataFrame, concepts: Sequence[str] = FLOW_CONCEPTS) -> DataFrame:
    """One row per quarter and run of days with the same value, from ``known_from`` until before ``known_to``.

    What is known on a day is what reconciling the facts filed up to that day
    gives. Where a period has both an instant frame and a plain one, the greater
    value counts. Runs that still hold have no ``known_to``.

    Facts are first reduced to the best per frame and filing day, so a company
    with many amendments brings at most a row per frame and day to the windows.
    These all run over one company-year in filing order, so its rows are
    shuffled and sorted once.
    """
    facts = raw.where(F.col("concept").isin(list(concepts)) & F.col("filed").isNotNull())
    facts = rank_tags(facts.select("concept", "ticker", "tag", "frame", "filed", "accn", "val"), concept_tags)
    facts = facts.withColumns({"frame_year": frame_year("frame"), "period": frame_quarter("frame")})
    facts = facts.where(F.col("period").isin("Q1", "Q2", "Q3", "FY"))
    preference = F.struct((-F.coalesce("tag_rank", F.lit(UNLISTED_RANK))).alias("rank"), "filed", "accn", "val")
    days = facts.groupBy(*YEAR_KEY, "period", "frame", "filed").agg(F.max(preference).alias("best")).repartition(*YEAR_KEY)

    in_year = Window.partitionBy(*YEAR_KEY).orderBy("filed")

    def known(period: str) -> Column:
        of_period = F.col("period") == period
        instant = F.col("frame").endswith("I")
        return F.greatest(*(F.max(F.when(of_period & kind, F.col("best"))).over(in_year)["val"] for kind in (instant, ~instant)))

    years = days.select(
        *YEAR_KEY, "filed", F.lead("filed").over(in_year).alias("next"),
        *(known(period).alias(period.lower()) for period in ("Q1", "Q2", "Q3", "FY")),
    )
    # All rows of a day know the same, so its last one stands for it.
    years = years.where(~F.col("filed").eqNullSafe(F.col("next"))).withColumn("q4", derived_q4())
    quarters = ("q1", "q2", "q3", "q4")
    years = years.select(
        *YEAR_KEY, "filed", "next", *quarters,
        *(F.when(~F.col(q).eqNullSafe(F.lag(q).over(in_year)), F.col("filed")).alias(f"{q}_new") for q in quarters),
        *((F.col("next").isNull() | ~F.col(q).eqNullSafe(F.lead(q).over(in_year))).alias(f"{q}_ends") for q in quarters),
    )
    years = years.withColumns({f"{q}_from": F.max(f"{q}_new").over(in_year) for q in quarters})
    runs = years.select(*YEAR_KEY, F.inline(F.array(*(
        F.struct(
            F.lit(q.upper()).alias("frame_quarter"), F.col(q).alias("val"), F.col(f"{q}_from").alias("known_from"),
            F.col("next").alias("known_to"), F.col(f"{q}_ends").alias("ends"),
        ) for q in quarters
    ))))
    return runs.where("ends and val is not null").drop("ends")
