"""Quarters by their own dates, whatever the fiscal calendar, and the health report built on them.

The clean layer places facts by calendar frame. Where fiscal years end in March,
June or September, a year's frames mix two fiscal years. Here periods are placed
by start and end date, and each fourth quarter comes from its own fiscal year.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.catalogue import BALANCE_CONCEPTS, FLOW_CONCEPTS
from ledgerlake.functions.periods import frame_quarter, period_duration
from ledgerlake.operators.reconcile import pick_best_fact, rank_tags

QUARTER_DAYS = (80, 100)
HEALTH_BEFORE = ("revenue", "net_income")


def _is_quarter_long(start: str, end: str) -> Column:
    return period_duration(start, end).between(*QUARTER_DAYS)


def fiscal_periods(raw: DataFrame, concept_tags: DataFrame, concepts: Sequence[str] = FLOW_CONCEPTS) -> DataFrame:
    """The best fact per concept, ticker, start and end, quarters and annual totals (``annual``) apart."""
    facts = raw.where(F.col("concept").isin(list(concepts)) & F.col("start").isNotNull())
    facts = rank_tags(facts, concept_tags).withColumn("annual", frame_quarter("frame") == "FY")
    facts = facts.where(F.col("annual") | _is_quarter_long("start", "end"))
    best = Window.partitionBy("concept", "ticker", "start", "end", "annual").orderBy(
        F.col("tag_rank").asc_nulls_last(), *[F.col(c).desc_nulls_last() for c in ("filed", "accn", "val", "form")]
    )
    return facts.withColumn("_n", F.row_number().over(best)).where("_n = 1").drop("_n", "tag_rank")


def fiscal_quarters(raw: DataFrame, concept_tags: DataFrame, concepts: Sequence[str] = FLOW_CONCEPTS) -> DataFrame:
    """Reported quarters, and a fourth one for every annual total that holds exactly three adjacent quarters from its first day on.

    A reported quarter that ends with an annual total is never used, since
    filings state fourth quarters only now and then. Derived quarters have no form.
    """
    periods = fiscal_periods(raw, concept_tags, concepts)
    company = ["concept", "ticker"]
    # A company has few distinct periods per concept, however often they are filed again.
    held = periods.groupBy(*company).agg(
        F.collect_list(F.when(~F.col("annual"), F.struct("start", "end", "val", "filed", "form", F.lit(False).alias("derived")))).alias("quarters"),
        F.collect_list(F.when(F.col("annual"), F.struct("start", "end", "val", "filed"))).alias("years"),
    )
    ends = F.transform("years", lambda year: year["end"])
    held = held.withColumn("quarters", F.sort_array(F.filter("quarters", lambda q: ~F.array_contains(ends, q["end"]))))
    years = held.select(*company, "quarters", F.explode("years").alias("year"))
    within = F.filter("quarters", lambda q: (q["start"] >= F.col("year.start")) & (q["end"] <= F.col("year.end")))
    years = years.select(*company, "year", within.alias("of")).where("size(of) = 3")
    first, second, third = (F.get("of", F.lit(k)) for k in range(3))
    adjacent = (
        (first["start"] == F.col("year.start")) & (second["start"] == F.date_add(first["end"], 1)) & (third["start"] == F.date_add(second["end"], 1))
    )
    fourth = years.where(adjacent).select(
        *company, F.date_add(third["end"], 1).alias("start"), F.col("year.end").alias("end"),
        (F.col("year.val") - (first["val"] + second["val"] + third["val"])).alias("val"), F.col("year.filed").alias("filed"),
        F.lit(None).cast("string").alias("form"), F.lit(True).alias("derived"),
    )
    reported = held.select(*company, F.inline("quarters"))
    return reported.union(fourth.where(_is_quarter_long("start", "end")))


def company_health(raw: DataFrame, concept_tags: DataFrame) -> DataFrame:
    """One row per ticker: sums over the latest four quarters and the four before, and the latest balances.

    A sum needs quarters that follow each other without a gap up to ``as_of``,
    the latest quarter end of any flow concept; otherwise it is null.
    """
    quarters = fiscal_quarters(raw, concept_tags)
    latest_start = quarters.groupBy("ticker", "concept", "end").agg(F.max(F.struct("start", "val")).alias("quarter"))
    flows = latest_start.groupBy("ticker").agg(F.max("end").alias("as_of"), *(
        F.map_from_entries(F.collect_list(F.when(F.col("concept") == c, F.struct("end", "quarter")))).alias(f"_{c}") for c in FLOW_CONCEPTS
    ))

    def back(concept: str) -> Column:
        """Values of up to eight quarters, from the latest back; null from the first gap on."""
        def step(state: Column, _: Column) -> Column:
            quarter = F.try_element_at(F.col(f"_{concept}"), state["at"])
            return F.struct(F.date_sub(quarter["start"], 1).alias("at"), F.concat(state["vals"], F.array(quarter["val"])).alias("vals"))

        begin = F.struct(F.col("as_of").alias("at"), F.array().cast("array<bigint>").alias("vals"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(8)), begin, step)["vals"]

    flows = flows.select("ticker", "as_of", *(back(c).alias(c) for c in FLOW_CONCEPTS))
    total = lambda name, start: reduce(add, (F.get(name, F.lit(start + k)) for k in range(4)))
    flows = flows.select(
        "ticker", "as_of", *(total(c, 0).alias(c) for c in FLOW_CONCEPTS), *(total(c, 4).alias(f"{c}_before") for c in HEALTH_BEFORE)
    )
    held = raw.where(F.col("concept").isin(list(BALANCE_CONCEPTS)))
    held = pick_best_fact(rank_tags(held, concept_tags), ("concept", "ticker", "end"))
    balances = held.groupBy("ticker").agg(F.max("end").alias("balance_date"), *(
        F.max(F.when(F.col("concept") == c, F.struct("end", "val"))).alias(f"_{c}") for c in BALANCE_CONCEPTS
    ))
    balances = balances.select("ticker", "balance_date", *(
        F.when(F.col(f"_{c}.end") == F.col("balance_date"), F.col(f"_{c}.val")).alias(c) for c in BALANCE_CONCEPTS
    ))
    return raw.select("ticker").distinct().join(flows, "ticker", "left").join(balances, "ticker", "left")
