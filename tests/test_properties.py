"""Properties of reconciliation and plan shape over the sf0.01 tables."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import reconcile
from ledgerlake.plans import  lists
from ledgerlake.sources.tables import read_table


def test_order_and_partitioning_do_not_change_results(spark, sf001):
    raw = read_table(spark, sf001, "raw_facts")
    tags = read_table(spark, sf001, "concept_tags")
    base = sorted(reconcile.clean_layer(raw, tags).collect())
    shuffled = raw.orderBy(F.rand(7)).repartition(13)
    assert sorted(reconcile.clean_layer(shuffled, tags).collect()) == base


def test_quarters_sum_to_year_whenever_q4_exists(spark, sf001):
    raw = read_table(spark, sf001, "raw_facts")
    tags = read_table(spark, sf001, "concept_tags")
    rows = reconcile.reconcile_quarterly(raw, tags)
    sums = rows.groupBy("concept", "ticker", "frame_year").agg(
        F.sum("val").alias("total"), F.count_if(F.col("frame_quarter") == "Q4").alias("has_q4"))
    kept = reconcile.kept_frames(raw, tags, ["revenue", "cost_of_revenue", "gross_profit", "operating_expense",
                                             "operating_income", "net_income"])
    fy = kept.where(F.col("frame_quarter") == "FY").groupBy("concept", "ticker", "frame_year").agg(
        F.max("val").alias("fy"))
    joined = sums.where(F.col("has_q4") > 0).join(fy, ["concept", "ticker", "frame_year"])
    assert joined.count() > 0
    assert joined.where(F.col("total") != F.col("fy")).count() == 0
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin")
