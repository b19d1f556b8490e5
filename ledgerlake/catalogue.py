"""The concept catalogue: which filing tags feed which business measure.

The catalogue is data (the ``concept_tags`` table), so one plan reconciles every
concept. The lists below are the default catalogue, used where no table is
given, e.g. to build one for a new store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Concepts of the clean catalogue with their tags, best first, and their kind:
# a flow accrues over a period, an instant is a balance on one date.
CLEAN_CATALOGUE: dict[str, tuple[str, tuple[str, ...]]] = {
    "revenue": (
        "flow",
        (
            "RevenueFromContractWithCustomerExcludingAssessedTax",
            "Revenues",
            "SalesRevenueNet",
            "SalesRevenueGoodsNet",
            "SalesRevenueServicesNet",
            "SalesRevenueGoodsGross",
        ),
    ),
    "cost_of_revenue": ("flow", ("CostOfRevenue", "CostOfGoodsAndServicesSold")),
    "gross_profit": ("flow", ("GrossProfit",)),
    "operating_expense": ("flow", ("OperatingExpenses", "CostsAndExpenses")),
    "operating_income": ("flow", ("OperatingIncomeLoss",)),
    "net_income": ("flow", ("NetIncomeLoss",)),
    "total_assets": ("instant", ("Assets",)),
    "cash": ("instant", ("CashAndCashEquivalentsAtCarryingValue",)),
    "total_liabilities": ("instant", ("Liabilities",)),
    "long_term_debt": ("instant", ("LongTermDebtNoncurrent",)),
}

# Revenue tags of the revenue timeline, in its own order (Revenues first, one extra tag).
TIMELINE_TAGS: tuple[str, ...] = (
    "Revenues",
    "RevenueFromContractWithCustomerExcludingAssessedTax",
    "SalesRevenueGoodsGross",
    "SalesRevenueNet",
    "SalesRevenueGoodsNet",
    "SalesRevenueServicesNet",
    "RevenueFromContractWithCustomerIncludingAssessedTax",
)

FLOW_CONCEPTS: tuple[str, ...] = tuple(c for c, (k, _) in CLEAN_CATALOGUE.items() if k == "flow")
BALANCE_CONCEPTS: tuple[str, ...] = tuple(c for c, (k, _) in CLEAN_CATALOGUE.items() if k == "instant")
ALL_CONCEPTS: tuple[str, ...] = FLOW_CONCEPTS + BALANCE_CONCEPTS

CATALOGUE_SCHEMA = "catalogue string, concept string, tag string, tag_rank int, kind string"


def default_catalogue(spark: SparkSession) -> DataFrame:
    """The default catalogue as a ``concept_tags``-shaped DataFrame."""
    rows = [
        ("clean", concept, tag, rank, kind)
        for concept, (kind, tags) in CLEAN_CATALOGUE.items()
        for rank, tag in enumerate(tags, start=1)
    ]
    rows += [("timeline", "revenue", tag, rank, "flow") for rank, tag in enumerate(TIMELINE_TAGS, start=1)]
    return spark.createDataFrame(rows, CATALOGUE_SCHEMA)


def catalogue_tags(concept_tags: DataFrame, catalogue: str = "clean") -> DataFrame:
    """``(concept, tag, tag_rank, kind)`` of one catalogue of ``concept_tags``.

    A tag listed twice for one concept keeps its best rank, so a lookup never
    multiplies fact rows.
    """
    return (
        concept_tags.where(F.col("catalogue") == catalogue)
        .groupBy("concept", "tag")
        .agg(F.min("tag_rank").alias("tag_rank"), F.min("kind").alias("kind"))
    )
