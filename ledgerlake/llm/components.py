"""Connected components of a graph given as a table of edges.

Alternating star contraction: each round links every node's neighbours to the
smallest node around it, first among larger neighbours, then among smaller
ones, until every component is a star around its smallest node. Minima are
combined before the shuffle, and the joins back are on narrow rows that
adaptive execution splits when one node has very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerlake.llm.storing import stored


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Rows ``node, component`` for every node with an edge to another one.

    ``component`` is the smallest node that can be reached. Edges with a null
    end and edges from a node to itself link nothing.
    """
    links = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v")
    # Every link points from the larger to the smaller node.
    links = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()

    def measured(rows: DataFrame) -> tuple[DataFrame, dict]:
        """The rows, stored, and what tells them from others, observed while they are written."""
        seen = Observation()
        kept = stored(rows.observe(seen, F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("sum")), "links")
        return kept, seen.get

    (links, state), before = measured(links), None
    while state != before and state["n"]:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v"))
        )).alias("e")).select("e.*").where("u <> v").distinct()
        before = state
        links, state = measured(small)
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
