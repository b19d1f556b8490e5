"""Approximate nearest neighbours over a graph built by NN-descent.

Each distinct vector is a node. A first graph links nodes that stand close when
sorted by random hyperplanes. Rounds of neighbours of neighbours then improve
it: around every node, those it points to and those pointing to it are
introduced to each other, and each keeps its nearest, until hardly an edge
changes. Queries walk the graph from their own nodes, opening the nearest nodes
not opened yet until none is left, all queries in the same joins.

Vectors that are null, zero, or hold null or non-finite components take no
part. The graph is approximate: more neighbours or a wider walk find more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storing import stored

DEGREE = 20
# The graph has settled when a round changes at most this share of its edges.
SETTLED = 0.001
SORTINGS = 3
LEAF = 128
WALK_WIDTH = 400
EDGES = "id long, other long, d float"


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float32)
    return flat.reshape(len(vectors), -1)


def _nearest(ids: np.ndarray, others: np.ndarray, d: np.ndarray, count: int) -> dict[str, np.ndarray]:
    """The nearest ``count`` distinct others of each id."""
    order = np.lexsort((others, d, ids))
    ids, others, d = ids[order], others[order], d[order]
    # The same pair has the same distance, so repeats are neighbours.
    new = np.concatenate([[True], (ids[1:] != ids[:-1]) | (others[1:] != others[:-1])]) if len(ids) else np.zeros(0, bool)
    ids, others, d = ids[new], others[new], d[new]
    first = np.searchsorted(ids, ids)
    near = np.arange(len(ids)) - first < count
    return {"id": ids[near], "other": others[near], "d": d[near]}


def _pairs(ids: np.ndarray, x: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's nearest others among all rows."""
    squares = (x * x).sum(axis=1)
    d = np.maximum(squares[:, None] + squares[None, :] - 2 * (x @ x.T), 0)
    d[ids[:, None] == ids[None, :]] = np.inf
    count = min(count, len(ids) - 1)
    near = np.argpartition(d, count - 1, axis=1)[:, :count] if count > 0 else np.zeros((len(ids), 0), np.int64)
    return np.repeat(ids, near.shape[1]), ids[near].ravel(), np.take_along_axis(d, near, axis=1).ravel()


def _kept(edges: DataFrame, by: str, count: int) -> DataFrame:
    """The nearest ``count`` edges of each node; Spark applies the limit before the shuffle too."""
    near = Window.partitionBy(by).orderBy("d", "other" if by == "id" else "id")
    return edges.withColumn("_n", F.row_number().over(near)).where(F.col("_n") <= count).drop("_n")


def first_edges(nodes: DataFrame, seed: int, degree: int) -> DataFrame:
    """Edges between nodes that follow each other in the order of a random hyperplane signature."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["vector"])
                planes = np.random.default_rng(seed).standard_normal((x.shape[1], 63)).astype(np.float32)
                bits = (x @ planes > 0).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"id": batch["id"], "vector": batch["vector"], "sign": bits @ (1 << np.arange(62, -1, -1))})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, x = batch["id"].to_numpy(), _matrix(batch["vector"]) if batch.num_rows else None
            for at in range(0, len(ids), LEAF):
                a, b, d = _pairs(ids[at : at + LEAF], x[at : at + LEAF], degree)
                yield pa.RecordBatch.from_pydict({"id": a, "other": b, "d": d.astype(np.float32)})

    signed = nodes.mapInArrow(sign, "id long, vector array<float>, sign long")
    return signed.repartitionByRange("sign").sortWithinPartitions("sign").mapInArrow(link, EDGES)


def build_graph(nodes: DataFrame, degree: int = DEGREE) -> DataFrame:
    """Edges ``id, other, d`` from each node of ``id, vector`` to near ones; ``d`` is the squared distance."""

    def introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for around in batch["around"]:
                members = around.values
                ids = members.field("other").to_numpy()
                if len(ids) > 1:
                    found.append(_pairs(ids, _matrix(members.field("vector")), degree // 2))
            if found:
                near = _nearest(*(np.concatenate(part) for part in zip(*found)), degree)
                yield pa.RecordBatch.from_pydict(near | {"d": near["d"].astype(np.float32)})

    edges = first_edges(nodes, 0, degree)
    for seed in range(1, SORTINGS):
        edges = edges.union(first_edges(nodes, seed, degree))
    edges = stored(_kept(edges.groupBy("id", "other").agg(F.min("d").alias("d")), "id", degree), "graph")
    vectors = nodes.select(F.col("id").alias("other"), "vector")
    settled = False
    while not settled:
        back = _kept(edges, "other", degree).select(F.col("other").alias("id"), F.col("id").alias("other"))
        around = edges.select("id", "other").union(back).distinct().join(vectors, "other")
        around = around.groupBy("id").agg(F.collect_list(F.struct("other", "vector")).alias("around"))
        met = around.select("around").mapInArrow(introduce, EDGES).withColumn("changed", F.lit(True))
        met = met.union(edges.select("id", "other", "d", F.lit(False))).groupBy("id", "other").agg(F.min("d").alias("d"), F.min("changed").alias("changed"))
        edges = stored(_kept(met, "id", degree), "graph")
        count, changed = edges.agg(F.count("*"), F.count_if("changed")).first()
        settled = changed <= SETTLED * count
    return edges.drop("changed")


def walk(queries: DataFrame, nodes: DataFrame, edges: DataFrame, width: int = WALK_WIDTH) -> DataFrame:
    """``query, node`` for the ``width`` nearest nodes that each of ``query, start, target`` rows reaches.

    ``start`` is the node a walk begins at and ``target`` the vector that is looked for.
    """
    links = edges.select("id", "other").union(edges.select("other", "id")).distinct()
    distance = F.aggregate(F.zip_with("vector", "target", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)
    near = Window.partitionBy("query").orderBy("d", "node")
    reached = queries.select("query", F.col("start").alias("node"), F.lit(0.0).alias("d"), F.lit(False).alias("opened"))
    while not reached.where("not opened").isEmpty():
        ahead = reached.where("not opened").join(links, F.col("node") == F.col("id")).select("query", F.col("other").alias("node")).distinct()
        ahead = ahead.join(reached.select("query", "node"), ["query", "node"], "left_anti")
        ahead = ahead.join(nodes, F.col("node") == F.col("id")).join(queries.select("query", "target"), "query")
        ahead = ahead.select("query", "node", distance.alias("d"), F.lit(False).alias("opened"))
        reached = reached.withColumn("opened", F.lit(True)).union(ahead).withColumn("_n", F.row_number().over(near))
        reached = stored(reached.where(F.col("_n") <= width).drop("_n"), "walk")
    return reached.select("query", "node")


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """``query, rank, id, distance``: the nearest found of ``vectors`` for each row of ``queries``, both ``id, vector``.

    Queries are rows of ``vectors`` too and never find themselves. Distances are
    Euclidean in double precision on the given vectors; ties go to smaller ids.
    """
    usable = (
        F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("vector", lambda v: v != 0)
    )
    plain = vectors.select("id", F.transform("vector", lambda v: v + F.lit(0).cast("float")).alias("vector")).where(F.coalesce(usable, F.lit(False)))
    # Equal vectors are one node that knows as many of its smallest ids as an answer can need.
    same = Window.partitionBy("vector").orderBy("id")
    members = stored(
        plain.distinct().withColumn("n", F.row_number().over(same)).where(F.col("n") <= count + 1).withColumn("node", F.min("id").over(same)), "members"
    )
    nodes = stored(members.where("n = 1").select("id", "vector"), "nodes")
    asked = queries.select(F.col("id").alias("query")).distinct().join(plain.select(F.col("id").alias("query"), F.col("vector").alias("target")), "query")
    starts = nodes.select(F.col("id").alias("start"), F.col("vector").alias("target"))
    asked = stored(asked.join(starts, "target").select("query", "start", "target"), "queries")
    found = walk(asked, nodes, build_graph(nodes)).join(members.select("node", "id", "vector"), "node").where("id <> query")
    exact = F.sqrt(F.aggregate(
        F.zip_with("vector", "target", lambda a, b: (a.cast("double") - b.cast("double")) * (a.cast("double") - b.cast("double"))),
        F.lit(0.0), lambda s, v: s + v,
    ))
    found = found.join(asked.select("query", "target"), "query").select("query", "id", exact.alias("distance"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy("distance", "id")))
    return ranked.where(F.col("rank") <= count).select("query", "rank", "id", "distance")
