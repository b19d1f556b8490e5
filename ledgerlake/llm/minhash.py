"""Near-duplicate groups by the similarity of shingle sets, found with a forest of sorted MinHash signatures.

Texts with the same set of shingles are one node. Every node has a signature of
minimum hashes, one byte each, and the share of equal bytes estimates the
similarity of two sets. The forest holds the signatures in several sorted orders,
each led by other hashes. Nodes that stand close and share a long enough prefix
are candidates. Where a region of equal prefixes is too crowded to compare, its
nodes go on to longer prefixes in more orders, so the depth follows the data.
Regions still crowded at the longest prefix are compared in full, block by block.

The first walk links every node with two partners only: the most similar one, and
the similar one with the least name, which the nodes of a group mostly share. That
joins nearly all of a group at once. After that only nodes of different groups are
compared, by finer signatures, so a large group of near copies never becomes all its pairs.
Candidates are confirmed on their full sets of shingles.

Sorting deals rows out evenly however many share a prefix; a region that this
splits between tasks counts as crowded. A pair at the least
similarity shares no prefix in any order with a chance of about one in 4,000.
Texts without words, and nulls, have no shingles and are linked with nothing.
Rows with a null id link like others and belong to their group, but never name it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.storing import stored
from ledgerlake.llm.words import window_hashes, word_hashes

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 80
# Hashes of the signatures that are sorted, and of the finer ones for nodes with similar partners.
HASHES, FINE_HASHES = 128, 1024
MULTIPLIERS = np.random.default_rng(17).integers(0, 1 << 63, FINE_HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
# Prefix length and number of orders of each level.
LEVELS = ((4, 16), (8, 64), (16, 256))
# Leading bytes by which signatures are dealt to tasks, more than any prefix has.
DEALT_BYTES = 24
# Rows after each one that it is compared with, as long as they share its prefix: for partners, and for all pairs of the few nodes left.
PARTNER_REACH, REACH = 200, 2000
HASHED_AT_ONCE = 1 << 10
FOUND = ["a", "b", "equal", "region", "component", "edge"]


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; a shorter text is one run."""
    words = (text or "").encode().lower().split()
    return np.unique(window_hashes(word_hashes(words), min(size, len(words)))) if words else np.zeros(0, np.uint64)


def signature(hashes: np.ndarray, count: int = HASHES) -> bytes:
    least = np.full(count, ~np.uint64(0))
    for at in range(0, len(hashes), HASHED_AT_ONCE):
        np.minimum(least, (hashes[at : at + HASHED_AT_ONCE, None] * MULTIPLIERS[:count]).min(axis=0), out=least)
    return (least >> np.uint64(24)).astype(np.uint8).tobytes()


def least_equal(count: int) -> int:
    """Bytes that all but one in 4,000 pairs at the least similarity have in common: 3.5 standard deviations below the mean."""
    share = SIMILAR_PERCENT / 100
    return int(count * share - 3.5 * (count * share * (1 - share)) ** 0.5)


def likely_equal(count: int) -> int:
    """Bytes that pairs at the least similarity have in common on average."""
    return -(-count * SIMILAR_PERCENT // 100)


def _signed(text: Column, size: int) -> Column:
    kind = pa.struct({"n_shingles": pa.int64(), "node": pa.binary(), "signature": pa.binary()})

    @F.arrow_udf("struct<n_shingles: long, node: binary, signature: binary>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sets = (shingles(text.as_py(), size) for text in batch)
            yield pa.array([{"n_shingles": len(own), "node": xxh3_128_digest(own), "signature": signature(own)} for own in sets], kind)

    return sign(text)


def orders(depth: int, count: int) -> np.ndarray:
    """Orders of the hashes; as long as there are enough, no two are led by the same one."""
    found = [np.roll(np.arange(HASHES), -depth * k) for k in range(min(count, HASHES // depth))]
    draw = np.random.default_rng(depth)
    return np.array(found + [draw.permutation(HASHES) for _ in range(count - len(found))])


def _matrix(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A row of bytes for each signature."""
    raw = b"".join(signatures.to_pylist())
    return np.frombuffer(raw, np.uint8).reshape(len(signatures), len(raw) // max(1, len(signatures)) or HASHES)


def _groups(components: pa.ChunkedArray) -> np.ndarray:
    """A number for each component."""
    return np.unique(np.array([*map(bytes.hex, components.to_pylist())]), return_inverse=True)[1]


def _alike(values: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Those of the pairs whose sizes and signatures allow the least similarity, and their equal bytes."""
    able = 100 * np.minimum(sizes[a], sizes[b]) >= SIMILAR_PERCENT * np.maximum(sizes[a], sizes[b])
    a, b = a[able], b[able]
    # The sorted part of the signatures rules most pairs out before the finer part is read.
    for part in (values[:, :HASHES], values):
        common = (part[a] == part[b]).sum(axis=1)
        a, b, common = (side[common >= least_equal(part.shape[1])] for side in (a, b, common))
    return a, b, common


def candidates(nodes: DataFrame, depth: int, count: int, reach: int, best: bool = False) -> DataFrame:
    """``a, b, equal, region, component, edge`` from ``node, component, n_shingles, signature`` rows.

    Pairs ``a, b`` of different components share a prefix and are similar by
    their signatures; a pair is given once. With ``best``, each node gets only two
    partners in each order: its most similar one, and the one with the least name of
    those that are likely to be confirmed. Nodes ``a`` of crowded regions come without ``b``,
    and so do those of a task's first region (``edge`` 1) and last one (2), which may go on in another task.
    """
    led = orders(depth, count)

    def met_before(trees: np.ndarray, same: np.ndarray) -> np.ndarray:
        """Which pairs share a prefix in an earlier order too, where they were found or their region was crowded."""
        met = np.zeros(len(trees), bool)
        for tree in np.unique(trees[trees > 0]):
            own = np.flatnonzero(trees == tree)
            places = np.argsort(led[tree])[led[:tree, :depth]]
            met[own] = same[own][:, places].all(axis=2).any(axis=1)
        return met

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch["signature"])
            for k, order in enumerate(led):
                moved = pa.array([row.tobytes() for row in np.concatenate([values[:, order], values[:, HASHES:]], axis=1)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(values), k, np.int32)), moved, *(batch[name] for name in ("node", "component", "n_shingles"))],
                    ["tree", "signature", "node", "component", "n_shingles"],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = opening = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            rows = pa.concat_tables([kept, new]).combine_chunks() if kept else new
            start, kept = len(rows) - len(new), rows.slice(max(0, len(rows) - reach))
            if not len(rows):
                continue
            values = _matrix(rows["signature"])
            prefix = np.concatenate([rows["tree"].to_numpy().astype("<i4").view(np.uint8).reshape(-1, 4), values[:, :depth]], axis=1)
            groups = _groups(rows["component"])
            opening = prefix[0] if opening is None else opening
            sizes, trees = rows["n_shingles"].to_numpy(), rows["tree"].to_numpy()
            near = np.arange(len(rows))
            first, second, equal = [], [], []
            most, partner = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
            if best:
                ranks = _groups(rows["node"])
                least, hub, shared = np.full(len(rows), len(rows)), np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
            for step in range(1, reach + 1):
                near = near[near + step < len(rows)]
                near = near[(prefix[near] == prefix[near + step]).all(axis=1)]
                if not len(near):
                    break
                # Pairs within the rows kept from the last batch were compared there.
                a = near[(near + step >= start) & (groups[near] != groups[near + step])]
                a, b, common = _alike(values, sizes, a, a + step)
                if best:
                    for own, other in ((a, b), (b, a)):
                        more = common > most[own]
                        most[own[more]], partner[own[more]] = common[more], other[more]
                        less = (common >= likely_equal(values.shape[1])) & (ranks[other] < least[own])
                        least[own[less]], hub[own[less]], shared[own[less]] = ranks[other[less]], other[less], common[less]
                else:
                    new = ~met_before(trees[a], values[a] == values[b])
                    first.append(a[new])
                    second.append(b[new])
                    equal.append(common[new])
            if best:
                first, second, equal = ([side[most > 0], more[shared > 0]] for side, more in ((np.arange(len(rows)),) * 2, (partner, hub), (most, shared)))
            first, second, equal = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (first, second, equal))
            crowded = np.unique(np.concatenate([near, near + reach]))
            names, nothing = rows["node"].combine_chunks(), pa.nulls(len(first), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(first)), names.take(pa.array(second)), pa.array(equal), nothing, nothing, pa.nulls(len(first), pa.int32())], FOUND
            )
            yield unsettled(rows, prefix, crowded, 0)
            yield unsettled(rows, prefix, start + np.flatnonzero((prefix[start:] == opening).all(axis=1)), 1)
        if opening is not None:
            # Nodes of the last region that are further back than this are in a crowded one.
            last = np.flatnonzero((prefix == prefix[-1]).all(axis=1))
            yield unsettled(rows, prefix, last[-reach:], 2)

    def unsettled(rows: pa.Table, prefix: np.ndarray, places: np.ndarray, edge: int) -> pa.RecordBatch:
        names, components = (rows[name].combine_chunks().take(pa.array(places)) for name in ("node", "component"))
        regions = pa.array([row.tobytes() for row in prefix[places]], pa.binary())
        return pa.RecordBatch.from_arrays(
            [names, pa.nulls(len(places), pa.binary()), pa.array(np.zeros(len(places), np.int64)), regions, components,
             pa.array(np.full(len(places), edge, np.int32))], FOUND
        )

    planted = nodes.select("node", "component", "n_shingles", "signature").mapInArrow(
        plant, "tree int, signature binary, node binary, component binary, n_shingles long"
    )
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The driver gets a sample of these keys for every partition, so they are short; names deal out those with equal leading bytes.
    dealt = planted.repartitionByRange(parts, "tree", F.substring("signature", 1, DEALT_BYTES), F.xxhash64("node"))
    return dealt.sortWithinPartitions("tree", "signature").mapInArrow(compare, "a binary, b binary, equal long, region binary, component binary, edge int")


def region_pairs(members: DataFrame, size: int) -> DataFrame:
    """``a, b``: all pairs of a region's nodes that are of different components and similar by their signatures.

    A region is dealt to blocks of about ``size`` nodes, and a task compares two of them at a time, however large it is.
    """

    def compare(rows: pa.Table) -> pa.Table:
        values, groups = _matrix(rows["signature"]), _groups(rows["component"])
        sizes, blocks = rows["n_shingles"].to_numpy(), rows["block"].to_numpy()
        within, found = blocks.min() == blocks.max(), []
        for own in range(len(rows) - 1):
            others = own + 1 + np.flatnonzero((groups[own + 1 :] != groups[own]) & (within | (blocks[own + 1 :] != blocks[own])))
            found.append(np.stack(_alike(values, sizes, np.full(len(others), own), others)[:2]))
        first, second = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
        names = rows["node"].combine_chunks()
        return pa.table({"a": names.take(pa.array(first)), "b": names.take(pa.array(second))})

    blocks = members.groupBy("region").agg(F.ceil(F.count("*") / size).alias("blocks"))
    dealt = members.join(blocks, "region").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")
    return met.groupBy("region", "low", "high").applyInArrow(compare, "a binary, b binary")


def full_sets(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """``node, hashes, signature``: all shingles and the finer signature of each of the nodes, read from their texts again."""

    @F.arrow_udf("struct<node: binary, hashes: binary, signature: binary>")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sets = (shingles(text.as_py(), size) for text in batch)
            rows = [{"node": xxh3_128_digest(own), "hashes": own.tobytes(), "signature": signature(own, FINE_HASHES)} for own in sets]
            yield pa.array(rows, pa.struct(dict.fromkeys(("node", "hashes", "signature"), pa.binary())))

    wanted = nodes.select(F.col("id").alias("wanted"))
    sets = docs.join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi").select(read(F.col("text")).alias("own")).select("own.*")
    # Ids can repeat, so a set can be read more than once.
    return sets.dropDuplicates(["node"])


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""

    @F.arrow_udf("boolean")
    def similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            both = ([np.frombuffer(own.as_buffer(), np.uint64) for own in pair] for pair in zip(*batch))
            common = ((len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)) for a, b in both)
            yield pa.array([100 * shared >= SIMILAR_PERCENT * (total - shared) for shared, total in common], pa.bool_())

    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("hashes").alias("left")), "a")
    both = both.join(sets.select(F.col("node").alias("b"), F.col("hashes").alias("right")), "b")
    return both.select("a", "b", similar(F.col("left"), F.col("right")).alias("similar")).where("similar").select("a", "b")


def _grouped(nodes: DataFrame, stars: DataFrame) -> DataFrame:
    return nodes.drop("component").join(stars, "node", "left").withColumn("component", F.coalesce("component", "node"))


def partners(near: DataFrame) -> DataFrame:
    """``a, b``: of the partners that each node has in all orders, the most similar one and the likely one with the least name."""
    likely = F.when(F.col("equal") >= likely_equal(HASHES), F.col("b"))
    found = near.where("b is not null").groupBy("a").agg(F.array(F.max_by("b", F.struct("equal", "b")), F.min(likely)).alias("b"))
    return found.select("a", F.explode("b").alias("b")).where("b is not null")


def _with_partners(nodes: DataFrame, near: DataFrame) -> DataFrame:
    """Nodes that have a similar partner, or lie in a region that was not compared in full."""
    return nodes.join(near.select(F.col("a").alias("node")).distinct(), "node", "left_semi")


def _unlinked_pairs(nodes: DataFrame) -> DataFrame:
    """All candidates among nodes of different components, each crowded region at the depth that it needs."""
    pairs = None
    for depth, count in LEVELS:
        near = stored(candidates(nodes, depth, count, REACH), "candidates")
        found, crowded = near.where("b is not null").select("a", "b"), near.where("b is null")
        pairs = pairs.union(found) if pairs else found
        # A region of one component has nothing left to link, nor has one that a single task had in full.
        open_ = crowded.groupBy("region").agg(*(kind(name).alias(f"{kind.__name__}_{name}") for kind in (F.min, F.max) for name in ("component", "edge")))
        open_ = open_.where("min_component <> max_component and (min_edge = 0 or min_edge <> max_edge)")
        crowded = crowded.join(open_.select("region"), "region", "left_semi").select("region", F.col("a").alias("node")).distinct()
        nodes = stored(nodes.join(crowded, "node", "left_semi"), "crowded-nodes")
        if nodes.isEmpty():
            return pairs
    return pairs.union(region_pairs(crowded.join(nodes.select("node", "component", "n_shingles", "signature"), "node"), REACH))


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``id, n_shingles, component`` for every ``id, text`` row; ``component`` is the smallest id that links lead to."""
    read = stored(docs.select("id", _signed(F.col("text"), size).alias("own")).select("id", "own.*"), "signatures")
    nodes = stored(read.where("n_shingles > 0").groupBy("node").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")
    ), "signed-nodes")
    active = nodes.withColumn("component", F.col("node"))
    near = stored(candidates(active, *LEVELS[0], PARTNER_REACH, best=True), "partners")
    active = _with_partners(active, near)
    sets = stored(full_sets(docs, active, size), "shingle-sets")
    # Links so far, each node's with its component only, so that new ones are soon grouped with them.
    stars = connected_components(confirmed(partners(near), sets), "a", "b")
    active = stored(_grouped(active, stars), "active-nodes")
    # Who has no similar partner outside its own component now has none later.
    active = _with_partners(active, candidates(active, *LEVELS[0], PARTNER_REACH, best=True))
    fine = stored(active.drop("signature").join(sets.select("node", "signature"), "node"), "fine-nodes")
    stars = connected_components(stars.union(confirmed(_unlinked_pairs(fine), sets)), "node", "component")
    groups = _grouped(nodes, stars).select("node", "id", "component")
    named = groups.groupBy("component").agg(F.min("id").alias("least"))
    groups = groups.join(named, "component").select("node", "least")
    return read.join(groups, "node", "left").select(
        "id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("id")).alias("component")
    )
