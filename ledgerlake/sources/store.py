"""The raw fact store: one Parquet dataset of facts, append-only.

Files lie by concept and by part, a hash of the ticker that leads the merge key
(ticker, tag, accn), so a load reads only the parts that its companies fall into.
Each row names the load and the document that it came from. That is the state by
which a later load can tell whether it has an earlier document for a filing.

Loads never rewrite stored files. Each load first stages its rows under
``<store>/_loads/<load id>`` (folders starting with ``_`` are invisible to
readers of the store), then appends them, and notes that it is complete. A load
that is repeated gets the rows it staged the first time. Only if it never became
complete are they compared with what it has stored already. All rows of a filing
and tag lie in one file, so each is either stored in full or absent.

A filing that is loaded again from an earlier document replaces its rows: they
are appended, and the load they replace is noted under ``<store>/_replaced``,
which ``read_store`` leaves out.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerlake.schemas import RAW_FACT_COLUMNS, RAW_FACTS_LOADED

MERGE_KEY = ("ticker", "tag", "accn")
PARTS = 16
# Where a stored row came from; null for rows that no load has added.
SOURCE = {"load": "string", "fetched_at": "timestamp", "doc_id": "bigint"}


def new_load_id(prefix: str = "load") -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet files at ``path``, or None when there are none; any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def part_of(ticker: Column | str) -> Column:
    """The part of the store that holds a ticker."""
    return F.pmod(F.xxhash64(ticker), F.lit(PARTS)).cast("int")


def read_sources(spark: SparkSession, store: str, parts: list[int] | None = None) -> DataFrame:
    """Stored raw facts that nothing has replaced, with ``SOURCE``, from some parts or all."""
    stored = read_if_stored(spark, store)
    if stored is None:
        return spark.createDataFrame([], RAW_FACTS_LOADED).select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in SOURCE.items()))
    if parts is not None and "part" in stored.columns:
        stored = stored.where(F.col("part").isin(parts))
    source = [F.col(name) if name in stored.columns else F.lit(None).cast(kind).alias(name) for name, kind in SOURCE.items()]
    replaced = read_if_stored(spark, f"{store.rstrip('/')}/_replaced")
    stored = stored.select(*RAW_FACT_COLUMNS, *source)
    return stored if replaced is None else without_replaced(stored, replaced)


def without_replaced(rows: DataFrame, replaced: DataFrame) -> DataFrame:
    """Rows whose merge key and load are not among the replaced ones."""
    gone = replaced.select(*(F.col(name).alias(f"_r_{name}") for name in (*MERGE_KEY, "load"))).distinct()
    return rows.join(gone, [rows[name].eqNullSafe(gone[f"_r_{name}"]) for name in (*MERGE_KEY, "load")], "left_anti")


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored raw facts; an empty table with the loaded schema when nothing is stored yet."""
    return read_sources(spark, store).select(*RAW_FACT_COLUMNS)


def _aligned(rows: DataFrame, target: DataFrame) -> DataFrame:
    """``rows`` cast to the stored column types, in stored order; an error when that would change a value."""
    given, types = dict(rows.dtypes), dict(target.dtypes)
    differing = [c for c in RAW_FACT_COLUMNS if given[c] != types[c]]
    changed = [~F.col(c).eqNullSafe(F.col(c).try_cast(types[c]).try_cast(given[c])) for c in differing]
    if changed and not rows.where(reduce(or_, changed)).isEmpty():
        raise ValueError(f"nothing was appended: some values of {', '.join(differing)} don't fit the stored types")
    return rows.withColumns({c: F.col(c).cast(types[c]) for c in differing})


def write_store(rows: DataFrame, store: str, mode: str = "append") -> None:
    """Write raw fact rows by concept and part, all rows of a merge key and concept to one file."""
    source = [F.col(name) if name in rows.columns else F.lit(None).cast(kind).alias(name) for name, kind in SOURCE.items()]
    # A part is written by as many tasks as there are for each, so that a company with many filings is split.
    tasks = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // PARTS)
    rows = rows.select(*RAW_FACT_COLUMNS, *source, part_of("ticker").alias("part"))
    # Each share of a part has a task of its own; hashed, several would meet in one task and others stay idle.
    rows = rows.repartitionById(PARTS * tasks, F.col("part") * tasks + F.pmod(F.xxhash64(*MERGE_KEY), F.lit(tasks)).cast("int"))
    rows.write.mode(mode).partitionBy("concept", "part").parquet(store)


def staged_rows(spark: SparkSession, store: str, load_id: str) -> DataFrame | None:
    """What the load (or loads, if ``load_id`` is a pattern) staged in full; None when nothing was."""
    done = read_if_stored(spark, f"{store.rstrip('/')}/_loads/{load_id}/staged")
    return None if done is None else spark.read.parquet(*sorted(row.path for row in done.distinct().collect()))


def stage(rows: DataFrame, store: str, load_id: str) -> DataFrame:
    """Materialise ``rows`` under the store's load folder and return them read back.

    Every attempt writes to a folder of its own and is noted when it is
    complete. A load that is repeated after a stop gets the rows already noted,
    so that its result stays the same whatever has been appended meanwhile.
    """
    staged = staged_rows(rows.sparkSession, store, load_id)
    if staged is None:
        folder = f"{store.rstrip('/')}/_loads/{load_id}"
        path = f"{folder}/added-{uuid.uuid4().hex[:12]}"
        rows.write.mode("errorifexists").parquet(path)
        rows.sparkSession.range(1).select(F.lit(path).alias("path")).write.mode("errorifexists").parquet(f"{folder}/staged")
        staged = rows.sparkSession.read.parquet(path)
    return staged


def stored_by(spark: SparkSession, store: str, load_id: str) -> DataFrame | None:
    """What a load has stored so far; None when the store is empty."""
    stored = read_if_stored(spark, store)
    return None if stored is None or "load" not in stored.columns else stored.where(F.col("load") == load_id)


def completed_loads(spark: SparkSession, store: str) -> DataFrame:
    """``load, completed_at`` of every complete load; those of streams lie one folder deeper."""
    none = spark.createDataFrame([], "load string, completed_at timestamp")
    found = (read_if_stored(spark, f"{store.rstrip('/')}/_loads/{depth}/complete") for depth in ("*", "*/*"))
    return reduce(DataFrame.unionByName, (rows for rows in found if rows is not None), none)


def changed_since(spark: SparkSession, store: str, loads: DataFrame) -> DataFrame:
    """``concept, ticker, frame`` of stored facts that other loads than the given ones added, and of all replaced facts."""
    facts = read_if_stored(spark, store)
    if facts is None or "load" not in facts.columns:
        return read_store(spark, store).select("concept", "ticker", "frame").limit(0)
    known = loads.select(F.col("load").alias("known")).distinct()
    new = facts.where("load is not null").join(known, F.col("load") == F.col("known"), "left_anti")
    replaced = read_if_stored(spark, f"{store.rstrip('/')}/_replaced")
    if replaced is not None:
        new = new.unionByName(facts.join(replaced.distinct(), [*MERGE_KEY, "load"], "left_semi"), allowMissingColumns=True)
    return new.select("concept", "ticker", "frame")


def append(staged: DataFrame, store: str) -> None:
    """Append staged rows, cast to the types already stored, and note whose rows they replace."""
    write_store(_aligned(staged, read_store(staged.sparkSession, store)), store, "append")
    if "replaces" in staged.columns:
        replaced = staged.where("replaces is not null").select(*MERGE_KEY, F.col("replaces").alias("load")).distinct()
        if not replaced.isEmpty():
            replaced.write.mode("append").parquet(f"{store.rstrip('/')}/_replaced")


def add_load(rows: DataFrame, store: str, load_id: str) -> DataFrame:
    """Stage and append the rows of a load exactly once, however often it is repeated; returns what it staged.

    ``rows`` has the raw fact columns, ``fetched_at``, ``doc_id`` and
    ``replaces``, the load whose rows for the same filing are void from now on.
    """
    spark = rows.sparkSession
    complete = f"{store.rstrip('/')}/_loads/{load_id}/complete"
    repeated = staged_rows(spark, store, load_id) is not None
    staged = stage(rows.withColumn("load", F.lit(load_id)), store, load_id)
    if repeated and read_if_stored(spark, complete) is not None:
        return staged
    missing, done = staged, stored_by(spark, store, load_id) if repeated else None
    if done is not None:
        done = done.select(*[F.col(k).alias(f"_s_{k}") for k in MERGE_KEY]).distinct()
        missing = staged.join(done, [staged[k].eqNullSafe(done[f"_s_{k}"]) for k in MERGE_KEY], "left_anti")
    append(missing, store)
    note = spark.range(1).select(F.lit(load_id).alias("load"), F.current_timestamp().alias("completed_at"))
    note.write.mode("errorifexists").parquet(complete)
    return staged
