"""Input parallelism for CPU-heavy per-row work.

Decoding JSON documents, and sorting facts for the map-side group limit, cost
more than moving the rows. When a scan
yields fewer partitions than the cluster can run at once (a few large files,
or files written as one row group), the rows are spread round-robin before the
heavy work. When the input already has enough partitions, as with a large
table of many files, nothing is added and no shuffle happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.session import work_dir


def spread_if_narrow(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` repartitioned round-robin to ``min_partitions`` (default: the
    session's default parallelism) only if it has fewer partitions than that."""
    spark = df.sparkSession
    try:
        target = min_partitions or spark.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (remote clients) keep the scan's own layout.
        return df
    if current < target:
        return df.repartition(target)
    return df


def stored_evenly(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored in the shared work folder in several files a core, each with about as many rows.

    A file can have all its rows in one row group, which a single task reads
    however many parts the file is split into. Spreading the rows within a query
    does not help where they are filtered, as Spark filters before it spreads them.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    spread_if_narrow(df, 4 * spark.sparkContext.defaultParallelism).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def gather_equal_rows(df: DataFrame) -> DataFrame:
    """``df`` with equal rows in one partition, for counting or dropping repeats of whole rows.

    Most rows are unique, so combining them before the shuffle would save
    little and hold all rows of a scan task in memory.
    """
    return df.repartition(*df.columns)
