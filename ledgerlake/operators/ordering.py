"""Global ordering with a gap-free position, computed without a single-partition window.

A window without ``partitionBy`` moves every row into one task. Instead the rows
are range-partitioned and sorted within partitions, each row takes its index
inside its partition, and a tiny per-partition count table turns the indexes
into global positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order``, 1..n without gaps.

    The sorted rows are checkpointed to the shared checkpoint folder, so the
    partition counts and the positions come from the same materialised order.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    indexed = ranged.withColumn("_mid", F.monotonically_increasing_id())
    indexed = indexed.withColumn("_part", F.shiftright("_mid", _PARTITION_SHIFT)).withColumn(
        "_idx", F.col("_mid") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    )
    indexed = indexed.checkpoint(eager=True)
    counts = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    # One row per partition: a bound known before anything runs.
    joined = indexed.join(F.broadcast(offsets), "_part")
    pos = F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_idx") + 1
    return joined.withColumn(name, pos.cast("bigint")).drop("_mid", "_part", "_idx", "_offset")
