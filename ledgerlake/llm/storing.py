"""Intermediate tables kept in the cluster's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.session import work_dir


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to the shared work folder and read it from there.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
