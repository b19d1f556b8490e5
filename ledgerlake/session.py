"""Session helpers: a local session for tools and tests, and shared work folders.

Jobs that cut lineage or stage output write under the folder the cluster names
in ``spark.checkpoint.dir``, which every executor can reach. A folder is only
chosen here when a local session has none. Published data goes to the warehouse
folder instead, so emptying the work folder never breaks it.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "ledgerlake", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a fresh temporary folder."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not re.match(r"local(\[|$)", sc.master):
                raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            root = tempfile.mkdtemp(prefix="ledgerlake-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/ledgerlake/{name}-{uuid.uuid4().hex[:12]}"


def published_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for published data in the session's warehouse folder."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/ledgerlake/{name}-{uuid.uuid4().hex[:12]}"


# Bytes of a scan task: from enough to outweigh its overhead to what it reads in a few minutes.
MIN_SPLIT_BYTES, MAX_SPLIT_BYTES = 128 * 2**20, 2 * 2**30
# Bytes of a shuffle task after small ones are merged, so that its sort and aggregation buffers fit in memory.
SHUFFLE_TASK_BYTES = 128 * 2**20


def scale_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """SQL settings for reading ``input_bytes`` on ``cores`` executor cores.

    Scans get about eight tasks a core. The shuffle width follows the cores, not
    the input: filters, column pruning and partial aggregation leave a small part
    of it, and every map task writes a block for each shuffle partition. Adaptive
    execution merges small partitions and splits skewed ones at join time.
    """
    split = min(MAX_SPLIT_BYTES, max(MIN_SPLIT_BYTES, input_bytes // (8 * cores)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SHUFFLE_TASK_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(2 * cores),
        "spark.sql.files.maxPartitionBytes": str(split),
    }


def apply_scale_settings(spark: SparkSession, input_bytes: int, cores: int | None = None) -> dict[str, str]:
    """Set ``scale_settings`` on the session; ``cores`` defaults to its default parallelism."""
    settings = scale_settings(input_bytes, cores or spark.sparkContext.defaultParallelism)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
