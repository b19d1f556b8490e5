from types import SimpleNamespace

import pytest

from ledgerlake.session import checkpoint_root, scale_settings


def test_scale_settings_keep_shuffles_in_bounds():
    small = scale_settings(10 * 2**20, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    size, cores = 100 * 2**40, 8000
    big = scale_settings(size, cores)
    scan_tasks = size / int(big["spark.sql.files.maxPartitionBytes"])
    assert scan_tasks * int(big["spark.sql.shuffle.partitions"]) < 2e9


def test_cluster_needs_a_shared_work_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://made-up:7077")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: default))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
