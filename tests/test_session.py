import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from gridspill.session import materialize, ensure_checkpoint_dir, run_concurrently


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session("hdfs:///shared/")
    assert ensure_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(mock_cluster_session(None))


def test_materialized_dataframe_reads_from_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        ensure_checkpoint_dir(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_materialize_releases_freed_memory_to_os(spark):
    jvm_platform = spark._jvm.org.apache.spark.unsafe.Platform
    status_path = Path(f"/proc/{spark.sparkContext._gateway.proc.pid}/status")

    def read_rss_mb() -> int:
        return int(re.search(r"VmRSS:\s+(\d+)", status_path.read_text())[1]) >> 10

    materialize(spark.range(3))
    block_size = 100_000
    addresses = [jvm_platform.allocateMemory(block_size) for _ in range(4000)]
    for address in addresses:
        jvm_platform.copyMemory(None, addresses[0], None, address, block_size)
    # Keep some blocks allocated so the allocator cannot trim the native heap on its own.
    in_use = set(addresses[9::10])
    for address in set(addresses) - in_use:
        jvm_platform.freeMemory(address)
    rss_before = read_rss_mb()
    materialize(spark.range(3))
    rss_after = read_rss_mb()
    for address in in_use:
        jvm_platform.freeMemory(address)
    assert rss_after < rss_before - 150


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
