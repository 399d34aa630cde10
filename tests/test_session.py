"""Tests for the shared checkpoint directory and parallel job execution."""

from unittest.mock import Mock

import pytest

from tillhouse.session import run_in_parallel, new_scratch_path, get_checkpoint_dir


def cluster_session(conf):
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_are_under_configured_checkpoint_dir():
    session = cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first = new_scratch_path(session)
    second = new_scratch_path(session)
    assert first.startswith("hdfs:///shared/tillhouse-") and first != second


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session({}))


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda n: 1 / n, [1, 0])
