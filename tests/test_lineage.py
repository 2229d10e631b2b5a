"""Tests for checkpoint locations and concurrent step execution."""

from unittest.mock import Mock

import pytest

from casario.concurrency import run_concurrently
from casario.lineage import get_checkpoint_dir, written


def cluster_session(conf):
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session({}))


def test_materialized_dataframe_is_read_from_checkpoint_dir(spark):
    materialized_df = written(spark.range(5))
    checkpoint_dir_name = get_checkpoint_dir(spark).rsplit("/", 1)[-1]
    assert materialized_df.count() == 5
    assert all(checkpoint_dir_name in path for path in materialized_df.inputFiles())


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
