"""Tests for shared and scratch directory management."""

from unittest.mock import Mock

import pytest

from pitchframe.sources.folders import exists
from pitchframe.workspace import (
    materialize,
    create_scratch_dir,
    scratch_scope,
    get_shared_dir,
)


def _mock_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_dir(spark).removeprefix("file:") in file for file in files
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    assert get_shared_dir(_mock_session("yarn", "hdfs:///scratch")) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(_mock_session("yarn", None))


def test_scratch_scope_removes_only_its_own_dirs(spark):
    unscoped_dir = create_scratch_dir(spark, "test")
    with scratch_scope():
        scoped_dir = create_scratch_dir(spark, "test")
        assert exists(spark, scoped_dir)
    assert exists(spark, unscoped_dir) and not exists(spark, scoped_dir)
