"""Test checkpoint directory resolution and temporary session config overrides."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from tickwright.session import session_settings, get_checkpoint_dir


def _mock_cluster_session(settings: dict[str, str]) -> Mock:
    session = Mock(conf=settings)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = _mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_raises_if_checkpoint_dir_is_not_configured():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(_mock_cluster_session({}))


def test_settings_are_restored_after_exception(spark):
    overrides = {"spark.sql.shuffle.partitions": "99", "spark.tickwright.example": "on"}
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), session_settings(spark, overrides):
        raise KeyError
    assert spark.conf.getAll == original_conf
