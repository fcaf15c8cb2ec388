from unittest.mock import Mock

import pytest

from wardmark.scratch import checkpoint, estimate_size_bytes, get_checkpoint_dir


def make_cluster_session(checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_cluster_session("hdfs:///checkpoints/")
    assert get_checkpoint_dir(session) == "hdfs:///checkpoints"
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///checkpoints/"
    )


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session(None))


def test_size_estimates_do_not_compound_across_iterative_joins(spark):
    df = spark.range(10)
    for _ in range(8):
        df = checkpoint(df.join(df, "id"))
    assert estimate_size_bytes(df) < 1 << 63 and df.count() == 10
